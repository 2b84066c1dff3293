"""Jobs that parse archived payloads and infer their formats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from logcellar.frames import materialize
from logcellar.operators import payload_formats
from logcellar.plans.sql import strip_whitespace
from logcellar.schemas import RECORD_KEY_COLUMNS
from logcellar.sources.tables import Tables
from logcellar.storage import resolve_output_path


def payload_fields_table(
    spark: SparkSession,
    folder: str,
    topics: Sequence[str] = ("desk_searches", "web_searches"),
    target: str | None = None,
) -> DataFrame:
    """Parse archived payloads of ten numeric fields into a typed table; quarantine the rest."""
    messages_df = Tables(spark, folder)["archive_rows"].filter(
        col("topic").isin(list(topics))
    )
    parsed_df = payload_formats.write_fields_table(
        messages_df, resolve_output_path(spark, target, "fields")
    )
    return parsed_df.select(*RECORD_KEY_COLUMNS, "status", "fields")


PAYLOAD_FIELDS_TABLE_SQL = f"""
WITH cut AS (
    SELECT topic, "partition", "offset", string_split(nullif({strip_whitespace("value")}, ''), ',') AS parts
    FROM archive_rows WHERE topic IN ('desk_searches', 'web_searches'))
SELECT topic, "partition", "offset",
       CASE WHEN parts IS NULL THEN 'no_value' WHEN len(parts) <> 10 THEN 'field_count'
            WHEN list_bool_and([regexp_full_match(part, '[0-9]{{0,18}}') FOR part IN parts])
                THEN 'ok'
            ELSE 'not_number' END AS status,
       if(status = 'ok', [try_cast(part AS BIGINT) FOR part IN parts], NULL) AS fields
FROM cut
"""


def payload_format_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each archived topic's payload formats and report where they occur in each partition."""
    formats_df = payload_formats.infer_formats(
        _union_archive_tables(Tables(spark, folder))
    )
    exploded_df = formats_df.select("*", explode("spans").alias("partition", "span"))
    return exploded_df.select("*", "span.*").drop("main_format", "spans", "span")


def payload_format_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the archived rows whose format is unknown, has changed, or belongs to another topic."""
    archive_df = _union_archive_tables(Tables(spark, folder))
    formats_df = materialize(payload_formats.infer_formats(archive_df), "formats")
    return payload_formats.match_formats(archive_df, formats_df)


def _union_archive_tables(tables: Tables) -> DataFrame:
    """Union `archive_rows` with any `annex_rows`, as producers can be misrouted across brokers."""
    archive_df = tables["archive_rows"]
    if "annex_rows" not in tables:
        return archive_df
    return archive_df.unionByName(tables["annex_rows"], allowMissingColumns=True)
