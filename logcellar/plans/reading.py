"""Jobs that read the topic log and the flat archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logcellar.operators import records
from logcellar.plans.sql import WITH_VIEWS, decode_utf8
from logcellar.sources import flat_format
from logcellar.sources.positions import Reset, collect_positions
from logcellar.sources.tables import Tables
from logcellar.storage import resolve_output_path
from logcellar.streaming.batches import materialize_stream


def topic_stream_scan(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Stream every partition from its earliest offset and return the consumed records."""
    stream_df = Tables(spark, folder).log().open({}, Reset.EARLIEST)
    return materialize_stream(
        stream_df, resolve_output_path(spark, target, "deliveries")
    )


TOPIC_STREAM_SCAN_SQL = f"""{WITH_VIEWS}
SELECT topic, "partition", "offset", key, value, "timestamp" FROM deliveries
"""


def offset_seek(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Stream the partitions listed in `start_positions` from their starting offsets."""
    tables = Tables(spark, folder)
    stream_df = tables.log().open(
        collect_positions(tables["start_positions"]), Reset.SKIP
    )
    return materialize_stream(
        stream_df.drop("timestamp"), resolve_output_path(spark, target, "deliveries")
    )


OFFSET_SEEK_SQL = """
SELECT topic, "partition", "offset", key, value
FROM topic_records JOIN start_positions USING (topic, "partition")
WHERE "offset" >= next_offset
"""


def record_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Decode keys and values as UTF-8 without failing on invalid bytes."""
    return records.decode(Tables(spark, folder)["topic_records"])


RECORD_DECODE_SQL = f"""{WITH_VIEWS}
SELECT topic, "partition", "offset", {decode_utf8("key")} AS key, text AS value FROM deliveries
"""


def offset_value_project(spark: SparkSession, folder: str) -> DataFrame:
    """Project each consumed record to the flat archive columns, `offset` and `value`."""
    return records.offset_and_value(Tables(spark, folder)["topic_records"])


OFFSET_VALUE_PROJECT_SQL = f"""{WITH_VIEWS}
SELECT "offset", text AS value FROM deliveries
"""


def csv_sink_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read all flat archives into one DataFrame with both raw and parsed offsets."""
    return flat_format.parse_records(
        Tables(spark, folder)["flat_files"], "folder", "file_name"
    )


CSV_SINK_SCAN_SQL = f"""{WITH_VIEWS}
SELECT folder, file_name, raw_offset, "offset", value FROM flat_records
"""
