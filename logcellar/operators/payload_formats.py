"""Parse archived payloads with a known format, and infer unknown payload formats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    octet_length,
    regexp_replace,
    replace,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from logcellar.frames import broadcast_if_small, materialize
from logcellar.functions.text import (
    DIGITS_PATTERN,
    has_line_break,
    null_if_empty,
    trim_whitespace,
)
from logcellar.schemas import PARTITION_KEY_COLUMNS, RECORD_KEY_COLUMNS
from logcellar.storage import escape_glob

_JSON_STRING_VALUE_PATTERN = r'(?s)":\s*+"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"\d++(?:\.\d++)?"
_FREE_TEXT_PATTERN = r"""\p{L}[\p{L}\p{M}\p{So}\p{Z}\p{Cf}.,;:!?'"()-]*+"""

_MISSING_ROWS_TOLERANCE = 12
_MISSING_ROWS_TOLERANCE_PER_PARTITION = 3
_CATALOG_COLUMNS = "topic format_id kind format n_rows share status likely_topic main_format spans".split()


def parse_integer_fields(archive: DataFrame, n_fields: int = 10) -> DataFrame:
    """Parse each value as comma-separated integer fields, any of which may be empty.

    Adds `status` (no_value, field_count, not_number or ok) and, for ok rows, the parsed `fields`.
    """
    text, status = col("_text"), col("status")
    n_commas = octet_length(text) - octet_length(replace(text, lit(",")))
    row_pattern = (
        rf"\A(?:{DIGITS_PATTERN})?+(?:,(?:{DIGITS_PATTERN})?+){{{n_fields - 1}}}\z"
    )
    parse_status = (
        when(text.isNull(), "no_value")
        .when(text.rlike(row_pattern), "ok")
        .when(n_commas != n_fields - 1, "field_count")
        .otherwise("not_number")
    )
    fields = transform(
        split(text, ","), lambda field: null_if_empty(field).cast("long")
    )
    return (
        archive.withColumn("_text", null_if_empty(trim_whitespace(col("value"))))
        .withColumn("status", parse_status)
        .withColumn("fields", when(status == "ok", fields))
        .drop("_text")
    )


def write_fields_table(
    archive: DataFrame, target: str, n_fields: int = 10
) -> DataFrame:
    """Write the result of `parse_integer_fields` in one pass and return all written rows.

    Valid rows go to `<target>/output=table`. Invalid rows go to `<target>/output=quarantine`
    with their status and raw value.
    """
    is_ok = col("status") == "ok"
    routed = parse_integer_fields(archive, n_fields).select(
        *RECORD_KEY_COLUMNS,
        "status",
        "fields",
        when(~is_ok, col("value")).alias("value"),
        when(is_ok, "table").otherwise("quarantine").alias("output"),
    )
    routed.write.partitionBy("output").parquet(target)
    return archive.sparkSession.read.schema(routed.schema).parquet(escape_glob(target))


def infer_formats(
    archive: DataFrame, min_share: float = 0.01, min_rows: int = 3
) -> DataFrame:
    """Infer the payload formats of each topic, with their `kind`, `n_rows`, `share` and `status`.

    A *template* is a payload with its numbers and JSON string values masked; it keeps field names
    and literal words. Payloads whose template is rare, such as free text, are reduced further to an
    *outline* in which words are masked too. A template or outline is a format if it covers at
    least `min_share` of its topic, so a topic has at most 1 / min_share formats.

    A frequent format is not necessarily valid. Its status is `misrouted` if it is better established
    in `likely_topic`, `changed` if it first appears long after the start of its partitions, and
    `fits` otherwise. `spans` maps each partition to the format's `first_offset` and `last_offset`.
    """
    bounds = F.min("first_offset").alias("first_offset"), F.max("last_offset").alias(
        "last_offset"
    )
    masked = archive.select(
        *PARTITION_KEY_COLUMNS,
        _extract_template(col("value")).alias("format"),
        "offset",
    )
    counts = masked.groupBy(*PARTITION_KEY_COLUMNS, "format").agg(
        count("*").alias("n_rows"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )
    counts = materialize(counts, "templates").filter("format IS NOT NULL")
    partition_stats = (
        counts.groupBy(*PARTITION_KEY_COLUMNS)
        .agg(struct(*bounds).alias("extent"), F.sum("n_rows").alias("topic_rows"))
        .withColumn("topic_rows", F.sum("topic_rows").over(Window.partitionBy("topic")))
    )
    n_rows = F.sum("n_rows").over(Window.partitionBy("topic", "format"))
    is_common = (n_rows >= min_share * col("topic_rows")) & (n_rows >= min_rows)
    templates = counts.join(
        broadcast_if_small(partition_stats), PARTITION_KEY_COLUMNS
    ).withColumn("common", is_common)
    outlines = (
        templates.filter("NOT common")
        .groupBy(
            *partition_stats.columns, _mask_free_text(col("format")).alias("format")
        )
        .agg(F.sum("n_rows").alias("n_rows"), *bounds)
        .withColumns({"common": is_common, "kind": lit("outline")})
    )
    partition_formats = templates.withColumn("kind", lit("template")).unionByName(
        outlines
    )
    return _with_format_status(_totals_per_topic(partition_formats.filter("common")))


def _totals_per_topic(partition_formats: DataFrame) -> DataFrame:
    """Aggregate each format per topic and flag whether it `began_late` or `ended_early`.

    A flag is set if the offset gaps at that end of the format's partitions are too large to be
    chance, given how many rows they would contain at the format's rate elsewhere.
    """
    first = col("first_offset")
    last = col("last_offset")
    start = col("extent.first_offset")
    end = col("extent.last_offset")

    def is_significant_gap(gap: Column) -> Column:
        total_gap = F.sum(gap.cast("double"))
        total_range = F.sum((end - start).cast("double") + 1)
        n_expected = (
            F.sum("n_rows") * total_gap / greatest(total_range - total_gap, lit(1))
        )
        tolerance = (
            _MISSING_ROWS_TOLERANCE + _MISSING_ROWS_TOLERANCE_PER_PARTITION * count("*")
        )
        return coalesce(n_expected > tolerance, lit(False))

    spans = collect_list(struct("partition", struct(first, last)))
    return partition_formats.groupBy("topic", "kind", "format").agg(
        F.sum("n_rows").alias("n_rows"),
        (F.sum("n_rows") / F.max("topic_rows")).alias("share"),
        map_from_entries(spans).alias("spans"),
        is_significant_gap(first - start).alias("began_late"),
        is_significant_gap(end - last).alias("ended_early"),
    )


def _with_format_status(formats: DataFrame) -> DataFrame:
    """Classify each format as `misrouted`, `changed` or `fits`.

    A template's owning topic (`home`) is chosen by how many ends of the topic's offset range it
    reaches, then by share. Row counts are ignored, so a high-volume producer cannot outrank a
    low-volume topic. Topics with the same `main_format` may share any format without being flagged.
    """
    n_ends = 2 - col("began_late").cast("int") - col("ended_early").cast("int")
    main_format = F.max(struct("n_rows", "format_id")).over(Window.partitionBy("topic"))
    ranking_key = struct(n_ends.alias("n_ends"), "share", "topic", "main_format")
    is_misrouted = (
        (col("kind") == "template")
        & (col("main_format") != col("home.main_format"))
        & ((n_ends < col("home.n_ends")) | (2 * col("share") < col("home.share")))
    )
    status = (
        when(is_misrouted, "misrouted")
        .when(col("began_late"), "changed")
        .otherwise("fits")
    )
    return (
        formats.withColumn("format_id", _format_id(col("kind"), col("format")))
        .withColumn("main_format", main_format["format_id"])
        .withColumn("home", F.max(ranking_key).over(Window.partitionBy("format_id")))
        .withColumns(
            {"status": status, "likely_topic": when(is_misrouted, col("home.topic"))}
        )
        .select(*_CATALOG_COLUMNS)
    )


def match_formats(archive: DataFrame, formats: DataFrame) -> DataFrame:
    """Label each archived row with a `status` and the `format_id` of its matching format, if any.

    A row matching a format of its own topic gets that format's status, and its `first_offset` and
    `last_offset` in the row's partition. Other rows are empty, unknown, or misrouted if they match a
    template of `likely_topic`. Format ids are used as join keys because they have a fixed width
    regardless of the length of the format's text.
    """
    partition_formats = broadcast_if_small(
        formats.select("*", explode("spans").alias("partition", "span")).select(
            *PARTITION_KEY_COLUMNS,
            struct("status", "format_id", "likely_topic", "span.*").alias("own"),
        )
    )
    main_formats = broadcast_if_small(formats.select("topic", "main_format").distinct())
    template_owners = broadcast_if_small(
        formats.filter("kind = 'template' AND status <> 'misrouted'")
        .groupBy(col("format_id").alias("template"))
        .agg(F.max(struct("share", "topic", "main_format")).alias("home"))
    )

    def build_lookup(kind: str) -> DataFrame:
        return partition_formats.selectExpr(
            *PARTITION_KEY_COLUMNS, f"own.format_id AS {kind}", f"own AS own_{kind}"
        )

    text = col("text")
    is_misrouted = isnull("own_template") & isnotnull("home")
    is_misrouted &= ~col("home.main_format").eqNullSafe(col("main_format"))
    needs_outline = isnull("own_template") & ~is_misrouted
    matched = (
        archive.select(
            "file_id",
            *RECORD_KEY_COLUMNS,
            _extract_template(col("value")).alias("text"),
        )
        .withColumn("template", _format_id(lit("template"), text))
        .join(build_lookup("template"), [*PARTITION_KEY_COLUMNS, "template"], "left")
        .join(template_owners, "template", "left")
        .join(main_formats, "topic", "left")
        .withColumn(
            "outline",
            when(needs_outline, _format_id(lit("outline"), _mask_free_text(text))),
        )
        .join(build_lookup("outline"), [*PARTITION_KEY_COLUMNS, "outline"], "left")
        .withColumn("own", coalesce("own_template", "own_outline"))
    )
    fallback_status = (
        when(text.isNull(), "empty")
        .when(is_misrouted, "misrouted")
        .otherwise("unknown")
    )
    return matched.select(
        "file_id",
        *RECORD_KEY_COLUMNS,
        coalesce("own.status", fallback_status).alias("status"),
        coalesce("own.format_id", when(is_misrouted, col("template"))).alias(
            "format_id"
        ),
        coalesce("own.likely_topic", when(is_misrouted, col("home.topic"))).alias(
            "likely_topic"
        ),
        "own.first_offset",
        "own.last_offset",
    )


def _extract_template(value: Column) -> Column:
    """Mask the variable parts of a payload. Regexes are slow, so cheap checks skip unneeded ones."""
    has_irregular_whitespace = (
        has_line_break(value) | value.contains("\t") | value.contains("  ")
    )
    text = _replace_if(
        has_irregular_whitespace, trim_whitespace(value), r"[ \t\r\n]++", " "
    )
    text = _replace_if(value.contains('":'), text, _JSON_STRING_VALUE_PATTERN, '":"*"')
    return null_if_empty(regexp_replace(text, _NUMBER_PATTERN, "#"))


def _replace_if(
    condition: Column, text: Column, pattern: str, replacement: str
) -> Column:
    return when(condition, regexp_replace(text, pattern, replacement)).otherwise(text)


def _mask_free_text(template: Column) -> Column:
    return regexp_replace(template, _FREE_TEXT_PATTERN, "*")


def _format_id(kind: Column, text: Column) -> Column:
    return xxhash64(kind, text)
