"""Audit flat archives, given as a DataFrame of files, and migrate them to the lossless layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    get,
    greatest,
    inline,
    octet_length,
    size,
    struct,
    when,
    zeroifnull,
)

from logcellar.frames import broadcast_if_small, materialize
from logcellar.functions.text import (
    decode_utf8,
    fingerprint,
    flat_text,
    has_line_break,
    is_utf8,
    parse_digits,
    trim_whitespace,
)
from logcellar.operators.audit import list_issues
from logcellar.operators.maintenance import ARCHIVE_DIR, QUARANTINE_DIR
from logcellar.operators.offset_sets import count_distinct_records, summarize_offsets
from logcellar.schemas import PARTITION_KEY_COLUMNS, RECORD_KEY_COLUMNS
from logcellar.skew import with_group_leader
from logcellar.sources import flat_format
from logcellar.sources.partitioned_archive import PartitionedArchive

FLAT_ROW_COLUMNS = ["folder", "offset", "value"]
"""The only columns available to identify a row in a flat archive."""


def folder_topics(jobs: DataFrame) -> DataFrame:
    """Return the distinct non-null (`folder`, `topic`) pairs in `jobs`."""
    return jobs.select("folder", "topic").dropna().distinct()


def _get_active_routes(files: DataFrame, jobs: DataFrame) -> DataFrame:
    return folder_topics(jobs).join(flat_format.get_non_empty_folders(files), "folder")


def audit_resume_rule(files: DataFrame) -> DataFrame:
    """Classify resuming from each folder's row count as `safe`, `skips`, `repeats` or `holes`.

    The row count is a valid resume offset only if the folder contains offsets 0 to N-1 exactly
    once and nothing else. `n_lines` is the offset a reader that ignores quoting would resume from.
    """
    line_count = when(
        flat_format.is_visible(col("file_name")),
        flat_format.count_lines(col("content")),
    )
    folders = files.groupBy("folder").agg(F.sum(line_count).alias("n_lines"))
    offset_stats = summarize_offsets(flat_format.offsets(files, "folder"), ["folder"])
    n_records = col("n_records")
    next_offset = col("after_highest")
    verdict = (
        when(n_records > next_offset, "skips")
        .when(n_records < next_offset, "repeats")
        .when(n_records == col("n_offsets"), "safe")
        .otherwise("holes")
    )
    return (
        folders.join(offset_stats, "folder", "left")
        .select(
            "folder",
            zeroifnull("n_rows").alias("n_records"),
            zeroifnull("n_lines").alias("n_lines"),
            zeroifnull("n_offsets").alias("n_offsets"),
            zeroifnull(col("last_offset") + 1).alias("after_highest"),
        )
        .withColumn("verdict", verdict)
    )


def validate(files: DataFrame, quarantine_path: str) -> DataFrame:
    """Report data quality issues per visible file and write malformed records to `quarantine_path`.

    File contents are read once. Duplicate files are detected by digest.
    """
    content = col("content")
    raw_records = col("stored")
    parsed = flat_format.filter_visible_files(files).withColumn(
        "stored", flat_format.extract_raw_records(content)
    )
    malformed = F.filter(
        raw_records,
        lambda row: parse_digits(flat_format.unquote(row["first"])).isNull(),
    )
    multiline = F.filter(raw_records, lambda row: has_line_break(row["second"]))
    findings = parsed.select(
        "flat_file_id",
        "folder",
        "file_name",
        size(raw_records).cast("long").alias("n_records"),
        malformed.alias("bad"),
        size(multiline).cast("long").alias("n_multiline"),
        ((content != "") & ~content.endswith("\n")).alias("cut_off"),
        fingerprint(content).alias("digest"),
    )
    findings = materialize(findings, "file-findings")

    findings.select("folder", "file_name", inline("bad")).select(
        "folder",
        "file_name",
        flat_format.unquote(col("first")).alias("raw_offset"),
        flat_format.unquote(col("second")).alias("value"),
    ).write.parquet(quarantine_path)

    is_duplicate = (col("leader") < col("flat_file_id")) & (octet_length("digest") > 0)
    file_stats = findings.withColumn("n_bad", size("bad").cast("long"))
    return with_group_leader(file_stats, ["folder", "digest"], "flat_file_id").select(
        "flat_file_id",
        "n_records",
        "n_bad",
        "n_multiline",
        "cut_off",
        when(is_duplicate, col("leader")).alias("copy_of"),
    )


def match_with_log(records: DataFrame, log: DataFrame, routes: DataFrame) -> DataFrame:
    """Return each distinct flat row that is present in `records` or expected from the log.

    `routes` maps folders to topics. `n_stored` counts the row's occurrences in `records`, and
    `origins` lists the partitions with a matching offset and value, once each even if the log has
    duplicates. Both sides are matched in a single shuffle.
    """
    expected = log.join(broadcast_if_small(routes), "topic").select(
        "folder",
        "offset",
        flat_text(col("value")).alias("value"),
        struct(*PARTITION_KEY_COLUMNS).alias("origin"),
    )
    n_stored = count_if(col("origin").isNull())
    return (
        records.unionByName(expected, allowMissingColumns=True)
        .groupBy(*records.columns)
        .agg(n_stored.alias("n_stored"), collect_set("origin").alias("origins"))
    )


def reconcile(files: DataFrame, jobs: DataFrame, log: DataFrame) -> DataFrame:
    """Return the `missing` and `extra` rows of each non-empty folder, compared with the log.

    Flat archives do not store partitions, so identical rows match one-to-one across partitions.
    """
    records = flat_format.parse_records(files, "folder").select(*FLAT_ROW_COLUMNS)
    matched = match_with_log(records, log, _get_active_routes(files, jobs))
    surplus = col("n_stored") - size("origins")
    return list_issues(matched.select(*FLAT_ROW_COLUMNS, surplus.alias("surplus")))


def migrate(
    files: DataFrame, jobs: DataFrame, log: DataFrame, target: str
) -> DataFrame:
    """Recover each flat row's topic and partition from the log, and write a partitioned archive.

    A row is `placed` if exactly one record in its folder's topics matches its offset and value,
    `ambiguous` if several do, and `unknown` if none do. Unresolved and malformed (`bad`) rows are
    quarantined, also under `target`. Returns the distinct rows with a valid offset. The flat
    archives are not modified.
    """
    is_malformed = col("offset").isNull()
    n_candidates = col("n_candidates")
    is_resolved = n_candidates == 1
    status = (
        when(is_malformed, "bad")
        .when(is_resolved, "placed")
        .when(n_candidates > 1, "ambiguous")
        .otherwise("unknown")
    )
    diagnostic_columns = [
        when(is_malformed, col(name)).alias(name)
        for name in ("file_name", "raw_offset")
    ]
    records = flat_format.parse_records(files, "folder", "file_name").select(
        *FLAT_ROW_COLUMNS, *diagnostic_columns
    )
    classified = (
        match_with_log(records, log, _get_active_routes(files, jobs))
        .filter(col("n_stored") > 0)
        .withColumn("n_candidates", size("origins").cast("long"))
        .withColumn("status", status)
        .withColumns(
            {
                name: when(is_resolved, get("origins", 0)[name])
                for name in PARTITION_KEY_COLUMNS
            }
        )
    )
    classified = materialize(classified.drop("origins"), "traced-rows")

    resolved = (
        classified.filter(is_resolved).select(*RECORD_KEY_COLUMNS, "value").distinct()
    )
    PartitionedArchive(files.sparkSession, f"{target}/{ARCHIVE_DIR}").create(
        resolved, unique=True
    )
    classified.filter(~is_resolved).drop(*PARTITION_KEY_COLUMNS).write.parquet(
        f"{target}/{QUARANTINE_DIR}"
    )
    return classified.filter(~is_malformed).select(
        *FLAT_ROW_COLUMNS, "n_candidates", "status", *PARTITION_KEY_COLUMNS
    )


def audit_data_loss(log: DataFrame) -> DataFrame:
    """Count the records that decoding and the flat format would alter, by topic and type of loss."""
    text, stripped = col("text"), col("stripped")
    loss_conditions = {
        "n_bad_bytes": ~is_utf8(col("value")),
        "n_trimmed": octet_length(stripped) < octet_length(text),
        "n_nulled": stripped == "",
        "n_split": has_line_break(stripped),
    }
    flagged = (
        log.withColumn("text", decode_utf8(col("value")))
        .withColumn("stripped", trim_whitespace(text))
        .withColumns(loss_conditions)
    )
    return count_distinct_records(
        flagged,
        ["topic"],
        n_null=col("value").isNull(),
        **{name: col(name) for name in loss_conditions},
        n_harmed=greatest(*loss_conditions),
    )
