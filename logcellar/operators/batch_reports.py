"""Row count audits and run statistics derived from an archive's batch log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    greatest,
    regr_intercept,
    regr_slope,
    sort_array,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from logcellar.functions.clock import MILLISECOND, micros_between
from logcellar.operators.scans import PrefixScan, block_index

_NEGLIGIBLE_MS_PER_ROW = 1e-6

_RUN_BLOCK_BITS = 30
"""Runs are sorted within blocks of 2**30 microseconds (about 18 minutes)."""


def audit_counts(
    batch_log: DataFrame, listing: DataFrame, archive: DataFrame
) -> DataFrame:
    """Return batches that are `unreported` or have fewer (`short`) or more (`over`) rows than reported."""
    actual_counts = (
        listing.filter(col("batch_id").isNotNull())
        .join(archive.groupBy("file_id").count(), "file_id", "left")
        .groupBy("batch_id")
        .agg(count("*").alias("n_files"), F.sum("count").alias("n_found"))
    )
    reported_counts = batch_log.groupBy("batch_id").agg(
        F.max("n_rows").alias("n_reported")
    )
    issue = (
        when(col("n_reported").isNull(), "unreported")
        .when(col("n_found") < col("n_reported"), "short")
        .when(col("n_found") > col("n_reported"), "over")
    )
    return (
        reported_counts.join(actual_counts, "batch_id", "full")
        .fillna(0, ["n_files", "n_found"])
        .withColumn("issue", issue)
        .filter(col("issue").isNotNull())
    )


def run_history(batch_log: DataFrame) -> DataFrame:
    """Summarize each run, with the downtime since the topic's previous run (negative on overlap)."""
    runs = (
        batch_log.distinct()
        .groupBy("topic", "run_id")
        .agg(
            F.min("started_at").alias("run_start"),
            F.max(greatest("started_at", "finished_at")).alias("run_end"),
            count("*").alias("n_batches"),
            count_if(col("n_rows") == 0).alias("n_empty"),
            F.sum("n_rows").alias("n_rows"),
        )
    )
    sort_columns = ["run_start", "run_id"]
    scan = PrefixScan(
        ["topic"], sort_columns, block_index(unix_micros("run_start"), _RUN_BLOCK_BITS)
    )
    downtime = micros_between(col("previous.run_end"), col("run_start"))
    with_previous = scan.max_before(runs, struct(*sort_columns, "run_end"), "previous")
    return with_previous.withColumn("downtime_us", downtime).drop("previous")


def time_model(batch_log: DataFrame, interval_ms: int = 3000) -> DataFrame:
    """Fit `duration = fixed_ms + ms_per_row * n_rows` per topic and estimate rows per interval."""
    duration = micros_between(col("started_at"), col("finished_at")) / MILLISECOND
    n_rows = col("n_rows")
    fixed_ms = col("fixed_ms")
    ms_per_row = col("ms_per_row")
    has_variance = F.min(n_rows) < F.max(n_rows)
    is_solvable = (ms_per_row > _NEGLIGIBLE_MS_PER_ROW) & (fixed_ms < interval_ms)
    return (
        batch_log.filter((n_rows > 0) & (col("finished_at") >= col("started_at")))
        .distinct()
        .groupBy("topic")
        .agg(
            count("*").alias("n_batches"),
            when(has_variance, regr_intercept(duration, n_rows)).alias("fixed_ms"),
            when(has_variance, regr_slope(duration, n_rows)).alias("ms_per_row"),
        )
        .withColumn(
            "rows_per_interval",
            when(is_solvable, (interval_ms - fixed_ms) / ms_per_row),
        )
    )


def run_totals(
    batch_log: DataFrame, listing: DataFrame, archive: DataFrame
) -> DataFrame:
    """Compare reported row counts with the actual counts in listed files, per topic and run."""
    actual_counts = (
        listing.join(archive.groupBy("file_id").count(), "file_id")
        .groupBy("batch_id")
        .agg(F.sum("count").alias("n_found"))
    )
    return (
        batch_log.distinct()
        .join(actual_counts, "batch_id", "left")
        .groupBy("topic", "run_id")
        .agg(
            F.sum("n_rows").alias("n_reported"),
            zeroifnull(F.sum("n_found")).alias("n_found"),
            sort_array(collect_list("batch_id")).alias("batch_ids"),
            count_if(col("n_rows") == 0).alias("n_empty"),
        )
    )
