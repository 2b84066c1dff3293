"""Capacity planning jobs that size batch intervals, limits and tables from historical traffic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from logcellar.operators import batch_reports, traffic
from logcellar.plans.sql import WITH_VIEWS
from logcellar.sources.tables import Tables


def batch_interval_sizing(
    spark: SparkSession,
    folder: str,
    intervals_ms: Sequence[int] = (1000, 3000, 600_000),
) -> DataFrame:
    """Count the non-empty batches, empty batches and files per topic for each batch interval."""
    return traffic.simulate_batch_intervals(
        Tables(spark, folder)["topic_records"], intervals_ms
    )


BATCH_INTERVAL_SIZING_SQL = f"""{WITH_VIEWS},
timed AS (
    SELECT topic, "partition", "timestamp", unnest([1000, 3000, 600000])::BIGINT AS interval_ms
    FROM records WHERE "timestamp" IS NOT NULL),
slots AS (
    SELECT topic, interval_ms,
           time_bucket(to_milliseconds(interval_ms), "timestamp", TIMESTAMP '1970-01-01') AS start,
           count(*) AS n_rows, count(DISTINCT "partition") AS n_files
    FROM timed GROUP BY ALL)
SELECT topic, interval_ms, count(*) AS n_batches,
       (epoch_ms(max(start)) - epoch_ms(min(start))) // interval_ms + 1 - count(*) AS n_empty,
       sum(n_files)::BIGINT AS n_files, max(n_rows) AS max_rows,
       first(start ORDER BY n_rows DESC, start) AS busiest_start
FROM slots GROUP BY topic, interval_ms
"""


def record_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the event-time lateness of out-of-order records in each partition."""
    return traffic.measure_lateness(Tables(spark, folder)["topic_records"])


RECORD_LATENESS_SQL = f"""{WITH_VIEWS},
timed AS (
    SELECT topic, "partition",
           greatest(0, epoch_us(max("timestamp") OVER earlier) - epoch_us("timestamp")) AS late
    FROM records WHERE "timestamp" IS NOT NULL
    WINDOW earlier AS (PARTITION BY topic, "partition" ORDER BY "offset"))
SELECT topic, "partition", count(*) AS n_records, count(*) FILTER (late > 0) AS n_late,
       count(*) FILTER (late > 60000000) AS n_over_minute,
       count(*) FILTER (late > 3600000000) AS n_over_hour, max(late) AS max_late_us
FROM timed GROUP BY ALL
"""


def approx_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the daily and cumulative distinct key counts for each topic."""
    return traffic.estimate_distinct_keys(Tables(spark, folder)["topic_records"])


def approx_value_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate payload size quantiles for each topic."""
    return traffic.payload_size_quantiles(Tables(spark, folder)["topic_records"])


def approx_hot_keys(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Find hot keys, which account for a large share of a topic and cause partition skew."""
    return traffic.find_hot_keys(Tables(spark, folder)["topic_records"], share)


def volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each topic's hourly volume for the latest day from the preceding week."""
    return traffic.forecast_volume(Tables(spark, folder)["topic_records"])


def batch_time_model(
    spark: SparkSession, folder: str, interval_ms: int = 3000
) -> DataFrame:
    """Fit a linear model of batch duration by row count and estimate the capacity per interval."""
    return batch_reports.time_model(Tables(spark, folder)["batch_log"], interval_ms)


BATCH_TIME_MODEL_SQL = """
WITH timed AS (
    SELECT DISTINCT batch_id, topic, n_rows,
           (epoch_us(finished_at) - epoch_us(started_at)) / 1000 AS duration
    FROM batch_log WHERE n_rows > 0 AND finished_at >= started_at)
SELECT topic, count(*) AS n_batches,
       if(count(DISTINCT n_rows) > 1, regr_intercept(duration, n_rows), NULL) AS fixed_ms,
       if(count(DISTINCT n_rows) > 1, regr_slope(duration, n_rows), NULL) AS ms_per_row,
       if(ms_per_row > 0.000001 AND fixed_ms < 3000, (3000 - fixed_ms) / ms_per_row, NULL)
           AS rows_per_interval
FROM timed GROUP BY topic
"""
