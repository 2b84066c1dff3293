"""Streaming jobs that monitor the topic log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logcellar.plans.sql import WITH_VIEWS, to_utc
from logcellar.sources.tables import Tables
from logcellar.storage import resolve_output_path
from logcellar.streaming.monitors import (
    ArchiveDeadlineMonitor,
    IdlePeriodMonitor,
    ThroughputMonitor,
)


def stream_throughput_windows(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Count rows and bytes per partition in one-hour windows sliding every 30 minutes."""
    monitor = ThroughputMonitor(spark, resolve_output_path(spark, target, "throughput"))
    monitor.follow(Tables(spark, folder).stream("topic_records")).awaitTermination()
    return monitor.read()


STREAM_THROUGHPUT_WINDOWS_SQL = f"""{WITH_VIEWS},
windowed AS (
    SELECT topic, "partition", coalesce(octet_length(value), 0) AS size,
           time_bucket(INTERVAL 30 MINUTE, "timestamp") - to_minutes(unnest([0, 30]))
               AS window_start
    FROM deliveries WHERE "timestamp" IS NOT NULL)
SELECT topic, "partition", window_start, count(*) AS n_rows, sum(size)::BIGINT AS n_bytes,
       max(size) AS max_bytes
FROM windowed GROUP BY ALL
"""


def stream_idle_stretches(
    spark: SparkSession, folder: str, minutes: int = 30, target: str | None = None
) -> DataFrame:
    """Find idle periods longer than `minutes` in which a partition received no records."""
    monitor = IdlePeriodMonitor(
        spark, resolve_output_path(spark, target, "idle-stretches"), minutes
    )
    monitor.follow(Tables(spark, folder).stream("topic_records")).awaitTermination()
    return monitor.read()


STREAM_IDLE_STRETCHES_SQL = f"""{WITH_VIEWS}
SELECT topic, "partition",
       lag("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "timestamp") AS idle_from,
       "timestamp" AS idle_until, min("offset") AS resumed_offset
FROM deliveries WHERE "timestamp" IS NOT NULL GROUP BY topic, "partition", "timestamp"
QUALIFY idle_until > idle_from + INTERVAL 30 MINUTE
"""


def stream_archive_deadline(
    spark: SparkSession, folder: str, hours: int = 6, target: str | None = None
) -> DataFrame:
    """Monitor the log and archive streams and flag records not archived within `hours`."""
    tables = Tables(spark, folder)
    path = resolve_output_path(spark, target, "deadline")
    monitor = ArchiveDeadlineMonitor(
        spark, path, lambda: tables["archive_files"], hours
    )
    events_df = monitor.sightings(
        tables.stream("topic_records"), tables.stream("archive_rows")
    )
    monitor.follow(events_df).awaitTermination()
    return monitor.read()


STREAM_ARCHIVE_DEADLINE_SQL = f"""{WITH_VIEWS},
stored AS (
    SELECT r.topic, r."partition", "offset", {to_utc("min(modified_at)")} AS archived_at
    FROM archive_rows r JOIN archive_files USING (file_id) GROUP BY ALL)
SELECT topic, "partition", "offset", "timestamp", archived_at,
       if(archived_at IS NULL, 'missing', 'late') AS issue
FROM records LEFT JOIN stored USING (topic, "partition", "offset")
WHERE archived_at IS NULL OR archived_at > "timestamp" + INTERVAL 6 HOUR
"""
