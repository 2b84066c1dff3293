"""Jobs that ingest the topic log into new or existing archives."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from logcellar.operators.offset_sets import count_distinct_records
from logcellar.operators.records import select_payloads
from logcellar.plans.sql import WITH_VIEWS, strip_whitespace
from logcellar.schemas import PARTITION_KEY_COLUMNS, RECORD_KEY_COLUMNS
from logcellar.sources import flat_snapshot
from logcellar.sources.flat_archive import BIGINT_DIGITS, FlatArchive, TopicFolders
from logcellar.sources.kafka import KafkaLog
from logcellar.sources.partitioned_archive import PartitionedArchive
from logcellar.sources.tables import Tables
from logcellar.storage import resolve_output_path
from logcellar.streaming.batches import stop_when_drained
from logcellar.streaming.catch_up import catch_up
from logcellar.streaming.fleet import Fleet
from logcellar.streaming.partition_job import archive_partitions
from logcellar.streaming.topic_job import archive_topic

INTERVAL_MS = 3000


def archive_topic_first_run(
    spark: SparkSession,
    folder: str,
    topic: str = "desk_searches",
    interval_ms: int = INTERVAL_MS,
    target: str | None = None,
) -> DataFrame:
    """Ingest a topic from offset 0 into a new flat archive and return the archived rows."""
    path = resolve_output_path(spark, target, "flat-archive")
    stop_when_drained(
        archive_topic(Tables(spark, folder).log(), path, topic, interval_ms)
    )
    return FlatArchive(spark, path).read(BIGINT_DIGITS)


ARCHIVE_TOPIC_FIRST_RUN_SQL = f"""{WITH_VIEWS}
SELECT "offset", flat_text AS value FROM deliveries
WHERE topic = 'desk_searches' AND "partition" = 0
"""


def archive_topic_continue(
    spark: SparkSession,
    folder: str,
    inherited: str = "landing/desk",
    topic: str = "desk_searches",
    target: str | None = None,
) -> DataFrame:
    """Restore a flat archive from the `flat_files` snapshot and append the topic's new records."""
    tables = Tables(spark, folder)
    root = resolve_output_path(spark, target, "flat-archives")
    flat_snapshot.restore_snapshot(
        tables["flat_files"].filter(col("folder") == inherited), root
    )
    path = flat_snapshot.unpacked_path(root, inherited)
    archive_topic(tables.log(), path, topic).awaitTermination()
    return FlatArchive(spark, path).read()


ARCHIVE_TOPIC_CONTINUE_SQL = f"""{WITH_VIEWS},
inherited AS (SELECT "offset", value FROM flat_records WHERE folder = 'landing/desk')
SELECT * FROM inherited
UNION ALL
SELECT "offset", flat_text FROM deliveries
WHERE topic = 'desk_searches' AND "partition" = 0 AND "offset" >= (SELECT count(*) FROM inherited)
"""


def archive_job_fleet(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Run each job in `ingest_jobs` on a copy of its flat archive, rejecting invalid configs."""
    tables = Tables(spark, folder)
    root = resolve_output_path(spark, target, "flat-archives")
    fleet = Fleet(
        tables.log(), tables["ingest_jobs"], partial(flat_snapshot.unpacked_path, root)
    )
    is_active_folder = col("folder").isin(
        [job.folder for job in fleet.accepted.values()]
    )
    flat_snapshot.restore_snapshot(tables["flat_files"].filter(is_active_folder), root)
    fleet.drain()
    return fleet.summary()


ARCHIVE_JOB_FLEET_SQL = f"""{WITH_VIEWS},
started AS (
    SELECT job_id, folder, topic,
           (SELECT count(*) FROM flat_records r WHERE r.folder = j.folder) AS start_offset
    FROM ingest_jobs j
    WHERE folder <> '' AND topic <> '' AND regexp_full_match(duration, '[0-9]{{1,18}}')
      AND try_cast(duration AS BIGINT) > 0),
appended AS (
    SELECT *, (SELECT count(*) FROM topic_records r
               WHERE r.topic = s.topic AND "partition" = 0 AND "offset" >= start_offset)
                  AS n_appended
    FROM started s),
done AS (
    SELECT job_id, start_offset, n_appended,
           start_offset + sum(n_appended) OVER (PARTITION BY folder) AS n_after
    FROM appended)
SELECT job_id, if(start_offset IS NULL, 'rejected', 'done') AS status, start_offset, n_appended,
       n_after::BIGINT AS n_after
FROM ingest_jobs LEFT JOIN done USING (job_id)
"""


def archive_live_broker(
    spark: SparkSession,
    folder: str,
    topic: str = "web_searches",
    interval_ms: int = INTERVAL_MS,
    target: str | None = None,
) -> DataFrame:
    """Archive a Kafka topic from the target's end offsets until stopped; return the archived rows.

    The broker is configured by the session's `spark.logcellar.kafka.*` client settings. If none is
    configured, the job falls back to the `topic_records` table and exits after consuming it.
    """
    kafka_log = KafkaLog.from_session(spark)
    archive = PartitionedArchive(spark, resolve_output_path(spark, target, "archive"))
    source = kafka_log or Tables(spark, folder).log()
    archive_partitions(
        source, archive, [topic], interval_ms if kafka_log else None
    ).awaitTermination()
    return archive.read()


ARCHIVE_LIVE_BROKER_SQL = f"""{WITH_VIEWS}
SELECT topic, "partition", "offset", text AS value FROM records WHERE topic = 'web_searches'
"""


def archive_partitions_continue(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Archive `archive_rows`, resume each partition from its end offset, and flag the new rows."""
    tables = Tables(spark, folder)
    path = resolve_output_path(spark, target, "archive")
    archive = PartitionedArchive(spark, path).create(tables["archive_rows"])
    archive_partitions(tables.log(), archive).awaitTermination()
    is_new = col("batch_id").isNotNull()
    return archive.read_with_origin().select(
        *RECORD_KEY_COLUMNS, "value", is_new.alias("is_new")
    )


ARCHIVE_PARTITIONS_CONTINUE_SQL = f"""{WITH_VIEWS}
SELECT topic, "partition", "offset", value, false AS is_new FROM archive_rows
UNION ALL
SELECT topic, "partition", "offset", text, true
FROM records LEFT JOIN archive_ends USING (topic, "partition")
WHERE "offset" >= coalesce(next_offset, 0)
"""


def archive_catch_up_limited(
    spark: SparkSession, folder: str, n_batches: int = 5, target: str | None = None
) -> DataFrame:
    """Archive the full log in size-limited batches; return write stats per batch and partition.

    The batch size is chosen so that the largest partition fits in `n_batches` batches.
    """
    tables = Tables(spark, folder)
    partition_counts_df = count_distinct_records(
        tables["topic_records"], PARTITION_KEY_COLUMNS
    )
    max_partition_records = partition_counts_df.agg(F.max("n_records")).first()[0] or 1
    batch_size = (max_partition_records + n_batches - 1) // n_batches
    archive = PartitionedArchive(spark, resolve_output_path(spark, target, "archive"))
    catch_up(tables.log(), archive, batch_size)
    return (
        archive.read_with_origin()
        .groupBy("batch_id", *PARTITION_KEY_COLUMNS)
        .agg(
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            count("*").alias("n_rows"),
        )
    )


ARCHIVE_CATCH_UP_LIMITED_SQL = f"""{WITH_VIEWS},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") - 1 AS rank
    FROM records),
batched AS (SELECT *, rank // (SELECT max(rank) // 5 + 1 FROM ranked) AS batch_id FROM ranked)
SELECT batch_id, topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       count(*) AS n_rows
FROM batched GROUP BY ALL
"""


def csv_append_sink(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Append the log to one new flat archive per topic in two batches and return the CSV lines."""
    payloads_df = select_payloads(Tables(spark, folder)["topic_records"])
    archives = TopicFolders(spark, resolve_output_path(spark, target, "flat-archives"))
    in_first_batch = xxhash64(*RECORD_KEY_COLUMNS) < 0
    archives.append(payloads_df.filter(in_first_batch))
    archives.append(payloads_df.filter(~in_first_batch))
    return archives.lines()


CSV_APPEND_SINK_SQL = rf"""{WITH_VIEWS},
trimmed AS (SELECT topic, "offset", {strip_whitespace("text")} AS text FROM deliveries)
SELECT topic, "offset" || ',' || CASE
    WHEN text IS NULL THEN ''
    WHEN regexp_matches(text, '^$|[,"\r\n]')
        THEN '"' || replace(replace(text, '\', '\\'), '"', '\"') || '"'
    ELSE text END AS line
FROM trimmed
"""
