"""Jobs that audit the partitioned archive and its ingestion runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logcellar.operators import audit, batch_reports
from logcellar.plans.sql import WITH_VIEWS, to_utc
from logcellar.sources.tables import Tables


def sink_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the archive against the log and return the missing and extra rows."""
    tables = Tables(spark, folder)
    return audit.reconcile(tables["topic_records"], tables["archive_rows"])


SINK_RECONCILE_SQL = f"""{WITH_VIEWS},
expected AS (SELECT topic, "partition", "offset", text AS value FROM records),
actual AS (SELECT topic, "partition", "offset", value FROM archive_rows)
SELECT *, 'missing' AS issue FROM (FROM expected EXCEPT ALL FROM actual)
UNION ALL
SELECT *, 'extra' FROM (FROM actual EXCEPT ALL FROM expected)
"""


def archive_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the archive's lag behind the log for each partition."""
    tables = Tables(spark, folder)
    return audit.compute_lag(
        tables["topic_records"], tables["archive_rows"], tables["topic_partitions"]
    )


ARCHIVE_LAG_SQL = f"""{WITH_VIEWS},
ends AS (
    SELECT topic, "partition", end_offset, coalesce(next_offset, log_start_offset) AS next_offset
    FROM log_ends LEFT JOIN archive_ends USING (topic, "partition"))
SELECT e.*, end_offset - next_offset AS offset_lag, count("offset") AS n_pending,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS pending_bytes,
       min("timestamp") AS oldest_pending
FROM ends e LEFT JOIN records r
  ON r.topic = e.topic AND r."partition" = e."partition" AND "offset" >= next_offset
GROUP BY ALL
"""


def archive_offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """List the archive's offset gaps, each with the number of records recoverable from the log."""
    tables = Tables(spark, folder)
    return audit.find_offset_gaps(tables["topic_records"], tables["archive_rows"])


ARCHIVE_OFFSET_GAPS_SQL = f"""{WITH_VIEWS},
gaps AS (
    SELECT topic, "partition",
           lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") + 1 AS gap_first,
           "offset" - 1 AS gap_last
    FROM best_copies QUALIFY gap_first <= gap_last)
SELECT g.*, count("offset") AS n_in_log
FROM gaps g LEFT JOIN records r
  ON r.topic = g.topic AND r."partition" = g."partition" AND "offset" BETWEEN gap_first AND gap_last
GROUP BY ALL
"""


def archive_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate records in the archive and report whether their values match."""
    return audit.find_duplicates(Tables(spark, folder)["archive_rows"])


ARCHIVE_DUPLICATES_SQL = """
SELECT topic, "partition", "offset", count(*) AS n_copies, count(DISTINCT file_id) AS n_files,
       min(file_id) AS first_file_id, count(DISTINCT [value]) AS n_values
FROM archive_rows WHERE "offset" IS NOT NULL GROUP BY ALL HAVING n_copies > 1
"""


def retention_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize unarchived records by the date they expire under the broker's retention policy."""
    tables = Tables(spark, folder)
    return audit.retention_risk(
        tables["topic_records"], tables["archive_rows"], tables["topic_partitions"]
    )


RETENTION_RISK_SQL = f"""{WITH_VIEWS}
SELECT topic, "partition", ("timestamp" + to_hours(retention_hours))::DATE AS expires_on,
       count(*) AS n_records, coalesce(sum(octet_length(value)), 0)::BIGINT AS n_bytes,
       min("offset") AS first_offset, max("offset") AS last_offset
FROM records ANTI JOIN archive_rows USING (topic, "partition", "offset")
JOIN topic_partitions USING (topic, "partition")
WHERE cleanup_policy = 'delete' AND retention_hours IS NOT NULL
GROUP BY ALL
"""


def archive_block_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Compare log and archive checksums for each block of 100 offsets."""
    tables = Tables(spark, folder)
    return audit.compare_block_checksums(
        tables["topic_records"], tables["archive_rows"]
    )


def archive_spot_check(
    spark: SparkSession, folder: str, per_partition: int = 20
) -> DataFrame:
    """Check a deterministic sample of each partition's payloads against the archive."""
    tables = Tables(spark, folder)
    return audit.spot_check(
        tables["topic_records"], tables["archive_rows"], per_partition
    )


ARCHIVE_SPOT_CHECK_SQL = f"""{WITH_VIEWS},
drawn AS (
    SELECT topic, "partition", "offset", text FROM records
    QUALIFY row_number() OVER (PARTITION BY topic, "partition"
                               ORDER BY sha256(concat_ws('/', topic, "partition", "offset"))) <= 20)
SELECT topic, "partition", "offset", text AS value, count(file_id) AS n_copies,
       count(file_id) FILTER (a.value IS NOT DISTINCT FROM text) AS n_equal
FROM drawn LEFT JOIN archive_rows a USING (topic, "partition", "offset")
GROUP BY topic, "partition", "offset", text
"""


def batch_log_audit(spark: SparkSession, folder: str) -> DataFrame:
    """List the batches whose reported row count differs from the row count of their files."""
    tables = Tables(spark, folder)
    return batch_reports.audit_counts(
        tables["batch_log"], tables["archive_files"], tables["archive_rows"]
    )


BATCH_LOG_AUDIT_SQL = """
WITH reported AS (SELECT DISTINCT batch_id, n_rows AS n_reported FROM batch_log),
stored AS (
    SELECT batch_id, count(DISTINCT f.file_id) AS files, count(r.file_id) AS found
    FROM archive_files f LEFT JOIN archive_rows r ON r.file_id = f.file_id
    WHERE batch_id IS NOT NULL GROUP BY ALL)
SELECT batch_id, n_reported, coalesce(files, 0) AS n_files, coalesce(found, 0) AS n_found,
       CASE WHEN n_reported IS NULL THEN 'unreported' WHEN n_found < n_reported THEN 'short'
            WHEN n_found > n_reported THEN 'over' END AS issue
FROM reported FULL JOIN stored USING (batch_id) WHERE issue IS NOT NULL
"""


def run_history(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the batch reports by run, including the downtime before each restart."""
    return batch_reports.run_history(Tables(spark, folder)["batch_log"])


RUN_HISTORY_SQL = f"""
WITH runs AS (
    SELECT topic, run_id, {to_utc("min(started_at)")} AS run_start,
           {to_utc("max(if(finished_at > started_at, finished_at, started_at))")} AS run_end,
           count(*) AS n_batches, count(*) FILTER (n_rows = 0) AS n_empty,
           sum(n_rows)::BIGINT AS n_rows
    FROM (SELECT DISTINCT * FROM batch_log) GROUP BY ALL)
SELECT *, epoch_us(run_start)
          - epoch_us(lag(run_end) OVER (PARTITION BY topic ORDER BY run_start, run_id))
              AS downtime_us
FROM runs
"""
