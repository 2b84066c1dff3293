"""Jobs that compute and validate starting offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logcellar.operators import resume
from logcellar.plans.sql import WITH_VIEWS
from logcellar.sources.positions import Reset, get_next_offsets
from logcellar.sources.tables import Tables


def resume_offset_count(
    spark: SparkSession, folder: str, partition: int = 0
) -> DataFrame:
    """Compute each deployed job's resume offset from the record count of its flat archive."""
    tables = Tables(spark, folder)
    return resume.resume_by_row_count(
        tables["ingest_jobs"], tables["flat_files"], partition
    )


RESUME_OFFSET_COUNT_SQL = f"""{WITH_VIEWS},
counts AS (SELECT folder, count(*) AS n FROM flat_records GROUP BY ALL)
SELECT job_id, topic, 0 AS "partition", coalesce(n, 0) AS next_offset, n IS NULL AS cold_start
FROM ingest_jobs LEFT JOIN counts USING (folder)
WHERE folder <> '' AND topic <> ''
"""


def resume_cold_start(spark: SparkSession, folder: str) -> DataFrame:
    """List the jobs that have no archive yet and whether offset 0 is available on the broker."""
    tables = Tables(spark, folder)
    return resume.find_cold_starts(
        tables["ingest_jobs"], tables["flat_files"], tables["topic_partitions"]
    )


RESUME_COLD_START_SQL = f"""{WITH_VIEWS}
SELECT job_id, j.topic, 0 AS "partition", 0::BIGINT AS next_offset,
       CASE WHEN log_start_offset IS NULL THEN 'unknown'
            WHEN log_start_offset > 0 THEN 'expired' ELSE 'ok' END AS status
FROM ingest_jobs j LEFT JOIN topic_partitions p ON p.topic = j.topic AND p."partition" = 0
WHERE folder <> '' AND j.topic <> '' AND folder NOT IN (SELECT folder FROM flat_records)
"""


def resume_offset_max(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each archived partition's resume offset as its maximum offset plus one."""
    return get_next_offsets(Tables(spark, folder)["archive_rows"])


RESUME_OFFSET_MAX_SQL = f"""{WITH_VIEWS}
SELECT * FROM archive_ends
"""


def resume_offset_first_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Find the latest resume offset that avoids data loss and count the resulting duplicates."""
    tables = Tables(spark, folder)
    return resume.resume_at_first_missing(
        tables["topic_records"], tables["archive_rows"]
    )


RESUME_OFFSET_FIRST_MISSING_SQL = f"""{WITH_VIEWS},
marked AS (
    SELECT topic, "partition", "offset", rank IS NULL AS missing
    FROM records LEFT JOIN best_copies USING (topic, "partition", "offset")),
placed AS (
    SELECT *, coalesce(min(if(missing, "offset", NULL)) OVER whole, max("offset") OVER whole + 1)
                  AS next_offset
    FROM marked WINDOW whole AS (PARTITION BY topic, "partition"))
SELECT topic, "partition", next_offset, count(*) FILTER (missing) AS n_missing,
       count(*) FILTER (NOT missing AND "offset" >= next_offset) AS n_again
FROM placed GROUP BY ALL
"""


def offset_reset(spark: SparkSession, folder: str) -> DataFrame:
    """Fill in offsets missing from `start_positions` for the latest and earliest reset policies."""
    tables = Tables(spark, folder)
    return resume.fill_missing_positions(
        tables["start_positions"],
        tables["topic_partitions"],
        tables["topic_records"],
        [Reset.LATEST, Reset.EARLIEST],
    )


OFFSET_RESET_SQL = f"""{WITH_VIEWS},
known AS (SELECT * FROM log_ends LEFT JOIN start_positions USING (topic, "partition"))
SELECT topic, "partition", 'latest' AS reset_rule, next_offset IS NOT NULL AS listed,
       coalesce(next_offset, end_offset) AS next_offset
FROM known
UNION ALL
SELECT topic, "partition", 'earliest', next_offset IS NOT NULL,
       coalesce(next_offset, log_start_offset)
FROM known
"""


def position_range_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check `start_positions` for out-of-range offsets and unknown partitions before a run."""
    tables = Tables(spark, folder)
    return resume.check_positions(
        tables["start_positions"], tables["topic_partitions"], tables["topic_records"]
    )


POSITION_RANGE_CHECK_SQL = f"""{WITH_VIEWS}
SELECT topic, "partition", next_offset, log_start_offset, end_offset,
       CASE WHEN log_start_offset IS NULL THEN 'unknown'
            WHEN next_offset < log_start_offset THEN 'expired'
            WHEN next_offset > end_offset THEN 'ahead' ELSE 'ok' END AS status,
       CASE status WHEN 'expired' THEN log_start_offset - next_offset
                   WHEN 'ahead' THEN next_offset - end_offset WHEN 'ok' THEN 0 END AS distance
FROM start_positions LEFT JOIN log_ends USING (topic, "partition")
"""


def offsets_for_days(spark: SparkSession, folder: str) -> DataFrame:
    """Compute starting offsets per topic and day that cover all of that day's records."""
    return resume.positions_by_day(Tables(spark, folder)["topic_records"])


OFFSETS_FOR_DAYS_SQL = f"""{WITH_VIEWS},
days AS (SELECT DISTINCT topic, "timestamp"::DATE AS day FROM records WHERE day IS NOT NULL),
calendar AS (SELECT DISTINCT topic, "partition", day FROM records JOIN days USING (topic))
SELECT c.*, min("offset") AS start_offset, arg_min("timestamp", "offset") AS start_timestamp
FROM calendar c LEFT JOIN records r
  ON r.topic = c.topic AND r."partition" = c."partition" AND r."timestamp" >= c.day
GROUP BY ALL
"""
