"""Jobs that audit the flat archives and migrate them to the partitioned layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logcellar.operators import flat_audit, topic_classifier
from logcellar.plans.sql import WITH_VIEWS
from logcellar.sources.tables import Tables
from logcellar.storage import resolve_output_path


def resume_rule_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each flat archive's row count is a safe resume offset."""
    return flat_audit.audit_resume_rule(Tables(spark, folder)["flat_files"])


RESUME_RULE_AUDIT_SQL = rf"""{WITH_VIEWS},
lines AS (
    SELECT folder FROM visible_files, unnest(regexp_split_to_array(content, '[\r\n]')) AS t(piece)
    WHERE regexp_matches(piece, '[^\x00-\x20]')),
folders AS (
    SELECT folder, count(flat_file_id) AS n_records,
           (SELECT count(*) FROM lines WHERE lines.folder = f.folder) AS n_lines,
           count(DISTINCT "offset") AS n_offsets, coalesce(max("offset") + 1, 0) AS after_highest
    FROM (SELECT DISTINCT folder FROM flat_files) f LEFT JOIN flat_records USING (folder)
    GROUP BY folder)
SELECT *, CASE WHEN n_records > after_highest THEN 'skips'
               WHEN n_records < after_highest THEN 'repeats'
               WHEN n_records = n_offsets THEN 'safe' ELSE 'holes' END AS verdict
FROM folders
"""


def flat_archive_validate(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Check each flat file for corruption that affects the row count; quarantine bad records."""
    files_df = Tables(spark, folder)["flat_files"]
    return flat_audit.validate(
        files_df, resolve_output_path(spark, target, "quarantine")
    )


FLAT_ARCHIVE_VALIDATE_SQL = rf"""{WITH_VIEWS},
files AS (
    SELECT flat_file_id, content <> '' AND NOT ends_with(content, chr(10)) AS cut_off,
           if(content = '', NULL,
              nullif(min(flat_file_id) OVER (PARTITION BY folder, content), flat_file_id))
               AS copy_of
    FROM visible_files)
SELECT flat_file_id, count(folder) AS n_records, count(folder) - count("offset") AS n_bad,
       count(*) FILTER (regexp_matches(value, '[\r\n]')) AS n_multiline, cut_off, copy_of
FROM files LEFT JOIN flat_records USING (flat_file_id) GROUP BY ALL
"""


def flat_archive_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each flat archive against the rows expected from its source topics."""
    return flat_audit.reconcile(*_load_flat_archive_tables(spark, folder))


FLAT_ARCHIVE_RECONCILE_SQL = f"""{WITH_VIEWS},
actual AS (SELECT folder, "offset", value FROM flat_records),
expected AS (
    SELECT folder, "offset", flat_text AS value FROM records JOIN routes USING (topic)
    WHERE folder IN (SELECT folder FROM actual))
SELECT *, 'missing' AS issue FROM (FROM expected EXCEPT ALL FROM actual)
UNION ALL
SELECT *, 'extra' FROM (FROM actual EXCEPT ALL FROM expected)
"""


def flat_archive_migrate(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Migrate the flat archives to the partitioned layout, matching each row to its log record."""
    input_dfs = _load_flat_archive_tables(spark, folder)
    return flat_audit.migrate(
        *input_dfs, resolve_output_path(spark, target, "migrated")
    )


FLAT_ARCHIVE_MIGRATE_SQL = f"""{WITH_VIEWS},
stored AS (SELECT DISTINCT folder, "offset", value FROM flat_records WHERE "offset" IS NOT NULL),
expected AS (SELECT * FROM records JOIN routes USING (topic))
SELECT s.*, count(e.topic) AS n_candidates,
       CASE n_candidates WHEN 0 THEN 'unknown' WHEN 1 THEN 'placed' ELSE 'ambiguous' END AS status,
       if(n_candidates = 1, min(e.topic), NULL) AS topic,
       if(n_candidates = 1, min(e."partition"), NULL) AS "partition"
FROM stored s LEFT JOIN expected e
  ON e.folder = s.folder AND e."offset" = s."offset" AND e.flat_text IS NOT DISTINCT FROM s.value
GROUP BY s.folder, s."offset", s.value
"""


def flat_topic_classifier(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Predict the source topic of each row in folders shared by multiple topics."""
    path = resolve_output_path(spark, target, "separated")
    return topic_classifier.separate_topics(
        *_load_flat_archive_tables(spark, folder), path
    ).predictions


def flat_topic_accuracy(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Evaluate the topic classifier's accuracy on held-out rows for each shared folder."""
    path = resolve_output_path(spark, target, "separated")
    return topic_classifier.separate_topics(
        *_load_flat_archive_tables(spark, folder), path
    ).accuracy


def csv_loss_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the payloads per topic that would not round-trip unchanged through a flat archive."""
    return flat_audit.audit_data_loss(Tables(spark, folder)["topic_records"])


CSV_LOSS_AUDIT_SQL = rf"""{WITH_VIEWS},
harms AS (
    SELECT topic, value, value IS NOT NULL AND try(decode(value)) IS NULL AS bad_bytes,
           regexp_matches(text, '^[\x00-\x20]|[\x00-\x20]$') AS trimmed,
           NOT regexp_matches(text, '[^\x00-\x20]') AS nulled,
           regexp_matches(flat_text, '[\r\n]') AS split
    FROM records)
SELECT topic, count(*) AS n_records, count(*) - count(value) AS n_null,
       count(*) FILTER (bad_bytes) AS n_bad_bytes, count(*) FILTER (trimmed) AS n_trimmed,
       count(*) FILTER (nulled) AS n_nulled, count(*) FILTER (split) AS n_split,
       count(*) FILTER (bad_bytes OR trimmed OR nulled OR split) AS n_harmed
FROM harms GROUP BY topic
"""


def _load_flat_archive_tables(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    tables = Tables(spark, folder)
    return tables["flat_files"], tables["ingest_jobs"], tables["topic_records"]
