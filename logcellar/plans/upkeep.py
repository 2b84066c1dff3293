"""Jobs that repair, maintain and replay the partitioned archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logcellar.frames import save_table
from logcellar.operators import files, maintenance, replay
from logcellar.plans.sql import WITH_VIEWS
from logcellar.sources.partitioned_archive import PartitionedArchive
from logcellar.sources.tables import Tables
from logcellar.storage import resolve_output_path, scratch_folder


def archive_backfill(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Archive `archive_rows`, backfill offset gaps from the log, and return the appended rows."""
    tables = Tables(spark, folder)
    path = resolve_output_path(spark, target, "archive")
    archive = PartitionedArchive(spark, path).create(tables["archive_rows"])
    return maintenance.backfill(tables["topic_records"], archive)


ARCHIVE_BACKFILL_SQL = f"""{WITH_VIEWS}
SELECT topic, "partition", "offset", text AS value
FROM records ANTI JOIN archive_rows USING (topic, "partition", "offset")
JOIN archive_ends USING (topic, "partition") WHERE "offset" < next_offset
"""


def archive_repair_merge(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Upsert the log into the archive and return the new archive with each row's merge action."""
    tables = Tables(spark, folder)
    return maintenance.repair(
        tables["topic_records"],
        tables["archive_rows"],
        resolve_output_path(spark, target, "repaired"),
    )


ARCHIVE_REPAIR_MERGE_SQL = f"""{WITH_VIEWS}
SELECT topic, "partition", "offset", text AS value,
       CASE WHEN count(file_id) = 0 THEN 'inserted'
            WHEN bool_or(a.value IS DISTINCT FROM text) THEN 'updated'
            ELSE 'confirmed' END AS action,
       count(file_id) AS n_copies
FROM records LEFT JOIN archive_rows a USING (topic, "partition", "offset")
GROUP BY topic, "partition", "offset", text
UNION ALL
SELECT topic, "partition", "offset", b.value, 'kept', count(*)
FROM best_copies b ANTI JOIN records USING (topic, "partition", "offset")
JOIN archive_rows USING (topic, "partition", "offset")
GROUP BY ALL
"""


def archive_compaction(
    spark: SparkSession,
    folder: str,
    rows_per_file: int = 2000,
    target: str | None = None,
) -> DataFrame:
    """Deduplicate and compact the archive into files sorted by offset, and return the result."""
    archive_df = Tables(spark, folder)["archive_rows"]
    path = resolve_output_path(spark, target, "compacted")
    return maintenance.compact(archive_df, path, rows_per_file).read()


ARCHIVE_COMPACTION_SQL = f"""{WITH_VIEWS}
SELECT topic, "partition", "offset", value, rank // 2000 AS file_no FROM best_copies
"""


def archive_file_index(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write and return an index of each archive file's offset range."""
    tables = Tables(spark, folder)
    index_df = files.build_file_index(tables["archive_rows"], tables["archive_files"])
    return save_table(index_df, resolve_output_path(spark, target, "file-index"))


ARCHIVE_FILE_INDEX_SQL = """
SELECT file_id, f.file_id IS NOT NULL AS listed, f.topic, f."partition", size_bytes,
       count(r.file_id) AS n_rows, count(r.file_id) - count("offset") AS n_unreadable,
       count(DISTINCT "offset") AS n_offsets, min("offset") AS first_offset,
       max("offset") AS last_offset
FROM archive_files f FULL JOIN archive_rows r USING (file_id) GROUP BY ALL
"""


def archive_overlap_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group files that overlap due to restarts, so each group can be deduplicated independently."""
    return files.group_overlapping_files(Tables(spark, folder)["archive_rows"])


ARCHIVE_OVERLAP_GROUPS_SQL = """
WITH RECURSIVE links AS (
    SELECT DISTINCT a.file_id AS a, b.file_id AS b
    FROM archive_rows a JOIN archive_rows b USING (topic, "partition", "offset")),
reach(file_id, other) AS (
    SELECT DISTINCT file_id, file_id FROM archive_rows
    UNION
    SELECT file_id, b FROM reach JOIN links ON a = other)
SELECT file_id, min(other) AS group_id, count(*) AS n_files FROM reach GROUP BY ALL
"""


def archive_expire_files(
    spark: SparkSession, folder: str, keep_hours: int = 168, target: str | None = None
) -> DataFrame:
    """Write the archive without expired files, keeping resume offsets; return per-file actions."""
    tables = Tables(spark, folder)
    archive_df = tables["archive_rows"]
    files_df = tables["archive_files"]
    path = resolve_output_path(spark, target, "unexpired")
    actions_df = maintenance.store_unexpired(archive_df, files_df, path, keep_hours)
    return actions_df.select("file_id", "action", "n_rows")


ARCHIVE_EXPIRE_FILES_SQL = f"""{WITH_VIEWS},
last_files AS (
    SELECT file_id FROM archive_rows JOIN archive_ends USING (topic, "partition")
    WHERE "offset" = next_offset - 1)
SELECT file_id,
       CASE WHEN epoch_us(modified_at) >= epoch_us(max(modified_at) OVER ()) - 168 * 3600000000
                THEN 'kept'
            WHEN file_id IN (FROM last_files) THEN 'pinned' ELSE 'dropped' END AS action,
       (SELECT count(*) FROM archive_rows r WHERE r.file_id = f.file_id) AS n_rows
FROM archive_files f
"""


def archive_erase_deleted_keys(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Archive `archive_rows`, purge payloads of tombstoned keys, and return rows with their action.

    The superseded files are deleted as soon as the new ones are fully written.
    """
    tables = Tables(spark, folder)
    path = resolve_output_path(spark, target, "erased")
    with scratch_folder(spark) as staging_dir:
        archive = PartitionedArchive(spark, staging_dir.path).create(
            tables["archive_rows"]
        )
        return maintenance.purge_tombstoned_keys(
            tables["topic_records"], archive.read(), path
        ).read()


ARCHIVE_ERASE_DELETED_KEYS_SQL = f"""{WITH_VIEWS},
traced AS (
    SELECT topic, "partition", "offset", key IS NOT NULL AND first_value(value IS NULL)
               OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) AS erased
    FROM records)
SELECT topic, "partition", "offset", if(erased, NULL, value) AS value,
       CASE WHEN erased THEN 'erased' WHEN NOT erased THEN 'kept' ELSE 'untraced' END AS action
FROM archive_rows LEFT JOIN traced USING (topic, "partition", "offset")
"""


def archive_replay_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Replay each offset range in `replay_requests` from the archive."""
    tables = Tables(spark, folder)
    return replay.replay(tables["replay_requests"], tables["archive_rows"])


ARCHIVE_REPLAY_RANGES_SQL = f"""{WITH_VIEWS}
SELECT request_id, topic, "partition", "offset", value
FROM replay_requests JOIN best_copies USING (topic, "partition")
WHERE "offset" >= from_offset AND "offset" < until_offset
"""


def topic_restore(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Restore the archived topics with contiguous offsets from 0 and map old offsets to new."""
    archive_df = Tables(spark, folder)["archive_rows"]
    return maintenance.restore_topics(
        archive_df, resolve_output_path(spark, target, "restored")
    )


TOPIC_RESTORE_SQL = f"""{WITH_VIEWS}
SELECT topic, "partition", "offset" AS old_offset, rank AS new_offset, encode(value) AS value
FROM best_copies
"""
