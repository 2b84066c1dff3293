"""Repair, compaction and retention jobs for a partitioned archive.

No job modifies or deletes an existing file. `backfill` only appends files, and `expire` only adds
a list of retired files. The others write to a new `target` folder, so the old archive stays
readable until cutover.
"""

from __future__ import annotations

import re
import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, max_by, when

from logcellar.frames import (
    broadcast_if_small,
    materialize,
    materialize_with_count,
    save_table,
)
from logcellar.functions import bits
from logcellar.functions.clock import floor_div
from logcellar.functions.text import completeness_sort_key, fingerprint
from logcellar.operators import offset_sets
from logcellar.operators.files import expiry_actions
from logcellar.operators.records import select_payloads, filter_valid_offsets
from logcellar.schemas import PARTITION_KEY_COLUMNS, RECORD_KEY_COLUMNS
from logcellar.skew import join_lookup
from logcellar.sources.partitioned_archive import PartitionedArchive
from logcellar.sources.staging import recover_committed_appends
from logcellar.storage import Folder, escape_glob

# Output subfolders under a job's target path.
ARCHIVE_DIR = "archive"
QUARANTINE_DIR = "quarantine"
DROPPED_FILES_DIR = "dropped_files"
RESTORED_LOG_DIR = "log"
OFFSET_MAP_DIR = "offset_map"


def backfill(log: DataFrame, archive: PartitionedArchive) -> DataFrame:
    """Append and return the records that were skipped by restarts.

    Only gaps below a partition's highest archived offset are filled, so resume positions do not
    change. The archive is read once, and only the missing records' payloads are shuffled.
    """
    recover_committed_appends(archive.folder)
    word, archived = col("word"), col("archived")
    words = materialize(offset_sets.align_bitmaps(log, archive.read()), "offset-words")
    max_offsets = (
        words.filter(archived != 0)
        .groupBy(*PARTITION_KEY_COLUMNS)
        .agg(F.max(bits.offset_at(word, bits.highest_bit(archived))).alias("highest"))
    )
    bits_before_end = col("highest") - bits.offset_at(word, lit(0))
    gap_bitmap = (
        words.join(broadcast_if_small(max_offsets), PARTITION_KEY_COLUMNS)
        .filter(bits_before_end > 0)
        .withColumn(
            "mask",
            bits.bits_below(bits.clear_bits(col("logged"), archived), bits_before_end),
        )
        .filter(col("mask") != 0)
        .select(*offset_sets.WORD, "mask")
    )
    skipped = select_payloads(
        offset_sets.filter_in_bitmap(log, materialize(gap_bitmap, "holes"))
    ).distinct()
    skipped, n_skipped = materialize_with_count(skipped, "skipped-records")
    if n_skipped:
        archive.append(skipped)
    return skipped


def merge_log(log: DataFrame, archive: DataFrame) -> DataFrame:
    """Merge the log and the archive into one row per record, preferring the log's value.

    `action` is inserted, updated, confirmed, or kept (for records no longer in the log).
    """
    sort_key = completeness_sort_key(col("value"))
    stored = col("stored")
    combined = select_payloads(log).select(
        *RECORD_KEY_COLUMNS, sort_key.alias("logged")
    )
    combined = combined.unionByName(
        filter_valid_offsets(archive).select(
            *RECORD_KEY_COLUMNS, sort_key.alias("stored")
        ),
        allowMissingColumns=True,
    )
    records = combined.groupBy(*RECORD_KEY_COLUMNS).agg(
        F.max("logged").alias("logged"),
        F.max(stored).alias("best"),
        F.min(stored).alias("worst"),
        count(stored).alias("n_copies"),
    )
    logged = col("logged")
    most_complete = col("best")
    least_complete = col("worst")
    action = (
        when(logged.isNull(), "kept")
        .when(most_complete.isNull(), "inserted")
        .when((most_complete == logged) & (least_complete == logged), "confirmed")
        .otherwise("updated")
    )
    merged_value = coalesce(logged, most_complete)["value"]
    return records.select(
        *RECORD_KEY_COLUMNS,
        merged_value.alias("value"),
        action.alias("action"),
        "n_copies",
    )


def repair(log: DataFrame, archive: DataFrame, target: str) -> DataFrame:
    """Write the result of `merge_log` to a new archive and read it back, including `action`."""
    _quarantine_unreadable(archive, target)
    repaired = PartitionedArchive(
        log.sparkSession,
        f"{target}/{ARCHIVE_DIR}",
        notes="action STRING, n_copies BIGINT",
    )
    return repaired.create(merge_log(log, archive), unique=True).read()


def compact(
    archive: DataFrame, target: str, rows_per_file: int = 2000
) -> PartitionedArchive:
    """Rewrite the most complete copy of each record into files of equal row count, in offset order.

    Rows are assigned to tasks on file boundaries, so starting a new file every `rows_per_file`
    sorted rows yields non-overlapping files while large partitions are still written in parallel.
    The metadata column `file_no` is the index of the row's file within its partition.
    """
    _quarantine_unreadable(archive, target)
    ranked = offset_sets.deduplicate_and_rank(archive, multiple=rows_per_file)
    numbered = ranked.withColumn("file_no", floor_div(col("rank"), rows_per_file))
    compacted = PartitionedArchive(
        archive.sparkSession, f"{target}/{ARCHIVE_DIR}", "file_no BIGINT"
    )
    return compacted.create_as_arranged(numbered, rows_per_file)


def expire(archive: PartitionedArchive, retention_hours: int = 168) -> DataFrame:
    """Mark an archive's expired files as retired and return the result of `expiry_actions`.

    No file is rewritten, and every partition keeps its highest offset.
    """
    recover_committed_appends(archive.folder)
    actions = expiry_actions(archive.rows_by_file(), archive.listing(), retention_hours)
    actions = materialize(actions, "expiry-actions")
    archive.retire(actions.filter(col("action") == "dropped"))
    return actions


def store_unexpired(
    archive: DataFrame, listing: DataFrame, target: str, retention_hours: int = 168
) -> DataFrame:
    """Apply retention like `expire` to an archive given as DataFrames, writing it to `target`.

    Rows from retained and unlisted files are written without a shuffle. The list of dropped files
    is saved alongside them.
    """
    actions = materialize(
        expiry_actions(archive, listing, retention_hours), "expiry-actions"
    )
    dropped_files = save_table(
        actions.filter(col("action") == "dropped"), f"{target}/{DROPPED_FILES_DIR}"
    )
    retained_rows = join_lookup(
        archive, dropped_files.select("file_id"), ["file_id"], "left_anti"
    )
    target_archive = PartitionedArchive(
        archive.sparkSession, f"{target}/{ARCHIVE_DIR}", "file_id BIGINT"
    )
    target_archive.create_as_arranged(retained_rows)
    return actions


def purge_tombstoned_keys(
    log: DataFrame, archive: DataFrame, target: str
) -> PartitionedArchive:
    """Rewrite the archive with the payloads of tombstoned keys set to null.

    A key is tombstoned in a partition if its latest record there has a null value. All rows are
    retained, so counts and resume positions do not change. The metadata column `action` is erased,
    kept, or untraced (the row's key can no longer be looked up in the log). Erasure is complete
    only after the old archive is deleted.
    """
    keyed_records = log.filter("key IS NOT NULL").withColumn(
        "key", fingerprint(col("key"))
    )
    key_columns = [*PARTITION_KEY_COLUMNS, "key"]
    is_tombstoned = max_by(isnull("value"), "offset").alias("is_deleted")
    tombstoned_keys = materialize(
        keyed_records.groupBy(*key_columns).agg(is_tombstoned).filter("is_deleted"),
        "deleted-keys",
    )
    records_to_purge = join_lookup(
        keyed_records.select(*key_columns, "offset"),
        tombstoned_keys,
        key_columns,
        "inner",
    )
    words = (
        log.select(*RECORD_KEY_COLUMNS, lit(False).alias("is_deleted"))
        .unionByName(records_to_purge.drop("key"))
        .groupBy(*PARTITION_KEY_COLUMNS, offset_sets.word_column())
        .agg(
            offset_sets.mask_where().alias("logged"),
            offset_sets.mask_where(col("is_deleted")).alias("erased"),
        )
    )
    archive_rows = archive.select(
        *RECORD_KEY_COLUMNS, "value", offset_sets.word_column()
    )
    with_masks = join_lookup(
        archive_rows, materialize(words, "erased-offsets"), offset_sets.WORD, "left"
    )
    is_logged, is_erased = (
        bits.offset_mask(col("offset")).bitwiseAND(col(mask)) != 0
        for mask in ("logged", "erased")
    )
    purged = with_masks.withColumns(
        {
            "value": when(is_erased, None).otherwise(col("value")),
            "action": when(is_erased, "erased")
            .when(is_logged, "kept")
            .otherwise("untraced"),
        }
    )
    target_archive = PartitionedArchive(
        log.sparkSession, f"{target}/{ARCHIVE_DIR}", "action STRING"
    )
    return target_archive.create_as_arranged(purged)


def restore_topics(archive: DataFrame, target: str) -> DataFrame:
    """Rebuild a log for a new broker, with contiguous offsets starting at 0.

    Writes the log and the `old_offset` to `new_offset` mapping, and returns the mapping with each
    record's binary value. Keys and timestamps are null because they were never archived. File
    modification times increase with offset, so a `FileLog` delivers every partition in order even
    when reading one file at a time.
    """
    spark = archive.sparkSession
    restored = offset_sets.deduplicate_and_rank(archive).select(
        *PARTITION_KEY_COLUMNS,
        col("rank").alias("offset"),
        lit(None).cast("binary").alias("key"),
        col("value").cast("binary").alias("value"),
        lit(None).cast("timestamp").alias("timestamp"),
        col("offset").alias("old_offset"),
        "lot",
    )
    log_folder = Folder(spark, f"{target}/{RESTORED_LOG_DIR}")
    restored.sortWithinPartitions("lot", *RECORD_KEY_COLUMNS).write.partitionBy(
        "lot"
    ).parquet(log_folder.path)
    bucket_by_file = {
        name: int(re.match(r"lot=(\d+)", name)[1])
        for name, _ in log_folder.glob("lot=*/part-*")
    }
    base_mtime = int(time.time()) - max(bucket_by_file.values(), default=0)
    for name, bucket in bucket_by_file.items():
        log_folder.set_time(name, base_mtime + bucket)

    written_log = spark.read.schema(restored.schema).parquet(
        escape_glob(log_folder.path)
    )
    offset_map = written_log.select(
        *PARTITION_KEY_COLUMNS, "old_offset", col("offset").alias("new_offset"), "value"
    )
    save_table(offset_map.drop("value"), f"{target}/{OFFSET_MAP_DIR}")
    return offset_map


def _quarantine_unreadable(archive: DataFrame, target: str) -> None:
    archive.filter(col("offset").isNull()).write.parquet(f"{target}/{QUARANTINE_DIR}")
