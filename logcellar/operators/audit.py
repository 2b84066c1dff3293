"""Consistency checks for a partitioned archive and reconciliation against the log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    crc32,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    sha2,
    shiftright,
    when,
    zeroifnull,
)

from logcellar.frames import broadcast_if_small, materialize
from logcellar.functions import bits
from logcellar.functions.clock import add_hours, utc_day
from logcellar.functions.text import byte_length, fingerprint
from logcellar.operators import offset_sets
from logcellar.operators.records import select_payloads, filter_valid_offsets
from logcellar.operators.resume import with_end_offsets
from logcellar.operators.scans import PrefixScan
from logcellar.schemas import PARTITION_KEY_COLUMNS, RECORD_KEY_COLUMNS
from logcellar.skew import repeat_rows
from logcellar.sources.positions import (
    collect_positions,
    get_next_offsets,
    create_positions_df,
    seek,
)

_SAMPLE_BLOCK_BITS = 22


def reconcile(log: DataFrame, archive: DataFrame) -> DataFrame:
    """Return log records `missing` from the archive and archive rows that are `extra`.

    Each log record matches one archive row with the same key and value, so the result is empty
    only if the archive contains every record exactly once and nothing else. Both sides are
    compared in a single aggregation.
    """
    match_columns = [*RECORD_KEY_COLUMNS, "value"]
    combined = select_payloads(log).select(
        *match_columns, lit(1).alias("due"), lit(0).alias("stored")
    )
    combined = combined.union(archive.select(*match_columns, lit(0), lit(1)))
    return list_issues(
        combined.groupBy(*match_columns).agg(
            (F.sum("stored") - F.max("due")).alias("surplus")
        )
    )


def list_issues(count_diffs: DataFrame) -> DataFrame:
    """Repeat each row `abs(surplus)` times, with `issue` extra if positive, missing if negative."""
    surplus = col("surplus")
    issue = when(surplus > 0, "extra").otherwise("missing")
    repeated = repeat_rows(count_diffs.filter(surplus != 0), F.abs(surplus))
    return repeated.withColumn("issue", issue).drop("surplus")


def compute_lag(log: DataFrame, archive: DataFrame, partitions: DataFrame) -> DataFrame:
    """Compute archive lag per partition in offsets, records, bytes and age.

    Payloads are read only from the archive's next offset onwards.
    """
    resume_offsets = partitions.join(
        get_next_offsets(archive), PARTITION_KEY_COLUMNS, "left"
    )
    positions = collect_positions(
        resume_offsets.withColumn(
            "next_offset", coalesce("next_offset", "log_start_offset")
        )
    )
    pending = (
        seek(log, positions, keep_unlisted=False)
        .select(
            *RECORD_KEY_COLUMNS, "timestamp", byte_length(col("value")).alias("n_bytes")
        )
        .distinct()
        .groupBy(*PARTITION_KEY_COLUMNS)
        .agg(
            count("*").alias("n_pending"),
            F.sum("n_bytes").alias("pending_bytes"),
            F.min("timestamp").alias("oldest_pending"),
        )
    )
    return (
        with_end_offsets(partitions, log)
        .join(create_positions_df(log.sparkSession, positions), PARTITION_KEY_COLUMNS)
        .join(pending, PARTITION_KEY_COLUMNS, "left")
        .select(
            *PARTITION_KEY_COLUMNS,
            "end_offset",
            "next_offset",
            (col("end_offset") - col("next_offset")).alias("offset_lag"),
            zeroifnull("n_pending").alias("n_pending"),
            zeroifnull("pending_bytes").alias("pending_bytes"),
            "oldest_pending",
        )
    )


def find_offset_gaps(log: DataFrame, archive: DataFrame) -> DataFrame:
    """Return the gaps between archived offsets, with the number of log records in each.

    To avoid a range join, each bitmap word emits a segment before each run of archived offsets,
    plus a trailing segment, keyed by the preceding archived offset. A regular aggregation then
    merges the segments of each gap, regardless of its width.
    """
    word = col("word")
    archived = col("archived")
    bit = col("bit")
    words = PrefixScan.along_partitions("word").max_before(
        materialize(offset_sets.align_bitmaps(log, archive), "offset-words"),
        bits.offset_at(word, bits.highest_bit(archived)),
        "archived_before",
    )
    at_word_end = bit == bits.WORD_SIZE
    segment_ends = words.withColumn(
        "bit", explode(sequence(lit(0), lit(bits.WORD_SIZE)))
    ).filter(at_word_end | bits.has_bit(bits.run_starts(archived), bit))

    previous_bit = bits.highest_bit(bits.bits_below(archived, bit))
    unarchived_mask = bits.bits_below(bits.clear_bits(col("logged"), archived), bit)
    segment_mask = bits.clear_bits(
        unarchived_mask, bits.bits_below(unarchived_mask, zeroifnull(previous_bit))
    )
    segments = segment_ends.select(
        *PARTITION_KEY_COLUMNS,
        (coalesce(bits.offset_at(word, previous_bit), "archived_before") + 1).alias(
            "gap_first"
        ),
        when(~at_word_end, bits.offset_at(word, bit) - 1).alias("gap_last"),
        bit_count(segment_mask).alias("n_in_log"),
    )
    return (
        segments.groupBy(*PARTITION_KEY_COLUMNS, "gap_first")
        .agg(F.max("gap_last").alias("gap_last"), F.sum("n_in_log").alias("n_in_log"))
        .filter(col("gap_last") >= col("gap_first"))
    )


def find_duplicates(archive: DataFrame) -> DataFrame:
    """Return records archived more than once; `n_values` > 1 indicates conflicting values.

    A first pass finds duplicates by offset alone, so values are compared only for those records.
    """
    counts = filter_valid_offsets(archive).groupBy(*RECORD_KEY_COLUMNS).count()
    duplicate_bitmap = materialize(
        offset_sets.to_bitmap(counts.filter(col("count") > 1)), "repeated"
    )
    duplicates = offset_sets.filter_in_bitmap(
        archive.select(
            *RECORD_KEY_COLUMNS, "file_id", fingerprint(col("value")).alias("value")
        ),
        duplicate_bitmap,
    )
    return duplicates.groupBy(*RECORD_KEY_COLUMNS).agg(
        count("*").alias("n_copies"),
        count_distinct("file_id").alias("n_files"),
        F.min("file_id").alias("first_file_id"),
        (count_distinct("value") + F.max(col("value").isNull().cast("int"))).alias(
            "n_values"
        ),
    )


def retention_risk(
    log: DataFrame, archive: DataFrame, partitions: DataFrame
) -> DataFrame:
    """Group the unarchived records by the UTC day on which the broker will delete them."""
    retention = partitions.filter(
        (col("cleanup_policy") == "delete") & col("retention_hours").isNotNull()
    ).select(*PARTITION_KEY_COLUMNS, "retention_hours")
    expiry_date = utc_day(add_hours(col("timestamp"), col("retention_hours")))
    expiring_records = log.join(
        broadcast_if_small(retention), PARTITION_KEY_COLUMNS
    ).select(
        *RECORD_KEY_COLUMNS,
        expiry_date.alias("expires_on"),
        byte_length(col("value")).alias("n_bytes"),
    )
    unarchived_bitmap = materialize(
        offset_sets.unarchived(expiring_records, archive), "unarchived"
    )
    return (
        offset_sets.filter_in_bitmap(expiring_records, unarchived_bitmap)
        .distinct()
        .groupBy(*PARTITION_KEY_COLUMNS, "expires_on")
        .agg(
            count("*").alias("n_records"),
            F.sum("n_bytes").alias("n_bytes"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
        )
    )


def compare_block_checksums(
    log: DataFrame, archive: DataFrame, block_size: int = 100
) -> DataFrame:
    """Compare row counts and CRC-32 sums between the log and the archive, per offset block.

    The sums are independent of row order and file layout. Only checksums are shuffled, not payloads.
    """
    text = concat_ws(",", col("offset").cast("string"), "value")
    checksum = crc32(text.cast("binary"))
    log_checksums = (
        select_payloads(log)
        .select(*RECORD_KEY_COLUMNS, checksum.alias("logged"))
        .distinct()
    )
    archive_checksums = filter_valid_offsets(archive).select(
        *RECORD_KEY_COLUMNS, checksum.alias("archived")
    )
    block_start = col("offset") - pmod("offset", lit(block_size))
    is_match = (col("n_log") == col("n_archive")) & (
        col("log_sum") == col("archive_sum")
    )
    return (
        log_checksums.unionByName(archive_checksums, allowMissingColumns=True)
        .groupBy(*PARTITION_KEY_COLUMNS, block_start.alias("block_start"))
        .agg(
            count("logged").alias("n_log"),
            zeroifnull(F.sum("logged")).alias("log_sum"),
            count("archived").alias("n_archive"),
            zeroifnull(F.sum("archived")).alias("archive_sum"),
        )
        .withColumn("same", is_match)
    )


def spot_check(
    log: DataFrame, archive: DataFrame, per_partition: int = 20
) -> DataFrame:
    """Sample each log partition and count each record's archived copies and matching values.

    Sampling is deterministic: it takes the records with the lowest SHA-256 of their record key,
    first per offset block and then per partition. Payloads are fetched only for the final sample.
    """
    record_key = concat_ws(
        "/", *(col(name).cast("string") for name in RECORD_KEY_COLUMNS)
    )
    records = offset_sets.to_offsets(offset_sets.to_bitmap(log)).select(
        *RECORD_KEY_COLUMNS
    )
    for window_keys in (
        [*PARTITION_KEY_COLUMNS, shiftright("offset", _SAMPLE_BLOCK_BITS)],
        PARTITION_KEY_COLUMNS,
    ):
        hash_rank = row_number().over(
            Window.partitionBy(*window_keys).orderBy(sha2(record_key, 256))
        )
        records = records.withColumn("draw", hash_rank).filter(
            col("draw") <= per_partition
        )
    sample = broadcast_if_small(records.select(*RECORD_KEY_COLUMNS))
    copy_counts = (
        archive.join(sample, RECORD_KEY_COLUMNS, "left_semi")
        .groupBy(*RECORD_KEY_COLUMNS, col("value").alias("stored"))
        .count()
    )
    is_match = col("stored").eqNullSafe(col("value"))
    return (
        select_payloads(log.join(sample, RECORD_KEY_COLUMNS, "left_semi"))
        .distinct()
        .join(copy_counts, RECORD_KEY_COLUMNS, "left")
        .groupBy(*RECORD_KEY_COLUMNS, "value")
        .agg(
            _count_copies(lit(True)).alias("n_copies"),
            _count_copies(is_match).alias("n_equal"),
        )
    )


def _count_copies(condition: Column) -> Column:
    return zeroifnull(F.sum(when(condition, col("count"))))
