"""Set operations on offsets, using bitmaps of 64-bit words.

Offsets are mostly contiguous, so packing them into bitmasks before the shuffle moves up to 64
times fewer rows than `distinct` and also deduplicates them. A *bitmap* DataFrame has one row per
word, with the columns `topic`, `partition`, `word` and `mask` (see `functions.bits`).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    row_number,
    sequence,
    sort_array,
    when,
    zeroifnull,
)

from logcellar.frames import BROADCAST_ROWS
from logcellar.functions import bits
from logcellar.operators.records import deduplicate_records, filter_valid_offsets
from logcellar.operators.scans import PrefixScan
from logcellar.schemas import PARTITION_KEY_COLUMNS, RECORD_KEY_COLUMNS
from logcellar.skew import find_hot_keys, join_lookup, repartition_for_fanout

WORD = [*PARTITION_KEY_COLUMNS, "word"]

LOT_ROWS = 16_384
"""Minimum bucket size, in consecutive records, used for ranking."""


def word_column() -> Column:
    """Return the `word` grouping column: the bitmap word index of each row's offset."""
    return bits.word_index(col("offset")).alias("word")


def mask_where(condition: Column | None = None) -> Column:
    """Aggregate a word's offsets into a bitmask, optionally filtering rows by `condition`."""
    mask = bits.offset_mask(col("offset"))
    return zeroifnull(bit_or(mask if condition is None else when(condition, mask)))


def to_bitmap(df: DataFrame) -> DataFrame:
    return (
        filter_valid_offsets(df)
        .groupBy(*PARTITION_KEY_COLUMNS, word_column())
        .agg(mask_where().alias("mask"))
    )


def to_offsets(bitmap: DataFrame) -> DataFrame:
    """Explode a bitmap into one row per set bit, adding the `offset` and `bit` columns."""
    mask, bit = col("mask"), col("bit")
    candidate_bits = sequence(bits.lowest_bit(mask), bits.highest_bit(mask))
    return (
        repartition_for_fanout(bitmap)
        .withColumn("bit", explode(candidate_bits))
        .filter(bits.has_bit(mask, bit))
        .withColumn("offset", bits.offset_at(col("word"), bit))
    )


def align_bitmaps(log: DataFrame, archive: DataFrame) -> DataFrame:
    """Return the `logged` and `archived` masks for every word in the log or the archive."""
    from_log = col("from_log")
    combined = log.select(*RECORD_KEY_COLUMNS, lit(True).alias("from_log")).unionByName(
        filter_valid_offsets(archive).select(
            *RECORD_KEY_COLUMNS, lit(False).alias("from_log")
        )
    )
    return combined.groupBy(*PARTITION_KEY_COLUMNS, word_column()).agg(
        mask_where(from_log).alias("logged"), mask_where(~from_log).alias("archived")
    )


def unarchived(log: DataFrame, archive: DataFrame) -> DataFrame:
    """Return a bitmap of the offsets in the log but not in the archive."""
    return _combine_bitmaps(
        log, archive, bits.clear_bits(col("logged"), col("archived"))
    )


def shared(log: DataFrame, archive: DataFrame) -> DataFrame:
    """Return a bitmap of the offsets in both the log and the archive."""
    return _combine_bitmaps(log, archive, col("logged").bitwiseAND(col("archived")))


def _combine_bitmaps(log: DataFrame, archive: DataFrame, mask: Column) -> DataFrame:
    return (
        align_bitmaps(log, archive)
        .select(*WORD, mask.alias("mask"))
        .filter(col("mask") != 0)
    )


def filter_in_bitmap(df: DataFrame, bitmap: DataFrame) -> DataFrame:
    """Keep rows whose offset is in `bitmap`, which should already be materialized."""
    return _with_membership(df, bitmap, "inner").filter("is_member").select(*df.columns)


def filter_not_in_bitmap(df: DataFrame, bitmap: DataFrame) -> DataFrame:
    """Keep rows whose offset is not in `bitmap`, which should already be materialized."""
    return (
        _with_membership(df, bitmap, "left").filter("NOT is_member").select(*df.columns)
    )


def _with_membership(df: DataFrame, bitmap: DataFrame, how: str) -> DataFrame:
    is_member = bits.offset_mask(col("offset")).bitwiseAND(zeroifnull("mask")) != 0
    joined = join_lookup(df.select("*", word_column()), bitmap, WORD, how)
    return joined.withColumn("is_member", is_member)


def count_distinct_records(
    df: DataFrame, keys: Sequence[str], **conditions: Column
) -> DataFrame:
    """Count distinct records grouped by `keys`: the total `n_records` and one count per condition.

    The keys and conditions must evaluate identically for all duplicates of a record.
    """
    masks = {"n_records": mask_where()} | {
        name: mask_where(c) for name, c in conditions.items()
    }
    words = df.groupBy(
        *dict.fromkeys([*PARTITION_KEY_COLUMNS, *keys]), word_column()
    ).agg(*(mask.alias(name) for name, mask in masks.items()))
    return words.groupBy(*keys).agg(
        *(F.sum(bit_count(name)).alias(name) for name in masks)
    )


def summarize_offsets(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute offset statistics grouped by `keys`.

    Returns `n_rows`, `n_unreadable` (null offsets), `n_offsets` (distinct offsets),
    `first_offset` and `last_offset`.
    """
    word_stats = df.groupBy(*keys, word_column()).agg(
        count("*").alias("n_rows"),
        mask_where().alias("mask"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )
    return word_stats.groupBy(*keys).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(when(col("word").isNull(), col("n_rows")).otherwise(0)).alias(
            "n_unreadable"
        ),
        F.sum(bit_count("mask")).alias("n_offsets"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
    )


def ranks(df: DataFrame) -> DataFrame:
    """Return each distinct record key with its zero-based `rank` by offset within its partition."""
    words = PrefixScan.along_partitions("word").sum_before(
        to_bitmap(df), bit_count("mask"), "before"
    )
    rank = col("before") + bit_count(bits.bits_below(col("mask"), col("bit")))
    return to_offsets(words).select(*RECORD_KEY_COLUMNS, rank.alias("rank"))


def deduplicate_and_rank(df: DataFrame, multiple: int = 1) -> DataFrame:
    """Return the most complete copy of each record with its `rank`, shuffling payloads only once.

    Each partition is split by offset alone into buckets (the `lot` column) of equal record count,
    rounded up to a multiple of `multiple`. Each bucket is deduplicated and ranked by a single task.
    Bucket size scales with the input, so the boundaries always stay small enough to broadcast.
    """
    n_rows = df.count()
    bucket_size = multiple * math.ceil(
        max(LOT_ROWS, n_rows / BROADCAST_ROWS) / multiple
    )
    records = filter_valid_offsets(df).select(*RECORD_KEY_COLUMNS, "value")
    if (is_hot := find_hot_keys(records, RECORD_KEY_COLUMNS)) is not None:
        records = records.filter(~is_hot).union(
            deduplicate_records(records.filter(is_hot))
        )
    boundaries = (
        ranks(df)
        .filter((col("rank") > 0) & (col("rank") % bucket_size == 0))
        .groupBy(*PARTITION_KEY_COLUMNS)
        .agg(sort_array(collect_list("offset")).alias("starts"))
    )
    bucket = col("lot")
    bucketed = records.join(
        broadcast(boundaries), PARTITION_KEY_COLUMNS, "left"
    ).withColumn("lot", lit(0))
    # Binary search for the bucket index: the number of boundaries at or below the row's offset.
    for power in reversed(range((n_rows // bucket_size + 1).bit_length())):
        boundary_reached = get("starts", bucket + (2**power - 1)) <= col("offset")
        bucketed = bucketed.withColumn(
            "lot", when(boundary_reached, bucket + 2**power).otherwise(bucket)
        )
    rank_in_bucket = row_number().over(
        Window.partitionBy(*PARTITION_KEY_COLUMNS, "lot").orderBy("offset")
    )
    deduplicated = deduplicate_records(
        bucketed.repartition(*PARTITION_KEY_COLUMNS, "lot"), "lot"
    )
    return deduplicated.withColumn(
        "rank", bucket.cast("long") * bucket_size + rank_in_bucket - 1
    )
