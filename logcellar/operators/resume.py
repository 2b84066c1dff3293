"""Compute and validate the offsets to resume reading from."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    lit,
    min_by,
    when,
    zeroifnull,
)

from logcellar.frames import broadcast_if_small, materialize
from logcellar.functions import bits
from logcellar.functions.clock import utc_day
from logcellar.operators.offset_sets import align_bitmaps
from logcellar.schemas import PARTITION_KEY_COLUMNS
from logcellar.sources import flat_format
from logcellar.sources.positions import Reset, get_next_offsets


def with_end_offsets(partitions: DataFrame, log: DataFrame) -> DataFrame:
    """Add `end_offset` to the broker's partitions, using `log_start_offset` for empty ones."""
    end_offsets = partitions.join(
        get_next_offsets(log, "end_offset"), PARTITION_KEY_COLUMNS, "left"
    )
    return end_offsets.withColumn(
        "end_offset", coalesce("end_offset", "log_start_offset")
    )


def resume_by_row_count(
    jobs: DataFrame, files: DataFrame, partition: int = 0
) -> DataFrame:
    """Return each job's resume offset for a flat archive: the record count of its folder.

    The topic and `partition` only label the result, since flat files store neither. A folder
    that is missing or has no records is a `cold_start` at offset 0.
    """
    counts = (
        flat_format.filter_visible_files(files)
        .groupBy("folder")
        .agg(F.sum(flat_format.count_records(col("content"))).alias("n_records"))
    )
    next_offset = zeroifnull("n_records")
    return (
        _filter_valid_jobs(jobs)
        .join(counts, "folder", "left")
        .select(
            "job_id",
            "topic",
            lit(partition).alias("partition"),
            next_offset.alias("next_offset"),
            (next_offset == 0).alias("cold_start"),
        )
    )


def find_cold_starts(
    jobs: DataFrame, files: DataFrame, partitions: DataFrame, partition: int = 0
) -> DataFrame:
    """Return the jobs that will start at offset 0 because their folder has no records yet.

    `status` indicates whether the broker can serve offset 0: `ok`, `expired`, or `unknown` partition.
    """
    start = col("log_start_offset")
    status = when(start.isNull(), "unknown").when(start > 0, "expired").otherwise("ok")
    return (
        _filter_valid_jobs(jobs)
        .join(flat_format.get_non_empty_folders(files), "folder", "left_anti")
        .withColumns({"partition": lit(partition), "next_offset": lit(0).cast("long")})
        .join(partitions, PARTITION_KEY_COLUMNS, "left")
        .select("job_id", *PARTITION_KEY_COLUMNS, "next_offset", status.alias("status"))
    )


def _filter_valid_jobs(jobs: DataFrame) -> DataFrame:
    return jobs.filter((col("folder") != "") & (col("topic") != ""))


def resume_at_first_missing(log: DataFrame, archive: DataFrame) -> DataFrame:
    """Return the highest offset each log partition can resume from without data loss.

    `n_missing` counts the records missing from the archive, and `n_again` the archived records
    that a restart at `next_offset` would duplicate.
    """
    word = col("word")
    logged = col("logged")
    archived = col("archived")
    bitmaps = materialize(
        align_bitmaps(log, archive).filter(logged != 0), "offset-words"
    )
    missing_mask = bits.clear_bits(logged, archived)
    resume_offsets = bitmaps.groupBy(*PARTITION_KEY_COLUMNS).agg(
        coalesce(
            F.min(bits.offset_at(word, bits.lowest_bit(missing_mask))),
            F.max(bits.offset_at(word, bits.highest_bit(logged))) + 1,
        ).alias("next_offset")
    )
    overlap_mask = logged.bitwiseAND(archived)
    first_bit = greatest(col("next_offset") - bits.offset_at(word, lit(0)), lit(0))
    duplicate_mask = bits.clear_bits(
        overlap_mask, bits.bits_below(overlap_mask, first_bit)
    )
    return (
        bitmaps.join(broadcast_if_small(resume_offsets), PARTITION_KEY_COLUMNS)
        .groupBy(*PARTITION_KEY_COLUMNS, "next_offset")
        .agg(
            F.sum(bit_count(missing_mask)).alias("n_missing"),
            F.sum(bit_count(duplicate_mask)).alias("n_again"),
        )
    )


def fill_missing_positions(
    positions: DataFrame, partitions: DataFrame, log: DataFrame, rules: Sequence[Reset]
) -> DataFrame:
    """Return a position per broker partition and reset rule, applying the rule where none is listed.

    Listed positions are kept even if out of range; use `check_positions` to detect those.
    """
    rule = col("reset_rule")
    fallback = when(rule == Reset.LATEST.value, col("end_offset")).when(
        rule == Reset.EARLIEST.value, col("log_start_offset")
    )
    return (
        with_end_offsets(partitions, log)
        .join(positions, PARTITION_KEY_COLUMNS, "left")
        .withColumn("reset_rule", explode(lit([rule.value for rule in rules])))
        .select(
            *PARTITION_KEY_COLUMNS,
            "reset_rule",
            col("next_offset").isNotNull().alias("listed"),
            coalesce("next_offset", fallback).alias("next_offset"),
        )
    )


def check_positions(
    positions: DataFrame, partitions: DataFrame, log: DataFrame
) -> DataFrame:
    """Mark each position `unknown`, `expired`, `ahead` or `ok`, with its distance from the valid range."""
    position = col("next_offset")
    start = col("log_start_offset")
    end = col("end_offset")
    status = (
        when(start.isNull(), "unknown")
        .when(position < start, "expired")
        .when(position > end, "ahead")
        .otherwise("ok")
    )
    distance = (
        when(position < start, start - position)
        .when(position > end, position - end)
        .when(start.isNotNull(), 0)
    )
    return positions.join(
        with_end_offsets(partitions, log), PARTITION_KEY_COLUMNS, "left"
    ).select(
        *PARTITION_KEY_COLUMNS,
        position,
        start,
        end,
        status.alias("status"),
        distance.alias("distance"),
    )


def positions_by_day(log: DataFrame) -> DataFrame:
    """Return, for each UTC day of a topic, the partition start offsets that cover all its records.

    Producer timestamps are not monotonic in offset, so a day starts at the lowest offset timestamped
    on or after that day. The log is scanned once; later steps use one row per partition and day.
    """
    daily_offsets = materialize(
        log.groupBy(*PARTITION_KEY_COLUMNS, utc_day(col("timestamp")).alias("day")).agg(
            F.min("offset").alias("offset"),
            min_by("timestamp", "offset").alias("timestamp"),
        ),
        "daily-offsets",
    )
    days = (
        daily_offsets.select("topic", "day").filter(col("day").isNotNull()).distinct()
    )
    date_spine = (
        daily_offsets.select(*PARTITION_KEY_COLUMNS).distinct().join(days, "topic")
    )
    on_or_after_window = Window.partitionBy(*PARTITION_KEY_COLUMNS).orderBy(desc("day"))
    return date_spine.join(
        daily_offsets, [*PARTITION_KEY_COLUMNS, "day"], "left"
    ).select(
        *PARTITION_KEY_COLUMNS,
        "day",
        F.min("offset").over(on_or_after_window).alias("start_offset"),
        min_by("timestamp", "offset").over(on_or_after_window).alias("start_timestamp"),
    )
