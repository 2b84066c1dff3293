"""Profile a log's traffic to help choose batch intervals, limits and table sizes."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    collect_set,
    count_distinct,
    count_if,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_entries,
    max_by,
    octet_length,
    pmod,
    sequence,
    struct,
    try_element_at,
    unhex,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)

from logcellar.functions import clock
from logcellar.operators.offset_sets import (
    count_distinct_records,
    mask_where,
    word_column,
)
from logcellar.operators.scans import PrefixScan, block_index
from logcellar.schemas import PARTITION_KEY_COLUMNS, RECORD_KEY_COLUMNS
from logcellar.skew import estimate_frequent_items

_HLL_BITS = 14
"""HyperLogLog precision; gives distinct counts a standard error of 0.8%."""

_COUNTERS_PER_HOT_KEY = 50
"""Limits the error in a key's estimated count to a tenth of the hot-key threshold."""

_TIME_BLOCK_BITS = 12
_HOURS_PER_DAY = 24


def simulate_batch_intervals(log: DataFrame, intervals_ms: Sequence[int]) -> DataFrame:
    """Count the non-empty batches, empty batches and files each interval would produce per topic.

    Records are counted once, in time buckets (ticks) sized to the GCD of the intervals, so only
    the aggregated counts are exploded per interval.
    """
    tick_ms = math.gcd(*intervals_ms)
    tick = clock.time_bucket(col("timestamp"), tick_ms * clock.MILLISECOND)
    tick_counts = (
        _timed(log)
        .groupBy(*PARTITION_KEY_COLUMNS, tick.alias("tick"), word_column())
        .agg(bit_count(mask_where()).alias("n_rows"))
    )
    interval = col("interval_ms")
    slot = col("slot")
    batches = (
        tick_counts.withColumn(
            "interval_ms", explode(lit(list(intervals_ms)).cast("array<long>"))
        )
        .withColumn("slot", clock.floor_div(col("tick") * tick_ms, interval))
        .groupBy("topic", interval, slot)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count_distinct("partition").alias("n_files"),
        )
    )
    peak_slot = max_by(slot, struct("n_rows", -slot))
    return batches.groupBy("topic", interval).agg(
        F.count("*").alias("n_batches"),
        (F.max(slot) - F.min(slot) + 1 - F.count("*")).alias("n_empty"),
        F.sum("n_files").alias("n_files"),
        F.max("n_rows").alias("max_rows"),
        clock.time_bucket_start(peak_slot, interval * clock.MILLISECOND).alias(
            "busiest_start"
        ),
    )


def measure_lateness(log: DataFrame) -> DataFrame:
    """Measure per partition how far timestamps lag behind the maximum timestamp at lower offsets.

    Rows are shuffled once, in blocks of at most 4096 consecutive offsets, which also deduplicates them.
    Each block is scanned independently, starting from the maximum timestamp of all preceding blocks.
    """
    block_keys = [*PARTITION_KEY_COLUMNS, "block"]
    event_times = _timed(log).select(
        *RECORD_KEY_COLUMNS,
        block_index(col("offset"), _TIME_BLOCK_BITS).alias("block"),
        unix_micros("timestamp").alias("time"),
    )
    block_max_times = event_times.groupBy(*block_keys).agg(
        F.max("time").alias("latest")
    )
    records = (
        event_times.groupBy(*block_keys)
        .agg(collect_set(struct("offset", "time")).alias("records"))
        .join(
            PrefixScan.along_partitions("block").max_before(
                block_max_times, col("latest"), "carried"
            ),
            block_keys,
        )
        .select(*block_keys, "carried", inline("records"))
        .withColumn(
            "so_far",
            F.max("time").over(Window.partitionBy(*block_keys).orderBy("offset")),
        )
    )
    lateness_us = greatest("carried", "so_far") - col("time")
    return records.groupBy(*PARTITION_KEY_COLUMNS).agg(
        F.count("*").alias("n_records"),
        count_if(lateness_us > 0).alias("n_late"),
        count_if(lateness_us > clock.MINUTE).alias("n_over_minute"),
        count_if(lateness_us > clock.HOUR).alias("n_over_hour"),
        F.max(lateness_us).alias("max_late_us"),
    )


def estimate_distinct_keys(log: DataFrame) -> DataFrame:
    """Estimate each topic's daily (UTC) and cumulative distinct key counts from daily HLL sketches."""
    keyed_records = _timed(log).filter(col("key").isNotNull())
    # Hash keys first: the sketch ignores empty input, but an empty key must still be counted.
    daily_sketches = keyed_records.groupBy(
        "topic", clock.utc_day(col("timestamp")).alias("day")
    ).agg(hll_sketch_agg(xxhash64("key"), _HLL_BITS).alias("sketch"))
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("topic").orderBy("day")
    )
    return daily_sketches.select(
        "topic",
        "day",
        hll_sketch_estimate("sketch").alias("n_keys"),
        hll_sketch_estimate(cumulative_sketch).alias("n_keys_to_date"),
    )


def payload_size_quantiles(
    log: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return quantiles of the payload size per topic, with the count and the maximum.

    Quantiles are computed from a histogram, which has at most one row per possible size however
    large the log is. This is exact and cheaper than a quantile sketch.
    """
    size, n_rows = col("size"), col("n_rows")
    topic_window = Window.partitionBy("topic")
    histogram = (
        log.filter(col("value").isNotNull())
        .groupBy("topic", octet_length("value").cast("long").alias("size"))
        .agg(F.count("*").alias("n_rows"))
        .withColumn("n_up_to", F.sum(n_rows).over(topic_window.orderBy(size)))
        .withColumn("n_values", F.sum(n_rows).over(topic_window))
    )

    def compute_quantile(percentile: int) -> Column:
        reaches_percentile = col("n_up_to") * 100 >= col("n_values") * percentile
        return F.min(when(reaches_percentile, size)).alias(f"p{percentile}_bytes")

    return histogram.groupBy("topic", "n_values").agg(
        *map(compute_quantile, percentiles), F.max(size).alias("max_bytes")
    )


def find_hot_keys(log: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find all keys with at least `min_share` of a topic's keyed rows, and none below half that share.

    Only sketches are shuffled. The cutoff is midway between the two bounds, so estimation error
    cannot violate either one.
    """
    frequent_keys = estimate_frequent_items(
        log.filter(col("key").isNotNull()),
        ["topic"],
        F.hex("key"),
        n_wanted=math.ceil(2 / min_share),
        n_counters=math.ceil(_COUNTERS_PER_HOT_KEY / min_share),
    )
    return frequent_keys.filter(
        col("count") >= 0.75 * min_share * col("group_rows")
    ).select(
        "topic",
        unhex("item").alias("key"),
        col("count").alias("n_rows"),
        col("group_rows").alias("topic_rows"),
    )


def forecast_volume(log: DataFrame, history_days: int = 7) -> DataFrame:
    """Forecast each topic's hourly record counts for the log's latest day, alongside the actuals.

    The model is a level per hour of the day plus one linear trend, fitted by least squares to the
    preceding `history_days`. Every hour occurs once a day, so the fit has a closed form: the trend
    is the slope of the counts over the days, and the line passes through each hour's mean.
    """
    if history_days < 2:
        raise ValueError("a trend needs at least two days of history")
    target_day = (
        log.select(clock.time_bucket(F.max("timestamp"), clock.DAY)).first()[0] or 0
    )
    history_start = clock.time_bucket_start(
        lit(target_day - history_days).cast("long"), clock.DAY
    )
    recent_records = log.filter(col("timestamp") >= history_start).withColumns(
        {
            "day": clock.time_bucket(col("timestamp"), clock.DAY) - target_day,
            "hour": pmod(
                clock.time_bucket(col("timestamp"), clock.HOUR), lit(_HOURS_PER_DAY)
            ),
        }
    )
    day, count = col("day"), col("n_records")
    days_to_target = (history_days + 1) / 2
    history_count = when(day < 0, count).otherwise(0)
    hourly_stats = (
        count_distinct_records(recent_records, ["topic", "day", "hour"])
        .groupBy("topic", "hour")
        .agg(
            F.sum(history_count).alias("past"),
            F.sum(history_count * (day + days_to_target)).alias("moment"),
            F.sum(count - history_count).alias("actual"),
        )
    )
    day_sum_of_squares = _HOURS_PER_DAY * history_days * (history_days**2 - 1) / 12
    topic_stats = hourly_stats.groupBy("topic").agg(
        F.sum("past").alias("past"),
        (F.sum("moment") / day_sum_of_squares).alias("trend"),
        map_from_entries(collect_list(struct("hour", struct("past", "actual")))).alias(
            "hours"
        ),
    )
    all_hours = sequence(lit(0), lit(_HOURS_PER_DAY - 1)).cast("array<long>")
    observed = try_element_at("hours", col("hour"))
    predicted = (
        zeroifnull(observed["past"]) / history_days + col("trend") * days_to_target
    )
    hour_start = clock.time_bucket_start(
        col("hour") + target_day * _HOURS_PER_DAY, clock.HOUR
    )
    return (
        topic_stats.filter(col("past") > 0)
        .withColumn("hour", explode(all_hours))
        .select(
            "topic",
            hour_start.alias("hour_start"),
            greatest(predicted, lit(0.0)).alias("predicted"),
            zeroifnull(observed["actual"]).alias("actual"),
        )
    )


def _timed(log: DataFrame) -> DataFrame:
    return log.filter(col("timestamp").isNotNull())
