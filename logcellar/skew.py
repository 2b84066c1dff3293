"""Skew-aware joins, deduplication, aggregation and row replication."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    col,
    count,
    desc,
    explode,
    expr,
    inline,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from logcellar.frames import BROADCAST_ROWS, broadcast_if_small

SALTS = 1024
"""Number of salt buckets, and so the maximum number of tasks one group is spread across."""

HOT_ROWS = 65_536
"""Row count above which a key is considered hot and is spread across multiple tasks."""

TASK_BYTES = 128 * 1024 * 1024
"""Target number of bytes to sort and write per task."""

TASK_ROWS = 500_000
"""Target number of output rows per task."""

_SAMPLED_PER_HOT_KEY = 64
_SMALL_TASK_BYTES = 1024 * 1024
_ROW_OVERHEAD_BYTES = 64


def estimate_frequent_items(
    df: DataFrame,
    group_columns: Sequence[str],
    item: Column,
    n_wanted: int,
    n_counters: int,
) -> DataFrame:
    """Estimate the most frequent values of `item` per group, without shuffling the values.

    Returns `item`, its `count` and the exact `group_rows`. The error in each count is below
    3 * group_rows / n_counters. Per-task sketches are merged in two stages, since there may be
    too many of them for one task.
    """
    sketch = call_function("approx_top_k_accumulate", item, lit(n_counters))
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), lit(n_counters)
    )
    top_items = call_function("approx_top_k_estimate", col("sketch"), lit(n_wanted))
    return (
        df.withColumn("_salt", pmod(spark_partition_id(), lit(SALTS)))
        .groupBy(*group_columns, "_salt")
        .agg(sketch.alias("sketch"), count("*").alias("n_rows"))
        .groupBy(*group_columns)
        .agg(merged_sketch.alias("sketch"), F.sum("n_rows").alias("group_rows"))
        .select(*group_columns, "group_rows", inline(top_items))
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate that matches the hot keys, or None if there are none.

    Scans the key columns once and counts a sample in which a hot key appears dozens of times
    regardless of table size. The predicate covers at most the `BROADCAST_ROWS` most frequent keys.
    Spark's built-in skew handling is not enough: it relies on compressed size, and duplicate rows
    compress to almost nothing.
    """
    key_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    fraction = min(_SAMPLED_PER_HOT_KEY / HOT_ROWS, 1.0)
    counts_df = (
        df.select(*keys).sample(fraction, seed=0).groupBy(expr(key_hash)).count()
    )
    frequent_df = counts_df.filter(col("count") > fraction * HOT_ROWS / 2).orderBy(
        desc("count")
    )
    hot_hashes = ", ".join(str(value) for value, _ in frequent_df.take(BROADCAST_ROWS))
    return expr(f"{key_hash} IN ({hot_hashes})") if hot_hashes else None


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join a possibly skewed DataFrame to a narrow lookup table with one row per join key.

    A small lookup is broadcast. For a larger one, only the hot keys are broadcast and the rest use
    a shuffle join. The lookup is scanned more than once, so it should be a materialized table.
    """
    broadcast_df = broadcast_if_small(lookup_df)
    if broadcast_df is not lookup_df:
        return df.join(broadcast_df, keys, how)
    is_hot = find_hot_keys(df, keys)
    if is_hot is None:
        return df.join(lookup_df, keys, how)
    hot_joined_df = df.filter(is_hot).join(
        broadcast_if_small(lookup_df.filter(is_hot)), keys, how
    )
    return df.filter(~is_hot).join(lookup_df, keys, how).unionByName(hot_joined_df)


class BatchStats(NamedTuple):
    """A batch's row count, size in bytes and largest duplicate group, from an initial scan."""

    n_rows: int
    n_bytes: int
    most_copies: int


def sorted_unique(df: DataFrame, keys: Sequence[str], stats: BatchStats) -> DataFrame:
    """Deduplicate, range-partition and sort by `keys`, taking the minimum of each other column.

    A single shuffle both removes duplicates and arranges the rows for writing few, sorted files.
    Only a heavily duplicated key triggers a map-side pre-aggregation, which costs a second shuffle.
    """

    def deduplicate(input_df: DataFrame) -> DataFrame:
        min_exprs = [F.min(name).alias(name) for name in df.columns if name not in keys]
        return input_df.groupBy(*keys).agg(*min_exprs)

    n_bytes = stats.n_bytes + stats.n_rows * _ROW_OVERHEAD_BYTES
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(
        math.ceil(n_bytes / TASK_BYTES), min(n_bytes // _SMALL_TASK_BYTES + 1, n_cores)
    )
    prepared_df = deduplicate(df) if stats.most_copies > HOT_ROWS else df
    return deduplicate(
        prepared_df.repartitionByRange(n_tasks, *keys)
    ).sortWithinPartitions(*keys)


def repartition_for_fanout(
    df: DataFrame, keys: Sequence[str] = (), n_output_rows: int | None = None
) -> DataFrame:
    """Repartition before a fan-out, which Spark would run in too few tasks based on input size.

    Rows are hash-partitioned by `keys`, or by all columns by default. The task count is derived
    from the expected `n_output_rows` if given, otherwise from the session's shuffle partitions.
    """
    spark = df.sparkSession
    if n_output_rows is None:
        n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    else:
        n_tasks = max(
            math.ceil(n_output_rows / TASK_ROWS), spark.sparkContext.defaultParallelism
        )
    return df.repartition(n_tasks, *(keys or df.columns))


def with_group_leader(df: DataFrame, keys: Sequence[str], id_column: str) -> DataFrame:
    """Add `leader` (the minimum `id_column`) and `group_size` for each group of non-null keys.

    Rows are salted by ID, so the join for a very large group is spread across many tasks while a
    small group adds no extra rows.
    """
    salted_df = df.withColumn("_salt", pmod(xxhash64(id_column), lit(SALTS)))
    window = Window.partitionBy(*keys)
    group_stats_df = (
        salted_df.groupBy(*keys, "_salt")
        .agg(F.min(id_column).alias("leader"), count("*").alias("group_size"))
        .withColumns(
            {
                "leader": F.min("leader").over(window),
                "group_size": F.sum("group_size").over(window),
            }
        )
    )
    return salted_df.join(group_stats_df, [*keys, "_salt"]).drop("_salt")


def repeat_rows(df: DataFrame, n_copies: Column) -> DataFrame:
    """Repeat each row `n_copies` times. `n_copies` must be at least 1.

    Counts up to `HOT_ROWS` are exploded without a shuffle. Larger counts are first split into
    chunks and repartitioned, so billions of copies never end up in one huge array or a single task.
    """
    remaining_counts = sequence(n_copies, lit(1), lit(-HOT_ROWS))
    hot_df = repartition_for_fanout(
        df.filter(n_copies > HOT_ROWS).withColumn(
            "_remaining", explode(remaining_counts)
        )
    )
    chunks_df = (
        df.filter(n_copies <= HOT_ROWS).withColumn("_remaining", n_copies).union(hot_df)
    )
    copies = array_repeat(lit(True), least("_remaining", lit(HOT_ROWS)).cast("int"))
    return chunks_df.withColumn("_copy", explode(copies)).select(*df.columns)
