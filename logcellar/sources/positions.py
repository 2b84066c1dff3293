"""Consumer positions: the next offset to read in each partition."""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Collection, Mapping
from enum import Enum
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from logcellar import frames
from logcellar.schemas import PARTITION_KEY_COLUMNS, POSITIONS_SCHEMA

_MAX_PUSHDOWN_PREDICATES = 16
_MAX_OFFSET = 2**63 - 1
_RANGES_SCHEMA = "topic STRING, partition INT, _first BIGINT, _last BIGINT"


class TopicPartition(NamedTuple):
    topic: str
    partition: int


Positions = Mapping[TopicPartition, int]


class Reset(str, Enum):
    """Offset reset policy for partitions without a position."""

    EARLIEST = "earliest"
    LATEST = "latest"
    SKIP = "skip"


def get_next_offsets(df: DataFrame, output_col: str = "next_offset") -> DataFrame:
    """Return max(offset) + 1 for each partition that has a non-null offset.

    Unlike a row count, this is correct with gaps, duplicates and a nonzero starting offset.
    """
    valid_df = df.filter(col("offset").isNotNull())
    return valid_df.groupBy(*PARTITION_KEY_COLUMNS).agg(
        (F.max("offset") + 1).alias(output_col)
    )


def collect_positions(df: DataFrame) -> dict[TopicPartition, int]:
    """Collect positions to the driver so that a running stream never re-evaluates `df`."""
    rows = frames.collect_metadata(
        df.select(*PARTITION_KEY_COLUMNS, "next_offset"), "partitions"
    )
    return {
        TopicPartition(topic, partition): offset for topic, partition, offset in rows
    }


def fill_missing_with_latest(
    df: DataFrame, positions: Positions
) -> dict[TopicPartition, int]:
    """Fill in missing positions with end offsets, pruning most data from the other partitions."""
    candidates_df = df.filter(
        _build_offset_prefilter(">=", dict.fromkeys(positions, _MAX_OFFSET))
    )
    return {**collect_positions(get_next_offsets(candidates_df)), **positions}


def create_positions_df(spark: SparkSession, positions: Positions) -> DataFrame:
    rows = [(*tp, offset) for tp, offset in positions.items()]
    return frames.create_lookup_df(spark, rows, POSITIONS_SCHEMA)


def seek(df: DataFrame, positions: Positions, keep_unlisted: bool) -> DataFrame:
    """Filter a batch or streaming DataFrame to rows at or after their partition's position."""
    if not keep_unlisted:
        df = df.filter(_build_partition_prefilter(positions))
    df = df.filter(_build_offset_prefilter(">=", positions))
    if len(positions) <= 1:
        return df
    should_keep = coalesce(col("offset") >= col("next_offset"), lit(keep_unlisted))
    positions_df = create_positions_df(df.sparkSession, positions)
    return (
        df.join(positions_df, PARTITION_KEY_COLUMNS, "left")
        .filter(should_keep)
        .select(*df.columns)
    )


def filter_by_offset_ranges(
    df: DataFrame, ranges: Mapping[TopicPartition, tuple[int, int]]
) -> DataFrame:
    """Filter rows to the given partitions and their inclusive (first, last) offset ranges."""
    first_offsets = {tp: first for tp, (first, _) in ranges.items()}
    last_offsets = {tp: last for tp, (_, last) in ranges.items()}
    candidates_df = df.filter(
        _build_partition_prefilter(ranges)
        & _build_offset_prefilter(">=", first_offsets)
        & _build_offset_prefilter("<=", last_offsets)
    )
    bounds = [(*tp, first, last) for tp, (first, last) in ranges.items()]
    joined_df = candidates_df.join(
        frames.create_lookup_df(df.sparkSession, bounds, _RANGES_SCHEMA),
        PARTITION_KEY_COLUMNS,
    )
    return joined_df.filter("offset BETWEEN _first AND _last").select(*df.columns)


def _build_partition_prefilter(partitions: Collection[TopicPartition]) -> Column:
    """Build a predicate matching the given topics and partition ids. Exact for a single topic."""
    topics = sorted({topic for topic, _ in partitions})
    partition_ids = sorted({partition_id for _, partition_id in partitions})
    return col("topic").isin(topics) & col("partition").isin(partition_ids)


def _build_offset_prefilter(comparison: str, bounds: Positions) -> Column:
    """Build a Parquet pushdown predicate that excludes most out-of-bounds offsets.

    One predicate per partition would be too slow to evaluate on every row. Instead, a topic's
    partitions share a predicate at their loosest bound, and only those furthest from it get their
    own. With many topics, those with similar bounds share a predicate for the partition ids they
    have in common. The result is exact for a single bound.
    """
    bounds_by_topic = defaultdict(dict)
    for (topic, partition), offset in bounds.items():
        bounds_by_topic[topic][partition] = offset
    get_loosest = min if comparison == ">=" else max
    loosest_bounds = {
        topic: get_loosest(offsets.values())
        for topic, offsets in bounds_by_topic.items()
    }
    sorted_topics = sorted(loosest_bounds, key=loosest_bounds.get)
    predicates = []
    group_size = math.ceil(len(sorted_topics) / _MAX_PUSHDOWN_PREDICATES) or 1
    for start in range(0, len(sorted_topics), group_size):
        topics = sorted_topics[start : start + group_size]
        if common_partitions := set.intersection(
            *(set(bounds_by_topic[topic]) for topic in topics)
        ):
            bound = get_loosest(loosest_bounds[topic] for topic in topics)
            predicates.append(
                _build_scoped_predicate(
                    topics, sorted(common_partitions), f"offset {comparison} {bound}"
                )
            )
    distances = [
        (abs(offset - loosest_bounds[tp[0]]), offset, tp)
        for tp, offset in bounds.items()
    ]
    for distance, offset, (topic, partition) in heapq.nlargest(
        _MAX_PUSHDOWN_PREDICATES, distances
    ):
        if distance:
            predicates.append(
                _build_scoped_predicate(
                    [topic], [partition], f"offset {comparison} {offset}"
                )
            )
    return expr(" AND ".join(predicates[:_MAX_PUSHDOWN_PREDICATES]) or "true")


def _build_scoped_predicate(
    topics: list[str], partitions: list[int], predicate: str
) -> str:
    first, last = partitions[0], partitions[-1]
    if last - first + 1 == len(partitions):
        is_other_partition = f"partition < {first} OR partition > {last}"
    else:
        is_other_partition = f"partition NOT IN ({', '.join(map(str, partitions))})"
    # Hex-encode topic names so they need no SQL escaping.
    topic_literals = ", ".join(
        f"CAST(X'{topic.encode().hex()}' AS STRING)" for topic in topics
    )
    return f"({predicate} OR {is_other_partition} OR topic NOT IN ({topic_literals}))"
