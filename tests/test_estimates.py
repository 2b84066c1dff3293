"""Test jobs that cannot be expressed in SQL against plain Python reference implementations."""

import zlib
from collections import Counter, defaultdict
from datetime import datetime, time, timedelta

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    pmod,
    repeat,
    timestamp_seconds,
    when,
)

from logcellar import Tables
from logcellar.operators import traffic
from logcellar.plans import audits, capacity
from tests.comparing import assert_close, assert_rows, to_row_multiset


def get_non_null_rows(log_df, *columns):
    """Select the given columns and return the rows in which none of them is null."""
    return [
        row
        for row in to_row_multiset(log_df.select(*columns)).elements()
        if None not in row
    ]


def high_cardinality_log(spark):
    """Build a log with enough distinct keys and value sizes to force every sketch to approximate."""
    row_id = col("id")
    key = (
        when(row_id % 3 == 0, "hot")
        .when(row_id % 300 < 5, "")
        .when(row_id % 300 == 5, "lukewarm")
        .otherwise(row_id.cast("string"))
    )
    return spark.range(120_000, numPartitions=6).select(
        lit("t").alias("topic"),
        key.cast("binary").alias("key"),
        repeat(lit("x"), pmod(F.hash(row_id), lit(500))).cast("binary").alias("value"),
        timestamp_seconds(row_id * 2).alias("timestamp"),
    )


def test_block_checksums(spark, tables):
    log_df = Tables(spark, tables)["topic_records"]
    archive_df = Tables(spark, tables)["archive_rows"]
    log_rows = [
        (*record_id, None if value is None else value.decode(errors="replace"))
        for *record_id, value in to_row_multiset(log_df.drop("key", "timestamp"))
    ]
    blocks = defaultdict(lambda: [0, 0, 0, 0])
    for count_index, rows in [
        (0, log_rows),
        (2, to_row_multiset(archive_df.drop("file_id")).elements()),
    ]:
        for topic, partition, offset, value in rows:
            if offset is not None:
                text = str(offset) if value is None else f"{offset},{value}"
                sums = blocks[topic, partition, offset // 100 * 100]
                sums[count_index] += 1
                sums[count_index + 1] += zlib.crc32(text.encode())
    expected = [(*block, *sums, sums[:2] == sums[2:]) for block, sums in blocks.items()]
    assert_rows(audits.archive_block_checksums(spark, tables), expected)


def check_distinct_keys(log_df, estimates_df):
    keys = defaultdict(set)
    for topic, key, timestamp in get_non_null_rows(log_df, "topic", "key", "timestamp"):
        keys[topic, timestamp.date()].add(key)
    actual = estimates_df.collect()
    assert sorted((row.topic, row.day) for row in actual) == sorted(keys)
    for topic, day, n_keys, n_cumulative in actual:
        cumulative_keys = set().union(
            *(keys[group] for group in keys if group[0] == topic and group[1] <= day)
        )
        for estimate, exact in [
            (n_keys, len(keys[topic, day])),
            (n_cumulative, len(cumulative_keys)),
        ]:
            assert abs(estimate - exact) <= 0.05 * exact


def check_value_sizes(log_df, estimates_df):
    sizes = defaultdict(list)
    for topic, size in get_non_null_rows(log_df, "topic", octet_length("value")):
        sizes[topic].append(size)
    actual = estimates_df.collect()
    assert sorted(row.topic for row in actual) == sorted(sizes)
    for topic, n_values, *quantiles, max_size in actual:
        sorted_sizes = sorted(sizes[topic])
        assert (n_values, max_size) == (len(sorted_sizes), sorted_sizes[-1])
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [
                rank for rank, size in enumerate(sorted_sizes, 1) if size == estimate
            ]
            assert (
                min(abs(rank - probability * n_values) for rank in ranks)
                <= 0.001 * n_values + 1
            )


def check_hot_keys(log_df, estimates_df):
    counts = Counter(get_non_null_rows(log_df, "topic", "key"))
    totals = Counter(topic for topic, _ in counts.elements())
    actual = {
        (topic, key): (n, total)
        for topic, key, n, total in to_row_multiset(estimates_df)
    }
    assert set(actual) >= {
        group for group, n in counts.items() if n >= 0.01 * totals[group[0]]
    }
    for (topic, key), (estimate, total) in actual.items():
        assert total == totals[topic]
        assert counts[topic, key] >= 0.005 * total
        assert abs(estimate - counts[topic, key]) <= 0.005 * total


def test_sketches_stay_within_error_bounds_on_test_tables(spark, tables):
    log_df = Tables(spark, tables)["topic_records"]
    check_distinct_keys(log_df, capacity.approx_distinct_keys(spark, tables))
    check_value_sizes(log_df, capacity.approx_value_sizes(spark, tables))
    check_hot_keys(log_df, capacity.approx_hot_keys(spark, tables))


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    log_df = high_cardinality_log(spark)
    check_distinct_keys(log_df, traffic.estimate_distinct_keys(log_df))
    check_value_sizes(log_df, traffic.payload_size_quantiles(log_df))
    check_hot_keys(log_df, traffic.find_hot_keys(log_df))


def test_volume_forecast_matches_least_squares_fit(spark, tables):
    log_df = Tables(spark, tables)["topic_records"]
    records = set(
        get_non_null_rows(log_df, "topic", "partition", "offset", "timestamp")
    )
    midnight = datetime.combine(max(row[3] for row in records).date(), time())
    counts = Counter(
        (row[0], (row[3] - midnight) // timedelta(hours=1)) for row in records
    )

    def build_design_matrix(hours):
        return np.array(
            [[hour % 24 == level for level in range(24)] + [hour] for hour in hours]
        )

    expected = []
    for topic in {topic for topic, hour in counts if -168 <= hour < 0}:
        hourly_counts = [counts[topic, hour] for hour in range(-168, 0)]
        weights = np.linalg.lstsq(build_design_matrix(range(-168, 0)), hourly_counts)[0]
        for hour, forecast in enumerate(build_design_matrix(range(24)) @ weights):
            start = midnight + timedelta(hours=hour)
            expected.append(
                (topic, start, max(float(forecast), 0.0), counts[topic, hour])
            )
    assert expected
    assert_close(capacity.volume_forecast(spark, tables), expected)
