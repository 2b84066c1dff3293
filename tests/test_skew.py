"""Tests for the data skew helpers, with thresholds lowered so that small inputs exceed them."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    least,
    lit,
    pmod,
    spark_partition_id,
)

from logcellar import frames, skew
from logcellar.frames import create_local_df
from logcellar.operators import components, offset_sets, replay, scans
from tests.building import make_records, make_archive_row, table
from tests.comparing import assert_rows


def test_prefix_scan_spans_blocks_and_resets_per_partition(spark, monkeypatch):
    monkeypatch.setattr(scans, "BLOCK_BITS", 2)
    rng = Random(0)
    rows = [
        ("t", partition, position, rng.choice([None, *range(-3, 9)]))
        for partition in (0, 1)
        for position in rng.sample(range(90), 40)
    ]
    df = create_local_df(
        spark, rows, "topic STRING, partition INT, place BIGINT, n BIGINT"
    )

    def get_preceding_values(row):
        return [
            n
            for _, p, position, n in rows
            if p == row[1] and position < row[2] and n is not None
        ]

    scan = scans.PrefixScan.along_partitions("place")
    running_sum_df = scan.sum_before(df, col("n"), "total")
    assert_rows(
        running_sum_df, [(*row, sum(get_preceding_values(row))) for row in rows]
    )
    running_max_df = scan.max_before(df, col("n"), "high")
    assert_rows(
        running_max_df,
        [(*row, max(get_preceding_values(row), default=None)) for row in rows],
    )


def test_ranks_ignore_gaps_and_duplicates(spark):
    offsets = [0, 1, 62, 63, 64, 65, 2**22 - 1, 2**22, 10**12, 2**63 - 1]
    log_df = table(
        spark,
        "topic_records",
        make_records(offsets * 2) + make_records([63], partition=1),
    )
    expected = [("t", 0, offset, rank) for rank, offset in enumerate(offsets)]
    assert_rows(offset_sets.ranks(log_df), [*expected, ("t", 1, 63, 0)])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_lookup_does_not_shuffle_hot_keys(spark, monkeypatch, how):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 10)
    monkeypatch.setattr(skew, "HOT_ROWS", 100)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    join_key = expr(
        "CASE id % 4 WHEN 0 THEN 6 WHEN 1 THEN -1 WHEN 2 THEN NULL ELSE id END"
    )
    skewed_df = session.range(4000, numPartitions=4).withColumn("key", join_key)
    lookup_df = session.range(0, 4000, 3).select(
        col("id").alias("key"), lit("x").alias("note")
    )

    joined_df = skew.join_lookup(skewed_df, lookup_df, ["key"], how)
    assert_rows(joined_df, skewed_df.join(lookup_df, "key", how).collect())
    key_partition_counts = Counter(
        joined_df.select("key", spark_partition_id()).collect()
    )
    assert max(key_partition_counts.values()) == 250


def test_salted_group_has_single_leader(spark, monkeypatch):
    monkeypatch.setattr(skew, "SALTS", 7)
    members_df = spark.range(5, 105).withColumn("team", least("id", lit(6)))
    expected = [(5, 5, 5, 1)] + [(6, member, 6, 99) for member in range(6, 105)]
    assert_rows(skew.with_group_leader(members_df, ["team"], "id"), expected)


def test_repeat_rows_distributes_large_counts_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(skew, "HOT_ROWS", 10)
    repeat_counts = [1, 9, 10, 11, 20, 1005]
    df = create_local_df(spark, [(times,) for times in repeat_counts], "times BIGINT")
    repeated_rows = (
        skew.repeat_rows(df, col("times"))
        .select("times", spark_partition_id())
        .collect()
    )
    assert Counter(times for times, _ in repeated_rows) == dict(
        zip(repeat_counts, repeat_counts)
    )
    assert (
        max(Counter(partition_id for _, partition_id in repeated_rows).values()) < 400
    )


@pytest.mark.parametrize("most_copies", [1, 10**9])
def test_sorted_unique_deduplicates_in_key_order_with_balanced_partitions(
    spark, monkeypatch, most_copies
):
    monkeypatch.setattr(skew, "TASK_BYTES", 64_000)
    df = spark.range(4000).select(pmod("id", lit(1000)).alias("key"), "id")
    deduplicated_df = skew.sorted_unique(
        df, ["key"], skew.BatchStats(4000, 0, most_copies)
    )
    rows = deduplicated_df.withColumn("task", spark_partition_id()).collect()
    assert [(row.key, row.id) for row in rows] == [(n, n) for n in range(1000)]
    assert max(Counter(row.task for row in rows).values()) < 400


def test_replay_distributes_hot_offset_range_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(replay, "REQUESTS_PER_SALT", 10)
    archive_df = table(
        spark,
        "archive_rows",
        [make_archive_row(offset) for offset in (1, 2, 2, 3, 900)],
    )
    requests = [(n, "t", 0, 2, 5) for n in range(400)] + [(400, "t", 0, 3, 10**15)]
    replayed_df = replay.replay(table(spark, "replay_requests", requests), archive_df)

    expected = [(n, offset) for n in range(400) for offset in (2, 3)] + [
        (400, 3),
        (400, 900),
    ]
    assert_rows(replayed_df.select("request_id", "offset"), expected)
    assert (
        max(Counter(replayed_df.select(spark_partition_id()).collect()).values()) < 300
    )


def reference_connected_components(edges):
    groups = []
    for edge in map(set, edges):
        overlapping = [group for group in groups if group & edge]
        groups = [group for group in groups if not group & edge] + [
            edge.union(*overlapping)
        ]
    return {frozenset(group) for group in groups if len(group) > 1}


@pytest.mark.parametrize("edges_per_task", [300, 10**6])
def test_connected_components_of_chain_star_and_random_graphs(
    spark, monkeypatch, edges_per_task
):
    monkeypatch.setattr(components, "EDGES_PER_TASK", edges_per_task)
    rng = Random(4)
    nodes = rng.sample(range(-(10**18), 10**18), 1300)
    chain_nodes = nodes[:600]
    star_nodes = nodes[600:1000]
    random_nodes = nodes[1000:]
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *((star_nodes[0], leaf) for leaf in star_nodes),
    ]
    edges += [tuple(rng.choices(random_nodes, k=2)) for _ in range(160)]

    labels_df = components.connected_components(
        create_local_df(spark, edges, "a BIGINT, b BIGINT")
    )
    groups = (
        labels_df.groupBy("component")
        .agg(collect_list("node").alias("nodes"))
        .collect()
    )
    assert {
        frozenset(group.nodes) for group in groups
    } == reference_connected_components(edges)
    assert all(len(set(group.nodes)) == len(group.nodes) for group in groups)
