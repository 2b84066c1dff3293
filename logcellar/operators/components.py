"""Connected components by randomised contraction.

Each iteration range-partitions the edges into partitions of bounded size. Every task contracts
its local components, and the edges between the contracted nodes form the next, smaller graph.
Representatives are chosen in a new pseudo-random order each iteration, which removes a constant
fraction of the nodes in expectation, so even a path graph takes a logarithmic number of iterations
(Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, min_by, struct

from logcellar.frames import create_local_df, materialize, materialize_with_count
from logcellar.skew import join_lookup
from logcellar.workers import map_batches

EDGES_PER_TASK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of the BIGINT edges (`a`, `b`) to a representative node, its `component`."""
    both_directions = array(
        struct("a", "b"), struct(col("b").alias("a"), col("a").alias("b"))
    )
    graph = edges.select(inline(both_directions))
    parent_maps = []
    while True:
        graph, n_edges = materialize_with_count(
            graph.filter("a <> b").distinct(), "edges"
        )
        if not n_edges:
            break
        n_tasks = math.ceil(n_edges / EDGES_PER_TASK)
        parents = materialize(
            _contract_graph(graph, n_tasks, seed=len(parent_maps)), "parents"
        )
        parent_maps.append(parents)
        if n_tasks == 1:
            break
        partially_relabeled = materialize(
            _replace_with_parents(graph, "a", parents), "edges"
        )
        graph = _replace_with_parents(partially_relabeled, "b", parents)

    if not parent_maps:
        return create_local_df(edges.sparkSession, [], "node BIGINT, component BIGINT")
    labels = parent_maps.pop()
    for parents in reversed(parent_maps):
        labels = materialize(_replace_with_parents(parents, "parent", labels), "labels")
    return labels.withColumnRenamed("parent", "component")


def local_connected_components(
    n_nodes: int, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Find the lowest reachable node for each node from 0 to `n_nodes` - 1, within a single task."""
    root = np.arange(n_nodes)
    while (is_unmerged := root[a] != root[b]).any():
        left = root[a[is_unmerged]]
        right = root[b[is_unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
    return root


def _replace_with_parents(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Replace each node in `column` with its parent, if it has one."""
    lookup = parents.select(col("node").alias(column), col("parent").alias("_new"))
    joined = join_lookup(df, lookup, [column], "left")
    return joined.withColumn(column, coalesce("_new", column)).select(*df.columns)


def _contract_graph(graph: DataFrame, n_tasks: int, seed: int) -> DataFrame:
    # Range-partition on both endpoints so a high-degree node's edges can span several tasks.
    partitioned = graph.repartitionByRange(n_tasks, "a", "b")
    candidates = map_batches(
        partitioned,
        _make_parent_finder(seed),
        "node BIGINT, parent BIGINT, draw BIGINT",
    )
    return candidates.groupBy("node").agg(min_by("parent", "draw").alias("parent"))


def _make_parent_finder(
    seed: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a function that maps each node in `a` to the lowest-hash node in its local component."""
    multipliers = (
        np.random.default_rng(seed).integers(2**64, size=2, dtype=np.uint64) | 1
    )

    def find_parents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        endpoints = np.concatenate([table["a"].to_numpy(), table["b"].to_numpy()])

        # Multiplication by an odd number and xorshift are bijective, so hashes never collide.
        hashes = endpoints.view(np.uint64) * multipliers[0]
        hashes = ((hashes ^ (hashes >> np.uint64(32))) * multipliers[1]).view(np.int64)
        node_hashes, first_index, inverse = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_index]
        a, b = np.split(inverse, 2)

        root = local_connected_components(len(nodes), a, b)
        sources = np.unique(a)
        yield pa.record_batch(
            {
                "node": nodes[sources],
                "parent": nodes[root[sources]],
                "draw": node_hashes[root[sources]],
            }
        )

    return find_parents
