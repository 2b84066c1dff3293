"""Candidate pair verification for buckets of any size, and clustering of the matches.

A bucket's probes are compared with its members. If a bucket is too large for one task, its probes
are split into rows and its members into columns, so each tile of the grid is a bounded unit of
work. No candidate is dropped, and candidate pairs are never materialized as table rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from logcellar.llm.columns import skew_safe_join
from logcellar.llm.workspace import Workspace
from logcellar.operators.components import connected_components
from logcellar.workers import map_batches


def verify_buckets(
    work: Workspace,
    entries: DataFrame,
    bucket: list[str],
    contents: DataFrame,
    tile_size: int,
    verify: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Call `verify` on every tile of each bucket with at least two entries, including a probe.

    `entries` has the non-null `bucket` columns, `id`, `size` and `is_probe`; every entry is a
    member. `contents` is joined on `id` only after tiles are assigned. A tile has columns from both
    inputs, plus `as_probe` and `as_member`. Each side's total size is at most about `tile_size`.
    """

    def count_splits(condition: Column) -> Column:
        total_size = zeroifnull(F.sum(when(condition, col("size"))))
        return least(count_if(condition), ceil(total_size / tile_size))

    grids = work.store(
        entries.groupBy(*bucket)
        .agg(
            count_splits(col("is_probe")).alias("n_rows"),
            count_splits(lit(True)).alias("n_columns"),
            count("*").alias("n_entries"),
        )
        .filter("n_rows > 0 AND n_entries > 1")
    )
    n_rows = col("n_rows")
    n_columns = col("n_columns")
    row_start = pmod(xxhash64("id"), n_rows) * n_columns
    column_index = pmod(xxhash64("id"), n_columns)
    column_tiles = sequence(column_index, n_rows * n_columns - 1, n_columns)
    row_and_column_tiles = array_union(
        column_tiles, sequence(row_start, row_start + n_columns - 1)
    )
    in_probe_row = col("tile").between(row_start, row_start + n_columns - 1)
    tile_keys = [*bucket, "tile"]
    tiles = (
        skew_safe_join(entries, grids, bucket)
        .withColumn(
            "tile",
            explode(
                when(col("is_probe"), row_and_column_tiles).otherwise(column_tiles)
            ),
        )
        .withColumn("as_probe", col("is_probe") & in_probe_row)
        .withColumn("as_member", col("tile") % n_columns == column_index)
        .drop("n_rows", "n_columns", "n_entries", "is_probe", "size")
        .join(contents, "id")
        .repartition(*tile_keys)
        .sortWithinPartitions(*tile_keys, "id")
    )

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for complete_tiles in _iter_complete_groups(batches, tile_keys):
            yield pa.concat_batches([verify(tile) for tile in complete_tiles])

    return work.store(map_batches(tiles, verify_partition, schema))


def _iter_complete_groups(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[list[pa.RecordBatch]]:
    """Split sorted batches at key boundaries, buffering each group until it is complete."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        changes = [
            pc.not_equal(rows[name][1:], rows[name][:-1]).to_numpy(False)
            for name in keys
        ]
        starts = [0, *(np.flatnonzero(np.any(changes, axis=0)) + 1)]
        if len(starts) > 1:
            yield [rows.slice(start, end - start) for start, end in pairwise(starts)]
        pending = [rows.slice(starts[-1])]
    if pending:
        yield pending


def assign_component_ids(work: Workspace, edges: DataFrame) -> DataFrame:
    """Map each `id` in `edges` (`a`, `b`) to `component_id`, the minimum id in its component."""
    labels = connected_components(edges)
    min_ids = work.store(
        labels.groupBy("component").agg(F.min("node").alias("component_id"))
    )
    assignments = skew_safe_join(labels, min_ids, ["component"])
    return work.store(assignments.select(col("node").alias("id"), "component_id"))
