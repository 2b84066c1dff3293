"""Helpers for passing text to NumPy and Arrow code in size-bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from logcellar.workers import map_batches

SLICE_BYTES = 1536 * 1024
"""Bytes of text a task processes at once. Intermediate arrays use about 40 times as much memory."""


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Split every partition with `iter_text_slices` and apply `func` to each slice."""
    return map_batches(df, lambda batches: map(func, iter_text_slices(batches)), schema)


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], n_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about `n_bytes` in the `text` column."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // n_bytes
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)
        # Workers are reused across tasks, and Arrow's pool counts toward the executor memory limit.
        pa.default_memory_pool().release_unused()
