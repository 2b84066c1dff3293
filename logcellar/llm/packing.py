"""Best-fit decreasing packing of documents into training sequences.

Only documents longer than the context window are split, into full windows and a remainder. The
remainders and the short documents are packed longest first, each into the open window with the
smallest remaining capacity that fits it (Ding et al., "Fewer truncations improve language
modeling", ICML 2024).

A few thousand segments are enough to make padding negligible, so each task packs its own documents
in pools of bounded size and no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    rpad,
    sort_array,
    struct,
)

from logcellar.llm.arrays import lengths_to_offsets, concat_ranges
from logcellar.llm.tasks import iter_text_slices
from logcellar.llm.token_ids import Encoder, shared_encoder
from logcellar.workers import map_batches

CONTEXT_LENGTH = 2048

POOL_TOKENS = 4_000_000
"""Number of tokens a task buffers before packing them."""

_SEGMENTS_SCHEMA = (
    "doc_id BIGINT, start BIGINT, length BIGINT, ids BINARY, doc_tokens BIGINT,"
    " sequence_id BIGINT, offset BIGINT"
)
_TOKEN_ID_DTYPE = np.dtype("<u4")
_SEQUENCE_BITS = 33
# Each slice is matched against the entire word cache, so avoid creating too many slices.
_SLICE_BYTES = 3 * 1024 * 1024


class WindowCapacityTree:
    """Segment tree of partially filled windows, indexed by remaining capacity.

    Leaf r stores r if some window has exactly r free slots, and 0 otherwise. Each internal node
    stores the maximum of its children.
    """

    def __init__(self, capacity: int) -> None:
        self._n_leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._n_leaves)
        self._by_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, window: int, remaining: int) -> None:
        self._by_room[remaining].append(window)
        self._set_leaf(remaining, remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit window for `length` as (window, remaining capacity), if any fits."""
        tree = self._most_room
        if tree[1] < length:
            return None
        node = 1
        while node < self._n_leaves:
            node = 2 * node + (tree[2 * node] < length)
        remaining = node - self._n_leaves
        window = self._by_room[remaining].pop()
        if not self._by_room[remaining]:
            self._set_leaf(remaining, 0)
        return window, remaining

    def _set_leaf(self, remaining: int, value: int) -> None:
        tree = self._most_room
        node = self._n_leaves + remaining
        while node and tree[node] != value:
            tree[node] = value
            value = max(value, tree[node ^ 1])
            node //= 2


class Placement(NamedTuple):
    """Each segment's window index and offset within it, plus the number of windows used."""

    windows: np.ndarray
    offsets: np.ndarray
    n_windows: int


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> Placement:
    """Bin-pack segments of 1 to `capacity` tokens. Ties in length are broken by input order."""
    windows, offsets = np.empty((2, len(lengths)), np.int64)
    open_windows = WindowCapacityTree(capacity)
    n_windows = 0
    order = np.argsort(-lengths, kind="stable")
    for segment, length in zip(order.tolist(), lengths[order].tolist()):
        window, remaining = open_windows.take_tightest(length) or (n_windows, capacity)
        n_windows = max(n_windows, window + 1)
        windows[segment], offsets[segment] = window, capacity - remaining
        if remaining > length:
            open_windows.add(window, remaining - length)
    return Placement(windows, offsets, n_windows)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    window: int = CONTEXT_LENGTH,
    pool_tokens: int = POOL_TOKENS,
) -> DataFrame:
    """Tokenize `docs` (`doc_id`, `text`), append `eos_id` to each, and pack them into sequences.

    Returns one row per segment: `doc_id`, its `start` and `length` within the document's
    `doc_tokens`, its `ids` as little-endian uint32 values, its `sequence_id`, and its `offset` in
    that sequence. Sequence ids are unique but not consecutive. They depend on the partitioning of
    `docs` but not on row order within a partition, so a retried task writes the same rows.
    `tokenizer_file` is read on the driver and broadcast to the executors.

    A null or empty text yields only the EOS token, and there is no limit on text length. Every row
    is packed: duplicates are not removed and null ids stay null. Empty input yields no segments.
    Other columns are ignored.
    """
    if window < 1:
        raise ValueError("the window must hold at least one token")
    sc = docs.sparkSession.sparkContext
    tokenizer_broadcast = sc.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_broadcast.value)
        slices = iter_text_slices(batches, _SLICE_BYTES)
        segments = (
            _tokenize_and_split(batch, encoder, eos_id, window) for batch in slices
        )
        next_id = TaskContext.get().partitionId() << _SEQUENCE_BITS
        for pool in _iter_pools(segments, pool_tokens):
            placement = best_fit_decreasing(pool["length"].to_numpy(), window)
            pool = pool.append_column("sequence_id", [next_id + placement.windows])
            yield from pool.append_column("offset", [placement.offsets]).to_batches()
            next_id += placement.n_windows

    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    return map_batches(
        texts.sortWithinPartitions("doc_id", "text"), pack_partition, _SEGMENTS_SCHEMA
    )


def _tokenize_and_split(
    batch: pa.RecordBatch, encoder: Encoder, eos_id: int, window: int
) -> pa.RecordBatch:
    """Tokenize documents and split each into full windows and a remainder."""
    ids, offsets = encoder.encode(batch["text"])
    ids = np.insert(ids, offsets[1:], eos_id).astype(_TOKEN_ID_DTYPE, copy=False)
    doc_tokens = np.diff(offsets).astype(np.int64) + 1
    n_segments = -(-doc_tokens // window)
    doc_indices = np.repeat(np.arange(batch.num_rows), n_segments)
    starts = concat_ranges(np.zeros_like(n_segments), n_segments) * window
    lengths = np.minimum(doc_tokens[doc_indices] - starts, window)
    byte_offsets = (lengths_to_offsets(lengths) * _TOKEN_ID_DTYPE.itemsize).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": starts,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers),
            "doc_tokens": doc_tokens[doc_indices],
        }
    )


def _iter_pools(
    segments: Iterable[pa.RecordBatch], pool_tokens: int
) -> Iterator[pa.Table]:
    pool, n_tokens = [], 0
    for batch in segments:
        pool.append(batch)
        n_tokens += batch["length"].to_numpy().sum()
        if n_tokens >= pool_tokens:
            yield pa.Table.from_batches(pool)
            pool, n_tokens = [], 0
    if pool:
        yield pa.Table.from_batches(pool)


def assemble_sequences(
    segments: DataFrame, pad_id: int, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Aggregate segments into one row per `sequence_id` with padded `ids` and segment `lengths`."""
    sorted_segments = sort_array(collect_list(struct("offset", "length", "ids")))
    token_ids = aggregate(
        col("pieces.ids"), lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes())
    return (
        segments.groupBy("sequence_id")
        .agg(sorted_segments.alias("pieces"))
        .select(
            "sequence_id",
            rpad(token_ids, window * _TOKEN_ID_DTYPE.itemsize, padding).alias("ids"),
            col("pieces.length").alias("lengths"),
        )
    )
