"""Message passing of integer columns between NumPy tasks over Spark's shuffle.

All entries from one task to one address are packed into a single row, with each column
varint-encoded. This takes a fraction of the space and time of one row per entry. Packing and
unpacking are vectorized, so as the number of addresses grows, the cost is at worst that of a plain
shuffle.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from logcellar.llm.arrays import lengths_to_offsets
from logcellar.llm.workspace import Workspace
from logcellar.storage import escape_glob
from logcellar.workers import ship_library

MESSAGE_SCHEMA = (
    "address BIGINT, sender BIGINT, n_entries BIGINT, columns ARRAY<BINARY>,"
    " figures ARRAY<DOUBLE>, kind STRING"
)

MessageBatches = Iterator[pa.RecordBatch]
"""The messages emitted by a task."""


def encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode integers with 7 bits per byte, low bits first. Returns the bytes and their offsets."""
    remaining = values.astype(np.uint64, copy=False)
    n_bytes = np.ones(len(remaining), np.uint8)
    for n_bits in range(7, int(remaining.max(initial=0)).bit_length(), 7):
        n_bytes += remaining >= 1 << n_bits
    offsets = lengths_to_offsets(n_bytes)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(positions):
        has_more = remaining > 127
        data[positions] = remaining.astype(np.uint8) | (has_more.view(np.uint8) << 7)
        continued = np.flatnonzero(has_more)
        positions = positions[continued] + 1
        remaining = remaining[continued] >> 7
    return data, offsets


def decode_varints(data: np.ndarray) -> np.ndarray:
    positions = np.flatnonzero(data < 128)
    values = data[positions].astype(np.int64)
    pending = np.arange(len(positions))
    while len(continued := np.flatnonzero(data[positions - 1] >= 128)):
        pending = pending[continued]
        positions = positions[continued] - 1
        values[pending] = (values[pending] << 7) | (data[positions] & 127)
    return values


def pack_messages(
    kind: str, sender: int, addresses: np.ndarray | int, *columns: np.ndarray
) -> pa.RecordBatch:
    """Pack entries into one message per address.

    `addresses` is a single address or one per entry. Entries for an address must be contiguous.
    """
    addresses = np.broadcast_to(addresses, len(columns[0]))
    starts = np.flatnonzero(np.diff(addresses, prepend=-1))
    bounds = np.append(starts, len(addresses))
    packed = []
    for column in columns:
        data, offsets = encode_varints(column)
        buffers = [
            None,
            pa.py_buffer(offsets[bounds].astype(np.int32)),
            pa.py_buffer(data),
        ]
        packed.append(pa.Array.from_buffers(pa.binary(), len(starts), buffers))
    row_major_order = (
        np.arange(len(columns) * len(starts)).reshape(len(columns), -1).T.ravel()
    )
    payloads = pa.ListArray.from_arrays(
        np.arange(len(bounds), dtype=np.int32) * len(columns),
        pa.concat_arrays(packed).take(row_major_order),
    )
    return _parcels(
        kind, sender, addresses[starts], np.diff(bounds), payloads, [None] * len(starts)
    )


def report_metrics(*metrics: float) -> pa.RecordBatch:
    """Build a metrics message. `StoredMessages` computes the sums and maxima across all tasks."""
    return _parcels("figures", 0, [0], [0], [[]], [list(map(float, metrics))])


def _parcels(
    kind: str,
    sender: int,
    addresses: Sequence[int],
    n_entries: Sequence[int],
    columns: Sequence,
    metrics: Sequence,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "address": pa.array(addresses, pa.int64()),
            "sender": np.full(len(addresses), sender, np.int64),
            "n_entries": pa.array(n_entries, pa.int64()),
            "columns": pa.array(columns, pa.list_(pa.binary())),
            "figures": pa.array(metrics, pa.list_(pa.float64())),
            "kind": pa.repeat(kind, len(addresses)),
        }
    )


class Inbox:
    """The messages received at one address. Entries of each kind are in ascending sender order."""

    def __init__(self, messages: pa.Table) -> None:
        self.address: int = messages["address"][0].as_py()
        self._parcels = messages.sort_by("sender")

    def read(self, kind: str, n_columns: int) -> list[np.ndarray]:
        payloads = self._of_kind(kind)["columns"]
        columns = (pc.list_element(payloads, i).to_pylist() for i in range(n_columns))
        return [
            decode_varints(np.frombuffer(b"".join(parts), np.uint8))
            for parts in columns
        ]

    def senders(self, kind: str) -> np.ndarray:
        """Return the sender of each entry, for use as reply addresses."""
        messages = self._of_kind(kind)
        return np.repeat(
            messages["sender"].to_numpy(), messages["n_entries"].to_numpy()
        )

    def _of_kind(self, kind: str) -> pa.Table:
        return self._parcels.filter(pc.equal(self._parcels["kind"], kind))


def deliver(
    handler: Callable[[Inbox], MessageBatches], *messages: DataFrame
) -> DataFrame:
    """Group messages by address, call `handler` on each group, and return the messages it emits."""

    def handle_group(received: pa.Table) -> pa.Table:
        return pa.Table.from_batches(handler(Inbox(received)))

    ship_library(messages[0].sparkSession)
    return (
        reduce(DataFrame.unionByName, messages)
        .groupBy("address")
        .applyInArrow(handle_group, MESSAGE_SCHEMA)
    )


class StoredMessages:
    """Messages written to a workspace, with the `sums` and `maxima` of the reported metrics."""

    def __init__(
        self, work: Workspace, messages: DataFrame, n_figures: int = 0
    ) -> None:
        self._folder = work.folder
        self._name = uuid.uuid4().hex
        path = f"{work.folder.path}/{self._name}"
        metrics = [col("figures")[i] for i in range(n_figures)]
        observation = Observation()
        observed_df = messages.observe(
            observation,
            array(*map(F.sum, metrics)).alias("sums"),
            array(*map(F.max, metrics)).alias("maxima"),
        )
        observed_df.write.partitionBy("kind").parquet(path, compression="zstd")
        self.sums = np.array(observation.get["sums"])
        self.maxima = np.array(observation.get["maxima"])
        self._stored = messages.sparkSession.read.schema(MESSAGE_SCHEMA).parquet(
            escape_glob(path)
        )

    def of_kind(self, *kinds: str) -> DataFrame:
        return self._stored.filter(col("kind").isin(*kinds))

    def back_to_sender(self, kind: str) -> DataFrame:
        """Return the messages of `kind` with their sender and address swapped."""
        return self.of_kind(kind).withColumns(
            {"address": col("sender"), "sender": col("address")}
        )

    def discard(self, *kinds: str) -> None:
        for kind in kinds:
            self._folder.remove(f"{self._name}/kind={kind}")
