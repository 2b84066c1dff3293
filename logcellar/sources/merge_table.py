"""A keyed Parquet table into which a stream merges each micro-batch exactly once.

Jobs that use it need exact results for arbitrarily late records, so no watermark could ever evict
entries from Spark's state store. Their state is stored in this table instead, where it uses no
executor memory and can be queried while the job runs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logcellar.frames import create_local_df
from logcellar.storage import STRICT_READ, Folder, ManagedFolder, escape_glob

REWRITE_BYTES = 16 * 1024 * 1024
"""Tables up to this size are fully rewritten on every batch."""

_COMPLETE = "_COMPLETE"


class _Part(NamedTuple):
    """A committed subfolder containing the merged rows of batches `first` through `last`."""

    first: int
    last: int
    size: int
    name: str


class MergeTable:
    """A table of `schema` rows merged by `combine`, which must be commutative and associative.

    A small batch does not rewrite a large table. It is merged with the newest parts only, and an
    older part is compacted once the newer parts reach its size. This keeps the part count low and
    rewrites each row a logarithmic number of times. `read` merges the remaining parts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self._schema = schema
        self._combine = combine
        self._made: list[ManagedFolder] = []

    @property
    def checkpoint(self) -> str:
        """The input stream's checkpoint location, stored with the table so batch IDs match."""
        return f"{self.folder.path}/_checkpoint"

    def merge(
        self, batch_df: DataFrame, batch_id: int, *, replace: bool = False
    ) -> None:
        """Merge a batch into the table, or overwrite the table if `replace` is set.

        Replaying the most recent batch is a no-op.
        """
        parts = self._current_parts()
        if parts and batch_id <= parts[-1].last:
            if batch_id < parts[-1].last:
                raise RuntimeError(
                    f"{self.folder.path} is ahead of its stream's checkpoint"
                )
            return
        superseded_parts = parts if replace else _select_parts_to_compact(parts)
        df = batch_df.select(*StructType.fromDDL(self._schema).names)
        if superseded_parts and not replace:
            df = df.unionByName(self._scan(superseded_parts))
        first_batch_id = superseded_parts[0].first if superseded_parts else batch_id
        part = ManagedFolder(
            self.spark, f"{self.folder.path}/batches-{first_batch_id}-{batch_id}"
        )
        self._combine(df).write.parquet(part.path)
        part.write_text(f"{_COMPLETE}-{part.size()}-bytes", "")
        self._remove_own_parts_except({previous.name for previous in parts})
        self._made.append(part)

    def read(self) -> DataFrame:
        """Return the merged table. The DataFrame stays valid until the second subsequent merge."""
        parts = self._current_parts()
        return self._combine(self._scan(parts)) if len(parts) > 1 else self._scan(parts)

    def read_unmerged(self) -> DataFrame:
        """Return the stored rows without a shuffle. A key may appear once per part."""
        return self._scan(self._current_parts())

    def is_new(self) -> bool:
        return not self._current_parts()

    def obsolete_folders(self) -> list[str]:
        """List superseded or uncommitted subfolders. Delete them only while the job is stopped."""
        active_names = {part.name for part in self._current_parts()}
        names = [entry.name for entry in self.folder.glob("batches-*")]
        return [
            f"{self.folder.path}/{name}" for name in names if name not in active_names
        ]

    def _current_parts(self) -> list[_Part]:
        """Return the committed parts not superseded by a later part, oldest first."""
        committed_parts = []
        for marker in self.folder.glob(f"batches-*/{_COMPLETE}-*-bytes"):
            part_name, marker_name = marker.name.split("/")
            first, last = part_name.split("-")[1:3]
            committed_parts.append(
                _Part(int(first), int(last), int(marker_name.split("-")[1]), part_name)
            )
        active_parts: list[_Part] = []
        for part in sorted(committed_parts, key=lambda part: -part.last):
            if not active_parts or part.last < active_parts[0].first:
                active_parts.insert(0, part)
        return active_parts

    def _scan(self, parts: Sequence[_Part]) -> DataFrame:
        if not parts:
            return create_local_df(self.spark, [], self._schema)
        paths = [escape_glob(f"{self.folder.path}/{part.name}") for part in parts]
        return (
            self.spark.read.schema(self._schema).options(**STRICT_READ).parquet(*paths)
        )

    def _remove_own_parts_except(self, retained_names: set[str]) -> None:
        for part in self._made:
            if part.name not in retained_names:
                part.remove()
        self._made = [part for part in self._made if part.name in retained_names]


def _select_parts_to_compact(parts: Sequence[_Part]) -> Sequence[_Part]:
    """Return the parts starting at the oldest one not much larger than all newer parts combined."""
    for index, part in enumerate(parts):
        if part.size <= REWRITE_BYTES + sum(newer.size for newer in parts[index + 1 :]):
            return parts[index:]
    return []
