"""Helpers for building small test logs, tables and folders."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from time import monotonic, sleep

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from logcellar import FileLog, schemas
from logcellar.frames import create_local_df

BASE_TIME = datetime(2025, 3, 9, 12)

_ARROW_TYPES = {
    "STRING": pa.string(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "BINARY": pa.binary(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def at(**elapsed: float) -> datetime:
    """Return `BASE_TIME` (noon UTC) shifted by the given `timedelta` arguments."""
    return BASE_TIME + timedelta(**elapsed)


def make_record(
    offset: int, value=..., *, topic="t", partition=0, key=None, time=None
) -> tuple:
    """Build a log row. The value defaults to `v<offset>`."""
    value = f"v{offset}" if value is ... else value
    return (
        topic,
        partition,
        offset,
        key,
        value.encode() if isinstance(value, str) else value,
        time,
    )


def make_records(offsets: Iterable[int], **fields) -> list[tuple]:
    return [make_record(offset, **fields) for offset in offsets]


def make_archive_row(
    offset: int | None, value=..., *, topic="t", partition=0, file_id=1
) -> tuple:
    """Build an `archive_rows` row. The value defaults to `v<offset>`."""
    return file_id, topic, partition, offset, f"v{offset}" if value is ... else value


def expected_archive_rows(
    offsets: Iterable[int], topic="t", partition=0
) -> list[tuple]:
    """Return the rows expected from a partitioned archive of `make_records(offsets)`."""
    return [(topic, partition, offset, f"v{offset}") for offset in offsets]


def table(spark: SparkSession, table_name: str, rows: Iterable[Sequence]) -> DataFrame:
    return create_local_df(spark, rows, schemas.TABLE_SCHEMAS[table_name])


def flat_files(spark: SparkSession, content_by_path: dict[str, str]) -> DataFrame:
    """Build a `flat_files` DataFrame from `{"folder/file_name": text}`. File IDs start at 1."""
    rows = [
        (file_id, *path.split("/", 1), BASE_TIME, content)
        for file_id, (path, content) in enumerate(content_by_path.items(), 1)
    ]
    return table(spark, "flat_files", rows)


def write_table(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    columns = [
        column.split() for column in schemas.TABLE_SCHEMAS[table_name].split(",")
    ]
    schema = pa.schema(
        [(column, _ARROW_TYPES[sql_type]) for column, sql_type in columns]
    )
    row_dicts = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(row_dicts, schema), path)


def read_visible_files(folder: Path) -> dict[str, bytes]:
    """Return file contents by relative path, skipping files and folders prefixed with `_` or `.`."""
    paths = [path.relative_to(folder) for path in folder.rglob("*") if path.is_file()]
    return {
        str(path): (folder / path).read_bytes()
        for path in paths
        if not any(part.startswith(("_", ".")) for part in path.parts)
    }


class StreamInputFolder:
    """Input folder for a file stream. Each `deliver` call adds one Parquet file."""

    def __init__(
        self, spark: SparkSession, path: Path, table_name: str = "topic_records"
    ) -> None:
        self.spark = spark
        self.path = path
        self._name = table_name
        self._n_files = 0
        path.mkdir()

    def deliver(self, rows: Iterable[Sequence]) -> StreamInputFolder:
        self._n_files += 1
        staging_path = self.path / "_incoming"
        write_table(staging_path, self._name, rows)
        # The file stream source processes files in modification time order.
        os.utime(staging_path, (self._n_files, self._n_files))
        staging_path.rename(self.path / f"{self._n_files}.parquet")
        return self

    def log(self, max_files: int | None = None) -> FileLog:
        return FileLog(self.spark, str(self.path), max_files)


def wait_until(condition: Callable[[], object], timeout_seconds: float = 60) -> None:
    deadline = monotonic() + timeout_seconds
    while not condition():
        assert monotonic() < deadline, "timed out"
        sleep(0.02)
