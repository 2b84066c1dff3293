"""Snapshot flat archives into a table of files (`schemas.FLAT_FILES_SCHEMA`) and restore them.

Flat archives consist of many small files. A snapshot can be audited repeatedly without reopening
each file, and can be used to move the archives to another file system.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping
from functools import reduce

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    left,
    lit,
    regexp_replace,
    sha2,
    substr,
    when,
    xxhash64,
)

from logcellar.sources.flat_format import is_visible
from logcellar.sources.listing import read_whole_files
from logcellar.storage import Folder

_UNSAFE_CHAR_PATTERN = "[^A-Za-z0-9_]"
_READABLE_LENGTH = 64
_DIGEST_LENGTH = 16
_SAFE_DATA_FILE_PATTERN = r"\A[A-Za-z0-9][\w.-]{0,200}\.csv\z"
_SAFE_HIDDEN_FILE_PATTERN = r"\A[_.][\w-][\w.-]{0,200}(/[\w-][\w.-]{0,200})*\z"


def create_snapshot(
    spark: SparkSession, folders: Mapping[str, str], most_bytes: int = 2**27
) -> DataFrame:
    """Return the visible, non-empty files in `folders`, a mapping of archive name to path.

    Each file is loaded as a single value, so a file larger than `most_bytes` raises ValueError.
    Use `FlatArchive` to read files of any size.
    """

    def snapshot_folder(name: str, folder: Folder) -> DataFrame:
        files_df = read_whole_files(folder)
        for (path,) in (
            files_df.filter(col("length") > most_bytes).select("path").take(1)
        ):
            raise ValueError(
                f"{path} has more than {most_bytes} bytes and cannot be packed"
            )
        return files_df.select(
            xxhash64("path").alias("flat_file_id"),
            lit(name).alias("folder"),
            substr("path", lit(len(f"{folder.uri}/") + 1)).alias("file_name"),
            col("modificationTime").alias("modified_at"),
            "content",
        )

    snapshot_dfs = [
        snapshot_folder(name, Folder(spark, path)) for name, path in folders.items()
    ]
    return reduce(DataFrame.unionByName, snapshot_dfs)


def unpacked_path(root: str, folder: str) -> str:
    """Return the path that `restore_snapshot` writes a folder to.

    Folder names come from data, so each is sanitized into a single safe, unique path segment.
    """
    sanitized_name = re.sub(_UNSAFE_CHAR_PATTERN, "-", folder)[:_READABLE_LENGTH]
    return f"{root}/{hashlib.sha256(folder.encode()).hexdigest()[:_DIGEST_LENGTH]}-{sanitized_name}"


def restore_snapshot(files_df: DataFrame, root: str) -> None:
    """Restore every file in a snapshot, byte for byte, under `root`, which must not exist yet.

    Spark's writers cannot set a file name or omit the trailing newline, so tasks write through
    Arrow's file system API. Task retries are idempotent: they write the same bytes and paths.
    """
    target = Folder(files_df.sparkSession, root)
    if target.exists():
        raise FileExistsError(root)
    root_uri = re.sub("^s3a:", "s3:", target.encoded_uri)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base = pyarrow.fs.FileSystem.from_uri(root_uri)
        created_dirs = set()
        for batch in batches:
            for name, content in zip(batch["path"].to_pylist(), batch["content"]):
                parent = f"{base}/{name}".rpartition("/")[0]
                if parent not in created_dirs:
                    file_system.create_dir(parent)
                    created_dirs.add(parent)
                with file_system.open_output_stream(
                    f"{base}/{name}", compression=None
                ) as stream:
                    stream.write(content.as_buffer())
            yield batch.select(["path"])

    path = concat_ws(
        "/", _sanitize_folder_name(col("folder")), _sanitize_file_path(col("file_name"))
    )
    output_df = files_df.select(path.alias("path"), "content")
    output_df.mapInArrow(write_files, "path STRING").write.format("noop").mode(
        "append"
    ).save()


def _sanitize_folder_name(folder: Column) -> Column:
    sanitized_name = left(
        regexp_replace(folder, _UNSAFE_CHAR_PATTERN, "-"), lit(_READABLE_LENGTH)
    )
    return concat_ws("-", left(sha2(folder, 256), lit(_DIGEST_LENGTH)), sanitized_name)


def _sanitize_file_path(name: Column) -> Column:
    """Keep safe file names and replace any that could allow path traversal or mislead a reader."""
    fallback_name = concat(lit("renamed~"), col("flat_file_id"), lit(".csv"))
    return (
        when(
            name.rlike(_SAFE_DATA_FILE_PATTERN) | name.rlike(_SAFE_HIDDEN_FILE_PATTERN),
            name,
        )
        .when(is_visible(name), fallback_name)
        .otherwise(concat(lit("_"), fallback_name))
    )
