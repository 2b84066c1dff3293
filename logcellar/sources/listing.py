"""Read a folder's files into DataFrames and parse topics from partition folder names."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, substring_index

from logcellar.functions.text import decode_utf8
from logcellar.storage import STRICT_READ, Folder, escape_glob

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)

HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
"""Spark's folder name for a null or empty partition value, which it reads back as null."""


def read_files(
    spark: SparkSession,
    folder: Folder,
    file_format: str,
    schema: str,
    levels: str,
    paths: Sequence[str] | None = None,
    **options: str,
) -> DataFrame:
    """Scan the visible files. `levels` is the DDL schema of the folder's partition columns.

    If full file `paths` are provided, scan only those files without listing the folder.
    """
    reader = spark.read.format(file_format).schema(
        f"{schema}, {levels}" if levels else schema
    )
    reader = reader.options(recursiveFileLookup=not levels, **STRICT_READ, **options)
    if paths is None:
        return reader.load(escape_glob(folder.path))
    return reader.option("basePath", folder.uri).load(
        [escape_glob(path) for path in paths]
    )


def read_whole_files(folder: Folder, levels: str = "") -> DataFrame:
    """Return one row per visible, non-empty file, with its `file_name` and decoded `content`.

    A file is opened only if its content is used.
    """
    return read_files(
        folder.spark, folder, "binaryFile", _BINARY_FILE_SCHEMA, levels
    ).withColumns(
        {
            "file_name": substring_index("path", "/", -1),
            "content": decode_utf8(col("content")),
        }
    )


def get_topic_column() -> Column:
    """Return the `topic` column from `topic=<name>` folders, mapping null to an empty string."""
    return coalesce("topic", lit("")).alias("topic")


def parse_topic_folder(folder_name: str) -> str:
    topic = unquote(folder_name.removeprefix("topic="))
    return "" if topic == HIVE_DEFAULT_PARTITION else topic
