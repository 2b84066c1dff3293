"""Helpers for running this library's NumPy and Arrow code in Spark's Python workers."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from logcellar.storage import Folder, new_work_path

ArrowBatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

_PACKAGE_DIR = Path(__file__).resolve().parent
_contexts_with_library = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors once per SparkContext, so they don't need it installed."""
    spark_context = spark.sparkContext
    if spark_context in _contexts_with_library or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    folder = Folder(spark, new_work_path(spark, "library"))
    zip_name = f"{folder.path.rpartition('/')[2]}.zip"
    folder.write_bytes(zip_name, zip_buffer.getvalue())
    spark_context.addPyFile(f"{folder.uri}/{zip_name}")
    _contexts_with_library.add(spark_context)


def map_batches(df: DataFrame, func: ArrowBatchFunction, schema: str) -> DataFrame:
    """Ship this library to the executors, then apply `func` with `mapInArrow`."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)
