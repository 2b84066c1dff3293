"""Schemas and reader for the Parquet tables of a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logcellar.storage import Folder, escape_glob

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
}

_MIN_BYTES_PER_TASK = 2 * 1024 * 1024
_ROW_GROUP_BYTES = 128 * 1024 * 1024


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet`, which may be a single file or a directory.

    A single file with one row group would run all text processing on one core, so its rows are
    repartitioned by id.
    """
    location = Folder(spark, f"{folder}/{name}.parquet")
    df = spark.read.schema(SCHEMAS[name]).parquet(escape_glob(location.path))
    if not location.is_file() or (file_size := location.size()) > _ROW_GROUP_BYTES:
        return df
    n_partitions = min(
        spark.sparkContext.defaultParallelism, file_size // _MIN_BYTES_PER_TASK + 1
    )
    return df.repartition(n_partitions, df.columns[0]) if n_partitions > 1 else df
