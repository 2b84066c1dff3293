"""A folder of Parquet tables describing a broker and its archives (see `schemas.TABLE_SCHEMAS`)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from logcellar import schemas
from logcellar.sources.log import FileLog, stream_files
from logcellar.storage import Folder, escape_glob


@dataclass(frozen=True)
class Tables:
    """Reader for tables at `<folder>/<name>.parquet`, each a single file or a folder of files."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
            escape_glob(self._path(name))
        )

    def __contains__(self, name: str) -> bool:
        return Folder(self.spark, self.folder).has(f"{name}.parquet")

    def stream(self, name: str) -> DataFrame:
        return stream_files(self.spark, self._path(name), schemas.TABLE_SCHEMAS[name])

    def log(self) -> FileLog:
        """Return `topic_records` as a source that jobs can subscribe to."""
        return FileLog(self.spark, self._path("topic_records"))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
