"""Archive valid UTF-8 payloads and quarantine invalid ones as raw bytes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from logcellar.functions.text import is_utf8
from logcellar.schemas import RECORD_KEY_COLUMNS
from logcellar.storage import escape_glob
from logcellar.streaming.batches import create_stream_writer

_SCHEMA = "topic STRING, partition INT, offset BIGINT, value STRING, raw_value BINARY, route STRING"


def route_by_encoding(log_df: DataFrame) -> DataFrame:
    """Route null and valid UTF-8 values to `archive` as text, and the rest to `quarantine` as bytes."""
    value = col("value")
    is_valid = value.isNull() | is_utf8(value)
    return log_df.select(
        *RECORD_KEY_COLUMNS,
        when(is_valid, "archive").otherwise("quarantine").alias("route"),
        when(is_valid, value.cast("string")).alias("value"),
        when(~is_valid, value).alias("raw_value"),
    )


@dataclass(frozen=True)
class QuarantiningArchive:
    """An archive partitioned into `route=archive` and `route=quarantine`.

    Both partitions share one Spark file sink, so the source is read once and each batch is
    committed to both atomically. Read them through the parent folder, whose metadata log lists
    the committed files.
    """

    spark: SparkSession
    path: str

    def follow(
        self, stream: DataFrame, interval_ms: int | None = None
    ) -> StreamingQuery:
        writer = create_stream_writer(
            route_by_encoding(stream), interval_ms, f"{self.path}/_checkpoint"
        )
        return writer.format("parquet").partitionBy("route").start(self.path)

    def read(self) -> DataFrame:
        """Return both archived and quarantined rows."""
        df = self.spark.read.schema(_SCHEMA).parquet(escape_glob(self.path))
        return df.select(*RECORD_KEY_COLUMNS, "route", "value", "raw_value")
