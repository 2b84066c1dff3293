"""Incrementally maintained streaming views that stay exact across out-of-order data and restarts."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.streaming import StreamingQuery

from logcellar.frames import cached
from logcellar.functions.text import decode_utf8
from logcellar.schemas import PARTITION_KEY_COLUMNS
from logcellar.sources import flat_format
from logcellar.sources.merge_table import MergeTable
from logcellar.streaming.batches import each_batch


class StreamView(ABC):
    """Base class for a materialized aggregate of a stream.

    A subclass declares the `schema` of its state, how input rows become state rows (`changes`),
    and how state rows with the same key are merged (`combine`).
    """

    schema: str

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = MergeTable(spark, path, self.schema, self.combine)

    def follow(
        self, stream_df: DataFrame, interval_ms: int | None = None
    ) -> StreamingQuery:
        """Start merging a stream into the table, resuming from the checkpoint if one exists."""
        return each_batch(
            self.changes(stream_df), self.merge, interval_ms, self.table.checkpoint
        )

    @abstractmethod
    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Project the stream to state rows. Runs before micro-batching to prune the source scan."""

    @abstractmethod
    def combine(self, state_df: DataFrame) -> DataFrame:
        """Aggregate state rows into one row per key."""

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.merge(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


class LatestValues(StreamView):
    """The latest value for each key by offset, excluding keys whose latest value is null.

    Tombstones are retained in the state so a late-arriving record cannot restore a deleted key.
    """

    schema = "topic STRING, partition INT, key BINARY, offset BIGINT, value STRING"

    def changes(self, stream_df: DataFrame) -> DataFrame:
        keyed_df = stream_df.filter(col("key").isNotNull())
        return keyed_df.select(
            *PARTITION_KEY_COLUMNS,
            "key",
            "offset",
            decode_utf8(col("value")).alias("value"),
        )

    def combine(self, state_df: DataFrame) -> DataFrame:
        return state_df.groupBy(*PARTITION_KEY_COLUMNS, "key").agg(
            F.max("offset").alias("offset"), max_by("value", "offset").alias("value")
        )

    def read(self) -> DataFrame:
        return self.table.read().filter(col("value").isNotNull())


class FlatRecords(StreamView):
    """Deduplicated flat archive records, ingested from a file stream.

    All distinct values for an offset are retained, since they may come from different partitions.
    Malformed records are written to `quarantine` with their source file name.
    """

    schema = "folder STRING, offset BIGINT, value STRING, n_copies BIGINT, first_seen TIMESTAMP"

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.quarantine = MergeTable(
            spark,
            f"{path}/quarantine",
            "folder STRING, file_name STRING, raw_offset STRING, value STRING",
            lambda df: df.hint("rebalance"),
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        files_df = stream_df.withColumnRenamed("modified_at", "first_seen")
        records_df = flat_format.parse_records(
            files_df, "folder", "file_name", "first_seen"
        )
        return records_df.withColumn("n_copies", lit(1).cast("long"))

    def combine(self, state_df: DataFrame) -> DataFrame:
        return state_df.groupBy("folder", "offset", "value").agg(
            F.sum("n_copies").alias("n_copies"), F.min("first_seen").alias("first_seen")
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        is_malformed = col("offset").isNull()
        with cached(batch_df):
            self.quarantine.merge(batch_df.filter(is_malformed), batch_id)
            self.table.merge(batch_df.filter(~is_malformed), batch_id)
