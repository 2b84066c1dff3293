"""The log source interface and a Parquet-backed implementation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    lag,
    struct,
    unix_micros,
    xxhash64,
    zeroifnull,
)

from logcellar import schemas
from logcellar.functions import bits
from logcellar.schemas import PARTITION_KEY_COLUMNS, RECORD_KEY_COLUMNS
from logcellar.sources.positions import Positions, Reset, fill_missing_with_latest, seek
from logcellar.storage import Folder, escape_glob

# By default, Spark ignores files that are more than a week older than the newest file.
_UNLIMITED_FILE_AGE = "36500d"


class LogSource(Protocol):
    """A log that can be read as a stream from given positions.

    `reset` is the source's configured offset reset policy, if any, for partitions with no position.
    """

    spark: SparkSession
    reset: Reset | None

    def open(
        self,
        positions: Positions,
        reset_policy: Reset,
        topics: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return a stream of `schemas.LOG_SCHEMA` rows for `topics`, or for all topics if None.

        Partitions in `positions` start at that offset, inclusive; the rest follow `reset_policy`.
        """


def stream_files(
    spark: SparkSession, path: str, schema: str, max_files: int | None = None
) -> DataFrame:
    """Stream a Parquet file, or a folder of Parquet files recursively, oldest files first."""
    reader = spark.readStream.schema(schema)
    reader = reader.options(recursiveFileLookup=True, maxFileAge=_UNLIMITED_FILE_AGE)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    location = Folder(spark, path)
    if not location.is_file():
        return reader.parquet(escape_glob(path))
    # The file source accepts a single file only if its path is a glob pattern.
    parent, _, name = escape_glob(location.uri).rpartition("/")
    return reader.parquet(f"{parent}/{{{name}}}")


@dataclass(frozen=True)
class FileLog:
    """A log stored as Parquet files, with new files added as records arrive.

    `max_files` limits the files per micro-batch; by default a batch reads all new files. Jobs that
    resume by offset need each partition's offsets to increase across batches, as on a broker, so
    `open` rejects out-of-order files when a limit is set.
    """

    spark: SparkSession
    path: str
    max_files: int | None = None
    reset: Reset | None = None

    def read(self, topics: Sequence[str] | None = None) -> DataFrame:
        """Return the log's current contents as a batch DataFrame."""
        reader = self.spark.read.schema(schemas.LOG_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return _filter_by_topics(reader.parquet(escape_glob(self.path)), topics)

    def stream(self, topics: Sequence[str] | None = None) -> DataFrame:
        """Return a streaming DataFrame that reads the log from the beginning."""
        return _filter_by_topics(
            stream_files(self.spark, self.path, schemas.LOG_SCHEMA, self.max_files),
            topics,
        )

    def open(
        self,
        positions: Positions,
        reset_policy: Reset,
        topics: Sequence[str] | None = None,
    ) -> DataFrame:
        if self.max_files is not None:
            self._require_rising_files(topics)
        if reset_policy is Reset.LATEST:
            positions = fill_missing_with_latest(self.read(topics), positions)
        return seek(
            self.stream(topics), positions, keep_unlisted=reset_policy is not Reset.SKIP
        )

    def _require_rising_files(self, topics: Sequence[str] | None) -> None:
        """Raise if a record could first arrive after a higher offset. Redeliveries are ignored."""
        modified_at = unix_micros("_metadata.file_modification_time").alias("time")
        file_keys = [*PARTITION_KEY_COLUMNS, "time", "file"]
        word, mask = col("word"), col("mask")
        preceding_window = Window.orderBy("time").rangeBetween(
            Window.unboundedPreceding, -1
        )
        seen_mask = zeroifnull(
            bit_or(mask).over(
                preceding_window.partitionBy(*PARTITION_KEY_COLUMNS, "word")
            )
        )
        new_ranges_df = (
            self.read(topics)
            .select(
                *RECORD_KEY_COLUMNS,
                modified_at,
                xxhash64("_metadata.file_path").alias("file"),
            )
            .groupBy(*file_keys, bits.word_index(col("offset")).alias("word"))
            .agg(bit_or(bits.offset_mask(col("offset"))).alias("mask"))
            .withColumn("mask", bits.clear_bits(mask, seen_mask))
            .filter(mask != 0)
            .groupBy(*file_keys)
            .agg(
                F.min(bits.offset_at(word, bits.lowest_bit(mask))).alias("first"),
                F.max(bits.offset_at(word, bits.highest_bit(mask))).alias("last"),
            )
        )
        offset_window = Window.partitionBy(*PARTITION_KEY_COLUMNS).orderBy("first")
        with_previous_df = new_ranges_df.withColumn(
            "below", lag(struct("last", "time")).over(offset_window)
        )
        for row in with_previous_df.filter(
            "below.last > first OR below.time >= time"
        ).take(1):
            raise ValueError(
                f"the files of {self.path} do not rise in partition {row.partition} of "
                f"{row.topic!r}, so a restart between limited batches would lose records; "
                "read them without a file limit, or through catch_up"
            )


def _filter_by_topics(df: DataFrame, topics: Sequence[str] | None) -> DataFrame:
    return df if topics is None else df.filter(col("topic").isin(list(topics)))
