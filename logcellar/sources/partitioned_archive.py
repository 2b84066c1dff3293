"""The lossless archive: `offset,value` CSV in one folder per topic and partition.

    <path>/topic=orders/partition=3/batch-12-next-5081-part-00000-<uuid>.c000.csv

Null is stored as nothing and the empty text as `""`, and nothing is trimmed, so every text comes
back as it was. A file that a streaming batch wrote says in its name where its partition goes on,
which lets a restart find its positions from the listing instead of reading the whole archive.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    regexp_extract,
    shiftright,
    spark_partition_id,
    substring_index,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from logcellar.frames import broadcast_if_small, collect_metadata, create_local_df
from logcellar.schemas import PARTITION_KEY_COLUMNS, RECORD_KEY_COLUMNS, TABLE_SCHEMAS
from logcellar.skew import find_hot_keys
from logcellar.sources.flat_archive import MAX_ROWS_PER_FILE
from logcellar.sources.listing import (
    parse_topic_folder,
    read_files,
    get_topic_column,
    read_whole_files,
)
from logcellar.sources.positions import (
    Positions,
    TopicPartition,
    collect_positions,
    get_next_offsets,
    seek,
)
from logcellar.sources.staging import StagedAppend, recover_committed_appends
from logcellar.storage import STRICT_READ, Folder, JsonStateStore, escape_glob

_WRITE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
}
_READ_OPTIONS = {
    "multiLine": True,
    "lineSep": "\n",
    "mode": "PERMISSIVE",
    # With no null marker set, only empty unquoted fields are read as null.
    "nullValue": None,
    # The parser allocates a new buffer per file, and most files are far smaller than the default.
    "inputBufferSize": 64 * 1024,
    **STRICT_READ,
}

_SUPERSEDED_FILES_DIR = "_retired/files"
_BATCH_FILE_PATTERN = r"\Abatch-\d+-next-(\d+)-part-"
_OFFSET_BUCKET_BITS = 19


class BatchFile(NamedTuple):
    """Metadata for a file written by a batch."""

    topic: str
    partition: int
    file_name: str
    size_bytes: int


class ResumePoint(NamedTuple):
    """The next offset per partition, and the next batch id after those found in file names."""

    positions: dict[TopicPartition, int]
    next_batch_id: int


class PartitionedArchive:
    """A single-writer archive with columns `topic`, `partition`, `offset` and string `value`.

    `notes` is a DDL string of extra columns stored after the value. Readers that do not declare
    them see only the standard columns.
    """

    def __init__(self, spark: SparkSession, path: str, notes: str = "") -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        data_schema = ", ".join(filter(None, ["offset BIGINT, value STRING", notes]))
        self._schema = f"topic STRING, partition INT, {data_schema}"
        self._columns = StructType.fromDDL(self._schema).names

    def create(self, df: DataFrame, *, unique: bool = False) -> PartitionedArchive:
        """Write a new archive, which is complete once `_SUCCESS` exists. Never overwrites.

        Set `unique` if there are no duplicate record keys, to skip the hot key detection pass.
        """
        is_hot = None if unique else find_hot_keys(df, RECORD_KEY_COLUMNS)
        return self.create_as_arranged(cluster_by_offset(df, is_hot))

    def create_as_arranged(
        self, df: DataFrame, rows_per_file: int = MAX_ROWS_PER_FILE
    ) -> PartitionedArchive:
        """Like `create`, but without repartitioning and with files capped at `rows_per_file`."""
        self._writer(df, rows_per_file).partitionBy(*PARTITION_KEY_COLUMNS).save(
            self.folder.path
        )
        return self

    def stage(self, df: DataFrame) -> StagedAppend:
        """Write rows to a staging folder. Committing the result adds them to the archive."""
        return StagedAppend(
            self.folder, self._writer(df, MAX_ROWS_PER_FILE), *PARTITION_KEY_COLUMNS
        )

    def append(self, df: DataFrame) -> None:
        """Append rows as new files without modifying existing ones."""
        self.stage(cluster_by_offset(df)).commit()

    def append_batch(
        self, df: DataFrame, batch_ids: Mapping[str, int], end_offsets: Positions
    ) -> list[BatchFile]:
        """Append a micro-batch, given its batch id per topic and its exclusive end offsets."""

        def add_batch_prefix(path: str) -> str:
            tp, name = _parse_file_path(path)
            return f"{path.removesuffix(name)}batch-{batch_ids[tp.topic]}-next-{end_offsets[tp]}-{name}"

        new_files = [
            (*_parse_file_path(path), size)
            for path, size in self.stage(df).commit(add_batch_prefix)
        ]
        return [BatchFile(*tp, name, size) for tp, name, size in new_files]

    def retire(self, files_df: DataFrame) -> None:
        """Soft-delete files from `listing`. Physical deletion is left to the archive's owner."""
        retired_df = files_df.select(*PARTITION_KEY_COLUMNS, "file_name").hint(
            "rebalance"
        )
        retired_df.write.parquet(
            f"{self.folder.path}/{_SUPERSEDED_FILES_DIR}/{uuid.uuid4().hex}"
        )

    def retired_files(self) -> DataFrame:
        """Return the `topic`, `partition` and `file_name` of each soft-deleted file."""
        retired_folder = Folder(
            self.spark, f"{self.folder.path}/{_SUPERSEDED_FILES_DIR}"
        )
        schema = "topic STRING, partition INT, file_name STRING"
        if not retired_folder.exists():
            return create_local_df(self.spark, [], schema)
        return read_files(self.spark, retired_folder, "parquet", schema, levels="")

    def read(self) -> DataFrame:
        """Return all archived rows, including duplicates. Unparseable offsets are null."""
        return self.read_with_origin().select(*self._columns)

    def read_with_origin(self) -> DataFrame:
        """Like `read`, with each row's `file_name` and, if a stream wrote it, `batch_id`."""
        if not self.folder.exists():
            return create_local_df(
                self.spark, [], f"{self._schema}, file_name STRING, batch_id BIGINT"
            )
        reader = self.spark.read.schema(self._schema).options(**_READ_OPTIONS)
        file_name = col("_metadata.file_name")
        df = reader.csv(escape_glob(self.folder.path)).select(
            get_topic_column(),
            *self._columns[1:],
            file_name.alias("file_name"),
            _parse_batch_id(file_name).alias("batch_id"),
        )
        return self._without_retired(df)

    def rows_by_file(self) -> DataFrame:
        """Return the archived rows in the `archive_rows` schema, for file-level audits."""
        return self.read_with_origin().select(file_id(), *RECORD_KEY_COLUMNS, "value")

    def listing(self) -> DataFrame:
        """List the non-empty files in the `archive_files` schema, without opening them."""
        if not self.folder.glob("topic=*"):
            return create_local_df(self.spark, [], TABLE_SCHEMAS["archive_files"])
        files_df = read_whole_files(self.folder, "topic STRING, partition INT")
        return self._without_retired(
            files_df.withColumn("topic", get_topic_column())
        ).select(
            file_id(),
            *PARTITION_KEY_COLUMNS,
            "file_name",
            col("length").alias("size_bytes"),
            col("modificationTime").alias("modified_at"),
            _parse_batch_id(col("file_name")).alias("batch_id"),
        )

    def read_from(self, positions: Positions) -> DataFrame:
        """Read the given partitions starting at their positions, pruning earlier batch files."""
        df = self.read_with_origin()
        batch_end = _parse_batch_end_offset(col("file_name"))
        df = df.filter(
            batch_end.isNull() | (batch_end > min(positions.values(), default=0))
        )
        return seek(df, positions, keep_unlisted=False).select(*self._columns)

    def resume_positions(self) -> dict[TopicPartition, int]:
        """Return the next offset (highest archived offset + 1) for each partition."""
        return self.resume_point(remember=False).positions

    def resume_point(self, remember: bool = True) -> ResumePoint:
        """Find where a job resumes. A missing archive has no positions; an unreadable one raises.

        End offsets of batch files are parsed from their names; all other files are scanned. If
        `remember` is set, the scan results are cached with a digest of the file names and sizes,
        and the files are rescanned only when that digest changes. Modification times are ignored.
        """
        if not self.folder.exists():
            return ResumePoint({}, 0)
        recover_committed_appends(self.folder)
        if not self.folder.glob("topic=*"):
            if self.read().inputFiles():
                raise ValueError(
                    f"{self.folder.path} holds files outside topic folders"
                )
            return ResumePoint({}, 0)
        batch_end = _parse_batch_end_offset(col("file_name"))
        digest = bit_xor(when(batch_end.isNull(), xxhash64("file_name", "size_bytes")))
        summary_df = (
            self.listing()
            .groupBy(*PARTITION_KEY_COLUMNS)
            .agg(
                zeroifnull(F.max(batch_end)).alias("end"),
                digest.alias("digest"),
                zeroifnull(F.max("batch_id") + 1).alias("next_batch_id"),
            )
        )
        summaries = {
            TopicPartition(*row[:2]): row
            for row in collect_metadata(summary_df, "partitions")
        }
        digests = {
            tp: row.digest for tp, row in summaries.items() if row.digest is not None
        }
        non_batch_ends = self._ends_of_other_files(digests, remember) if digests else {}
        end_offsets = {
            tp: max(row.end, non_batch_ends.get(tp, 0)) for tp, row in summaries.items()
        }
        next_batch_id = max(
            (row.next_batch_id for row in summaries.values()), default=0
        )
        return ResumePoint(
            {tp: end for tp, end in end_offsets.items() if end}, next_batch_id
        )

    def _ends_of_other_files(
        self, digests: Mapping[TopicPartition, int], remember: bool
    ) -> Positions:
        cache = JsonStateStore(self.folder, "_inherited")
        end_offsets = {
            TopicPartition(topic, partition): end
            for topic, partition, digest, end in cache.load() or []
            if digests.get((topic, partition)) == digest
        }
        if uncached := dict.fromkeys(digests.keys() - end_offsets.keys(), 0):
            non_batch_df = self.read_with_origin().filter(
                _parse_batch_end_offset(col("file_name")).isNull()
            )
            scanned = collect_positions(
                get_next_offsets(seek(non_batch_df, uncached, keep_unlisted=False))
            )
            end_offsets |= uncached | scanned
            if remember:
                cache.save([(*tp, digests[tp], end) for tp, end in end_offsets.items()])
        return end_offsets

    def _without_retired(self, df: DataFrame) -> DataFrame:
        if not self.folder.has(_SUPERSEDED_FILES_DIR):
            return df
        retired_df = broadcast_if_small(self.retired_files())
        return df.join(retired_df, retired_df.columns, "left_anti").select(*df.columns)

    def _writer(self, df: DataFrame, rows_per_file: int) -> DataFrameWriter:
        sorted_df = df.select(*self._columns).sortWithinPartitions(
            *PARTITION_KEY_COLUMNS, "offset"
        )
        return sorted_df.write.format("csv").options(
            maxRecordsPerFile=rows_per_file, **_WRITE_OPTIONS
        )


def cluster_by_offset(df: DataFrame, is_hot: Column | None = None) -> DataFrame:
    """Co-locate adjacent offsets to reduce the number of output files.

    Large partitions are split into offset buckets. Rows with hot keys are bucketed by their input
    Spark partition instead, to avoid skew.
    """
    bucket = shiftright("offset", _OFFSET_BUCKET_BITS)
    if is_hot is not None:
        bucket = when(is_hot, -1 - spark_partition_id()).otherwise(bucket)
    return (
        df.withColumn("_lot", bucket)
        .hint("rebalance", *PARTITION_KEY_COLUMNS, "_lot")
        .drop("_lot")
    )


def file_id() -> Column:
    """Return a `file_id` column that hashes `topic`, `partition` and `file_name`."""
    return xxhash64(*PARTITION_KEY_COLUMNS, "file_name").alias("file_id")


def _parse_file_path(path: str) -> tuple[TopicPartition, str]:
    """Split an archive-relative path into its topic partition and file name."""
    topic_folder, partition_folder, name = path.split("/")
    partition = int(partition_folder.removeprefix("partition="))
    return TopicPartition(parse_topic_folder(topic_folder), partition), name


def _is_batch_file(file_name: Column) -> Column:
    # Evaluated for every row, so run cheap string checks before any regex.
    return file_name.startswith("batch-") & file_name.contains("-next-")


def _parse_batch_id(file_name: Column) -> Column:
    batch_id = substring_index(substring_index(file_name, "-", 2), "-", -1)
    return when(_is_batch_file(file_name), batch_id.try_cast("long"))


def _parse_batch_end_offset(file_name: Column) -> Column:
    end_offset = regexp_extract(file_name, _BATCH_FILE_PATTERN, 1)
    return when(_is_batch_file(file_name), end_offset.try_cast("long"))
