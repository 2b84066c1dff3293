"""Archive full records (key, timestamp and raw value) as Parquet, partitioned by topic and day.

Duplicates are detected however late they arrive, so a watermark cannot bound the deduplication
state. The archive itself serves as that state: duplicates share a timestamp, so each batch is
compared only with the time ranges it covers in each topic and day. This also makes batch replays
idempotent. Records with a null timestamp are deduplicated by offset, and are looked up only if
they fall below the end offset tracked for such records in each partition.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    get,
    isnull,
    lit,
    nvl,
    octet_length,
    sha2,
    unhex,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from logcellar import frames, schemas
from logcellar.functions.clock import utc_day
from logcellar.functions.text import byte_length
from logcellar.operators import offset_sets
from logcellar.schemas import PARTITION_KEY_COLUMNS, RECORD_KEY_COLUMNS
from logcellar.skew import BatchStats, join_lookup, sorted_unique
from logcellar.sources.listing import (
    HIVE_DEFAULT_PARTITION,
    parse_topic_folder,
    get_topic_column,
)
from logcellar.sources.positions import (
    TopicPartition,
    collect_positions,
    get_next_offsets,
    filter_by_offset_ranges,
)
from logcellar.sources.staging import StagedAppend, recover_committed_appends
from logcellar.storage import (
    STRICT_READ,
    Folder,
    JsonStateStore,
    escape_glob,
    scratch_folder,
)
from logcellar.streaming.batches import each_batch

_TIME_TESTS = 64
_COPY_COUNTERS = 512


class DailyArchive:
    """An archive that stores each record once, regardless of delivery order or redeliveries.

    Late records are written to the partition for their event date. Each topic has one default
    partition for records with a null timestamp.
    """

    _schema = f"{schemas.LOG_SCHEMA}, day DATE"
    _identity = "offset"
    """The deduplication key column within a topic partition."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self._memo = JsonStateStore(self.folder, "_untimed")
        self._untimed_ends: dict[TopicPartition, int] = {}

    def follow(
        self, stream: DataFrame, interval_ms: int | None = None
    ) -> StreamingQuery:
        """Archive a stream of log rows, resuming from the checkpoint if one exists."""
        recover_committed_appends(self.folder)
        self._untimed_ends = self._stored_untimed_ends()
        dated_df = stream.withColumn("day", utc_day(col("timestamp")))
        checkpoint = f"{self.folder.path}/_checkpoint"
        return each_batch(
            self._identified(dated_df), self._append_new, interval_ms, checkpoint
        )

    def read(self) -> DataFrame:
        if self.folder.glob("topic=*"):
            archived_df = self._scan([""])
        else:
            archived_df = frames.create_local_df(self.spark, [], self._schema)
        return archived_df.select(
            *RECORD_KEY_COLUMNS, "day", "key", "value", "timestamp"
        )

    def _identified(self, df: DataFrame) -> DataFrame:
        return df

    def _append_new(self, batch_df: DataFrame, _batch_id: int) -> None:
        # Spark's default timestamp type has no Parquet statistics. Only the stream's session is affected.
        batch_df.sparkSession.conf.set(
            "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
        )
        with frames.cached(batch_df), scratch_folder(self.spark) as temp_dir:
            batch_ranges = self._stretches_of(batch_df)
            if not batch_ranges:
                return
            batch_stats = BatchStats(
                n_rows=sum(row.n_rows for row in batch_ranges),
                n_bytes=sum(row.n_bytes for row in batch_ranges),
                most_copies=max(row.most_copies or 1 for row in batch_ranges),
            )
            candidates_df = self._stored_near(batch_ranges)
            new_df = (
                batch_df
                if candidates_df is None
                else self._without(batch_df, candidates_df, temp_dir.path)
            )
            sort_columns = ["topic", "day", "timestamp", "partition", self._identity]
            deduplicated_df = sorted_unique(new_df, sort_columns, batch_stats)
            self._note_untimed(batch_ranges)
            StagedAppend(
                self.folder, deduplicated_df.write.format("parquet"), "topic", "day"
            ).commit()

    def _stretches_of(self, batch_df: DataFrame) -> list[Row]:
        """Collect the `first` to `last` ranges that a batch covers, with statistics for each.

        These are timestamp ranges per topic and `day`, or offset ranges per partition for records
        with a null timestamp.
        """
        range_value = coalesce(unix_micros("timestamp"), "offset")
        key_hash = xxhash64(*PARTITION_KEY_COLUMNS, self._identity)
        most_frequent = call_function(
            "approx_top_k", key_hash, lit(1), lit(_COPY_COUNTERS)
        )
        null_ts_partition = when(isnull("day"), col("partition")).alias("partition")
        day = col("day").cast("string").alias("day")
        ranges_df = batch_df.groupBy("topic", day, null_ts_partition).agg(
            F.min(range_value).alias("first"),
            F.max(range_value).alias("last"),
            count("*").alias("n_rows"),
            F.sum(byte_length(col("key")) + byte_length(col("value"))).alias("n_bytes"),
            get(most_frequent, 0)["count"].alias("most_copies"),
        )
        return frames.collect_metadata(ranges_df, "days of topics")

    def _stored_near(self, batch_ranges: list[Row]) -> DataFrame | None:
        """Return archived rows that the batch may duplicate, listing only the relevant folders."""
        topic_folders = {
            parse_topic_folder(name): name for name, _ in self.folder.glob("topic=*")
        }

        def get_existing_folders(ranges: list[Row]) -> list[str]:
            known_topic_ranges = (row for row in ranges if row.topic in topic_folders)
            names = {
                f"{topic_folders[row.topic]}/day={row.day or HIVE_DEFAULT_PARTITION}"
                for row in known_topic_ranges
            }
            return sorted(filter(self.folder.has, names))

        time_ranges = [row for row in batch_ranges if row.day]
        overlapping_ranges = [
            row
            for row in batch_ranges
            if not row.day
            and row.first < self._untimed_ends.get(_get_topic_partition(row), 0)
        ]
        scans = []
        if folders := get_existing_folders(time_ranges):
            scans.append(
                self._scan(folders).filter(_build_time_range_predicate(time_ranges))
            )
        if folders := get_existing_folders(overlapping_ranges):
            offset_ranges = {
                _get_topic_partition(row): (row.first, row.last)
                for row in overlapping_ranges
            }
            scans.append(filter_by_offset_ranges(self._scan(folders), offset_ranges))
        return reduce(DataFrame.unionByName, scans) if scans else None

    def _stored_untimed_ends(self) -> dict[TopicPartition, int]:
        state = self._memo.load()
        if state is None:
            next_offsets_df = get_next_offsets(self.read().filter("day IS NULL"))
            end_offsets = (
                collect_positions(next_offsets_df)
                if self.folder.glob("topic=*")
                else {}
            )
            self._memo.save(state := [(*tp, end) for tp, end in end_offsets.items()])
        return {
            TopicPartition(topic, partition): end for topic, partition, end in state
        }

    def _note_untimed(self, batch_ranges: list[Row]) -> None:
        """Advance the end offsets of null-timestamp records before the batch is written.

        If the write then fails, the only cost is an extra archive lookup.
        """
        updated_offsets = {
            _get_topic_partition(row): row.last + 1
            for row in batch_ranges
            if not row.day
            and row.last >= self._untimed_ends.get(_get_topic_partition(row), 0)
        }
        if updated_offsets:
            self._untimed_ends |= updated_offsets
            self._memo.save([(*tp, end) for tp, end in self._untimed_ends.items()])

    def _without(
        self, batch_df: DataFrame, archived_df: DataFrame, temp_path: str
    ) -> DataFrame:
        """Drop already archived rows, comparing only keys to avoid shuffling payloads."""
        duplicates_df = frames.save_table(
            offset_sets.shared(batch_df, archived_df), temp_path
        )
        return offset_sets.filter_not_in_bitmap(batch_df, duplicates_df)

    def _scan(self, subfolders: list[str]) -> DataFrame:
        paths = [escape_glob(f"{self.folder.path}/{name}") for name in subfolders]
        reader = self.spark.read.schema(self._schema).options(**STRICT_READ)
        df = reader.option("basePath", self.folder.path).parquet(*paths)
        return df.withColumn("topic", get_topic_column())


class MessageArchive(DailyArchive):
    """An archive that stores each message once, even if the producer resent it at a new offset.

    Records are duplicates if their partition, key, value and non-null timestamp match. Each
    partition must arrive in offset order for the first occurrence to be the one retained. The
    SHA-256 hash is stored with each message, so later batches never read archived payloads.
    """

    _schema = f"{DailyArchive._schema}, message_id BINARY"
    _identity = "message_id"

    def _identified(self, df: DataFrame) -> DataFrame:
        key = col("key")
        value = col("value")
        timestamp_micros = unix_micros("timestamp")
        # Length prefixes mark the key/value boundary and distinguish null from empty.
        header = concat_ws(
            ",",
            coalesce(
                timestamp_micros.cast("string"), concat(lit("untimed "), col("offset"))
            ),
            coalesce(octet_length(key), lit(-1)),
            coalesce(octet_length(value), lit(-1)),
            lit(""),
        )
        empty_bytes = lit(b"")
        message = concat(
            header.cast("binary"), nvl(key, empty_bytes), nvl(value, empty_bytes)
        )
        return df.withColumn("message_id", unhex(sha2(message, 256)))

    def _without(
        self, batch_df: DataFrame, archived_df: DataFrame, temp_path: str
    ) -> DataFrame:
        join_keys = [*PARTITION_KEY_COLUMNS, self._identity]
        batch_keys_df = frames.broadcast_if_small(batch_df.select(*join_keys))
        duplicates_df = archived_df.select(*join_keys).join(
            batch_keys_df.distinct(), join_keys, "left_semi"
        )
        return join_lookup(
            batch_df,
            frames.save_table(duplicates_df, temp_path),
            join_keys,
            "left_anti",
        )


def _get_topic_partition(row: Row) -> TopicPartition:
    return TopicPartition(row.topic, row.partition)


def _build_time_range_predicate(time_ranges: list[Row]) -> str:
    """Build a timestamp predicate from literals so that pushdown can skip row groups.

    When there are many ranges, neighbouring ones are merged to limit the number of clauses.
    """
    bounds = sorted((row.first, row.last) for row in time_ranges)
    group_size = math.ceil(len(bounds) / _TIME_TESTS)
    groups = (
        bounds[start : start + group_size]
        for start in range(0, len(bounds), group_size)
    )
    return " OR ".join(
        f"(timestamp >= timestamp_micros({group[0][0]})"
        f" AND timestamp <= timestamp_micros({max(last for _, last in group)}))"
        for group in groups
    )
