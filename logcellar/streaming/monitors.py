"""Streaming monitors for partition progress, throughput, idle periods and missed archive deadlines."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
    when,
    zeroifnull,
)

from logcellar.frames import broadcast_if_small, cached
from logcellar.functions import bits, clock
from logcellar.functions.text import byte_length
from logcellar.operators import offset_sets
from logcellar.operators.records import filter_valid_offsets
from logcellar.schemas import PARTITION_KEY_COLUMNS, RECORD_KEY_COLUMNS
from logcellar.skew import join_lookup
from logcellar.sources.merge_table import MergeTable
from logcellar.sources.positions import collect_positions, seek
from logcellar.streaming.views import StreamView


class PartitionProgress(StreamView):
    """Tracks each partition's offset range and its counts of rows, distinct records and gaps.

    A second table stores the seen offsets as bitmaps, keyed by the starting `offset` of each word.
    A batch is compared only with the words from its minimum offsets onwards, and the deltas are
    merged into the progress table, which therefore stays small and is never recomputed.
    """

    schema = (
        "topic STRING, partition INT, n_rows BIGINT, n_records BIGINT, first_offset BIGINT,"
        " next_offset BIGINT, n_runs BIGINT, latest_timestamp TIMESTAMP"
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._seen = MergeTable(
            spark,
            f"{path}/seen",
            "topic STRING, partition INT, offset BIGINT, mask BIGINT, continued BOOLEAN",
            lambda df: _merge_bitmaps(df).sortWithinPartitions(*RECORD_KEY_COLUMNS),
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        return stream.select(*RECORD_KEY_COLUMNS, "timestamp")

    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*PARTITION_KEY_COLUMNS).agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_records").alias("n_records"),
            F.min("first_offset").alias("first_offset"),
            F.max("next_offset").alias("next_offset"),
            F.sum("n_runs").alias("n_runs"),
            F.max("latest_timestamp").alias("latest_timestamp"),
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        word_start = bits.offset_at(bits.word_index(col("offset")), lit(0))
        word_stats_df = batch_df.groupBy(
            *PARTITION_KEY_COLUMNS, word_start.alias("word_start")
        ).agg(
            offset_sets.mask_where().alias("mask"),
            count("*").alias("n_rows"),
            F.min("offset").alias("first_offset"),
            (F.max("offset") + 1).alias("next_offset"),
            F.max("timestamp").alias("latest_timestamp"),
        )
        with cached(word_stats_df):
            bitmap_df = _build_bitmaps_with_continuation(word_stats_df)
            seen_df = self._seen.read_unmerged()
            if not self._seen.is_new():
                min_offsets_df = word_stats_df.groupBy(*PARTITION_KEY_COLUMNS).agg(
                    F.min("word_start").alias("next_offset")
                )
                seen_df = seek(
                    seen_df, collect_positions(min_offsets_df), keep_unlisted=False
                )
            changes_df = word_stats_df.unionByName(
                _compute_progress_deltas(bitmap_df, seen_df), allowMissingColumns=True
            )
            # Merge progress first, so a retry after a crash between the merges still sees the old bitmaps.
            self.table.merge(changes_df, batch_id)
            self._seen.merge(bitmap_df, batch_id)

    def read(self) -> DataFrame:
        progress_df = self.table.read().withColumn("n_runs", col("n_runs") - 1)
        return progress_df.withColumnRenamed("n_runs", "n_gaps")


def _build_bitmaps_with_continuation(word_stats_df: DataFrame) -> DataFrame:
    """Return the batch's bitmap words, flagged `continued` if the preceding offset is in the batch."""
    word_start = col("word_start")
    mask = col("mask")
    bitmap_df = word_stats_df.select(
        *PARTITION_KEY_COLUMNS,
        word_start.alias("offset"),
        mask,
        lit(False).alias("continued"),
    )
    last_bit_set_df = word_stats_df.filter(bits.has_bit(mask, lit(bits.WORD_SIZE - 1)))
    continuation_df = last_bit_set_df.select(
        *PARTITION_KEY_COLUMNS, word_start + bits.WORD_SIZE, lit(0), lit(True)
    )
    return bitmap_df.union(continuation_df)


def _merge_bitmaps(bitmap_df: DataFrame) -> DataFrame:
    return bitmap_df.groupBy(*RECORD_KEY_COLUMNS).agg(
        bit_or("mask").alias("mask"), bool_or("continued").alias("continued")
    )


def _compute_progress_deltas(bitmap_df: DataFrame, seen_df: DataFrame) -> DataFrame:
    """Return the change in distinct records and contiguous offset runs for each bitmap word."""
    is_known = col("is_known")
    combined_df = bitmap_df.withColumn("is_known", lit(False))
    combined_df = combined_df.unionByName(seen_df.withColumn("is_known", lit(True)))
    mask = bit_or("mask")
    continued = bool_or("continued")
    old_mask = bit_or(when(is_known, col("mask")).otherwise(0))
    old_continued = bool_or(is_known & col("continued"))
    return combined_df.groupBy(*RECORD_KEY_COLUMNS).agg(
        (bit_count(mask) - bit_count(old_mask)).alias("n_records"),
        (
            _count_run_starts(mask, continued)
            - _count_run_starts(old_mask, old_continued)
        ).alias("n_runs"),
    )


def _count_run_starts(mask: Column, continued: Column) -> Column:
    continues_previous_run = continued & bits.has_bit(mask, lit(0))
    return bit_count(bits.run_starts(mask)) - continues_previous_run.cast("int")


class ThroughputMonitor(StreamView):
    """Tracks rows and bytes per partition over sliding windows. Redeliveries count towards the load.

    State is aggregated per slide interval, so the slide cannot change once the table exists.
    Windows are computed at read time.
    """

    schema = (
        "topic STRING, partition INT, window_start TIMESTAMP, n_rows BIGINT, n_bytes BIGINT,"
        " max_bytes BIGINT"
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        window_minutes: int = 60,
        slide_minutes: int = 30,
    ) -> None:
        if window_minutes % slide_minutes:
            raise ValueError("the window must be a whole number of slides")
        super().__init__(spark, path)
        self._window_minutes = window_minutes
        self._slide_minutes = slide_minutes

    def changes(self, stream: DataFrame) -> DataFrame:
        slide_duration = self._slide_minutes * clock.MINUTE
        value_size = byte_length(col("value"))
        return stream.filter(col("timestamp").isNotNull()).select(
            *PARTITION_KEY_COLUMNS,
            clock.time_bucket_start(
                clock.time_bucket(col("timestamp"), slide_duration), slide_duration
            ).alias("window_start"),
            lit(1).cast("long").alias("n_rows"),
            value_size.alias("n_bytes"),
            value_size.alias("max_bytes"),
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*PARTITION_KEY_COLUMNS, "window_start").agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_bytes").alias("n_bytes"),
            F.max("max_bytes").alias("max_bytes"),
        )

    def read(self) -> DataFrame:
        window = F.window(
            "window_start",
            f"{self._window_minutes} minutes",
            f"{self._slide_minutes} minutes",
        )
        return self.combine(
            self.table.read().withColumn("window_start", window["start"])
        )


class IdlePeriodMonitor(StreamView):
    """Detects periods longer than `minutes` in which a partition received no records.

    Timestamps are grouped into buckets of that length. An idle period cannot fit inside a bucket,
    so the state holds only each bucket's first and last timestamp, and a late record simply updates
    its bucket. Changing `minutes` requires a new table.
    """

    schema = (
        "topic STRING, partition INT, slot BIGINT, first STRUCT<timestamp: TIMESTAMP,"
        " offset: BIGINT>, last TIMESTAMP"
    )

    def __init__(self, spark: SparkSession, path: str, minutes: int = 30) -> None:
        super().__init__(spark, path)
        self._length = minutes * clock.MINUTE

    def changes(self, stream: DataFrame) -> DataFrame:
        timestamp = col("timestamp")
        return stream.filter(timestamp.isNotNull()).select(
            *PARTITION_KEY_COLUMNS,
            clock.time_bucket(timestamp, self._length).alias("slot"),
            struct("timestamp", "offset").alias("first"),
            timestamp.alias("last"),
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*PARTITION_KEY_COLUMNS, "slot").agg(
            F.min("first").alias("first"), F.max("last").alias("last")
        )

    def read(self) -> DataFrame:
        gaps_df = self.table.read().select(
            *PARTITION_KEY_COLUMNS,
            lag("last")
            .over(Window.partitionBy(*PARTITION_KEY_COLUMNS).orderBy("slot"))
            .alias("idle_from"),
            col("first.timestamp").alias("idle_until"),
            col("first.offset").alias("resumed_offset"),
        )
        idle_micros = clock.micros_between(col("idle_from"), col("idle_until"))
        return gaps_df.filter(idle_micros > self._length)


class ArchiveDeadlineMonitor(StreamView):
    """Flags records that were archived `late` (after more than `hours`) or are still `missing`.

    Consumes the stream built by `sightings`. Either side may arrive first, with unbounded delay, so
    the two are merged per record instead of joined with a watermark. A record archived on time can
    never be flagged later, so it is compacted to one bit in its bitmap word's `settled` mask.
    Changing `hours` therefore requires a new table.

    A row's archive time is its file's modification time in `listing`. Rows whose files are not yet
    listed stay pending in a second table, and count as archived as soon as the files are listed.
    """

    schema = (
        "topic STRING, partition INT, offset BIGINT, logged BOOLEAN, timestamp TIMESTAMP,"
        " archived_at TIMESTAMP, settled BIGINT"
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        listing: Callable[[], DataFrame],
        hours: int = 6,
    ) -> None:
        super().__init__(spark, path)
        self._listing = listing
        self._is_late = col("archived_at") > clock.add_hours(col("timestamp"), hours)
        self._recent = MergeTable(
            spark,
            f"{path}/recent",
            "file_id BIGINT, topic STRING, partition INT, word BIGINT, mask BIGINT,"
            " archived_at TIMESTAMP",
            lambda df: df,
        )

    @staticmethod
    def sightings(log_df: DataFrame, archived_df: DataFrame) -> DataFrame:
        """Union the log stream and the archive stream into one event stream."""
        log_events_df = log_df.select(
            *RECORD_KEY_COLUMNS, lit(True).alias("logged"), "timestamp"
        )
        archive_events_df = filter_valid_offsets(archived_df).select(
            *RECORD_KEY_COLUMNS, "file_id"
        )
        return log_events_df.unionByName(archive_events_df, allowMissingColumns=True)

    def changes(self, stream: DataFrame) -> DataFrame:
        return stream

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        bitmap_df = (
            batch_df.filter("file_id IS NOT NULL")
            .groupBy("file_id", *PARTITION_KEY_COLUMNS, offset_sets.word_column())
            .agg(offset_sets.mask_where().alias("mask"))
        )
        timestamped_df = self._timed(bitmap_df.unionByName(self._waiting()))
        # Write the lookup results first, so a replayed batch uses the same values for both tables.
        self._recent.merge(timestamped_df, batch_id, replace=True)
        self.table.merge(
            self._with_archived(batch_df.filter("logged"), self._recent.read()),
            batch_id,
        )

    def combine(self, df: DataFrame) -> DataFrame:
        state_columns = ["logged", "timestamp", "archived_at"]
        is_logged = isnotnull("logged")
        is_archived = isnotnull("archived_at")
        is_on_time = is_logged & is_archived & ~coalesce(self._is_late, lit(False))
        record_state = struct(
            "offset", *state_columns, lit(None).cast("long").alias("settled")
        )
        settled_mask = zeroifnull(bit_or("settled")).bitwiseOR(
            offset_sets.mask_where(is_on_time)
        )
        bitmap_df = (
            df.groupBy(*RECORD_KEY_COLUMNS)
            .agg(
                bool_or("logged").alias("logged"),
                F.max("timestamp").alias("timestamp"),
                F.min("archived_at").alias("archived_at"),
                bit_or("settled").alias("settled"),
            )
            .groupBy(*PARTITION_KEY_COLUMNS, offset_sets.word_column())
            .agg(
                settled_mask.alias("settled"),
                collect_list(
                    when((is_logged | is_archived) & ~is_on_time, record_state)
                ).alias("open"),
            )
        )
        mask = col("settled")
        word_start = bits.offset_at(col("word"), lit(0))
        unresolved_rows = F.filter(
            "open", lambda row: bits.offset_mask(row["offset"]).bitwiseAND(mask) == 0
        )
        null_columns = [lit(None).alias(name) for name in state_columns]
        mask_row = struct(word_start.alias("offset"), *null_columns, mask)
        mask_rows = when(mask != 0, array(mask_row)).otherwise(array())
        return bitmap_df.select(
            *PARTITION_KEY_COLUMNS, inline(concat(unresolved_rows, mask_rows))
        )

    def read(self) -> DataFrame:
        state_df = self.table.read()
        pending_df = self._waiting()
        if not pending_df.isEmpty():
            state_df = self.combine(
                self._with_archived(state_df, self._timed(pending_df))
            )
        issue = when(isnull("archived_at"), "missing").when(self._is_late, "late")
        flagged_df = state_df.filter(col("logged") & issue.isNotNull())
        return flagged_df.select(
            *RECORD_KEY_COLUMNS, "timestamp", "archived_at", issue.alias("issue")
        )

    def _waiting(self) -> DataFrame:
        return self._recent.read().filter("archived_at IS NULL").drop("archived_at")

    def _timed(self, bitmap_df: DataFrame) -> DataFrame:
        """Add each file's modification time as `archived_at`, or null if the file is not listed.

        The listing is filtered to the relevant file ids before the join.
        """
        file_ids_df = broadcast_if_small(bitmap_df.select("file_id").distinct())
        min_id, max_id = file_ids_df.agg(F.min("file_id"), F.max("file_id")).first()
        listing_df = self._listing().filter(col("file_id").between(min_id, max_id))
        archive_times_df = listing_df.join(file_ids_df, "file_id").selectExpr(
            "file_id", "modified_at AS archived_at"
        )
        return join_lookup(bitmap_df, archive_times_df, ["file_id"], "left")

    @staticmethod
    def _with_archived(df: DataFrame, bitmap_df: DataFrame) -> DataFrame:
        archived_df = offset_sets.to_offsets(
            bitmap_df.filter("archived_at IS NOT NULL")
        )
        archive_events_df = archived_df.select(
            *RECORD_KEY_COLUMNS, "archived_at", lit(None).cast("long").alias("settled")
        )
        return df.unionByName(archive_events_df, allowMissingColumns=True)
