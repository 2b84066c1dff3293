"""Archive any number of topics and partitions with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, lit, spark_partition_id
from pyspark.sql.streaming import StreamingQuery

from logcellar.frames import cached, collect_metadata, save_table
from logcellar.functions.text import byte_length
from logcellar.operators import offset_sets
from logcellar.operators.records import select_payloads
from logcellar.schemas import PARTITION_KEY_COLUMNS, RECORD_KEY_COLUMNS
from logcellar.skew import BatchStats, sorted_unique
from logcellar.sources.log import LogSource
from logcellar.sources.partitioned_archive import PartitionedArchive
from logcellar.sources.positions import Reset
from logcellar.storage import scratch_folder
from logcellar.streaming.batches import (
    BatchReport,
    OnBatch,
    PartitionBatchStats,
    each_batch,
    log_report,
    now,
)
from logcellar.streaming.journal import IDS_PER_RUN, Journal


def archive_partitions(
    source: LogSource,
    archive: PartitionedArchive,
    topics: Sequence[str] | None = None,
    interval_ms: int | None = None,
    *,
    journal: Journal | None = None,
    checkpoint: str | None = None,
    fill_holes: bool = False,
    on_batch: OnBatch = log_report,
) -> StreamingQuery:
    """Append each new record to a partitioned archive exactly once, across restarts and crashes.

    Each partition resumes after its highest archived offset, or from its earliest offset if it has
    none, unless the source is configured otherwise. A restart needs no other state. Batch ids
    continue after the archive's highest id, or come from the `checkpoint` if one is given.

    Set `fill_holes` for sources that may deliver offsets out of order. No offsets are then skipped
    on read, and records below the archive's end offsets are deduplicated against the archive.
    """
    writer = ExactlyOnceWriter(
        archive, topics, journal, on_batch, own_ids=checkpoint is None
    )
    start_offsets = {} if fill_holes else dict(writer.ends)
    stream = select_payloads(
        source.open(start_offsets, source.reset or Reset.EARLIEST, topics)
    )
    return each_batch(stream, writer, interval_ms, checkpoint, writer.report_idle)


class ExactlyOnceWriter:
    """A `foreachBatch` handler that profiles each batch's offsets to skip unnecessary work.

    A typical broker batch has no duplicates and starts at or after the archive's end offsets
    (`ends`), so its payloads are written without a shuffle or an archive lookup.
    """

    def __init__(
        self,
        archive: PartitionedArchive,
        topics: Sequence[str] | None,
        journal: Journal | None,
        on_batch: OnBatch,
        own_ids: bool = True,
    ) -> None:
        self._archive = archive
        self._journal = journal
        self._on_batch = on_batch
        self.ends, next_batch_id = archive.resume_point()
        self._topics = {tp.topic for tp in self.ends} if topics is None else set(topics)
        self._run_id = journal.begin_run() if journal else None
        self._next_id = max(
            next_batch_id if own_ids else 0, (self._run_id or 0) * IDS_PER_RUN
        )

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        started_at = now()
        self._next_id = max(self._next_id, batch_id)
        with cached(batch_df), scratch_folder(batch_df.sparkSession) as temp_dir:
            new_df, profile = self._unseen(batch_df, temp_dir.path)
            if not profile.is_tidy:
                new_df = sorted_unique(new_df, RECORD_KEY_COLUMNS, profile.shape)
            self._finish(new_df, profile.spans, started_at)

    def report_idle(self, _next_batch_id: int) -> None:
        """Report an idle trigger. It consumes batch ids only when a journal is configured."""
        if self._journal:
            self._finish(None, [], now())
        else:
            self._on_batch(
                BatchReport(self._archive.folder.path, self._next_id, 0, idle=True)
            )

    def _unseen(self, df: DataFrame, temp_path: str) -> tuple[DataFrame, _BatchProfile]:
        profile = _profile_batch(df)
        overlap_start_offsets = {
            stats.at: stats.first_offset
            for stats in profile.spans
            if stats.first_offset < self.ends.get(stats.at, 0)
        }
        if not overlap_start_offsets:
            return df, profile
        archived_bitmap_df = offset_sets.to_bitmap(
            self._archive.read_from(overlap_start_offsets)
        )
        archived_bitmap_df = save_table(archived_bitmap_df, f"{temp_path}/stored")
        new_df = save_table(
            offset_sets.filter_not_in_bitmap(df, archived_bitmap_df),
            f"{temp_path}/unseen",
        )
        return new_df, _profile_batch(new_df)

    def _finish(
        self,
        df: DataFrame | None,
        partition_stats: Sequence[PartitionBatchStats],
        started_at: datetime,
    ) -> None:
        """Write a batch, record it in the journal and report it. `df` is None for an idle trigger."""
        self._topics.update(stats.topic for stats in partition_stats)
        first_id = self._next_id
        step = 1 if self._journal else 0
        batch_ids = {
            topic: first_id + step * i for i, topic in enumerate(sorted(self._topics))
        }
        self._next_id = max(batch_ids.values(), default=first_id) + 1
        end_offsets = {stats.at: stats.last_offset + 1 for stats in partition_stats}
        files = (
            self._archive.append_batch(df, batch_ids, end_offsets)
            if end_offsets
            else []
        )
        for tp, end in end_offsets.items():
            self.ends[tp] = max(end, self.ends.get(tp, 0))
        report = BatchReport(
            self._archive.folder.path,
            first_id,
            sum(stats.n_rows for stats in partition_stats),
            tuple(sorted(partition_stats)),
            idle=df is None,
            run_id=self._run_id,
            started_at=started_at,
        )
        if self._journal:
            self._journal.add(report, batch_ids, files)
        self._on_batch(report)


class _BatchProfile(NamedTuple):
    """Per-partition and overall statistics for a batch.

    `is_tidy` means the batch has no duplicates and would write few files without repartitioning.
    """

    spans: list[PartitionBatchStats]
    shape: BatchStats
    is_tidy: bool


def _profile_batch(df: DataFrame) -> _BatchProfile:
    """Profile a batch in a single pass that shuffles one row per 64 offsets."""
    aggregations = [
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.min("first_task").alias("first_task"),
        F.max("last_task").alias("last_task"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_bytes").alias("n_bytes"),
    ]
    offset = col("offset")
    task_id = spark_partition_id()
    metrics_df = df.withColumns(
        {
            "first": offset,
            "last": offset,
            "first_task": task_id,
            "last_task": task_id,
            "n_rows": lit(1),
            "n_bytes": byte_length(col("value")),
        }
    )
    stats_df = (
        metrics_df.groupBy(*PARTITION_KEY_COLUMNS, offset_sets.word_column())
        .agg(*aggregations, bit_count(offset_sets.mask_where()).alias("n_records"))
        .groupBy(*PARTITION_KEY_COLUMNS)
        .agg(
            *aggregations,
            F.sum("n_records").alias("n_records"),
            F.max("n_rows").alias("fullest_word"),
        )
    )
    stats_rows = collect_metadata(stats_df, "partitions")

    partition_stats = [
        PartitionBatchStats(
            row.topic, row.partition, row.first, row.last, row.n_records
        )
        for row in stats_rows
    ]
    batch_stats = BatchStats(
        n_rows=sum(row.n_rows for row in stats_rows),
        n_bytes=sum(row.n_bytes for row in stats_rows),
        most_copies=max((row.fullest_word for row in stats_rows), default=0),
    )
    has_duplicates = any(row.n_rows > row.n_records for row in stats_rows)
    n_tasks = max((row.last_task + 1 for row in stats_rows), default=0)
    max_output_files = sum(row.last_task - row.first_task + 1 for row in stats_rows)
    return _BatchProfile(
        partition_stats,
        batch_stats,
        not has_duplicates and max_output_files <= len(stats_rows) + n_tasks,
    )
