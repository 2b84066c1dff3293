"""Helpers for processing micro-batches, reporting progress and stopping streaming queries."""

from __future__ import annotations

import threading
from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass, field
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from logcellar.frames import session_setting
from logcellar.schemas import RECORD_KEY_COLUMNS
from logcellar.sources.positions import TopicPartition
from logcellar.storage import escape_glob, logger, new_work_path

# 100 years. Spark stores intervals in microseconds, so much larger values would overflow.
_MAX_INTERVAL_MS = 100 * 365 * 24 * 3600 * 1000
_POLL_SECONDS = 0.02
_IDLE_POLL_SECONDS = 0.1

# Minimum interval between Spark's progress updates for idle triggers; defaults to ten seconds.
_IDLE_PROGRESS_SETTING = "spark.sql.streaming.noDataProgressEventInterval"
_query_start_lock = threading.Lock()


def now() -> datetime:
    return datetime.now(timezone.utc)


class PartitionBatchStats(NamedTuple):
    """Offset range and row count for one partition in a batch."""

    topic: str
    partition: int
    first_offset: int
    last_offset: int
    n_rows: int

    @property
    def at(self) -> TopicPartition:
        return TopicPartition(self.topic, self.partition)


@dataclass(frozen=True)
class BatchReport:
    """Summary of one batch's output to one target, emitted after the write.

    Triggers with no new data are also reported, with `idle` set. `run_id` is set by jobs that use
    a journal.
    """

    target: str
    batch_id: int
    n_rows: int
    spans: tuple[PartitionBatchStats, ...] = ()
    idle: bool = False
    run_id: int | None = None
    started_at: datetime = field(default_factory=now)
    finished_at: datetime = field(default_factory=now)

    @property
    def written(self) -> bool:
        return self.n_rows > 0


OnBatch = Callable[[BatchReport], None]


def log_report(report: BatchReport) -> None:
    if report.written:
        logger.info(
            "batch %d: %d rows saved to %s",
            report.batch_id,
            report.n_rows,
            report.target,
        )
    elif report.idle:
        logger.info("idle: no new records for %s", report.target)
    else:
        logger.info(
            "batch %d: empty, nothing written to %s", report.batch_id, report.target
        )


def create_stream_writer(
    stream_df: DataFrame, interval_ms: int | None, checkpoint_path: str
) -> DataStreamWriter:
    """Return a writer with a processing-time trigger, or `availableNow` if no interval is given."""
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint_path)
    if interval_ms is None:
        return writer.trigger(availableNow=True)
    if interval_ms <= 0:
        raise ValueError(f"the interval must be above 0 ms, not {interval_ms}")
    if interval_ms > _MAX_INTERVAL_MS:
        logger.warning("the interval of %d ms is shortened to a century", interval_ms)
    return writer.trigger(
        processingTime=f"{min(interval_ms, _MAX_INTERVAL_MS)} milliseconds"
    )


def each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    interval_ms: int | None = None,
    checkpoint_path: str | None = None,
    on_idle: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Call `process_batch` on each micro-batch sequentially, with batch ids starting at 0.

    Without a `checkpoint_path` to resume from, a new checkpoint is created in the shared work
    folder. After a trigger with no new data, `on_idle` is called with the next batch id, at most
    ten times per second. It is not called while the job is hung.
    """
    spark = stream_df.sparkSession
    writer = create_stream_writer(
        stream_df, interval_ms, checkpoint_path or new_work_path(spark, "stream")
    )
    if on_idle is None or interval_ms is None:
        return writer.foreachBatch(process_batch).start()
    callback_lock = threading.Lock()

    def with_lock(callback: Callable[..., None]) -> Callable[..., None]:
        def wrapper(*args: object) -> None:
            with callback_lock:
                callback(*args)

        return wrapper

    with _query_start_lock, session_setting(spark, _IDLE_PROGRESS_SETTING, "1ms"):
        query = writer.foreachBatch(with_lock(process_batch)).start()
    threading.Thread(
        target=_monitor_idle_triggers, args=(query, with_lock(on_idle)), daemon=True
    ).start()
    return query


def _monitor_idle_triggers(
    query: StreamingQuery, on_idle: Callable[[int], None]
) -> None:
    """Poll the query's progress for idle triggers, since Spark does not run a batch for them."""
    last_reported_timestamp = None
    # Query failures are left for the caller that started the query to handle.
    with suppress(StreamingQueryException):
        while not query.awaitTermination(_IDLE_POLL_SECONDS):
            progress = query.lastProgress
            if (
                progress
                and not _ran_batch(progress)
                and progress.timestamp != last_reported_timestamp
            ):
                last_reported_timestamp = progress.timestamp
                on_idle(progress.batchId)


def _ran_batch(progress: StreamingQueryProgress) -> bool:
    return "addBatch" in progress.durationMs


def await_batch(query: StreamingQuery, batch_id: int) -> None:
    """Block until the given batch completes. For batch 0, an idle first trigger also counts.

    Raises if the query fails.
    """
    while not query.awaitTermination(_POLL_SECONDS):
        progress = query.lastProgress
        if progress is None:
            continue
        # An idle trigger reports the id of the next batch.
        n_completed = progress.batchId + _ran_batch(progress)
        if n_completed > batch_id or batch_id == 0:
            return


def stop_after_batch(query: StreamingQuery, batch_id: int = 0) -> None:
    """Stop an interval-triggered query once the given batch completes, even if data remains."""
    try:
        await_batch(query, batch_id)
    finally:
        query.stop()


def stop_when_drained(query: StreamingQuery) -> None:
    """Stop an interval-triggered query once all available data has been processed."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def materialize_stream(stream_df: DataFrame, path: str) -> DataFrame:
    """Write a stream's available data to a Parquet table exactly once, and return the table.

    Subsequent calls with the same path append only the new data.
    """
    create_stream_writer(stream_df, None, f"{path}/_checkpoint").format(
        "parquet"
    ).start(path).awaitTermination()
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(
        escape_glob(path)
    )


@dataclass(frozen=True)
class DeliveryTrace:
    """A `foreachBatch` callback that saves each record's delivery count per batch."""

    path: str

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        counts_df = batch_df.groupBy(*RECORD_KEY_COLUMNS).agg(
            count("*").alias("n_rows")
        )
        counts_df.write.parquet(f"{self.path}/batch_id={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        schema = (
            "topic STRING, partition INT, offset BIGINT, n_rows BIGINT, batch_id BIGINT"
        )
        return spark.read.schema(schema).parquet(escape_glob(self.path))
