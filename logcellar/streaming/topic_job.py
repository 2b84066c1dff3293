"""Archive topics to flat folders, using the row count as the resume offset."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import array, col, count_if
from pyspark.sql.streaming import StreamingQuery

from logcellar.functions.text import DIGITS_PATTERN
from logcellar.operators.records import offset_and_value, select_payloads
from logcellar.sources.flat_archive import FlatArchive, TopicFolders
from logcellar.sources.log import LogSource
from logcellar.sources.positions import Positions, Reset, TopicPartition
from logcellar.sources.staging import recover_committed_appends
from logcellar.streaming.batches import (
    BatchReport,
    OnBatch,
    each_batch,
    log_report,
    now,
)


@dataclass(frozen=True)
class JobArguments:
    """Validated arguments for a single-topic job."""

    folder: str
    topic: str
    interval_ms: int | None

    def __post_init__(self) -> None:
        if not self.folder:
            raise ValueError("the folder is missing")
        if not self.topic:
            raise ValueError("the topic is missing")
        if self.interval_ms is not None and self.interval_ms <= 0:
            raise ValueError(f"the interval must be above 0 ms, not {self.interval_ms}")

    @classmethod
    def parse(
        cls, folder: str | None, topic: str | None, interval: str | None
    ) -> JobArguments:
        """Parse raw string arguments, raising ValueError on the first invalid one."""
        return cls(folder, topic, parse_interval(interval))


def parse_interval(text: str | None) -> int:
    """Parse a trigger interval in milliseconds. It must be positive and contain only digits."""
    if not re.fullmatch(DIGITS_PATTERN, text or "") or not int(text):
        raise ValueError(
            f"the interval must be a whole number of ms above 0, not {text!r}"
        )
    return int(text)


def archive_topic(
    source: LogSource,
    folder: str,
    topic: str,
    interval_ms: int | None = None,
    *,
    partition: int = 0,
    other_partitions: Reset | None = None,
    start_offset: int | None = None,
    on_batch: OnBatch = log_report,
) -> StreamingQuery:
    """Append a topic's offsets and values to a flat archive, resuming from the end of the archive.

    The folder is the only state: `partition` starts at the folder's record count, unless the caller
    passes a precomputed `start_offset`. This is correct as long as the folder contains offsets
    0 to N-1 of that partition exactly once; `archive_partitions` has no such requirement.

    The topic's other partitions are also archived, each from its latest offset, unless overridden
    by `other_partitions` or the source configuration. Records they receive while the job is down
    are lost. Without an interval, the query stops after processing all available data.
    """
    arguments = JobArguments(folder, topic, interval_ms)
    archive = FlatArchive(source.spark, arguments.folder)
    if start_offset is None:
        start_offset = archive.resume_offset()
    start_offsets = {TopicPartition(topic, partition): start_offset}
    reset_policy = other_partitions or source.reset or Reset.LATEST
    stream = offset_and_value(source.open(start_offsets, reset_policy, [topic]))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        started_at = now()
        on_batch(
            BatchReport(
                folder, batch_id, archive.append(batch_df), started_at=started_at
            )
        )

    def report_idle(batch_id: int) -> None:
        on_batch(BatchReport(folder, batch_id, 0, idle=True))

    return each_batch(stream, write_batch, interval_ms, on_idle=report_idle)


def archive_by_topic(
    source: LogSource,
    folders: TopicFolders,
    topics: Sequence[str],
    start_offsets: Positions,
    interval_ms: int | None = None,
    *,
    unlisted: Reset = Reset.SKIP,
    on_batch: OnBatch = log_report,
) -> StreamingQuery:
    """Read several topics as one stream and append each to its own flat archive.

    Each batch is reported once per topic, with the topic as the report's target. No file or
    folder is created for a topic that has no rows in the batch.
    """
    recover_committed_appends(folders.folder)
    stream = select_payloads(source.open(start_offsets, unlisted, topics)).drop(
        "partition"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        started_at, row_counts = now(), [0] * len(topics)
        if not batch_df.isEmpty():
            observation = Observation()
            counts_expr = array(*(count_if(col("topic") == topic) for topic in topics))
            folders.append(batch_df.observe(observation, counts_expr.alias("counts")))
            row_counts = observation.get["counts"]
        for topic, n_rows in zip(topics, row_counts):
            on_batch(BatchReport(topic, batch_id, n_rows, started_at=started_at))

    def report_idle(batch_id: int) -> None:
        for topic in topics:
            on_batch(BatchReport(topic, batch_id, 0, idle=True))

    return each_batch(stream, write_batch, interval_ms, on_idle=report_idle)
