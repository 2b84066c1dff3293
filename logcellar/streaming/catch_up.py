"""Process a large backlog in size-limited micro-batches."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from logcellar.frames import collect_metadata, save_table
from logcellar.functions.clock import floor_div
from logcellar.operators import offset_sets
from logcellar.operators.records import select_payloads
from logcellar.schemas import PARTITION_KEY_COLUMNS
from logcellar.sources.kafka import KafkaLog
from logcellar.sources.log import FileLog
from logcellar.sources.partitioned_archive import PartitionedArchive
from logcellar.sources.positions import TopicPartition, seek, filter_by_offset_ranges
from logcellar.storage import JsonStateStore, escape_glob
from logcellar.streaming.batches import OnBatch, each_batch, log_report
from logcellar.streaming.journal import Journal
from logcellar.streaming.partition_job import ExactlyOnceWriter, archive_partitions

# In each partition, a slice covers `first_offset` through `offset`, inclusive.
_SLICES_SCHEMA = (
    "slice BIGINT, topic STRING, partition INT, first_offset BIGINT, offset BIGINT"
)


def catch_up(
    source: FileLog | KafkaLog,
    archive: PartitionedArchive,
    batch_limit: int,
    topics: Sequence[str] | None = None,
    *,
    journal: Journal | None = None,
    on_batch: OnBatch = log_report,
) -> None:
    """Archive the current backlog, with at most `batch_limit` records per partition per batch.

    A Kafka source enforces the limit itself. A file source is split into slices using only its
    offsets. Each slice runs as one micro-batch that skips files and row groups outside its offset
    ranges, and is committed before the next starts. The slices are persisted with the archive, so
    the job can resume after a failure without ranking the backlog again.
    """
    if batch_limit < 1:
        raise ValueError(f"the batch limit must be at least 1, not {batch_limit}")
    if isinstance(source, KafkaLog):
        limited_source = source.limited_to(batch_limit)
        query = archive_partitions(
            limited_source, archive, topics, journal=journal, on_batch=on_batch
        )
        query.awaitTermination()
        return

    writer = ExactlyOnceWriter(archive, topics, journal, on_batch)
    stream_df = select_payloads(replace(source, max_files=None).stream(topics))
    state_store = JsonStateStore(archive.folder, "_backlog/latest")
    job_params = [source.path, batch_limit, topics and sorted(topics)]
    saved_state = state_store.load()
    if saved_state and saved_state["purpose"] == job_params:
        path = escape_glob(f"{archive.folder.path}/{saved_state['slices']}")
        _process_slices(
            source.spark.read.schema(_SLICES_SCHEMA).parquet(path), stream_df, writer
        )

    backlog_df = seek(source.read(topics), writer.ends, keep_unlisted=True)
    if not backlog_df.isEmpty():
        slices_dir = f"_backlog/slices-{uuid.uuid4().hex}"
        slices_df = save_table(
            _split_backlog(backlog_df, batch_limit),
            f"{archive.folder.path}/{slices_dir}",
        )
        state_store.save({"purpose": job_params, "slices": slices_dir})
        _process_slices(slices_df, stream_df, writer)


def _split_backlog(backlog_df: DataFrame, batch_limit: int) -> DataFrame:
    return (
        offset_sets.ranks(backlog_df)
        .groupBy(
            floor_div(col("rank"), batch_limit).alias("slice"), *PARTITION_KEY_COLUMNS
        )
        .agg(F.min("offset").alias("first_offset"), F.max("offset").alias("offset"))
        .sortWithinPartitions("slice")
    )


def _process_slices(
    slices_df: DataFrame, stream_df: DataFrame, writer: ExactlyOnceWriter
) -> None:
    """Run one micro-batch for each slice that extends past the last archived offsets."""
    pending_df = seek(slices_df, writer.ends, keep_unlisted=True)
    first_slice, last_slice = pending_df.agg(F.min("slice"), F.max("slice")).first()
    if first_slice is None:
        return
    for slice_id in range(first_slice, last_slice + 1):
        slice_rows = collect_metadata(
            slices_df.filter(col("slice") == slice_id), "partitions"
        )
        ranges = {
            TopicPartition(row.topic, row.partition): (row.first_offset, row.offset)
            for row in slice_rows
        }
        each_batch(
            filter_by_offset_ranges(stream_df, ranges), writer
        ).awaitTermination()
