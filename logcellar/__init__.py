"""Archive a message log to files, resume from the archived offsets, and maintain the archive."""

from logcellar.sources.flat_archive import FlatArchive, TopicFolders
from logcellar.sources.kafka import KafkaLog
from logcellar.sources.log import FileLog, LogSource
from logcellar.sources.partitioned_archive import PartitionedArchive
from logcellar.sources.positions import Reset, TopicPartition
from logcellar.sources.tables import Tables
from logcellar.streaming.batches import BatchReport, each_batch, stop_when_drained
from logcellar.streaming.catch_up import catch_up
from logcellar.streaming.fleet import Fleet
from logcellar.streaming.journal import Journal
from logcellar.streaming.partition_job import archive_partitions
from logcellar.streaming.topic_job import archive_by_topic, archive_topic

__all__ = [
    "BatchReport",
    "FileLog",
    "FlatArchive",
    "Fleet",
    "Journal",
    "KafkaLog",
    "LogSource",
    "PartitionedArchive",
    "Reset",
    "Tables",
    "TopicFolders",
    "TopicPartition",
    "archive_by_topic",
    "archive_partitions",
    "archive_topic",
    "catch_up",
    "each_batch",
    "stop_when_drained",
]
