"""The command line: start an archiving job, or run a ready-made job over a folder of tables."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logcellar.plans.catalog import JOBS
from logcellar.sources.kafka import KafkaLog
from logcellar.sources.log import FileLog, LogSource
from logcellar.sources.partitioned_archive import PartitionedArchive
from logcellar.sources.positions import Reset
from logcellar.streaming.catch_up import catch_up
from logcellar.streaming.day_archive import DailyArchive, MessageArchive
from logcellar.streaming.journal import Journal
from logcellar.streaming.monitors import (
    IdlePeriodMonitor,
    PartitionProgress,
    ThroughputMonitor,
)
from logcellar.streaming.partition_job import archive_partitions
from logcellar.streaming.quarantine import QuarantiningArchive
from logcellar.streaming.topic_job import archive_topic, parse_interval
from logcellar.streaming.views import LatestValues

STORES = {
    "days": DailyArchive,
    "messages": MessageArchive,
    "clean": QuarantiningArchive,
    "latest": LatestValues,
    "progress": PartitionProgress,
    "throughput": ThroughputMonitor,
    "idle": IdlePeriodMonitor,
}
"""Store types that the `follow` command writes and the `read` command reads."""


def main(argv: Sequence[str] | None = None) -> None:
    """Validate the arguments before starting Spark, then run the command to completion."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("logcellar").setLevel(logging.INFO)
    arguments.command(arguments)


def _archive_topic(arguments: argparse.Namespace) -> None:
    _await_termination(
        archive_topic(
            _source(arguments),
            arguments.folder,
            arguments.topic,
            None if arguments.drain else arguments.interval_ms,
            partition=arguments.partition,
            other_partitions=arguments.other_partitions
            and Reset(arguments.other_partitions),
        )
    )


def _archive_partitions(arguments: argparse.Namespace) -> None:
    source = _source(arguments)
    topics = arguments.topics or None
    limit = arguments.batch_limit
    archive = PartitionedArchive(source.spark, arguments.folder)
    journal = Journal(
        source.spark, arguments.journal or f"{archive.folder.path}/_journal"
    )
    if limit is not None and isinstance(source, KafkaLog):
        source = source.limited_to(limit)
    elif limit is not None:
        catch_up(source, archive, limit, topics, journal=journal)
        if arguments.drain:
            return
    interval_ms = None if arguments.drain else arguments.interval_ms
    _await_termination(
        archive_partitions(source, archive, topics, interval_ms, journal=journal)
    )


def _follow_stream(arguments: argparse.Namespace) -> None:
    source = _source(arguments)
    stream = source.open({}, Reset.EARLIEST, arguments.topics or None)
    store = STORES[arguments.store](source.spark, arguments.folder)
    _await_termination(
        store.follow(stream, None if arguments.drain else arguments.interval_ms)
    )


def _read_store(arguments: argparse.Namespace) -> None:
    _write_or_show(
        STORES[arguments.store](_get_spark_session(), arguments.folder).read(),
        arguments.output,
    )


def _run_job(arguments: argparse.Namespace) -> None:
    parameters = {name: _parse_json_or_text(value) for name, value in arguments.set}
    _write_or_show(
        JOBS[arguments.job](_get_spark_session(), arguments.tables, **parameters),
        arguments.output,
    )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=40)


def _list_jobs(_arguments: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:30}{job.__doc__.splitlines()[0]}")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            print(f"{'':32}--set {parameter.name}={json.dumps(parameter.default)}")


def _await_termination(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _get_spark_session() -> SparkSession:
    # Capturing the Python call site of every column expression would slow down each micro-batch.
    builder = SparkSession.builder.config(
        "spark.python.sql.dataFrameDebugging.enabled", False
    )
    return builder.getOrCreate()


def _source(arguments: argparse.Namespace) -> LogSource:
    if arguments.log:
        return FileLog(_get_spark_session(), arguments.log, arguments.max_per_batch)
    client_config = {
        "bootstrap.servers": arguments.servers,
        **dict(arguments.client_setting),
    }
    limit = arguments.max_per_batch
    return KafkaLog(
        _get_spark_session(),
        client_config,
        {"maxOffsetsPerTrigger": str(limit)} if limit else {},
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="logcellar", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    topic = subparsers.add_parser(
        "topic", help="archive one topic to a flat folder of CSV files"
    )
    topic.set_defaults(command=_archive_topic)
    topic.add_argument("folder", type=_name)
    topic.add_argument("topic", type=_name)
    topic.add_argument("interval_ms", type=_parse_interval_arg)
    topic.add_argument(
        "--partition", type=int, default=0, help="the one that the folder tracks"
    )
    topic.add_argument(
        "--other-partitions",
        choices=[policy.value for policy in Reset],
        help="where they start, by default at their latest offset; or skip them",
    )
    _add_source_options(topic)

    partitions = subparsers.add_parser(
        "partitions", help="archive topics losslessly, per partition"
    )
    partitions.set_defaults(command=_archive_partitions)
    partitions.add_argument(
        "--batch-limit", type=int, help="most records per partition and batch"
    )
    partitions.add_argument(
        "--journal", help="where batches are noted; default: FOLDER/_journal"
    )
    _add_subscription_options(partitions)

    follow = subparsers.add_parser(
        "follow", help="keep another kind of archive, or a monitor"
    )
    follow.set_defaults(command=_follow_stream)
    follow.add_argument("store", choices=STORES)
    _add_subscription_options(follow)

    read = subparsers.add_parser("read", help="read what `follow` has kept")
    read.set_defaults(command=_read_store)
    read.add_argument("store", choices=STORES)
    read.add_argument("folder", type=_name)
    _add_output_option(read)

    run = subparsers.add_parser(
        "run", help="run a ready-made job over a folder of tables"
    )
    run.set_defaults(command=_run_job)
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument("tables")
    _add_settings_option(run, "--set", "a parameter of the job, as JSON or plain text")
    _add_output_option(run)

    subparsers.add_parser("jobs", help="list the ready-made jobs").set_defaults(
        command=_list_jobs
    )
    return parser


def _add_output_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="a new Parquet folder for the result, else a preview"
    )


def _add_subscription_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("folder", type=_name)
    parser.add_argument(
        "topics", nargs="*", type=_name, help="all topics if none is named"
    )
    parser.add_argument("--interval-ms", type=_parse_interval_arg, default=3000)
    _add_source_options(parser)


def _add_source_options(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--servers", help="the Kafka bootstrap servers")
    source_group.add_argument(
        "--log", help="a log stored as Parquet files, in place of a broker"
    )
    _add_settings_option(parser, "--client-setting", "a Kafka client setting")
    parser.add_argument(
        "--max-per-batch", type=int, help="most offsets, or log files, per batch"
    )
    parser.add_argument(
        "--drain", action="store_true", help="work off the backlog and end"
    )


def _add_settings_option(
    parser: argparse.ArgumentParser, flag: str, help_text: str
) -> None:
    parser.add_argument(
        flag,
        action="append",
        type=_parse_setting,
        default=[],
        metavar="NAME=VALUE",
        help=f"{help_text}; may be repeated",
    )


def _parse_json_or_text(text: str) -> object:
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


def _name(text: str) -> str:
    if not text:
        raise argparse.ArgumentTypeError("must not be empty")
    return text


def _parse_interval_arg(text: str) -> int:
    try:
        return parse_interval(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("must be NAME=VALUE")
    return name, value
