"""Run multiple single-topic jobs concurrently in one Spark application."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from logcellar.frames import collect_metadata, create_local_df
from logcellar.sources.flat_archive import FlatArchive
from logcellar.sources.log import LogSource
from logcellar.sources.positions import Reset
from logcellar.storage import logger
from logcellar.streaming.batches import BatchReport, OnBatch, log_report
from logcellar.streaming.topic_job import JobArguments, archive_topic

_SUMMARY_SCHEMA = "job_id BIGINT, status STRING, start_offset BIGINT, n_appended BIGINT, n_after BIGINT"
_MAX_CONCURRENT_JOBS = 8


class Fleet:
    """Runs the jobs in a table of `job_id` and the raw arguments `folder`, `topic` and `duration`.

    A job with invalid arguments is recorded in `rejected` with the reason and never accesses its
    folder. `locate` resolves a job's folder argument to a path.
    """

    def __init__(
        self,
        source: LogSource,
        jobs_df: DataFrame,
        locate: Callable[[str], str] = str,
        on_batch: OnBatch = log_report,
    ) -> None:
        self._source = source
        self._locate = locate
        self._on_batch = on_batch
        self.accepted: dict[int, JobArguments] = {}
        self.rejected: dict[int, str] = {}
        self.queries: dict[int, StreamingQuery] = {}
        self._start_offsets: dict[str, int] = {}
        self._appended: dict[int, int] = {}
        for job in collect_metadata(jobs_df, "jobs"):
            try:
                self.accepted[job.job_id] = JobArguments.parse(
                    job.folder, job.topic, job.duration
                )
            except ValueError as error:
                self.rejected[job.job_id] = str(error)
                logger.info("job %d is rejected: %s", job.job_id, error)

    def start(self) -> None:
        """Start each accepted job with its own trigger interval.

        All start offsets are resolved first, so jobs that share a folder cannot affect each
        other's start offset.
        """
        self._start_offsets = self._per_folder(FlatArchive.resume_offset)
        try:
            for job_id, job in self.accepted.items():
                self.queries[job_id] = self._start(job_id, job.interval_ms)
        except Exception:
            self.stop()
            raise

    def stop(self) -> None:
        for query in self.queries.values():
            query.stop()

    def drain(self) -> None:
        """Run each accepted job until its backlog is processed, with bounded concurrency.

        Use this instead of `start`. A topic's other partitions are skipped, since they would
        start at their latest offset anyway.
        """
        self._start_offsets = self._per_folder(FlatArchive.resume_offset)

        def run_job(job_id: int) -> None:
            self._start(job_id, None, Reset.SKIP).awaitTermination()

        with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
            list(pool.map(run_job, self.accepted))

    def summary(self) -> DataFrame:
        """Return one row per job with its folder's current record count. Call after the jobs stop."""
        record_counts = self._per_folder(FlatArchive.count)
        rows = [(job_id, "rejected", None, None, None) for job_id in self.rejected]
        for job_id, job in self.accepted.items():
            start_offset = self._start_offsets[job.folder]
            rows.append(
                (
                    job_id,
                    "done",
                    start_offset,
                    self._appended[job_id],
                    record_counts[job.folder],
                )
            )
        return create_local_df(self._source.spark, rows, _SUMMARY_SCHEMA)

    def _start(
        self,
        job_id: int,
        interval_ms: int | None,
        other_partitions: Reset | None = None,
    ) -> StreamingQuery:
        job = self.accepted[job_id]
        self._appended[job_id] = 0

        def track_appended_rows(report: BatchReport) -> None:
            self._appended[job_id] += report.n_rows
            self._on_batch(report)

        return archive_topic(
            self._source,
            self._locate(job.folder),
            job.topic,
            interval_ms,
            other_partitions=other_partitions,
            start_offset=self._start_offsets[job.folder],
            on_batch=track_appended_rows,
        )

    def _per_folder(self, metric_fn: Callable[[FlatArchive], int]) -> dict[str, int]:
        folders = sorted({job.folder for job in self.accepted.values()})
        with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
            return dict(zip(folders, pool.map(metric_fn, self._archives(folders))))

    def _archives(self, folders: Iterable[str]) -> list[FlatArchive]:
        return [
            FlatArchive(self._source.spark, self._locate(folder)) for folder in folders
        ]
