"""Record an archiving job's batch metadata in the format that the audits read."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from logcellar.frames import create_local_df
from logcellar.sources.listing import read_files
from logcellar.sources.partitioned_archive import BatchFile, file_id
from logcellar.storage import Folder
from logcellar.streaming.batches import BatchReport

IDS_PER_RUN = 10**12
"""Run n starts its batch ids at n times this value, so ids stay unique without reading old entries."""

_ENTRY_SCHEMA = (
    "run_id BIGINT, started_at TIMESTAMP, finished_at TIMESTAMP,"
    " lines ARRAY<STRUCT<batch_id: BIGINT, topic: STRING, n_rows: BIGINT>>,"
    " files ARRAY<STRUCT<topic: STRING, partition: INT, file_name: STRING, size_bytes: BIGINT,"
    " batch_id: BIGINT>>"
)


class Journal:
    """A batch log with a subfolder per run and a small JSON file per trigger, including idle ones.

    Each entry has one line per topic, with its own batch id. The entry is written just after the
    data files are committed, so a crash in between leaves files that the audits flag as unreported.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)

    def begin_run(self) -> int:
        """Allocate the next run id, starting from 1."""
        existing_run_ids = (
            int(entry.name.removeprefix("run-")) for entry in self.folder.glob("run-*")
        )
        run_id = max(existing_run_ids, default=0) + 1
        self.folder.write_text(f"run-{run_id}/_STARTED", "")
        return run_id

    def add(
        self,
        report: BatchReport,
        batch_ids: Mapping[str, int],
        files: Sequence[BatchFile],
    ) -> None:
        row_counts = Counter()
        for stats in report.spans:
            row_counts[stats.topic] += stats.n_rows
        entry = {
            "run_id": report.run_id,
            "started_at": report.started_at.isoformat(),
            "finished_at": report.finished_at.isoformat(),
            "lines": [
                {"batch_id": batch_id, "topic": topic, "n_rows": row_counts[topic]}
                for topic, batch_id in batch_ids.items()
            ],
            "files": [
                {**file._asdict(), "batch_id": batch_ids[file.topic]} for file in files
            ],
        }
        self.folder.write_text(
            f"run-{report.run_id}/{report.batch_id}.json", json.dumps(entry)
        )

    def batch_log(self) -> DataFrame:
        """Return the per-topic batches of all runs as the `batch_log` table."""
        lines_df = self._entries().select("*", inline("lines"))
        return lines_df.select(
            "batch_id", "run_id", "topic", "started_at", "finished_at", "n_rows"
        )

    def listing(self) -> DataFrame:
        """Return the files written by all runs as the `archive_files` table."""
        files_df = self._entries().select(
            col("finished_at").alias("modified_at"), inline("files")
        )
        return files_df.select(file_id(), *BatchFile._fields, "modified_at", "batch_id")

    def _entries(self) -> DataFrame:
        if not self.folder.exists():
            return create_local_df(self.spark, [], _ENTRY_SCHEMA)
        return read_files(self.spark, self.folder, "json", _ENTRY_SCHEMA, levels="")
