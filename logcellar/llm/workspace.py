"""Temporary storage for the intermediate tables of multi-pass operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from logcellar.frames import save_table, session_setting
from logcellar.storage import ManagedFolder, scratch_folder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """Writes tables to shared storage, so they have no lineage and survive executor loss."""

    def __init__(self, folder: ManagedFolder) -> None:
        self.folder = folder

    def store(self, df: DataFrame) -> DataFrame:
        return save_table(df, f"{self.folder.path}/{uuid.uuid4().hex}")


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a temporary workspace and delete its tables on exit.

    Every pass ends in a stored table, so within this context Spark is configured to clean up
    shuffle files as soon as a pass finishes instead of waiting for garbage collection.
    """
    with session_setting(spark, _SHUFFLE_CLEANUP, "true"), scratch_folder(
        spark
    ) as folder:
        yield Workspace(folder)
