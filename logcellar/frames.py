"""DataFrame helpers with explicit, enforced size limits."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import broadcast, count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logcellar.storage import escape_glob, new_work_path

BROADCAST_ROWS = 100_000
"""Maximum number of rows to broadcast. Assumes narrow rows of names and numbers, not payloads."""

METADATA_ROWS = 1_000_000
"""Maximum number of partitions or jobs tracked by one application."""


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from tuples, with size statistics available to the planner."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_lookup_df(
    spark: SparkSession, rows: Collection[Sequence], schema: str
) -> DataFrame:
    """Like `create_local_df`, with a broadcast hint for up to `BROADCAST_ROWS` rows."""
    frame = create_local_df(spark, rows, schema)
    return broadcast(frame) if len(rows) <= BROADCAST_ROWS else frame


def collect_metadata(frame: DataFrame, description: str) -> list[Row]:
    """Collect per-partition or per-job rows, raising if there are more than `METADATA_ROWS`."""
    rows = frame.limit(METADATA_ROWS + 1).collect()
    if len(rows) > METADATA_ROWS:
        raise ValueError(
            f"more than {METADATA_ROWS} {description}; split them over several applications"
        )
    return rows


def broadcast_if_small(frame: DataFrame) -> DataFrame:
    """Eagerly evaluate a narrow aggregate and add a broadcast hint if it is small.

    The planner cannot know that an aggregate of a huge table is tiny, so it would shuffle the
    other side of a join before finding out. A larger DataFrame is returned unchanged and falls
    back to a shuffle join.
    """
    head = frame.limit(BROADCAST_ROWS + 1).toArrow()
    if head.num_rows > BROADCAST_ROWS:
        return frame
    return broadcast(frame.sparkSession.createDataFrame(head, frame.schema))


def save_table(frame: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as a new Parquet table and read it back."""
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(escape_glob(path))


def materialize(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to the shared work directory and read it back.

    This truncates lineage, survives executor loss, and gives the planner size statistics.
    """
    return save_table(frame, new_work_path(frame.sparkSession, purpose))


def materialize_with_count(frame: DataFrame, purpose: str) -> tuple[DataFrame, int]:
    """Like `materialize`, but also return the row count, computed in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        frame.observe(observation, count("*").alias("n")), purpose
    )
    return materialized_df, observation.get["n"]


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark config value, restoring it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch within the block, so multiple actions read its source only once."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
