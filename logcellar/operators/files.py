"""File-level archive operations: indexing, overlap detection and retention planning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, when, zeroifnull

from logcellar.frames import materialize
from logcellar.functions.clock import add_hours
from logcellar.operators.components import connected_components
from logcellar.operators.offset_sets import summarize_offsets
from logcellar.operators.records import filter_valid_offsets
from logcellar.schemas import PARTITION_KEY_COLUMNS, RECORD_KEY_COLUMNS
from logcellar.skew import join_lookup, with_group_leader
from logcellar.sources.positions import get_next_offsets


def build_file_index(archive: DataFrame, listing: DataFrame) -> DataFrame:
    """Return the offset range and row counts of every file, including empty and unlisted files."""
    listed_files = listing.select(
        "file_id", lit(True).alias("listed"), *PARTITION_KEY_COLUMNS, "size_bytes"
    )
    return listed_files.join(
        summarize_offsets(archive, ["file_id"]), "file_id", "full"
    ).fillna({"listed": False, "n_rows": 0, "n_unreadable": 0, "n_offsets": 0})


def group_overlapping_files(archive: DataFrame) -> DataFrame:
    """Group files that share records, directly or transitively.

    No record spans two groups, so each group can be deduplicated independently. A shared record
    adds an edge from each of its files to the one with the lowest ID, not between all pairs.
    """
    shared_records = (
        filter_valid_offsets(archive)
        .groupBy(*RECORD_KEY_COLUMNS)
        .agg(F.min("file_id").alias("a"), F.max("file_id").alias("last_file"))
        .filter(col("a") < col("last_file"))
        .drop("last_file")
    )
    edges = join_lookup(
        filter_valid_offsets(archive),
        materialize(shared_records, "shared-records"),
        RECORD_KEY_COLUMNS,
        "inner",
    )
    components = connected_components(edges.select("a", col("file_id").alias("b")))
    groups = with_group_leader(components, ["component"], "node")
    files = archive.select("file_id").distinct()
    return files.join(
        groups.withColumnRenamed("node", "file_id"), "file_id", "left"
    ).select(
        "file_id",
        coalesce("leader", "file_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("n_files"),
    )


def expiry_actions(
    archive: DataFrame, listing: DataFrame, retention_hours: int = 168
) -> DataFrame:
    """Add `n_rows` and a retention `action` (kept, pinned or dropped) to each listed file.

    Age is relative to the newest file. An expired file is pinned if it contains a partition's
    highest offset, since dropping it would make the next restart archive old records again.
    """
    join_keys = [*PARTITION_KEY_COLUMNS, "next_offset"]
    file_stats = (
        archive.groupBy("file_id", *PARTITION_KEY_COLUMNS)
        .agg(count("*").alias("n_rows"), (F.max("offset") + 1).alias("next_offset"))
        .join(
            get_next_offsets(archive).withColumn("holds_end", lit(True)),
            join_keys,
            "left",
        )
        .groupBy("file_id")
        .agg(F.sum("n_rows").alias("n_rows"), bool_or("holds_end").alias("holds_end"))
    )
    cutoff = listing.select(add_hours(F.max("modified_at"), -retention_hours)).scalar()
    action = (
        when(col("modified_at") >= cutoff, "kept")
        .when(col("holds_end"), "pinned")
        .otherwise("dropped")
    )
    return listing.join(file_stats, "file_id", "left").select(
        *listing.columns, action.alias("action"), zeroifnull("n_rows").alias("n_rows")
    )
