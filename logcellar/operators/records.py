"""Decode, project and deduplicate records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from logcellar.functions.text import completeness_sort_key, decode_utf8
from logcellar.schemas import RECORD_KEY_COLUMNS


def decode(log: DataFrame) -> DataFrame:
    """Decode the key and value of each log row as UTF-8."""
    return log.select(
        *RECORD_KEY_COLUMNS,
        *(decode_utf8(col(name)).alias(name) for name in ("key", "value")),
    )


def select_payloads(log: DataFrame) -> DataFrame:
    """Select the columns stored in a partitioned archive: topic, partition, offset and decoded value."""
    return decode(log).drop("key")


def offset_and_value(log: DataFrame) -> DataFrame:
    """Select the columns stored in a flat archive: offset and decoded value."""
    return decode(log).select("offset", "value")


def filter_valid_offsets(archive: DataFrame) -> DataFrame:
    """Drop archived rows whose offset could not be parsed."""
    return archive.filter(col("offset").isNotNull())


def deduplicate_records(archive: DataFrame, *extra_keys: str) -> DataFrame:
    """Return one row per archived record and `extra_keys`, keeping the most complete value."""
    best_value = F.max(completeness_sort_key(col("value")))["value"]
    return (
        filter_valid_offsets(archive)
        .groupBy(*RECORD_KEY_COLUMNS, *extra_keys)
        .agg(best_value.alias("value"))
    )
