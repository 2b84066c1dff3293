"""Column expressions and joins shared across operators, implemented in native Spark SQL."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    lit,
    struct,
    transform,
)

from logcellar.frames import BROADCAST_ROWS
from logcellar.skew import find_hot_keys

WORD = r"[^\x20\x09-\x0D]+"
"""Regex for a word: one or more characters other than ASCII whitespace."""


def empty_if_null(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for all its uses in `func`.

    Spark would otherwise inline it into array functions and recompute it for every element.
    """
    return transform(array(value), lambda x: func(x))[0]


def wrap_rows(input_df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions with `temp_columns`."""
    return input_df.select(
        struct("*").alias("row"), *(c.alias(name) for name, c in temp_columns.items())
    )


def unwrap_rows(wrapped_df: DataFrame, **results: Column) -> DataFrame:
    """Undo `wrap_rows` and add result columns, replacing existing columns of the same name."""
    row_columns = [
        results.pop(name.lower(), col("row")[name]).alias(name)
        for name in wrapped_df.schema["row"].dataType.names
    ]
    return wrapped_df.select(
        *row_columns, *(column.alias(name) for name, column in results.items())
    )


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a materialized lookup table with one row per key.

    The lookup table is counted and broadcast if small. Otherwise, only its rows for a bounded set
    of hot keys are broadcast, and the remaining keys use a shuffle join.
    """
    if lookup_df.count() <= BROADCAST_ROWS:
        return df.join(broadcast(lookup_df), join_keys, how)
    is_hot = find_hot_keys(df, join_keys)
    if is_hot is None:
        return df.join(lookup_df, join_keys, how)
    hot_df = df.filter(is_hot).join(broadcast(lookup_df.filter(is_hot)), join_keys, how)
    return df.filter(~is_hot).join(lookup_df, join_keys, how).unionByName(hot_df)
