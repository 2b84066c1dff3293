"""Helpers for comparing a DataFrame with expected results from DuckDB or plain Python."""

from __future__ import annotations

from collections import Counter

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from logcellar.schemas import TABLE_SCHEMAS


def run_sql(query: str, folder: str) -> pa.Table:
    """Run a DuckDB query against a folder of Parquet tables."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            connection.read_parquet(f"{folder}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(query).to_arrow_table()


def strip_time_zones(table: pa.Table) -> pa.Table:
    fields = [
        pa.field(
            f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type
        )
        for f in table.schema
    ]
    return table.cast(pa.schema(fields))


def to_row_multiset(result: DataFrame | pa.Table) -> Counter:
    """Return a result as a multiset of tuples, with timestamps as naive UTC."""
    table = strip_time_zones(
        result.toArrow() if isinstance(result, DataFrame) else result
    )
    columns = [
        [
            tuple(value) if isinstance(value, list) else value
            for value in column.to_pylist()
        ]
        for column in table.columns
    ]
    return Counter(zip(*columns))


def assert_rows(result: DataFrame, expected) -> None:
    actual = to_row_multiset(result)
    expected = Counter(map(tuple, expected))
    assert (list(actual - expected)[:5], list(expected - actual)[:5]) == ([], [])


def assert_matches_sql(result: DataFrame, query: str, folder: str) -> None:
    """Assert that column names, types and rows match DuckDB's, with a small float tolerance."""
    actual = strip_time_zones(result.toArrow())
    expected = strip_time_zones(run_sql(query, folder))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    if pa.float64() not in actual.schema.types:
        assert_rows(actual, to_row_multiset(expected).elements())
        return
    assert_close(actual, to_row_multiset(expected).elements())


def assert_close(result: DataFrame | pa.Table, expected) -> None:
    def approx_if_float(value):
        return (
            pytest.approx(value, abs=1e-7, rel=1e-9)
            if isinstance(value, float)
            else value
        )

    approx_rows = [tuple(map(approx_if_float, row)) for row in sorted(expected)]
    assert sorted(to_row_multiset(result).elements()) == approx_rows
