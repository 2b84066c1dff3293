"""Parse the flat archive format from a column containing whole files or single records.

Files are headerless CSV. Fields are comma-delimited, records end with LF, and empty lines are
skipped. A field that starts with a double quote extends to the next unescaped quote, or to EOF if
the file is truncated; inside it a backslash escapes a quote or a backslash. The first field is the
offset and the second is the value. A record without a numeric offset is *bad* (malformed). It is
still kept and counted, because it advances the resume offset, which is derived from the row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    btrim,
    col,
    explode,
    inline,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    when,
)

from logcellar.functions.text import null_if_empty, parse_digits

# Possessive quantifiers keep matching linear and avoid stack overflows on long values.
_FIELD_PATTERN = r'(?:"(?:[^"\\]++|\\.?)*+"?)?+[^,\n]*+'
_RECORD_PATTERN = (
    rf"(?s)(?=[^\n])({_FIELD_PATTERN})(?:,({_FIELD_PATTERN}))?(?:,{_FIELD_PATTERN})*+"
)
_QUOTE_OR_ESCAPE_PATTERN = r'\\(["\\])|"'
_NON_BLANK_LINE_PATTERN = r"[^\x00-\x20][^\r\n]*+"

_QUOTED_FIELD_TAIL_PATTERN = r'(?:[^"\\]|\\.)*"[^,]*'
_COMPLETE_FIELD_PATTERN = rf'(?:"{_QUOTED_FIELD_TAIL_PATTERN}|[^",][^,]*)?'

COMPLETE_LINE_PATTERN = (
    rf"(?s)^{_COMPLETE_FIELD_PATTERN}(?:,{_COMPLETE_FIELD_PATTERN})*$"
)
"""Matches a line that ends outside quotes, assuming it starts outside them."""

CLOSING_LINE_PATTERN = (
    rf"(?s)^{_QUOTED_FIELD_TAIL_PATTERN}(?:,{_COMPLETE_FIELD_PATTERN})*$"
)
"""Matches a line that ends outside quotes, assuming it starts inside a quoted field."""


def is_visible(file_name: Column) -> Column:
    """Return true for data files, false for marker files and temporary files from failed tasks."""
    return ~(file_name.startswith("_") | file_name.startswith("."))


def filter_visible_files(files_df: DataFrame) -> DataFrame:
    return files_df.filter(is_visible(col("file_name")))


def extract_field(line: Column, field_number: int) -> Column:
    """Return field 1 or 2 of a single raw record, unquoted, or null if it is empty or missing."""
    return unquote(regexp_extract(line, _RECORD_PATTERN, field_number))


def count_records(content: Column) -> Column:
    return size(_extract_raw_fields(content, 1))


def get_non_empty_folders(files_df: DataFrame) -> DataFrame:
    """Return each `folder` that contains at least one record."""
    return (
        filter_visible_files(files_df)
        .filter(col("content").rlike(r"[^\n]"))
        .select("folder")
        .distinct()
    )


def count_lines(content: Column) -> Column:
    """Count non-blank lines, which a reader that ignores quoting would treat as rows."""
    return regexp_count(content, lit(_NON_BLANK_LINE_PATTERN))


def extract_raw_records(content: Column) -> Column:
    """Return a file's records as structs of their `first` and `second` fields, still quoted."""
    return arrays_zip(
        _extract_raw_fields(content, 1).alias("first"),
        _extract_raw_fields(content, 2).alias("second"),
    )


def unquote(field: Column) -> Column:
    """Unquote and unescape a raw field, returning null if it is empty."""
    return null_if_empty(
        when(~field.startswith('"'), field)
        .when(~field.contains("\\"), btrim(field, lit('"')))
        .otherwise(regexp_replace(field, _QUOTE_OR_ESCAPE_PATTERN, "$1"))
    )


def parse_records(files_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse visible files into records with `extra_columns`, `raw_offset`, `offset` and `value`."""
    raw_df = filter_visible_files(files_df).select(
        *extra_columns, inline(extract_raw_records(col("content")))
    )
    raw_offset = unquote(col("first"))
    return raw_df.select(
        *extra_columns,
        raw_offset.alias("raw_offset"),
        parse_digits(raw_offset).alias("offset"),
        unquote(col("second")).alias("value"),
    )


def offsets(files_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse only the `offset` of each record, at half the cost of `parse_records`."""
    first_field = explode(_extract_raw_fields(col("content"), 1)).alias("first")
    raw_df = filter_visible_files(files_df).select(*extra_columns, first_field)
    return raw_df.select(
        *extra_columns, parse_digits(unquote(col("first"))).alias("offset")
    )


def _extract_raw_fields(content: Column, field_number: int) -> Column:
    return regexp_extract_all(content, lit(_RECORD_PATTERN), field_number)
