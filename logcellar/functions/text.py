"""Column expressions for decoding payloads and applying flat archive text normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    nullif,
    octet_length,
    sha2,
    struct,
    substring,
    when,
)

TRIM_CHARS = "".join(map(chr, range(0x21)))
"""The characters up to U+0020, which a flat archive strips from both ends of a value."""

MAX_SAFE_DIGITS = 18

DIGITS_PATTERN = f"[0-9]{{1,{MAX_SAFE_DIGITS}}}"
"""Regex for an unsigned integer that always fits in a BIGINT."""

_DIGEST_LENGTH = 64


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD and preserving the rest."""
    return make_valid_utf8(data.cast("string"))


def is_utf8(data: Column) -> Column:
    """Return whether the bytes are valid UTF-8, or null for null input."""
    return is_valid_utf8(data.cast("string"))


def trim_whitespace(text: Column) -> Column:
    """Strip `TRIM_CHARS` from both ends. A first/last byte check skips the trim for most values."""
    is_trimmed = (text >= "!") & (substring(text.cast("binary"), -1, 1) > lit(b" "))
    return when(is_trimmed, text).otherwise(btrim(text, lit(TRIM_CHARS)))


def null_if_empty(text: Column) -> Column:
    return nullif(text, lit(""))


def flat_text(data: Column) -> Column:
    """Normalize a payload as a flat archive does: decode, trim, and convert empty to null."""
    return null_if_empty(trim_whitespace(decode_utf8(data)))


def has_line_break(text: Column) -> Column:
    return text.contains("\n") | text.contains("\r")


def parse_digits(text: Column, most_digits: int = MAX_SAFE_DIGITS) -> Column:
    """Parse ASCII digits as a BIGINT. Return null for signs, whitespace or other invalid input."""
    return when(text.rlike(rf"\A[0-9]{{1,{most_digits}}}\z"), text.try_cast("long"))


def byte_length(data: Column) -> Column:
    """Return the length in bytes, or 0 for null."""
    return coalesce(octet_length(data), lit(0)).cast("long")


def fingerprint(data: Column) -> Column:
    """Return an equality key of at most 64 bytes, to shuffle instead of the full payload.

    Short inputs are used as is, longer ones are hashed with SHA-256, and nulls are preserved.
    """
    raw = data.cast("binary")
    digest = sha2(raw, 256).cast("binary")
    return when(octet_length(raw) < _DIGEST_LENGTH, raw).otherwise(digest)


def completeness_sort_key(text: Column) -> Column:
    """Return a sort key whose maximum is the copy of a value least likely to be truncated.

    Values are compared by length, then by byte order, and null ranks lowest. The original text is
    in the struct's `value` field.
    """
    return struct(octet_length(text).alias("length"), text.alias("value"))
