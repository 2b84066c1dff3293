"""Shared SQL fragments for the DuckDB reference queries that specify the built-in jobs."""

from __future__ import annotations

# Match hex-encoded UTF-8: the longest prefix of a valid sequence, or else a single byte.
_UTF8_CONTINUATION_BYTE = "(?:[89AB].)"
_UTF8_SEQUENCE_PATTERN = (
    f"(?:C[2-9A-F]|D.){_UTF8_CONTINUATION_BYTE}|(?:E0[AB].|ED[89].|E[1-9A-CEF]{_UTF8_CONTINUATION_BYTE}){_UTF8_CONTINUATION_BYTE}?"
    f"|(?:F0[9AB].|F48.|F[1-3]{_UTF8_CONTINUATION_BYTE}){_UTF8_CONTINUATION_BYTE}{{0,2}}|.."
)

_CSV_FIELD_PATTERN = r'(?:"(?:[^"\\]|\\.?)*"?)?[^,\n]*'


def decode_utf8(expr: str) -> str:
    """Return SQL that decodes bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    sequences_expr = f"regexp_extract_all(hex({expr}), '{_UTF8_SEQUENCE_PATTERN}')"
    decoded_expr = f"[coalesce(try(decode(unhex(piece))), chr(65533)) FOR piece IN {sequences_expr}]"
    return f"coalesce(try(decode({expr})), array_to_string({decoded_expr}, ''))"


def strip_whitespace(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def to_utc(expr: str) -> str:
    return f"make_timestamp(epoch_us({expr}))"


def _unquote(expr: str) -> str:
    unescaped_expr = rf"""regexp_replace({expr}, '\\(["\\])|"', '\1', 'g')"""
    return f"""nullif(if(starts_with({expr}, '"'), {unescaped_expr}, {expr}), '')"""


WITH_VIEWS = rf"""
WITH deliveries AS (
    SELECT topic, "partition", "offset", key, value, {to_utc('"timestamp"')} AS "timestamp",
           {decode_utf8("value")} AS text, nullif({strip_whitespace(decode_utf8("value"))}, '') AS flat_text
    FROM topic_records),
records AS (SELECT DISTINCT * FROM deliveries),
log_ends AS (
    SELECT topic, "partition", log_start_offset,
           coalesce(max("offset") + 1, log_start_offset) AS end_offset
    FROM topic_partitions LEFT JOIN topic_records USING (topic, "partition")
    GROUP BY topic, "partition", log_start_offset),
archive_ends AS (
    SELECT topic, "partition", max("offset") + 1 AS next_offset
    FROM archive_rows WHERE "offset" IS NOT NULL GROUP BY ALL),
best_copies AS (
    SELECT topic, "partition", "offset",
           first(value ORDER BY strlen(value) DESC NULLS LAST, encode(value) DESC) AS value,
           row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") - 1 AS rank
    FROM archive_rows WHERE "offset" IS NOT NULL GROUP BY topic, "partition", "offset"),
visible_files AS (SELECT * FROM flat_files WHERE NOT regexp_matches(file_name, '^[_.]')),
flat_fields AS (
    SELECT flat_file_id, folder, file_name, {to_utc("modified_at")} AS modified_at,
           regexp_extract(line, '(?s)^({_CSV_FIELD_PATTERN}),?({_CSV_FIELD_PATTERN})', ['a', 'b']) AS field
    FROM visible_files,
         unnest(regexp_extract_all(content, '(?s){_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*')) AS lines(line)
    WHERE line <> ''),
flat_records AS (
    SELECT * EXCLUDE (field), {_unquote("field.a")} AS raw_offset,
           if(regexp_full_match(raw_offset, '[0-9]{{1,18}}'), try_cast(raw_offset AS BIGINT), NULL)
               AS "offset",
           {_unquote("field.b")} AS value
    FROM flat_fields),
routes AS (SELECT DISTINCT folder, topic FROM ingest_jobs)"""
"""Query prefix: a WITH clause defining the CTEs shared by multiple jobs."""
