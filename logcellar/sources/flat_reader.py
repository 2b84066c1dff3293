"""Read records from flat files of any size, with memory use bounded by the longest record.

Spark's CSV reader limits the fields in a record and alters truncated values, and a whole file may
not fit in memory. Files are therefore streamed as plain lines, and multiline quoted values are
reassembled. `flat_format` then parses the fields, as it does for snapshots.

Jobs write one file per batch, so most files are tiny, and initializing Spark's line reader takes
far longer than reading one. Small files are read whole and split into the same lines.
"""

from __future__ import annotations

from codecs import BOM_UTF8
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode_outer,
    length,
    lit,
    octet_length,
    raise_error,
    split,
    substr,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from logcellar.frames import create_local_df
from logcellar.functions.text import decode_utf8
from logcellar.sources.flat_format import CLOSING_LINE_PATTERN, COMPLETE_LINE_PATTERN
from logcellar.sources.listing import read_files, read_whole_files
from logcellar.storage import Folder
from logcellar.workers import map_batches

SMALL_FILE_BYTES = 2**20
"""Maximum size of a file that is read whole. Both read paths produce the same records."""

# Spark's default file open cost of 4 MB would create one task per 32 files, however small.
_OPEN_COST_BYTES = 2**14

# Maximum number of files to load by explicit path. Above this, the folder is listed again.
_FILES_BY_NAME = 1000


def read_records(folder: Folder, levels: str = "") -> DataFrame:
    """Return each record in the visible files as `line`: its raw text without the trailing LF.

    `levels` is the DDL schema of the folder's partition columns.
    """
    files_df = read_whole_files(
        Folder(_create_small_files_session(folder.spark), folder.path), levels
    )
    small_file_lines_df = _split_into_lines(files_df.filter(_is_small_file()), levels)
    lines_df = create_local_df(
        folder.spark, [], small_file_lines_df.schema.toDDL()
    ).union(small_file_lines_df)
    large_files_df = files_df.filter(~_is_small_file()).select("path", "length")
    n_large_files, max_bytes, total_bytes = large_files_df.agg(
        count("*"), F.max("length"), F.sum("length")
    ).first()
    if n_large_files:
        paths = (
            [file.path for file in large_files_df.collect()]
            if n_large_files <= _FILES_BY_NAME
            else None
        )
        session = _create_no_split_session(folder.spark, max_bytes, total_bytes)
        lines_df = lines_df.union(
            _read_large_file_lines(session, folder, levels, paths)
        )
    schema = lines_df.drop("file", "file_size").schema.toDDL()
    records_df = map_batches(lines_df, join_lines, schema)
    return records_df.filter(length("line") > 0).withColumn(
        "line", decode_utf8(col("line"))
    )


def _is_small_file() -> Column:
    """Match small `.csv` files using only metadata. Other extensions may indicate compression."""
    is_csv = col("_metadata.file_name").endswith(".csv")
    return is_csv & (col("_metadata.file_size") <= SMALL_FILE_BYTES)


def _split_into_lines(files: DataFrame, levels: str) -> DataFrame:
    """Split whole files into lines, skipping any byte order mark as Spark's line reader does."""
    content = col("content")
    text = when(content.startswith("\ufeff"), substr(content, lit(2))).otherwise(
        content
    )
    split_df = files.select(
        *(StructType.fromDDL(levels).names if levels else []),
        split(text, "\n").cast("array<binary>").alias("line"),
        xxhash64("path").alias("file"),
        octet_length(text).cast("long").alias("file_size"),
    )
    # With plain `explode`, Spark would evaluate the split again to check for an empty array.
    return split_df.withColumn("line", explode_outer("line"))


def _read_large_file_lines(
    session: SparkSession, folder: Folder, levels: str, paths: list[str] | None
) -> DataFrame:
    """Read the lines of large or possibly compressed files, using `paths` if provided."""
    lines_df = read_files(
        session, folder, "text", "value STRING", levels, paths, lineSep="\n"
    )
    size_if_unsplit = when(
        col("_metadata.file_block_start") == 0, col("_metadata.file_size")
    )
    return lines_df.filter(~_is_small_file()).select(
        *lines_df.columns[1:],
        col("value").cast("binary").alias("line"),
        xxhash64("_metadata.file_path").alias("file"),
        size_if_unsplit.otherwise(
            raise_error("a flat file was split between tasks")
        ).alias("file_size"),
    )


def _create_small_files_session(spark: SparkSession) -> SparkSession:
    """Clone the session with a low file open cost so one task can scan thousands of small files."""
    current_open_cost = (
        spark._jsparkSession.sessionState().conf().filesOpenCostInBytes()
    )
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    session.conf.set(
        "spark.sql.files.openCostInBytes", min(current_open_cost, _OPEN_COST_BYTES)
    )
    return session


def _create_no_split_session(
    spark: SparkSession, largest: int, total: int
) -> SparkSession:
    """Clone the session so scans never split a file, given the `largest` and `total` file sizes.

    Whether a line is inside a quoted field can only be determined from the start of the file.
    """
    current_max_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    n_tasks = min(total // largest, spark.sparkContext.defaultParallelism)
    session = _create_small_files_session(spark)
    session.conf.set(
        "spark.sql.files.maxPartitionBytes", max(current_max_bytes, largest)
    )
    session.conf.set("spark.sql.files.minPartitionNum", n_tasks)
    return session


def join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join lines into records, buffering each batch's last record in case it spans batches."""
    buffered = []
    for batch in _flag_trailing_newlines(batches):
        lines = pa.concat_batches([*buffered, batch])
        record_starts, is_truncated = _find_record_boundaries(lines)
        record_lines = pa.ListArray.from_arrays(
            np.append(record_starts, len(lines)), lines["line"]
        )
        texts = pc.binary_join(record_lines, b"\n")
        # A truncated value extends to EOF, so it includes the file's trailing newline.
        has_trailing_newline = lines["final_break"].to_numpy(False)
        needs_newline = np.logical_or.reduceat(
            is_truncated & has_trailing_newline, record_starts
        )
        if needs_newline.any():
            texts = pc.if_else(
                needs_newline, pc.binary_join_element_wise(texts, b"", b"\n"), texts
            )
        records = (
            lines.drop_columns("line").take(record_starts).append_column("line", texts)
        )
        records = records.drop_columns(["file", "file_size", "final_break"])
        buffered = [lines.slice(record_starts[-1])]
        yield records.slice(0, len(records) - 1)
    if buffered:
        yield records.slice(len(records) - 1)


def _flag_trailing_newlines(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Infer from each file's size whether it has a trailing LF, which the scan does not report."""
    last_file_id, bytes_read = None, 0
    for batch in filter(len, batches):
        file_ids = batch["file"].to_numpy()
        line_sizes = pc.binary_length(batch["line"]).to_numpy().astype(np.int64) + 1
        line_ends = np.cumsum(line_sizes) + (
            bytes_read if file_ids[0] == last_file_id else 0
        )
        is_file_start = np.r_[False, file_ids[1:] != file_ids[:-1]]
        line_ends -= np.maximum.accumulate((line_ends - line_sizes) * is_file_start)
        last_file_id = file_ids[-1]
        bytes_read = line_ends[-1]
        bytes_left = batch["file_size"].to_numpy() - line_ends
        yield batch.append_column(
            "final_break", pa.array(np.isin(bytes_left, (0, len(BOM_UTF8))))
        )


def _find_record_boundaries(lines: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return record start indices and a mask of lines that end a record with an unclosed quote."""
    is_record_start = np.ones(len(lines), bool)
    is_truncated = np.zeros(len(lines), bool)
    open_indices = np.flatnonzero(
        ~pc.match_substring_regex(lines["line"], COMPLETE_LINE_PATTERN).to_numpy(False)
    )
    if len(open_indices):
        file_ids = lines["file"].to_numpy()
        is_file_end = np.r_[file_ids[1:] != file_ids[:-1], True]
        closes_quote = pc.match_substring_regex(
            lines["line"], CLOSING_LINE_PATTERN
        ).to_numpy(False)
        candidate_ends = np.flatnonzero(closes_quote | is_file_end)
        close_indices = candidate_ends[
            np.searchsorted(candidate_ends, open_indices + ~is_file_end[open_indices])
        ]
        previous_end = -1
        for start, end in zip(open_indices.tolist(), close_indices.tolist()):
            if start > previous_end:
                is_record_start[start + 1 : end + 1] = False
                is_truncated[end] = start == end or not closes_quote[end]
                previous_end = end
    return np.flatnonzero(is_record_start), is_truncated
