"""Substring deduplication using the digests of content-defined chunks.

1. A chunk is a duplicate if a document with a lower id has the same digest. Repetition within a
   single document does not count.
2. Adjacent duplicates are merged into runs. Short phrases recur by chance, so only long runs are
   candidates for removal.
3. For the first and last chunk of each run, the context around its first occurrence is fetched,
   once per digest regardless of how many documents contain it.
4. Each run is expanded as far as that context matches, and removed if it reaches the minimum length.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    inline,
    lag,
    lead,
    least,
    length,
    lit,
    make_valid_utf8,
    max_by,
    min_by,
    rank,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from logcellar.frames import materialize
from logcellar.llm.chunking import MAX_CHUNK_IN_RADII, chunk_texts
from logcellar.llm.columns import skew_safe_join, evaluate_once, unwrap_rows, wrap_rows
from logcellar.llm.passages import RepeatedRun, expand_runs_to_passages
from logcellar.llm.tasks import map_slices
from logcellar.llm.workspace import Workspace, workspace

CHUNK_RADIUS = 20

MIN_RUN_IN_RADII = 4
"""Minimum length of a candidate run, equal to two average chunks."""

MIN_PASSAGE_WORDS = 50
MIN_PASSAGE_BYTES = 200
"""A passage is removed if it meets the word or the byte threshold; some scripts have no spaces."""

_DOCUMENT_KEYS = ["rank", "version"]
_DIGEST_COLUMNS = ["high", "low"]
_CHUNKS_SCHEMA = (
    "rank BIGINT, version BIGINT, start INT, end INT, high BIGINT, low BIGINT,"
    " seen BOOLEAN, recurs BOOLEAN"
)
_SPANS_TYPE = "ARRAY<STRUCT<start: INT, end: INT>>"


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_PASSAGE_WORDS,
    min_bytes: int = MIN_PASSAGE_BYTES,
    radius: int = CHUNK_RADIUS,
) -> DataFrame:
    """Return every row of `docs` (`doc_id`, `text`) with repeated passages removed from its text.

    A passage has at least `min_words` words or `min_bytes` bytes. Adds `removed_spans`, the UTF-8
    byte ranges removed from the original text (`end` exclusive), and `removed_bytes`, their total
    length. The first occurrence of a passage is always kept, and an exact duplicate of a document
    becomes empty unless it is shorter than a passage. A single word repeated many times produces
    no content-defined chunk boundaries, so such text may not be removed.

    Null and empty texts are unchanged, and long texts are searched in full. Null ids sort last.
    Rows with the same id and text count as one document and get the same result; other ties on id
    are broken by a hash of the text. Empty input gives an empty result. Other columns are passed
    through unless their name collides with an added column.
    """
    if radius < 1:
        raise ValueError("the radius must be at least one byte")
    wrapped = wrap_rows(
        docs,
        rank=coalesce(col("doc_id").cast("long"), lit(2**63 - 1)),
        version=xxhash64("text"),
    )
    content = make_valid_utf8(col("row.text")).cast("binary")
    texts = wrapped.select(*_DOCUMENT_KEYS, content.alias("text")).filter(
        "text IS NOT NULL"
    )
    with workspace(docs.sparkSession) as work:
        chunks = map_slices(texts, partial(_chunk_rows, radius=radius), _CHUNKS_SCHEMA)
        duplicates = work.store(_find_duplicate_chunks(chunks))
        boundaries = work.store(
            _find_run_boundaries(
                duplicates.filter("is_repeat"), MIN_RUN_IN_RADII * radius
            )
        )
        origins = duplicates.filter("NOT is_repeat").join(
            boundaries.select(_DIGEST_COLUMNS).distinct(), _DIGEST_COLUMNS
        )
        contexts = _fetch_origin_context(
            work, texts, origins, MAX_CHUNK_IN_RADII * radius
        )
        runs = materialize(_runs_by_document(boundaries, contexts), "repeated-runs")

    # Use a sort-merge join: identical contexts compress so well that the table's size on disk
    # underestimates its broadcast size.
    with_spans = wrapped.join(runs.hint("merge"), _DOCUMENT_KEYS, "left").select(
        "row",
        _spans_to_remove(content, col("runs"), min_words, min_bytes).alias("spans"),
    )
    spans = col("spans")
    return unwrap_rows(
        with_spans,
        text=when(size(spans) == 0, col("row.text")).otherwise(
            _without(content, spans)
        ),
        removed_bytes=aggregate(
            spans,
            lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        ),
        removed_spans=spans,
    )


def _chunk_rows(rows: pa.RecordBatch, radius: int) -> pa.RecordBatch:
    """Split a batch of documents into content-defined chunks.

    `seen` flags a chunk that an earlier document in the batch also contains, and `recurs` flags one
    that occurs again later in the batch.
    """
    chunks = chunk_texts(rows["text"].to_pylist(), radius)
    columns = {
        "rank": rows["rank"].to_numpy()[chunks.text],
        "version": rows["version"].to_numpy()[chunks.text],
        "start": chunks.start.astype(np.int32),
        "end": chunks.end.astype(np.int32),
        "high": chunks.digest[:, 0],
        "low": chunks.digest[:, 1],
    }
    order = np.lexsort(
        [columns[name] for name in ("start", "version", "rank", "low", "high")]
    )
    columns = {name: values[order] for name, values in columns.items()}

    def matches_previous(*names: str) -> np.ndarray:
        matches = np.zeros(len(order), bool)
        matches[1:] = np.all(
            [columns[name][1:] == columns[name][:-1] for name in names], axis=0
        )
        return matches

    same_digest = matches_previous(*_DIGEST_COLUMNS)
    group_ids = np.cumsum(~matches_previous(*_DIGEST_COLUMNS, *_DOCUMENT_KEYS))
    first_group_ids = np.maximum.accumulate(group_ids * ~same_digest)
    flags = {"seen": group_ids > first_group_ids, "recurs": np.roll(same_digest, -1)}
    return pa.record_batch({**columns, **flags}).filter(~matches_previous(*columns))


def _find_duplicate_chunks(chunks: DataFrame) -> DataFrame:
    """Return duplicate chunks, flagged `is_repeat`, along with their first occurrences.

    Chunks already flagged `seen` are salted by document to avoid skew. However common a passage is,
    its window partition holds at most one document per input slice.
    """
    salt = when(col("seen"), F.hash(*_DOCUMENT_KEYS))
    digest_window = Window.partitionBy(*_DIGEST_COLUMNS, "salt").orderBy(
        *_DOCUMENT_KEYS
    )
    flags = {
        "is_repeat": col("seen") | (rank().over(digest_window) > 1),
        "recurs": col("recurs") | lead("start").over(digest_window).isNotNull(),
    }
    flagged = chunks.withColumn("salt", salt).withColumns(flags)
    return flagged.filter("is_repeat OR recurs").drop("salt", "seen", "recurs")


def _find_run_boundaries(duplicates: DataFrame, min_run_bytes: int) -> DataFrame:
    """Merge adjacent chunks into runs and return the first and last chunk of each long run."""
    doc_window = Window.partitionBy(*_DOCUMENT_KEYS).orderBy("start")
    starts_run = col("start") > lag("end", default=-1).over(doc_window)
    boundary_chunks = (
        struct(
            *(agg_func(name, "end").alias(name) for name in _DIGEST_COLUMNS),
            lit(is_first).alias("opens"),
        )
        for agg_func, is_first in ((min_by, True), (max_by, False))
    )
    return (
        duplicates.withColumn("opening", when(starts_run, col("start")))
        .withColumn("start", F.max("opening").over(doc_window))
        .groupBy(*_DOCUMENT_KEYS, "start")
        .agg(F.max("end").alias("end"), array(*boundary_chunks).alias("outermost"))
        .filter(col("end") - col("start") >= min_run_bytes)
        .select(*_DOCUMENT_KEYS, "start", "end", inline("outermost"))
    )


def _fetch_origin_context(
    work: Workspace, texts: DataFrame, origins: DataFrame, n_bytes: int
) -> DataFrame:
    """Fetch up to `n_bytes` of context `before` and `after` each digest's first occurrence."""
    chunks_by_doc = work.store(
        origins.groupBy(*_DIGEST_COLUMNS, *_DOCUMENT_KEYS)
        .agg(F.min("start").alias("start"), F.min("end").alias("end"))
        .groupBy(*_DOCUMENT_KEYS)
        .agg(collect_list(struct(*_DIGEST_COLUMNS, "start", "end")).alias("chunks"))
    )

    def extract_context(content: Column, chunk: Column) -> Column:
        n_before = least(chunk["start"], lit(n_bytes))
        return struct(
            *(chunk[name].alias(name) for name in _DIGEST_COLUMNS),
            substring(content, chunk["start"] - n_before + 1, n_before).alias("before"),
            substring(content, chunk["end"] + 1, n_bytes).alias("after"),
        )

    contexts = evaluate_once(
        col("text"),
        lambda text: transform("chunks", lambda chunk: extract_context(text, chunk)),
    )
    return work.store(
        texts.join(chunks_by_doc, _DOCUMENT_KEYS).select(inline(contexts)).distinct()
    )


def _runs_by_document(boundaries: DataFrame, contexts: DataFrame) -> DataFrame:
    """Collect runs per document, listing each once with leading and once with trailing context."""
    before = when(col("opens"), col("before")).otherwise(lit(b"")).alias("before")
    after = when(col("opens"), lit(b"")).otherwise(col("after")).alias("after")
    runs = collect_list(struct("start", "end", before, after)).alias("runs")
    return (
        skew_safe_join(boundaries, contexts, _DIGEST_COLUMNS)
        .groupBy(*_DOCUMENT_KEYS)
        .agg(runs)
    )


def _spans_to_remove(
    content: Column, runs: Column, min_words: int, min_bytes: int
) -> Column:
    """Expand a text's runs into the spans to remove. Texts without a run never leave the JVM."""

    @arrow_udf(_SPANS_TYPE)
    def expand_runs(contents: pa.Array, run_lists: pa.Array) -> pa.Array:
        spans = [
            expand_runs_to_passages(
                text.as_py(),
                (RepeatedRun(**run) for run in run_list.as_py() or ()),
                min_words,
                min_bytes,
            )
            for text, run_list in zip(contents, run_lists)
        ]
        return pa.array(
            spans, pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a downstream filter.
    return expand_runs.asNondeterministic()(when(runs.isNotNull(), content), runs)


def _without(content: Column, spans: Column) -> Column:
    def remove_spans(text: Column) -> Column:
        retained_segments = zip_with(
            array_prepend(spans["end"], 0),
            array_append(spans["start"], length(text)),
            lambda start, end: substring(text, start + 1, end - start).cast("string"),
        )
        return array_join(retained_segments, "")

    return evaluate_once(content, remove_spans)
