"""Toxicity severity scoring using cumulative-link ordinal regression on sparse term counts.

Spark counts terms in a bounded sample of labelled documents and selects those that predict
toxicity. The regression is fitted on that small matrix and then applied to every document without
a shuffle. Term weights are non-negative, so padding an insult with friendly words does not hide it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    count_if,
    desc,
    lit,
    log,
    make_valid_utf8,
    size,
    xxhash64,
)

from logcellar.llm.arrays import list_lengths, matrix_to_list_array
from logcellar.llm.columns import skew_safe_join, unwrap_rows, wrap_rows
from logcellar.llm.ordinal import OrdinalModel, SparseMatrix, fit_ordinal
from logcellar.llm.tasks import map_slices, iter_text_slices
from logcellar.llm.terms import TermCounts, count_terms
from logcellar.llm.workspace import workspace
from logcellar.workers import ship_library

MAX_EXAMPLES = 50_000
MAX_TERMS = 4096

_MIN_ODDS_RATIO = 5.0
_MIN_TOXIC_EXAMPLES = 2
_TOXIC_WEIGHT_THRESHOLD = 1.0
_TYPICAL_WORDS = 300


@dataclass(frozen=True)
class ToxicityModel:
    """Ordinal regression with one weight per entry in `terms` and a final one for text length."""

    terms: pa.Array
    regression: OrdinalModel

    def rate(self, docs: DataFrame) -> DataFrame:
        """Score each `text` in `docs`, adding `expected_severity` and other prediction columns.

        `grade_above` lists the probabilities of exceeding grade 0, 1 and so on, `grade` is the
        median grade, and `toxic` indicates whether that grade is above 0.

        Null and empty texts are scored as texts with no terms, and long texts are not truncated.
        Rows are scored independently, so ids may be null or duplicated. Empty input gives an empty
        result. Other columns are passed through unless their name collides with an added column.
        """
        probabilities = col("grade_above")
        return unwrap_rows(
            self._with_probabilities(docs),
            expected_severity=aggregate(
                probabilities, lit(0.0), lambda acc, p: acc + p
            ),
            grade=size(F.filter(probabilities, lambda p: p > 0.5)),
            toxic=probabilities[0] > 0.5,
            grade_above=probabilities,
        )

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Filter out the rows that `rate` classifies as toxic, leaving the rest unchanged."""
        return unwrap_rows(
            self._with_probabilities(docs).filter("grade_above[0] <= 0.5")
        )

    def exceedance(self, texts: pa.Array) -> np.ndarray:
        return self.regression.exceedance(
            _build_features(count_terms(texts, self.terms))
        )

    def _with_probabilities(self, docs: DataFrame) -> DataFrame:
        @arrow_udf("ARRAY<DOUBLE>")
        def predict_exceedance(texts: pa.Array) -> pa.Array:
            slices = iter_text_slices([pa.record_batch({"text": texts})])
            return matrix_to_list_array(
                np.vstack([self.exceedance(rows["text"]) for rows in slices])
            )

        ship_library(docs.sparkSession)
        return wrap_rows(docs, grade_above=predict_exceedance(make_valid_utf8("text")))


def train_toxicity(
    docs: DataFrame,
    grades: DataFrame,
    split_top_grade: bool = False,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Fit a model to `docs` (`doc_id`, `text`) and `grades` (`doc_id`, `grade`; 0 is harmless).

    Uses at most `max_examples` labelled documents, sampled by a hash of their id, and at most
    `max_terms` terms. `split_top_grade` is intended for binary labels: top-grade examples with more
    toxic terms than that grade's median are promoted to a new, more severe grade.

    Labels with a null id, a null or negative grade, or no matching document are ignored. Examples
    are deduplicated by id, taking the maximum grade and text. Training needs examples of both grade
    0 and a higher grade; otherwise the returned model predicts 0 for every text.
    """
    labelled = (
        grades.filter("grade >= 0")
        .groupBy("doc_id")
        .agg(F.max(col("grade").cast("long")).alias("grade"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    with workspace(docs.sparkSession) as work:
        sampled = work.store(
            labelled.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
        )
        is_toxic = col("grade") > 0
        n_toxic, n_harmless = sampled.agg(
            count_if(is_toxic), count_if(~is_toxic)
        ).first()
        if not n_toxic or not n_harmless:
            constant_model = OrdinalModel(np.zeros(1), np.array([np.inf]))
            return ToxicityModel(pa.array([], pa.string()), constant_model)
        examples = work.store(
            skew_safe_join(docs.select("doc_id", "text"), sampled, ["doc_id"])
            .groupBy("doc_id", "grade")
            .agg(make_valid_utf8(F.max("text")).alias("text"))
        )
        terms = _select_discriminative_terms(examples, n_toxic, n_harmless, max_terms)
        counts, training_grades = _collect_term_counts(examples, terms)
    return fit_from_counts(counts, training_grades, split_top_grade)


def fit_from_counts(
    counts: TermCounts, grades: np.ndarray, split_top_grade: bool
) -> ToxicityModel:
    features = _build_features(counts)
    lower_bounds = np.r_[np.zeros(len(counts.terms)), -np.inf]
    regression = fit_ordinal(features, grades, lower_bounds)
    if split_top_grade:
        is_toxic_term = regression.weights[counts.columns] >= _TOXIC_WEIGHT_THRESHOLD
        n_toxic_terms = np.bincount(
            counts.rows, counts.counts * is_toxic_term, len(grades)
        )
        is_top_grade = grades == grades.max()
        is_severe = is_top_grade & (
            n_toxic_terms > np.median(n_toxic_terms[is_top_grade])
        )
        regression = fit_ordinal(features, grades + is_severe, lower_bounds)
    return ToxicityModel(counts.terms, regression)


def _build_features(counts: TermCounts) -> SparseMatrix:
    """Log-scale the term counts and append a word count feature to control for chance matches."""
    n_texts = len(counts.n_words)
    n_terms = len(counts.terms)
    return SparseMatrix(
        np.r_[counts.rows, np.arange(n_texts)],
        np.r_[counts.columns, np.full(n_texts, n_terms)],
        np.r_[np.log2(1 + counts.counts), np.log2(1 + counts.n_words / _TYPICAL_WORDS)],
        (n_texts, n_terms + 1),
    )


def _select_discriminative_terms(
    examples: DataFrame, n_toxic: int, n_harmless: int, max_terms: int
) -> pa.Array:
    """Select terms with a much higher document frequency in toxic than in harmless examples."""

    def count_doc_frequencies(rows: pa.RecordBatch) -> pa.RecordBatch:
        counts = count_terms(rows["text"])
        is_toxic = rows["grade"].to_numpy()[counts.rows] > 0
        toxic, harmless = (
            np.bincount(counts.columns[mask], minlength=len(counts.terms))
            for mask in (is_toxic, ~is_toxic)
        )
        return pa.record_batch(
            {"term": counts.terms, "toxic": toxic, "harmless": harmless}
        )

    odds_ratio = (col("toxic") / n_toxic) / ((col("harmless") + 0.1) / n_harmless)
    ranked = (
        map_slices(
            examples,
            count_doc_frequencies,
            "term STRING, toxic BIGINT, harmless BIGINT",
        )
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("harmless").alias("harmless"))
        .filter(col("toxic") >= min(_MIN_TOXIC_EXAMPLES, n_toxic))
        .filter(odds_ratio >= _MIN_ODDS_RATIO)
        .orderBy(desc(col("toxic") * log(odds_ratio)), "term")
    )
    return pa.array([row.term for row in ranked.take(max_terms)], pa.string())


def _collect_term_counts(
    examples: DataFrame, terms: pa.Array
) -> tuple[TermCounts, np.ndarray]:
    """Collect each example's counts of `terms` and its grade to the driver, ordered by id."""
    passthrough_ddl = examples.drop("text").schema.toDDL()
    schema = f"{passthrough_ddl}, n_words BIGINT, columns ARRAY<INT>, counts ARRAY<INT>"
    table = map_slices(
        examples, partial(_count_batch_terms, terms=terms), schema
    ).toArrow()
    rows = table.sort_by("doc_id").combine_chunks().to_batches()[0]
    counts = TermCounts(
        terms,
        np.repeat(np.arange(len(rows)), list_lengths(rows["columns"])),
        rows["columns"].flatten().to_numpy(),
        rows["counts"].flatten().to_numpy(),
        rows["n_words"].to_numpy(),
    )
    return counts, rows["grade"].to_numpy()


def _count_batch_terms(rows: pa.RecordBatch, terms: pa.Array) -> pa.RecordBatch:
    counts = count_terms(rows["text"], terms)
    offsets = np.searchsorted(counts.rows, np.arange(len(rows) + 1)).astype(np.int32)
    result = rows.drop_columns("text").append_column(
        "n_words", pa.array(counts.n_words)
    )
    for name, values in (("columns", counts.columns), ("counts", counts.counts)):
        list_array = pa.ListArray.from_arrays(offsets, values.astype(np.int32))
        result = result.append_column(name, list_array)
    return result
