import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from logcellar.frames import create_local_df
from logcellar.llm.ordinal import SparseMatrix, fit_ordinal
from logcellar.llm.tables import read_table
from logcellar.llm.toxicity import train_toxicity
from tests.llm.building import (
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

GRADES_SCHEMA = "doc_id BIGINT, grade INT"

# Synthetic insults indexed by grade, from non-toxic to most severe.
INSULTS = ["", "Blorf, blorfing", "GRUNK! grunked blorf", "zzarg zzargest grunk"]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    neutral_words = generate_text(0, 60).split()
    rows = [
        (n, " ".join([*rng.choices(neutral_words, k=40), INSULTS[n % 4]]))
        for n in range(200)
    ]
    grades = [(n, n % 4) for n in range(200)] + [
        (0, 0),
        (None, 3),
        (1, None),
        (2, -1),
        (999, 9),
    ]
    return train_toxicity(
        make_documents_df(spark, [*rows, rows[0]]),
        create_local_df(spark, grades, GRADES_SCHEMA),
    )


def test_ordinal_regression_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    features = (rng.random((8000, 3)) < 0.4) * 1.0
    weights = np.array([2.0, -1.0, 0.5])
    thresholds = np.array([-0.5, 1.0, 2.5])
    grades = ((features @ weights + rng.logistic(size=8000))[:, None] > thresholds).sum(
        axis=1
    )
    fitted = fit_ordinal(
        SparseMatrix(*features.nonzero(), features[features > 0], features.shape),
        grades,
    )
    assert fitted.weights == pytest.approx(weights, abs=0.12)
    assert fitted.thresholds == pytest.approx(thresholds, abs=0.12)


def test_predicts_grade_and_expected_severity_for_unseen_texts(spark, model):
    rows = [
        (grade, f"{generate_text(9, 40)} {insult}")
        for grade, insult in enumerate(INSULTS)
    ]
    for row in model.rate(make_documents_df(spark, rows)).collect():
        assert (row.grade, row.toxic) == (row.doc_id, row.doc_id > 0)
        assert row.expected_severity == pytest.approx(row.doc_id, abs=0.2)
        assert row.grade_above == sorted(row.grade_above, reverse=True)


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    long_toxic_text = f"{generate_text(3, 100_000)} {INSULTS[3]}"
    rows = [
        (1, None),
        (2, ""),
        (None, "?!"),
        (3, "calm"),
        (3, "calm"),
        (4, long_toxic_text),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "grade", "grade_above"
    )
    predictions = model.rate(docs).collect()
    assert [(row.doc_id, row.toxic, row.row) for row in predictions] == [
        (doc_id, doc_id == 4, "mine") for doc_id, _ in rows
    ]
    assert model.drop_toxic(docs).collect() == docs.collect()[:-1]
    assert model.rate(docs.limit(0)).count() == 0


@pytest.mark.parametrize("grades", [[], [(1, 1)], [(1, 0), (2, 0)]])
def test_predicts_non_toxic_when_training_data_lacks_a_class(spark, grades):
    docs = make_documents_df(spark, [(1, INSULTS[1]), (2, None)])
    predictions_df = train_toxicity(
        docs, create_local_df(spark, grades, GRADES_SCHEMA)
    ).rate(docs)
    assert predictions_df.select("expected_severity", "toxic").distinct().collect() == [
        (0, False)
    ]


def test_falls_back_to_base_rate_without_informative_terms(spark):
    docs = make_documents_df(spark, [(1, "same"), (2, "same"), (3, "same"), (4, None)])
    grades = create_local_df(spark, [(1, 1), (2, 0), (3, 0), (4, 0)], GRADES_SCHEMA)
    assert (
        train_toxicity(docs, grades, split_top_grade=True).drop_toxic(docs).count() == 4
    )


def test_recall_and_false_positive_rate_on_held_out_labels(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = pmod(F.hash("doc_id"), lit(4)) == 0
    grades = labels.filter(~is_held_out).selectExpr("doc_id", "toxic AS grade")
    model = train_toxicity(docs, grades, split_top_grade=True)
    held_out_df = docs.join(
        labels.filter(is_held_out).selectExpr("doc_id", "toxic = 1 AS truth"), "doc_id"
    )
    predictions = model.rate(held_out_df).select("truth", "toxic", "grade").collect()
    assert np.mean([row.toxic for row in predictions if row.truth]) > 0.92
    assert np.mean([row.toxic for row in predictions if not row.truth]) < 0.01
    assert {row.grade for row in predictions} == {0, 1, 2}
