import pytest
from pyspark.sql.functions import col, lit

from logcellar.frames import create_local_df
from logcellar.llm.fingerprints import BottomKSketcher
from tests.llm.building import (
    make_documents_df,
    generate_text,
    get_shingles,
    uses_python_udf,
    with_conflicting_columns,
)


@pytest.mark.parametrize("n_words, tolerance", [(60, 1e-9), (6000, 0.12)])
def test_estimates_are_exact_for_short_texts_and_within_tolerance_for_long_texts(
    spark, n_words, tolerance
):
    words = generate_text(1, 2 * n_words).split()
    reference_text = " ".join(words[:n_words])
    spans = [(0, 6), (0, 3), (2, 8), (6, 12)]
    chunks = [
        " ".join(words[start * n_words // 6 : end * n_words // 6])
        for start, end in spans
    ]
    sketcher = BottomKSketcher(k=256)
    pairs_df = create_local_df(
        spark,
        [(chunk, reference_text) for chunk in chunks],
        "text STRING, whole STRING",
    )
    sketches_df = sketcher.fingerprint(
        sketcher.fingerprint(pairs_df), "whole", prefix="whole_"
    )
    sketch_cols = col("sketch"), col("whole_sketch")
    result_df = sketches_df.select(
        sketcher.resemblance(*sketch_cols),
        sketcher.containment(*sketch_cols),
        "n_shingles",
    )
    assert not uses_python_udf(result_df)
    for chunk, (resemblance, containment, n_shingles) in zip(
        chunks, result_df.collect()
    ):
        a = get_shingles(chunk, 5)
        b = get_shingles(reference_text, 5)
        assert resemblance == pytest.approx(len(a & b) / len(a | b), abs=tolerance)
        assert containment == pytest.approx(len(a & b) / len(a), abs=tolerance)
        assert n_shingles == pytest.approx(len(a), rel=1.5 * tolerance)


def test_merged_sketches_of_overlapping_chunks_match_full_document_sketch(spark):
    sketcher = BottomKSketcher(k=32)
    words = generate_text(2, 9000).split()
    chunks = [
        (1, " ".join(words[start : start + 104])) for start in range(0, 9000, 100)
    ]
    merged_df = sketcher.merge_groups(
        sketcher.fingerprint(
            make_documents_df(spark, [*chunks, *chunks[:3], (None, "")])
        ),
        ["doc_id"],
    )
    full_doc = sketcher.fingerprint(
        make_documents_df(spark, [(1, " ".join(words))])
    ).first()
    assert dict(merged_df.collect()) == {1: full_doc.sketch, None: []}
    assert len(full_doc.fingerprint) == 32 * 16


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, None),
        (2, " \n"),
        (None, "Two words"),
        (3, "two\twords"),
        (3, "two\twords"),
    ]
    rows.append((4, "la " * 200_000))
    sketcher = BottomKSketcher()
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "sketch", "fingerprint"
    )
    sketch = col("sketch")
    empty_sketch = sketcher.sketch(lit(""))
    resemblance_cols = sketcher.resemblance(sketch, sketch), sketcher.resemblance(
        sketch, empty_sketch
    )
    result_df = sketcher.fingerprint(docs_df).select(
        "fingerprint", "n_shingles", *resemblance_cols
    )
    fingerprints, shingle_counts, self_scores, empty_scores = zip(*result_df.collect())
    assert (
        fingerprints[0]
        == fingerprints[1]
        == ""
        != fingerprints[2]
        == fingerprints[3]
        == fingerprints[4]
        != fingerprints[5]
    )
    assert (shingle_counts, self_scores, empty_scores) == (
        (0, 0, 1, 1, 1, 1),
        (1,) * 6,
        (1, 1, 0, 0, 0, 0),
    )
    assert sketcher.fingerprint(docs_df.limit(0)).count() == 0
