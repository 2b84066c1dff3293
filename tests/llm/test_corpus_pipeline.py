from collections import Counter

import pytest

import corpus_pipeline
from logcellar.frames import create_local_df, materialize
from logcellar.llm import jobs
from logcellar.llm.tables import SCHEMAS
from tests.llm.building import generate_text, read_table_rows, with_conflicting_columns

STAGES = dict(corpus_pipeline.STAGES)


def make_documents_table(spark, texts):
    rows = [
        (doc_id, text, None, None, text and len(text) or None) for doc_id, text in texts
    ]
    return create_local_df(spark, rows, SCHEMAS["documents"])


def test_pipeline_packs_corpus_without_toxic_or_duplicate_documents(spark, corpus):
    segments = corpus_pipeline.run(spark, corpus).drop("ids").collect()
    token_counts = Counter()
    for segment in segments:
        token_counts[segment.doc_id] += segment.length
    assert token_counts == {segment.doc_id: segment.doc_tokens for segment in segments}

    texts = dict(read_table_rows(corpus, "documents", "doc_id", "text"))
    toxic_ids = {
        doc_id
        for doc_id, label in read_table_rows(corpus, "labels", "doc_id", "toxic")
        if label
    }
    predicted_toxic = dict(
        jobs.toxicity_severity(spark, corpus).select("doc_id", "toxic").collect()
    )
    assert not any(predicted_toxic[doc_id] for doc_id in token_counts)
    assert sum(predicted_toxic[doc_id] for doc_id in toxic_ids) >= 0.95 * len(toxic_ids)
    assert (
        len({texts[doc_id] for doc_id in token_counts})
        == len(token_counts)
        > len(texts) / 2
    )


def test_each_stage_transforms_target_rows_and_passes_through_edge_cases(spark, corpus):
    long_text = generate_text(1, 60_000)
    passage = generate_text(2, 80)
    # Synthetic toxic text, using vocabulary from the labelled documents.
    toxic_text = "you stupid worthless idiot, pathetic clown, moron and scum"
    texts = [
        (1, long_text),
        (2, f"{long_text} more"),
        (3, toxic_text),
        (4, f"{generate_text(3, 90)} {passage}"),
    ]
    texts += [
        (5, f"{passage} {generate_text(4, 90)}"),
        (6, None),
        (7, ""),
        (None, "no id"),
    ]
    texts += [(8, "twice"), (8, "twice")]
    docs_df, ids_by_stage = make_documents_table(spark, texts), {}
    for name, stage in STAGES.items():
        input_df = with_conflicting_columns(
            docs_df, "kept", "removed_bytes", "epoch", "grade"
        )
        docs_df = materialize(stage(spark, input_df, corpus), name)
        ids_by_stage[name] = Counter(
            row.doc_id for row in docs_df.select("doc_id").collect()
        )
        if name != "packing":
            assert docs_df.dtypes == make_documents_table(spark, []).dtypes
        if name == "substring_dedup":
            changed = [
                row for row in docs_df.collect() if (row.doc_id, row.text) not in texts
            ]
            assert [(row.doc_id, row.n_chars) for row in changed] == [
                (5, len(changed[0].text))
            ]

    assert ids_by_stage["toxicity"] == Counter([1, 2, 4, 5, 6, 7, None, 8, 8])
    assert (
        ids_by_stage["minhash_near_dedup"]
        == ids_by_stage["substring_dedup"]
        == Counter([1, 4, 5, 6, 7, None, 8])
    )
    assert ids_by_stage["source_mixing"] <= ids_by_stage["substring_dedup"]
    assert set(ids_by_stage["packing"]) == set(ids_by_stage["source_mixing"])


@pytest.mark.parametrize("name", STAGES)
def test_stage_returns_no_rows_for_empty_input(spark, corpus, name):
    assert STAGES[name](spark, make_documents_table(spark, []), corpus).count() == 0
