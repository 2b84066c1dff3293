import random
from itertools import accumulate, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logcellar.llm import jobs
from logcellar.llm.chunking import (
    GEAR_TABLE,
    MAX_CHUNK_IN_RADII,
    chunk_texts,
    gear_hashes,
)
from logcellar.llm.passages import RepeatedRun, expand_runs_to_passages
from logcellar.llm.substring_dedup import (
    CHUNK_RADIUS,
    MIN_PASSAGE_BYTES,
    MIN_PASSAGE_WORDS,
    MIN_RUN_IN_RADII,
    remove_repeated_passages,
)
from tests.llm.building import (
    make_documents_df,
    get_physical_plan,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)


def split_into_chunks(text, radius=CHUNK_RADIUS):
    content = text.encode()
    chunks = chunk_texts([content], radius)
    return [content[start:end].decode() for start, end in zip(chunks.start, chunks.end)]


def test_gear_hashes_match_rolling_reference():
    data = generate_text(1, 50).encode()
    rolling_hash = 0
    expected = []
    for byte in data:
        rolling_hash = ((rolling_hash << 1) + int(GEAR_TABLE[byte])) & 0xFFFF
        expected.append(rolling_hash)
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


@settings(deadline=None)
@given(
    st.lists(st.text("ab é日😀\n", max_size=150), min_size=1, max_size=4),
    st.integers(1, 9),
)
def test_chunks_respect_character_boundaries_and_are_independent_of_batching(
    texts, radius
):
    batch_chunks = chunk_texts([text.encode() for text in texts], radius)
    for index, text in enumerate(texts):
        text_chunks = split_into_chunks(text, radius)
        assert "".join(text_chunks) == text
        sizes = (batch_chunks.end - batch_chunks.start)[batch_chunks.text == index]
        assert sizes.tolist() == [len(chunk.encode()) for chunk in text_chunks]


def test_insertion_changes_only_adjacent_chunks():
    text = generate_text(2, 3000)
    edited_text = f"x{text[:5000]} inserted {text[5000:]}"
    assert len(set(split_into_chunks(text)) - set(split_into_chunks(edited_text))) <= 6


@pytest.mark.parametrize(
    "text, before, after, left",
    [
        ("own aa RUN bb end", "other aa ", " bb more", "own end"),
        ("own aa RUN bb end", "aa ", " bb", "own end"),
        ("aa RUN bb", "other aa ", " bb more", ""),
        ("bathe aa RUN bb\nthere", "the aa ", " bb the", "bathe there"),
        ("日本RUN語学", "見本", "語彙", "日本語学"),
    ],
)
def test_expands_run_by_matching_whole_words(text, before, after, left):
    content = text.encode()
    run = RepeatedRun(
        content.index(b"RUN"),
        content.index(b"RUN") + 3,
        before.encode(),
        after.encode(),
    )
    ((start, end),) = expand_runs_to_passages(content, [run], min_words=1, min_bytes=1)
    assert (content[:start] + content[end:]).decode() == left


@pytest.fixture(scope="module")
def cut_corpus(spark, corpus):
    """Return (original text, deduplicated row) for each corpus document, ordered by doc_id."""
    results_by_id = {
        row.doc_id: row for row in jobs.chunk_dedup(spark, corpus).collect()
    }
    texts = sorted(read_table_rows(corpus, "documents", "doc_id", "text"))
    assert len(results_by_id) == len(texts)
    return [(text, results_by_id[doc_id]) for doc_id, text in texts]


def test_corpus_dedup_matches_sequential_reference(cut_corpus):
    left_context = {}
    right_context = {}
    context_bytes = MAX_CHUNK_IN_RADII * CHUNK_RADIUS
    for text, row in cut_corpus:
        content, chunks = text.encode(), [
            chunk.encode() for chunk in split_into_chunks(text)
        ]
        bounds = [0, *accumulate(map(len, chunks))]
        runs = []
        for is_duplicate, indices in groupby(
            range(len(chunks)), lambda n: chunks[n] in left_context
        ):
            first, *rest = indices
            last = first + len(rest)
            start, end = bounds[first], bounds[last + 1]
            if is_duplicate and end - start >= MIN_RUN_IN_RADII * CHUNK_RADIUS:
                runs.append(
                    RepeatedRun(
                        start,
                        end,
                        left_context[chunks[first]],
                        right_context[chunks[last]],
                    )
                )
        for chunk, start, end in zip(chunks, bounds, bounds[1:]):
            left_context.setdefault(
                chunk, content[max(start - context_bytes, 0) : start]
            )
            right_context.setdefault(chunk, content[end : end + context_bytes])
        spans = expand_runs_to_passages(
            content, runs, MIN_PASSAGE_WORDS, MIN_PASSAGE_BYTES
        )
        for start, end in reversed(spans):
            content = content[:start] + content[end:]
        assert (row.removed_spans, row.text) == (spans, content.decode())


def test_removes_previously_seen_passages_and_preserves_unique_texts(cut_corpus):
    def hash_ngrams(text, width):
        words = text.split(" ")
        return {
            hash(tuple(words[n : n + width])) for n in range(len(words) - width + 1)
        }

    seen_passages, seen_phrases = set(), set()
    for text, row in cut_corpus:
        assert not hash_ngrams(row.text, 51) & hash_ngrams(text, 51) & seen_passages
        assert row.text == text or hash_ngrams(text, 5) & seen_phrases
        seen_passages |= hash_ngrams(text, 51)
        seen_phrases |= hash_ngrams(text, 5)


def test_removes_repeated_passages_over_fifty_words_and_preserves_other_text(spark):
    passages = [generate_text(10_000 + n, 51) for n in range(300)]
    rows = [
        (
            n,
            f"{generate_text(2 * n, 20 + n % 7)} {passages[n % 300]} {generate_text(2 * n + 1, 20)} and so on",
        )
        for n in range(900)
    ]
    for row in remove_repeated_passages(
        make_documents_df(spark, rows).repartition(5)
    ).collect():
        prefix, suffix = rows[row.doc_id][1].split(passages[row.doc_id % 300])
        assert row.text == (
            prefix + suffix.lstrip() if row.doc_id >= 300 else rows[row.doc_id][1]
        )
        assert (
            len(rows[row.doc_id][1].encode()) - len(row.text.encode())
            == row.removed_bytes
        )


def test_passage_must_meet_word_or_byte_threshold(spark):
    rng = random.Random(0)
    short_word_passage = " ".join(str(rng.randrange(10, 100)) for _ in range(51))
    passages = [short_word_passage, generate_text(1, 35), generate_text(2, 22)]
    rows = [
        (
            n,
            f"{generate_text(10 + n, 30)} {passages[n % 3]} {generate_text(20 + n, 30)}",
        )
        for n in range(6)
    ]
    modified_df = remove_repeated_passages(make_documents_df(spark, rows)).filter(
        "removed_bytes > 0"
    )
    assert get_physical_plan(modified_df).count("ArrowEvalPython") == 1
    assert {row.doc_id: row.removed_bytes for row in modified_df.collect()} == {
        3 + n: len(passages[n].encode()) + 1 for n in range(2)
    }


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = generate_text(1, 150_000)
    duplicate_text = generate_text(2, 80)
    unspaced_text = generate_text(3, 200).replace(" ", "語")
    rows = [
        (None, long_text),
        (1, long_text),
        (2, None),
        (3, ""),
        (4, duplicate_text),
        (4, duplicate_text),
        (5, "short"),
    ]
    rows += [
        (6, "short"),
        (7, unspaced_text),
        (8, unspaced_text),
        (9, f"{generate_text(4, 60)} " * 3),
    ]
    expected = [
        (doc_id, "" if doc_id in (None, 8) else text, "mine") for doc_id, text in rows
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "rank", "spans", "removed_bytes"
    )
    for partitioned_df in (docs.coalesce(1), docs.repartition(10)):
        actual = (
            remove_repeated_passages(partitioned_df)
            .select("doc_id", "text", "spans")
            .collect()
        )
        assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)
    assert remove_repeated_passages(docs.limit(0)).count() == 0
