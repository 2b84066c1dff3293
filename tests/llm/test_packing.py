import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from logcellar.llm import jobs, token_ids
from logcellar.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack_documents,
)
from tests.llm.building import (
    make_documents_df,
    get_physical_plan,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(jobs.tokenizer_path())


def get_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_gapless(chunks, window_size):
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= window_size


@settings(deadline=None)
@given(st.lists(st.integers(1, 16), max_size=60), st.sampled_from([16, 17, 31]))
def test_segment_tree_placement_matches_linear_scan(lengths, capacity):
    placement = best_fit_decreasing(np.array(lengths, int), capacity)
    used = defaultdict(int)
    for index in sorted(range(len(lengths)), key=lambda index: -lengths[index]):
        best_fit_offset = max(
            (n for n in used.values() if n + lengths[index] <= capacity), default=0
        )
        assert (
            placement.offsets[index]
            == used[placement.windows[index]]
            == best_fit_offset
        )
        used[placement.windows[index]] += lengths[index]
    assert placement.n_windows == len(used)


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_tokenization(name, monkeypatch):
    monkeypatch.setattr(token_ids, "REMEMBERED_WORDS", 400)
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], name)
    )
    encoder = token_ids.Encoder(reference_tokenizer.to_str())
    edge_cases = [
        "It's  42\u00a0°C\x1c!",
        None,
        "",
        " \n",
        "J\u030c ΟΔΟΣ \u0301e 日本語 😀",
        "\u2003",
    ]
    for seed in range(12):
        texts = [
            *edge_cases,
            "a<|endoftext|>b",
            generate_text(seed, 150 // (1 + seed)),
            generate_text(seed // 2, 40),
        ]
        texts.append(f"{seed}~ ~" if seed % 3 == 1 else "")
        ids, offsets = encoder.encode(pa.array(texts))
        actual = [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]
        assert actual == [get_token_ids(reference_tokenizer, text) for text in texts]
    assert encoder.encode(pa.array([None], pa.string()))[1].tolist() == [0, 0]


def test_packs_entire_corpus_with_little_padding(spark, corpus, tokenizer):
    packed_df = jobs.best_fit_packing(spark, corpus)
    assert "Exchange" not in get_physical_plan(packed_df)
    chunks, expected = packed_df.collect(), []
    for doc_id, text in read_table_rows(corpus, "documents", "doc_id", "text"):
        ids = np.array([*get_token_ids(tokenizer, text), 1], "<u4")
        for start in range(0, len(ids), 2048):
            chunk = ids[start : start + 2048]
            expected.append((doc_id, start, len(chunk), zlib.crc32(chunk), len(ids)))
    assert sorted(chunk[:5] for chunk in chunks) == sorted(expected)
    assert_gapless(chunks, 2048)
    total_capacity = 2048 * len({chunk.sequence_id for chunk in chunks})
    assert sum(chunk.length for chunk in chunks) > 0.995 * total_capacity


def test_edge_case_rows_round_trip_through_packing_and_assembly(spark, tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, generate_text(1, 30_000)),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "start", "ids"
    ).repartition(2)
    packed_df = pack_documents(
        docs, jobs.tokenizer_path(), 1, window=64, pool_tokens=10
    )
    chunks = packed_df.collect()
    assert_gapless(chunks, 64)
    assembled = assemble_sequences(packed_df, pad_id=49407, window=64).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in assembled
    }
    for row in assembled:
        assert sequences[row.sequence_id][sum(row.lengths) :] == [49407] * (
            64 - sum(row.lengths)
        )

    actual = defaultdict(list)
    expected = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        actual[chunk.doc_id] += sequences[chunk.sequence_id][chunk.offset :][
            : chunk.length
        ]
    for doc_id, text in rows:
        expected[doc_id] += [*get_token_ids(tokenizer, text), 1]
    assert actual == expected
    assert pack_documents(docs.limit(0), jobs.tokenizer_path(), 1).count() == 0
