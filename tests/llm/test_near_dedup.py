import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from logcellar import skew
from logcellar.llm import columns, jobs, near_dedup
from logcellar.llm.minhash import build_shingle_sets, compute_signatures
from logcellar.llm.near_dedup import MinHashDeduplicator
from tests.llm.building import (
    make_documents_df,
    generate_text,
    get_shingles,
    read_table_rows,
    with_conflicting_columns,
)
from tests.llm.graphs import find_component_ids


def brute_force_dedup(rows, width):
    shingles = {doc_id: get_shingles(text, width) for doc_id, text in rows}

    def is_near_duplicate(a, b):
        if not a or 5 * min(len(a), len(b)) < 4 * max(len(a), len(b)):
            return False
        return 100 * len(a & b) >= 80 * len(a | b)

    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if is_near_duplicate(shingles[a], shingles[b])
    ]
    component_ids = find_component_ids(shingles, edges)
    return sorted(
        (n, len(shingles[n]), component_ids[n], component_ids[n] == n) for n in shingles
    )


@pytest.mark.parametrize("n_words", [3, 30, 3000])
def test_densified_signatures_estimate_jaccard_similarity(n_words):
    texts = []
    for pair in range(60):
        words = [f"{pair}-{n}" for n in range(n_words * 4 // 3)]
        texts += [" ".join(words[:n_words]), " ".join(words[-n_words:])]
    signatures = compute_signatures(build_shingle_sets(pa.array(texts), 1), 280)
    similarity = np.mean(signatures[::2] == signatures[1::2], axis=1)
    assert similarity.mean() == pytest.approx(0.5, abs=0.02)
    assert similarity.std() < 0.06


def test_corpus_components_match_brute_force(spark, corpus):
    rows = read_table_rows(corpus, "documents", "doc_id", "text")
    assert sorted(
        jobs.minhash_components(spark, corpus).collect()
    ) == brute_force_dedup(rows, 2)


def test_skewed_buckets_spanning_many_tiles_lose_no_edges(spark, monkeypatch):
    """Single-bin bands put dissimilar documents in one bucket, whose centre matches none of them."""
    monkeypatch.setattr(columns, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(skew, "HOT_ROWS", 40)
    rng = random.Random(0)
    base_words = generate_text(0, 90).split()
    rows = [(0, " ".join(base_words[:60]))]
    for cluster in range(25):
        words = base_words + generate_text(100 + cluster, 20).split()
        for _ in range(6):
            for index in rng.sample(range(len(words)), rng.randint(2, 8)):
                words[index] = generate_text(rng.randrange(10**9), 1)
            rows.append((rng.randrange(1, 10**12), " ".join(words)))
    rows += [(10**12 + n, rows[7][1]) for n in range(100)]
    deduplicator = MinHashDeduplicator(
        width=2, n_bands=12, bins_per_band=1, tile_bytes=20_000
    )
    assert sorted(
        deduplicator.components(make_documents_df(spark, rows)).collect()
    ) == brute_force_dedup(rows, 2)


def test_documents_sharing_only_boilerplate_are_compared_only_to_bucket_centres(
    spark, monkeypatch
):
    entry_counts = []
    original_verify = near_dedup.verify_buckets

    def count_and_verify(work, entries, *args):
        entry_counts.append(entries.count())
        return original_verify(work, entries, *args)

    monkeypatch.setattr(near_dedup, "verify_buckets", count_and_verify)
    rows = [
        (n, f"{generate_text(0, 70)} {generate_text(1 + n // 2, 30)} {n}")
        for n in range(400)
    ]
    components = (
        MinHashDeduplicator().components(make_documents_df(spark, rows)).collect()
    )
    assert all(row.component_id == row.doc_id // 2 * 2 for row in components)
    assert entry_counts[0] > 400 and entry_counts[1] == 0


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    long_text = generate_text(1, 100_000)
    words = generate_text(2, 101).split()
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "One"),
        (6, " one\t"),
        (7, "one one"),
    ]
    rows += [
        (8, long_text),
        (9, f"{long_text} more"),
        (10, "É"),
        (11, "é"),
        (12, " ".join(words)),
    ]
    rows += [(-13, " ".join(words[:81])), (14, " ".join(words[21:]))]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "id", "kept", "digest"
    )
    assert sorted(
        MinHashDeduplicator(width=2).components(docs).collect()
    ) == brute_force_dedup(rows, 2)
    assert MinHashDeduplicator().components(docs.limit(0)).count() == 0


def test_keeps_one_row_per_component_with_all_columns(spark):
    text = generate_text(1, 200)
    rows = [
        (2, text),
        (2, text),
        (3, f"{text} more"),
        (None, text),
        (4, None),
        (5, generate_text(2, 9)),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows), "kept", "count")
    deduplicated_df = MinHashDeduplicator().keep_one_of_each(docs)
    input_rows = docs.collect()
    assert deduplicated_df.columns == docs.columns
    assert sorted(deduplicated_df.collect(), key=str) == sorted(
        [input_rows[0], *input_rows[3:]], key=str
    )
