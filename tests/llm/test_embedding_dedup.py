import math

import numpy as np
import pytest

from logcellar.frames import create_local_df
from logcellar.llm import jobs
from logcellar.llm.cross_polytope import CrossPolytope, hadamard_transform
from logcellar.llm.embedding_dedup import EmbeddingDeduplicator
from tests.llm.building import read_table_rows, with_conflicting_columns
from tests.llm.graphs import find_component_ids

SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_dedup(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = normalize_vectors(vectors.astype(np.float32).astype(float))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    component_ids = find_component_ids(ids, ids[np.argwhere(adjacency)])
    return sorted(
        (vec_id, count - 1, component_ids[vec_id], component_ids[vec_id] == vec_id)
        for vec_id, count in zip(ids, adjacency.sum(1))
    )


def test_hadamard_transform_matches_hadamard_matrix():
    expected = [
        [(-1) ** (row & col).bit_count() / 4 for col in range(16)] for row in range(16)
    ]
    assert hadamard_transform(np.eye(16)).tolist() == expected


@pytest.mark.parametrize("n_dimensions", [3, 64, 300])
def test_lsh_collision_rate_is_high_at_threshold_and_low_for_orthogonal_pairs(
    n_dimensions,
):
    vectors, noise = np.random.default_rng(0).normal(size=(2, 2000, n_dimensions))
    vectors = normalize_vectors(vectors)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    near_duplicates = 0.98 * vectors + math.sqrt(1 - 0.98**2) * orthogonal

    def compute_collision_rate(lsh, other_vectors):
        a = lsh.buckets(vectors)
        b = lsh.buckets(other_vectors)
        return ((a == b[:, :, :1]) | (b == a[:, :, :1])).any(axis=(1, 2)).mean()

    assert compute_collision_rate(CrossPolytope(), near_duplicates) >= 0.999
    assert (
        compute_collision_rate(CrossPolytope.for_size(10**6), near_duplicates) >= 0.999
    )
    assert compute_collision_rate(CrossPolytope(n_probes=1), near_duplicates) < 0.999
    assert compute_collision_rate(CrossPolytope(), orthogonal) < 0.002


def test_skewed_buckets_count_each_edge_once(spark):
    rng = np.random.default_rng(1)
    centroids = normalize_vectors(rng.normal(size=(60, 64)))
    cluster_ids = np.r_[np.zeros(300, int), rng.integers(60, size=300)]
    vectors = centroids[cluster_ids] + rng.normal(size=(600, 64)) * rng.uniform(
        0.003, 0.02, (600, 1)
    )
    vectors[500:] = vectors[rng.integers(295, 305, size=100)]
    rows = list(
        zip(
            rng.permutation(600).tolist(), vectors.tolist(), (rng.random(600) < 0.2) * 1
        )
    )
    deduplicator = EmbeddingDeduplicator(
        hashing=CrossPolytope(n_tables=14), tile_vectors=70
    )
    components_df = deduplicator.components(create_local_df(spark, rows, SCHEMA))
    assert sorted(components_df.collect()) == brute_force_dedup(rows)


def test_sample_embedding_components_match_brute_force(spark, corpus):
    rows = read_table_rows(corpus, "embeddings", "vec_id", "embedding", "label")
    assert sorted(
        jobs.embedding_components(spark, corpus).collect()
    ) == brute_force_dedup(rows)


def test_invalid_or_incomparable_rows_form_singleton_components(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        (vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors * 2, 100)
    ]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0], 1)]
    rows += [(23, [1.0, 2.0, 0.0], 0), (None, [1.0, 2.0], 0)]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (1, [1.0, 2.0], 0),
        (1, [1.0, 2.0], 0),
        (2, [1e38, 2e38], 0),
        (3, [1.0, 2.0], 0),
    ]
    rows += [(4, [1.0] * 5000, 0), (5, [2.0] * 5000, 0)]
    expected += [(1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False)]
    expected += [(4, 1, 4, True), (5, 1, 4, False)]
    embeddings_df = with_conflicting_columns(
        create_local_df(spark, rows, SCHEMA), "id", "n_links", "content"
    )
    actual = EmbeddingDeduplicator().components(embeddings_df).collect()
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)
    assert EmbeddingDeduplicator().components(embeddings_df.limit(0)).count() == 0
