import math
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from logcellar.llm import jobs, seating
from logcellar.llm.parcels import Inbox, decode_varints, encode_varints, pack_messages
from logcellar.llm.pitman_yor import PitmanYor
from tests.llm.building import (
    make_documents_df,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
    split_words,
)

END_TOKEN = None
FAST_MODEL = PitmanYor(burn_in=1, n_samples=2, block_bytes=200, shard_bytes=700)


@settings(deadline=None)
@given(st.lists(st.integers(-(2**63), 2**63 - 1)))
def test_varints_round_trip(numbers):
    data, offsets = encode_varints(np.array(numbers, np.int64))
    assert decode_varints(data).tolist() == numbers
    midpoint = len(numbers) // 2
    assert decode_varints(data[offsets[midpoint] :]).tolist() == numbers[midpoint:]


def test_inbox_returns_its_messages_ordered_by_sender():
    from_sender_9 = pack_messages(
        "kind", 9, np.array([0, 4, 4]), np.array([1, 2, 300]), np.array([7, 8, 9])
    )
    from_sender_3 = pack_messages("kind", 3, 4, np.array([5]), np.array([6]))
    other_kind = pack_messages("other", 1, 4, np.array([0]))
    inbox = Inbox(
        pa.Table.from_batches([from_sender_9.slice(1), other_kind, from_sender_3])
    )
    assert [column.tolist() for column in inbox.read("kind", 2)] == [
        [5, 2, 300],
        [6, 8, 9],
    ]
    assert inbox.senders("kind").tolist() == [3, 9, 9]
    assert inbox.read("absent", 1)[0].tolist() == []


def seatings(n_customers, discount):
    """Enumerate all Chinese restaurant process seatings and sum their weights by table count."""
    arrangements = [((), 1.0)]
    for _ in range(n_customers):
        with_new_table = [((*sizes, 1), weight) for sizes, weight in arrangements]
        arrangements = with_new_table + [
            ((*sizes[:i], size + 1, *sizes[i + 1 :]), weight * (size - discount))
            for sizes, weight in arrangements
            for i, size in enumerate(sizes)
        ]
    totals = Counter()
    for sizes, weight in arrangements:
        totals[len(sizes)] += weight
    return totals


def test_sampler_converges_to_exact_table_count_posterior():
    discount = 0.6
    strength = 2.0
    customers = np.array([6, 3])
    base_probs = np.array([0.3, 0.1])
    first_weights, second_weights = (seatings(n, discount) for n in customers)
    exact = {
        (a, b): first_weights[a]
        * second_weights[b]
        * math.prod(base_probs ** (a, b))
        * math.prod(strength + discount * n for n in range(a + b))
        for a, b in product(first_weights, second_weights)
    }
    rng, n_chains = np.random.default_rng(0), 40_000
    table_counts = np.ones((n_chains, 2), int)
    for _ in range(8):
        rates = seating.sample_new_table_rates(
            table_counts.sum(axis=1), strength, discount, rng
        )
        weights = np.outer(rates, base_probs).ravel()
        table_counts = seating.sample_table_counts(
            np.tile(customers, n_chains), weights, discount, rng
        )
        table_counts = table_counts.reshape(-1, 2)
    sampled = Counter(map(tuple, table_counts.tolist()))
    for state, weight in exact.items():
        assert sampled[state] / n_chains == pytest.approx(
            weight / sum(exact.values()), abs=0.01
        )


@pytest.mark.parametrize("weight", [0.01, 1.0, 30.0, 300.0, 1e5])
def test_large_count_approximation_matches_exact_sampler(weight):
    customers = np.full(4000, seating.MAX_TABULATED_CUSTOMERS)
    weights = np.full(4000, weight)
    rng = np.random.default_rng(0)
    exact = seating.sample_table_counts(customers, weights, 0.75, rng)
    approximate = 1 + seating.sample_additional_tables(customers, weights, 0.75, rng)
    assert approximate.mean() == pytest.approx(exact.mean(), rel=0.04)
    assert approximate.std() == pytest.approx(exact.std(), rel=0.3)


def test_maximum_likelihood_recovers_true_strength():
    rng = np.random.default_rng(0)
    table_counts = np.zeros(300, int)
    for n_customers in range(500):
        table_counts += rng.random(300) < (16 + 0.5 * table_counts) / (16 + n_customers)
    log_likelihoods = seating.strength_log_likelihoods(
        np.full(300, 500), table_counts, 0.5
    )
    assert seating.STRENGTH_GRID[np.argmax(log_likelihoods)] == 16


def assert_counts_match(scored, rows, is_held_out):
    training_texts = [text for doc_id, text in rows if not is_held_out(doc_id)]
    counts = Counter(
        token for text in training_texts for token in [*split_words(text), END_TOKEN]
    )
    n_tokens, expected = counts.total(), []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*split_words(text), END_TOKEN]]
        base_score = sum(
            math.log10((n + 1) / (n_tokens + len(counts) + 1)) for n in token_counts
        )
        token_stats = len(token_counts), sum(n > 0 for n in token_counts), n_tokens
        expected.append(
            (doc_id, is_held_out(doc_id), *token_stats, pytest.approx(base_score))
        )

    def by_id(row):
        return str(row[0])

    assert sorted((row[:6] for row in scored), key=by_id) == sorted(expected, key=by_id)


def test_corpus_counts_are_exact_and_held_out_scores_beat_unigram_baseline(
    spark, corpus
):
    scored = jobs.pitman_yor_scores(spark, corpus).collect()
    rows = read_table_rows(corpus, "documents", "doc_id", "text")
    assert_counts_match(
        scored, rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2
    )
    held_out = [row for row in scored if row.held_out]
    assert (
        sum(row.base_score for row in held_out)
        < 1.05 * sum(row.score for row in held_out)
        < 0
    )


def test_probabilities_sum_to_one_regardless_of_partitioning(spark):
    """Scoring all texts of up to two words gives every transition probability, and so the total mass."""
    training_rows = [(n, "a b a b c a " * (n % 4) + "b c") for n in range(60)]
    words = ["a", "b", "c", "unknown"]
    eval_texts = [
        "",
        *words,
        *(f"{first} {second}" for first, second in product(words, words)),
    ]
    docs = make_documents_df(spark, [*training_rows, *enumerate(eval_texts, 100)])
    scores = dict(
        FAST_MODEL.score(docs, col("doc_id") >= 100).select("doc_id", "score").collect()
    )
    rescored_df = FAST_MODEL.score(docs.repartition(3), col("doc_id") >= 100).select(
        "doc_id", "score"
    )
    assert dict(rescored_df.collect()) == pytest.approx(scores)

    probs = {text: 10 ** scores[doc_id] for doc_id, text in enumerate(eval_texts, 100)}
    single_word_probs = np.array([probs[word] for word in words])
    transitions = np.array(
        [[probs[f"{a} {b}"] / probs[a] for b in words] for a in words]
    )
    assert probs[""] + (
        single_word_probs @ np.linalg.inv(np.eye(4) - transitions)
    ).sum() == pytest.approx(1)
    assert all(
        a > b for a, b in pairwise(map(probs.get, ["b c", "a c", "unknown unknown"]))
    )


def test_scores_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "No Id"),
        (-3, "É twice"),
        (-3, "É twice"),
        (5, "é no"),
    ]
    rows.append((4, generate_text(1, 100_000)))
    docs = with_conflicting_columns(make_documents_df(spark, rows), "trains", "score")
    scored = PitmanYor(burn_in=1, n_samples=1).score(docs, col("doc_id") == 5).collect()
    assert_counts_match(scored, rows, lambda doc_id: doc_id == 5)
    assert all(-math.inf < row.score < 0 for row in scored)


def test_handles_empty_training_set_and_empty_input(spark):
    docs = make_documents_df(spark, [(1, "a b")])
    (row,) = FAST_MODEL.score(docs, lit(True)).collect()
    assert row[1:7] == (True, 3, 0, 0, 0, 0)
    assert FAST_MODEL.score(docs.limit(0), lit(False)).count() == 0
