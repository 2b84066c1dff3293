import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from logcellar.frames import create_local_df
from logcellar.llm.mixing import MixTarget, choose_exponent, mix_sources
from tests.llm.building import uses_python_udf, with_conflicting_columns

SCHEMA = "doc_id BIGINT, text STRING, source STRING"
SIZES = {9000: 1, 600: 2, 100: 1}


def expected_weights(exponent):
    raw_weights = [size**exponent for size in Counter(SIZES).elements()]
    return [weight / sum(raw_weights) for weight in raw_weights]


def test_exponent_achieves_target_entropy():
    weights = expected_weights(choose_exponent(SIZES, MixTarget(entropy=0.9)))
    assert -sum(weight * math.log(weight) for weight in weights) == pytest.approx(
        0.9 * math.log(4)
    )


def test_max_epochs_takes_precedence_over_target_entropy():
    weights = expected_weights(
        choose_exponent(SIZES, MixTarget(budget=1.5, max_epochs=4))
    )
    assert weights[-1] * 1.5 * 10300 == pytest.approx(4 * 100)


def test_preserves_source_proportions_when_target_entropy_is_already_met():
    assert choose_exponent(SIZES, MixTarget(entropy=0.1)) == 1


def test_rejects_budget_exceeding_max_epochs():
    with pytest.raises(ValueError):
        MixTarget(budget=3, max_epochs=2)


def test_each_source_meets_token_budget_with_full_epochs_and_blocks(spark):
    sources = ["hot"] * 900 + ["warm"] * 150 + [None] * 40 + [""] * 25
    rows = [
        (doc_id, "w " * (1 + doc_id % 19), source)
        for doc_id, source in enumerate(sources)
    ]
    docs_df = create_local_df(spark, rows, SCHEMA)
    target = MixTarget(budget=1.1, max_epochs=3.5)
    mixed_df = mix_sources(docs_df, target)
    assert not uses_python_udf(mixed_df)
    mixed_rows = mixed_df.collect()
    assert Counter(mixed_rows) == Counter(
        mix_sources(docs_df.repartition(3), target).collect()
    )

    token_counts = Counter()
    rows_by_source = defaultdict(list)
    for _, text, source in rows:
        token_counts[source] += len(text.split())
    for row in mixed_rows:
        rows_by_source[row.source].append(row)
    exponent = mixed_rows[0].exponent
    for source, n_tokens in token_counts.items():
        sampled_rows = rows_by_source[source]
        weight = n_tokens**exponent / sum(
            count**exponent for count in token_counts.values()
        )
        budget = weight * 1.1 * token_counts.total()
        assert sampled_rows[0].weight == pytest.approx(weight)
        assert sum(row.n_tokens for row in sampled_rows) == pytest.approx(
            budget, abs=10
        )
        assert len({(row.doc_id, row.epoch) for row in sampled_rows}) == len(
            sampled_rows
        )
        docs_per_epoch = Counter(row.epoch for row in sampled_rows)
        assert all(
            docs_per_epoch[epoch] == sources.count(source)
            for epoch in range(int(budget / n_tokens))
        )
        assert budget <= 3.5 * n_tokens + 1e-6
    hot_rows = rows_by_source["hot"]
    assert len({row.block_order for row in hot_rows}) == pytest.approx(
        len(hot_rows) / 30, abs=3
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, "w " * 200_000, "long"),
        (2, None, "long"),
        (3, "", "wordless"),
        (None, "a b", None),
        (4, "a b c", "twice"),
        (4, "a b c", "twice"),
    ]
    docs_df = with_conflicting_columns(
        create_local_df(spark, rows, SCHEMA), "Epoch", "draw", "stop"
    )
    mixed_rows = mix_sources(docs_df, MixTarget(entropy=0)).collect()
    assert Counter(row.doc_id for row in mixed_rows) == {1: 1, 2: 1, None: 1, 4: 2}
    assert {(row.Epoch, row.draw, row.stop, row["a.b"]) for row in mixed_rows} == {
        (0, *["mine"] * 3)
    }


def test_handles_custom_token_counts_and_empty_input(spark):
    docs_df = create_local_df(
        spark, [(doc_id, "w", "s") for doc_id in range(10)], SCHEMA
    )
    assert mix_sources(docs_df, MixTarget(budget=0.5), n_tokens=lit(7)).count() == 5
    assert mix_sources(docs_df.limit(0), MixTarget()).count() == 0
