import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from logcellar import skew
from logcellar.frames import create_local_df
from logcellar.llm import columns, jobs
from logcellar.llm.url_filter import filter_urls, fit_logistic
from tests.llm.building import uses_python_udf, with_conflicting_columns

# All URLs are synthetic test data.
URL_RULE_CASES = {
    "https://Shop.EXAMPLE.net/en/1?x=/de/": (
        "shop.example.net",
        "/en/1",
        "example.net/en/",
    ),
    "https://example.net/EN/": ("example.net", "/EN/", "net/"),
    "https://myexample.net/en/": ("myexample.net", "/en/", "net/"),
    "ftp://net/": ("net", "/", "net/"),
    "http://example.com/de/#top": ("example.com", "/de/", "example.com/de/"),
    "http://É.org/fr/a://b.net/": ("É.org", "/fr/a://b.net/", "org/fr/"),
    "http://example.net": ("example.net", "", None),
    "http://example.net?/en/": ("example.net", "", None),
    "http://example.net:80/en/": ("example.net:80", "/en/", None),
    "http://planet/a\nb": ("planet", "/a\nb", None),
    "example.net/en/": ("", "", None),
    "http://a.test/" + "😀x" * 50_000: ("a.test", "/" + "😀x" * 50_000, None),
    "": ("", "", None),
    None: ("", "", None),
}


def make_pages_df(spark, rows):
    return create_local_df(spark, rows, "page_id BIGINT, url STRING, spam BOOLEAN")


def test_applies_longest_matching_rule_and_classifies_edge_case_rows(spark):
    urls = list(URL_RULE_CASES)
    rows = [(n, url, None) for n, url in enumerate(urls)] + [(None, urls[0], None)] * 2
    result_df = filter_urls(
        with_conflicting_columns(make_pages_df(spark, rows), "host", "rule"),
        jobs.URL_RULES,
    )
    assert not uses_python_udf(result_df)
    classified = result_df.collect()
    verdicts_by_rule = {rule.name: rule.verdict for rule in jobs.URL_RULES}
    assert len(classified) == len(rows)
    for row in classified:
        assert (row.host, row.path, row.rule) == URL_RULE_CASES[urls[row.page_id or 0]]
        model_verdict = "block" if row.block_probability > 0.5 else "allow"
        assert row.verdict == verdicts_by_rule.get(row.rule, model_verdict)


def test_allows_all_urls_without_training_examples(spark):
    unmatched_df = make_pages_df(spark, [(1, "http://a.test/", None)])
    assert filter_urls(unmatched_df).select(
        "verdict", "block_probability"
    ).collect() == [("allow", 0.5)]
    assert filter_urls(unmatched_df.limit(0), jobs.URL_RULES).count() == 0


def fit_witten_bell(urls, order, alphabet_size):
    def get_ngrams(url):
        padded = "\x02" * order + url + "\x03"
        return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]

    counts_by_context = defaultdict(Counter)
    for context, character in (ngram for url in urls for ngram in get_ngrams(url)):
        for start in range(order + 1):
            counts_by_context[context[start:]][character] += 1

    def get_probability(context, character):
        backoff_prob = (
            get_probability(context[1:], character) if context else 1 / alphabet_size
        )
        if not (counts := counts_by_context[context]):
            return backoff_prob
        return (counts[character] + len(counts) * backoff_prob) / (
            counts.total() + len(counts)
        )

    return lambda url: sum(
        math.log(get_probability(*ngram)) for ngram in get_ngrams(url)
    ) / (len(url) + 1)


def test_scores_match_python_reference_and_classify_unseen_urls(spark, monkeypatch):
    monkeypatch.setattr(columns, "BROADCAST_ROWS", 10)
    monkeypatch.setattr(skew, "HOT_ROWS", 100)
    rng = random.Random(0)
    host_words = {
        True: ["win", "bets", "cash", "777", "pills"],
        False: ["news", "library", "museum"],
    }

    def generate_url(is_spam):
        return f"http://{'-'.join(rng.choices(host_words[is_spam], k=3))}.test/{rng.randrange(10**5)}"

    rows = [
        (n, generate_url(n % 3 == 0), n % 3 == 0 if n < 300 else None)
        for n in range(400)
    ]
    classified = filter_urls(
        make_pages_df(spark, rows), rejected=col("spam"), order=3
    ).collect()
    alphabet_size = len({character for row in rows for character in row[1]}) + 1
    rejected_model, accepted_model = (
        fit_witten_bell([row[1] for row in rows if row[2] is label], 3, alphabet_size)
        for label in (True, False)
    )
    assert len(classified) == len(rows)
    for row in classified:
        url = rows[row.page_id][1]
        assert row.log_ratio == pytest.approx(rejected_model(url) - accepted_model(url))
        assert row.verdict == ("allow" if row.page_id % 3 else "block")


def test_calibration_recovers_a_logistic_curve():
    histogram = []
    for score in (step / 10 for step in range(-30, 41)):
        n_rejected = round(10_000 / (1 + math.exp(1 - 2 * score)))
        histogram += [
            (score, True, 3 * n_rejected),
            (score, False, 10_000 - n_rejected),
        ]
    assert fit_logistic(histogram) == pytest.approx((2, -1), abs=0.01)
