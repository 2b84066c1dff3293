"""URL filtering in pure Spark SQL, using rules and two character n-gram language models.

One Markov model is trained on accepted URLs and one on rejected URLs. Each interpolates all context
lengths up to its order with Witten-Bell smoothing, so the effective order depends on how often a
context was observed. A URL's score is its log-likelihood ratio per character. A logistic curve
fitted on held-out URLs calibrates that score into a probability.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exp,
    explode,
    expr,
    isnull,
    left,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    regexp_extract_all,
    right,
    struct,
    translate,
    try_divide,
    when,
    xxhash64,
)

from logcellar.frames import materialize
from logcellar.llm.columns import skew_safe_join, empty_if_null
from logcellar.llm.workspace import workspace

ALLOW, BLOCK = "allow", "block"

NGRAM_ORDER = 4
"""Maximum context length in characters."""

_START, _END = "\x02", "\x03"
_N_FOLDS = 5
_NEWTON_STEPS = 50
_RIDGE = 1e-3

# The trial models are trained with one fold held out, which is used to calibrate their scores.
_MODEL_FILTERS = {
    "accepted": "NOT rejected",
    "refused": "rejected",
    "trial_accepted": "NOT rejected AND NOT held_out",
    "trial_refused": "rejected AND NOT held_out",
}


class Rule(NamedTuple):
    """An allow or block rule for URLs on a host or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path. Both are empty if the URL has no `://`."""
    host, path = (
        regexp_extract(empty_if_null(url), r"://([^/?#]*)([^?#]*)", n) for n in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _longest_matching_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    matches = [
        when(
            concat(lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            struct(
                lit(rule.name).alias("name"), lit(rule.verdict == BLOCK).alias("blocks")
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
        )
    ]
    return coalesce(*matches, lit(None).cast("STRUCT<name: STRING, blocks: BOOLEAN>"))


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    rejected: Column | None = None,
    block_threshold: float = 0.5,
    order: int = NGRAM_ORDER,
) -> DataFrame:
    """Classify `pages` (`page_id`, `url`) by the longest matching rule, falling back to the models.

    The models are trained on all rows that match a rule or have a non-null `rejected`. Returns
    `page_id`, `host`, `path`, the matched `rule` or null, the `verdict`, the score `log_ratio` and
    `block_probability`, which assumes equal class priors. Block rules take precedence over allow
    rules of the same length. If either class has no examples, the probability is 0.5.

    Null URLs are treated as empty, and long URLs are not truncated. Every row is classified and
    counted, including duplicates and rows with null ids. Empty input gives an empty result. Other
    columns are ignored.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict must be {ALLOW!r} or {BLOCK!r}")
    host, path = parse_host_and_path(col("url"))
    matched_rule = _longest_matching_rule(rules, col("host"), col("path"))
    labelled = pages.select(
        "page_id",
        empty_if_null("url").alias("url"),
        host.alias("host"),
        path.alias("path"),
        lit(rejected).cast("boolean").alias("rejected"),
    ).withColumns(
        {
            "rule": matched_rule["name"],
            "rejected": coalesce(matched_rule["blocks"], "rejected"),
            "held_out": pmod(xxhash64("url"), lit(_N_FOLDS)) == 0,
            "row_id": monotonically_increasing_id(),
        }
    )
    with workspace(pages.sparkSession) as work:
        urls = work.store(labelled)
        ngrams = urls.withColumn("gram", explode(_char_ngrams(order)))
        counts = [
            count_if(expr(predicate)).alias(model)
            for model, predicate in _MODEL_FILTERS.items()
        ]
        ratios = work.store(
            _log_ratios(work.store(ngrams.groupBy("gram").agg(*counts)), order)
        )
        scores = (
            skew_safe_join(ngrams, ratios, ["gram"])
            .groupBy("row_id")
            .agg(*(avg(name).alias(name) for name in ("log_ratio", "trial_ratio")))
        )
        scored = materialize(urls.drop("url").join(scores, "row_id"), "url-scores")

    slope, intercept = _calibrate(scored)
    probability = 1 / (1 + exp(-(slope * col("log_ratio") + intercept)))
    is_blocked = when(isnull("rule"), probability > block_threshold).otherwise(
        col("rejected")
    )
    return scored.select(
        "page_id",
        "host",
        "path",
        "rule",
        when(is_blocked, BLOCK).otherwise(ALLOW).alias("verdict"),
        "log_ratio",
        probability.alias("block_probability"),
    )


def _char_ngrams(order: int) -> Column:
    """Return the URL's character n-grams of length `order + 1`, with start and end padding."""
    padded = concat(lit(_START * order), "url", lit(_END))
    return regexp_extract_all(padded, lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)


def _log_ratios(counts: DataFrame, order: int) -> DataFrame:
    """Compute the log probability ratio of each n-gram's last character from the models' counts.

    Skew is bounded: no window partition or join key has more rows than the alphabet size.
    """
    probabilities = None
    for length in range(order + 1):
        ngram_counts = counts.groupBy(right("gram", lit(length + 1)).alias("gram")).agg(
            *(F.sum(model).alias(model) for model in _MODEL_FILTERS)
        )
        context_window = Window.partitionBy(left("gram", lit(length)))
        if probabilities is None:
            backoff = dict.fromkeys(_MODEL_FILTERS, 1 / count("*").over(context_window))
        else:
            lower_order = probabilities.select(struct("*").alias("shorter"))
            ngram_counts = ngram_counts.join(
                lower_order, right("gram", lit(length)) == col("shorter.gram")
            )
            backoff = {model: col("shorter")[model] for model in _MODEL_FILTERS}
        probabilities = ngram_counts.select(
            "gram",
            *(
                _witten_bell(model, backoff[model], context_window)
                for model in _MODEL_FILTERS
            ),
        )
    return probabilities.select(
        "gram",
        expr("ln(refused / accepted) AS log_ratio"),
        expr("ln(trial_refused / trial_accepted) AS trial_ratio"),
    )


def _witten_bell(model: str, backoff: Column, context_window: Window) -> Column:
    n_distinct = count_if(col(model) > 0).over(context_window)
    smoothed = try_divide(
        col(model) + n_distinct * backoff,
        F.sum(model).over(context_window) + n_distinct,
    )
    return coalesce(smoothed, backoff).alias(model)


def _calibrate(scored: DataFrame) -> tuple[float, float]:
    """Fit the logistic curve on the held-out fold, or on all examples if the fold lacks a class.

    A score is a mean of log count ratios, so the collected histogram has a few thousand bins at most.
    """
    examples = scored.filter("rejected IS NOT NULL")
    for df, score_col in (
        (examples.filter("held_out"), "trial_ratio"),
        (examples, "log_ratio"),
    ):
        histogram = sorted(
            df.groupBy(F.round(score_col, 2), "rejected").count().collect()
        )
        if len({rejected for _, rejected, _ in histogram}) == 2:
            return fit_logistic(histogram)
    return 0.0, 0.0


def fit_logistic(histogram: Sequence[tuple[float, bool, int]]) -> tuple[float, float]:
    """Fit Platt scaling to (score, label, count) bins, with balanced class weights."""
    class_counts = {
        label: sum(n for _, bin_label, n in histogram if bin_label == label)
        for label in (False, True)
    }
    n_examples = sum(class_counts.values())
    targets = {
        False: 1 / (class_counts[False] + 2),
        True: (class_counts[True] + 1) / (class_counts[True] + 2),
    }
    slope = intercept = 0.0
    for _ in range(_NEWTON_STEPS):
        grad_slope = _RIDGE * slope
        grad_intercept = _RIDGE * intercept
        h11, h12, h22 = _RIDGE, 0.0, _RIDGE
        for score, label, n in histogram:
            weight = n * n_examples / (2 * class_counts[label])
            predicted = (1 + math.tanh((slope * score + intercept) / 2)) / 2
            error = weight * (predicted - targets[label])
            curvature = weight * predicted * (1 - predicted)
            grad_slope = grad_slope + error * score
            grad_intercept = grad_intercept + error
            h11 = h11 + curvature * score**2
            h12 = h12 + curvature * score
            h22 = h22 + curvature
        hessian_det = h11 * h22 - h12**2
        slope -= (h22 * grad_slope - h12 * grad_intercept) / hessian_det
        intercept -= (h11 * grad_intercept - h12 * grad_slope) / hessian_det
    return slope, intercept
