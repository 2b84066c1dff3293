"""Temperature-based source mixing, implemented in pure Spark SQL.

A source with a fraction p of all tokens gets a weight proportional to p ** exponent: 1 keeps the
original distribution and 0 makes it uniform. Each source's token budget is filled with full epochs
over its documents plus one partial epoch. Every epoch visits the source's document blocks in a new
pseudo-random order, and the partial epoch stops when the budget is exhausted.

The cutoff is computed from ids and token counts only. Text goes through a shuffle only if there
are too many sources to broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    lit,
    pmod,
    regexp_count,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from logcellar.frames import materialize
from logcellar.llm.columns import (
    WORD,
    skew_safe_join,
    empty_if_null,
    unwrap_rows,
    wrap_rows,
)
from logcellar.llm.workspace import Workspace, workspace

_BISECTION_STEPS = 50
_SOURCE_KEYS = ["has_source", "source"]


@dataclass(frozen=True)
class MixTarget:
    """Size and balance constraints for a training mix.

    `budget` is the mix size as a multiple of the corpus token count. `entropy` is the minimum
    entropy of the weights, relative to uniform weights. `max_epochs` caps the number of passes over
    any source and takes precedence over `entropy` when they conflict.
    """

    budget: float = 1.0
    entropy: float = 1.0
    max_epochs: float = math.inf

    def __post_init__(self) -> None:
        if not 0 < self.budget <= self.max_epochs:
            raise ValueError("the budget must be above 0 and at most max_epochs")
        if not 0 <= self.entropy <= 1:
            raise ValueError("the entropy must lie between 0 and 1")


def choose_exponent(size_counts: Mapping[int, int], target: MixTarget) -> float:
    """Find the exponent closest to 1 that satisfies `target`.

    `size_counts` maps a source size in tokens to the number of sources of that size.
    """
    if len(size_counts) < 2:
        return 1.0
    min_entropy = target.entropy * math.log(sum(size_counts.values()))
    budget = target.budget * _power_sum(size_counts, 1)
    min_size = min(size_counts)

    def meets_min_entropy(exponent: float) -> bool:
        total = _power_sum(size_counts, exponent)
        weights = ((size**exponent / total, n) for size, n in size_counts.items())
        return (
            -math.fsum(n * weight * math.log(weight) for weight, n in weights)
            >= min_entropy
        )

    def within_max_epochs(exponent: float) -> bool:
        weight = min_size**exponent / _power_sum(size_counts, exponent)
        return budget * weight <= target.max_epochs * min_size

    return max(
        _bisect(meets_min_entropy, 0.0, 1.0), _bisect(within_max_epochs, 1.0, 0.0)
    )


def _power_sum(size_counts: Mapping[int, int], exponent: float) -> float:
    return math.fsum(n * size**exponent for size, n in size_counts.items())


def _bisect(
    predicate: Callable[[float], bool], feasible: float, target: float
) -> float:
    """Bisect from `feasible` to the value nearest `target` that satisfies a monotonic predicate."""
    if predicate(target):
        return target
    for _ in range(_BISECTION_STEPS):
        midpoint = (feasible + target) / 2
        feasible, target = (
            (midpoint, target) if predicate(midpoint) else (feasible, midpoint)
        )
    return feasible


def mix_sources(
    docs: DataFrame, target: MixTarget, n_tokens: Column | None = None, seed: int = 0
) -> DataFrame:
    """Return each row of `docs` (`doc_id`, `text`, `source`) once per epoch that samples it.

    Adds `n_tokens` (the word count by default), `exponent`, the source's `weight`, `epoch` and
    `block_order`; sort by the last two to get the permuted block order. Each source ends within
    half a document of its budget, and the result is independent of partitioning.

    A null source is treated as a separate source. Null and empty texts have zero tokens and are
    sampled normally, but a source with no tokens has no weight and is dropped. Within a source,
    rows with duplicate or null ids are sampled together. Empty input gives empty output. Other
    columns are preserved unless an added column has the same name.
    """
    token_count = regexp_count("text", lit(WORD)) if n_tokens is None else n_tokens
    rows = wrap_rows(
        docs,
        has_source=col("source").isNotNull(),
        source=empty_if_null(col("source").cast("string")),
        draw=xxhash64(lit(seed), "doc_id"),
        n_tokens=zeroifnull(token_count).cast("long"),
    )
    with workspace(docs.sparkSession) as ws:
        doc_sizes = ws.store(rows.drop("row"))
        budgets = ws.store(_compute_source_budgets(ws, doc_sizes, target))
        plan = materialize(_with_budget_cutoffs(ws, doc_sizes, budgets, seed), "mix")

    epoch_rows = skew_safe_join(rows, plan, _SOURCE_KEYS).withColumn(
        "epoch", explode(sequence(lit(0), "last_epoch"))
    )
    sort_key = struct(_block_order(col("epoch"), seed).alias("block_order"), "draw")
    is_before_cutoff = col("has_partial_pass") & (sort_key < col("stop"))
    sampled = epoch_rows.filter((col("epoch") < col("last_epoch")) | is_before_cutoff)
    added_cols = {
        name: col(name) for name in ("n_tokens", "exponent", "weight", "epoch")
    }
    return unwrap_rows(sampled, **added_cols, block_order=sort_key["block_order"])


def _compute_source_budgets(
    ws: Workspace, doc_sizes: DataFrame, target: MixTarget
) -> DataFrame:
    """Compute each source's weight, and the index and token budget of its partial epoch."""
    totals = doc_sizes.groupBy(*_SOURCE_KEYS).agg(
        F.sum("n_tokens").alias("size"), count("*").alias("n")
    )
    sources = ws.store(totals.filter("size > 0"))
    # Safe to collect for any number of sources: T tokens allow fewer than sqrt(2 T) distinct sizes.
    size_counts = dict(sources.groupBy("size").count().collect())
    exponent = choose_exponent(size_counts, target)
    weight = F.pow("size", exponent) / (_power_sum(size_counts, exponent) or 1.0)
    budget = F.round(weight * target.budget * _power_sum(size_counts, 1)).cast("long")
    return sources.select(
        *_SOURCE_KEYS,
        lit(exponent).alias("exponent"),
        weight.alias("weight"),
        floor(budget / col("size")).alias("last_epoch"),
        (budget % col("size")).alias("left"),
        (budget % col("size") > 0).alias("has_partial_pass"),
        ceil(sqrt("n")).alias("n_blocks"),
    )


def _block_order(epoch: Column, seed: int) -> Column:
    return xxhash64(lit(seed), *_SOURCE_KEYS, epoch, pmod("draw", "n_blocks"))


def _with_budget_cutoffs(
    ws: Workspace, doc_sizes: DataFrame, budgets: DataFrame, seed: int
) -> DataFrame:
    """Add `stop`, the first position in each source's partial epoch that exceeds its budget.

    Finds the cutoff block first, then the document within it. A source with n documents has
    sqrt(n) blocks of about sqrt(n) documents, which bounds the partition size of both windows.
    """
    last_epoch_order = _block_order(col("last_epoch"), seed)
    blocks = skew_safe_join(doc_sizes, budgets, _SOURCE_KEYS).withColumn(
        "block_order", last_epoch_order
    )
    cutoff_blocks = ws.store(
        _compute_remaining_budget(blocks, budgets.columns, "block_order")
        .filter("left >= 0 AND left < n_tokens")
        .drop("n_tokens")
    )
    block_docs = skew_safe_join(doc_sizes, cutoff_blocks, _SOURCE_KEYS).filter(
        last_epoch_order == col("block_order")
    )
    over_budget_key = when(2 * col("left") < col("n_tokens"), col("draw")).otherwise(
        2**63 - 1
    )
    return (
        _compute_remaining_budget(block_docs, cutoff_blocks.columns, "draw")
        .groupBy(*cutoff_blocks.drop("left").columns)
        .agg(F.min(over_budget_key).alias("draw"))
        .withColumn("stop", struct("block_order", "draw"))
        .drop("block_order", "draw")
    )


def _compute_remaining_budget(
    df: DataFrame, source_cols: list[str], order_col: str
) -> DataFrame:
    """Sum tokens per source and `order_col`; subtract the preceding running total from `left`."""
    running_total = F.sum("n_tokens").over(
        Window.partitionBy(*_SOURCE_KEYS).orderBy(order_col)
    )
    return (
        df.groupBy(*source_cols, order_col)
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .withColumn("left", col("left") - running_total + col("n_tokens"))
    )
