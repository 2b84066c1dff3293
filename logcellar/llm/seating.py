"""Executor-side Gibbs updates for the seating arrangement of a Chinese restaurant process.

Predictions depend on the arrangement only through the table count of each dish. For a dish with c
customers and new-table weight x, the probability of t tables is proportional to S(c, t) * x ** t,
where the generalised Stirling number S sums the weights of all possible arrangements (Teh, "A
Bayesian interpretation of interpolated Kneser-Ney", 2006). Sampling from this distribution
resamples all customers of the dish in one step.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np

MAX_TABULATED_CUSTOMERS = 512
"""Largest customer count with exact Stirling numbers; above it, a saddle-point estimate is used."""

STRENGTH_GRID = 2.0 ** np.arange(-3, 21)
"""Candidate values for the strength (concentration) parameter, with a uniform prior."""

_MAX_CELLS_PER_BATCH = 1 << 20
_log_gamma = np.vectorize(math.lgamma, otypes=[float])


@lru_cache(maxsize=4)
def log_stirling_numbers(discount: float) -> np.ndarray:
    """Tabulate ln S(c, t) by recurrence: each customer opens a table or joins an existing one."""
    log_stirling = np.full(
        (MAX_TABULATED_CUSTOMERS + 1, MAX_TABULATED_CUSTOMERS + 1), -np.inf
    )
    log_stirling[0, 0] = 0.0
    for c in range(MAX_TABULATED_CUSTOMERS):
        join_term = (
            np.log(c - discount * np.arange(1, c + 1)) + log_stirling[c, 1 : c + 1]
        )
        open_term = log_stirling[c, : c + 1]
        log_stirling[c + 1, 1 : c + 2] = np.logaddexp(
            open_term, np.append(join_term, -np.inf)
        )
    return log_stirling


def sample_table_counts(
    customers: np.ndarray,
    table_weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample the number of tables for each dish."""
    weights = np.maximum(
        np.broadcast_to(table_weights, customers.shape), 1e-30, dtype=float
    )
    tables = np.minimum(customers, 1)
    for max_count in (
        2**power for power in range(1, MAX_TABULATED_CUSTOMERS.bit_length())
    ):
        bucket = np.flatnonzero((customers > max_count // 2) & (customers <= max_count))
        log_stirling = log_stirling_numbers(discount)[:, 1 : max_count + 1]
        for batch in np.array_split(
            bucket, len(bucket) * max_count // _MAX_CELLS_PER_BATCH + 1
        ):
            logits = log_stirling[customers[batch]].T
            logits = logits + np.outer(np.arange(max_count), np.log(weights[batch]))
            cum_weights = np.cumsum(np.exp(logits - logits.max(axis=0)), axis=0)
            tables[batch] += (
                cum_weights < cum_weights[-1] * rng.random(len(batch))
            ).sum(axis=0)
    large = np.flatnonzero(customers > MAX_TABULATED_CUSTOMERS)
    tables[large] += sample_additional_tables(
        customers[large], weights[large], discount, rng
    )
    return tables


def sample_additional_tables(
    customers: np.ndarray,
    table_weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample the tables beyond the first for high-count dishes, using a moment-matched binomial.

    These tables follow a Poisson process whose sizes have the generating function 1 - (1 - z) ** d,
    conditioned on the total customer count. Exponential tilting by the z that matches this count in
    expectation gives the mean and conditional variance of the number of tables.
    """
    rate = table_weights / discount
    complement = 1 - discount
    low = np.full(len(customers), -60.0)
    high = np.full(len(customers), 60.0)
    for _ in range(50):
        mid = (low + high) / 2
        odds = np.exp(mid)
        extra_customers = rate * discount * odds * (1 + odds) ** -discount
        too_high = extra_customers + 1 + complement * odds > customers
        low = np.where(too_high, low, mid)
        high = np.where(too_high, mid, high)
    mean = -rate * np.expm1(-discount * np.log1p(odds))
    customer_var = extra_customers * (1 + complement * odds) + complement * odds * (
        1 + odds
    )
    n_trials = np.clip(
        np.ceil((mean / extra_customers) ** 2 * customer_var), 1, customers - 1
    )
    return rng.binomial(n_trials.astype(np.int64), np.minimum(mean / n_trials, 1))


def sample_new_table_rates(
    tables: np.ndarray | float,
    strength: float,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample each restaurant's new-table rate, given its current table count.

    A restaurant's dishes are conditionally independent given this auxiliary variable, so they can
    be resampled in separate tasks.
    """
    return discount * rng.gamma(strength / discount + tables)


def strength_log_likelihoods(
    customers: np.ndarray, tables: np.ndarray, discount: float
) -> np.ndarray:
    """Return the log-likelihood of each `STRENGTH_GRID` value, given per-restaurant totals."""

    def log_rising_factorials(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        values, counts = np.unique(lengths, return_counts=True)
        return (
            _log_gamma(starts[:, None] + values) - _log_gamma(starts[:, None])
        ) @ counts

    log_numerator = log_rising_factorials(STRENGTH_GRID / discount, tables)
    return log_numerator - log_rising_factorials(STRENGTH_GRID, customers)
