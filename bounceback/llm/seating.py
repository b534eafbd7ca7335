"""Gibbs sampling of table counts in the Pitman-Yor Chinese restaurant process.

Predictions depend only on the number of tables serving each dish, so table sizes are marginalised out and the count is
sampled directly (Buntine and Hutter 2010). The total weight of all seatings of c customers at t tables is S(c, t), a
generalised Stirling number. A restaurant's dishes are coupled through its total table count, but are conditionally
independent given one auxiliary gamma variable per restaurant, so they can be resampled in parallel tasks.
"""

from functools import lru_cache

import numpy as np

EXACT_CUSTOMERS = 256
_BISECTION_STEPS = 60


def sample_table_weights(
    rng: np.random.Generator, tables: np.ndarray, discount: float, strength: float
) -> np.ndarray:
    """Sample each restaurant's new-table weight given its table count, before scaling by the parent probability."""
    return discount * rng.gamma(strength / discount + tables)


@lru_cache(maxsize=4)
def _log_stirling(discount: float, customers: int) -> np.ndarray:
    """Tabulate log S(c, t) for c up to ``customers``, by recurrence: the last customer opens a table or joins one."""
    log_stirling = np.full((customers + 1, customers + 1), -np.inf)
    log_stirling[1, 1] = 0
    for count in range(1, customers):
        tables = np.arange(1, count + 1)
        log_stirling[count + 1, tables] = log_stirling[count, tables] + np.log(
            count - discount * tables
        )
        log_stirling[count + 1, tables + 1] = np.logaddexp(
            log_stirling[count + 1, tables + 1], log_stirling[count, tables]
        )
    return log_stirling


def _sample_table_counts_approx(
    rng: np.random.Generator,
    customers: np.ndarray,
    weights: np.ndarray,
    discount: float,
) -> np.ndarray:
    """Sample from a binomial matching the saddle-point mean and variance of the conditional distribution."""
    remaining_customers = customers - 1
    # The saddle point z solves ``remaining_customers = weight * z * (1 - z) ** (discount - 1)``; bisect on its log-odds.
    low = np.full(len(remaining_customers), -700.0)
    high = np.full(len(remaining_customers), 700.0)
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        above_root = middle - discount * np.logaddexp(0, middle) > np.log(
            remaining_customers / weights
        )
        low = np.where(above_root, low, middle)
        high = np.where(above_root, middle, high)
    mean = -weights * np.expm1(-discount * np.logaddexp(0, low)) / discount
    success_prob = remaining_customers / (1 + (1 - discount) * np.exp(low)) / mean
    trials = np.ceil(mean / success_prob.clip(1e-3, 1)).astype(np.int64)
    return np.minimum(1 + rng.binomial(trials, mean / trials), customers)


def sample_table_counts(
    rng: np.random.Generator,
    customers: np.ndarray,
    weights: np.ndarray,
    discount: float,
) -> np.ndarray:
    """Sample each dish's table count t with probability proportional to ``S(customers, t) * weight ** t``.

    Sampling is exact up to ``EXACT_CUSTOMERS``. Larger counts use a constant-time asymptotic approximation whose mean
    may be off by a few percent or a fraction of a table, which is negligible relative to the customer count.
    """
    tables = np.ones(len(customers), np.int64)
    log_stirling = _log_stirling(discount, EXACT_CUSTOMERS)
    order = np.argsort(customers, kind="stable")
    group_starts = np.searchsorted(customers[order], np.arange(2, EXACT_CUSTOMERS + 2))
    *exact_groups, approx_indices = np.split(order, group_starts)[1:]
    for count, indices in enumerate(exact_groups, 2):
        if len(indices):
            logits = log_stirling[count, 1 : count + 1, None] + np.outer(
                np.arange(count), np.log(weights[indices])
            )
            cumulative_weights = np.exp(logits - logits.max(axis=0)).cumsum(axis=0)
            tables[indices] += (
                cumulative_weights < rng.random(len(indices)) * cumulative_weights[-1]
            ).sum(axis=0)
    tables[approx_indices] = _sample_table_counts_approx(
        rng, customers[approx_indices], weights[approx_indices], discount
    )
    return tables
