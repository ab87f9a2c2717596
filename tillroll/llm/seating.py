"""Block sampling of per-dish table counts in a Pitman-Yor Chinese restaurant process.

Given the weight a of a new table, c customers occupy t tables with probability proportional to
S(c, t) * a**t, where the generalised Stirling number S sums over all seatings with t tables. Only t
matters for prediction (Teh, ACL 2006; Buntine and Hutter 2012).
"""

from functools import cache

import numpy as np

from tillroll.llm.arrays import run_offsets

# Sampling is exact up to this many customers. Larger counts use a binomial with matching mean and variance.
MAX_TABULATED = 512


def sample_table_counts(
    customers: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample each dish's table count, given its customer count and the weight of a new table."""
    tables = np.minimum(customers, 1)
    weights = np.maximum(weights, 1e-30)
    exact_idx = np.flatnonzero((customers > 1) & (customers <= MAX_TABULATED))
    exact_idx = exact_idx[
        np.argsort(customers[exact_idx].astype(np.uint16), kind="stable")
    ]
    group_offsets = run_offsets(customers[exact_idx])
    for dishes in np.split(exact_idx, group_offsets[1:-1]) if len(exact_idx) else ():
        count = customers[dishes[0]]
        logits = log_stirling(discount)[count, 1 : count + 1, None] + np.arange(count)[
            :, None
        ] * np.log(weights[dishes])
        cumulative = np.exp(logits - logits.max(axis=0)).cumsum(axis=0)
        tables[dishes] = 1 + (
            cumulative < rng.random(len(dishes)) * cumulative[-1]
        ).sum(axis=0)

    approx_idx = np.flatnonzero(customers > MAX_TABULATED)
    mean, variance = _extra_table_moments(
        customers[approx_idx], weights[approx_idx], discount
    )
    trials = np.maximum(
        np.rint(mean / np.clip(1 - variance / mean, 1e-6, 1)), np.ceil(mean)
    ).astype(np.int64)
    tables[approx_idx] = np.minimum(
        1 + rng.binomial(trials, mean / trials), customers[approx_idx]
    )
    return tables


@cache
def log_stirling(discount: float, size: int = MAX_TABULATED) -> np.ndarray:
    """Tabulate log S(c, t) for c, t <= ``size``, using S(c + 1, t) = S(c, t - 1) + (c - discount * t) * S(c, t)."""
    log_s = np.full((size + 1, size + 1), -np.inf)
    log_s[0, 0] = 0
    for c in range(size):
        log_s[c + 1, 1:] = log_s[c, :-1]
        existing_table_term = log_s[c, 1 : c + 1] + np.log(
            c - discount * np.arange(1, c + 1)
        )
        log_s[c + 1, 1 : c + 1] = np.logaddexp(
            log_s[c + 1, 1 : c + 1], existing_table_term
        )
    return log_s


def _extra_table_moments(
    customers: np.ndarray, weights: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the mean and variance of the table count minus one, at the generating function's saddle point z."""
    low = np.full(len(customers), -50.0)
    high = np.full(len(customers), 50.0)
    for _ in range(60):
        logit = (low + high) / 2
        z = 1 / (1 + np.exp(-logit))
        one_minus_z = 1 / (1 + np.exp(logit))
        extra_occupancy = weights * z * one_minus_z ** (discount - 1)
        first_occupancy = (1 - discount) * z / one_minus_z
        exceeds_target = extra_occupancy + first_occupancy > customers - 1
        low = np.where(exceeds_target, low, logit)
        high = np.where(exceeds_target, logit, high)
    mean = -weights / discount * np.expm1(discount * np.log(one_minus_z))
    customer_variance = (
        extra_occupancy * (1 + first_occupancy) + first_occupancy / one_minus_z
    )
    return mean, mean - extra_occupancy**2 / customer_variance
