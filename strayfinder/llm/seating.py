"""Random sampling for the Pitman-Yor Chinese restaurant process.

Every sample is a deterministic function of a 64-bit key, so results are reproducible across task
retries and independent of partitioning.
"""

from __future__ import annotations

import numpy as np

from strayfinder.llm.batches import run_offsets
from strayfinder.llm.words import GOLDEN_GAMMA, mix64

# The table count distribution is computed exactly for up to this many customers.
MAX_TABULATED_CUSTOMERS = 256


class TableCountSampler:
    """Samples the number of tables serving one dish in a Chinese restaurant process.

    Conditional on the rest of the seating, ``c`` customers occupy ``t`` tables with probability
    proportional to ``S(c, t) * weight ** t``, where ``S`` denotes the generalised Stirling numbers
    for the discount.
    """

    def __init__(self, discount: float) -> None:
        self._discount = discount
        size = MAX_TABULATED_CUSTOMERS + 1
        self._log_stirling = np.full((size, size), -np.inf)
        self._log_stirling[1, 1] = 0
        for n_customers in range(1, MAX_TABULATED_CUSTOMERS):
            table_counts = np.arange(1, n_customers + 1)
            current_row = self._log_stirling[n_customers, table_counts]
            next_row = self._log_stirling[n_customers + 1]
            next_row[table_counts] = current_row + np.log(
                n_customers - discount * table_counts
            )
            next_row[table_counts + 1] = np.logaddexp(
                next_row[table_counts + 1], current_row
            )

    def draw(
        self, customer_counts: np.ndarray, weights: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Sample a table count for each customer count. Customer counts must be at least 1."""
        table_counts = np.ones(len(customer_counts), np.int64)
        capped = np.minimum(customer_counts, MAX_TABULATED_CUSTOMERS + 1).astype(
            np.int16
        )
        order = np.argsort(capped, kind="stable")
        for indices in np.split(order, run_offsets(capped[order]))[1:-1]:
            n_customers = int(capped[indices[0]])
            if n_customers > MAX_TABULATED_CUSTOMERS:
                table_counts[indices] = self._draw_many(
                    customer_counts[indices], weights[indices], keys[indices]
                )
            elif n_customers > 1:
                table_counts[indices] = self._draw_few(
                    n_customers, weights[indices], keys[indices]
                )
        return table_counts

    def _draw_few(
        self, n_customers: int, weights: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        table_counts = np.arange(1, n_customers + 1)[:, None]
        logits = self._log_stirling[n_customers, table_counts] + table_counts * np.log(
            weights
        )
        cumulative = np.exp(logits - logits.max(axis=0)).cumsum(axis=0)
        return 1 + (cumulative < hash_to_uniform(keys) * cumulative[-1]).sum(axis=0)

    def _draw_many(
        self, customer_counts: np.ndarray, weights: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Sample a normal approximation at the table-size generating function's saddle point."""
        discount = self._discount
        log_odds = np.zeros(len(customer_counts))
        step = 32.0
        while step > 1e-9:
            odds = np.exp(log_odds)
            mean_first = (1 - discount) * odds
            mean_others = weights * odds * (1 + odds) ** -discount
            exceeds_count = mean_first + mean_others > customer_counts - 1
            log_odds = log_odds + np.where(exceeds_count, -step, step)
            step = step / 2
        n_other_tables = -weights / discount * np.expm1(-discount * np.log1p(odds))

        # Condition on the customer count, using its cumulants to correct the mean and variance.
        var_first = mean_first * (1 + odds)
        var_others = mean_others * (1 + mean_first)
        kappa2 = var_first + var_others
        kappa3 = var_others * (1 + mean_first) + var_first * (
            mean_others + 1 + 2 * odds
        )
        mean = (
            1
            + n_other_tables
            + (mean_others * kappa3 / kappa2 - var_others) / (2 * kappa2)
        )
        variance = np.maximum(n_other_tables - mean_others**2 / kappa2, 0)
        return np.clip(
            np.rint(mean + np.sqrt(variance) * normal(keys)), 1, customer_counts
        )


def hash_to_uniform(keys: np.ndarray) -> np.ndarray:
    """Hash each key to a uniform sample in the open interval (0, 1)."""
    return ((mix64(keys + GOLDEN_GAMMA) >> 12) + 0.5) / 2.0**52


def normal(keys: np.ndarray) -> np.ndarray:
    """Return a standard normal sample for each key."""
    return np.sqrt(-2 * np.log(hash_to_uniform(keys))) * np.cos(
        2 * np.pi * hash_to_uniform(~keys)
    )


def gamma(shapes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return a gamma sample for each shape and key (Marsaglia and Tsang, 2000)."""
    samples = hash_to_uniform(keys) ** (1 / shapes)
    pending = np.arange(len(shapes))
    while len(pending):
        keys = mix64(keys + GOLDEN_GAMMA)
        scale = shapes[pending] + 2 / 3
        noise = normal(keys)
        cube = np.maximum(1 + noise / np.sqrt(9 * scale), 1e-100) ** 3
        accepted = np.log(hash_to_uniform(keys + 1)) < noise**2 / 2 + scale * (
            1 - cube + np.log(cube)
        )
        samples[pending[accepted]] *= (scale * cube)[accepted]
        pending = pending[~accepted]
        keys = keys[~accepted]
    return samples
