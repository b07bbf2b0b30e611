"""Executor-side Gibbs sampling of table counts in Pitman-Yor Chinese restaurant processes.

Predictions depend on a seating arrangement only through the number of tables serving each dish
(word type). All customers (occurrences) of a dish are therefore resampled at once, by drawing its
table count conditioned on the table counts of the other dishes:

    P(t) ~ S(customers, t) * parent_prob ** t
           * product(strength + discount * (other_tables + i) for i < t)

``S`` is the generalised Stirling number: the total weight of all seatings at ``t`` tables.
"""

from dataclasses import dataclass

import numpy as np

from footfall.llm.vectors import groups

EXACT_CUSTOMERS = 256

_MATRIX_CELLS = 1 << 20


@dataclass(frozen=True)
class Restaurants:
    """The Pitman-Yor processes at one level of the hierarchy, sharing a discount and strength."""

    discount: float
    strength: float

    def __post_init__(self) -> None:
        if not 0 < self.discount < 1 or self.strength <= 0:
            raise ValueError(
                "The discount must lie between 0 and 1, and the strength above 0."
            )

    def predict(
        self,
        customers: np.ndarray,
        tables: np.ndarray,
        total_customers: np.ndarray | int,
        total_tables: np.ndarray | int,
        parent_prob: np.ndarray | float,
    ) -> np.ndarray:
        """Return the predictive probability of each dish in its restaurant."""
        backoff = (self.strength + self.discount * total_tables) * parent_prob
        return (customers - self.discount * tables + backoff) / (
            self.strength + total_customers
        )

    def reseat(
        self,
        customers: np.ndarray,
        other_tables: np.ndarray | int,
        parent_prob: np.ndarray | float,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Sample each dish's table count, given its probability under the parent distribution.

        Sampling is exact up to :data:`EXACT_CUSTOMERS` customers and asymptotic above that.
        """
        customers, other_tables, parent_prob = np.broadcast_arrays(
            customers, other_tables, parent_prob
        )
        tables = np.minimum(customers, 1).astype(np.int64)
        log_stirling = self._log_stirling()
        small = np.flatnonzero((customers > 1) & (customers <= EXACT_CUSTOMERS))
        for bits, indices in groups(
            np.ceil(np.log2(customers[small])).astype(np.int64)
        ):
            width = 1 << bits
            for batch in np.array_split(
                small[indices], len(indices) * width // _MATRIX_CELLS + 1
            ):
                total_tables = other_tables[batch, None] + np.arange(width)
                backoff = (self.strength + self.discount * total_tables) * parent_prob[
                    batch, None
                ]
                log_w = log_stirling[customers[batch], 1 : width + 1] + np.log(
                    backoff
                ).cumsum(axis=1)
                cum_weights = np.exp(log_w - log_w.max(axis=1, keepdims=True)).cumsum(
                    axis=1
                )
                draws = rng.random((len(batch), 1)) * cum_weights[:, -1:]
                tables[batch] = 1 + (cum_weights < draws).sum(axis=1)
        large = np.flatnonzero(customers > EXACT_CUSTOMERS)
        table_rate = self._share_opening(
            customers[large], other_tables[large], parent_prob[large]
        )
        tables[large] = 1 + rng.binomial(
            customers[large].astype(np.int64) - 1, table_rate
        )
        return tables

    def _log_stirling(self) -> np.ndarray:
        log_s = np.full((EXACT_CUSTOMERS + 1, EXACT_CUSTOMERS + 1), -np.inf)
        log_s[1, 1] = 0
        for n in range(1, EXACT_CUSTOMERS):
            tables = np.arange(1, n + 1)
            log_s[n + 1, tables] = log_s[n, tables] + np.log(n - self.discount * tables)
            log_s[n + 1, 1:] = np.logaddexp(log_s[n + 1, 1:], log_s[n, :-1])
        return log_s

    def _share_opening(
        self, customers: np.ndarray, other_tables: np.ndarray, parent_prob: np.ndarray
    ) -> np.ndarray:
        """Estimate tables per customer for large counts by a saddle-point approximation of ``S``.

        For y in (0, 1) and new-table weight a, the table count is ``a (1 - y^d) / d`` and the
        customer count is ``a (1 - y) y^(d - 1)``. Bisection finds the y that matches ``customers``.
        """
        low = np.full(len(customers), -600.0)
        high = np.zeros(len(customers))
        for _ in range(50):
            log_y = (low + high) / 2
            table_factor = -np.expm1(self.discount * log_y)
            weight = (self.strength + self.discount * other_tables) * parent_prob
            weight = weight / np.maximum(1 - parent_prob * table_factor, 1e-12)
            overshoots = -weight * np.expm1(log_y) > customers * np.exp(
                (1 - self.discount) * log_y
            )
            low = np.where(overshoots, log_y, low)
            high = np.where(overshoots, high, log_y)
        return np.minimum(weight * table_factor / self.discount / customers, 1)
