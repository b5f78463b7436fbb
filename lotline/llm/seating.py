"""The Gibbs step of a Pitman-Yor Chinese restaurant: at how many tables a dish's customers sit.

Predictions depend on a seating only through that number, so all customers of a dish are reseated at once with the
table sizes summed out. Given the rest of the hierarchy, ``c`` customers take ``t`` tables with a probability
proportional to ``S(c, t)``, a generalised Stirling number, times the weight of opening each of the tables (Buntine
and Hutter, "A Bayesian View of the Poisson-Dirichlet Process", 2012).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from lotline.llm.arrays import sort_into_runs

# Up to this many customers the draw is exact. Beyond, it has the mean and variance of the saddle-point expansion.
EXACT_CUSTOMERS = 256


@dataclass(frozen=True)
class RestaurantParams:
    """The parameters that all restaurants of one level share."""

    discount: float
    strength: float

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "the discount must lie between 0 and 1, and the strength must be positive"
            )

    def new_table_weight(self, n_tables):
        """How strongly a restaurant with this many tables draws on its parent. Takes numbers, arrays or columns."""
        return self.strength + self.discount * n_tables

    def draw_tables(
        self,
        customers: np.ndarray,
        other_tables: np.ndarray,
        parent: np.ndarray,
        noise: np.ndarray,
    ) -> np.ndarray:
        """Reseat each dish, given its restaurant's ``other_tables`` and its probability in the ``parent``.

        ``noise`` is an unsigned 64-bit hash per dish and the only source of chance, so a retried task draws the same.
        """
        tables = np.ones(len(customers), np.int64)
        few = np.flatnonzero((customers > 1) & (customers <= EXACT_CUSTOMERS))
        # Dishes of about the same size are drawn together.
        order, bounds = sort_into_runs(np.ceil(2 * np.log2(customers[few])))
        for alike in filter(len, np.split(few[order], bounds[1:-1])):
            tables[alike] = self._draw_exactly(
                customers[alike], other_tables[alike], parent[alike], noise[alike]
            )
        many = np.flatnonzero(customers > EXACT_CUSTOMERS)
        if len(many):
            tables[many] = self._draw_by_moments(
                customers[many], other_tables[many], parent[many], noise[many]
            )
        return tables

    @cached_property
    def _log_stirling(self) -> np.ndarray:
        table = np.full((EXACT_CUSTOMERS + 1, EXACT_CUSTOMERS + 1), -np.inf)
        table[1, 1] = 0
        for seated in range(1, EXACT_CUSTOMERS):
            tables = np.arange(1, seated + 1)
            table[seated + 1, tables] = table[seated, tables] + np.log(
                seated - self.discount * tables
            )
            table[seated + 1, tables + 1] = np.logaddexp(
                table[seated + 1, tables + 1], table[seated, tables]
            )
        return table

    def _draw_exactly(
        self,
        customers: np.ndarray,
        other_tables: np.ndarray,
        parent: np.ndarray,
        noise: np.ndarray,
    ) -> np.ndarray:
        earlier = np.arange(customers.max())[:, None]
        opening = np.log(self.new_table_weight(other_tables + earlier) * parent)
        log_weights = (
            np.cumsum(opening, axis=0) + self._log_stirling[customers, earlier + 1]
        )
        cumulative = np.cumsum(np.exp(log_weights - log_weights.max(axis=0)), axis=0)
        return 1 + (cumulative < noise / 2.0**64 * cumulative[-1]).sum(axis=0)

    def _draw_by_moments(
        self,
        customers: np.ndarray,
        other_tables: np.ndarray,
        parent: np.ndarray,
        noise: np.ndarray,
    ) -> np.ndarray:
        """The tables after the first as a binomial draw. The weight of a new table depends on their number."""
        extra = np.zeros(len(customers))
        for _ in range(3):
            extra, variance = self._moments(
                customers - 1, self.new_table_weight(other_tables + 1 + extra) * parent
            )
        chance = np.clip(1 - variance / extra, extra / (customers - 1), 1)
        trials = np.minimum(np.ceil(extra / chance), customers - 1).astype(np.int64)
        draws = zip(
            noise.tolist(),
            trials.tolist(),
            np.minimum(extra / trials, 1).tolist(),
            strict=True,
        )
        return 1 + np.array(
            [np.random.default_rng(seed).binomial(n, p) for seed, n, p in draws]
        )

    def _moments(
        self, customers: np.ndarray, opening: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Mean and variance of the tables at the ``z`` where ``opening * z * (1 - z) ** (d - 1)`` is the customers."""
        rest = 1 - self.discount
        goal = np.log(customers / opening)
        logit = goal
        for _ in range(12):
            log_z = -np.logaddexp(0, -logit)
            log_complement = -np.logaddexp(0, logit)
            logit = logit - (log_z - rest * log_complement - goal) / (
                np.exp(log_complement) + rest * np.exp(log_z)
            )
        mean = (
            -opening * np.expm1(-self.discount * np.logaddexp(0, logit)) / self.discount
        )
        return mean, mean - customers * np.exp(-np.logaddexp(0, logit + np.log(rest)))
