"""Definitions of the nine measures and two counts.

Each measure is a ratio of additive totals, so the same definition works on fact rows and on stored or
pre-aggregated totals, and a subtotal is never an average of averages.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

from lotline.layers.star import BATCHES, LINES, Fact

# Two measure values are treated as equal if they differ by less than this.
TOLERANCE = 1e-9

TOTALS = {
    LINES: {
        "n_order_lines": "count(*)",
        "n_otif": "count_if(otif)",
        "n_on_time": "count_if(on_time_delivery)",
        "n_in_full": "count_if(in_full_delivery)",
        "n_backorder": "count_if(backorder)",
        "qty_ordered": "sum(qty_ordered)",
        "qty_shipped": "sum(qty_shipped)",
    },
    BATCHES: {
        "n_batches": "count(*)",
        "n_right_first_time": "count_if(right_first_time)",
        "n_deviating": "count_if(deviation_flag)",
        "mfg_days": "sum(batch_mfg_cycle_days)",
        "n_manufactured": "count(batch_mfg_cycle_days)",
        "release_days": "sum(batch_release_cycle_days)",
        "n_released": "count(batch_release_cycle_days)",
    },
}


@dataclass(frozen=True)
class Measure:
    """A ratio of two totals of ``fact``, ``numerator`` / ``denominator``, or a count if there is no denominator."""

    name: str
    fact: Fact
    numerator: str
    denominator: str | None = None
    percent: bool = False

    @property
    def parts(self) -> tuple[str, ...]:
        return (
            (self.numerator, self.denominator)
            if self.denominator
            else (self.numerator,)
        )

    def over_rows(self) -> Column:
        """Return the measure as an aggregate over rows of its gold fact table."""
        return self._aggregate(*(TOTALS[self.fact][part] for part in self.parts))

    def over_totals(self) -> Column:
        """Return the measure as an aggregate over pre-aggregated rows that have its ``parts`` as columns."""
        return self._aggregate(*(f"sum({part})" for part in self.parts))

    def _aggregate(self, numerator: str, denominator: str | None = None) -> Column:
        """Build the aggregate expression. On empty input, a count is 0 and a ratio is null."""
        if denominator is None:
            return expr(f"coalesce({numerator}, 0) AS {self.name}")
        return expr(
            f"try_divide({100 if self.percent else 1}D * {numerator}, {denominator}) AS {self.name}"
        )


MEASURES = {
    measure.name: measure
    for measure in (
        Measure("otif_pct", LINES, "n_otif", "n_order_lines", percent=True),
        Measure(
            "order_fill_rate_pct", LINES, "qty_shipped", "qty_ordered", percent=True
        ),
        Measure(
            "on_time_delivery_pct", LINES, "n_on_time", "n_order_lines", percent=True
        ),
        Measure(
            "in_full_delivery_pct", LINES, "n_in_full", "n_order_lines", percent=True
        ),
        Measure(
            "backorder_rate_pct", LINES, "n_backorder", "n_order_lines", percent=True
        ),
        Measure("n_order_lines", LINES, "n_order_lines"),
        Measure("rft_pct", BATCHES, "n_right_first_time", "n_batches", percent=True),
        Measure("batch_mfg_cycle_days", BATCHES, "mfg_days", "n_manufactured"),
        Measure("batch_release_cycle_days", BATCHES, "release_days", "n_released"),
        Measure(
            "deviation_rate_per_100_batches",
            BATCHES,
            "n_deviating",
            "n_batches",
            percent=True,
        ),
        Measure("n_batches", BATCHES, "n_batches"),
    )
}
LINE_MEASURES = tuple(
    name for name, measure in MEASURES.items() if measure.fact is LINES
)
BATCH_MEASURES = tuple(
    name for name, measure in MEASURES.items() if measure.fact is BATCHES
)
ALL_MEASURES = tuple(MEASURES)


def measures(*names: str) -> list[Column]:
    """Return the named measures as aggregates over rows of their gold fact table."""
    return [MEASURES[name].over_rows() for name in names]


def measures_from_totals(*names: str) -> list[Column]:
    """Return the named measures as aggregates over pre-aggregated totals."""
    return [MEASURES[name].over_totals() for name in names]


def total_aggregates(fact: Fact, *names: str) -> list[Column]:
    """Return aggregates for the named totals of a gold fact table, or for all its totals if none are named."""
    return [expr(f"{TOTALS[fact][name]} AS {name}") for name in names or TOTALS[fact]]


def measure_fields(names: Iterable[str]) -> dict[str, str]:
    """Return the column types of the named measures, for use in table and file schemas."""
    return {
        name: "double" if MEASURES[name].denominator else "bigint" for name in names
    }
