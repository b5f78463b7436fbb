"""Iterative proportional fitting (raking) over a table of pre-aggregated cells.

Each margin assigns a scaling factor to each of its groups of cells. Margins are updated in turn so that every
group matches its target, holding the other margins' factors fixed (Deming and Stephan, 1940).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lotline.sources.scratch import stage, staged

_ITERATIONS_PER_STAGE = 4


@dataclass(frozen=True)
class Margin:
    """A marginal constraint: column ``factor`` is fitted so that cells grouped by ``keys`` sum to column ``target``."""

    factor: str
    keys: Sequence[str]
    target: str


def fit_margins(
    cells: DataFrame,
    size_col: str,
    margins: Sequence[Margin],
    iterations: int,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add each margin's factor column, fitted separately per ``within`` group. Null is treated as a regular key.

    A cell contributes ``size_col`` times the product of its factors to a group. Each step sums over the groups of
    one margin, and the cells are staged every few iterations to truncate the query plan.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    cells = cells.withColumns({margin.factor: lit(1.0) for margin in margins})
    with ExitStack() as stack:
        for iteration in range(iterations):
            if iteration % _ITERATIONS_PER_STAGE == 0:
                with stack.pop_all():
                    cells = stack.enter_context(staged(cells))
            for margin in margins:
                weighted = math.prod(
                    col(other.factor) for other in margins if other is not margin
                ) * col(size_col)
                window = Window.partitionBy(*within, *margin.keys)
                cells = cells.withColumn(
                    margin.factor, col(margin.target) / F.sum(weighted).over(window)
                )
        return stage(cells)
