"""Evaluate ad hoc measure requests against the star schema, with filters and row-level security."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from lotline.access.roles import resolve_principal, filter_lines_for_principal
from lotline.errors import UnreachableGrain
from lotline.layers.lake import open_master, open_star
from lotline.layers.star import FACTS, Fact, Star
from lotline.measures.definitions import (
    LINE_MEASURES,
    MEASURES,
    measures_from_totals,
    total_aggregates,
)
from lotline.operators.reshape import union_all
from lotline.sources.tables import ROLE_UNITS

# Avoids a name collision when a request groups by a column that it also sums, such as qty_ordered.
_GROUP_PREFIX = "by_"


@dataclass(frozen=True)
class MeasureRequest:
    """A request for named ``measures``, grouped ``by`` fact columns or dimension attributes.

    ``filters`` maps a column to one value, a list of values (None matches null), or a range such as
    ``{"from": 12, "to": 23}`` whose bounds are inclusive and optional. If ``principal`` is set, only
    order lines in its business unit are included.

    Requests at an unsupported grain are rejected on construction. Batches have no customer, so a batch
    measure by business unit, or for a principal, would only repeat the grand total.
    """

    measures: Sequence[str]
    by: Sequence[str] = ()
    filters: Mapping[str, Any] = field(default_factory=dict)
    principal: str | None = None

    def __post_init__(self) -> None:
        unknown = [name for name in self.measures if name not in MEASURES]
        if unknown or not self.measures:
            raise ValueError(
                f"measures must be one or more of {', '.join(MEASURES)}; got {unknown}"
            )
        if len({*self.measures, *self.by}) < len(self.measures) + len(self.by):
            raise ValueError(
                "a name may stand only once among the measures and grouping columns"
            )
        for column in self.columns:
            if not any(fact.reaches(column) for fact in FACTS):
                raise ValueError(f"the star has no column {column!r}")
            for measure in map(MEASURES.get, self.measures):
                if not measure.fact.reaches(column):
                    raise UnreachableGrain(
                        f"{measure.name} is measured on the {measure.fact.name} fact, which has no {column}"
                    )

    @property
    def columns(self) -> list[str]:
        """All columns needed for grouping, filtering and row-level security."""
        return [
            *self.by,
            *self.filters,
            *([] if self.principal is None else ["business_unit"]),
        ]


def evaluate_request(
    star: Star, request: MeasureRequest, role_units: DataFrame | None = None
) -> DataFrame:
    """Return one row per group present in any requested fact table, or exactly one row if ungrouped."""
    grouped = request_totals(star, request, role_units, _GROUP_PREFIX).groupBy(
        *_add_prefix(request.by, _GROUP_PREFIX)
    )
    return grouped.agg(*measures_from_totals(*request.measures)).toDF(
        *request.by, *request.measures
    )


def request_totals(
    star: Star,
    request: MeasureRequest,
    role_units: DataFrame | None = None,
    prefix: str = "",
) -> DataFrame:
    """Return a request's additive totals per fact table and group, prepending ``prefix`` to the grouping columns.

    Fact tables are aggregated separately and unioned rather than joined, so a batch is counted once
    however many order lines it supplies, and null keys group together like any other key.
    """
    fact_totals = []
    for fact in FACTS:
        total_cols = {
            part
            for name in request.measures
            if MEASURES[name].fact is fact
            for part in MEASURES[name].parts
        }
        if total_cols:
            fact_df = drill_through_rows(star, fact, request, role_units)
            totals = fact_df.groupBy(*request.by).agg(
                *total_aggregates(fact, *sorted(total_cols))
            )
            fact_totals.append(
                totals.toDF(*_add_prefix(request.by, prefix), *sorted(total_cols))
            )
    return union_all(fact_totals)


def drill_through_rows(
    star: Star, fact: Fact, request: MeasureRequest, role_units: DataFrame | None = None
) -> DataFrame:
    """Return the rows of ``fact`` after applying the request's filters and row-level security."""
    fact_df = star.rows_with(fact, request.columns)
    for column, filter_spec in request.filters.items():
        fact_df = fact_df.filter(_filter_condition(col(column), filter_spec))
    if request.principal is None:
        return fact_df
    if role_units is None:
        raise ValueError("a request for a principal needs the role mapping")
    return filter_lines_for_principal(fact_df, role_units, request.principal)


def _add_prefix(columns: Sequence[str], prefix: str) -> list[str]:
    return [prefix + column for column in columns]


def _filter_condition(column: Column, filter_spec: Any) -> Column:
    if isinstance(filter_spec, Mapping):
        if not filter_spec.keys() <= {"from", "to"}:
            raise ValueError(
                f"a range has the ends 'from' and 'to'; got {list(filter_spec)}"
            )
        return column.between(
            filter_spec.get("from", column), filter_spec.get("to", column)
        )
    values = (
        list(filter_spec)
        if isinstance(filter_spec, list | tuple | set)
        else [filter_spec]
    )
    in_condition = column.isin([value for value in values if value is not None])
    return in_condition | column.isNull() if None in values else in_condition


def measure_request(
    spark: SparkSession,
    source_dir: str,
    measures: Sequence[str] = LINE_MEASURES,
    by: Sequence[str] = ("business_unit", "plant_region", "family"),
    filters: Mapping[str, Any] | None = None,
    principal: str | None = None,
    secured: bool = False,
) -> DataFrame:
    """Evaluate measures by any star schema columns, with optional filters and row-level security."""
    request = MeasureRequest(
        measures, by, filters or {}, resolve_principal(spark, principal, secured)
    )
    role_units = (
        None
        if request.principal is None
        else open_master(spark, source_dir)[ROLE_UNITS]
    )
    return evaluate_request(open_star(spark, source_dir), request, role_units)
