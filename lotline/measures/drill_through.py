"""Drill through from a report's filter context to the underlying order lines that the principal may see."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lotline.access.roles import (
    for_each_principal,
    open_star_for_principal,
    star_for_principal,
)
from lotline.layers.lake import open_master, open_stored_star
from lotline.layers.star import LINES, Star
from lotline.measures.request import MeasureRequest, drill_through_rows
from lotline.sources.tables import DIM_CUSTOMER, DIM_PLANT, DIM_PRODUCT, ROLE_UNITS

SECOND_YEAR = tuple(range(12, 24))

_DISPLAY_ATTRIBUTES = ("plant_region", "family", "customer_region")


def filter_lines(star: Star, filters: Mapping[str, Any]) -> DataFrame:
    """Return exactly the order lines that a ``MeasureRequest`` with these filters counts."""
    request = MeasureRequest(["n_order_lines"], _DISPLAY_ATTRIBUTES, filters)
    return drill_through_rows(star, LINES, request).selectExpr(
        *(
            "order_id",
            "plant_id",
            "plant_region",
            "product_id",
            "family",
            "customer_id",
            "customer_region",
        ),
        *(
            "business_unit",
            "month_index",
            "qty_ordered",
            "qty_shipped",
            "qty_ordered - qty_shipped AS qty_short",
        ),
        *("backorder", "on_time_delivery", "otif"),
    )


def drill_through(
    spark: SparkSession,
    source_dir: str,
    filters: Mapping[str, Any],
    principal: str | None = None,
) -> DataFrame:
    """Return the order lines that match all filters, such as {"family": ["Liquid"]}.

    Rows are limited to those visible to ``principal``, which defaults to the signed-in user.
    """
    return filter_lines(
        open_star_for_principal(spark, source_dir, principal, secured=True), filters
    )


def drill_through_filter_context(
    spark: SparkSession, source_dir: str, filters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Return the order lines visible to each mapped principal for one filter context.

    The default filters select lines not delivered in full, in the second year or with a null month, for the first
    two product families and the first plant region.
    """
    star = open_stored_star(spark, source_dir, [LINES, DIM_CUSTOMER])
    role_units = open_master(spark, source_dir)[ROLE_UNITS]
    if filters is None:
        filters = {
            "month_index": [*SECOND_YEAR, None],
            "family": _first_distinct_values(star[DIM_PRODUCT], "family", 2),
            "plant_region": _first_distinct_values(star[DIM_PLANT], "region", 1),
            "in_full_delivery": False,
        }
    get_secured_star = partial(star_for_principal, star, role_units)
    return for_each_principal(
        role_units, lambda principal: filter_lines(get_secured_star(principal), filters)
    )


def _first_distinct_values(dimension: DataFrame, column: str, limit: int) -> list[str]:
    return [
        value
        for (value,) in dimension.select(column).distinct().orderBy(column).take(limit)
    ]
