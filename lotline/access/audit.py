"""Verify that the access rule isolates business units, and report lines that no principal can see."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from lotline.access.roles import for_each_principal, expand_by_principal, lines_for_role
from lotline.errors import CheckFailed
from lotline.layers.lake import open_master, open_star
from lotline.measures.definitions import measures
from lotline.operators.joins import lookup_small
from lotline.operators.reshape import union_all
from lotline.sources.scratch import stage
from lotline.sources.storage import save_result
from lotline.sources.tables import ROLE_UNITS

AccessRule = Callable[[DataFrame, DataFrame], DataFrame]


def as_served(rows: DataFrame, role_units: DataFrame) -> DataFrame:
    """Union the rows visible to each ``principal`` through the per-role and the all-principals access paths."""
    per_role_rows = for_each_principal(
        role_units, partial(lines_for_role, rows, role_units)
    )
    return per_role_rows.unionByName(expand_by_principal(rows, role_units))


def build_isolation_report(
    lines: DataFrame, role_units: DataFrame, access_rule: AccessRule = as_served
) -> DataFrame:
    """Count each business unit's principals and its total, visible, unassigned and leaked lines.

    Access depends only on a line's unit, so the rule is applied to one aggregated row per unit.
    The access it grants is then compared with the role mapping.
    """
    unit_totals = stage(lines.groupBy("business_unit").agg(*measures("n_order_lines")))
    principal_units = role_units.selectExpr("principal", "business_unit AS own_unit")
    granted = lookup_small(
        access_rule(unit_totals, role_units), principal_units, "principal", "left"
    ).selectExpr(
        "business_unit",
        "n_order_lines AS n_visible",
        "if(own_unit = business_unit, 0, n_order_lines) AS n_leaked",
    )
    principal_counts = role_units.groupBy("business_unit").agg(
        count("*").alias("n_principals")
    )
    count_cols = ("n_order_lines", "n_principals", "n_visible", "n_leaked")
    return (
        union_all([unit_totals, granted, principal_counts])
        .groupBy("business_unit")
        .agg(*(zeroifnull(F.max(name)).alias(name) for name in count_cols))
        .selectExpr(
            "* EXCEPT (n_leaked)",
            "n_order_lines - n_visible AS unassigned_rows",
            "n_leaked",
        )
    )


def require_isolation(report: DataFrame) -> None:
    """Raise ``CheckFailed`` if the report shows any line visible to a principal of another unit."""
    n_leaked = report.agg(F.sum("n_leaked")).first()[0]
    if n_leaked:
        raise CheckFailed(
            f"{n_leaked} order lines are visible outside their business unit"
        )


def rls_isolation_audit(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the row-level security audit per business unit, and fail if any line leaks."""
    report = build_isolation_report(
        open_star(spark, source_dir).lines, open_master(spark, source_dir)[ROLE_UNITS]
    )
    saved_report = save_result(report, "isolation_audit", output_dir)
    require_isolation(saved_report)
    return saved_report
