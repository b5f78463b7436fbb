"""Row-level security for order lines: a principal can see only its own business unit.

Batches have no customer and therefore no unit, so neither batches nor dimensions are filtered.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lotline.concurrency import run_concurrently
from lotline.errors import UnknownRole
from lotline.layers.lake import open_master, open_star, open_stored_star
from lotline.layers.star import LINES, Star
from lotline.operators.reshape import union_all
from lotline.sources.tables import ROLE_UNITS


def is_visible_to_unit(unit: Column) -> Column:
    """Return the access predicate: the row's business unit equals ``unit``. Rows with a null unit are never visible."""
    return col("business_unit") == unit


def resolve_principal(
    spark: SparkSession, principal: str | None, secured: bool
) -> str | None:
    """Return ``principal`` if given, otherwise the session user if ``secured``, otherwise None."""
    return (
        spark.sql("SELECT session_user()").first()[0]
        if secured and principal is None
        else principal
    )


def get_principal_units(role_units: DataFrame, principal: str | None) -> list[str]:
    """Return the unit of a principal (default: the session user) as a list, empty if the principal is unmapped."""
    mappings = role_units.filter(
        col("principal") == resolve_principal(role_units.sparkSession, principal, True)
    )
    return [row.business_unit for row in mappings.collect()]


def filter_lines_for_principal(
    lines: DataFrame, role_units: DataFrame, principal: str | None = None
) -> DataFrame:
    """Return the lines visible to a principal. Its unit is inlined as a literal to enable predicate pushdown."""
    is_visible = lit(False)
    for unit in get_principal_units(role_units, principal):
        is_visible |= is_visible_to_unit(lit(unit))
    return lines.filter(is_visible)


def star_for_principal(
    star: Star, role_units: DataFrame, principal: str | None = None
) -> Star:
    """Restrict the star schema to a principal's lines, so that row-level security applies to all derived results."""
    return star.replace(
        {LINES: lambda: filter_lines_for_principal(star.lines, role_units, principal)}
    )


def open_star_for_principal(
    spark: SparkSession, source_dir: str, principal: str | None, secured: bool
) -> Star:
    """Open the star schema filtered for the principal from ``resolve_principal``, or unfiltered if there is none."""
    star = open_star(spark, source_dir)
    resolved = resolve_principal(spark, principal, secured)
    return (
        star
        if resolved is None
        else star_for_principal(
            star, open_master(spark, source_dir)[ROLE_UNITS], resolved
        )
    )


def expand_by_principal(df: DataFrame, role_units: DataFrame) -> DataFrame:
    """Return each row once for every ``principal`` allowed to see it. Intended for per-unit aggregates."""
    mapping = role_units.selectExpr("principal", "business_unit AS _own_unit")
    return df.join(mapping, is_visible_to_unit(col("_own_unit"))).drop("_own_unit")


def for_each_principal(
    role_units: DataFrame, query_fn: Callable[[str], DataFrame]
) -> DataFrame:
    """Call ``query_fn`` for each mapped principal and union the results, adding a ``principal`` column."""

    def run_query(principal: str) -> DataFrame:
        return query_fn(principal).select(lit(principal).alias("principal"), "*")

    principals = [row.principal for row in role_units.collect()]
    if not principals:
        return run_query("").limit(0)
    return union_all(
        run_concurrently(
            role_units.sparkSession, [partial(run_query, name) for name in principals]
        )
    )


def require_known_role(role_units: DataFrame, role: str) -> None:
    """Raise ``UnknownRole`` for an unmapped role, so that a typo is not mistaken for a unit with no lines."""
    if role is None or not get_principal_units(role_units, role):
        raise UnknownRole(f"no business unit is mapped to the role {role!r}")


def lines_for_role(lines: DataFrame, role_units: DataFrame, role: str) -> DataFrame:
    """Validate ``role`` and return the lines visible to it."""
    require_known_role(role_units, role)
    return filter_lines_for_principal(lines, role_units, role)


def role_lines(spark: SparkSession, source_dir: str, role: str) -> DataFrame:
    """Return the stored gold lines visible to a role. Raises ``UnknownRole`` if the role is unmapped."""
    role_units = open_master(spark, source_dir)[ROLE_UNITS]
    return lines_for_role(
        open_stored_star(spark, source_dir, [LINES]).lines, role_units, role
    )


def rls_role_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Smoke-test the role mapping by returning the lines visible to its first role in code point order."""
    first_role = (
        open_master(spark, source_dir)[ROLE_UNITS].agg(F.min("principal")).first()[0]
    )
    return role_lines(spark, source_dir, first_role)
