"""Run user-supplied SQL on the gold star schema, enforcing row-level security throughout the statement.

Spark's parser and analyser first validate the statement in a separate session where the gold tables are empty
placeholder views. It is rejected if the resolved plan reads any other source, however that source is referenced.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from lotline.access.roles import (
    for_each_principal,
    open_star_for_principal,
    star_for_principal,
)
from lotline.errors import RefusedStatement
from lotline.layers.lake import open_master, open_stored_star
from lotline.layers.star import GOLD_TABLES, LINES, Member, Star
from lotline.sources.tables import DIM_CUSTOMER, ROLE_UNITS, Table

MISSES_BY_CUSTOMER = """
    SELECT customer_id, region, n_order_lines, n_missed,
        try_divide(100D * n_missed, (SELECT count_if(NOT otif) FROM fact_order_line_gold)) AS missed_share_pct
    FROM (
        SELECT customer_id, count(*) AS n_order_lines, count_if(NOT otif) AS n_missed
        FROM fact_order_line_gold GROUP BY customer_id)
    LEFT JOIN dim_customer USING (customer_id)
"""

# Allow leaf nodes that read no data source; reject nodes that could execute arbitrary code.
_ALLOWED_LEAF_NODES = {
    "LocalRelation",
    "OneRowRelation",
    "Range",
    "ResolvedInlineTable",
    "CTERelationRef",
    "UnionLoopRef",
}
_CODE_EXECUTION_PATTERN = re.compile(
    r"ScriptTransformation|Reflect|^Hive|UDF|UDAF|UDTF"
)


class ValidatedStatement:
    """A query validated to read only the seven gold tables. The constructor raises ``RefusedStatement`` otherwise."""

    def __init__(self, spark: SparkSession, text: str):
        self._text = text.strip().rstrip(";")
        self._tables = _get_referenced_tables(spark, self._text)

    def run(self, star: Star) -> DataFrame:
        """Run the query on ``star``. Tables are bound as CTEs local to this plan, which keeps requests isolated."""
        tables = {
            table.name: star[member].select(*table.columns)
            for member, table in self._tables.items()
        }
        ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
        query = self._text.replace("{", "{{").replace("}", "}}")
        return (
            star.spark.sql(f"WITH {ctes} (\n{query}\n)", **tables)
            if tables
            else star.spark.sql(self._text)
        )


def _get_referenced_tables(spark: SparkSession, text: str) -> dict[Member, Table]:
    sandbox = spark.newSession()
    sandbox.conf.set("spark.sql.runSQLOnFiles", "false")
    for table in GOLD_TABLES.values():
        sandbox.range(0).selectExpr(f"CAST(NULL AS struct<{table.ddl}>) AS r").select(
            "r.*"
        ).createTempView(table.name)
    try:
        sandbox._jsparkSession.sessionState().sqlParser().parseQuery(text)
        plan = sandbox.sql(text)._jdf.queryExecution().analyzed()
    except AnalysisException as error:
        raise RefusedStatement(
            f"not a query over the gold star: {error.getMessage()}"
        ) from error
    views = set()
    for node in _iter_plan_nodes(json.loads(plan.toJSON())):
        package, _, kind = node["class"].rpartition(".")
        is_plan_leaf = node["num-children"] == 0 and ".expressions" not in package
        # The placeholders are the only views in the sandbox session that have no database.
        is_external_view = kind == "View" and "database" in node["desc"]["identifier"]
        if (
            is_external_view
            or _CODE_EXECUTION_PATTERN.search(kind)
            or (is_plan_leaf and kind not in _ALLOWED_LEAF_NODES)
        ):
            raise RefusedStatement(
                f"a statement may only read the gold star, but this one needs a {kind}"
            )
        if kind == "View":
            views.add(node["desc"]["identifier"]["table"])
    return {
        member: table for member, table in GOLD_TABLES.items() if table.name in views
    }


def _iter_plan_nodes(tree: object) -> Iterator[dict]:
    """Yield every operator and expression in a plan's JSON representation, including those in subqueries."""
    if isinstance(tree, dict) and "class" in tree:
        yield tree
    if isinstance(tree, dict | list):
        for child in tree.values() if isinstance(tree, dict) else tree:
            yield from _iter_plan_nodes(child)


def query_gold(
    spark: SparkSession,
    source_dir: str,
    statement: str,
    principal: str | None = None,
    secured: bool = False,
) -> DataFrame:
    """Run a Spark SQL query on the two gold fact tables and five dimensions, referenced by table name.

    Every reference to the order line fact is filtered for ``principal`` if given, or else for the session user if
    ``secured``. Statements that write, read other sources or call external code are rejected.
    """
    return ValidatedStatement(spark, statement).run(
        open_star_for_principal(spark, source_dir, principal, secured)
    )


def secured_sql_query(
    spark: SparkSession, source_dir: str, statement: str = MISSES_BY_CUSTOMER
) -> DataFrame:
    """Run a statement as each mapped principal. The default returns each customer's share of OTIF misses."""
    validated = ValidatedStatement(spark, statement)
    role_units = open_master(spark, source_dir)[ROLE_UNITS]
    filter_star = partial(
        star_for_principal,
        open_stored_star(spark, source_dir, [LINES, DIM_CUSTOMER]),
        role_units,
    )
    return for_each_principal(
        role_units, lambda principal: validated.run(filter_star(principal))
    )
