"""Find lookup keys that order lines reference but the manually maintained master data lacks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from lotline.layers.lake import open_extracts, open_star
from lotline.layers.star import LINES, Star
from lotline.measures.definitions import total_aggregates
from lotline.operators.joins import lookup_small
from lotline.operators.reshape import union_all
from lotline.sources.master import MasterData
from lotline.sources.scratch import stage
from lotline.sources.tables import (
    FAMILY_LEADS,
    REGION_UNITS,
    ROLE_UNITS,
    TRANSIT_LANES,
    Table,
)

_LOOKUP_COLUMNS = ("family", "plant_region", "customer_region", "business_unit")

# Join keys for each master table, as {order line column: master table column}.
_LOOKUPS = {
    FAMILY_LEADS: {"family": "family"},
    TRANSIT_LANES: {
        "plant_region": "plant_region",
        "customer_region": "customer_region",
    },
    REGION_UNITS: {"customer_region": "region"},
    ROLE_UNITS: {"business_unit": "business_unit"},
}


def missing_entries(star: Star, master: MasterData) -> DataFrame:
    """Return the keys missing from each master table, with the affected order line count and quantity.

    Columns outside a table's join key are null. Lines with a null join key are excluded,
    because no master data entry could match them.
    """
    lines = star.lines_with(*_LOOKUP_COLUMNS)
    line_totals = stage(
        lines.groupBy(*_LOOKUP_COLUMNS).agg(
            *total_aggregates(LINES, "n_order_lines", "qty_ordered")
        )
    )

    def find_missing_keys(table: Table) -> DataFrame:
        join_keys = list(_LOOKUPS[table])
        master_keys = master[table].selectExpr(
            *(f"{column} AS {alias}" for alias, column in _LOOKUPS[table].items())
        )
        return (
            lookup_small(
                line_totals.dropna(subset=join_keys),
                master_keys,
                join_keys,
                "left_anti",
            )
            .groupBy(lit(table.name).alias("table_name"), *join_keys)
            .agg(
                F.sum("n_order_lines").alias("n_order_lines"),
                F.sum("qty_ordered").alias("qty_ordered"),
            )
        )

    return union_all(map(find_missing_keys, _LOOKUPS)).select(
        "table_name", *_LOOKUP_COLUMNS, "n_order_lines", "qty_ordered"
    )


def master_data_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report missing family lead times, lane transit days, region-to-unit mappings and unit-to-role mappings."""
    return missing_entries(
        open_star(spark, source_dir), open_extracts(spark, source_dir).master
    )
