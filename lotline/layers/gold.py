"""Gold layer: silver data enriched with the row-level flags that measures aggregate."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lotline.concurrency import run_concurrently
from lotline.layers.silver import build_silver, conform, conformed_batches, read_silver
from lotline.layers.star import (
    BATCHES,
    DIMENSIONS,
    FACTS,
    GOLD_TABLES,
    LINES,
    MEMBERS,
    Fact,
    Member,
    Star,
    read_star,
    write_star,
)
from lotline.operators.bloom import Lookup, prepare_lookup
from lotline.operators.joins import fits_broadcast, is_cheap_to_shuffle
from lotline.sources.extracts import Extracts, read_extracts
from lotline.sources.layout import LakeLayout
from lotline.sources.locations import Location, version_marker
from lotline.sources.scratch import Stager, output_folder, staging
from lotline.sources.storage import Partition, StoredTable
from lotline.sources.tables import DIM_CUSTOMER, SILVER_BATCHES, Table


def flag_lines(lines_df: DataFrame) -> DataFrame:
    """Add the delivery flags. Flags are never null, so a line still in transit counts as not on time.

    The in-full flag ignores timing. A partially shipped line is neither in full nor a backorder.
    """
    return lines_df.selectExpr(
        "*",
        "qty_shipped > 0 AS shipped",
        "(shipped AND delivery_date_day <= promised_date_day) IS TRUE AS on_time_delivery",
        "qty_shipped >= qty_ordered AS in_full_delivery",
        "on_time_delivery AND in_full_delivery AS otif",
        "qty_shipped = 0 AS backorder",
    )


def flag_batches(batches_df: DataFrame) -> DataFrame:
    """Add ``deviation_flag``. A null count is treated as no deviation, so the batch is still included in every rate."""
    return batches_df.selectExpr("*", "(deviation_count > 0) IS TRUE AS deviation_flag")


def silver_to_gold(silver: Star) -> Star:
    """Derive gold lazily from silver. A line's business unit comes from its customer, not its plant."""
    return silver.replace(
        {
            LINES: lambda: flag_lines(silver.lines_with("business_unit")),
            BATCHES: lambda: flag_batches(silver.batches),
        }
    )


def derive_gold(extracts: Extracts) -> Star:
    """Derive gold lazily from the extracts, for queries that do not justify materializing the layers."""
    return silver_to_gold(conform(extracts))


def read_gold(spark: SparkSession, gold_dir: str) -> Star:
    """Read a materialized gold layer."""
    return read_star(spark, gold_dir, GOLD_TABLES)


def write_gold(gold: Star, gold_dir: str, members: Iterable[Member] = MEMBERS) -> Star:
    """Overwrite the gold tables for ``members`` and read the layer back."""
    return write_star(gold, gold_dir, GOLD_TABLES, members)


def build_unit_lookup(
    silver: Star, lines_df: DataFrame, stager: Stager
) -> Lookup | None:
    """Build a lookup that adds the business unit to any subset of the stored ``lines_df`` without shuffling it.

    Return None if a regular join is cheap.
    """
    if fits_broadcast(silver[DIM_CUSTOMER]) or is_cheap_to_shuffle(lines_df):
        return None
    units_df = silver[DIM_CUSTOMER].select("customer_id", "business_unit")
    return prepare_lookup(
        lines_df, units_df, "customer_id", stager, gather_by=LINES.gold.partition
    )


def promote(
    spark: SparkSession,
    fact: Fact,
    silver_dir: str,
    gold_dir: str,
    months: Collection[Partition] | None = None,
    add_units: Lookup | None = None,
) -> None:
    """Overwrite a gold fact table from materialized silver, either fully or only the partitions in ``months``.

    Silver is already partitioned by month, so no shuffle is needed unless the customer dimension is too large to
    broadcast. In that case, small inputs are joined and rebalanced by month, while large inputs use a lookup that
    avoids shuffling the lines. Calls for different months can share one ``build_unit_lookup`` result as
    ``add_units``, provided it covers all of those months.
    """
    silver = read_silver(spark, silver_dir)
    source = StoredTable(spark, fact.silver, silver_dir)
    df = source.read() if months is None else source.read_partitions(months)
    needs_rebalance = fact is LINES and not fits_broadcast(silver[DIM_CUSTOMER])
    with staging() as stager:
        # Build the lookup over all months together, so each task shuffles a customer key once, not once per month.
        if needs_rebalance and (
            add_units := add_units or build_unit_lookup(silver, df, stager)
        ):
            df, needs_rebalance = (
                add_units(
                    source.read_apart(source.partitions() if months is None else months)
                ),
                False,
            )
        target = StoredTable(spark, fact.gold, gold_dir, rebalance=needs_rebalance)
        flagged_df = silver_to_gold(silver.replace({fact: lambda: df}))[fact]
        if months is None:
            target.overwrite(flagged_df)
        else:
            target.replace_partitions(flagged_df, months)


def copy_dimensions(
    spark: SparkSession, silver_dir: str, gold_dir: str, changed_only: bool = True
) -> None:
    """Copy each existing silver dimension to gold so that the gold layer is self-contained."""
    if Location(spark, silver_dir).qualified() == Location(spark, gold_dir).qualified():
        raise ValueError(
            "gold needs a folder of its own: copying a dimension onto itself would empty it"
        )

    def copy_dimension(table: Table) -> None:
        source = StoredTable(spark, table, silver_dir)
        target = StoredTable(spark, table, gold_dir)
        version = source.location.version()
        marker = version_marker(target.location, version)
        if version and not (changed_only and marker.exists()):
            target.overwrite(source.read())
            marker.touch()

    run_concurrently(spark, [partial(copy_dimension, table) for table in DIMENSIONS])


def build_gold(spark: SparkSession, silver_dir: str, gold_dir: str) -> Star:
    """Rebuild the gold layer from silver and read it back."""
    fact_tasks = [partial(promote, spark, fact, silver_dir, gold_dir) for fact in FACTS]
    run_concurrently(
        spark,
        [
            partial(copy_dimensions, spark, silver_dir, gold_dir, changed_only=False),
            *fact_tasks,
        ],
    )
    return read_gold(spark, gold_dir)


def gold_order_lines(
    spark: SparkSession, raw_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the full silver and gold layers and return the gold order lines with their delivery flags."""
    lake = LakeLayout(output_folder(spark, output_dir))
    build_silver(read_extracts(spark, raw_dir), lake.silver)
    return build_gold(spark, lake.silver, lake.gold).lines


def gold_batches(
    spark: SparkSession, raw_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the batch fact table to silver, then promote it to gold with its deviation flag."""
    lake = LakeLayout(output_folder(spark, output_dir))
    StoredTable(spark, SILVER_BATCHES, lake.silver).overwrite(
        conformed_batches(read_extracts(spark, raw_dir))
    )
    promote(spark, BATCHES, lake.silver, lake.gold)
    return read_gold(spark, lake.gold).batches
