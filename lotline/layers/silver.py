"""Silver layer: the latest record per key, validated for referential integrity and quantities.

Each validation rule is defined once, as a rejection flag. Unflagged rows go to silver and flagged
rows go to quarantine, so every validated row ends up in exactly one of the two.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lotline.concurrency import run_concurrently
from lotline.functions.days import month_of
from lotline.layers.bronze import ingest_extracts
from lotline.layers.calendar import build_calendar
from lotline.layers.star import (
    BATCHES,
    LINES,
    MEMBERS,
    SILVER_TABLES,
    Member,
    Star,
    read_star,
    write_star,
)
from lotline.operators.bloom import bloom_lookup
from lotline.operators.joins import fits_broadcast, is_cheap_to_shuffle, lookup
from lotline.operators.slices import can_write_without_shuffle
from lotline.sources.extracts import Extracts, read_extracts
from lotline.sources.layout import LakeLayout
from lotline.sources.master import MasterData
from lotline.sources.scratch import output_folder
from lotline.sources.storage import StoredTable
from lotline.sources.tables import (
    DIM_BUSINESS_UNIT,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PLANT,
    DIM_PRODUCT,
    ORDER_KEYED_TABLES,
    PLANTS,
    PRODUCTS,
    RAW_BATCHES,
    RAW_CUSTOMERS,
    RAW_LINKS,
    RAW_ORDERS,
    REGION_UNITS,
    SILVER_BATCHES,
    SILVER_LINES,
    Table,
)

log = logging.getLogger(__name__)

# Rejection reasons and their SQL conditions, in reporting order. Conditions never evaluate to null.
BATCH_REJECTIONS = {
    "unknown_plant": "NOT known_plant",
    "unknown_product": "NOT known_product",
}
ORDER_REJECTIONS = {
    "no_shipment": "in_raw_shipments IS NULL",
    "no_link": "in_raw_order_batch_link IS NULL",
    "unknown_customer": "known_customer IS NULL",
    **BATCH_REJECTIONS,
    "unknown_batch": "in_raw_order_batch_link IS NOT NULL AND batch_rejected IS NULL",
    "rejected_batch": "batch_rejected IS TRUE",
    "bad_qty_ordered": "(qty_ordered > 0) IS NOT TRUE",
    "bad_qty_shipped": (
        "in_raw_shipments IS NOT NULL AND ((qty_shipped >= 0) IS NOT TRUE OR (qty_shipped > qty_ordered) IS TRUE)"
    ),
}
BATCH_IS_REJECTED = f"({' OR '.join(BATCH_REJECTIONS)})"
ORDER_IS_REJECTED = f"({' OR '.join(ORDER_REJECTIONS)})"

_SOURCE_COLUMNS = [
    name for table in ORDER_KEYED_TABLES for name in table.fields_without("extract_day")
]
_ORDER_COLUMNS = list(
    dict.fromkeys(
        [
            "customer_id",
            "batch_id",
            *_SOURCE_COLUMNS,
            "customer_region",
            "business_unit",
        ]
    )
)


def mark_known_master_data(df: DataFrame, master: MasterData) -> DataFrame:
    """Add the ``known_plant`` and ``known_product`` flags used by the rejection rules."""
    return master.mark_known(
        master.mark_known(df, PLANTS, "known_plant"), PRODUCTS, "known_product"
    )


def to_flag_exprs(rejection_rules: dict[str, str]) -> list[str]:
    """Return select expressions that produce one boolean column per rejection rule."""
    return [f"{condition} AS {reason}" for reason, condition in rejection_rules.items()]


def validate_batches(extracts: Extracts) -> DataFrame:
    """Return the latest record for each batch, with one boolean column per rule in ``BATCH_REJECTIONS``."""
    batches_df = mark_known_master_data(extracts.current(RAW_BATCHES), extracts.master)
    return batches_df.selectExpr(
        "* EXCEPT (known_plant, known_product)", *to_flag_exprs(BATCH_REJECTIONS)
    )


def validate_orders(extracts: Extracts) -> DataFrame:
    """Join each current order to its related records and add one boolean column per rule in ``ORDER_REJECTIONS``.

    Customers and batches are looked up before joining the three order extracts, to avoid shuffling the wide result.
    """
    batches_df = validate_batches(extracts).selectExpr(
        "batch_id", f"{BATCH_IS_REJECTED} AS batch_rejected"
    )
    customers_df = extracts.current(RAW_CUSTOMERS).selectExpr(
        "customer_id",
        "region AS customer_region",
        "business_unit",
        "true AS known_customer",
    )

    def join_parent(table: Table, parent: Table, parent_df: DataFrame) -> DataFrame:
        if (
            table in extracts.derived
            or is_cheap_to_shuffle(extracts[table])
            or fits_broadcast(extracts[parent])
        ):
            return lookup(extracts[table], parent_df, parent.key, "left")
        return bloom_lookup(extracts[table], parent_df, *parent.key, extracts.keep)

    parents_by_table = {
        RAW_ORDERS: (RAW_CUSTOMERS, customers_df),
        RAW_LINKS: (RAW_BATCHES, batches_df),
    }
    enriched_dfs = run_concurrently(
        extracts.spark,
        [
            partial(join_parent, table, *parents_by_table[table])
            for table in parents_by_table
        ],
    )
    enriched_extracts = extracts.replace(
        dict(zip(parents_by_table, enriched_dfs, strict=True))
    )
    joined_df = enriched_extracts.current_joined(
        *ORDER_KEYED_TABLES, n_slices=extracts.slices_for(*ORDER_KEYED_TABLES)
    )
    return mark_known_master_data(joined_df, extracts.master).selectExpr(
        *_ORDER_COLUMNS, *to_flag_exprs(ORDER_REJECTIONS)
    )


def with_cycle_times(batches_df: DataFrame) -> DataFrame:
    """Add cycle times in days: start to end of manufacturing, and end of manufacturing to quality release."""
    return batches_df.selectExpr(
        "*",
        "batch_mfg_end_day - batch_start_day AS batch_mfg_cycle_days",
        "batch_release_day - batch_mfg_end_day AS batch_release_cycle_days",
    )


def conformed_batches(extracts: Extracts) -> DataFrame:
    """Return valid batches with their cycle times and start month."""
    valid_df = with_cycle_times(
        validate_batches(extracts).filter(f"NOT {BATCH_IS_REJECTED}")
    )
    return valid_df.withColumn("month_index", month_of("batch_start_day")).selectExpr(
        *SILVER_BATCHES.columns
    )


def conformed_lines(extracts: Extracts) -> DataFrame:
    """Return valid order lines, denormalized with customer attributes so reports can avoid a second join."""
    valid_df = validate_orders(extracts).filter(f"NOT {ORDER_IS_REJECTED}")
    with_month_df = valid_df.withColumn("month_index", month_of("order_date_day"))
    return with_month_df.selectExpr(
        *SILVER_LINES.columns, "business_unit", "customer_region"
    )


def conform(extracts: Extracts) -> Star:
    """Derive silver lazily from the extracts, without materializing the layer."""

    def needs_rebalance(member: Member) -> bool:
        return member is not LINES or not can_write_without_shuffle(
            extracts[RAW_ORDERS], month_of("order_date_day")
        )

    silver = Star(
        extracts.spark,
        {
            LINES: partial(conformed_lines, extracts),
            BATCHES: partial(conformed_batches, extracts),
            DIM_CUSTOMER: lambda: extracts.current(RAW_CUSTOMERS).drop("extract_day"),
            DIM_PLANT: lambda: extracts[PLANTS],
            DIM_PRODUCT: lambda: extracts[PRODUCTS],
            DIM_BUSINESS_UNIT: lambda: extracts[REGION_UNITS]
            .select("business_unit")
            .distinct(),
            DIM_DATE: lambda: build_calendar(silver.lines, silver.batches),
        },
        needs_gathering=needs_rebalance,
    )
    return silver


def read_silver(spark: SparkSession, silver_dir: str) -> Star:
    """Read a materialized silver layer."""
    return read_star(spark, silver_dir, SILVER_TABLES)


def write_silver(
    silver: Star, silver_dir: str, members: Iterable[Member] = MEMBERS
) -> Star:
    """Overwrite the silver tables for ``members`` and read the layer back."""
    return write_star(silver, silver_dir, SILVER_TABLES, members)


def build_silver(extracts: Extracts, silver_dir: str) -> Star:
    """Rebuild the silver layer (two month-partitioned fact tables and five dimensions) and read it back.

    The date dimension is built last because reading dates from the written facts is cheaper than recomputing them.
    """
    silver = write_silver(
        conform(extracts),
        silver_dir,
        [member for member in MEMBERS if member is not DIM_DATE],
    )
    StoredTable(extracts.spark, DIM_DATE, silver_dir).overwrite(
        build_calendar(silver.lines, silver.batches)
    )
    return silver


def silver_customers(
    spark: SparkSession, raw_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the customer extract and write the customer dimension with the latest record per customer."""
    lake = LakeLayout(output_folder(spark, output_dir))
    bronze = ingest_extracts(
        read_extracts(spark, raw_dir), lake.bronze, tables=[RAW_CUSTOMERS]
    )
    return (
        StoredTable(spark, DIM_CUSTOMER, lake.silver)
        .overwrite(conform(bronze)[DIM_CUSTOMER])
        .read()
    )


def silver_batches(
    spark: SparkSession, raw_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the batch extract and write the valid batches with their cycle times."""
    lake = LakeLayout(output_folder(spark, output_dir))
    bronze = ingest_extracts(
        read_extracts(spark, raw_dir), lake.bronze, tables=[RAW_BATCHES]
    )
    return (
        StoredTable(spark, SILVER_BATCHES, lake.silver)
        .overwrite(conformed_batches(bronze))
        .read()
    )


def silver_order_lines(
    spark: SparkSession, raw_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the full bronze and silver layers, log the dropped row count and return the silver order lines."""
    lake = LakeLayout(output_folder(spark, output_dir))
    bronze = ingest_extracts(read_extracts(spark, raw_dir), lake.bronze)
    lines_df = build_silver(bronze, lake.silver).lines
    n_ingested, n_valid = run_concurrently(
        spark, [bronze[RAW_ORDERS].count, lines_df.count]
    )
    log.info(
        "silver kept %d of %d order rows and dropped %d",
        n_valid,
        n_ingested,
        n_ingested - n_valid,
    )
    return lines_df


def calendar_dimension(
    spark: SparkSession, raw_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a date dimension of 30-day months that covers every date on a valid order line or batch."""
    lake = LakeLayout(output_folder(spark, output_dir))
    calendar_df = conform(read_extracts(spark, raw_dir))[DIM_DATE]
    return StoredTable(spark, DIM_DATE, lake.silver).overwrite(calendar_df).read()
