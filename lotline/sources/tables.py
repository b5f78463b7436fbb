"""Schema definitions for all source and lake tables.

Schemas are never inferred from files or directory names: inference would turn the plant id ``007`` into the
number 7 and move partition columns to the end.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

# Codec for order-grain tables. The others use the default, because their file sizes drive broadcast decisions.
DENSE_CODEC = "zstd"


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, schema and storage layout. The first ``key_width`` columns form its key.

    Each file is sorted by the ``sorted_by`` column, so that filters on it can skip most Parquet pages.
    """

    name: str
    fields: Mapping[str, str]
    partition: str | None = None
    key_width: int = 1
    sorted_by: str | None = None
    codec: str | None = None

    @property
    def columns(self) -> list[str]:
        return list(self.fields)

    @property
    def key(self) -> list[str]:
        return self.columns[: self.key_width]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.fields.items())

    def fields_without(self, *columns: str) -> dict[str, str]:
        """Return the column-to-type mapping without ``columns``, for defining a derived table."""
        return {
            column: dtype
            for column, dtype in self.fields.items()
            if column not in columns
        }


# Raw extracts. Keys can recur as duplicates or corrections; extract_day is the day a row arrived.

RAW_ORDERS = Table(
    "raw_orders",
    {
        "order_id": "string",
        "plant_id": "string",
        "product_id": "string",
        "customer_id": "string",
        "order_date_day": "int",
        "promised_date_day": "double",
        "qty_ordered": "bigint",
        "extract_day": "int",
    },
)
RAW_SHIPMENTS = Table(
    "raw_shipments",
    {
        "order_id": "string",
        "ship_date_day": "double",
        "delivery_date_day": "double",
        "qty_shipped": "bigint",
        "extract_day": "int",
    },
)
RAW_LINKS = Table(
    "raw_order_batch_link",
    {"order_id": "string", "batch_id": "string", "extract_day": "int"},
)
RAW_BATCHES = Table(
    "raw_batches",
    {
        "batch_id": "string",
        "plant_id": "string",
        "product_id": "string",
        "batch_start_day": "int",
        "batch_mfg_end_day": "double",
        "batch_release_day": "double",
        "qc_result": "string",
        "deviation_count": "int",
        "right_first_time": "boolean",
        "extract_day": "int",
    },
)
RAW_CUSTOMERS = Table(
    "raw_customers",
    {
        "customer_id": "string",
        "region": "string",
        "business_unit": "string",
        "extract_day": "int",
    },
)

ORDER_KEYED_TABLES = (RAW_ORDERS, RAW_SHIPMENTS, RAW_LINKS)
RAW_TABLES = (*ORDER_KEYED_TABLES, RAW_BATCHES, RAW_CUSTOMERS)

# Deliveries as reported by the source systems. Rows may be duplicated, but are never corrected.
SOURCE_MANIFEST = Table(
    "source_manifest",
    {
        "delivery_id": "bigint",
        "table_name": "string",
        "stated_rows": "bigint",
        "extract_day": "int",
    },
)


def raw_table(name: str) -> Table:
    """Look up a raw table definition by name."""
    for table in RAW_TABLES:
        if table.name == name:
            return table
    raise ValueError(
        f"an extract is one of {', '.join(table.name for table in RAW_TABLES)}; got {name!r}"
    )


# Master data: small, manually maintained tables with no nulls or duplicate keys.

PLANTS = Table(
    "ref_plants", {"plant_id": "string", "name": "string", "region": "string"}
)
PRODUCTS = Table(
    "ref_products",
    {
        "product_id": "string",
        "family": "string",
        "base_unit": "string",
        "batch_yield_units": "bigint",
    },
)
FAMILY_LEADS = Table(
    "ref_family_leads", {"family": "string", "promised_lead_days": "int"}
)
TRANSIT_LANES = Table(
    "ref_transit_lanes",
    {"plant_region": "string", "customer_region": "string", "transit_days": "int"},
    key_width=2,
)
REGION_UNITS = Table(
    "ref_region_units", {"region": "string", "business_unit": "string"}
)
ROLE_UNITS = Table("ref_role_units", {"principal": "string", "business_unit": "string"})
KPI_TARGETS = Table(
    "ref_kpi_targets",
    {"plant_id": "string", "measure": "string", "target_value": "double"},
    key_width=2,
)

MASTER_TABLES = (
    PLANTS,
    PRODUCTS,
    FAMILY_LEADS,
    TRANSIT_LANES,
    REGION_UNITS,
    ROLE_UNITS,
    KPI_TARGETS,
)

# Pending plant and product changes. Both tables share one revision sequence.

_REVISION = {"revision": "int", "withdrawn": "boolean"}
PLANT_CHANGES = Table(
    "ref_plant_changes",
    {"plant_id": "string", **_REVISION, **PLANTS.fields},
    key_width=2,
)
PRODUCT_CHANGES = Table(
    "ref_product_changes",
    {"product_id": "string", **_REVISION, **PRODUCTS.fields},
    key_width=2,
)

# Dimension tables, stored identically in silver and gold.

DIM_PLANT = Table("dim_plant", PLANTS.fields)
DIM_PRODUCT = Table("dim_product", PRODUCTS.fields)
DIM_BUSINESS_UNIT = Table("dim_business_unit", {"business_unit": "string"})
DIM_CUSTOMER = Table("dim_customer", RAW_CUSTOMERS.fields_without("extract_day"))
DIM_DATE = Table("dim_date", {"day_index": "bigint", "month_index": "int"})

# Fact tables.

SILVER_BATCHES = Table(
    "fact_batch_silver",
    {
        **RAW_BATCHES.fields_without("extract_day"),
        "batch_mfg_cycle_days": "double",
        "batch_release_cycle_days": "double",
        "month_index": "int",
    },
    partition="month_index",
    sorted_by="batch_id",
)
SILVER_LINES = Table(
    "fact_order_line_silver",
    {
        "order_id": "string",
        "plant_id": "string",
        "product_id": "string",
        "customer_id": "string",
        "batch_id": "string",
        "order_date_day": "int",
        "promised_date_day": "double",
        "qty_ordered": "bigint",
        "ship_date_day": "double",
        "delivery_date_day": "double",
        "qty_shipped": "bigint",
        "month_index": "int",
    },
    partition="month_index",
    sorted_by="order_id",
    codec=DENSE_CODEC,
)
GOLD_BATCHES = Table(
    "fact_batch_gold",
    {**SILVER_BATCHES.fields, "deviation_flag": "boolean"},
    partition="month_index",
)
GOLD_LINES = Table(
    "fact_order_line_gold",
    {
        **SILVER_LINES.fields,
        "business_unit": "string",
        "shipped": "boolean",
        "on_time_delivery": "boolean",
        "in_full_delivery": "boolean",
        "otif": "boolean",
        "backorder": "boolean",
    },
    partition="month_index",
    sorted_by="business_unit",
    codec=DENSE_CODEC,
)
