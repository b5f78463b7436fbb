"""Star schema shared by silver and gold: two fact tables with conformed dimensions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from lotline.concurrency import run_concurrently
from lotline.operators.joins import lookup_small
from lotline.sources.scratch import stage
from lotline.sources.storage import StoredTable
from lotline.sources.tables import (
    DIM_BUSINESS_UNIT,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PLANT,
    DIM_PRODUCT,
    GOLD_BATCHES,
    GOLD_LINES,
    SILVER_BATCHES,
    SILVER_LINES,
    Table,
)


@dataclass(frozen=True)
class Fact:
    """A fact's silver and gold tables, and the dimensions it joins to many-to-one."""

    name: str
    silver: Table
    gold: Table
    dimensions: tuple[Table, ...]

    def reaches(self, column: str) -> bool:
        """Return whether the gold fact table can be grouped or filtered by ``column``, directly or via a dimension."""
        return column in self.gold.fields or any(
            column in ATTRIBUTES[table] for table in self.dimensions
        )


LINES = Fact(
    "order_line", SILVER_LINES, GOLD_LINES, (DIM_PLANT, DIM_PRODUCT, DIM_CUSTOMER)
)
BATCHES = Fact("batch", SILVER_BATCHES, GOLD_BATCHES, (DIM_PLANT, DIM_PRODUCT))
FACTS = (LINES, BATCHES)
DIMENSIONS = (DIM_CUSTOMER, DIM_PLANT, DIM_PRODUCT, DIM_BUSINESS_UNIT, DIM_DATE)

# For each dimension, maps the alias used on joined fact rows to the source column.
ATTRIBUTES = {
    DIM_PLANT: {"plant_name": "name", "plant_region": "region"},
    DIM_PRODUCT: {
        "family": "family",
        "base_unit": "base_unit",
        "batch_yield_units": "batch_yield_units",
    },
    DIM_CUSTOMER: {"customer_region": "region", "business_unit": "business_unit"},
}

Member = Fact | Table
MEMBERS = (*FACTS, *DIMENSIONS)
SILVER_TABLES = {
    member: member.silver if member in FACTS else member for member in MEMBERS
}
GOLD_TABLES = {member: member.gold if member in FACTS else member for member in MEMBERS}


class Star:
    """Lazily loaded fact and dimension tables, with the same interface whether or not they are materialized.

    ``needs_gathering`` tells a writer whether a member must be rebalanced by month to avoid small files.
    """

    def __init__(
        self,
        spark: SparkSession,
        loaders: Mapping[Member, Callable[[], DataFrame]],
        is_stored: bool = False,
        needs_gathering: Callable[[Member], bool] = lambda _: True,
    ):
        self.spark = spark
        self.is_stored = is_stored
        self.needs_gathering = needs_gathering
        self._openers = {member: cache(loader) for member, loader in loaders.items()}

    def __getitem__(self, member: Member) -> DataFrame:
        return self._openers[member]()

    @property
    def lines(self) -> DataFrame:
        return self[LINES]

    @property
    def batches(self) -> DataFrame:
        return self[BATCHES]

    def replace(self, loaders: Mapping[Member, Callable[[], DataFrame]]) -> Star:
        """Return a copy with the given members' loaders overridden."""
        return Star(
            self.spark,
            {**self._openers, **loaders},
            self.is_stored,
            self.needs_gathering,
        )

    def for_several_passes(self, df: DataFrame) -> DataFrame:
        """Stage a DataFrame derived from this star to avoid recomputation, unless the star is already materialized."""
        return df if self.is_stored else stage(df)

    def rows_with(self, fact: Fact, columns: Iterable[str]) -> DataFrame:
        """Return the fact table joined to only the dimensions needed to supply ``columns``."""
        df = self[fact]
        missing_columns = set(columns) - set(df.columns)
        for table in fact.dimensions:
            select_exprs = [
                f"{source} AS {alias}"
                for alias, source in ATTRIBUTES[table].items()
                if alias in missing_columns
            ]
            if select_exprs:
                df = lookup_small(
                    df,
                    self[table].selectExpr(*table.key, *select_exprs),
                    table.key,
                    "left",
                )
        return df

    def lines_with(self, *attributes: str) -> DataFrame:
        """Return order lines with the given dimension attributes, aliased as in ``ATTRIBUTES``."""
        return self.rows_with(LINES, attributes)

    def batches_with(self, *attributes: str) -> DataFrame:
        """Return batches with the given dimension attributes, aliased as in ``ATTRIBUTES``."""
        return self.rows_with(BATCHES, attributes)


def read_star(
    spark: SparkSession, layer_dir: str, tables: Mapping[Member, Table]
) -> Star:
    """Read a star schema from ``layer_dir`` using the definitions in ``tables``."""
    readers = {
        member: StoredTable(spark, table, layer_dir).read
        for member, table in tables.items()
    }
    return Star(spark, readers, is_stored=True)


def write_star(
    star: Star,
    layer_dir: str,
    tables: Mapping[Member, Table],
    members: Iterable[Member],
) -> Star:
    """Overwrite the tables for ``members`` concurrently and read the star schema back."""

    def write_table(member: Member) -> None:
        StoredTable(
            star.spark, tables[member], layer_dir, star.needs_gathering(member)
        ).overwrite(star[member])

    run_concurrently(star.spark, [partial(write_table, member) for member in members])
    return read_star(star.spark, layer_dir, tables)
