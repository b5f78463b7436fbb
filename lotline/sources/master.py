"""Master data: small reference tables of plants, products, lead times, lanes, units, roles and targets."""

from __future__ import annotations

from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, inline, isnotnull

from lotline.concurrency import run_concurrently
from lotline.errors import CheckFailed
from lotline.operators.joins import lookup_small
from lotline.operators.reshape import count_rows
from lotline.sources.layout import source_path
from lotline.sources.literals import literal_rows
from lotline.sources.locations import Location
from lotline.sources.tables import MASTER_TABLES, Table

MAX_LISTED_KEYS = 1000


class MasterData:
    """The master tables in a directory. Each is loaded lazily, so a job requires only the tables it uses."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._open = cache(
            lambda table: spark.read.schema(table.ddl).parquet(
                source_path(folder, table)
            )
        )
        self._is_listed = cache(self._key_list_test)

    def __getitem__(self, table: Table) -> DataFrame:
        return self._open(table)

    def __contains__(self, table: Table) -> bool:
        return Location(self.spark, source_path(self.folder, table)).exists()

    def mark_known(self, df: DataFrame, table: Table, flag_column: str) -> DataFrame:
        """Add a non-null boolean ``flag_column`` indicating whether each row's foreign key exists in ``table``.

        Small key sets are inlined as an IN predicate to avoid a join; larger ones use a lookup join.
        """
        key_predicate = self._is_listed(table)
        if key_predicate is not None:
            return df.withColumn(flag_column, key_predicate)
        lookup_df = self[table].selectExpr(*table.key, f"true AS {flag_column}")
        return lookup_small(df, lookup_df, table.key, "left").fillna(
            False, [flag_column]
        )

    def keep_known(self, df: DataFrame, *tables: Table) -> DataFrame:
        """Filter to rows whose foreign keys have a match in each of ``tables``."""
        for table in tables:
            df = self.mark_known(df, table, "_known").filter("_known").drop("_known")
        return df

    def copy_to(self, folder: str) -> None:
        """Copy the existing master tables to ``folder``."""
        if (
            Location(self.spark, folder).qualified()
            == Location(self.spark, self.folder).qualified()
        ):
            return

        def copy_table(table: Table) -> None:
            self[table].write.mode("overwrite").parquet(source_path(folder, table))

        run_concurrently(
            self.spark,
            [partial(copy_table, table) for table in MASTER_TABLES if table in self],
        )

    def _key_list_test(self, table: Table) -> Column | None:
        (key,) = table.key
        key_values = [
            value for (value,) in self[table].select(key).take(MAX_LISTED_KEYS + 1)
        ]
        return (
            col(key).isin(key_values).eqNullSafe(True)
            if len(key_values) <= MAX_LISTED_KEYS
            else None
        )


def _require_complete_and_unique(df: DataFrame, table: Table) -> None:
    """Raise ``CheckFailed`` on nulls or duplicate keys. A duplicate key would fan out the fact rows joined to it."""
    has_null = " OR ".join(f"{name} IS NULL" for name in table.columns)
    key_checks_df = df.groupBy(*table.key).agg(
        expr(f"count(*) > 1 OR bool_or({has_null}) AS faulty")
    )
    invalid_key = key_checks_df.filter("faulty").drop("faulty").first()
    if invalid_key:
        raise CheckFailed(
            f"{table.name} has a repeated or incomplete entry for {invalid_key.asDict()}"
        )


def import_master_data(spark: SparkSession, json_path: str, raw_dir: str) -> DataFrame:
    """Import a manually maintained JSON file of master data into the master tables of a raw directory.

    The file maps table names to lists of rows, such as {"ref_plants": [{"plant_id": ...}]}. Nothing is
    written if any row has a null or a duplicate key, or if any of those tables already exists in the directory.
    """
    schema = ", ".join(
        f"{table.name} array<struct<{table.ddl}>>" for table in MASTER_TABLES
    )
    json_df = spark.read.schema(schema).json(json_path, multiLine=True, mode="FAILFAST")
    is_present = json_df.select(
        *(isnotnull(table.name).alias(table.name) for table in MASTER_TABLES)
    ).first()
    tables = {
        table: json_df.select(inline(table.name))
        for table in MASTER_TABLES
        if is_present[table.name]
    }
    if not tables:
        raise ValueError(
            f"{json_path} names none of {', '.join(table.name for table in MASTER_TABLES)}"
        )
    master = MasterData(spark, raw_dir)
    for table, df in tables.items():
        _require_complete_and_unique(df, table)
        if table in master:
            raise ValueError(f"{raw_dir} already has {table.name}")
    for table, df in tables.items():
        df.write.parquet(source_path(raw_dir, table))
    counts = count_rows({table.name: master[table] for table in tables})
    return literal_rows(spark, counts.items(), "table_name string, n_rows bigint")
