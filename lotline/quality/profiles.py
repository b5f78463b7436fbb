"""Data profiling for the source extracts: column statistics and duplicate keys."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, max_by

from lotline.concurrency import run_concurrently
from lotline.layers.lake import open_extracts
from lotline.operators.bloom import BloomFilter
from lotline.operators.counting import value_counts
from lotline.operators.current import content_columns, nan_as_null
from lotline.operators.joins import fits_broadcast
from lotline.operators.reshape import count_rows, union_all
from lotline.sources.extracts import Extracts
from lotline.sources.literals import literal_rows
from lotline.sources.scratch import stage
from lotline.sources.tables import RAW_TABLES, Table

# Each profiled value goes in the slot (value column) for its type; casting to double would make large integers collide.
_SLOT_TYPES = {
    "text": "string",
    "whole": "bigint",
    "fraction": "double",
    "truth": "boolean",
}
_SLOT_BY_TYPE = {
    "string": "text",
    "int": "whole",
    "bigint": "whole",
    "double": "fraction",
    "boolean": "truth",
}
_ID_COLUMNS = {name for table in RAW_TABLES for name in table.key}


def find_duplicate_keys(extracts: Extracts) -> DataFrame:
    """Return keys with multiple rows. ``conflict`` flags keys whose current row is decided only by the tiebreaker.

    Most keys are unique, so a first pass over the key column finds the duplicates. Their rows are then filtered
    map-side, because a shuffle join would skew on hot keys. The Bloom filter also passes a few false positives.
    """

    def summarise_duplicates(table: Table) -> DataFrame:
        df = extracts[table]
        duplicate_keys = stage(
            df.groupBy(*table.key).count().filter("count > 1").drop("count")
        )
        if fits_broadcast(duplicate_keys):
            df = df.join(broadcast(duplicate_keys), table.key, "left_semi")
        else:
            df = BloomFilter(duplicate_keys, table.key, stage).candidates(df)
        return _summarise_versions(_distinct_versions(df, table), table).filter(
            "n_rows > 1"
        )

    return union_all(
        run_concurrently(
            extracts.spark,
            [partial(summarise_duplicates, table) for table in RAW_TABLES],
        )
    )


def _distinct_versions(df: DataFrame, table: Table) -> DataFrame:
    """Deduplicate by key and content, returning each version's row count and first and last extract day."""
    return (
        nan_as_null(df, table)
        .groupBy(*table.key, *content_columns(table))
        .agg(
            count("*").alias("n_rows"),
            F.min("extract_day").alias("first_day"),
            F.max("extract_day").alias("last_day"),
        )
    )


def _summarise_versions(versions: DataFrame, table: Table) -> DataFrame:
    """Summarise the versions of each key in two aggregations, since a window would sort a hot key in one task."""
    daily_stats = versions.groupBy(col(*table.key).alias("key_value"), "last_day").agg(
        F.sum("n_rows").alias("n_rows"),
        count("*").alias("n_versions"),
        F.min("first_day").alias("first_day"),
    )
    key_stats = daily_stats.groupBy("key_value").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_versions").alias("n_versions"),
        F.min("first_day").alias("first_extract_day"),
        F.max("last_day").alias("last_extract_day"),
        (max_by("n_versions", "last_day") > 1).alias("conflict"),
    )
    return key_stats.selectExpr(f"'{table.name}' AS table_name", "*")


def column_profiles(extracts: Extracts) -> DataFrame:
    """Compute exact counts and ranges for every raw column. High-cardinality ID columns are counted separately."""
    columns = [(table, name) for table in RAW_TABLES for name in table.columns]
    id_cells, other_cells = (
        union_all(
            _unpivot_cells(extracts[table], table, columns, select_ids)
            for table in RAW_TABLES
        )
        for select_ids in (True, False)
    )
    row_counts = count_rows({table.name: extracts[table] for table in RAW_TABLES})
    id_counts = value_counts(
        id_cells.select("position", "text"), sum(row_counts.values())
    )
    frequencies = union_all(
        [
            other_cells.groupBy(*other_cells.columns).agg(count("*").alias("n")),
            id_counts,
        ]
    )
    value_stats = frequencies.selectExpr(
        "position",
        "n",
        " AND ".join(f"{slot} IS NULL" for slot in _SLOT_TYPES) + " AS is_null",
        "isnan(fraction) AS is_nan",
        "coalesce(double(whole), nanvl(fraction, NULL)) AS number",
        "char_length(text) AS length",
    )
    profiles = value_stats.groupBy("position").agg(
        expr("sum(n) AS n_rows"),
        expr("sum(n) FILTER (WHERE is_null) AS n_null"),
        expr("sum(n) FILTER (WHERE is_nan) AS n_nan"),
        expr("count_if(NOT is_null AND NOT is_nan) AS n_distinct"),
        expr("min(number) AS min_number"),
        expr("max(number) AS max_number"),
        expr("max(length) AS max_length"),
    )
    column_lookup = literal_rows(
        extracts.spark,
        [
            (position, table.name, name)
            for position, (table, name) in enumerate(columns)
        ],
        "position int, table_name string, column_name string",
    )
    count_columns = ["n_rows", "n_null", "n_nan", "n_distinct"]
    return (
        column_lookup.join(profiles, "position", "left")
        .fillna(0, count_columns)
        .drop("position")
    )


def _unpivot_cells(
    df: DataFrame, table: Table, columns: list[tuple[Table, str]], select_ids: bool
) -> DataFrame:
    """Unpivot the ID or non-ID columns to one row per cell, with its position in ``columns`` and its typed value."""
    column_names = [
        name for name in table.columns if (name in _ID_COLUMNS) == select_ids
    ]

    def build_stack_args(name: str) -> str:
        target_slot = _SLOT_BY_TYPE[table.fields[name]]
        slot_exprs = (
            f"{data_type}({name if slot == target_slot else 'NULL'})"
            for slot, data_type in _SLOT_TYPES.items()
        )
        return f"{columns.index((table, name))}, {', '.join(slot_exprs)}"

    stack_args = ", ".join(map(build_stack_args, column_names))
    return df.selectExpr(
        f"stack({len(column_names)}, {stack_args}) AS (position, {', '.join(_SLOT_TYPES)})"
    )


def repeated_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report duplicate keys in the sources: harmless redeliveries, corrections and same-day conflicts."""
    return find_duplicate_keys(open_extracts(spark, source_dir))


def extract_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every column of the five extracts: missing and distinct counts, range and maximum string length."""
    return column_profiles(open_extracts(spark, source_dir))
