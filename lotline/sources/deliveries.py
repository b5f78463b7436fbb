"""Schema validation at ingestion: land compatible deliveries and reject those with schema drift in full.

Reading a drifted file with the declared schema would fill a missing column with nulls, or fail
mid-job on a type change. Every file's Parquet footer is therefore checked on the executors before any row is landed.
Schema merging is not sufficient, because it hides columns that are missing from only some files.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from functools import partial

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit
from pyspark.sql.pandas.types import from_arrow_type

from lotline.operators.reshape import union_all
from lotline.sources.literals import literal_rows
from lotline.sources.locations import Location, digest
from lotline.sources.storage import StoredTable
from lotline.sources.tables import Table, raw_table

_VERDICT_FIELDS = {
    "delivery": "string",
    "accepted": "boolean",
    "problem_column": "string",
    "reason": "string",
}
# Per-file validation result. For each delivery, the finding with the lowest ``place`` is reported.
_FINDING_TABLE = Table(
    "finding",
    {
        "delivery": "string",
        "place": "int",
        "problem_column": "string",
        "reason": "string",
    },
)


def judge_deliveries(
    spark: SparkSession, deliveries: Mapping[str, str], table: Table
) -> DataFrame:
    """Validate each delivery (name to path), reporting the first declared column missing or mistyped in any file.

    Extra columns are ignored. A delivery is also rejected if it has no files, or if any file is empty or unreadable.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    listings = {
        name: reader.load(path)
        for name, path in deliveries.items()
        if Location(spark, path).exists()
    }
    fallback_rows = [
        (name, len(table.fields) + 1, None, "no files") for name in deliveries
    ]
    findings = [
        literal_rows(spark, fallback_rows, _FINDING_TABLE.ddl),
        *map(_check_empty_files, listings, listings.values()),
    ]
    if listings:
        files_df = union_all(
            listing.select(lit(name).alias("delivery"), "_metadata.file_path")
            for name, listing in listings.items()
        )
        findings.append(
            files_df.mapInPandas(
                partial(_inspect_files, fields=table.fields), _FINDING_TABLE.ddl
            )
        )
    result_df = (
        union_all(findings)
        .groupBy("delivery")
        .agg(expr("min(struct(place, problem_column, reason)) AS found"))
    )
    return result_df.selectExpr(
        "delivery",
        "found.reason IS NULL AS accepted",
        "found.problem_column",
        "found.reason",
    )


def _check_empty_files(delivery: str, listing: DataFrame) -> DataFrame:
    """Return a finding if the delivery has zero-byte files, which Spark lists but skips when scanning."""
    n_empty = (len(listing._jdf.inputFiles()) - count("*")).alias("n_empty")
    empty_count_df = listing.agg(n_empty, lit(delivery).alias("delivery")).where(
        "n_empty > 0"
    )
    return empty_count_df.selectExpr(
        "delivery", "-1 AS place", "'empty files: ' || string(n_empty) AS reason"
    )


def _inspect_files(
    chunks: Iterator[pd.DataFrame], fields: Mapping[str, str]
) -> Iterator[pd.DataFrame]:
    for files in chunks:
        yield pd.DataFrame(
            [
                (file.delivery, *_first_schema_mismatch(file.file_path, fields))
                for file in files.itertuples()
            ]
        )


def _first_schema_mismatch(
    uri: str, fields: Mapping[str, str]
) -> tuple[int, str | None, str | None]:
    """Return the position, column and reason of a file's first mismatch, or ``(len(fields), None, None)`` if valid."""
    try:
        file_system, path = FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
        with file_system.open_input_file(path) as file:
            arrow_fields = (
                field for field in pq.read_schema(file) if field.name in fields
            )
            actual_types = {
                field.name: from_arrow_type(field.type).simpleString()
                for field in arrow_fields
            }
    except (pa.ArrowException, OSError, TypeError) as error:
        return -1, None, f"unreadable: {error}"
    for position, (column, expected_type) in enumerate(fields.items()):
        if column not in actual_types:
            return position, column, "missing"
        if actual_types[column] != expected_type:
            return (
                position,
                column,
                f"declared as {expected_type}, delivered as {actual_types[column]}",
            )
    return len(fields), None, None


def _landing_table(spark: SparkSession, table: Table, landing_dir: str) -> StoredTable:
    """Return the landing table, named as in a raw directory so that a build or merge can read ``landing_dir``."""
    table_def = Table(
        f"{table.name}.parquet",
        {**table.fields, "delivery": "string"},
        partition="delivery",
    )
    return StoredTable(spark, table_def, landing_dir, rebalance=False)


def _verdicts(spark: SparkSession, table: Table, landing_dir: str) -> StoredTable:
    return StoredTable(
        spark,
        Table(f"{table.name}_verdicts", _VERDICT_FIELDS, partition="delivery"),
        landing_dir,
    )


def validate_and_land_deliveries(
    spark: SparkSession, deliveries: Mapping[str, str], table: Table, landing_dir: str
) -> DataFrame:
    """Validate each delivery (name to path), land the accepted ones and return all stored validation results.

    Each delivery is landed once, in its own partition. It is safe to rerun after a failure or with additional
    deliveries: only those not yet landed are validated.
    """
    target = _landing_table(spark, table, landing_dir)
    results = _verdicts(spark, table, landing_dir)
    if target.location.exists() and not results.location.exists():
        raise ValueError(
            f"{landing_dir} already has {table.name}, which did not come through the gate"
        )
    markers = {name: target.location / f"_LANDED_{digest(name)}" for name in deliveries}
    pending = {
        name: path for name, path in deliveries.items() if not markers[name].exists()
    }
    results.overwrite_touched(judge_deliveries(spark, pending, table))
    accepted = [
        row.delivery
        for row in results.read().where("accepted").collect()
        if row.delivery in pending
    ]
    reader = spark.read.schema(table.ddl).option("recursiveFileLookup", True)
    accepted_dfs = [
        reader.parquet(pending[name]).withColumn("delivery", lit(name))
        for name in accepted
    ]
    target.overwrite_touched(
        union_all(accepted_dfs or [literal_rows(spark, [], target.table.ddl)])
    )
    for name in accepted:
        markers[name].touch()
    return results.read()


def delivery_report(
    spark: SparkSession, table: Table, landing_dir: str, quantity: str
) -> DataFrame:
    """Return each delivery's validation result, landed row count and control total (the sum of ``quantity``)."""
    by_delivery = _landing_table(spark, table, landing_dir).read().groupBy("delivery")
    totals_df = by_delivery.agg(
        count("*").alias("n_landed"), F.sum(quantity).alias("qty_landed")
    )
    results_df = _verdicts(spark, table, landing_dir).read().drop("reason")
    return results_df.join(totals_df, "delivery", "left").fillna(
        0, ["n_landed", "qty_landed"]
    )


def gate_delivery_folder(
    spark: SparkSession, deliveries_dir: str, extract: str, landing_dir: str
) -> DataFrame:
    """Validate each entry of a directory as one delivery of an extract, and land those that match its schema.

    ``landing_dir`` can then serve as the raw directory for a build or merge. Deliveries already landed are skipped.
    """
    names = [
        name
        for name in Location(spark, deliveries_dir).names()
        if not name.startswith(("_", "."))
    ]
    deliveries = {name: f"{deliveries_dir}/{name}" for name in names}
    return validate_and_land_deliveries(
        spark, deliveries, raw_table(extract), landing_dir
    )
