"""Data lake inputs: the five raw extracts and the master data."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from lotline.operators.current import (
    latest_rows,
    join_latest_rows,
    latest_rows_for_keys,
)
from lotline.operators.joins import fits_broadcast
from lotline.operators.key_ranges import KeySet
from lotline.operators.reshape import union_all
from lotline.operators.slices import slice_count, split_by_key
from lotline.sources.layout import source_path
from lotline.sources.master import MasterData
from lotline.sources.scratch import Stager, stage
from lotline.sources.tables import RAW_TABLES, Table


class Extracts:
    """Source DataFrames indexed by table definition, e.g. ``extracts[RAW_ORDERS]`` or ``extracts[PLANTS]``.

    ``read_raw`` loads a raw table from delivered files, bronze or a stream. It is called lazily on first access,
    so a job requires only the tables it uses. The ``derived`` tables are computed rather than read, so their
    size is unknown and rescanning them may be expensive. ``stager`` materializes the intermediate tables
    needed by queries over the extracts.
    """

    def __init__(
        self,
        master: MasterData,
        read_raw: Callable[[Table], DataFrame],
        derived: Collection[Table] = (),
        stager: Stager = stage,
    ):
        self.spark = master.spark
        self.master = master
        self.derived = frozenset(derived)
        self.keep = stager
        self._open_raw = cache(read_raw)
        self._current = cache(lambda table: latest_rows(self[table], table))

    def __getitem__(self, table: Table) -> DataFrame:
        return self._open_raw(table) if table in RAW_TABLES else self.master[table]

    def current(self, table: Table) -> DataFrame:
        """Return the latest row for each key of a raw table."""
        return self._current(table)

    def current_joined(
        self, *tables: Table, how: str = "left", n_slices: int = 1
    ) -> DataFrame:
        """Join the latest rows of ``tables`` on their shared key, adding ``in_<table name>`` presence flags.

        Keys are split into ``n_slices`` slices, each deduplicated and joined in separate tasks.
        """
        slices = zip(
            *(split_by_key(self[table], *table.key, n_slices) for table in tables),
            strict=True,
        )
        return union_all(
            join_latest_rows(dict(zip(tables, slice_dfs, strict=True)), how)
            for slice_dfs in slices
        )

    def slices_for(self, *tables: Table) -> int:
        """Return the number of slices needed for ``current_joined`` to sort without spilling.

        Returns 1 if any table is derived, to avoid recomputing it for each slice.
        """
        return (
            1
            if self.derived.intersection(tables)
            else slice_count(*(self[table] for table in tables))
        )

    def through(self, day: int) -> Extracts:
        """Return the extracts as of the end of ``day``."""
        return self._opening(
            lambda table: self[table].filter(f"extract_day <= {day:d}")
        )

    def after(self, day: int) -> Extracts:
        """Filter the raw tables to rows that arrived after ``day``."""
        return self._opening(lambda table: self[table].filter(f"extract_day > {day:d}"))

    def restricted_to(self, keys: KeySet, *tables: Table) -> Extracts:
        """Filter ``tables`` to ``keys``, keeping at least the latest row per key and reading only their key ranges.

        If the keys are small enough to broadcast, other rows are dropped map-side. Otherwise the candidate rows
        are shuffled and deduplicated along the way, which reduces hot-key skew before the join.
        """
        if fits_broadcast(keys.rows):
            return self.replace({table: keys.pick(self[table]) for table in tables})
        candidates = {table: keys.candidates(self[table]) for table in tables}
        return self.replace(
            {
                table: latest_rows_for_keys(df, table, keys.rows)
                for table, df in candidates.items()
            }
        )

    def narrowed_to(self, keys: KeySet, *tables: Table) -> Extracts:
        """Filter like ``restricted_to``, but without a shuffle. A few extra keys may remain, each with all its rows."""
        if fits_broadcast(keys.rows):
            return self.restricted_to(keys, *tables)
        candidates = {table: keys.candidates(self[table]) for table in tables}
        return self._opening(
            lambda table: candidates[table] if table in candidates else self[table]
        )

    def replace(self, overrides: Mapping[Table, DataFrame]) -> Extracts:
        """Return a copy with the given raw tables replaced by the DataFrames in ``overrides``."""
        return self._opening(
            lambda table: overrides[table] if table in overrides else self[table],
            derived=overrides,
        )

    def keeping_with(self, stager: Stager) -> Extracts:
        """Return a copy that uses ``stager``. Queries built on it must not outlive the staged tables."""
        return Extracts(self.master, self._open_raw, self.derived, stager)

    def arrivals(self) -> DataFrame:
        """Return the ``table_name`` and ``extract_day`` of every raw row."""
        return union_all(
            self[table].selectExpr(f"'{table.name}' AS table_name", "extract_day")
            for table in RAW_TABLES
        )

    def _opening(
        self, read_raw: Callable[[Table], DataFrame], derived: Collection[Table] = ()
    ) -> Extracts:
        return Extracts(self.master, read_raw, self.derived.union(derived), self.keep)


def read_extracts(
    spark: SparkSession, raw_dir: str, master: MasterData | None = None
) -> Extracts:
    """Read the extracts from ``raw_dir``, which holds one ``<table>.parquet`` file or directory per extract.

    Master data is read from the same directory unless ``master`` is given.
    """

    def read_raw(table: Table) -> DataFrame:
        return (
            spark.read.schema(table.ddl)
            .parquet(source_path(raw_dir, table))
            .selectExpr(*table.columns)
        )

    return Extracts(master or MasterData(spark, raw_dir), read_raw)
