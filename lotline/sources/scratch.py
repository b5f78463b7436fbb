"""Scratch directories on the cluster's shared storage, where results survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from lotline.sources.locations import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Materializes a DataFrame and reads it back: either ``stage`` or the function yielded by ``staging``.
Stager = Callable[[DataFrame], DataFrame]

_LOCAL_ROOT = f"file://{tempfile.gettempdir()}/lotline-{uuid.uuid4().hex}"


def shared_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to a temp directory if it is unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return _LOCAL_ROOT


def output_folder(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if given, otherwise a new path on shared storage that is not deleted on exit."""
    return output_dir or f"{shared_root(spark)}/lotline-output-{uuid.uuid4().hex}"


def temporary_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a temporary directory on shared storage that is deleted on application exit."""
    return TemporaryFolder(spark, shared_root(spark))


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a temporary table that lasts until application exit, and read it back.

    This truncates the lineage, freezes nondeterministic values, and gives the optimizer
    accurate size statistics.
    """
    return _materialize_in(temporary_folder(rows.sparkSession), rows)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage ``rows`` for one ``with`` block, so that long-running streams do not accumulate temporary files."""
    temp_dir = temporary_folder(rows.sparkSession)
    try:
        yield _materialize_in(temp_dir, rows)
    finally:
        temp_dir.remove()


@contextmanager
def staging() -> Iterator[Stager]:
    """Yield a function that stages any number of DataFrames, all cleaned up when the ``with`` block exits."""
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(staged(rows))


def _materialize_in(temp_dir: TemporaryFolder, rows: DataFrame) -> DataFrame:
    rows.write.mode("append").parquet(temp_dir.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(temp_dir.path)
