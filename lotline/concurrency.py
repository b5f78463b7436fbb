"""Submit independent Spark jobs concurrently so that small jobs do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]], max_workers: int = 8
) -> list[Result]:
    """Submit ``jobs`` to a thread pool in order and return their results in the same order.

    Jobs inherit the caller's Spark job group. An exception is raised only after running jobs have finished.
    """
    wrapped_jobs = [inheritable_thread_target(spark)(job) for job in jobs]
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        return list(pool.map(lambda job: job(), wrapped_jobs))
