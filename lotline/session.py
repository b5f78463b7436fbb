"""SparkSession setup for CLI jobs. The library itself never modifies a caller's session config."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Adaptive query execution splits skewed join keys and large month partitions across tasks. These are
# Spark's defaults; custom sessions must not disable them.
SKEW_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
}

# A job runs many queries with similar stages. These settings let them reuse generated code and
# avoid the overhead of features that only matter in interactive sessions.
BATCH_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "20",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def start_session(
    app_name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession configured for batch jobs.

    Set the master, memory, shuffle partitions and checkpoint directory through ``spark-submit`` or ``overrides``.
    """
    settings = {**SKEW_SETTINGS, **BATCH_SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()
