"""Evaluate models against a naive baseline using a time-based train/test split."""

import logging

from pyspark.sql import DataFrame

from lotline.sources.storage import save_result

log = logging.getLogger(__name__)

# Splits the standard horizon into eighteen months for training and six for testing.
SPLIT_DAY = 540


def report_errors(metrics: DataFrame, name: str, output_dir: str) -> None:
    """Save and log a single row of holdout error metrics."""
    log.info("%s: %s", name, save_result(metrics, name, output_dir).first().asDict())
