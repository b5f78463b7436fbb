"""Save data quality reports, each with a single-row verdict that a scheduler or dashboard can read."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from lotline.sources.scratch import output_folder
from lotline.sources.storage import save_result


class StoredReport(NamedTuple):
    """A check's result rows and verdict, both read back from storage."""

    rows: DataFrame
    verdict: DataFrame


def save_report_with_verdict(
    report: DataFrame, name: str, output_dir: str | None, verdict_exprs: Sequence[str]
) -> StoredReport:
    """Save ``report`` as ``name``, then aggregate it with ``verdict_exprs`` and save that as ``<name>_verdict``."""
    report_dir = output_folder(report.sparkSession, output_dir)
    saved_report = save_result(report, name, report_dir)
    return StoredReport(
        saved_report,
        save_result(
            saved_report.selectExpr(*verdict_exprs), f"{name}_verdict", report_dir
        ),
    )
