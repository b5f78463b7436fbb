"""Quality control (QC) classification of batches by deviation count."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from lotline.functions.text import loose_form

# QC results from best to worst, and the maximum deviation count for a conditional pass.
PASS = "Pass"
CONDITIONAL_PASS = "Conditional Pass"
FAIL = "Fail"
MAX_CONDITIONAL_DEVIATIONS = 2


def qc_band() -> Column:
    """Return the expected QC result for ``deviation_count``, or null if the count is missing or negative."""
    deviations = col("deviation_count")
    return (
        when(deviations > MAX_CONDITIONAL_DEVIATIONS, FAIL)
        .when(deviations > 0, CONDITIONAL_PASS)
        .when(deviations == 0, PASS)
    )


def has_failed() -> Column:
    """Check whether the deviation count or the normalized ``qc_result`` indicates a failure.

    Either is sufficient, so that recalls err on the safe side.
    """
    return (qc_band() == FAIL) | (loose_form("qc_result") == FAIL.upper())
