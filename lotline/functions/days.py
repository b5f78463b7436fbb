"""Calendar helpers. Dates are day numbers, possibly fractional, and every month has 30 days."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

DAYS_PER_MONTH = 30
DAYS_PER_WEEK = 7
MONTHS_PER_YEAR = 12


def period_of(day_sql: str, period_days: int) -> Column:
    """Return the index of the ``period_days``-day period containing the SQL expression ``day_sql``.

    Uses floor division, so day -1 is in period -1.
    """
    return expr(f"CAST(floor(({day_sql}) / {period_days}) AS int)")


def month_of(day_sql: str) -> Column:
    """Return the zero-based month index of the SQL expression ``day_sql``."""
    return period_of(day_sql, DAYS_PER_MONTH)


def week_of(day_sql: str) -> Column:
    """Return the zero-based week index of the SQL expression ``day_sql``."""
    return period_of(day_sql, DAYS_PER_WEEK)
