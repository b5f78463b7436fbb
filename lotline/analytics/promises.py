"""Promised lead time analysis: standard promise dates, what-if simulation and calibration."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count, count_if, expr, row_number

from lotline.layers.gold import flag_lines
from lotline.layers.lake import open_extracts, open_star
from lotline.layers.star import Star
from lotline.measures.definitions import measures_from_totals
from lotline.operators.current import nan_as_null
from lotline.operators.joins import lookup_small
from lotline.operators.keys import window_by
from lotline.sources.tables import FAMILY_LEADS, PRODUCTS, RAW_ORDERS

MIN_SHIFT_DAYS = -20
MAX_SHIFT_DAYS = 20
ON_TIME_TARGET_PCT = 90

# Minimum lead time, in whole days, for a line to be on time. Null if it is unshipped or undelivered.
_REQUIRED_LEAD_TIME_SQL = (
    "if(shipped, double(ceil(delivery_date_day)) - order_date_day, NULL)"
)


def compute_standard_promises(
    orders: DataFrame, products: DataFrame, family_leads: DataFrame
) -> DataFrame:
    """Compute the standard promised day as the order day plus the product family's lead time.

    The effective promised day falls back to the standard only when the order has no promised day.
    """
    with_family = lookup_small(
        orders, products.select("product_id", "family"), "product_id", "left"
    )
    return lookup_small(with_family, family_leads, "family", "left").selectExpr(
        "order_id",
        "family",
        "double(order_date_day) + promised_lead_days AS standard_promised_day",
        "promised_date_day - standard_promised_day AS promise_gap_days",
        "coalesce(promised_date_day, standard_promised_day) AS effective_promised_day",
    )


def simulate_lead_time_shifts(
    star: Star, family_leads: DataFrame, min_shift: int, max_shift: int
) -> DataFrame:
    """Compute on-time delivery and OTIF per family for each shift of the standard lead time.

    Lines are pre-aggregated by required shift, so only a small histogram is exploded across the shifts.
    """
    if min_shift > max_shift:
        raise ValueError("min_shift must not exceed max_shift")
    lines = lookup_small(
        star.lines_with("family").filter("order_date_day IS NOT NULL"),
        family_leads,
        "family",
    )
    shift_sql = f"greatest(least({_REQUIRED_LEAD_TIME_SQL} - promised_lead_days, {max_shift + 1:d}), {min_shift:d})"
    histogram = lines.groupBy(
        "family", "promised_lead_days", expr(f"{shift_sql} AS shift_needed")
    ).agg(
        count("*").alias("n_order_lines"),
        count_if("in_full_delivery").alias("n_in_full"),
    )
    scenarios = histogram.selectExpr(
        "*", f"explode(sequence({min_shift:d}, {max_shift:d})) AS shift_days"
    ).selectExpr(
        "*",
        "promised_lead_days + shift_days AS lead_days",
        "if(shift_needed <= shift_days, n_order_lines, 0) AS n_on_time",
        "if(shift_needed <= shift_days, n_in_full, 0) AS n_otif",
    )
    return scenarios.groupBy("family", "shift_days", "lead_days").agg(
        *measures_from_totals("n_order_lines", "on_time_delivery_pct", "otif_pct")
    )


def find_min_reliable_lead_times(star: Star, target_pct: float) -> DataFrame:
    """Find the shortest lead time per route that meets the on-time target ``target_pct``.

    Undelivered lines are late under any lead time, so a route with too many of them gets a null lead time.
    """
    if not 0 < target_pct <= 100:
        raise ValueError("target_pct must be above 0 and at most 100")
    route_keys = ["plant_id", "product_id", "customer_region"]
    histogram = (
        star.lines_with("customer_region")
        .filter("order_date_day IS NOT NULL")
        .selectExpr(
            *route_keys,
            f"{_REQUIRED_LEAD_TIME_SQL} AS needed",
            "if(needed < 0, 0, needed) AS lead",
        )
        .groupBy(*route_keys, "lead")
        .agg(count("*").alias("n"))
    )
    route_window = Window.partitionBy(*route_keys)
    cumulative = histogram.withColumns(
        {
            "n_order_lines": F.sum("n").over(route_window),
            "n_on_time": F.sum("n").over(route_window.orderBy(asc_nulls_last("lead"))),
        }
    )
    target_filter = f"FILTER (WHERE lead IS NOT NULL AND n_on_time * 100 >= {target_pct} * n_order_lines)"
    return cumulative.groupBy(*route_keys, "n_order_lines").agg(
        expr(f"int(min(lead) {target_filter}) AS lead_days"),
        expr(
            f"100D * min(n_on_time) {target_filter} / n_order_lines AS on_time_delivery_pct"
        ),
    )


def compute_service_under_first_promise(
    lines: DataFrame, raw_orders: DataFrame
) -> DataFrame:
    """Recompute OTIF per plant and month against each order's first extracted promise.

    Ties on extract day are broken by the earliest promised day.
    """
    promises = nan_as_null(raw_orders, RAW_ORDERS).filter(
        "promised_date_day IS NOT NULL"
    )
    row_num = row_number().over(
        window_by("order_id").orderBy("extract_day", "promised_date_day")
    )
    first_promises = (
        promises.withColumn("place", row_num)
        .filter("place = 1")
        .select("order_id", "promised_date_day")
    )
    as_reported = lines.selectExpr(
        "order_id",
        "plant_id",
        "month_index",
        "qty_ordered",
        "qty_shipped",
        "delivery_date_day",
        "promised_date_day AS current_promise",
        "otif AS reported_otif",
    )
    reflagged = flag_lines(as_reported.join(first_promises, "order_id", "left"))
    return reflagged.groupBy("plant_id", "month_index").agg(
        expr("count(*) AS n_order_lines"),
        expr("count_if(current_promise > promised_date_day) AS n_postponed"),
        expr("100D * count_if(reported_otif) / count(*) AS otif_pct"),
        expr("100D * count_if(otif) / count(*) AS first_promise_otif_pct"),
    )


def otif_against_first_promise(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare reported and first-promise OTIF per plant and month to show the effect of postponed promises."""
    return compute_service_under_first_promise(
        open_star(spark, source_dir).lines, open_extracts(spark, source_dir)[RAW_ORDERS]
    )


def standard_promise_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Derive each order's promised day from its family's lead time, to fill missing promises and spot outliers."""
    extracts = open_extracts(spark, source_dir)
    return compute_standard_promises(
        extracts.current(RAW_ORDERS), extracts[PRODUCTS], extracts[FAMILY_LEADS]
    )


def promise_lead_what_if(
    spark: SparkSession,
    source_dir: str,
    min_shift: int = MIN_SHIFT_DAYS,
    max_shift: int = MAX_SHIFT_DAYS,
) -> DataFrame:
    """Simulate on-time delivery and OTIF per family under shorter or longer standard lead times."""
    family_leads = open_extracts(spark, source_dir)[FAMILY_LEADS]
    return simulate_lead_time_shifts(
        open_star(spark, source_dir), family_leads, min_shift, max_shift
    )


def promise_lead_calibration(
    spark: SparkSession, source_dir: str, target_pct: float = ON_TIME_TARGET_PCT
) -> DataFrame:
    """Find the shortest lead time per plant, product and customer region that meets an on-time target."""
    return find_min_reliable_lead_times(open_star(spark, source_dir), target_pct)
