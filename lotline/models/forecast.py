"""Forecast monthly demand per product from a linear trend and annual seasonality.

Less than two years of history cannot support twelve monthly factors, so seasonality uses a few harmonics
with ridge regularisation. All products share the same months, so each forecast is a fixed weighted sum
of a product's historical demand: the weights are computed once on the driver and applied in Spark.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from lotline.functions.days import MONTHS_PER_YEAR, month_of
from lotline.layers.lake import open_extracts
from lotline.operators.joins import lookup_small
from lotline.sources.extracts import Extracts
from lotline.sources.literals import literal_rows
from lotline.sources.tables import PRODUCTS, RAW_ORDERS

TRAINING_MONTHS = 21
FORECAST_MONTHS = 3

# Ridge penalties: weak for the per-year trend and the annual harmonic, strong for the semi-annual harmonic.
_TREND_PENALTY = 1.0
_HARMONIC_PENALTIES = {1: 0.5, 2: 20.0}


def forecast_weights(training_months: int, forecast_months: int) -> np.ndarray:
    """Return a matrix whose entry (h, m) is the weight of training month m in the forecast h + 1 months ahead."""
    years = np.arange(training_months + forecast_months) / MONTHS_PER_YEAR
    terms = [(np.ones_like(years), 0.0), (years, _TREND_PENALTY)]
    for harmonic, penalty in _HARMONIC_PENALTIES.items():
        terms += [
            (basis_fn(2 * np.pi * harmonic * years), penalty)
            for basis_fn in (np.sin, np.cos)
        ]
    columns, penalties = zip(*terms, strict=True)
    x_train, x_forecast = np.split(np.column_stack(columns), [training_months])
    return x_forecast @ np.linalg.solve(
        x_train.T @ x_train + np.diag(penalties), x_train.T
    )


def monthly_demand(extracts: Extracts) -> DataFrame:
    """Sum ordered quantity per product and month over all valid orders, whether or not they were fulfilled."""
    orders = extracts.master.keep_known(extracts.current(RAW_ORDERS), PRODUCTS).filter(
        "qty_ordered > 0"
    )
    by_month = orders.groupBy("product_id", month_of("order_date_day").alias("month"))
    return by_month.agg(F.sum("qty_ordered").alias("qty"))


def forecast_demand(
    demand: DataFrame, products: DataFrame, training_months: int, forecast_months: int
) -> DataFrame:
    """Return forecast, baseline (training mean) and actual demand for each product and forecast month."""
    if training_months < 1 or forecast_months < 1:
        raise ValueError(
            "at least one month is needed to learn from, and one to forecast"
        )
    horizon = range(training_months, training_months + forecast_months)
    weight_rows = [(month, month, 0.0) for month in horizon] + [
        (month, horizon[step], weight)
        for (step, month), weight in np.ndenumerate(
            forecast_weights(training_months, forecast_months)
        )
    ]
    weights = literal_rows(
        demand.sparkSession, weight_rows, "month int, month_index int, weight double"
    )
    forecasts = (
        lookup_small(demand, weights, "month")
        .groupBy("product_id", "month_index")
        .agg(
            expr("sum(qty) FILTER (WHERE month = month_index) AS actual_qty"),
            expr(
                f"sum(qty) FILTER (WHERE month != month_index) / {training_months:d} AS baseline_qty"
            ),
            expr("greatest(sum(weight * qty), 0) AS forecast_qty"),
        )
    )
    product_months = products.selectExpr(
        "product_id", f"explode(sequence({horizon[0]}, {horizon[-1]})) AS month_index"
    )
    return product_months.join(forecasts, product_months.columns, "left").fillna(0)


def demand_forecast(
    spark: SparkSession,
    source_dir: str,
    training_months: int = TRAINING_MONTHS,
    forecast_months: int = FORECAST_MONTHS,
) -> DataFrame:
    """Forecast each product's demand for the months after the training period, alongside actual demand."""
    extracts = open_extracts(spark, source_dir)
    return forecast_demand(
        monthly_demand(extracts), extracts[PRODUCTS], training_months, forecast_months
    )
