"""A cumulative sum (CUSUM) control chart of release times that resets after every alarm.

The reset makes each step depend on the previous one, so a window function cannot express it. However,
the state is an integer from 0 to the alarm threshold, so each slice of a long series can compute a
transition table from every possible initial state to its final state. Composing these tables gives
each slice its actual initial state, after which all slices are processed in parallel.
"""

from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import lead

from lotline.layers.lake import open_star
from lotline.operators.ordered import SLICE, assign_ordered_slices, with_slice_summaries

ALLOWANCE_HOURS = 120
ALARM_HOURS = 480

_SERIES_KEYS = ["plant_id", "product_id"]
_RELEASE_ORDER = ["batch_release_day", "batch_id"]
_CHART_SCHEMA = "batch_id string, plant_id string, product_id string, lag_hours bigint, excess_hours bigint"


def compute_release_lag_cusum(
    batches: DataFrame, allowance_hours: int, alarm_hours: int
) -> DataFrame:
    """For each released batch, compute the cumulative hours over the allowance since the last alarm in its series."""
    lags = batches.where("batch_release_cycle_days >= 0").selectExpr(
        *_SERIES_KEYS,
        *_RELEASE_ORDER,
        "bigint(round(batch_release_cycle_days * 24)) AS lag_hours",
    )
    sliced = assign_ordered_slices(lags, _SERIES_KEYS, _RELEASE_ORDER)
    slice_key_ddl = f"{SLICE} int, plant_id string, product_id string"

    def compute_slice_transitions(pdf: pd.DataFrame) -> pd.DataFrame:
        deltas = pdf.sort_values(_RELEASE_ORDER)["lag_hours"] - allowance_hours
        next_slice_key = (
            pdf[["following", *_SERIES_KEYS]]
            .head(1)
            .rename(columns={"following": SLICE})
        )
        return next_slice_key.assign(
            closing=[_compute_cusum_transitions(deltas.tolist(), alarm_hours)]
        )

    def compute_initial_states(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(SLICE)
        states = accumulate(
            pdf["closing"], lambda state, transitions: transitions[state], initial=0
        )
        return pdf.drop(columns="closing").assign(opening=list(states)[1:])

    def compute_slice_cusum(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(_RELEASE_ORDER)
        deltas = (pdf["lag_hours"] - allowance_hours).tolist()
        excess = list(_iter_cusum(deltas, int(pdf["opening"].iloc[0]), alarm_hours))
        return pdf[["batch_id", *_SERIES_KEYS, "lag_hours"]].assign(excess_hours=excess)

    # Compute transitions only for slices with a successor in their series, keyed by the successor's slice number.
    next_slice = lead(SLICE).over(Window.partitionBy(*_SERIES_KEYS).orderBy(SLICE))
    successors = (
        sliced.select(SLICE, *_SERIES_KEYS)
        .distinct()
        .withColumn("following", next_slice)
        .dropna(subset="following")
    )
    initial_states = (
        with_slice_summaries(sliced, successors, _SERIES_KEYS)
        .dropna(subset="following")
        .groupBy(SLICE, *_SERIES_KEYS)
        .applyInPandas(
            compute_slice_transitions, f"{slice_key_ddl}, closing array<bigint>"
        )
        .groupBy(*_SERIES_KEYS)
        .applyInPandas(compute_initial_states, f"{slice_key_ddl}, opening bigint")
    )
    return (
        with_slice_summaries(sliced, initial_states, _SERIES_KEYS)
        .fillna(0, ["opening"])
        .groupBy(SLICE, *_SERIES_KEYS)
        .applyInPandas(compute_slice_cusum, _CHART_SCHEMA)
        .selectExpr("*", f"excess_hours > {alarm_hours:d} AS alarm")
    )


def _iter_cusum(deltas: Iterable[int], state: int, alarm_hours: int) -> Iterator[int]:
    for delta in deltas:
        excess = max(state + delta, 0)
        yield excess
        state = 0 if excess > alarm_hours else excess


def _compute_cusum_transitions(deltas: list[int], alarm_hours: int) -> np.ndarray:
    """Return the CUSUM state after applying ``deltas``, indexed by initial state."""
    states = np.arange(alarm_hours + 1)
    for i, delta in enumerate(deltas):
        if states.min() == states.max():
            # All initial states have converged, which usually happens quickly, so one scalar pass covers the rest.
            *_, excess = _iter_cusum(deltas[i:], int(states[0]), alarm_hours)
            return np.full_like(states, 0 if excess > alarm_hours else excess)
        states = np.maximum(states + delta, 0)
        states[states > alarm_hours] = 0
    return states


def release_lag_drift_alarms(
    spark: SparkSession,
    source_dir: str,
    allowance_hours: int = ALLOWANCE_HOURS,
    alarm_hours: int = ALARM_HOURS,
) -> DataFrame:
    """Track release times per batch, and flag an alarm when delays accumulate for a plant and product."""
    return compute_release_lag_cusum(
        open_star(spark, source_dir).batches, allowance_hours, alarm_hours
    )
