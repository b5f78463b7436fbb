"""Test exactly specified fits against row-level reference implementations, and other models against held-out data."""

import numpy as np
import pytest

from lotline.layers.lake import open_star
from lotline.models.anomalies import batch_anomaly_scores
from lotline.models.forecast import demand_forecast
from lotline.models.miss_risk import order_features, otif_miss_risk_model
from lotline.models.mix_adjustment import cycle_time_effects, mix_adjusted_otif
from lotline.models.release_lag import release_lag_model
from lotline.models.segments import customer_segments
from lotline.models.shortfall_odds import shortfall_odds_fit
from lotline.sources.tables import REGION_UNITS
from tests.comparing import close_to, expected_table, values
from tests.samples import (
    MASTER_ROWS,
    make_batch_rows,
    make_customer_rows,
    make_order_line_rows,
    order,
    write_sources,
)


@pytest.fixture(scope="module")
def large_dir(supplied_dir):
    return supplied_dir("sf0.1")


def test_cycle_time_effects_match_row_level_reference(spark, dirty_dir, at_either_size):
    batches = [
        (
            (row["plant_id"], row["month_index"]),
            row["product_id"],
            row["batch_mfg_cycle_days"],
        )
        for row in expected_table(dirty_dir, "gold_batches").to_pylist()
        if (row["batch_mfg_cycle_days"] or 0) > 0
    ]
    batches_by_cell = {
        cell: [batch for batch in batches if batch[0] == cell] for cell, _, _ in batches
    }
    batches_by_product = {
        product: [batch for batch in batches if batch[1] == product]
        for _, product, _ in batches
    }
    strain_factors = dict.fromkeys(batches_by_cell, 1.0)
    for _ in range(20):
        base_days = {
            p: sum(days for *_, days in group)
            / sum(strain_factors[c] for c, _, _ in group)
            for p, group in batches_by_product.items()
        }
        strain_factors = {
            c: sum(days for *_, days in group) / sum(base_days[p] for _, p, _ in group)
            for c, group in batches_by_cell.items()
        }

    result = {
        (row.plant_id, row.month_index): row
        for row in cycle_time_effects(spark, dirty_dir).collect()
    }
    assert result.keys() == batches_by_cell.keys() and any(
        month < 0 for _, month in result
    )
    for cell, row in result.items():
        assert (row.n_batches, row.strain_factor) == (
            len(batches_by_cell[cell]),
            close_to(strain_factors[cell]),
        )
        assert row.expected_cycle_days == close_to(
            np.mean([base_days[product] for _, product, _ in batches_by_cell[cell]])
        )
        assert row.mean_cycle_days == close_to(
            row.expected_cycle_days * row.strain_factor
        )


def test_mix_adjusted_otif_matches_row_level_raking(spark, dirty_dir, at_either_size):
    lines_pdf = (
        open_star(spark, dirty_dir).lines_with("family", "customer_region").toPandas()
    )
    known_regions = [region for region, _ in MASTER_ROWS[REGION_UNITS]]
    lines_pdf = lines_pdf.assign(
        region=lines_pdf["customer_region"].where(
            lines_pdf["customer_region"].isin(known_regions), "?"
        ),
        weight=1.0,
    )
    for margin in ["family", "region"] * 20:
        target_share = lines_pdf[margin].map(
            lines_pdf[margin].value_counts(normalize=True)
        )
        lines_pdf["weight"] *= target_share / lines_pdf.groupby(["plant_id", margin])[
            "weight"
        ].transform("sum")
    expected = [
        (
            plant_id,
            len(group),
            close_to(100 * group["otif"].mean()),
            close_to(100 * np.average(group["otif"], weights=group["weight"])),
            close_to(group["weight"].sum() ** 2 / (group["weight"] ** 2).sum()),
        )
        for plant_id, group in lines_pdf.groupby("plant_id")
    ]
    assert values(mix_adjusted_otif(spark, dirty_dir)) == expected


def test_shortfall_odds_are_null_under_separation(spark, tmp_path):
    shipped_quantities = {
        "P1": {"B0": [10, 10, 10, 10, 4], "B2": [10, 0, 4, 4, 4]},
        "007": {"B0": [10, 4], "B2": [4, 4]},
    }
    rows = [
        make_order_line_rows(
            f"{plant_id}{batch_id}{n}",
            plant_id=plant_id,
            batch_id=batch_id,
            qty_shipped=quantity,
        )
        for plant_id, batches in shipped_quantities.items()
        for batch_id, quantities in batches.items()
        for n, quantity in enumerate(quantities)
    ]
    raw_dir = write_sources(
        tmp_path,
        make_customer_rows(),
        make_batch_rows("B0"),
        make_batch_rows("B2", deviation_count=2),
        *rows,
    )
    assert values(shortfall_odds_fit(spark, raw_dir)) == [
        ("007", 4, 3, None, None),
        ("P1", 10, 5, close_to(0.25), close_to(4)),
    ]


def test_miss_risk_handles_unseen_values_and_avoids_target_leakage(spark, tmp_path):
    train_rows = [
        make_order_line_rows(f"O{n}", promised_date_day=20.0 + n) for n in range(12)
    ]
    holdout_dates = {"order_date_day": 600, "promised_date_day": 620.0}
    holdout_rows = [
        make_order_line_rows("hit", **holdout_dates),
        make_order_line_rows("miss", qty_shipped=0, batch_id="B2", **holdout_dates),
        make_order_line_rows(
            "unseen",
            order_date_day=600,
            promised_date_day=None,
            plant_id="007",
            product_id="C",
            customer_id="C2",
        ),
    ]
    reference_rows = (
        make_customer_rows()
        + make_customer_rows("C2", region=None)
        + make_batch_rows()
        + make_batch_rows("B2", deviation_count=5)
    )
    scores_df = otif_miss_risk_model(
        spark, write_sources(tmp_path, reference_rows, *train_rows, *holdout_rows)
    )
    risk_by_order = dict(values(scores_df, "order_id", "miss_probability"))
    assert (
        risk_by_order["hit"] == risk_by_order["miss"]
        and 0 <= risk_by_order["unseen"] <= 1
    )


def test_release_lag_fits_linear_model_and_predicts_edge_case_batches(spark, tmp_path):
    train_rows = [
        make_batch_rows(
            f"B{count}", deviation_count=count, batch_release_day=15.0 + 3 * count
        )
        for count in range(5)
    ]
    holdout_rows = [
        make_batch_rows(
            "new plant",
            batch_start_day=600,
            plant_id="007",
            deviation_count=1,
            batch_release_day=500.0,
        ),
        make_batch_rows(
            "no count", batch_start_day=600, deviation_count=-1, batch_release_day=1.0
        ),
    ]
    predictions = values(
        release_lag_model(spark, write_sources(tmp_path, *train_rows, *holdout_rows))
    )
    assert predictions == [
        ("new plant", 489.0, close_to(7)),
        ("no count", None, close_to(10)),
    ]


def test_forecast_outperforms_training_mean_baseline(spark, large_dir):
    forecast_pdf = demand_forecast(spark, large_dir).toPandas()
    forecast_error, baseline_error = (
        forecast_pdf[["forecast_qty", "baseline_qty"]]
        .sub(forecast_pdf["actual_qty"], axis=0)
        .abs()
        .sum()
    )
    assert forecast_error <= 0.85 * baseline_error


def test_forecast_captures_seasonality_without_lookahead(spark, tmp_path):
    seasonal_demand = [
        round(1000 + 400 * np.cos(month * np.pi / 6)) for month in range(24)
    ]
    rows = [
        order(f"A{month}", order_date_day=30 * month, qty_ordered=qty)
        for month, qty in enumerate(seasonal_demand)
    ]
    rows += [
        order("only later", product_id="B", order_date_day=660),
        order("undated", order_date_day=None),
    ]
    rows += [
        order("too early", product_id="C", order_date_day=-1),
        order("invalid", product_id="C", qty_ordered=-5),
    ]
    result = values(demand_forecast(spark, write_sources(tmp_path, *rows)))
    train_mean = close_to(np.mean(seasonal_demand[:21]))
    assert result[:3] == [
        (
            "A",
            m,
            seasonal_demand[m],
            train_mean,
            pytest.approx(seasonal_demand[m], rel=0.05),
        )
        for m in (21, 22, 23)
    ]
    assert result[3:] == [
        (p, month, 10 * ((p, month) == ("B", 22)), 0, 0)
        for p in "BC"
        for month in (21, 22, 23)
    ]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_have_low_inertia_and_stable_assignments(
    spark, supplied_dir, tmp_path, scale
):
    customers_pdf = customer_segments(
        spark, supplied_dir(scale), str(tmp_path)
    ).toPandas()
    features = np.column_stack(
        [
            np.log(customers_pdf["n_order_lines"]),
            np.log(customers_pdf["mean_qty"]),
            customers_pdf["otif_pct"],
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [
            features[customers_pdf["segment"] == segment].mean(axis=0)
            for segment in range(5)
        ]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        squared_distances[np.arange(len(features)), customers_pdf["segment"]].sum()
        <= 0.45 * (features**2).sum()
    )
    assert (squared_distances.argmin(axis=1) == customers_pdf["segment"]).mean() >= 0.95
    segment_sizes = values(
        spark.read.parquet(f"{tmp_path}/segment_centres"), "segment", "n_customers"
    )
    assert dict(segment_sizes) == customers_pdf["segment"].value_counts().to_dict()


def test_customers_with_identical_features_share_a_segment(spark, tmp_path):
    rows = [
        make_customer_rows(customer_id)
        + make_order_line_rows(
            customer_id,
            customer_id=customer_id,
            qty_shipped=4 if customer_id == "c" else 10,
        )
        for customer_id in "abc"
    ]
    segment_by_customer = dict(
        values(
            customer_segments(spark, write_sources(tmp_path, make_batch_rows(), *rows)),
            "customer_id",
            "segment",
        )
    )
    assert (
        segment_by_customer["a"] == segment_by_customer["b"] != segment_by_customer["c"]
    )


def test_detects_injected_anomalies(spark, tmp_path):
    rng = np.random.default_rng(3)

    def make_batch_with_durations(
        batch_id, product_id, mfg_days, release_days=4.0, **overrides
    ):
        mfg_end_day = 1.0 + mfg_days
        return make_batch_rows(
            batch_id,
            product_id=product_id,
            batch_mfg_end_day=mfg_end_day,
            batch_release_day=mfg_end_day + release_days,
            **overrides,
        )

    normal_batches = [
        make_batch_with_durations(f"{p}{n}", p, days + rng.uniform(-1, 1))
        for p, days in (("A", 10), ("B", 30))
        for n in range(40)
    ]
    injected_batches = [
        make_batch_with_durations("slow for its product", "A", 30),
        make_batch_with_durations("held in release", "B", 30, release_days=15),
        make_batch_with_durations("many deviations", "B", 30, deviation_count=6),
        make_batch_with_durations("slow at a new plant", "A", 30, plant_id="007"),
        make_batch_rows("unfinished", batch_mfg_end_day=None, deviation_count=None),
    ]
    scores_df = batch_anomaly_scores(
        spark, write_sources(tmp_path, *normal_batches, *injected_batches)
    )
    assert scores_df.where("anomaly_score >= 0").count() == 85
    assert values(scores_df.where("is_anomalous"), "batch_id", "main_signal") == [
        ("held in release", "release"),
        ("many deviations", "deviations"),
        ("slow at a new plant", "mfg"),
        ("slow for its product", "mfg"),
    ]


def test_lead_days_feature_strictly_increases_with_promised_lead_time(spark, tmp_path):
    rows = [
        make_order_line_rows(f"O{n}", promised_date_day=10.0 + lead_days)
        for n, lead_days in enumerate([-9, -1, 0, 90, 91, 5000])
    ]
    features_df = order_features(
        open_star(
            spark,
            write_sources(tmp_path, make_batch_rows(), make_customer_rows(), *rows),
        )
    )
    assert (
        np.diff(
            [lead_days for _, lead_days in values(features_df, "order_id", "lead_days")]
        )
        > 0
    ).all()
