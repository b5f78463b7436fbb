"""Tests for the analytics jobs on small datasets with hand-computed expected results."""

from lotline.analytics.allocation import shortfall_stock_allocation
from lotline.analytics.backlog import open_backlog_daily
from lotline.analytics.customers import customer_miss_streaks
from lotline.analytics.drift import release_lag_drift_alarms
from lotline.analytics.promises import otif_against_first_promise
from lotline.analytics.recalls import recall_groups
from lotline.analytics.restatement import otif_restatement
from lotline.analytics.trends import otif_rolling_trend
from tests.comparing import values
from tests.samples import (
    NAN,
    make_batch_rows,
    make_customer_rows,
    make_order_line_rows,
    order,
    shipment,
    write_sources,
)


def test_otif_against_first_promise_detects_miss_on_postponed_order(spark, tmp_path):
    raw_dir = write_sources(
        tmp_path,
        make_batch_rows() + make_customer_rows(),
        make_order_line_rows("postponed", delivery_date_day=35.0)
        + order("postponed", promised_date_day=36.0, extract_day=41),
        make_order_line_rows("promised later")
        + order("promised later", promised_date_day=NAN, extract_day=9),
    )
    assert values(otif_against_first_promise(spark, raw_dir)) == [
        ("P1", 0, 2, 1, 100.0, 50.0)
    ]


def test_late_correction_restates_otif_at_next_month_close(spark, tmp_path):
    rows = (
        make_order_line_rows("O1")
        + make_order_line_rows("O2")
        + shipment("O2", qty_shipped=4, extract_day=95)
    )
    restatement_df = otif_restatement(
        spark, write_sources(tmp_path, make_batch_rows(), make_customer_rows(), rows)
    )
    assert values(restatement_df, "close_month", "otif_pct") == [
        (1, 100.0),
        (2, 100.0),
        (3, 50.0),
    ]


def test_rolling_trend_counts_distinct_customers_in_trailing_window(spark, tmp_path):
    orders = [("C1", 0), ("C1", 5), ("C2", 9), ("C2", 14), ("C2", 15)]
    rows = [
        make_order_line_rows(f"O{day}", customer_id=customer_id, order_date_day=day)
        for customer_id, day in orders
    ]
    trend_df = otif_rolling_trend(
        spark,
        write_sources(
            tmp_path,
            make_batch_rows(),
            make_customer_rows("C1"),
            make_customer_rows("C2"),
            *rows,
        ),
        10,
    )
    assert values(trend_df, "order_date_day", "n_order_lines", "n_customers") == [
        (0, 1, 1),
        (5, 2, 1),
        (9, 3, 2),
        (14, 3, 2),
        (15, 3, 1),
    ]


def test_miss_streak_ends_only_on_otif_line(spark, tmp_path):
    rows = [
        make_order_line_rows(
            f"O{day}", order_date_day=day, qty_shipped=10 if outcome == "+" else 0
        )
        for day, outcome in enumerate("--+-+---")
    ]
    streaks_df = customer_miss_streaks(
        spark,
        write_sources(tmp_path, make_batch_rows(), make_customer_rows(), *rows),
        min_lines=2,
    )
    assert values(streaks_df, "first_order_id", "n_missed", "ongoing") == [
        ("O0", 2, False),
        ("O5", 3, True),
    ]


def test_stock_is_allocated_fifo_by_promised_date(spark, tmp_path):
    raw_dir = write_sources(
        tmp_path,
        make_customer_rows()
        + make_batch_rows("B1")
        + make_batch_rows("B2", batch_release_day=16.0)
        + make_batch_rows("failed", qc_result="Fail"),
        make_order_line_rows(
            "first", qty_ordered=150, qty_shipped=30, promised_date_day=20.0
        ),
        make_order_line_rows("second", qty_ordered=80, qty_shipped=0),
        make_order_line_rows("unpromised", qty_shipped=0, promised_date_day=None),
    )
    allocations = values(shortfall_stock_allocation(spark, raw_dir))
    assert allocations == [
        ("first", "B1", 70),
        ("first", "B2", 50),
        ("second", "B2", 50),
    ]


def test_recall_groups_link_batches_transitively_through_shared_customers(
    spark, tmp_path
):
    shipments = [
        ("a", "C1", 0),
        ("b", "C1", 120),
        ("b", "C2", 300),
        ("c", "C2", 310),
        ("d", "C1", 241),
    ]
    rows = [
        make_order_line_rows(
            f"O{day}",
            batch_id=batch_id,
            customer_id=customer_id,
            ship_date_day=day + 0.5,
        )
        for batch_id, customer_id, day in shipments
    ]
    failed_batches = [
        make_batch_rows(batch_id, deviation_count=3) for batch_id in "abcd"
    ]
    groups_df = recall_groups(
        spark,
        write_sources(
            tmp_path,
            make_customer_rows("C1"),
            make_customer_rows("C2"),
            *failed_batches,
            *rows,
        ),
    )
    assert dict(values(groups_df, "batch_id", "group_id")) == {
        "a": "a",
        "b": "a",
        "c": "a",
        "d": "d",
    }


def test_drift_cusum_resets_after_alarm(spark, tmp_path):
    rows = [
        make_batch_rows(
            f"B{n}", batch_mfg_end_day=100.0 * n, batch_release_day=100.0 * n + lag_days
        )
        for n, lag_days in enumerate([1, 15, 15, 6, 6])
    ]
    drift_df = release_lag_drift_alarms(spark, write_sources(tmp_path, *rows))
    assert [
        row[1:] for row in values(drift_df, "batch_id", "excess_hours", "alarm")
    ] == [
        (0, False),
        (240, False),
        (480, False),
        (504, True),
        (24, False),
    ]


def test_order_is_open_until_delivered_and_overdue_after_promised_date(spark, tmp_path):
    dates = {"order_date_day": 1, "promised_date_day": 2.0}
    rows = make_order_line_rows("delivered", delivery_date_day=3.5, **dates) + order(
        "unshipped", **dates
    )
    backlog_df = open_backlog_daily(spark, write_sources(tmp_path, rows), 0, 4).filter(
        "plant_id = 'P1'"
    )
    assert values(backlog_df, "day_index", "n_open", "n_overdue") == [
        (0, 0, 0),
        (1, 2, 0),
        (2, 2, 0),
        (3, 2, 2),
        (4, 1, 1),
    ]
