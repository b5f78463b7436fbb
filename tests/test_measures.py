"""Tests for measure definitions, requests and row-level security on a small, hand-built star schema."""

import pytest
from pyspark.sql.functions import expr

from lotline.access.audit import build_isolation_report, require_isolation
from lotline.access.roles import filter_lines_for_principal, lines_for_role
from lotline.errors import CheckFailed, UnknownRole, UnreachableGrain
from lotline.layers.gold import derive_gold, write_gold
from lotline.layers.star import LINES
from lotline.measures.pages import business_unit_page
from lotline.measures.periods import kpi_period_comparison
from lotline.measures.request import (
    MeasureRequest,
    evaluate_request,
    drill_through_rows,
)
from lotline.sources.extracts import read_extracts
from lotline.sources.literals import literal_rows
from lotline.sources.tables import ROLE_UNITS
from tests.comparing import values
from tests.samples import (
    MASTER_ROWS,
    make_batch_rows,
    make_customer_rows,
    make_order_line_rows,
    write_sources,
)


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("by_hand")
    raw_dir = write_sources(
        base_dir / "raw",
        make_customer_rows("C1")
        + make_customer_rows("C2", region="South", business_unit="Unit S"),
        make_customer_rows("C3", business_unit=None)
        + make_customer_rows("C4", business_unit="unit n"),
        make_batch_rows("B1"),
        make_batch_rows(
            "B2",
            deviation_count=3,
            right_first_time=False,
            batch_mfg_end_day=21.0,
            batch_release_day=31.0,
        ),
        make_batch_rows(
            "B3",
            plant_id="007",
            deviation_count=None,
            right_first_time=None,
            batch_release_day=None,
        ),
        make_order_line_rows("O1"),
        make_order_line_rows("O2", qty_ordered=60, qty_shipped=30, order_date_day=40),
        make_order_line_rows(
            "O3",
            customer_id="C2",
            delivery_date_day=99.0,
            product_id="B",
            order_date_day=70,
        ),
        make_order_line_rows(
            "O4", customer_id="C3", qty_shipped=0, order_date_day=None
        ),
        make_order_line_rows("O5", customer_id="C4"),
    )
    return write_gold(
        derive_gold(read_extracts(spark, raw_dir)), str(base_dir / "gold")
    )


@pytest.fixture(scope="module")
def role_units(spark):
    return literal_rows(spark, MASTER_ROWS[ROLE_UNITS], ROLE_UNITS.ddl)


@pytest.mark.parametrize(
    ("filters", "order_ids"),
    [
        ({"family": "Powder"}, ["O3"]),
        ({"month_index": [1, None]}, ["O2", "O4"]),
        ({"month_index": {"from": 1}}, ["O2", "O3"]),
        ({"month_index": {"from": 0, "to": 1}, "otif": False}, ["O2"]),
        ({"business_unit": None, "customer_region": "North"}, ["O4"]),
        ({"plant_name": "x' OR true --"}, []),
        ({"plant_id": []}, []),
    ],
)
def test_filters_select_the_same_lines_for_measures_and_drill_through(
    star, filters, order_ids
):
    request = MeasureRequest(["n_order_lines"], filters=filters)
    assert values(drill_through_rows(star, LINES, request), "order_id") == order_ids
    assert values(evaluate_request(star, request)) == [len(order_ids)]


def test_year_to_date_is_weighted_by_line_count_and_resets_each_year(spark, tmp_path):
    orders = [(0, 10), (330, 0), (331, 0), (332, 0), (360, 0)]
    rows = [
        make_order_line_rows(f"O{day}", order_date_day=day, qty_shipped=quantity)
        for day, quantity in orders
    ]
    periods_df = kpi_period_comparison(
        spark, write_sources(tmp_path, make_batch_rows(), make_customer_rows(), *rows)
    )
    assert values(
        periods_df.filter("measure = 'otif_pct'").drop("plant_id", "measure")
    ) == [
        (0, 100.0, 100.0, None),
        (11, 0.0, 25.0, None),
        (12, 0.0, 0.0, 100.0),
    ]


def test_can_group_by_column_summed_by_measure(star):
    request = MeasureRequest(["order_fill_rate_pct"], by=["qty_ordered"])
    assert values(evaluate_request(star, request)) == [(10, 75.0), (60, 50.0)]


@pytest.mark.parametrize(
    "grain",
    [
        {"by": ["business_unit"]},
        {"filters": {"customer_region": "North"}},
        {"principal": "south"},
    ],
)
def test_batch_measures_are_rejected_at_customer_grain(grain):
    with pytest.raises(UnreachableGrain, match="rft_pct is measured on the batch fact"):
        MeasureRequest(["otif_pct", "rft_pct"], **grain)


@pytest.mark.parametrize(
    ("names", "by"),
    [
        ([], []),
        (["profit"], []),
        (["otif_pct"], ["colour"]),
        (["otif_pct"], ["qc_result"]),
    ],
)
def test_invalid_requests_are_rejected(names, by):
    with pytest.raises(ValueError):
        MeasureRequest(names, by)


def test_request_is_restricted_to_principal_business_unit(star, role_units):
    def count_visible_lines(principal):
        return values(
            evaluate_request(
                star, MeasureRequest(["n_order_lines"], principal=principal), role_units
            )
        )

    assert [
        count_visible_lines(principal)
        for principal in ("north_a", "south", "stranger", "")
    ] == [[2], [1], [0], [0]]
    with pytest.raises(ValueError, match="role mapping"):
        evaluate_request(star, MeasureRequest(["n_order_lines"], principal="south"))


def test_business_unit_page_rejects_batch_measures(star, role_units):
    visible_counts = values(
        business_unit_page(star, role_units), "principal", "n_order_lines"
    )
    assert visible_counts == [("north_a", 2), ("north_b", 2), ("south", 1)]
    with pytest.raises(UnreachableGrain):
        business_unit_page(star, role_units, ("rft_pct",))


def test_lines_for_role_filters_by_business_unit(star, role_units):
    expected = {"north_b": ["O1", "O2"], "south": ["O3"], "vets": []}
    assert {
        role: values(lines_for_role(star.lines, role_units, role), "order_id")
        for role in expected
    } == expected


@pytest.mark.parametrize("role", ["stranger", "South", "south ", "", None])
def test_unknown_role_raises_error(star, role_units, role):
    with pytest.raises(UnknownRole):
        lines_for_role(star.lines, role_units, role)


def test_principal_defaults_to_session_user(spark, star, role_units):
    assert filter_lines_for_principal(star.lines, role_units).isEmpty()
    user_mapping_df = literal_rows(
        spark, [(spark.sparkContext.sparkUser(), "Unit S")], ROLE_UNITS.ddl
    )
    assert values(
        filter_lines_for_principal(star.lines, user_mapping_df), "order_id"
    ) == ["O3"]


def test_isolation_audit_detects_leak_from_case_insensitive_rule(star, role_units):
    def apply_case_insensitive_rule(df, mapping_df):
        grants_df = mapping_df.withColumnRenamed("business_unit", "granted")
        return df.join(grants_df, expr("lower(business_unit) = lower(granted)"))

    require_isolation(build_isolation_report(star.lines, role_units))
    report_df = build_isolation_report(
        star.lines, role_units, apply_case_insensitive_rule
    )
    assert values(report_df.filter("n_leaked > 0"), "business_unit", "n_leaked") == [
        ("unit n", 1)
    ]
    with pytest.raises(CheckFailed):
        require_isolation(report_df)
