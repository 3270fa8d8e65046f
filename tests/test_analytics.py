"""Tests for reports and measures using hand-computed cases, and for the error bounds of approximate queries."""

from bisect import bisect_left
from datetime import date

import pytest

from tests.builders import (
    make_customer,
    make_order_line,
    collect_as_dict,
    make_product,
    make_star,
)
from tests.comparison import run_reference_sql
from tillhouse.analytics import measures, slicing, trends
from tillhouse.queries import dashboard, reports
from tillhouse.settings import Period


@pytest.fixture(scope="module")
def shop(spark):
    lines = [
        make_order_line("1", "2024-02-29 10:00:00"),
        make_order_line("2", "2025-02-10 10:00:00", unit_price="30.00"),
        make_order_line(
            "2", "2025-02-10 10:00:00", product_id="toy", unit_price="10.00"
        ),
        make_order_line(
            "3",
            "2025-04-05 10:00:00",
            customer_id="gold",
            channel="In-Store",
            payment_method=None,
        ),
        make_order_line(
            "4", "2025-05-05 10:00:00", customer_id="gold", order_status="Cancelled"
        ),
    ]
    customers = [make_customer(), make_customer("gold", loyalty_tier="Gold")]
    return make_star(
        spark, lines, customers, [make_product(), make_product("toy", category="Toys")]
    )


@pytest.mark.parametrize(
    ("attribute", "expected"),
    [
        ("category", {"Kitchen & Dining": 70, "Toys": 10}),
        ("payment_method", {"Gift Card": 60, None: 20}),
        ("loyalty_tier", {"Silver": 60, "Gold": 20}),
        ("calendar_year", {2024: 20, 2025: 60}),
    ],
)
def test_measures_group_by_any_attribute(shop, attribute, expected):
    assert (
        collect_as_dict(
            measures.revenue_measures(shop, [attribute]), attribute, "net_revenue"
        )
        == expected
    )


def test_measures_without_grouping(shop):
    assert tuple(measures.customer_measures(shop).first()) == (2, 1, 0.5, 40.0, 40.0)


def test_cube_accepts_custom_dimensions(shop):
    cube_df = measures.measure_cube(shop, ["loyalty_tier", "calendar_year"])
    repeat_counts = {
        (row.all_mask, row.loyalty_tier, row.calendar_year): row.repeat_customers
        for row in cube_df.collect()
    }
    assert (
        len(repeat_counts),
        repeat_counts[0, "Silver", "2025"],
        repeat_counts[1, "Silver", "All"],
        repeat_counts[3, "All", "All"],
    ) == (8, 0, 1, 1)


def test_product_filter_applies_only_to_order_items(shop):
    kpis = slicing.sliced_kpis(shop, slicing.Slice(categories=["Toys"])).first()
    assert (
        kpis.total_orders,
        kpis.net_revenue,
        kpis.item_count,
        kpis.item_net_revenue,
    ) == (4, 80, 1, 10)


def test_order_filters_propagate_to_order_items(shop):
    filters = slicing.Slice(
        dates=Period(date(2025, 1, 1), date(2025, 4, 30)), tiers=["Gold"]
    )
    assert [
        row.order_id
        for row in slicing.slice_star(shop, filters).fact_order_items.collect()
    ] == ["3"]


def test_empty_filter_list_matches_no_rows(shop):
    leap_day = Period(date(2024, 2, 29), date(2024, 2, 29))
    assert set(
        slicing.sliced_kpis(shop, slicing.Slice(dates=leap_day, channels=[])).first()
    ) == {0}


def test_trend_lookback_extends_before_reporting_period(shop):
    growth_rows = trends.revenue_growth(
        shop, period=Period(date(2025, 2, 1), date(2025, 2, 28))
    ).collect()
    assert [tuple(row) for row in growth_rows] == [("2025-02", 40, 20, 1.0, 0, 0.0)]
    rolling_df = trends.rolling_revenue(
        shop, period=Period(date(2025, 5, 10), date(2025, 5, 11))
    )
    assert collect_as_dict(rolling_df, "full_date", "rolling_90d_revenue") == {
        date(2025, 5, 10): 60,
        date(2025, 5, 11): 20,
    }


@pytest.mark.parametrize("data", ["larger_sample_dir", "odd_dir"])
def test_approx_active_customers_are_within_error_bound(spark, request, data):
    data_dir = request.getfixturevalue(data)
    reference_rows = run_reference_sql("exact_active_customers", data_dir).to_pylist()
    exact_counts = {
        (day, channel): counts
        for day, channel, *counts in map(dict.values, reference_rows)
    }
    estimates = dashboard.approx_active_customers(spark, data_dir).collect()
    assert len(estimates) == 731 * 4
    for row in estimates:
        order_count, customer_count = exact_counts.get(
            (row.full_date, row.channel_name), (0, 0)
        )
        assert row.completed_orders == order_count
        assert abs(row.active_customers - customer_count) <= 0.03 * customer_count


@pytest.mark.parametrize("data", ["larger_sample_dir", "odd_dir"])
def test_approx_rfm_scores_match_quintiles_within_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows = reports.approx_rfm_scores(spark, data_dir).collect()
    reference_rows = run_reference_sql("rfm_scores", data_dir).to_pylist()
    assert sorted(tuple(row)[:4] for row in rows) == sorted(
        tuple(row.values())[:4] for row in reference_rows
    )
    quintile_size = len(rows) / 5
    tolerance = 1 + len(rows) / 1_000
    score_specs = (
        ("r_score", "recency_days", -1),
        ("f_score", "frequency", 1),
        ("m_score", "monetary_value", 1),
    )
    for score_col, measure_col, sign in score_specs:
        sorted_values = sorted(sign * row[measure_col] for row in rows)
        for row in rows:
            rank = bisect_left(sorted_values, sign * row[measure_col])
            assert (
                (row[score_col] - 1) * quintile_size - tolerance
                <= rank
                <= row[score_col] * quintile_size + tolerance
            )
