"""Test data cleaning and the star schema build against hand-calculated results."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from tests.builders import (
    collect_by_key,
    make_clean_tables,
    make_customer,
    make_feed_df,
    make_order_line,
    collect_as_dict,
    make_product,
)
from tillhouse.warehouse import dimensions
from tillhouse.warehouse.customers import clean_customers
from tillhouse.warehouse.lines import clean_lines
from tillhouse.warehouse.products import clean_products
from tillhouse.warehouse.star import build_star


@pytest.fixture(scope="module")
def built(spark):
    lines = [
        make_order_line("B", payment_method=None, customer_id="C2"),
        make_order_line("A", product_id="unlisted"),
        make_order_line(
            "B",
            at="2025-07-01 09:00:00",
            payment_method="Cash",
            order_status="Returned",
            channel="APP",
        ),
        make_order_line("A", quantity=2),
        make_order_line(
            "C", customer_id="stranger", channel="Kiosk", at="2026-01-01 00:00:00"
        ),
    ]
    return build_star(
        make_clean_tables(
            spark,
            lines,
            [make_customer("C2"), make_customer("minor", age=9.0), make_customer("C1")],
            [make_product()],
        )
    )


def test_imputes_missing_lead_times_with_subcategory_median_or_default(spark):
    rows = [
        make_product("two", supplier_lead_time_days=2.0),
        make_product(
            "five, but invalid",
            supplier_lead_time_days=5.0,
            subcategory=" Cookware\t",
            unit_cost="0",
        ),
        make_product("missing", supplier_lead_time_days=None),
        make_product(
            "alone", supplier_lead_time_days=float("nan"), subcategory="Kites"
        ),
    ]
    cleaned = clean_products(make_feed_df(spark, "products", rows))
    assert collect_as_dict(cleaned, "product_id", "supplier_lead_time_days") == {
        "two": 2,
        "missing": 3,
        "alone": 5,
    }


def test_later_duplicate_does_not_replace_invalid_first_row(spark):
    rows = [
        make_product("P1", unit_cost="99.00"),
        make_product("P1"),
        make_product("P2", category=" hOME & living "),
    ]
    assert collect_as_dict(
        clean_products(make_feed_df(spark, "products", rows)), "product_id", "category"
    ) == {"P2": "Home & Living"}


def test_age_groups_include_their_upper_bound(spark):
    ages = (17.9, 25.9, 26.0, 65.0, 66.0, 100.9, 101.0, float("inf"))
    cleaned = clean_customers(
        make_feed_df(
            spark, "customers", [make_customer(str(age), age=age) for age in ages]
        )
    )
    assert collect_as_dict(cleaned, "age", "age_group") == {
        25: "18-25",
        26: "26-35",
        65: "51-65",
        66: "65+",
        100: "65+",
    }


def test_drops_customers_when_all_ages_are_null(spark):
    assert (
        clean_customers(
            make_feed_df(spark, "customers", [make_customer(age=None)])
        ).collect()
        == []
    )


def test_removes_exact_duplicates_but_keeps_case_variants(spark):
    rows = [
        make_order_line(channel="web", delivery_days=None),
        make_order_line(channel="Web"),
        make_order_line(channel="web", delivery_days=None),
    ]
    assert collect_as_dict(
        clean_lines(make_feed_df(spark, "orders", rows)), "feed_seq", "channel"
    ) == {1: "Web", 2: "Web"}


def test_rejects_int32_min_quantity(spark):
    assert (
        clean_lines(
            make_feed_df(spark, "orders", [make_order_line(quantity=-(2**31))])
        ).collect()
        == []
    )


def test_line_amounts(spark):
    rows = [
        make_order_line(
            "returned",
            order_status="Returned",
            quantity=-2,
            unit_price="19.99",
            discount_percent="0.15",
        ),
        make_order_line(
            "half a cent", unit_price="0.25", discount_percent="0.5", quantity=-1
        ),
        make_order_line("no cost", product_id="unlisted"),
    ]
    lines = collect_by_key(
        make_clean_tables(spark, rows, products=[make_product()]).lines, "order_id"
    )
    amount_cols = (
        "gross_revenue",
        "discount_amount",
        "net_revenue",
        "cogs",
        "realized_net_revenue",
    )
    assert [str(lines["returned"][name]) for name in amount_cols] == [
        "39.98",
        "6.00",
        "33.98",
        "16.00",
        "0.00",
    ]
    assert (
        lines["half a cent"].is_return,
        lines["half a cent"].realized_net_revenue,
    ) == (True, Decimal("0.12"))
    assert (lines["no cost"].cogs, lines["no cost"].realized_gross_margin) == (
        None,
        None,
    )


def test_date_dimension(spark):
    days = collect_by_key(dimensions.dim_date(spark), "full_date")
    assert len(days) == 731
    assert [days[date(2024, 11, day)].is_holiday_season for day in (14, 15)] == [0, 1]
    sunday = days[date(2025, 6, 15)]
    assert (
        sunday.day_of_week,
        sunday.day_name,
        sunday.month_name,
        sunday.is_weekend,
    ) == (7, "Sunday", "June", 1)


def test_surrogate_keys_are_contiguous_over_loaded_rows(built):
    star, _ = built
    assert collect_as_dict(star.dim_customer, "customer_id", "customer_key") == {
        "C2": 1,
        "C1": 2,
    }
    assert collect_as_dict(star.fact_orders, "order_id", "order_key") == {
        "A": 1,
        "B": 2,
    }
    assert collect_as_dict(star.fact_order_items, "feed_seq", "item_key") == {
        1: 1,
        3: 2,
        4: 3,
    }


def test_order_fields_use_first_non_null_line_value(built):
    order = collect_by_key(built[0].fact_orders, "order_id")["B"]
    assert (
        order.customer_key,
        order.date_key,
        order.channel_key,
        order.order_status,
    ) == (1, 20250615, 1, "Completed")
    assert (order.payment_method, order.shipping_cost, order.is_returned) == (
        "Cash",
        Decimal("4.99"),
        1,
    )
    assert (order.net_amount, order.gross_margin, order.item_count) == (40, 24, 2)


def test_orphan_rows_flag_each_unmatched_dimension(built):
    flags = {
        key: tuple(row)[-4:]
        for key, row in collect_by_key(built[1], "order_id").items()
    }
    assert flags == {"A": (False, True, False, False), "C": (True, False, True, True)}
