"""Tests for physical plan properties that determine performance at scale."""

import re
from datetime import date

import pytest

from tillhouse.analytics.slicing import Slice, slice_star
from tillhouse.queries import dashboard, inputs, reports, retention
from tillhouse.settings import Period
from tillhouse.warehouse.star import build_star_view


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_order_line_shuffle_keys(plan: str) -> list[str]:
    """Return the first hash partitioning key of each shuffle whose input includes order_id."""
    return re.findall(
        r"\) Exchange\nInput .*order_id.*\nArguments: hashpartitioning\((\w+)", plan
    )


def test_features_join_products_once_and_shuffle_lines_three_times(
    strained_spark, sample_dir, plan_of
):
    plan = plan_of(inputs.load_features(strained_spark, sample_dir))
    assert get_order_line_shuffle_keys(plan) == [
        "order_id",
        "product_id",
        "customer_id",
    ]
    assert plan.count("raw_orders.parquet") == 1
    assert plan.index("<= 2025-12-30") < plan.index("hashpartitioning(order_id")


def test_sliced_kpis_join_each_dimension_once(strained_spark, sample_dir, plan_of):
    plan = plan_of(dashboard.sliced_kpis(strained_spark, sample_dir))
    assert get_order_line_shuffle_keys(plan) == [
        "order_id",
        "product_id",
        "customer_id",
        "order_id",
    ]
    assert plan.count("raw_orders.parquet") == 1


@pytest.mark.parametrize(
    "query",
    [reports.executive_scorecard, reports.margin_leakage, retention.activation_list],
    ids=lambda query: query.__name__,
)
def test_report_scans_orders_once_for_hot_keys_and_once_for_results(
    strained_spark, sample_dir, plan_of, monkeypatch, query
):
    dataframe_cls = type(strained_spark.range(1))
    plans = []
    original_write = dataframe_cls.write.fget
    original_collect = dataframe_cls.collect
    monkeypatch.setattr(
        dataframe_cls,
        "write",
        property(lambda df: plans.append(plan_of(df)) or original_write(df)),
    )
    monkeypatch.setattr(
        dataframe_cls,
        "collect",
        lambda df: plans.append(plan_of(df)) or original_collect(df),
    )
    combined_plans = plan_of(query(strained_spark, sample_dir)) + "".join(plans)
    assert combined_plans.count("raw_orders.parquet") == 2
    assert get_order_line_shuffle_keys(combined_plans).count("product_id") == 1


def test_date_filter_is_pushed_down_to_stored_fact_scan(spark, sample_dir, plan_of):
    star = build_star_view(inputs.load_clean_tables(spark, sample_dir), stored=True)
    april_star = slice_star(
        star, Slice(dates=Period(date(2025, 4, 1), date(2025, 4, 30)))
    )
    assert "GreaterThanOrEqual(date_key,20250401)" in plan_of(april_star.fact_orders)
