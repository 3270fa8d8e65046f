"""Tests that deduplicating replayed rows keeps task size bounded, even when one row dominates the feed."""

from tests.builders import (
    make_clean_tables,
    make_feed_df,
    make_order_line,
    collect_as_dict,
)
from tillhouse.operators import lookup
from tillhouse.warehouse.clean import build_analytical_mart
from tillhouse.warehouse.lines import clean_lines


def test_partition_count_scales_with_input_size(spark, monkeypatch, capsys):
    monkeypatch.setattr(lookup, "_ROWS_PER_PARTITION", 20)
    lines_df = clean_lines(
        make_feed_df(
            spark, "orders", [make_order_line(str(i % 100)) for i in range(200)]
        )
    )
    lines_df.explain()
    plan = capsys.readouterr().out
    assert "Aggregate" not in plan[plan.index("Exchange") :]
    assert lines_df.rdd.getNumPartitions() == 10
    assert collect_as_dict(lines_df, "order_id", "feed_seq") == {
        str(i): i + 1 for i in range(100)
    }


def test_hot_row_duplicates_are_partially_aggregated_before_shuffle(spark, capsys):
    lines_df = clean_lines(
        make_feed_df(spark, "orders", [make_order_line("hot")] * 200)
    )
    lines_df.explain()
    plan = capsys.readouterr().out
    assert "Aggregate" in plan[plan.index("Exchange") :]
    assert collect_as_dict(lines_df, "order_id", "feed_seq") == {"hot": 1}


def test_timestamp_format_variants_stay_distinct_through_dimension_joins(
    strained_spark,
):
    timestamps = [
        "2025-06-15 12:00:00",
        "2025/06/15 12:00:00",
        "2025-06-15 12:00:01",
        "2025-06-15 12:00:00",
        "2025/06-15",
    ]
    lines = [
        make_order_line(str(i), timestamp)
        for i in range(30)
        for timestamp in timestamps
    ]
    mart_df = build_analytical_mart(make_clean_tables(strained_spark, lines)).filter(
        "order_id = '0'"
    )
    assert sorted(row.feed_seq for row in mart_df.collect()) == [1, 2, 3]
