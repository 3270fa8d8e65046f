"""Tests for point-in-time features, feature preprocessing and the stratified split."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    collect_by_key,
    make_clean_tables,
    make_customer,
    make_order_line,
    collect_as_dict,
)
from tests.comparison import assert_same_rows
from tillhouse.churn.features import LABEL_COL, churn_features, churn_labels
from tillhouse.queries import features as queries
from tillhouse.queries import inputs
from tillhouse.sources.scratch import materialize

HISTORY = [
    *(
        make_order_line(
            "R", customer_id="returner", order_status="Returned", quantity=units
        )
        for units in (1, 2, 3)
    ),
    make_order_line("E", "2025-09-01 00:00:00", customer_id="edge"),
    make_order_line("T1", customer_id="torn", channel="Web", payment_method=None),
    make_order_line("T2", customer_id="torn", channel="In-Store", payment_method=None),
    make_order_line("S", customer_id="stranger", order_status="Cancelled"),
]
CUSTOMERS = [
    make_customer(customer_id, acquisition_date="2025-06-01")
    for customer_id in ("returner", "edge", "torn")
]


@pytest.fixture(scope="module")
def odd_features(spark, odd_dir):
    return materialize(inputs.load_features(spark, odd_dir))


def test_label_window_excludes_cutoff_and_includes_end(spark):
    next_order_times = {
        "at cutoff": "2025-10-01 00:00:00",
        "at end": "2025-12-30 00:00:00",
        "after": "2025-12-30 00:00:01",
    }
    lines = [
        make_order_line(at=timestamp, customer_id=customer_id)
        for customer_id, next_time in next_order_times.items()
        for timestamp in ("2025-01-01 00:00:00", next_time)
    ]
    lines.append(make_order_line(at="2025-10-01 00:00:01", customer_id="too new"))
    labels_df = churn_labels(make_clean_tables(spark, lines).lines)
    assert collect_as_dict(labels_df, "customer_id", LABEL_COL) == {
        "at cutoff": 1,
        "at end": 0,
        "after": 1,
    }


def test_features_for_edge_case_customers(spark):
    rows_by_id = collect_by_key(
        churn_features(make_clean_tables(spark, HISTORY, CUSTOMERS)), "customer_id"
    )
    returns_only, boundary, tied, unmatched = (
        rows_by_id[customer_id]
        for customer_id in ("returner", "edge", "torn", "stranger")
    )
    assert (
        returns_only.return_rate,
        returns_only.frequency,
        returns_only.total_net_spend,
        returns_only.recency_days,
    ) == (3, 1, 0, 122)
    assert (
        boundary.orders_last_30d,
        boundary.orders_last_90d,
        round(boundary.order_velocity_ratio, 4),
    ) == (1, 1, 2.3077)
    assert (tied.primary_channel, tied.primary_payment) == ("In-Store", "Credit Card")
    assert (unmatched.region, unmatched.recency_days, unmatched.cancellation_rate) == (
        None,
        None,
        1,
    )


def test_lines_after_cutoff_change_only_the_label(spark):
    post_cutoff_overrides = {
        "order_timestamp": "2025-10-01 00:00:01",
        "order_status": "Completed",
        "channel": "APP",
    }
    future_lines = [row | post_cutoff_overrides for row in HISTORY]
    before_df, after_df = (
        churn_features(make_clean_tables(spark, lines, CUSTOMERS))
        for lines in (HISTORY, HISTORY + future_lines)
    )
    assert_same_rows(after_df, before_df.withColumn(LABEL_COL, 1 - F.col(LABEL_COL)))


def test_hot_order_of_hot_customer_is_counted_once(strained_spark):
    bulk_order_lines = [
        make_order_line(
            "bulk", f"2025-09-{1 + units % 20:02d} 10:00:00", quantity=units
        )
        for units in range(1, 41)
    ]
    single_line_orders = [
        make_order_line(f"O{i}", channel="APP", payment_method=f"note {i % 7}")
        for i in range(50)
    ]
    (row,) = churn_features(
        make_clean_tables(strained_spark, bulk_order_lines + single_line_orders)
    ).collect()
    assert (row.frequency, row.orders_last_30d, row.total_items) == (51, 1, 870)
    assert (row.primary_channel, row.primary_payment) == ("Mobile App", "Gift Card")


def test_hot_and_regular_customers_get_same_primary_channel_and_payment(strained_spark):
    channel_payment_pairs = [
        ("Web", "Cash"),
        ("Web", "Voucher"),
        ("APP", "Voucher"),
        ("APP", None),
        (None, "Cash"),
        (None, None),
    ]
    lines = [
        make_order_line(
            f"{customer_id} {i}",
            customer_id=customer_id,
            channel=channel,
            payment_method=method,
        )
        for customer_id, repeats in (("hot", 20), ("ordinary", 1))
        for i, (channel, method) in enumerate(channel_payment_pairs * repeats)
    ]
    features_df = churn_features(make_clean_tables(strained_spark, lines)).select(
        "frequency", "primary_channel", "primary_payment"
    )
    assert sorted(features_df.collect()) == [
        (6, "Mobile App", "Cash"),
        (120, "Mobile App", "Cash"),
    ]


def test_cutoff_and_horizon_are_configurable(spark):
    lines_df = make_clean_tables(
        spark,
        [
            make_order_line("1", "2025-01-01 00:00:00"),
            make_order_line("2", "2025-02-15 00:00:00"),
        ],
    ).lines
    labels_df = churn_labels(
        lines_df,
        [date(2024, 12, 1), date(2025, 1, 1), date(2025, 2, 1)],
        horizon_days=30,
    )
    assert collect_as_dict(labels_df, "cutoff_date", LABEL_COL) == {
        date(2025, 1, 1): 1,
        date(2025, 2, 1): 0,
    }


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_stratified_split_preserves_class_proportions(spark, request, data):
    rows = queries.stratified_split(spark, request.getfixturevalue(data)).collect()
    train_rows = [row for row in rows if not row.is_holdout]
    assert all(
        row.fold is None and row.class_weight is None for row in rows if row.is_holdout
    )
    for label in (0, 1):
        class_size, class_train_rows = sum(row[LABEL_COL] == label for row in rows), [
            row for row in train_rows if row[LABEL_COL] == label
        ]
        assert abs(class_size - len(class_train_rows) - class_size / 5) < 1
        fold_sizes = Counter(row.fold for row in class_train_rows)
        assert (
            set(fold_sizes) == set(range(5))
            and max(fold_sizes.values()) - min(fold_sizes.values()) <= 1
        )
        assert sum(row.class_weight for row in class_train_rows) == pytest.approx(
            len(train_rows) / 2
        )
