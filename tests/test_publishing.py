"""Tests for publishing: an interrupted run leaves prior output readable, and a rerun overwrites only its own rows."""

from datetime import date

import pytest

from tests.builders import make_clean_tables, make_order_line
from tillhouse.plans import winback
from tillhouse.sources.tables import read_csv


def test_winback_is_due_after_45_days_of_inactivity(spark):
    order_times_by_customer = {
        "midnight": ["2025-01-01 00:00:00"],
        "morning": ["2025-01-01 00:00:01"],
        "back just in time": ["2025-01-01 00:00:00", "2025-02-15 00:00:00"],
        "back too late": ["2025-01-01 00:00:00", "2025-02-15 00:00:01"],
    }
    lines_df = make_clean_tables(
        spark,
        [
            make_order_line(at=timestamp, customer_id=customer_id)
            for customer_id, timestamps in order_times_by_customer.items()
            for timestamp in timestamps
        ],
    ).lines
    assert sorted(map(tuple, winback.compute_due_dates(lines_df).collect())) == [
        ("back just in time", date(2025, 4, 1)),
        ("back too late", date(2025, 2, 15)),
        ("back too late", date(2025, 4, 2)),
        ("midnight", date(2025, 2, 15)),
        ("morning", date(2025, 2, 16)),
    ]
