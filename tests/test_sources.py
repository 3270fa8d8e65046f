"""Tests for CSV ingestion, Parquet and CSV round trips, and incremental batch loads."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.builders import collect_by_key
from tests.comparison import assert_same_rows
from tillhouse.operators.frames import create_small_table
from tillhouse.plans.intake import run_intake
from tillhouse.sources import csv_feeds, files, scratch, tables
from tillhouse.sources.feeds import read_feed, read_feeds


@pytest.fixture
def delivery(tmp_path):
    """Write two order files and one file for each other feed. The malformed lines are synthetic."""
    order_template = "O{},C1,2025-01-05 10:00:00,Web,{},P1,{},20.00,0,,Completed,3"
    quoted_line = order_template.format(1, '"a,""b"""', 1)
    malformed_line = order_template.format(9, "x", "two")
    contents = {
        "orders/b 50%+ü.csv": ["header", order_template.format(3, "Cash", 1)],
        "orders/a.csv": [
            "header",
            quoted_line,
            "",
            malformed_line,
            order_template.format(2, "", 1),
        ],
        "raw_products.csv": [
            "\ufeffheader",
            "P1,Kettle,Kitchen,Pans,20.00,8.00,4.0",
            "too,few",
        ],
        "customers/c.csv": [
            "header",
            "C1,Ona,Verlin,ona@shop.example,34.0,,Coast,Radio,2024-01-01,Gold",
        ],
    }
    for name, lines in contents.items():
        path = tmp_path / "delivery" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\r\n".join(lines) + "\r\n", encoding="utf-8")
    return str(tmp_path / "delivery")


def test_intake_loads_files_in_order_and_quarantines_malformed_lines(
    spark, delivery, tmp_path
):
    landing_dir = str(tmp_path / "landing")
    run_intake(spark, delivery, landing_dir)
    log_by_file = collect_by_key(
        run_intake(spark, delivery, landing_dir, after_position=100), "file_name"
    )
    assert set(log_by_file) == {"a.csv", "b 50%+ü.csv", "raw_products.csv", "c.csv"}
    assert tuple(log_by_file["a.csv"]) == ("orders", "a.csv", 5, 2, 1, 2, 3)

    orders = read_feed(spark, landing_dir, "orders").orderBy("feed_seq").collect()
    assert [(row.order_id, row.payment_method) for row in orders] == [
        ("O1", 'a,"b"'),
        ("O2", None),
        ("O3", "Cash"),
    ]
    assert [row.feed_seq for row in orders] == [102, 105, 107]
    assert all(
        row.unit_price == Decimal("20.00") and row.received_at is not None
        for row in orders
    )
    malformed_by_feed = collect_by_key(
        tables.read_table(spark, landing_dir, "malformed_lines"), "feed_name"
    )
    assert tuple(malformed_by_feed["products"]) == (
        "products",
        "raw_products.csv",
        3,
        "too,few",
    )
    assert malformed_by_feed["orders"].line_no == 4


def test_reads_feeds_directly_from_csv(spark, delivery):
    feeds = read_feeds(spark, delivery)
    assert [df.count() for df in (feeds.products, feeds.customers, feeds.orders)] == [
        1,
        1,
        3,
    ]
    assert feeds.malformed_lines.count() == 2


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    (tmp_path / "orders").mkdir()
    for name, offset in (("a.csv", 0), ("b.csv", 1_000)):
        (tmp_path / "orders" / name).write_text(
            "".join(f"{offset + line_no}\n" for line_no in range(1, 1_001))
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    lines = csv_feeds.read_lines(session, str(tmp_path), "orders").collect()
    assert len(lines) == 2_000
    assert all(
        row.line_id == int(row.line_text)
        and row.line_no == (row.line_id - 1) % 1_000 + 1
        for row in lines
    )


def test_error_message_identifies_missing_input(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="orders feed"):
        read_feed(spark, str(tmp_path), "orders")
    with pytest.raises(FileNotFoundError, match="'lines'"):
        tables.read_table(spark, str(tmp_path), "lines")


def test_parquet_and_csv_round_trip_edge_case_strings(strained_spark, tmp_path):
    texts = [None, "", " ", " a ", '"', '""', "a,b"]
    texts += [
        "a\nb",
        "a\r\nb",
        "a\rb",
        "a\r",
        "\\",
        '\\"',
        "#a",
        "null",
        "語😀",
        "a\0b",
    ]
    rows = [
        (text, text, datetime(2025, 3, 9, 2, 30), Decimal("-0.10"), "x" * 50_000)
        for text in texts
    ]
    source_df = create_small_table(
        strained_spark,
        rows,
        "a string, b string, at timestamp_ntz, n decimal(12,2), long string",
    )
    source_df = source_df.select("a", "at", "n", "long", "b")
    for _ in range(2):
        stored_df = tables.write_table_and_csv(source_df, str(tmp_path), "awkward")
    assert_same_rows(stored_df, source_df)
    assert_same_rows(
        tables.read_csv(
            strained_spark, str(tmp_path), "awkward", dict(source_df.dtypes)
        ),
        source_df,
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    path, *_ = scratch.materialize(spark.range(3)).inputFiles()
    assert scratch.get_checkpoint_dir(spark).removeprefix("file:") in path


def test_release_deletes_only_scratch_tables(spark, tmp_path):
    stored_df = tables.write_table(spark.range(3), str(tmp_path), "kept")
    scratch_df = scratch.materialize(stored_df)
    path, *_ = scratch_df.inputFiles()
    scratch.release(scratch_df, stored_df)
    assert not files.exists(spark, path)
    assert stored_df.count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(cluster_session)
