"""Test that streaming jobs match the batch result regardless of micro-batch boundaries and restarts."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import make_landed_table, make_order_line
from tillhouse.sources import files
from tillhouse.streaming import daily_sales, reengagement, runtime


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "job")


@pytest.fixture
def inbox(tmp_path) -> Path:
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def stream_with_stops(spark, odd_dir, inbox):
    """Return a runner that streams the edge-case orders as three files, restarting after injected failures.

    One micro-batch fails just before its commit marker is written, and another just after.
    """
    orders = pq.read_table(f"{odd_dir}/raw_orders.parquet")
    write_marker = files.write_text

    def fail_before_commit(*_):
        raise InterruptedError

    def fail_after_commit(*args):
        write_marker(*args)
        raise InterruptedError

    def run(start_job):
        for part, fault in enumerate((fail_before_commit, fail_after_commit, None)):
            pq.write_table(
                orders.take(list(range(part, orders.num_rows, 3))),
                inbox / f"{part}.parquet",
            )
            if fault is not None:
                with pytest.MonkeyPatch.context() as patch, pytest.raises(
                    StreamingQueryException
                ):
                    patch.setattr(files, "write_text", fault)
                    runtime.await_queries(
                        *start_job(runtime.read_order_stream(spark, str(inbox)))
                    )
            runtime.await_queries(
                *start_job(runtime.read_order_stream(spark, str(inbox)))
            )

    return run


def test_only_rows_exceeding_allowed_lateness_go_to_late_output(spark, inbox, folder):
    received_at = datetime(2025, 6, 18, 12)
    event_times = {
        "on time": "2025-06-15 12:00:00",
        "late": "2025-06-15 11:59:59",
        "invalid": "long ago",
    }
    rows = [
        make_order_line(order_id, at, received_at=received_at)
        for order_id, at in event_times.items()
    ]
    pq.write_table(make_landed_table("orders", rows), inbox / "a.parquet")
    runtime.await_queries(
        *daily_sales.start(runtime.read_order_stream(spark, str(inbox)), folder)
    )
    assert [
        row.order_id for row in daily_sales.read_late_rows(spark, folder).collect()
    ] == ["late"]
    assert [row.line_count for row in daily_sales.read(spark, folder).collect()] == [1]


def test_late_purchase_retracts_reengagement_trigger_in_running_stream(
    spark, inbox, folder, tmp_path
):
    query = reengagement.start(
        runtime.read_order_stream(spark, str(inbox), files_per_batch=1),
        folder,
        "1 second",
    )

    def ingest_and_get_triggers(name, *event_times):
        pq.write_table(
            make_landed_table("orders", [make_order_line(at=at) for at in event_times]),
            tmp_path / name,
        )
        (tmp_path / name).rename(inbox / name)
        query.processAllAvailable()
        return [
            row.trigger_at
            for row in reengagement.read(spark, folder, datetime(2025, 4, 1)).collect()
        ]

    try:
        assert ingest_and_get_triggers(
            "a.parquet", "2025-01-01 00:00:00", "2025-03-01 00:00:00"
        ) == [datetime(2025, 2, 15)]
        assert ingest_and_get_triggers("b.parquet", "2025-02-15 00:00:00") == []
    finally:
        query.stop()
