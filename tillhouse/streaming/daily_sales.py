"""Streaming job that aggregates sales by order date and channel."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.columns import is_false_or_null, alias_all
from tillhouse.functions.numbers import MONEY_TYPE
from tillhouse.functions.text import fill_unknown
from tillhouse.functions.times import parse_timestamp
from tillhouse.sources.batches import BatchStore, BatchTable
from tillhouse.sources.schemas import LANDED_SCHEMAS, ORDER_FIELDS
from tillhouse.streaming import runtime
from tillhouse.warehouse.lines import valid_lines, with_order_time, with_revenue

ALLOWED_LATENESS = timedelta(hours=72)

DAILY_SALES = BatchTable(
    "daily_sales",
    {
        "order_date": "date",
        "channel": "string",
        "line_count": "bigint",
        "return_lines": "bigint",
        "gross_revenue": MONEY_TYPE,
        "discounts": MONEY_TYPE,
        "net_revenue": MONEY_TYPE,
    },
    key=["order_date", "channel"],
)
LATE_ROWS = BatchTable("rows", LANDED_SCHEMAS["orders"])


def start(
    orders: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
    allowed_lateness: timedelta = ALLOWED_LATENESS,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start one query that updates the daily totals and one that writes late rows to ``late/``.

    Lateness is based on each row's arrival time rather than a watermark, so batch boundaries cannot affect the totals.
    """
    is_late = F.col("received_at") > parse_timestamp("order_timestamp") + F.lit(
        allowed_lateness
    )
    on_time_df = runtime.deduplicate_stream(
        orders.filter(is_false_or_null(is_late)).select(*ORDER_FIELDS)
    )
    return (
        runtime.start(
            on_time_df,
            folder,
            runtime.make_aggregating_writer(DAILY_SALES, _to_sales_updates),
            trigger_interval,
        ),
        runtime.start(
            orders.filter(is_late),
            f"{folder}/late",
            runtime.make_table_writer(LATE_ROWS),
            trigger_interval,
        ),
    )


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current daily sales totals."""
    return BatchStore(spark, folder).read(DAILY_SALES)


def read_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw rows that arrived too late to be included in the totals."""
    return BatchStore(spark, f"{folder}/late").read(LATE_ROWS)


def _to_sales_updates(batch_df: DataFrame) -> DataFrame:
    return with_revenue(valid_lines(with_order_time(batch_df))).select(
        "order_date",
        *alias_all(
            channel=fill_unknown("channel"),
            line_count=F.lit(1),
            return_lines=F.col("is_return").cast("int"),
            gross_revenue="gross_revenue",
            discounts="discount_amount",
            net_revenue="realized_net_revenue",
        ),
    )
