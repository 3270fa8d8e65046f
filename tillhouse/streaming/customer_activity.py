"""Streaming job that maintains each customer's recency, frequency and spend."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.columns import is_completed, alias_all
from tillhouse.functions.numbers import MONEY_TYPE
from tillhouse.functions.text import hash_columns
from tillhouse.sources.batches import BatchStore, BatchTable
from tillhouse.sources.schemas import ORDER_FIELDS
from tillhouse.streaming import runtime
from tillhouse.warehouse.lines import valid_lines, with_order_time, with_revenue

ACTIVITY = BatchTable(
    "customer_activity",
    {
        "customer_id": "string",
        "first_order_timestamp": "timestamp_ntz",
        "last_order_timestamp": "timestamp_ntz",
        "frequency": "bigint",
        "total_net_spend": MONEY_TYPE,
    },
    key=["customer_id"],
)


def start(
    orders: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts the customers with new completed order lines in each micro-batch.

    Streaming does not support distinct aggregates, and a set of order ids per customer would grow without bound.
    Instead, each line is exploded into a line event and an order event, which are deduplicated so each counts once.
    """
    hashed_lines = orders.withColumn("line", hash_columns(ORDER_FIELDS))
    completed_lines = with_revenue(
        valid_lines(with_order_time(hashed_lines)).filter(is_completed())
    )
    events = completed_lines.withColumn(
        "is_order", F.explode(F.lit([False, True]))
    ).select(
        "customer_id",
        "order_id",
        "is_order",
        *(
            F.when(~F.col("is_order"), F.col(name)).alias(name)
            for name in ("line", "order_timestamp", "net_revenue")
        ),
    )
    write_batch = runtime.make_aggregating_writer(
        ACTIVITY,
        _to_activity_updates,
        first_order_timestamp=F.min("first_order_timestamp"),
        last_order_timestamp=F.max("last_order_timestamp"),
    )
    return runtime.start(
        runtime.deduplicate_stream(events), folder, write_batch, trigger_interval
    )


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current activity metrics for every customer."""
    return BatchStore(spark, folder).read(ACTIVITY)


def _to_activity_updates(events: DataFrame) -> DataFrame:
    return events.select(
        "customer_id",
        *alias_all(
            first_order_timestamp="order_timestamp",
            last_order_timestamp="order_timestamp",
            frequency=F.col("is_order").cast("int"),
            total_net_spend="net_revenue",
        ),
    )
