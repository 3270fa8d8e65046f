"""Streaming job that maintains win-back triggers for inactive customers.

Purchases are bucketed into tumbling windows (spans) as long as the inactivity threshold. No gap within a span can
exceed the threshold, so the only state needed per customer is the first and last purchase of each span, regardless
of purchase frequency. Both values are unaffected by replays and out-of-order arrival.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.columns import is_false_or_null, is_completed, alias_all
from tillhouse.functions.times import days, timestamp_ntz_lit
from tillhouse.operators.frames import union_all
from tillhouse.settings import INACTIVITY_DAYS
from tillhouse.sources.batches import BatchStore, BatchTable
from tillhouse.streaming import runtime
from tillhouse.warehouse.lines import valid_lines, with_order_time

SPANS = BatchTable(
    "purchase_spans",
    {
        "customer_id": "string",
        "span": "bigint",
        "first_purchase_at": "timestamp_ntz",
        "last_purchase_at": "timestamp_ntz",
    },
    key=["customer_id", "span"],
)
TRIGGERS = BatchTable(
    "triggers",
    {
        "customer_id": "string",
        "last_purchase_at": "timestamp_ntz",
        "trigger_at": "timestamp_ntz",
        "next_purchase_at": "timestamp_ntz",
        "is_withdrawn": "boolean",
    },
    key=["customer_id", "last_purchase_at"],
)


def start(
    orders: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
    inactivity_days: int = INACTIVITY_DAYS,
) -> StreamingQuery:
    """Start a query that maintains ``triggers``. Each micro-batch upserts only new, changed or withdrawn triggers."""
    span = F.floor(F.unix_date("order_date") / inactivity_days).alias("span")
    spans = (
        valid_lines(with_order_time(orders))
        .filter(is_completed())
        .groupBy("customer_id", span)
        .agg(
            *alias_all(
                first_purchase_at=F.min("order_timestamp"),
                last_purchase_at=F.max("order_timestamp"),
            )
        )
    )

    def write_batch(store: BatchStore, batch_id: str, changed_spans: DataFrame) -> None:
        customer_ids = changed_spans.select("customer_id")
        unchanged_spans = store.read(SPANS, only=customer_ids).join(
            changed_spans, list(SPANS.key), "left_anti"
        )
        current_triggers = _compute_triggers(
            unchanged_spans.unionByName(changed_spans), inactivity_days
        )
        previous_triggers = store.read(TRIGGERS, only=customer_ids).filter(
            ~F.col("is_withdrawn")
        )
        store.write(
            TRIGGERS, batch_id, _diff_triggers(previous_triggers, current_triggers)
        )
        store.write(SPANS, batch_id, changed_spans)

    return runtime.start(spans, folder, write_batch, trigger_interval)


def read(spark: SparkSession, folder: str, as_of: datetime) -> DataFrame:
    """Read the active triggers that are due at or before ``as_of``."""
    triggers = BatchStore(spark, folder).read(TRIGGERS)
    return triggers.filter(
        ~F.col("is_withdrawn") & (F.col("trigger_at") <= timestamp_ntz_lit(as_of))
    ).drop("is_withdrawn")


def _compute_triggers(spans: DataFrame, inactivity_days: int) -> DataFrame:
    gaps = spans.select(
        "customer_id",
        "last_purchase_at",
        *alias_all(
            trigger_at=F.col("last_purchase_at") + days(inactivity_days),
            next_purchase_at=F.lead("first_purchase_at").over(
                Window.partitionBy("customer_id").orderBy("span")
            ),
        ),
    )
    return gaps.filter(
        is_false_or_null(F.col("next_purchase_at") <= F.col("trigger_at"))
    )


def _diff_triggers(
    previous_triggers: DataFrame, current_triggers: DataFrame
) -> DataFrame:
    """Return the triggers that are new, have a changed ``next_purchase_at``, or have been withdrawn."""
    is_withdrawn = F.col("is_withdrawn")
    combined_df = union_all(
        df.withColumn("is_withdrawn", F.lit(flag))
        for df, flag in ((previous_triggers, True), (current_triggers, False))
    )
    merged_df = combined_df.groupBy(*TRIGGERS.key, "trigger_at").agg(
        *alias_all(
            sides=F.count("*"),
            was_next=F.max(F.when(is_withdrawn, F.col("next_purchase_at"))),
            next_purchase_at=F.min_by("next_purchase_at", is_withdrawn),
            is_withdrawn=F.bool_and(is_withdrawn),
        )
    )
    return merged_df.filter(
        (F.col("sides") == 1) | ~F.col("was_next").eqNullSafe(F.col("next_purchase_at"))
    )
