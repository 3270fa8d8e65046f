"""Point-in-time customer features and the churn label.

History is every clean line at or before midnight on the cutoff date. Later lines affect only the label. Results have
one row per ``cutoff_date`` and customer with history, and all cutoffs are computed in a single pass.

One shuffle partitions the lines by customer, salting hot customers. A single aggregation then computes partial
aggregates within those partitions, so all later steps see one row per customer, or one per salt, channel and
payment method.
"""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import (
    ColumnOrName,
    is_false_or_null,
    is_completed,
    alias_all,
)
from tillhouse.functions.numbers import (
    to_money,
    sum_money_where,
    ratio,
    ratio_or_zero,
    sum_where,
)
from tillhouse.functions.times import (
    SECONDS_PER_DAY,
    days,
    timestamp_ntz_lit,
    seconds_between,
)
from tillhouse.operators.frames import union_all
from tillhouse.operators.lookup import Traffic, lookup_join
from tillhouse.settings import CANCELLED, CHURN_HORIZON_DAYS, FEATURE_CUTOFF
from tillhouse.warehouse.clean import CleanTables
from tillhouse.warehouse.lines import find_line_hot_keys

LABEL_COL = "churn_90d"

# The 24 model inputs.
NUMERIC_INPUTS = (
    "age",
    "tenure_days",
    "recency_days",
    "frequency",
    "total_net_spend",
    "avg_order_value",
    "max_order_value",
    "total_gross_profit",
    "total_items",
    "avg_items_per_order",
    "avg_discount_received",
    "return_rate",
    "cancellation_rate",
    "orders_last_30d",
    "orders_last_90d",
    "order_velocity_ratio",
    "distinct_categories",
    "gross_margin_ratio",
)
CATEGORICAL_INPUTS = (
    "region",
    "acquisition_channel",
    "loyalty_tier",
    "primary_channel",
    "primary_payment",
    "income_bracket",
)
MODEL_INPUTS = NUMERIC_INPUTS + CATEGORICAL_INPUTS

# Columns of the priced lines needed to compute the features.
LINE_COLUMNS = (
    "feed_seq",
    "order_id",
    "customer_id",
    "order_timestamp",
    "channel",
    "payment_method",
    "quantity",
    "discount_percent",
    "order_status",
    "is_return",
    "net_revenue",
    "realized_gross_margin",
    "category",
)

# Fallbacks for customers whose channel or payment method is null on every history line.
DEFAULT_CHANNEL = "Web"
DEFAULT_PAYMENT = "Credit Card"

_FEATURE_KEYS = ["cutoff_date", "customer_id"]
_DEMOGRAPHIC_COLUMNS = (
    "age",
    "income_bracket",
    "region",
    "acquisition_channel",
    "acquisition_date",
    "loyalty_tier",
)

# Either dates shared by all customers, or a DataFrame with a few ``cutoff_date`` rows per ``customer_id``.
Cutoffs = Sequence[date] | DataFrame


class _FeatureGroup(NamedTuple):
    """Partial aggregates over a subset of a customer's lines, and the final aggregates that merge them into features."""

    tallies: dict[str, Column]
    per_customer: dict[str, Column]


def churn_features(
    clean: CleanTables,
    cutoffs: Cutoffs = (FEATURE_CUTOFF,),
    horizon_days: int = CHURN_HORIZON_DAYS,
) -> DataFrame:
    """Compute the 24 model inputs and the label. Buyers missing from the customer table get null demographics."""
    spend_group = _spend_group()
    return_cancel_group = _return_cancel_group()
    groups = [
        _activity_group(),
        spend_group,
        return_cancel_group,
        _category_diversity_group(),
        _label_group(),
    ]
    aggregated_dfs = (
        _aggregate_with_modes(
            _partition_by_customer(lines, cutoffs, traffic, horizon_days),
            cutoffs,
            groups,
        )
        for lines, traffic in _split_hot_customers(
            _with_category(clean), cutoffs, clean.traffic
        )
    )
    return union_all(
        _with_tenure_and_recency(df, clean.customers) for df in aggregated_dfs
    ).select(
        *_FEATURE_KEYS,
        *_DEMOGRAPHIC_COLUMNS,
        "tenure_days",
        "recency_days",
        *(name for name in spend_group.per_customer if name != "gross_margin_ratio"),
        *return_cancel_group.per_customer,
        "orders_last_30d",
        "orders_last_90d",
        "order_velocity_ratio",
        "primary_channel",
        "primary_payment",
        "distinct_categories",
        "gross_margin_ratio",
        LABEL_COL,
    )


def model_inputs(clean: CleanTables, cutoffs: Cutoffs) -> DataFrame:
    """Compute ``churn_features`` without the label, ignoring all lines after each cutoff."""
    return churn_features(clean, cutoffs, horizon_days=0).drop(LABEL_COL)


def churn_labels(
    lines: DataFrame,
    cutoffs: Cutoffs = (FEATURE_CUTOFF,),
    horizon_days: int = CHURN_HORIZON_DAYS,
) -> DataFrame:
    """Label each customer with history: 1 if they complete no purchase within the horizon after the cutoff, else 0."""
    return (
        _explode_by_cutoff(
            _with_cutoffs(lines, cutoffs, horizon_days), cutoffs, horizon_days
        )
        .groupBy(*_FEATURE_KEYS)
        .agg(
            F.bool_or("in_history").alias("has_history"),
            (~F.bool_or(_is_horizon_purchase())).cast("int").alias(LABEL_COL),
        )
        .filter("has_history")
        .drop("has_history")
    )


def recency_velocity_features(
    lines: DataFrame,
    customers: DataFrame,
    cutoffs: Cutoffs = (FEATURE_CUTOFF,),
    traffic: Traffic | None = None,
) -> DataFrame:
    """Compute tenure, days since the last purchase, and the 30-day order rate relative to the 90-day rate."""
    activity_df = _aggregate_feature_group(
        _partition_by_customer(lines, cutoffs, traffic), cutoffs, _activity_group()
    )
    return _with_tenure_and_recency(activity_df, customers).select(
        *_FEATURE_KEYS,
        "tenure_days",
        "recency_days",
        "orders_last_30d",
        "orders_last_90d",
        "order_velocity_ratio",
    )


def spend_features(
    priced_lines: DataFrame,
    cutoffs: Cutoffs = (FEATURE_CUTOFF,),
    traffic: Traffic | None = None,
) -> DataFrame:
    """Aggregate orders, spend, profit, units and discounts of completed history. Means and the maximum are per line."""
    return _aggregate_feature_group(
        _partition_by_customer(priced_lines, cutoffs, traffic), cutoffs, _spend_group()
    )


def behaviour_features(
    clean: CleanTables, cutoffs: Cutoffs = (FEATURE_CUTOFF,)
) -> DataFrame:
    """Compute return and cancellation rates, the most frequent channel and payment method, and the category count."""
    return_cancel = _return_cancel_group()
    diversity = _category_diversity_group()
    df = _aggregate_with_modes(
        _partition_by_customer(_with_category(clean), cutoffs, clean.traffic),
        cutoffs,
        [return_cancel, diversity],
    )
    return df.select(
        *_FEATURE_KEYS,
        *return_cancel.per_customer,
        "primary_channel",
        "primary_payment",
        *diversity.per_customer,
    )


def validate_model_inputs(df: DataFrame) -> None:
    """Raise a ``ValueError`` listing any model input columns missing from ``df``."""
    missing = [name for name in MODEL_INPUTS if name not in df.columns]
    if missing:
        raise ValueError(f"The feature table lacks model inputs: {', '.join(missing)}")


def _with_category(clean: CleanTables) -> DataFrame:
    """Join the product category onto the lines, unless it was already added during pricing."""
    if "category" in clean.lines.columns:
        return clean.lines
    return lookup_join(
        clean.lines,
        clean.products.select("product_id", "category"),
        "product_id",
        traffic=clean.traffic,
    )


def _with_cutoffs(
    lines: DataFrame,
    cutoffs: Cutoffs,
    horizon_days: int,
    traffic: Traffic | None = None,
    salted_by: str | None = None,
) -> DataFrame:
    """Filter lines by the latest shared cutoff plus the horizon, or join per-customer cutoffs as ``own_cutoffs``.

    Neither case duplicates lines.
    """
    if not isinstance(cutoffs, DataFrame):
        return lines.filter(
            F.col("order_timestamp")
            <= timestamp_ntz_lit(max(cutoffs)) + days(horizon_days)
        )
    customer_cutoffs = cutoffs.groupBy("customer_id").agg(
        F.collect_set("cutoff_date").alias("own_cutoffs")
    )
    if traffic and not traffic.hot_keys("customer_id"):
        return lines.join(customer_cutoffs, "customer_id")
    return lookup_join(
        lines,
        customer_cutoffs,
        "customer_id",
        "inner",
        traffic=traffic,
        salted_by=salted_by,
    )


def _explode_by_cutoff(
    lines: DataFrame, cutoffs: Cutoffs, horizon_days: int
) -> DataFrame:
    """Explode each line into one row per cutoff whose history or horizon contains it."""
    if isinstance(cutoffs, DataFrame):
        cutoff = F.explode("own_cutoffs")
    else:
        cutoff = (
            F.lit(cutoffs[0])
            if len(cutoffs) == 1
            else F.explode(F.lit(sorted(set(cutoffs))))
        )
    return (
        lines.withColumn("cutoff_date", cutoff)
        .filter(F.col("order_timestamp") <= _cutoff_timestamp() + days(horizon_days))
        .withColumn("in_history", F.col("order_timestamp") <= _cutoff_timestamp())
    )


def _estimate_fanout(cutoffs: Cutoffs) -> float:
    """Estimate rows per line after ``_explode_by_cutoff``: the oldest lines match every cutoff, the newest only one."""
    return 2 if isinstance(cutoffs, DataFrame) else (len(cutoffs) + 1) / 2


def _split_hot_customers(
    lines: DataFrame, cutoffs: Cutoffs, traffic: Traffic
) -> list[tuple[DataFrame, Traffic]]:
    """Split lines into regular and hot customers, so only the hot customers' partial aggregates are reshuffled.

    With a single cutoff there are too few partial aggregates to justify a second scan.
    """
    hot_customers = list(traffic.hot_keys("customer_id"))
    if (
        not hot_customers
        or _estimate_fanout(cutoffs) == 1
        or traffic.hot_keys("order_id")
    ):
        return [(lines, traffic)]
    is_hot = F.col("customer_id").isin(hot_customers)
    return [
        (lines.filter(is_false_or_null(is_hot)), traffic.without_hot("customer_id")),
        (lines.filter(is_hot), traffic),
    ]


def _repartition_args(cutoffs: Cutoffs, traffic: Traffic) -> tuple[int | str, ...]:
    """Return the arguments to repartition by customer. Without salting, later aggregations and joins reuse this shuffle."""
    needs_salting = traffic.hot_keys("customer_id") or traffic.hot_keys("order_id")
    return (
        traffic.partitions(_estimate_fanout(cutoffs)),
        "customer_id",
        *(["part"] if needs_salting else []),
    )


def _partition_by_customer(
    lines: DataFrame, cutoffs: Cutoffs, traffic: Traffic | None, horizon_days: int = 0
) -> DataFrame:
    """Repartition lines by customer, explode them by cutoff, and flag one line per order as ``stands_for_order``.

    The flagged line is the order's latest completed line in history, or else any of its history lines, so counting
    flagged lines counts distinct orders. Hot customers are salted by order. Hot orders are salted too, so their line
    is selected by an aggregation, which combines map-side, instead of the window. ``is_split`` flags customers whose
    lines may span several salts (the ``part`` column).
    """
    traffic = traffic or find_line_hot_keys(lines)
    repartition_args = _repartition_args(cutoffs, traffic)
    order_keys = ("customer_id", "order_id", "cutoff_date")
    hot_orders = list(traffic.hot_keys("order_id"))
    sort_keys = {
        "in_history": F.col("in_history"),
        "is_purchase": _is_history_purchase(),
        "time": F.col("order_timestamp"),
    }
    is_top_line = (
        F.row_number().over(
            Window.partitionBy(*order_keys, "part").orderBy(
                *map(F.desc, sort_keys.values())
            )
        )
        == 1
    )
    if hot_orders:
        lines = _with_cutoffs(lines, cutoffs, horizon_days, traffic)
        is_hot = F.col("order_id").isin(hot_orders)
        top_feed_seq = F.max_by(
            "feed_seq", F.struct(*alias_all(**sort_keys), "feed_seq")
        ).alias("feed_seq")
        top_lines = (
            _explode_by_cutoff(lines.filter(is_hot), cutoffs, horizon_days)
            .groupBy(*order_keys)
            .agg(top_feed_seq)
        )
        top_lines = top_lines.groupBy("feed_seq").agg(
            F.collect_set("cutoff_date").alias("picked_for")
        )
        lines = lines.join(top_lines, "feed_seq", "left")
        is_top_line = F.when(
            is_hot, F.array_contains("picked_for", F.col("cutoff_date"))
        ).otherwise(is_top_line)
        salt = F.xxhash64(
            traffic.salt("customer_id", "order_id"),
            traffic.salt("order_id", "feed_seq"),
        )
        partitioned_df = lines.withColumn("part", salt).repartition(*repartition_args)
    else:
        partitioned_df = lines.withColumn(
            "part", traffic.salt("customer_id", "order_id")
        ).repartition(*repartition_args)
        partitioned_df = _with_cutoffs(
            partitioned_df, cutoffs, horizon_days, traffic, salted_by="part"
        )

    is_split = F.lit(bool(hot_orders)) | (traffic.salts("customer_id") > 1)
    return _explode_by_cutoff(partitioned_df, cutoffs, horizon_days).withColumns(
        {"stands_for_order": is_top_line, "is_split": is_split}
    )


def _grouping_keys(cutoffs: Cutoffs) -> list[ColumnOrName]:
    """Return ``_FEATURE_KEYS`` for ``groupBy``. A literal cutoff keeps results partitioned by customer for later joins."""
    is_constant = not isinstance(cutoffs, DataFrame) and len(cutoffs) == 1
    return (
        [F.lit(cutoffs[0]).alias("cutoff_date"), "customer_id"]
        if is_constant
        else _FEATURE_KEYS
    )


def _aggregate_feature_group(
    lines: DataFrame, cutoffs: Cutoffs, group: _FeatureGroup
) -> DataFrame:
    """Aggregate the features of one group. ``lines`` must contain only history lines."""
    keys = _grouping_keys(cutoffs)
    return (
        lines.groupBy(*keys)
        .agg(*alias_all(**group.tallies))
        .groupBy(*keys)
        .agg(*alias_all(**group.per_customer))
    )


def _aggregate_with_modes(
    lines: DataFrame, cutoffs: Cutoffs, groups: list[_FeatureGroup]
) -> DataFrame:
    """Aggregate the groups' features and the most frequent channel and payment method in history.

    Ties go to the lowest value. Unsalted customers are fully aggregated within their partition. For salted customers,
    each (channel, payment method) pair is exploded into two rows: one counts toward the channel and carries the
    partial aggregates, and the other counts toward the payment method.
    """
    keys = _grouping_keys(cutoffs)
    partial_aggs = {
        name: expr for group in groups for name, expr in group.tallies.items()
    }
    is_split = F.col("is_split")
    mode_cols = ["channel", "payment_method"]
    split_keys = (
        F.when(is_split, F.col(col_name)).alias(f"split_{col_name}")
        for col_name in mode_cols
    )
    modes = {
        col_name: F.mode(
            F.when(F.col("in_history"), F.col(col_name)), deterministic=True
        )
        for col_name in mode_cols
    }
    partial_df = lines.groupBy(*keys, "part", "is_split", *split_keys).agg(
        *alias_all(
            uses=F.count_if("in_history"),
            tallies=F.struct(*alias_all(**partial_aggs)),
            **modes,
        )
    )
    count_target = F.explode(
        F.when(is_split, F.lit(mode_cols)).otherwise(F.lit(["both"]))
    )
    is_channel_row, is_payment_row = (
        F.col("counts_for").isin(col_name, "both") for col_name in mode_cols
    )
    exploded_df = partial_df.withColumn("counts_for", count_target).withColumns(
        {
            "channel": F.when(is_channel_row, F.col("channel")),
            "tallies": F.when(is_channel_row, F.col("tallies")),
            "payment_method": F.when(is_payment_row, F.col("payment_method")),
        }
    )
    merge_aggs = (
        _MERGE_FUNCTIONS.get(name, F.sum)(f"tallies.{name}").alias(name)
        for name in partial_aggs
    )
    merged_df = exploded_df.groupBy(*keys, *mode_cols).agg(
        F.sum("uses").alias("uses"), *merge_aggs
    )

    def most_frequent(col_name: str, default: str) -> Column:
        is_used = F.col(col_name).isNotNull() & (F.col("uses") > 0)
        return F.coalesce(
            F.min(F.when(is_used, F.struct(-F.col("uses"), col_name)))[col_name],
            F.lit(default),
        )

    feature_aggs = alias_all(
        **{
            name: feature
            for group in groups
            for name, feature in group.per_customer.items()
        },
        primary_channel=most_frequent("channel", DEFAULT_CHANNEL),
        primary_payment=most_frequent("payment_method", DEFAULT_PAYMENT),
        has_history=F.max("uses") > 0,
    )
    return (
        merged_df.groupBy(*keys)
        .agg(*feature_aggs)
        .filter("has_history")
        .drop("has_history")
    )


def _union_sets(sets: ColumnOrName) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(F.sort_array(sets))))


# Merge functions for non-additive partial aggregates. All others are summed.
_MERGE_FUNCTIONS = {
    "buys_again": F.max,
    "bought_at": F.max,
    "largest": F.max,
    "categories": _union_sets,
}


def _count_orders(condition: Column) -> Column:
    return F.count_if(F.col("stands_for_order") & condition)


def _label_group() -> _FeatureGroup:
    return _FeatureGroup(
        {"buys_again": F.bool_or(_is_horizon_purchase())},
        {LABEL_COL: (~F.bool_or("buys_again")).cast("int")},
    )


def _activity_group() -> _FeatureGroup:
    def count_recent_orders(lookback_days: int) -> Column:
        return _count_orders(
            _is_history_purchase()
            & (F.col("order_timestamp") >= _cutoff_timestamp() - days(lookback_days))
        )

    orders_30d = F.sum("within_30")
    orders_90d = F.sum("within_90")
    return _FeatureGroup(
        {
            "bought_at": F.max(
                F.when(_is_history_purchase(), F.col("order_timestamp"))
            ),
            "within_30": count_recent_orders(30),
            "within_90": count_recent_orders(90),
        },
        {
            "last_bought_at": F.max("bought_at"),
            "orders_last_30d": orders_30d,
            "orders_last_90d": orders_90d,
            "order_velocity_ratio": orders_30d / (orders_90d / 3 + 0.1),
        },
    )


def _spend_group() -> _FeatureGroup:
    """Define the spend features. Customers with no completed lines default to one order, one unit and zero spend."""
    is_purchase = _is_history_purchase()
    line_count = F.sum("lines")
    total_spend = sum_money_where("spend")
    total_profit = sum_money_where("profit")
    return _FeatureGroup(
        {
            "purchases": _count_orders(is_purchase),
            "lines": F.count_if(is_purchase),
            "units": sum_where("quantity", is_purchase),
            "spend": sum_money_where("net_revenue", is_purchase),
            "profit": sum_money_where("realized_gross_margin", is_purchase),
            "largest": F.max(F.when(is_purchase, F.col("net_revenue"))),
            "discounts": sum_where("discount_percent", is_purchase),
        },
        {
            "frequency": F.greatest(F.sum("purchases"), F.lit(1)),
            "total_net_spend": total_spend,
            "avg_order_value": ratio_or_zero(total_spend, line_count),
            "max_order_value": to_money(F.coalesce(F.max("largest"), F.lit(0))),
            "total_gross_profit": total_profit,
            "total_items": F.greatest(F.sum("units"), F.lit(1)),
            "avg_items_per_order": F.coalesce(
                ratio(F.sum("units"), line_count), F.lit(1.0)
            ),
            "avg_discount_received": ratio_or_zero(F.sum("discounts"), line_count),
            "gross_margin_ratio": ratio_or_zero(total_profit, total_spend),
        },
    )


def _return_cancel_group() -> _FeatureGroup:
    """Define the return and cancellation rates. Both divide line counts by order counts, so they can exceed 1."""
    in_history = F.col("in_history")
    return _FeatureGroup(
        {
            "orders": _count_orders(in_history),
            "returned_lines": F.count_if(in_history & F.col("is_return")),
            "cancelled_lines": F.count_if(
                in_history & (F.col("order_status") == CANCELLED)
            ),
        },
        {
            "return_rate": ratio(F.sum("returned_lines"), F.sum("orders")),
            "cancellation_rate": ratio(F.sum("cancelled_lines"), F.sum("orders")),
        },
    )


def _category_diversity_group() -> _FeatureGroup:
    """Define the distinct category count. Each collected set is bounded by the number of categories in the catalog."""
    return _FeatureGroup(
        {"categories": F.collect_set(F.when(F.col("in_history"), F.col("category")))},
        {"distinct_categories": F.size(_union_sets("categories")).cast("bigint")},
    )


def _with_tenure_and_recency(activity_df: DataFrame, customers: DataFrame) -> DataFrame:
    """Add demographics, tenure and recency. Recency falls back to tenure for customers with no completed purchase."""
    tenure = F.datediff("cutoff_date", "acquisition_date")
    recency = seconds_between("last_bought_at", _cutoff_timestamp()) / SECONDS_PER_DAY
    return activity_df.join(
        customers.select("customer_id", *_DEMOGRAPHIC_COLUMNS), "customer_id", "left"
    ).withColumns(
        {
            "tenure_days": tenure,
            "recency_days": F.coalesce(recency, tenure.cast("double")),
        }
    )


def _cutoff_timestamp() -> Column:
    return F.col("cutoff_date").cast("timestamp_ntz")


def _is_history_purchase() -> Column:
    return F.col("in_history") & is_completed()


def _is_horizon_purchase() -> Column:
    return ~F.col("in_history") & is_completed()
