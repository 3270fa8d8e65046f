"""Build the order and order item fact tables by resolving dimension keys and aggregating lines into orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import all_not_null, alias_all
from tillhouse.functions.numbers import to_money, sum_money_where
from tillhouse.functions.times import date_key, year_month
from tillhouse.operators.lookup import Traffic, lookup_join
from tillhouse.operators.ordering import (
    number_range_partitioned_rows,
    with_global_row_number,
)
from tillhouse.settings import CALENDAR, Period
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.clean import CleanTables, join_dimensions
from tillhouse.warehouse.dimensions import channel_key
from tillhouse.warehouse.lines import with_amounts

ITEM_COLUMNS = (
    "item_key",
    "feed_seq",
    "order_key",
    "order_id",
    "customer_key",
    "product_key",
    "date_key",
    "channel_key",
    "quantity",
    "unit_price",
    "unit_cost",
    "discount_percent",
    "gross_revenue",
    "discount_amount",
    "net_revenue",
    "cogs",
    "gross_profit",
    "order_status",
    "is_returned",
)
ORDER_COLUMNS = (
    "order_key",
    "order_id",
    "customer_key",
    "date_key",
    "channel_key",
    "order_timestamp",
    "order_status",
    "payment_method",
    "is_returned",
    "gross_amount",
    "discount_amount",
    "net_amount",
    "cogs_amount",
    "gross_margin",
    "item_count",
    "shipping_cost",
    "delivery_days",
)

_ORPHAN_COLUMNS = (
    "feed_seq",
    "order_id",
    "customer_id",
    "product_id",
    "channel",
    "order_date",
    "net_revenue",
)
_DIMENSIONS = ("customer", "product", "channel", "date")
_REQUIRED_ORDER_COLUMNS = (
    "customer_key",
    "date_key",
    "channel_key",
    "order_timestamp",
    "order_status",
)
_NULLABLE_ORDER_COLUMNS = ("payment_method", "shipping_cost", "delivery_days")

# Order line columns that are only used by ``fact_orders``.
ORDER_ONLY_COLUMNS = ("order_timestamp", *_NULLABLE_ORDER_COLUMNS)

# These are derived from a line's quantity, price, discount and cost, and are cheaper to recompute than to shuffle.
_AMOUNT_COLUMNS = (
    "gross_revenue",
    "discount_amount",
    "net_revenue",
    "cogs",
    "gross_profit",
)
_REALIZED_COLUMNS = ("realized_net_revenue", "realized_cogs", "realized_gross_margin")
_NATURAL_KEY_COLUMNS = ("customer_id", "product_id", "channel", "order_date")


def with_dimension_keys(
    clean_tables: CleanTables,
    calendar: Period = CALENDAR,
    customer_keys: DataFrame | None = None,
    product_keys: DataFrame | None = None,
    whole: bool = False,
) -> DataFrame:
    """Add the four dimension keys (null if unmatched), gross profit and the return flag to each line.

    Surrogate keys are looked up in ``customer_keys`` and ``product_keys``. If either is omitted, the natural key
    is used for that dimension. See ``join_dimensions`` for ``whole``.
    """
    products, key_columns = None, {}
    if product_keys is None:
        # Pricing already joined the products and every valid product has a cost, so a non-null cost means a match.
        key_columns["product_key"] = F.when(
            F.col("unit_cost").isNotNull(), F.col("product_id")
        )
    else:
        products = product_keys.select("product_id", "product_key")
    if customer_keys is None:
        customers = clean_tables.customers.select(
            "customer_id", F.lit(True).alias("is_known")
        )
        key_columns["customer_key"] = F.when(F.col("is_known"), F.col("customer_id"))
    else:
        customers = customer_keys.select("customer_id", "customer_key")
    derived_columns = {
        **key_columns,
        "channel_key": channel_key(),
        "date_key": F.when(
            F.col("order_date").between(*calendar), date_key("order_date")
        ),
        "gross_profit": _gross_profit(),
        "is_returned": F.col("is_return").cast("int"),
    }
    keyed_lines = join_dimensions(
        clean_tables, customers, products, whole=whole
    ).withColumns(derived_columns)
    return keyed_lines.drop("is_known", "is_return", *_REALIZED_COLUMNS)


def filter_loadable_lines(keyed_lines: DataFrame) -> DataFrame:
    """Return the lines that have all four dimension keys."""
    return keyed_lines.filter(has_all_dimension_keys())


def filter_orphan_lines(keyed_lines: DataFrame) -> DataFrame:
    """Return the lines that would violate a foreign key, with a flag for each unmatched dimension."""
    flags = (
        F.col(f"{dimension}_key").isNull().alias(f"unknown_{dimension}")
        for dimension in _DIMENSIONS
    )
    return keyed_lines.filter(~has_all_dimension_keys()).select(
        *_ORPHAN_COLUMNS, *flags
    )


def assign_item_keys(keyed_lines: DataFrame) -> DataFrame:
    """Assign a sequential ``item_key`` in load order and materialize the lines for the fact and orphan outputs.

    Orphans sort last, so filtering them out leaves no gaps in the keys. Only orphans retain their natural keys.
    """
    natural_keys = {
        name: F.when(~has_all_dimension_keys(), F.col(name))
        for name in _NATURAL_KEY_COLUMNS
    }
    pruned_df = keyed_lines.drop(*_AMOUNT_COLUMNS, "order_year_month").withColumns(
        natural_keys
    )
    return _with_amounts(
        with_global_row_number(
            pruned_df, [~has_all_dimension_keys(), "feed_seq"], "item_key", compact=True
        )
    )


def fact_orders(loadable_lines: DataFrame) -> DataFrame:
    """Build the order fact table, with sequential surrogate keys ordered by ``order_id``."""
    return with_global_row_number(
        roll_up_orders(loadable_lines), ["order_id"], "order_key"
    ).select(*ORDER_COLUMNS)


def fact_order_items(
    numbered_lines: DataFrame, orders: DataFrame | None = None
) -> DataFrame:
    """Build the order item fact table from the output of ``assign_item_keys``.

    Pass the output of ``fact_orders`` as ``orders``, if available, to avoid recomputing the order keys.
    """
    loadable_lines = filter_loadable_lines(numbered_lines)
    if orders is None:
        orders = with_global_row_number(
            loadable_lines.select("order_id").distinct(), ["order_id"], "order_key"
        )
    joined_df = lookup_join(
        loadable_lines.drop(*_AMOUNT_COLUMNS),
        orders.select("order_id", "order_key"),
        "order_id",
    )
    return _with_amounts(joined_df).select(*ITEM_COLUMNS)


def build_fact_tables(
    numbered_lines: DataFrame, traffic: Traffic
) -> tuple[DataFrame, DataFrame]:
    """Build and materialize ``fact_orders`` and ``fact_order_items`` from the output of ``assign_item_keys``.

    A single shuffle, range-partitioned by ``order_id``, aggregates the orders, assigns their keys and propagates
    those keys to the items. A hot order's items would not fit in one row, so if there is one, the lines are
    partially aggregated before the shuffle and the items get their order key through a join.
    """
    loadable_lines = filter_loadable_lines(numbered_lines)
    if traffic.hot_keys("order_id"):
        orders = fact_orders(loadable_lines)
        return orders, materialize(
            fact_order_items(numbered_lines, orders), compact=True
        )

    item_fields = [
        name
        for name in ITEM_COLUMNS
        if name not in ("order_key", "order_id", *_AMOUNT_COLUMNS)
    ]
    partitioned_df = _with_amounts(
        loadable_lines.drop(*_AMOUNT_COLUMNS).repartitionByRange(
            traffic.partitions(), "order_id"
        )
    )
    aggregated_df = roll_up_orders(
        partitioned_df, items=F.collect_list(F.struct(*item_fields))
    )
    orders = number_range_partitioned_rows(
        aggregated_df, ["order_id"], "order_key", compact=True
    )
    items = _with_amounts(orders.select("order_key", "order_id", F.inline("items")))
    return orders.select(*ORDER_COLUMNS), items.select(*ITEM_COLUMNS)


def roll_up_orders(lines: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Aggregate keyed lines or fact items to one row per order, with any ``extra_aggs`` but no ``order_key``.

    Order-level fields repeat on every line and can conflict, so the first non-null value in load order is used.
    Amounts are summed over all lines, regardless of line status.
    """
    header_aggs = [
        F.min_by(name, "feed_seq").alias(name)
        for name in _REQUIRED_ORDER_COLUMNS
        if name in lines.columns
    ]
    for name in (name for name in _NULLABLE_ORDER_COLUMNS if name in lines.columns):
        header_aggs.append(
            F.min_by(name, F.when(F.col(name).isNotNull(), F.col("feed_seq"))).alias(
                name
            )
        )
    measure_aggs = alias_all(
        is_returned=F.max("is_returned"),
        gross_amount=sum_money_where("gross_revenue"),
        discount_amount=sum_money_where("discount_amount"),
        net_amount=sum_money_where("net_revenue"),
        cogs_amount=sum_money_where("cogs"),
        gross_margin=to_money(sum_money_where("net_revenue") - sum_money_where("cogs")),
        item_count=F.sum("quantity"),
    )
    return lines.groupBy("order_id").agg(
        *header_aggs, *measure_aggs, *alias_all(**extra_aggs)
    )


def drop_derived_columns(keyed_lines: DataFrame) -> DataFrame:
    """Drop the columns that are cheaper to recompute than to shuffle."""
    return keyed_lines.drop(
        *_AMOUNT_COLUMNS, "order_date", "order_year_month", "is_return"
    )


def with_derived_columns(pruned_df: DataFrame) -> DataFrame:
    """Recompute the columns removed by ``drop_derived_columns``."""
    order_date = F.col("order_timestamp").cast("date")
    derived_columns = {
        "order_date": order_date,
        "order_year_month": year_month(order_date),
        "is_return": F.col("is_returned") == 1,
    }
    return _with_amounts(pruned_df).withColumns(derived_columns)


def has_all_dimension_keys() -> Column:
    """Return a condition that is true when all four dimension keys are non-null."""
    return all_not_null(*(f"{dimension}_key" for dimension in _DIMENSIONS))


def _with_amounts(lines: DataFrame) -> DataFrame:
    return (
        with_amounts(lines)
        .withColumn("gross_profit", _gross_profit())
        .drop(*_REALIZED_COLUMNS)
    )


def _gross_profit() -> Column:
    return to_money(F.col("net_revenue") - F.col("cogs"))
