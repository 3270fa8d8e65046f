"""Dashboard measures for any grouping of orders.

``by`` lists grouping columns from the order fact table or any dimension. Ratios are fractions, and 0 when
the denominator is zero.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import is_completed, alias_all
from tillhouse.functions.numbers import (
    to_money,
    sum_money_where,
    ratio,
    ratio_or_zero,
    sum_where,
)
from tillhouse.operators.lookup import lookup_join
from tillhouse.settings import ALL
from tillhouse.warehouse.star import Star

DASHBOARD_FILTERS = ("year_month", "channel_name", "loyalty_tier", "region")
DASHBOARD_MEASURES = (
    "net_revenue",
    "gross_profit",
    "gross_margin_rate",
    "total_orders",
    "completed_orders",
    "returned_orders",
    "average_order_value",
    "active_customers",
    "repeat_customers",
)
DRILL_DOWN_LEVELS = ("category", "region", "channel_name")


def revenue_measures(star: Star, by: Sequence[str] = ()) -> DataFrame:
    """Compute gross revenue and discounts for all orders, and net revenue, cost and profit for completed orders."""
    return (
        _pre_aggregate_orders(star, by)
        .groupBy(*by)
        .agg(*alias_all(**revenue_measure_exprs()))
    )


def order_measures(star: Star, by: Sequence[str] = ()) -> DataFrame:
    """Compute order counts, return rate, order value and delivery time. Partially returned orders count as returned."""
    return (
        _pre_aggregate_orders(star, by)
        .groupBy(*by)
        .agg(*alias_all(**order_measure_exprs()))
    )


def customer_measures(star: Star, by: Sequence[str] = ()) -> DataFrame:
    """Compute active and repeat customer counts and revenue per active customer for each group."""
    return (
        _pre_aggregate_orders(star, by, per_customer=True)
        .groupBy(*by)
        .agg(*alias_all(**customer_measure_exprs()))
    )


def segment_measures(star: Star, segments: DataFrame) -> DataFrame:
    """Compute revenue and order measures per ``customer_segment``. ``segments`` must be unique on ``customer_key``."""
    segmented_star = replace(
        star, dim_customer=segments.select("customer_key", "customer_segment")
    )
    pre_agg = _pre_aggregate_orders(segmented_star, ["customer_segment"])
    return pre_agg.groupBy("customer_segment").agg(
        *alias_all(**revenue_measure_exprs(), **order_measure_exprs())
    )


def measure_cube(star: Star, filters: Sequence[str] = DASHBOARD_FILTERS) -> DataFrame:
    """Compute the dashboard measures for every subset of ``filters``. ``all_mask`` sets a bit per rolled-up column.

    Customer counts are not additive across months or channels, so those columns are rolled up per customer.
    Each customer has one tier and one region, so those are rolled up afterwards, on a much smaller aggregate.
    """
    customer_cols = [name for name in filters if name in star.dim_customer.columns]
    order_cols = [name for name in filters if name not in customer_cols]
    total_cols = list(order_aggregates())
    total_and_count_cols = [*total_cols, *customer_count_aggregates()]

    def grouping_mask(names: Sequence[str]) -> Column:
        bits = (
            F.grouping(name).cast("int") * 2 ** (len(filters) - 1 - filters.index(name))
            for name in names
        )
        return sum(bits, F.lit(0))

    pre_agg = _pre_aggregate_orders(star, filters, per_customer=True)
    keys = ["customer_key", *customer_cols]
    per_customer = pre_agg.groupingSets(
        [[*keys, *subset] for subset in _power_set(order_cols)], *keys, *order_cols
    ).agg(
        grouping_mask(order_cols).alias("order_mask"),
        *(F.sum(name).alias(name) for name in total_cols)
    )
    subtotals = (
        per_customer.withColumns(customer_count_aggregates())
        .groupBy("order_mask", *filters)
        .agg(*(F.sum(name).alias(name) for name in total_and_count_cols))
    )
    measure_exprs = (
        revenue_measure_exprs() | order_measure_exprs() | customer_measure_exprs()
    )
    keys = ["order_mask", *order_cols]
    cube = subtotals.groupingSets(
        [[*keys, *subset] for subset in _power_set(customer_cols)],
        *keys,
        *customer_cols
    ).agg(
        grouping_mask(customer_cols).alias("customer_mask"),
        *(measure_exprs[name].alias(name) for name in DASHBOARD_MEASURES)
    )
    mask = F.col("order_mask") + F.col("customer_mask")
    labels = (
        _label_rollup_as_all(
            F.bit_get(mask, F.lit(len(filters) - 1 - index)) == 1, name
        )
        for index, name in enumerate(filters)
    )
    return cube.select(mask.alias("all_mask"), *labels, *DASHBOARD_MEASURES)


def revenue_decomposition(
    star: Star, levels: Sequence[str] = DRILL_DOWN_LEVELS
) -> DataFrame:
    """Roll up realized item revenue into a tree: the grand total at ``depth`` 0, then one more level per depth."""
    product_cols = [name for name in levels if name in star.dim_product.columns]
    customer_cols = [name for name in levels if name in star.dim_customer.columns]
    items = star.describe(star.items_with(product_cols).filter(is_completed()), levels)
    revenue = sum_money_where("net_revenue").alias("net_revenue")
    if customer_cols:
        per_customer = items.groupBy(
            "customer_key", *(name for name in levels if name not in customer_cols)
        ).agg(revenue)
        items = per_customer.join(
            star.dim_customer.select("customer_key", *customer_cols), "customer_key"
        )

    leaves = items.groupBy(*levels).agg(revenue)
    nodes = leaves.withColumn(
        "depth", F.explode(F.sequence(F.lit(0), F.lit(len(levels))))
    )
    root = leaves.sparkSession.range(1, numPartitions=1).select(F.lit(0).alias("depth"))
    labels = (
        _label_rollup_as_all(F.col("depth") <= index, name)
        for index, name in enumerate(levels)
    )
    return (
        nodes.unionByName(root, allowMissingColumns=True)
        .groupBy("depth", *labels)
        .agg(revenue)
    )


def order_aggregates(condition: Column | None = None) -> dict[str, Column]:
    """Return the additive order aggregates that all measures derive from. They can be summed to any coarser grain."""
    included = F.lit(True) if condition is None else condition
    completed = included & is_completed()
    return {
        "orders": F.count_if(included),
        "completed": F.count_if(completed),
        "returned": sum_where("is_returned", included),
        "gross": sum_money_where("gross_amount", included),
        "discounts": sum_money_where("discount_amount", included),
        "net": sum_money_where("net_amount", completed),
        "cost": sum_money_where("cogs_amount", completed),
        "days_in_delivery": sum_where("delivery_days", completed),
        "deliveries": F.count(F.when(completed, F.col("delivery_days"))),
    }


def customer_count_aggregates() -> dict[str, Column]:
    """Return 0/1 active and repeat customer indicators, derived from per-customer ``order_aggregates``."""
    return {
        "active": (F.col("completed") >= 1).cast("int"),
        "repeating": (F.col("completed") >= 2).cast("int"),
    }


def revenue_measure_exprs() -> dict[str, Column]:
    """Return the revenue and profit measures as expressions over ``order_aggregates``."""
    gross, discounts, net, cost = (
        sum_money_where(name) for name in ("gross", "discounts", "net", "cost")
    )
    return {
        "total_gross_revenue": gross,
        "total_discounts": discounts,
        "net_revenue": net,
        "total_cogs": cost,
        "gross_profit": to_money(net - cost),
        "gross_margin_rate": ratio_or_zero(net - cost, net),
        "effective_discount_rate": ratio_or_zero(discounts, gross),
    }


def order_measure_exprs() -> dict[str, Column]:
    """Return the order and fulfilment measures as expressions over ``order_aggregates``."""
    return {
        "total_orders": sum_where("orders"),
        "completed_orders": sum_where("completed"),
        "returned_orders": sum_where("returned"),
        "return_rate": ratio_or_zero(sum_where("returned"), sum_where("orders")),
        "average_order_value": ratio_or_zero(sum_where("net"), sum_where("completed")),
        "avg_delivery_days": ratio(
            sum_where("days_in_delivery"), sum_where("deliveries")
        ),
    }


def customer_measure_exprs() -> dict[str, Column]:
    """Return the customer measures as expressions over ``order_aggregates`` and ``customer_count_aggregates``."""
    return {
        "active_customers": sum_where("active"),
        "repeat_customers": sum_where("repeating"),
        "repeat_customer_rate": ratio_or_zero(
            sum_where("repeating"), sum_where("active")
        ),
        "arpu": ratio_or_zero(sum_where("net"), sum_where("active")),
        "clv_historical": ratio(sum_where("net"), sum_where("active")),
    }


def _pre_aggregate_orders(
    star: Star, by: Sequence[str], per_customer: bool = False
) -> DataFrame:
    """Compute ``order_aggregates`` per group, and per customer if ``per_customer`` or ``by`` has customer attributes.

    Orders are aggregated per customer before joining ``dim_customer``, so a large account cannot skew the join.
    """
    customer_cols = [
        name
        for name in by
        if name in star.dim_customer.columns and name != "customer_key"
    ]
    product_cols = [name for name in by if name in star.dim_product.columns]
    orders = star.describe(
        (
            _split_orders_by_attributes(star, product_cols)
            if product_cols
            else star.fact_orders
        ),
        by,
    )

    keys = [name for name in by if name not in customer_cols]
    if (per_customer or customer_cols) and "customer_key" not in keys:
        keys.append("customer_key")
    pre_agg = orders.groupBy(*keys).agg(*alias_all(**order_aggregates()))
    if customer_cols:
        pre_agg = pre_agg.join(
            star.dim_customer.select("customer_key", *customer_cols), "customer_key"
        )
    return pre_agg.withColumns(customer_count_aggregates()) if per_customer else pre_agg


def _split_orders_by_attributes(star: Star, attributes: Sequence[str]) -> DataFrame:
    """Return one row per order and combination of product attributes, with amounts summed over the matching items."""
    amounts = {
        "gross_amount": sum_money_where("gross_revenue"),
        "discount_amount": sum_money_where("discount_amount"),
        "net_amount": sum_money_where("net_revenue"),
        "cogs_amount": sum_money_where("cogs"),
    }
    item_totals = (
        star.items_with(attributes)
        .groupBy("order_key", *attributes)
        .agg(*alias_all(**amounts))
    )
    return lookup_join(
        item_totals,
        star.fact_orders.drop(*amounts),
        "order_key",
        "inner",
        attributes[0],
        star.traffic,
    )


def _power_set(names: Sequence[str]) -> list[list[str]]:
    return [
        [name for bit, name in enumerate(names) if mask >> bit & 1]
        for mask in range(2 ** len(names))
    ]


def _label_rollup_as_all(is_rolled_up: Column, name: str) -> Column:
    return F.when(is_rolled_up, ALL).otherwise(F.col(name).cast("string")).alias(name)
