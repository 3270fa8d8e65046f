"""Dashboard filters, which propagate from dimensions to orders and from orders to order items."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics import measures
from tillhouse.functions.columns import all_of, is_completed, alias_all
from tillhouse.functions.numbers import sum_money_where, ratio_or_zero, sum_where
from tillhouse.functions.times import date_key_within, date_from_key, year_month
from tillhouse.operators.frames import create_small_table, union_all
from tillhouse.operators.lookup import lookup_join
from tillhouse.settings import ALL, CHANNELS, Period
from tillhouse.warehouse.facts import roll_up_orders
from tillhouse.warehouse.star import Star

_KPI_CARD_MEASURES = (
    "total_orders",
    "return_rate",
    "completed_orders",
    "net_revenue",
    "gross_profit",
    "active_customers",
    "repeat_customers",
    "net_revenue_py",
    "yoy_growth",
)
_OVERVIEW_MEASURES = (
    "net_revenue",
    "net_revenue_py",
    "yoy_growth",
    "gross_profit",
    "gross_margin_rate",
    "completed_orders",
    "average_order_value",
    "active_customers",
    "repeat_customer_rate",
    "return_rate",
)

# Return rates below this band are flagged green (healthy), and those above it red (alert).
RETURN_RATE_BAND_PCT = (6, 9)


@dataclass(frozen=True)
class Slice:
    """Selected values for each filter. ``None`` disables a filter; ``categories`` applies only to order items."""

    dates: Period | None = None
    channels: Sequence[str] | None = None
    tiers: Sequence[str] | None = None
    regions: Sequence[str] | None = None
    categories: Sequence[str] | None = None


def slice_star(star: Star, filters: Slice) -> Star:
    """Filter the star schema to the matching orders and their items. The result works with any report or measure."""
    orders = star.fact_orders
    items = star.fact_order_items
    if filters.dates is not None:
        orders = orders.filter(date_key_within(filters.dates))
    if filters.channels is not None:
        channel_keys = [
            channel.key for channel in CHANNELS if channel.name in filters.channels
        ]
        orders = orders.filter(F.col("channel_key").isin(channel_keys))
    if filters.tiers is not None or filters.regions is not None:
        customers = star.dim_customer.filter(
            _build_isin_filter(loyalty_tier=filters.tiers, region=filters.regions)
        )
        customers = customers.select("customer_key")
        orders = lookup_join(
            orders, customers, "customer_key", "left_semi", "order_key", star.traffic
        )
    if filters.categories is not None:
        products = star.dim_product.filter(
            _build_isin_filter(category=filters.categories)
        )
        items = lookup_join(
            items,
            products.select("product_key"),
            "product_key",
            "left_semi",
            traffic=star.traffic,
        )
    if orders is not star.fact_orders:
        items = lookup_join(
            items,
            orders.select("order_key"),
            "order_key",
            "left_semi",
            traffic=star.traffic,
        )
    return replace(star, fact_orders=orders, fact_order_items=items)


def sliced_kpis(star: Star, filters: Slice = Slice()) -> DataFrame:
    """Compute the dashboard's KPI cards for the given filters, as a single row.

    Prior-year revenue shifts the date range back one year and keeps the other filters. Without a date filter,
    the range is the full calendar.
    """
    dates = filters.dates or star.calendar
    is_current = date_key_within(dates)
    is_prior_year = date_key_within(Period(*map(_subtract_one_year, dates)))
    # Rolling up the items yields both the orders and their filtered item totals, so the order fact table is not needed.
    is_selected = is_completed() & _build_isin_filter(category=filters.categories)
    rolled_up = roll_up_orders(
        star.items_with([] if filters.categories is None else ["category"]),
        order_key=F.min("order_key"),
        items=F.count_if(is_selected),
        item_net=sum_money_where("net_revenue", is_selected),
    )
    orders = _filter_orders_ignoring_dates(
        replace(star, fact_orders=rolled_up), filters
    ).filter(is_current | is_prior_year)
    aggregates = alias_all(
        **_kpi_aggregates(is_current, is_prior_year),
        items=sum_where("items", is_current),
        item_net=sum_money_where("item_net", is_current),
    )
    per_customer = orders.groupBy("customer_key").agg(*aggregates)

    measure_exprs = _kpi_measure_exprs()
    return per_customer.withColumns(measures.customer_count_aggregates()).agg(
        *(measure_exprs[name].alias(name) for name in _KPI_CARD_MEASURES),
        *alias_all(
            item_count=sum_where("items"), item_net_revenue=sum_money_where("item_net")
        ),
    )


def overview_page(star: Star, filters: Slice = Slice()) -> DataFrame:
    """Compute the overview KPIs under the order-level filters: overall (the ``ribbon`` panel), by month and by channel.

    Every selected month and channel has a row, even with no orders. ``return_signal`` is green when the
    return rate is below ``RETURN_RATE_BAND_PCT`` and red when it is above.
    """
    dates = filters.dates or star.calendar
    is_current = F.col("years_back") == 0
    is_prior_year = F.col("years_back") == 1
    periods = (dates, Period(*map(_subtract_one_year, dates)))
    year_offsets = F.array_compact(
        F.array(
            *(
                F.when(date_key_within(period), offset)
                for offset, period in enumerate(periods)
            )
        )
    )
    month = year_month(F.add_months(date_from_key(), 12 * F.col("years_back")))
    orders = star.describe(
        _filter_orders_ignoring_dates(star, filters), ["channel_name"]
    )
    orders = orders.filter(date_key_within(Period(periods[1].first, dates.last)))
    aggregates = _kpi_aggregates(is_current, is_prior_year)
    pre_agg = (
        orders.withColumn("years_back", F.explode(year_offsets))
        .groupBy("customer_key", "channel_name", month.alias("month"))
        .agg(*alias_all(**aggregates))
    )
    panels = {
        "ribbon": F.lit(ALL),
        "month": F.col("month"),
        "channel": F.col("channel_name"),
    }
    panel_keys = F.array(
        *(
            F.struct(*alias_all(panel=F.lit(panel), label=label))
            for panel, label in panels.items()
        )
    )
    per_customer = (
        pre_agg.select("*", F.inline(panel_keys))
        .groupBy("panel", "label", "customer_key")
        .agg(*(F.sum(name).alias(name) for name in aggregates))
        .withColumns(measures.customer_count_aggregates())
    )

    labels = [
        ("ribbon", ALL),
        *(
            ("month", month)
            for month in sorted({f"{day:%Y-%m}" for day in dates.days()})
        ),
        *(
            ("channel", name)
            for name in (
                [c.name for c in CHANNELS]
                if filters.channels is None
                else filters.channels
            )
        ),
    ]
    gap_filled = union_all(
        [
            per_customer,
            create_small_table(
                orders.sparkSession, labels, "panel string, label string"
            ),
        ]
    )
    measure_exprs, (low_pct, high_pct) = _kpi_measure_exprs(), RETURN_RATE_BAND_PCT
    scaled_returns = sum_where("returned") * 100
    order_count = F.greatest(sum_where("orders"), F.lit(1))
    signal = F.when(scaled_returns < low_pct * order_count, "Green").when(
        scaled_returns > high_pct * order_count, "Red"
    )
    return gap_filled.groupBy("panel", "label").agg(
        *(measure_exprs[name].alias(name) for name in _OVERVIEW_MEASURES),
        signal.alias("return_signal"),
    )


def _filter_orders_ignoring_dates(star: Star, filters: Slice) -> DataFrame:
    return slice_star(star, replace(filters, dates=None, categories=None)).fact_orders


def _kpi_aggregates(is_current: Column, is_prior_year: Column) -> dict[str, Column]:
    aggregates = measures.order_aggregates(is_current)
    current_aggregates = {
        name: aggregates[name]
        for name in ("orders", "completed", "returned", "net", "cost")
    }
    return current_aggregates | {
        "net_py": sum_money_where("net_amount", is_prior_year & is_completed())
    }


def _kpi_measure_exprs() -> dict[str, Column]:
    yoy_growth = ratio_or_zero(
        sum_where("net") - sum_where("net_py"), sum_where("net_py")
    )
    measure_exprs = (
        measures.revenue_measure_exprs()
        | measures.order_measure_exprs()
        | measures.customer_measure_exprs()
    )
    return measure_exprs | {
        "net_revenue_py": sum_money_where("net_py"),
        "yoy_growth": yoy_growth,
    }


def _build_isin_filter(**allowed_values: Sequence[str] | None) -> Column:
    return all_of(
        F.col(name).isin(list(values))
        for name, values in allowed_values.items()
        if values is not None
    )


def _subtract_one_year(day: date) -> date:
    is_leap_day = (day.month, day.day) == (2, 29)
    return day.replace(year=day.year - 1, day=28 if is_leap_day else day.day)
