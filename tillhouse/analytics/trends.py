"""Period-over-period and rolling-window measures.

Orders are first aggregated to one row per group and day or month, so window partitions are bounded by
the length of the calendar, regardless of order volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.measures import revenue_measures
from tillhouse.functions.columns import is_completed, alias_all
from tillhouse.functions.numbers import to_money, sum_money_where, ratio_or_zero
from tillhouse.functions.times import explode_days, year_month
from tillhouse.operators.frames import union_all
from tillhouse.settings import ALL, Period
from tillhouse.warehouse.star import Star

TRAILING_DAYS = 90

# 2^14 registers per sketch give a standard error of 0.8%.
SKETCH_BITS = 14


def revenue_growth(
    star: Star, by: Sequence[str] = (), period: Period | None = None
) -> DataFrame:
    """Compute monthly realized revenue with year-over-year and month-over-month growth.

    ``period`` filters the output only; comparisons still use earlier months.
    """
    # The series is gap-filled, so a lag of n rows is exactly n calendar months.
    window = Window.partitionBy(*by).orderBy("year_month")
    growth = _gap_filled_revenue(star, by, "year_month").select(
        "*",
        *_growth_columns(
            F.lag("net_revenue", 12).over(window), "net_revenue_py", "yoy_growth"
        ),
        *_growth_columns(
            F.lag("net_revenue", 1).over(window), "net_revenue_pm", "mom_growth"
        ),
    )
    if period is None:
        return growth
    return growth.filter(
        F.col("year_month").between(*(f"{day:%Y-%m}" for day in period))
    )


def revenue_year_on_year(
    star: Star, grain: str = "quarter", by: Sequence[str] = ()
) -> DataFrame:
    """Compute realized revenue and year-over-year growth per ``month``, ``quarter`` or ``year``."""
    periods_per_year = {"month": 12, "quarter": 4, "year": 1}
    if grain not in periods_per_year:
        raise ValueError(f"grain must be one of {', '.join(periods_per_year)}")
    revenue = (
        _gap_filled_revenue(star, by, "year_month")
        .groupBy(
            *by, F.trunc(F.col("year_month").cast("date"), grain).alias("period_start")
        )
        .agg(sum_money_where("net_revenue").alias("net_revenue"))
    )
    prior_revenue = F.lag("net_revenue", periods_per_year[grain]).over(
        Window.partitionBy(*by).orderBy("period_start")
    )
    return revenue.select(
        "*", *_growth_columns(prior_revenue, "net_revenue_py", "yoy_growth")
    )


def rolling_revenue(
    star: Star,
    by: Sequence[str] = (),
    days: int = TRAILING_DAYS,
    period: Period | None = None,
) -> DataFrame:
    """Compute daily realized revenue and its rolling sum over the trailing ``days``, including the current day.

    ``period`` filters the output only; rolling sums still include earlier days.
    """
    window = (
        Window.partitionBy(*by)
        .orderBy("full_date")
        .rowsBetween(1 - days, Window.currentRow)
    )
    rolling = _gap_filled_revenue(star, by, "full_date").withColumn(
        f"rolling_{days}d_revenue", to_money(F.sum("net_revenue").over(window))
    )
    return (
        rolling
        if period is None
        else rolling.filter(F.col("full_date").between(*period))
    )


def approximate_active_customers(
    star: Star, days: int = TRAILING_DAYS, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Count completed orders and estimate distinct customers over the trailing ``days``, per channel and overall.

    Each order is added to one daily HyperLogLog sketch. Only sketches are shuffled and merged.
    """
    daily = (
        star.fact_orders.filter(is_completed())
        .groupBy("date_key", "channel_key")
        .agg(
            *alias_all(
                orders=F.count("*"),
                sketch=F.hll_sketch_agg("customer_key", sketch_bits),
            )
        )
    )
    date_spine = star.dim_channel.select(
        "channel_name", explode_days(star.calendar).alias("full_date")
    )
    series = (
        union_all([star.describe(daily, date_spine.columns), date_spine])
        .withColumn("channel_name", F.explode(F.array("channel_name", F.lit(ALL))))
        .groupBy("full_date", "channel_name")
        .agg(*alias_all(orders=F.sum("orders"), sketch=F.hll_union_agg("sketch")))
        .withColumn("sketch", F.when(F.col("orders") > 0, F.col("sketch")))
    )

    # Merging overlapping sketches does not double-count customers, so each iteration can double the days covered.
    window = Window.partitionBy("channel_name").orderBy("full_date")
    days_covered = 1
    while days_covered < days:
        lag_days = min(days_covered, days - days_covered)
        series = series.withColumn(
            "earlier", F.lag("sketch", lag_days).over(window)
        ).withColumn(
            "sketch", F.coalesce(F.hll_union("sketch", "earlier"), "sketch", "earlier")
        )
        days_covered += lag_days

    rolling_orders = F.sum("orders").over(
        window.rowsBetween(1 - days, Window.currentRow)
    )
    return series.select(
        "full_date",
        "channel_name",
        *alias_all(
            completed_orders=rolling_orders,
            active_customers=F.hll_sketch_estimate("sketch"),
        ),
    ).fillna(0)


def _gap_filled_revenue(star: Star, by: Sequence[str], time_col: str) -> DataFrame:
    """Return realized revenue per group for every ``full_date`` or ``year_month`` in the calendar, filling gaps with 0.

    If one dimension contains all the ``by`` columns, its distinct values define the groups. Otherwise only
    groups with orders are included.
    """
    revenue = revenue_measures(star, [*by, time_col]).select(
        *by, time_col, "net_revenue"
    )
    dimensions = (star.dim_channel, star.dim_customer, star.dim_product)
    source = next(
        (table for table in dimensions if set(by) <= set(table.columns)), revenue
    )
    groups = (
        source.select(*by).distinct()
        if by
        else revenue.sparkSession.range(1, numPartitions=1)
    )
    if time_col == "full_date":
        date_spine = groups.select(*by, explode_days(star.calendar).alias(time_col))
    else:
        start_date, end_date = star.calendar
        months = F.sequence(
            F.lit(start_date.replace(day=1)),
            F.lit(end_date),
            F.expr("INTERVAL 1 MONTH"),
        )
        date_spine = groups.select(*by, F.explode(months).alias(time_col)).withColumn(
            time_col, year_month(time_col)
        )
    return (
        union_all([revenue, date_spine])
        .groupBy(*by, time_col)
        .agg(sum_money_where("net_revenue").alias("net_revenue"))
    )


def _growth_columns(
    prior_revenue: Column, baseline_name: str, growth_name: str
) -> tuple[Column, Column]:
    baseline = to_money(F.coalesce(prior_revenue, F.lit(0)))
    return baseline.alias(baseline_name), ratio_or_zero(
        F.col("net_revenue") - baseline, baseline
    ).alias(growth_name)
