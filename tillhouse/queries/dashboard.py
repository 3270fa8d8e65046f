"""Dashboard measures, grouped or filtered as on their standard pages."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import measures, rfm, slicing, trends
from tillhouse.plans.exports import refresh_dashboard
from tillhouse.queries import inputs
from tillhouse.settings import Period
from tillhouse.sources.scratch import create_scratch_path
from tillhouse.warehouse.star import build_star_view

# Kitchen purchases by loyal online shoppers in the three largest regions, Q2-Q3 2025.
LOYAL_ONLINE_SHOPPERS = slicing.Slice(
    dates=Period(date(2025, 4, 1), date(2025, 9, 30)),
    channels=("Web", "Mobile App"),
    tiers=("Silver", "Gold", "Platinum"),
    regions=("Harbour Coast", "Lake Counties", "High Plains"),
    categories=("Kitchen & Dining",),
)


def revenue_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and profit measures by month and sales channel."""
    return measures.revenue_measures(
        inputs.load_star(spark, data_dir), ["year_month", "channel_name"]
    )


def order_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order and fulfilment measures by month and customer region."""
    return measures.order_measures(
        inputs.load_star(spark, data_dir), ["year_month", "region"]
    )


def customer_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer measures by quarter and loyalty tier."""
    group_cols = ["calendar_year", "calendar_quarter", "loyalty_tier"]
    return measures.customer_measures(inputs.load_star(spark, data_dir), group_cols)


def segment_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and order measures by marketing segment."""
    star = build_star_view(inputs.load_clean_tables(spark, data_dir), stored=True)
    return measures.segment_measures(
        star, rfm.segment_customers(star, attributes=("customer_key",))
    )


def revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per sales channel with year-over-year and month-over-month growth."""
    return trends.revenue_growth(inputs.load_star(spark, data_dir), ["channel_name"])


def quarterly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly revenue per customer region with year-over-year growth."""
    return trends.revenue_year_on_year(
        inputs.load_star(spark, data_dir), "quarter", ["region"]
    )


def rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing 90-day revenue by day and sales channel."""
    return trends.rolling_revenue(inputs.load_star(spark, data_dir), ["channel_name"])


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate trailing 90-day active customer count by day and sales channel."""
    return trends.approximate_active_customers(inputs.load_star(spark, data_dir))


def sliced_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline KPIs with a preset value for every dashboard filter."""
    return slicing.sliced_kpis(
        inputs.load_star(spark, data_dir, ["category"]), LOYAL_ONLINE_SHOPPERS
    )


def overview_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all KPI card measures with the order filters applied: overall, by month and by sales channel."""
    return slicing.overview_page(
        inputs.load_star(spark, data_dir), LOYAL_ONLINE_SHOPPERS
    )


def revenue_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a net revenue rollup by category, region and sales channel."""
    return measures.revenue_decomposition(
        inputs.load_star(spark, data_dir, ["category"])
    )


def dashboard_measure_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the measures for every combination of the month, channel, tier and region filters."""
    return refresh_dashboard(
        inputs.load_star(spark, data_dir), create_scratch_path(spark)
    )
