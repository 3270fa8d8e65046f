"""Sales, product and customer reports."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import cohorts, discounts, kpis, lifetime, products, rfm
from tillhouse.plans.reports import write_reports
from tillhouse.queries import inputs
from tillhouse.sources.scratch import create_scratch_path
from tillhouse.warehouse.lines import with_revenue
from tillhouse.warehouse.star import build_star_view


def report_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema once, write the eight standard reports and return their control totals."""
    return write_reports(
        build_star_view(inputs.load_clean_tables(spark, data_dir), stored=True),
        create_scratch_path(spark),
    )


def yearly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order, revenue, margin and service KPIs by year."""
    return kpis.yearly_kpis(inputs.load_star(spark, data_dir))


def executive_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main yearly KPIs with their growth rates."""
    return kpis.executive_scorecard(inputs.load_star(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return realized revenue, profit and margin by month."""
    return kpis.monthly_trend(inputs.load_star(spark, data_dir))


def calendar_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension with daily orders and revenue."""
    return kpis.calendar_sales(inputs.load_star(spark, data_dir))


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's headline KPIs over all cleaned order lines."""
    return kpis.headline_kpis(inputs.load_priced_lines(spark, data_dir))


def channel_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return realized revenue by sales channel."""
    return kpis.channel_revenue_share(with_revenue(inputs.lines(spark, data_dir)))


def category_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return realized revenue and margin by product category."""
    return kpis.category_margin(
        with_revenue(inputs.lines(spark, data_dir)), inputs.products(spark, data_dir)
    )


def discount_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return margin and product returns for each of five discount bands."""
    return discounts.discount_profitability(inputs.load_star(spark, data_dir))


def category_discount_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return effective discount, margin and orders by category."""
    return discounts.category_discount_margin(
        inputs.load_star(spark, data_dir, ["category"])
    )


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, profit and margin versus target for each product."""
    return products.product_performance(inputs.load_star(spark, data_dir))


def abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's ABC class, based on cumulative revenue share."""
    return products.abc_classes(_ranked_products(spark, data_dir))


def abc_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue concentration and margin erosion by ABC class."""
    return products.abc_summary(_ranked_products(spark, data_dir))


def pareto_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products ranked by revenue, with cumulative revenue share."""
    return products.pareto_curve(_ranked_products(spark, data_dir))


def pareto_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first product by revenue rank at which cumulative revenue share reaches 80%."""
    return products.pareto_point(_ranked_products(spark, data_dir))


def margin_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's margin erosion and return rate, flagged above five percentage points."""
    return products.margin_leakage(inputs.load_star(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention over the following twelve months for each first-purchase month cohort."""
    return cohorts.cohort_retention(inputs.load_star(spark, data_dir))


def cohort_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cohort retention pivoted into a matrix."""
    return cohorts.cohort_matrix(inputs.load_star(spark, data_dir))


def repeat_purchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of buyers without a second purchase by day of their first year, overall and per source."""
    return cohorts.repeat_purchase_curve(inputs.load_star(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's recency, frequency and monetary (RFM) scores, from 1 to 5."""
    return rfm.rfm_scores(rfm.rfm_metrics(inputs.load_star(spark, data_dir)))


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return RFM scores based on approximate quantiles."""
    return rfm.approximate_rfm_scores(
        rfm.rfm_metrics(inputs.load_star(spark, data_dir)).drop("total_gross_margin")
    )


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's marketing segment."""
    attributes = ("region", "loyalty_tier")
    segments = rfm.segment_customers(
        inputs.load_star(spark, data_dir), attributes=attributes
    )
    return segments.select(
        "customer_id", *attributes, "rfm_combined", "customer_segment"
    )


def rfm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer count, revenue and margin by marketing segment."""
    return rfm.rfm_summary(rfm.segment_customers(inputs.load_star(spark, data_dir)))


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime orders, spend, margin and first-order value for every customer."""
    return lifetime.customer_lifetime_value(inputs.load_star(spark, data_dir))


def first_order_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers' completed first orders."""
    return lifetime.first_order_values(inputs.load_star(spark, data_dir))


def channel_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversion, repeat purchase and lifetime value metrics by acquisition channel."""
    return lifetime.channel_clv(customer_lifetime_value(spark, data_dir))


def _ranked_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.rank_by_revenue(product_performance(spark, data_dir))
