"""Query inputs, built as unmaterialized views over a raw data directory."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.churn.features import churn_features
from tillhouse.churn.scoring import ChurnModel, load_model, score_customers
from tillhouse.settings import CHURN_HORIZON_DAYS, FEATURE_CUTOFF
from tillhouse.sources.feeds import read_feed, read_feeds
from tillhouse.sources.tables import table_path
from tillhouse.warehouse.clean import CleanTables, build_clean_tables
from tillhouse.warehouse.customers import clean_customers
from tillhouse.warehouse.lines import clean_lines, find_line_hot_keys, price_lines
from tillhouse.warehouse.products import clean_products
from tillhouse.warehouse.star import Star, build_star_view


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned products."""
    return clean_products(read_feed(spark, data_dir, "products"))


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned customers."""
    return clean_customers(read_feed(spark, data_dir, "customers"))


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned order lines, before pricing."""
    return clean_lines(read_feed(spark, data_dir, "orders"))


def load_priced_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned order lines with cost, revenue and margin."""
    orders = read_feed(spark, data_dir, "orders")
    traffic = find_line_hot_keys(orders)
    return price_lines(clean_lines(orders, traffic), products(spark, data_dir), traffic)


def load_clean_tables(
    spark: SparkSession, data_dir: str, product_attributes: Sequence[str] = ()
) -> CleanTables:
    """Load all three clean tables, enriching the order lines with ``product_attributes``."""
    return build_clean_tables(read_feeds(spark, data_dir), product_attributes)


def load_history(spark: SparkSession, data_dir: str) -> CleanTables:
    """Load the clean tables, limited to the history needed for features and labels up to the default cutoff."""
    return build_clean_tables(
        read_feeds(spark, data_dir),
        ["category"],
        FEATURE_CUTOFF + timedelta(CHURN_HORIZON_DAYS),
    )


def load_star(
    spark: SparkSession, data_dir: str, product_attributes: Sequence[str] = ()
) -> Star:
    """Load the star schema with natural keys, enriching the order items with ``product_attributes``."""
    return build_star_view(load_clean_tables(spark, data_dir, product_attributes))


def load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the churn features as of the default cutoff."""
    return churn_features(load_history(spark, data_dir)).drop("cutoff_date")


def load_scorecard(spark: SparkSession, data_dir: str) -> ChurnModel:
    """Load the scorecard model stored alongside the feeds."""
    return load_model(spark, table_path(data_dir, "churn_scorecard"))


def load_scored_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the features with the scorecard's churn probability, risk tier and prescribed action."""
    return score_customers(
        load_features(spark, data_dir), load_scorecard(spark, data_dir)
    )
