"""Build the customer, product, channel and date dimensions of the star schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.columns import case_when, alias_all
from tillhouse.functions.times import date_key, explode_days, year_month
from tillhouse.operators.ordering import with_global_row_number
from tillhouse.settings import CALENDAR, CHANNELS, Period
from tillhouse.sources.schemas import CUSTOMER_ATTRIBUTES

CUSTOMER_COLUMNS = ("customer_key", "customer_id", *CUSTOMER_ATTRIBUTES)
PRODUCT_COLUMNS = (
    "product_key",
    "product_id",
    "product_name",
    "category",
    "subcategory",
    "unit_cost",
    "unit_price",
    "standard_margin_rate",
    "supplier_lead_time_days",
)

# The holiday season runs from 15 November (encoded as MMdd) to the end of the year.
HOLIDAY_SEASON_START = 1115


def build_customer_keys(customers: DataFrame) -> DataFrame:
    """Map customer IDs to their ``dim_customer`` surrogate keys, sorting only the required columns."""
    return with_global_row_number(
        customers.select("customer_id", "feed_seq"), ["feed_seq"], "customer_key"
    )


def build_product_keys(products: DataFrame) -> DataFrame:
    """Map product IDs to their ``dim_product`` surrogate keys, sorting only the required columns."""
    return with_global_row_number(
        products.select("product_id", "feed_seq"), ["feed_seq"], "product_key"
    )


def dim_customer(customers: DataFrame) -> DataFrame:
    """Build the customer dimension from cleaned customers, with sequential surrogate keys in load order."""
    return with_global_row_number(customers, ["feed_seq"], "customer_key").select(
        *CUSTOMER_COLUMNS
    )


def dim_product(products: DataFrame) -> DataFrame:
    """Build the product dimension from cleaned products, with sequential surrogate keys in load order."""
    return with_global_row_number(products, ["feed_seq"], "product_key").select(
        *PRODUCT_COLUMNS
    )


def dim_channel(spark: SparkSession) -> DataFrame:
    """Build the channel dimension, with one row per sales channel."""
    rows = (
        alias_all(
            channel_key=F.lit(key).cast("bigint"),
            channel_name=F.lit(name),
            platform_type=F.lit(platform),
        )
        for key, name, platform, _ in CHANNELS
    )
    return _single_row_df(spark).select(
        F.inline(F.array(*(F.struct(*row) for row in rows)))
    )


def channel_key() -> Column:
    """Map a cleaned line's channel name to its key, or null if the channel is unknown."""
    return case_when(
        (F.col("channel") == channel.name, channel.key) for channel in CHANNELS
    ).cast("bigint")


def dim_date(spark: SparkSession, calendar: Period = CALENDAR) -> DataFrame:
    """Build the date dimension, with one row per calendar day. Weeks run from Monday (1) to Sunday (7)."""
    full_date = F.col("full_date")
    attributes = alias_all(
        date_key=date_key(full_date),
        full_date=full_date,
        day_of_week=F.weekday(full_date) + 1,
        day_name=F.date_format(full_date, "EEEE"),
        day_of_month=F.dayofmonth(full_date),
        month_number=F.month(full_date),
        month_name=F.date_format(full_date, "MMMM"),
        calendar_quarter=F.quarter(full_date),
        calendar_year=F.year(full_date),
        year_month=year_month(full_date),
        is_weekend=(F.weekday(full_date) >= 5).cast("int"),
        is_holiday_season=(date_key(full_date) % 10_000 >= HOLIDAY_SEASON_START).cast(
            "int"
        ),
    )
    return (
        _single_row_df(spark)
        .select(explode_days(calendar).alias("full_date"))
        .select(*attributes)
    )


def _single_row_df(spark: SparkSession) -> DataFrame:
    return spark.range(1, numPartitions=1)
