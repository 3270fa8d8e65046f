"""Deduplicate, validate and normalize the product catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import all_not_null
from tillhouse.functions.numbers import rounded_ratio
from tillhouse.functions.text import strip
from tillhouse.operators.duplicates import first_per_key
from tillhouse.operators.medians import integer_median
from tillhouse.operators.rules import Rules, filter_valid_rows
from tillhouse.sources.schemas import CLEAN_PRODUCTS_SCHEMA

DEFAULT_LEAD_TIME_DAYS = 5
_LEAD_TIME_COLUMN = "supplier_lead_time_days"

# Salt buckets per subcategory. Subcategories are few and large, so the median join would be skewed if not broadcast.
_SUBCATEGORY_SALTS = 64


def clean_products(raw_df: DataFrame) -> DataFrame:
    """Return one valid record per product, including its standard margin."""
    return valid_products(prepare_product_records(raw_df))


def prepare_product_records(raw_df: DataFrame) -> DataFrame:
    """Keep the first row for each product.

    The ``has_text`` flag is computed before the shuffle, so cost lookups do not need to shuffle the text columns.
    """
    has_text = all_not_null("product_name", "category", "subcategory")
    return first_per_key(raw_df.withColumn("has_text", has_text), "product_id")


def product_rules() -> Rules:
    """Return the validation rules for the output of ``prepare_product_records``."""
    price = F.col("unit_price")
    cost = F.col("unit_cost")
    return {
        "price_positive": price > 0,
        "cost_positive": cost > 0,
        "price_covers_cost": price >= cost,
        "text_present": F.col("has_text"),
    }


def valid_products(
    records: DataFrame, default_lead_time: int = DEFAULT_LEAD_TIME_DAYS
) -> DataFrame:
    """Return the records that pass validation, with normalized text, lead time in whole days and list price margin.

    Missing lead times are imputed with the subcategory median (including invalid records), falling back to
    ``default_lead_time``. Values that are NaN or overflow an integer are treated as missing.
    """
    valid_lead_time = F.when(
        F.col(_LEAD_TIME_COLUMN).try_cast("int").isNotNull(), F.col(_LEAD_TIME_COLUMN)
    )
    records = records.withColumns(
        {"subcategory": strip("subcategory"), _LEAD_TIME_COLUMN: valid_lead_time}
    )
    medians_df = (
        integer_median(records, _LEAD_TIME_COLUMN, by=["subcategory"])
        .withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.lit(_SUBCATEGORY_SALTS - 1)))
        )
        # Grouping tells the optimizer the join keys are unique, so it can eliminate the join when lead times are unused.
        .groupBy("subcategory", "salt")
        .agg(F.max("median").alias("median"))
    )
    margin = F.col("unit_price") - F.col("unit_cost")
    derived_columns = {
        "product_name": strip("product_name"),
        "category": F.initcap(strip("category")),
        _LEAD_TIME_COLUMN: F.coalesce(
            F.col(_LEAD_TIME_COLUMN).try_cast("int"), "median", F.lit(default_lead_time)
        ),
        "standard_margin": margin.cast(CLEAN_PRODUCTS_SCHEMA["standard_margin"]),
        "standard_margin_rate": rounded_ratio(margin, "unit_price", 4).cast(
            CLEAN_PRODUCTS_SCHEMA["standard_margin_rate"]
        ),
    }
    salt = F.pmod(F.xxhash64("product_id"), F.lit(_SUBCATEGORY_SALTS)).cast("int")
    valid_df = filter_valid_rows(records, product_rules()).withColumn("salt", salt)
    return (
        valid_df.join(medians_df, ["subcategory", "salt"], "left")
        .withColumns(derived_columns)
        .select(*CLEAN_PRODUCTS_SCHEMA)
    )
