"""Validate the persisted outputs of a run before downstream use."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.churn.features import LABEL_COL
from tillhouse.functions.columns import all_of
from tillhouse.operators.frames import union_all
from tillhouse.operators.rules import (
    Rules,
    check_foreign_key,
    check_unique,
    count_violations,
)
from tillhouse.plans.cleaning import read_clean
from tillhouse.plans.features import read_features
from tillhouse.warehouse.customers import AGE_RANGE
from tillhouse.warehouse.quality import line_arithmetic_holds


def run_acceptance_checks(
    spark: SparkSession, clean_dir: str, features_dir: str
) -> DataFrame:
    """Return one row per check. Failures are reported, not raised; a missing output raises ``FileNotFoundError``."""
    clean = read_clean(spark, clean_dir)
    features = read_features(spark, features_dir)
    has_valid_pricing = (F.col("unit_cost") > 0) & (
        F.col("unit_cost") <= F.col("unit_price")
    )
    has_valid_profile = (
        F.col("email").contains("@")
        & F.col("age").between(*AGE_RANGE)
        & F.col("region").isNotNull()
    )
    results = union_all(
        [
            check_unique(
                clean.products,
                "product_id",
                "product_integrity",
                also=has_valid_pricing,
            ),
            check_unique(
                clean.customers,
                "customer_id",
                "customer_integrity",
                also=has_valid_profile,
            ),
            count_violations(clean.lines, {"line_arithmetic": line_arithmetic_holds()}),
            check_foreign_key(
                clean.lines, clean.customers, "customer_id", "customer_reference"
            ),
            check_foreign_key(
                clean.lines, clean.products, "product_id", "product_reference"
            ),
            count_violations(features, _feature_rules()),
        ]
    )
    return results.withColumnRenamed("rule_name", "check_name").withColumn(
        "passed", F.col("violations") == 0
    )


def _feature_rules() -> Rules:
    is_non_negative = all_of(
        F.col(name) >= 0
        for name in ("recency_days", "total_net_spend", "avg_order_value")
    )
    # NaN sorts above infinity in Spark, so one comparison rules out both.
    is_finite = F.abs("order_velocity_ratio") < float("inf")
    return {
        "feature_ranges": F.col(LABEL_COL).isin(0, 1)
        & (F.col("frequency") >= 1)
        & is_non_negative,
        "velocity_ranges": F.col("orders_last_30d").between(0, F.col("orders_last_90d"))
        & is_finite,
    }
