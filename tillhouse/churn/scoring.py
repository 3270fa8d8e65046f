"""Load a saved model and assign each customer a churn probability, a risk tier and a retention action."""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.churn.models import PROBABILITY_COL, TrainedModel
from tillhouse.churn.scorecard import Scorecard
from tillhouse.functions.columns import case_when
from tillhouse.sources import files
from tillhouse.sources.schemas import SCORECARD_SCHEMA, to_ddl

ChurnModel = Scorecard | TrainedModel

# The four risk tiers, and the minimum probability for each of the first three.
CRITICAL, HIGH, MODERATE, LOW = RISK_TIERS = (
    "Critical Risk",
    "High Risk",
    "Moderate Risk",
    "Low Risk (Healthy)",
)
RISK_THRESHOLDS = (0.80, 0.50, 0.25)

# Customers above these spend thresholds, or in these loyalty tiers, qualify for the more expensive retention action.
VIP_SPEND_THRESHOLD = 800
VIP_TIERS = ("Gold", "Platinum")
HIGH_VALUE_SPEND_THRESHOLD = 500


def load_model(spark: SparkSession, path: str) -> ChurnModel:
    """Load a model saved by the training job, or a scorecard table, without refitting."""
    if not files.exists(spark, path):
        raise FileNotFoundError(f"No churn model is stored at {path}")
    if "metadata" in files.list_folder(spark, path):
        return TrainedModel(PipelineModel.load(path))
    return Scorecard.from_terms(
        spark.read.schema(to_ddl(SCORECARD_SCHEMA)).parquet(path)
    )


def precompute_for_rescoring(
    features: DataFrame, model: ChurnModel
) -> tuple[DataFrame, ChurnModel]:
    """Return features and a model that produce the same scores, with a scorecard's casts and lookups applied up front."""
    return (
        model.as_numbers(features)
        if isinstance(model, Scorecard)
        else (features, model)
    )


def with_probability(features: DataFrame, model: ChurnModel) -> DataFrame:
    """Add ``churn_probability`` at its published precision, rounded half up to four decimal places."""
    scaled = F.col(PROBABILITY_COL) * 10_000
    # ``round`` is slow because it converts via a decimal string, and it only differs from ``rint`` near a .5 tie.
    is_far_from_tie = F.abs(scaled - F.rint(scaled)) < 0.499_999
    rounded = F.when(is_far_from_tie, F.rint(scaled) / 10_000).otherwise(
        F.round(PROBABILITY_COL, 4)
    )
    return model.predict(features).withColumn(PROBABILITY_COL, rounded)


def with_risk_tier(
    scored_df: DataFrame, thresholds: tuple[float, float, float] = RISK_THRESHOLDS
) -> DataFrame:
    """Add ``risk_tier`` by bucketing the churn probability."""
    cases = (
        (F.col(PROBABILITY_COL) >= threshold, tier)
        for threshold, tier in zip(thresholds, RISK_TIERS)
    )
    return scored_df.withColumn("risk_tier", case_when(cases, LOW))


def with_action(tiered_df: DataFrame) -> DataFrame:
    """Add ``prescribed_action``. Higher-risk, higher-value customers get more expensive retention actions."""
    tier = F.col("risk_tier")
    spend = F.col("total_net_spend")
    is_vip = (spend > VIP_SPEND_THRESHOLD) | F.col("loyalty_tier").isin(*VIP_TIERS)
    # Retention rules in priority order; the first match wins.
    action_rules = (
        (
            (tier == CRITICAL) & is_vip,
            "VIP Concierge Outreach + Personalized Re-engagement Gift",
        ),
        (tier == CRITICAL, "Automated Win-Back 20% Discount Voucher"),
        (
            (tier == HIGH) & (spend > HIGH_VALUE_SPEND_THRESHOLD),
            "Targeted Product Recommendation + Free Shipping Perk",
        ),
        (tier == HIGH, "Dynamic Cart Abandonment / Catalog Push"),
        (tier == MODERATE, "Category Exploration Newsletter + Loyalty Point Bonus"),
    )
    return tiered_df.withColumn(
        "prescribed_action",
        case_when(action_rules, "Standard Marketing Cadence / Cross-Sell"),
    )


def score_customers(features: DataFrame, model: ChurnModel) -> DataFrame:
    """Add the churn probability, risk tier and retention action to the features."""
    return with_action(with_risk_tier(with_probability(features, model)))


def is_at_risk() -> Column:
    """Return a condition that is true for the two highest risk tiers."""
    return F.col("risk_tier").isin(CRITICAL, HIGH)
