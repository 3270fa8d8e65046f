"""Point-in-time features, labels and preprocessing for model training."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.churn import features, splits
from tillhouse.churn.inputs import fit_inputs
from tillhouse.plans.features import backfill_features, quarter_starts, write_features
from tillhouse.queries import inputs
from tillhouse.settings import FEATURE_CUTOFF
from tillhouse.sources.scratch import materialize, create_scratch_path

FIRST_BACKFILL_CUTOFF = date(2024, 4, 1)


def churn_feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 24 model features and the churn label for every customer with order history."""
    return write_features(
        inputs.load_history(spark, data_dir), create_scratch_path(spark)
    )


def feature_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the feature table as of the start of each past quarter."""
    cutoffs = quarter_starts(FIRST_BACKFILL_CUTOFF, FEATURE_CUTOFF)
    return backfill_features(
        inputs.load_history(spark, data_dir), create_scratch_path(spark), cutoffs
    )


def churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label customers with order history as churned if they made no purchase in the 90 days after the cutoff."""
    return features.churn_labels(inputs.lines(spark, data_dir)).drop("cutoff_date")


def recency_velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tenure, recency and order velocity features as of the cutoff."""
    clean = inputs.load_history(spark, data_dir)
    lines = inputs.lines(spark, data_dir)
    return features.recency_velocity_features(
        lines, clean.customers, traffic=clean.traffic
    ).drop("cutoff_date")


def spend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order, spend, profit, unit and discount features as of the cutoff."""
    clean = inputs.load_history(spark, data_dir)
    return features.spend_features(clean.lines, traffic=clean.traffic).drop(
        "cutoff_date"
    )


def behaviour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return and cancellation rates, shopping preferences and category breadth as of the cutoff."""
    return features.behaviour_features(inputs.load_history(spark, data_dir)).drop(
        "cutoff_date"
    )


def model_input_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imputed, standardized and encoded features, with one row per customer and feature."""
    features_df = materialize(inputs.load_features(spark, data_dir))
    return fit_inputs(features_df).matrix(features_df)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to the holdout set or a fold, and add class weights to the training rows."""
    split_df = splits.stratified_split(churn_labels(spark, data_dir))
    is_training = ~F.col("is_holdout")
    class_balance = splits.class_balance(split_df.filter(is_training))
    return split_df.withColumn(
        "class_weight", F.when(is_training, class_balance.weight())
    )
