"""Queries for churn scoring with the stored scorecard, model evaluation and retention actions."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.churn import campaign, evaluation, importance, retention, scoring
from tillhouse.churn.features import LINE_COLUMNS, model_inputs
from tillhouse.churn.models import PROBABILITY_COL
from tillhouse.operators.frames import run_concurrently
from tillhouse.plans.exports import export_activation_list
from tillhouse.plans.scoring import write_scores
from tillhouse.plans.winback import write_campaign
from tillhouse.queries import inputs
from tillhouse.settings import CALENDAR, FEATURE_CUTOFF
from tillhouse.sources.scratch import materialize, create_scratch_path, temporary_copies
from tillhouse.warehouse.clean import CleanTables
from tillhouse.warehouse.star import build_star_view


def retention_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each customer's features with their churn probability, risk tier and retention action."""
    return write_scores(
        inputs.load_features(spark, data_dir),
        inputs.load_scorecard(spark, data_dir),
        create_scratch_path(spark),
    )


def score_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's churn probability and risk tier."""
    return inputs.load_scored_customers(spark, data_dir).select(
        "customer_id", PROBABILITY_COL, "risk_tier"
    )


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC-AUC and average precision, overall and per loyalty tier."""
    metrics = evaluation.ranking_breakdown(
        inputs.load_scored_customers(spark, data_dir), "loyalty_tier"
    )
    scope = F.when(F.col("is_overall"), "overall").otherwise("tier").alias("scope")
    return metrics.select(scope, *metrics.drop("is_overall").columns)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, precision, recall, F1 and Brier score at threshold 0.5."""
    return evaluation.classification_metrics(
        inputs.load_scored_customers(spark, data_dir)
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by the drop in average precision when each is permuted."""
    features, model = scoring.precompute_for_rescoring(
        inputs.load_features(spark, data_dir), inputs.load_scorecard(spark, data_dir)
    )
    return importance.permutation_importance(
        materialize(features), partial(scoring.with_probability, model=model)
    )


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute campaign profit, precision and recall at each threshold from 5% to 95%."""
    return campaign.threshold_curve(inputs.load_scored_customers(spark, data_dir))


def optimal_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the most profitable threshold with the default of 50%."""
    return campaign.optimal_threshold(threshold_curve(spark, data_dir))


def campaign_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the reach, cost and return of a campaign at the standard threshold."""
    return campaign.campaign_projection(inputs.load_scored_customers(spark, data_dir))


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per risk tier."""
    return retention.risk_distribution(inputs.load_scored_customers(spark, data_dir))


def risk_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate at-risk customers and recoverable margin by region and loyalty tier."""
    return retention.risk_measures(
        inputs.load_scored_customers(spark, data_dir), ["region", "loyalty_tier"]
    )


def action_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customers and revenue at risk by retention action."""
    return retention.action_exposure(inputs.load_scored_customers(spark, data_dir))


def retention_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 customers for each risk filter option."""
    return retention.retention_worklist(inputs.load_scored_customers(spark, data_dir))


def retention_opportunity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customers and their spend by recency and churn probability."""
    return retention.retention_opportunity(
        inputs.load_scored_customers(spark, data_dir)
    )


@temporary_copies()
def activation_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every buyer with contact details, segment, risk and action as CSV."""
    clean_tables = _materialize_clean_tables(spark, data_dir)
    scored_df = scoring.score_customers(
        model_inputs(clean_tables, [FEATURE_CUTOFF]),
        inputs.load_scorecard(spark, data_dir),
    )
    return export_activation_list(
        build_star_view(clean_tables), scored_df, create_scratch_path(spark)
    )


@temporary_copies()
def winback_campaign_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the win-back campaign for every calendar day and return all customers who became due for an offer."""
    clean_tables = _materialize_clean_tables(
        spark, data_dir, (*LINE_COLUMNS, "order_date")
    )
    model = inputs.load_scorecard(spark, data_dir)
    return write_campaign(
        clean_tables, model, create_scratch_path(spark), CALENDAR.days()
    )


def _materialize_clean_tables(
    spark: SparkSession, data_dir: str, line_columns: Sequence[str] = ("*",)
) -> CleanTables:
    """Materialize clean customers and order lines for jobs that read them twice, pruning lines to ``line_columns``."""
    clean_tables = inputs.load_clean_tables(spark, data_dir, ["category"])
    tasks = [
        partial(materialize, clean_tables.customers),
        partial(materialize, clean_tables.lines.select(*line_columns), compact=True),
    ]
    customers, lines = run_concurrently(spark, tasks)
    return replace(clean_tables, customers=customers, lines=lines)
