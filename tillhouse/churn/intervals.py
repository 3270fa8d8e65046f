"""Forecast each customer's next purchase from their inter-purchase intervals.

This is a piecewise exponential survival model. The interval after each purchase is split into steps, and a Poisson
regression estimates the daily repurchase rate from the earlier gaps and the time elapsed. The rate decays once a
customer is overdue relative to their own mean gap. The right-censored interval after each customer's latest
purchase is included too: excluding it would bias the model toward predicting that every customer returns.
"""

from datetime import date
from math import ceil

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.churn.models import drop_training_summary
from tillhouse.functions.columns import is_completed, alias_all
from tillhouse.functions.numbers import ratio
from tillhouse.functions.times import date_from_key
from tillhouse.operators.lookup import get_shuffle_partitions
from tillhouse.settings import CHURN_HORIZON_DAYS
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.star import Star

STEP_DAYS = 15
MAX_FORECAST_DAYS = 360

# Each customer's mean gap is smoothed with one pseudo-observation of this length, so one short gap cannot dominate it.
_PRIOR_GAP_DAYS = 60


def purchase_gaps(star: Star, as_of: date) -> DataFrame:
    """Return one row per customer and day with a completed order up to ``as_of``, with the previous and next gaps."""
    # Deduplicate to one row per day first, so even the walk-in account's window partition is bounded by the calendar.
    purchase_days = (
        star.fact_orders.filter(is_completed())
        .select("customer_key", date_from_key().alias("purchase_date"))
        .filter(F.col("purchase_date") <= as_of)
        .distinct()
    )
    window = Window.partitionBy("customer_key").orderBy("purchase_date")
    purchase_date = F.col("purchase_date")
    purchase_number = F.row_number().over(window)
    return purchase_days.withColumns(
        {
            "purchase_days": purchase_number,
            "last_gap_days": F.datediff(
                purchase_date, F.lag(purchase_date).over(window)
            ),
            "mean_gap_days": ratio(
                F.datediff(purchase_date, F.min(purchase_date).over(window)),
                purchase_number - 1,
            ),
            "next_gap_days": F.datediff(
                F.lead(purchase_date).over(window), purchase_date
            ),
            "silent_days": F.datediff(F.lit(as_of), purchase_date),
        }
    )


def next_purchase_forecast(
    star: Star, as_of: date | None = None, horizon_days: int = CHURN_HORIZON_DAYS
) -> DataFrame:
    """Forecast each buyer's next purchase, given their inactivity up to ``as_of`` (default: the calendar's last day).

    * ``purchase_probability``: the probability of a purchase within ``horizon_days``.
    * ``return_probability``: the probability of a purchase within ``MAX_FORECAST_DAYS``, or the horizon if longer.
    * ``expected_purchase_date``: the expected date of that purchase, conditional on it occurring.

    All three are null if no customer has made a repeat purchase yet.
    """
    as_of = as_of or star.calendar.last
    gaps = materialize(purchase_gaps(star, as_of))
    is_censored = F.col("next_gap_days").isNull()
    buyers = gaps.filter(is_censored).join(
        star.dim_customer.select("customer_key", "customer_id"), "customer_key"
    )

    step_offsets = [
        step * STEP_DAYS
        for step in range(ceil(max(MAX_FORECAST_DAYS, horizon_days) / STEP_DAYS))
    ]
    days_ahead = F.col("days_ahead")
    # Repartition before the explode to avoid a larger shuffle for the window and the aggregation.
    steps_df = buyers.repartition(
        get_shuffle_partitions(gaps.sparkSession), "customer_key"
    )
    steps_df = steps_df.withColumn("days_ahead", F.explode(F.lit(step_offsets)))
    if gaps.filter(~is_censored).isEmpty():
        steps_df = steps_df.withColumn("rate", F.lit(None).cast("double"))
    else:
        unit_exposure_df = steps_df.withColumns(
            {"waited": F.col("silent_days") + days_ahead, "log_days": F.lit(0.0)}
        )
        steps_df = _fit_purchase_rate_model(gaps).transform(
            _with_predictors(unit_exposure_df)
        )

    hazard = F.col("rate") * STEP_DAYS
    cumulative_hazard_before = (
        F.sum(hazard).over(Window.partitionBy("customer_key").orderBy(days_ahead))
        - hazard
    )
    steps_df = steps_df.withColumn(
        "first_purchase", F.exp(-cumulative_hazard_before) * -F.expm1(-hazard)
    )
    days_in_horizon = F.greatest(
        F.least(horizon_days - days_ahead, F.lit(STEP_DAYS)), F.lit(0)
    )
    # Approximate the mean wait within a step: half the step at low rates, and 1 / rate at high rates.
    wait_in_step = STEP_DAYS / F.hypot(hazard, F.lit(2))
    mean_wait = ratio(
        F.sum(F.col("first_purchase") * (days_ahead + wait_in_step)),
        F.sum("first_purchase"),
    )
    history_cols = (
        "customer_id",
        "purchase_days",
        F.col("purchase_date").alias("last_purchase_date"),
        "mean_gap_days",
    )
    forecast_aggs = alias_all(
        purchase_probability=-F.expm1(-F.sum(F.col("rate") * days_in_horizon)),
        return_probability=-F.expm1(-F.sum(hazard)),
        expected_purchase_date=F.date_add(F.lit(as_of), F.ceil(mean_wait).cast("int")),
    )
    return (
        steps_df.groupBy("customer_key", *history_cols, "silent_days")
        .agg(*forecast_aggs)
        .drop("customer_key")
    )


def _fit_purchase_rate_model(gaps: DataFrame) -> GeneralizedLinearRegressionModel:
    duration = F.coalesce("next_gap_days", "silent_days")
    elapsed = F.col("waited")
    steps_df = (
        gaps.filter(duration > 0)
        .repartition(get_shuffle_partitions(gaps.sparkSession), "customer_key")
        .withColumn(
            "waited", F.explode(F.sequence(F.lit(0), duration - 1, F.lit(STEP_DAYS)))
        )
        .withColumn("log_days", F.log(F.least(duration - elapsed, F.lit(STEP_DAYS))))
        .withColumn(
            "bought",
            F.when(F.col("next_gap_days") <= elapsed + STEP_DAYS, 1.0).otherwise(0.0),
        )
    )
    regression = GeneralizedLinearRegression(
        family="poisson",
        labelCol="bought",
        offsetCol="log_days",
        predictionCol="rate",
        regParam=1e-4,
        tol=1e-3,
    )
    training_df = (
        _with_predictors(steps_df).select("features", "bought", "log_days").persist()
    )
    try:
        return drop_training_summary(regression.fit(training_df))
    finally:
        training_df.unpersist()


def _with_predictors(steps_df: DataFrame) -> DataFrame:
    elapsed = F.col("waited") + STEP_DAYS / 2
    purchase_count = F.col("purchase_days")
    smoothed_gap = (
        F.coalesce("mean_gap_days", F.lit(0)) * (purchase_count - 1) + _PRIOR_GAP_DAYS
    ) / purchase_count
    predictors = {
        "is_first": (purchase_count == 1).cast("double"),
        "log_purchases": F.log(purchase_count),
        "log_rhythm": F.log(smoothed_gap),
        "log_last_gap": F.log(F.coalesce("last_gap_days", smoothed_gap)),
        "log_elapsed": F.log(elapsed),
        "years_elapsed": elapsed / 365,
        "overdue": F.log1p(elapsed / smoothed_gap),
    }
    return VectorAssembler(inputCols=list(predictors), outputCol="features").transform(
        steps_df.withColumns(predictors)
    )
