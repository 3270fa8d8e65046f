"""Tests for fitted models: holdout accuracy, training objective and invariance to irrelevant factors."""

from datetime import date, timedelta
from math import exp

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.builders import make_order_line, make_star
from tests.comparison import assert_same_rows, run_reference_sql
from tillhouse.churn import intervals, models
from tillhouse.churn.features import LABEL_COL
from tillhouse.churn.models import PROBABILITY_COL, RandomForestLearner, LogisticLearner
from tillhouse.churn.scorecard import Scorecard
from tillhouse.churn.scoring import CRITICAL, score_customers
from tillhouse.queries import inputs
from tillhouse.sources.scratch import materialize


@pytest.fixture(scope="module")
def many_levels(features):
    """Return features with about 1,500 payment methods, where only the alphabetically last one predicts churn."""
    rare_payment = F.concat(
        F.lit("note "), F.pmod(F.xxhash64("customer_id"), F.lit(10**6)).cast("string")
    )
    is_rare = F.pmod(F.xxhash64(F.lit("rare"), "customer_id"), F.lit(100)) < 48
    overrides = {
        "primary_payment": F.when(is_rare, rare_payment).otherwise("voucher"),
        LABEL_COL: (~is_rare).cast("int"),
    }
    return materialize(features.withColumns(overrides))


def kind(learner):
    return type(learner).__name__


def test_scorecard_handles_twenty_thousand_terms(spark, features):
    terms_df = spark.range(20_000).selectExpr(
        "string(id) AS term_name",
        "if(id < 1000, 'frequency', 'primary_payment') AS feature_name",
        "concat('note ', id % 15000) AS match_value",
        "if(id < 1000, 0.0001D, id / 20000) AS weight",
    )
    customer_df = features.limit(1).withColumns(
        {"frequency": F.lit(3), "primary_payment": F.lit("note 4000")}
    )
    scored_row = Scorecard.from_terms(terms_df).predict(customer_df).first()
    assert scored_row[PROBABILITY_COL] == pytest.approx(
        1 / (1 + exp(-(3 * 0.1 + 0.2 + 0.95)))
    )


def test_random_forest_is_independent_of_parallelism(features, monkeypatch):
    monkeypatch.setattr(models, "ROWS_PER_TASK", 1_000)
    predictions = []
    for num_cores in (1, 64):
        monkeypatch.setattr(SparkContext, "defaultParallelism", num_cores)
        predictions.append(
            models.fit_model(features, RandomForestLearner(trees=5)).predict(features)
        )
    assert_same_rows(*predictions)


def test_inactive_high_value_customer_gets_vip_concierge_action(features):
    profile = {
        "recency_days": 400.0,
        "orders_last_30d": 0,
        "orders_last_90d": 0,
        "order_velocity_ratio": 0.0,
    }
    profile |= {"frequency": 3, "total_net_spend": 950.0, "loyalty_tier": "Gold"}
    customer_df = (
        features.orderBy(F.desc("customer_id"))
        .limit(1)
        .withColumns({k: F.lit(v) for k, v in profile.items()})
    )
    scored_row = score_customers(
        customer_df, models.fit_model(features, LogisticLearner(max_iterations=20))
    ).first()
    assert scored_row.risk_tier == CRITICAL and scored_row.prescribed_action.startswith(
        "VIP Concierge"
    )


@pytest.mark.parametrize(
    "learner",
    [LogisticLearner(max_iterations=2), RandomForestLearner(trees=2)],
    ids=kind,
)
def test_models_predict_after_session_uses_observation(features, learner):
    row_count = features.observe(Observation(), F.count("*").alias("rows")).count()
    assert (
        len(models.fit_model(features, learner).predict(features).collect())
        == row_count
    )


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_data_fits_model_without_coefficients(features, label):
    single_class_df = features.where(F.col(LABEL_COL) == label)
    assert models.logistic_coefficients(single_class_df).collect() == []
    assert (
        models.fit_model(single_class_df, LogisticLearner())
        .predict(single_class_df)
        .first()[PROBABILITY_COL]
        == label
    )


def test_purchase_forecast_predicts_next_quarter(spark, larger_sample_dir):
    as_of = date(2025, 9, 30)
    forecast = intervals.next_purchase_forecast(
        inputs.load_star(spark, larger_sample_dir), as_of
    ).toPandas()
    orders = run_reference_sql("described_orders", larger_sample_dir).to_pandas()
    future_orders = orders[
        orders.is_completed
        & (orders.full_date > as_of)
        & (orders.full_date <= as_of + timedelta(days=90))
    ]
    repurchased = forecast.customer_id.isin(future_orders.customer_id)
    probability = forecast.purchase_probability

    assert (
        np.greater.outer(
            probability[repurchased].to_numpy(), probability[~repurchased].to_numpy()
        ).mean()
        > 0.9
    )
    assert probability.mean() == pytest.approx(repurchased.mean(), abs=0.05)
    assert ((probability - repurchased) ** 2).mean() < 0.6 * repurchased.var()
    assert (forecast.expected_purchase_date.dropna() > as_of).all()


def test_forecast_is_null_without_repeat_purchase_days(spark):
    (row,) = intervals.next_purchase_forecast(
        make_star(spark, [make_order_line("1"), make_order_line("2")])
    ).collect()
    assert (
        row.purchase_days,
        row.expected_purchase_date,
        row.purchase_probability,
    ) == (1, None, None)
