"""Tests for metrics, thresholds, risk tiers and actions against hand-written cases and brute-force references."""

import random
from decimal import Decimal

import numpy as np
import pytest

from tests.builders import collect_as_dict
from tillhouse.churn import scoring
from tillhouse.churn.scorecard import Scorecard
from tillhouse.operators.frames import create_small_table
from tillhouse.queries import retention as queries


def make_scored_df(spark, rows):
    return create_small_table(spark, rows, "churn_probability double, churn_90d int")


def average_precision(scores: np.ndarray, labels: np.ndarray) -> float:
    all_scores = np.sort(-scores)
    churner_scores = np.sort(-scores[labels == 1])
    return np.mean(
        np.searchsorted(churner_scores, churner_scores, "right")
        / np.searchsorted(all_scores, churner_scores, "right")
    )


def test_risk_tiers_and_actions_at_boundary_values(spark):
    cases = {
        (0.8, "800.00", "Bronze"): "Automated Win-Back",
        (0.8, "800.01", "Bronze"): "VIP Concierge",
        (0.8, "0.00", "Gold"): "VIP Concierge",
        (0.8, "0.00", None): "Automated Win-Back",
        (0.7999, "500.01", "Gold"): "Targeted Product",
        (0.5, "500.00", "Gold"): "Dynamic Cart",
        (0.25, "900.00", "Gold"): "Category Exploration",
        (0.2499, "900.00", "Gold"): "Standard Marketing",
    }
    rows = [(probability, Decimal(spend), tier) for probability, spend, tier in cases]
    scored_df = create_small_table(
        spark,
        rows,
        "churn_probability double, total_net_spend decimal(18,2), loyalty_tier string",
    )
    actions = scoring.with_action(scoring.with_risk_tier(scored_df)).collect()
    assert [" ".join(row.prescribed_action.split()[:2]) for row in actions] == list(
        cases.values()
    )


def test_risk_tier_uses_rounded_probability(features):
    below_threshold_model = Scorecard(float(np.log(0.79996 / 0.20004)), {})
    row = scoring.score_customers(features, below_threshold_model).first()
    assert (row.churn_probability, row.risk_tier) == (0.8, scoring.CRITICAL)


def test_scoring_error_lists_missing_feature_columns(features):
    with pytest.raises(ValueError, match="age, region"):
        scoring.score_customers(features.drop("age", "region"), Scorecard(0.0, {}))


def test_permutation_importance_ranks_all_features_on_edge_case_data(
    strained_spark, odd_dir
):
    is_top_by_rank = collect_as_dict(
        queries.permutation_importance(strained_spark, odd_dir),
        "importance_rank",
        "is_top",
    )
    assert is_top_by_rank == {rank: rank <= 15 for rank in range(1, 25)}
