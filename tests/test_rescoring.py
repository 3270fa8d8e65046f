"""Tests that optimizations for repeatedly scoring the same customers leave scores unchanged."""

from pyspark.sql import functions as F

from tests.builders import collect_as_dict
from tillhouse.churn import scoring
from tillhouse.churn.features import NUMERIC_INPUTS, CATEGORICAL_INPUTS
from tillhouse.churn.models import PROBABILITY_COL
from tillhouse.churn.scorecard import Scorecard
from tillhouse.operators.frames import create_small_table


def test_precomputed_categorical_weights_preserve_scorecard_scores(spark):
    categorical_col = F.get(F.lit(["north", "south"]), (F.col("id") % 3).cast("int"))
    numeric_col = F.nullif(F.col("id"), F.lit(4)).cast("decimal(18,2)") / 7
    features_df = spark.range(30).withColumns(
        dict.fromkeys(NUMERIC_INPUTS, numeric_col)
        | dict.fromkeys(CATEGORICAL_INPUTS, categorical_col)
    )
    weights_df = create_small_table(
        spark,
        [("region=north", 0.3), ("region=Unknown", -0.7)],
        "input_name string, weight double",
    )
    scorecard = Scorecard(0.1, {"age": 0.2}, ["region"], weights_df)
    precomputed_df, numeric_scorecard = scoring.precompute_for_rescoring(
        features_df, scorecard
    )
    assert not numeric_scorecard.text_inputs
    assert collect_as_dict(
        numeric_scorecard.predict(precomputed_df), "id", PROBABILITY_COL
    ) == collect_as_dict(scorecard.predict(features_df), "id", PROBABILITY_COL)


def test_published_probabilities_round_half_up(spark):
    class StubModel:
        def predict(self, df):
            return df.withColumn(PROBABILITY_COL, F.col("exact"))

    probabilities_df = spark.range(200_001).select(
        (F.col("id") / 200_000).alias("exact")
    )
    assert (
        scoring.with_probability(probabilities_df, StubModel())
        .filter(F.col(PROBABILITY_COL) != F.round("exact", 4))
        .isEmpty()
    )
