"""A linear churn model stored as a table of weighted terms."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.churn.features import (
    NUMERIC_INPUTS,
    CATEGORICAL_INPUTS,
    validate_model_inputs,
)
from tillhouse.churn.levels import indicator_name, with_level_values
from tillhouse.churn.models import PROBABILITY_COL


@dataclass(frozen=True)
class Scorecard:
    """A linear model of churn log-odds: an intercept, one weight per numeric input, and one per categorical level.

    ``per_level`` is an arbitrarily large lookup table of ``input_name`` and ``weight`` for the inputs in ``text_inputs``.
    """

    intercept: float
    per_unit: dict[str, float]
    text_inputs: Sequence[str] = ()
    per_level: DataFrame | None = None

    @classmethod
    def from_terms(cls, terms: DataFrame) -> "Scorecard":
        """Build a scorecard by summing term weights by input and level. Terms for unknown inputs are ignored."""
        feature = F.col("feature_name")
        valid_terms = terms.filter(
            feature.isin("intercept", *NUMERIC_INPUTS, *CATEGORICAL_INPUTS)
        )
        weights = dict(valid_terms.groupBy(feature).sum("weight").collect())
        per_level = (
            terms.filter(feature.isin(*CATEGORICAL_INPUTS))
            .groupBy(indicator_name(feature, F.col("match_value")).alias("input_name"))
            .agg(F.sum("weight").alias("weight"))
        )
        per_unit = {name: weights[name] for name in NUMERIC_INPUTS if name in weights}
        return cls(
            weights.get("intercept", 0.0),
            per_unit,
            [name for name in CATEGORICAL_INPUTS if name in weights],
            per_level,
        )

    def as_numbers(self, df: DataFrame) -> tuple[DataFrame, "Scorecard"]:
        """Cast numeric inputs to double and replace categorical levels with their weights.

        Return the encoded DataFrame and an all-numeric scorecard that produces the same scores on it.
        """
        validate_model_inputs(df)
        numeric_cols = {name: F.col(name).cast("double") for name in self.per_unit}
        weight_cols = {name: F.col(f"_{name}_weight") for name in self.text_inputs}
        encoded_df = with_level_values(
            df, self.per_level, self.text_inputs, "weight"
        ).withColumns(numeric_cols | weight_cols)
        return encoded_df.select(*df.columns), Scorecard(
            self.intercept, self.per_unit | dict.fromkeys(weight_cols, 1.0)
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the unrounded ``churn_probability``."""
        validate_model_inputs(df)
        numeric_terms = (
            F.coalesce(name, F.lit(0.0)) * weight
            for name, weight in self.per_unit.items()
        )
        categorical_terms = (
            F.coalesce(f"_{name}_weight", F.lit(0.0)) for name in self.text_inputs
        )
        log_odds = sum((*numeric_terms, *categorical_terms), F.lit(self.intercept))
        return (
            with_level_values(df, self.per_level, self.text_inputs, "weight")
            .withColumn(PROBABILITY_COL, 1 / (1 + F.exp(-log_odds)))
            .drop(*(f"_{name}_weight" for name in self.text_inputs))
        )
