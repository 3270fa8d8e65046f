"""Class-balanced churn classifiers. A fitted model is a ``PipelineModel`` that includes its preprocessing stages."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from math import ceil

from pyspark import SparkContext, StorageLevel
from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.wrapper import JavaModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.churn.boosting import BoostedTreesModel, Boosting, boost
from tillhouse.churn.features import LABEL_COL, validate_model_inputs
from tillhouse.churn.inputs import VECTOR, fit_inputs
from tillhouse.churn.splits import ClassBalance, class_balance
from tillhouse.operators.frames import (
    create_empty_table,
    run_concurrently,
    create_small_table,
)
from tillhouse.settings import SEED
from tillhouse.sources.scratch import get_checkpoint_dir

PROBABILITY_COL = "churn_probability"

_COLUMN_PARAMS = {
    "featuresCol": VECTOR,
    "labelCol": LABEL_COL,
    "weightCol": "class_weight",
}

# The random forest samples per partition, so partitioning must depend only on the data, never on the cluster.
# Fitting makes many short passes, so with much smaller tasks the scheduling overhead would exceed the run time.
ROWS_PER_TASK = 100_000


@dataclass(frozen=True)
class LogisticLearner:
    """L2-regularized logistic regression that minimizes weighted log loss plus half the sum of squared coefficients."""

    max_iterations: int = 1_000
    tolerance: float = 1e-6

    def estimator(self, num_rows: int) -> Estimator:
        """Build the estimator. MLlib averages the loss over the rows, so the penalty is divided by the row count too."""
        return LogisticRegression(
            maxIter=self.max_iterations,
            tol=self.tolerance,
            regParam=1 / num_rows,
            standardization=False,
            **_COLUMN_PARAMS,
        )


@dataclass(frozen=True)
class RandomForestLearner:
    """Hyperparameters for a random forest classifier."""

    trees: int = 150
    max_depth: int = 7
    min_leaf_rows: int = 4
    seed: int = SEED

    def estimator(self) -> Estimator:
        """Build the MLlib estimator with these hyperparameters."""
        return RandomForestClassifier(
            numTrees=self.trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            seed=self.seed,
            **_COLUMN_PARAMS,
        )


Learner = LogisticLearner | RandomForestLearner | Boosting


@dataclass(frozen=True)
class TrainedModel:
    """A fitted pipeline of preprocessing stages and a classifier."""

    pipeline: PipelineModel

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add the unrounded ``churn_probability`` to rows that have the 24 model inputs."""
        validate_model_inputs(rows)
        probability = vector_to_array("probability")[1].alias(PROBABILITY_COL)
        return self.pipeline.transform(rows).select(*rows.columns, probability)

    def save(self, path: str) -> None:
        """Save the model, overwriting any existing model at ``path``."""
        self.pipeline.write().overwrite().save(path)


@dataclass(frozen=True)
class TrainingSet:
    """Encoded, class-weighted training data that can be reused across learners."""

    encoder: PipelineModel
    slots: DataFrame
    vectors: DataFrame
    balance: ClassBalance

    def classifier(self, learner: Learner) -> Transformer:
        """Fit a classifier on the encoded rows. Single-class data yields a classifier that always predicts that class."""
        if self.balance.churn_rate in (0, 1):
            return _constant_classifier(self.balance.churn_rate)
        match learner:
            case LogisticLearner():
                return drop_training_summary(
                    learner.estimator(self.balance.rows).fit(self.vectors)
                )
            case RandomForestLearner():
                return drop_training_summary(learner.estimator().fit(self.vectors))
            case Boosting():
                (boosting_result,) = boost([self.vectors], [learner])
                return BoostedTreesModel.of(boosting_result.ensemble(learner))
        raise TypeError(f"Not a learner: {learner!r}")

    def fit(self, learner: Learner) -> TrainedModel:
        """Fit a classifier and append it to this training set's preprocessing stages."""
        return TrainedModel(
            PipelineModel([*self.encoder.stages, self.classifier(learner)])
        )


@contextmanager
def training_sets(
    dfs: Sequence[DataFrame], exact_medians: bool = True
) -> Iterator[list[TrainingSet]]:
    """Fit preprocessing and class weights on each DataFrame separately, caching the vectors until the context exits."""
    spark = dfs[0].sparkSession
    get_checkpoint_dir(spark)
    prepared_sets = run_concurrently(
        spark, [partial(_prepare_training_set, rows, exact_medians) for rows in dfs]
    )
    try:
        for training_set in prepared_sets:
            training_set.vectors.persist(StorageLevel.MEMORY_AND_DISK)
        yield prepared_sets
    finally:
        for training_set in prepared_sets:
            training_set.vectors.unpersist()


def fit_model(rows: DataFrame, learner: Learner) -> TrainedModel:
    """Fit preprocessing, class weights and the learner on materialized rows."""
    with training_sets([rows]) as (training_set,):
        return training_set.fit(learner)


def logistic_coefficients(
    rows: DataFrame, learner: LogisticLearner = LogisticLearner(tolerance=1e-7)
) -> DataFrame:
    """Return each input's churn log-odds per standard deviation or indicator. Empty unless both classes are present."""
    spark = rows.sparkSession
    if not 0 < class_balance(rows).churn_rate < 1:
        return create_empty_table(
            spark, {"input_name": "string", "coefficient": "double"}
        )
    with training_sets([rows]) as (training_set,):
        model = training_set.classifier(learner)
    coefficients_df = create_small_table(
        spark,
        list(enumerate(model.coefficients.toArray())),
        "slot int, coefficient double",
    )
    intercept_df = create_small_table(
        spark, [("intercept", model.intercept)], "input_name string, coefficient double"
    )
    return intercept_df.unionByName(
        training_set.slots.join(coefficients_df, "slot").drop("slot")
    )


def drop_training_summary(model: JavaModel) -> JavaModel:
    """Drop an MLlib model's training summary.

    The summary references the SparkSession and would be serialized with every scoring task. Serialization fails
    once the session has used an ``Observation``.
    """
    model._java_obj.setSummary(SparkContext.getOrCreate()._jvm.scala.Option.empty())
    return model


def _constant_classifier(probability: float) -> Transformer:
    statement = f"SELECT *, {1 - probability}D AS _stays, {probability}D AS _churns FROM __THIS__"
    assembler = VectorAssembler(
        inputCols=["_stays", "_churns"], outputCol="probability"
    )
    return PipelineModel([SQLTransformer(statement=statement), assembler])


def _prepare_training_set(rows: DataFrame, exact_medians: bool) -> TrainingSet:
    balance = class_balance(rows)
    if balance.rows == 0:
        raise ValueError("There are no rows to train on")
    encoder, slots = fit_inputs(rows, exact_medians).repeatable().encoder(rows)

    label = (
        F.col(LABEL_COL)
        .cast("double")
        .alias(LABEL_COL, metadata={"ml_attr": {"type": "nominal", "num_vals": 2}})
    )
    vectors = encoder.transform(rows).select(
        "customer_id", VECTOR, label, balance.weight().alias("class_weight")
    )
    # Deterministic partitioning and ordering keep seeded fits reproducible, even if a lost partition is recomputed.
    partitioned_df = vectors.repartition(
        ceil(balance.rows / ROWS_PER_TASK), "customer_id"
    )
    return TrainingSet(
        encoder,
        slots,
        partitioned_df.sortWithinPartitions("customer_id").drop("customer_id"),
        balance,
    )
