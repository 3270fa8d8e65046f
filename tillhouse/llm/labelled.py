"""Size-bounded samples of labelled texts for training classifiers."""

from dataclasses import dataclass
from math import log

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.tasks import text_or_empty
from tillhouse.operators.frames import create_small_table, union_all
from tillhouse.sources.scratch import materialize, release

_CLASSES = (0, 1)
_NEWTON_STEPS = 30


@dataclass(frozen=True)
class SampleLimits:
    """Maximum rows and text bytes held in memory for training. Each class may use up to half of each limit."""

    rows: int = 10_000
    text_bytes: int = 16 << 20
    seed: int = 42


@dataclass(frozen=True)
class LabelledSample:
    """Untruncated texts with binary labels, plus the class counts of the full labelled population."""

    texts: list[bytes]
    labels: np.ndarray
    population: tuple[int, int]

    def has_both_classes(self) -> bool:
        """Return whether the sample contains both positive and negative examples."""
        return 0 < self.labels.sum() < len(self.labels)

    def prior_log_odds(self) -> float:
        """Return the smoothed log-odds of label 1 among all labelled documents."""
        return log((self.population[1] + 1) / (self.population[0] + 1))

    def weights(self) -> np.ndarray:
        """Return sample weights, normalized to a mean of 1, that restore the population's class proportions."""
        weights = (
            np.array(self.population)[self.labels]
            / np.bincount(self.labels)[self.labels]
        )
        return weights / weights.mean()

    def training_parts(self, n_folds: int) -> list[np.ndarray]:
        """Return a training mask per stratified cross-validation fold, or an empty list if a class is too small."""
        fold_ids = np.argsort(np.argsort(self.labels, kind="stable")) % n_folds
        return (
            [fold_ids != fold for fold in range(n_folds)]
            if np.bincount(self.labels).min() >= n_folds
            else []
        )

    def calibrate(self, margins: np.ndarray) -> tuple[float, float]:
        """Fit the slope and intercept that map margins to log-odds (Platt scaling), using Newton's method.

        Targets are smoothed away from 0 and 1 so that the slope stays finite when the margins are separable.
        """
        smoothing = 1 / (np.bincount(self.labels)[self.labels] + 2)
        targets = np.abs(self.labels - smoothing)
        weights = self.weights()
        features, params = np.column_stack([margins, np.ones(len(margins))]), np.zeros(
            2
        )

        def loss(params: np.ndarray) -> float:
            return weights @ (
                np.logaddexp(0, features @ params) - targets * (features @ params)
            )

        for _ in range(_NEWTON_STEPS):
            predicted = sigmoid(features @ params)
            hessian = features.T * (weights * predicted * (1 - predicted)) @ features
            step = (
                np.linalg.pinv(hessian) @ features.T @ (weights * (predicted - targets))
            )
            params = min((params - step / 4**damping for damping in range(4)), key=loss)
        return float(params[0]), float(params[1])


def draw_sample(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    limits: SampleLimits = SampleLimits(),
) -> LabelledSample:
    """Sample documents from each class, ordered by a seeded hash of ``doc_id``, up to the given limits.

    Texts that exceed the remaining byte budget are skipped, never truncated. Null texts are treated as empty. Labels
    other than 0 or 1, or with no matching document, are ignored. Duplicate ids count once, using their maximum label
    and maximum text.
    """
    valid_labels = materialize(
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .filter(F.col("label").isin(*_CLASSES))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .withColumn("lot", F.xxhash64(F.lit(limits.seed), "doc_id"))
    )
    population = dict(valid_labels.groupBy("label").count().collect())
    sampled = union_all(
        valid_labels.filter(F.col("label") == label)
        .orderBy("lot", "doc_id")
        .limit(limits.rows // 2)
        for label in _CLASSES
    )
    texts = documents.select(
        "doc_id", text_or_empty().cast("binary").alias("text")
    ).join(F.broadcast(sampled), "doc_id")
    texts = materialize(
        texts.groupBy("lot", "doc_id", "label").agg(F.max("text").alias("text"))
    )

    remaining_bytes = dict.fromkeys(_CLASSES, limits.text_bytes // 2)
    selected_ids = []
    for _, doc_id, label, n_bytes in sorted(
        texts.withColumn("text", F.length("text")).collect()
    ):
        if n_bytes <= remaining_bytes[label]:
            remaining_bytes[label] -= n_bytes
            selected_ids.append((doc_id,))
    selected_df = F.broadcast(
        create_small_table(documents.sparkSession, selected_ids, "doc_id long")
    )
    rows = sorted(
        texts.join(selected_df, "doc_id", "left_semi")
        .select("lot", "doc_id", "label", "text")
        .collect()
    )
    release(valid_labels, texts)
    return LabelledSample(
        texts=[bytes(row.text) for row in rows],
        labels=np.array([row.label for row in rows], np.int64),
        population=(population.get(0, 0), population.get(1, 0)),
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))
