"""A toxicity classifier based on averaged subword embeddings (Joulin et al., 2016; Bojanowski et al., 2017).

Each text is represented by the mean of its subword embeddings and classified by a two-class linear softmax head.
The embeddings and head are trained jointly. An obfuscated spelling that is absent from the training data still
shares most of its character n-grams, and therefore most of its embeddings, with the original word.

A few abusive words determine the label of a long text, so the model could easily overfit to thousands of rare benign
words. Only the subwords most strongly associated with toxic texts get an embedding; all others use the zero vector.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.labelled import LabelledSample, sigmoid
from tillhouse.llm.subwords import NUM_BUCKETS, SubwordBags
from tillhouse.llm.tasks import MAX_BATCH_BYTES, map_text_batches, iter_batch_slices

DEFAULT_THRESHOLD = 0.3

# Number of zero vectors added to every mean, so that a single word cannot dominate a very short text.
_PADDING = 500

# Relative subword frequencies: 1e-3 within a text is a strong signal; 1e-5 in non-toxic text counts as common.
_TELLING_SHARE, _COMMON_SHARE = 1e-3, 1e-5

_MAX_CHUNK_BYTES = 1 << 18


@dataclass(frozen=True)
class ToxicitySettings:
    """Training hyperparameters.

    Attributes:
        subwords: Vocabulary size, i.e. the number of subwords that get an embedding.
        penalty: L2 regularization strength, relative to the summed log loss.
        steps: Number of full-batch Adam steps. The learning rate decays linearly from ``learning_rate`` to 0.
        folds: Number of cross-validation folds used to calibrate the softmax temperature and prior.
    """

    subwords: int = 2_048
    dimensions: int = 16
    penalty: float = 3.0
    steps: int = 150
    learning_rate: float = 0.05
    folds: int = 5
    seed: int = 42


@dataclass(frozen=True)
class ToxicityModel:
    """Model parameters: ``embeddings`` for the subword ``buckets``, and the two-class softmax ``head`` and ``bias``."""

    buckets: np.ndarray
    embeddings: np.ndarray
    head: np.ndarray
    bias: np.ndarray

    def pulls(self) -> np.ndarray:
        """Return each bucket's log-odds contribution. The head is linear, so it can be applied before averaging."""
        contributions = np.zeros(NUM_BUCKETS, np.float32)
        contributions[self.buckets] = self.embeddings @ (
            self.head[:, 1] - self.head[:, 0]
        )
        return contributions

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability that each UTF-8 text is toxic."""
        bags = SubwordBags(texts)
        return sigmoid(
            bags.sums(self.pulls()) / (bags.sizes() + _PADDING)
            + self.bias[1]
            - self.bias[0]
        )


def fit_toxicity(
    sample: LabelledSample, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model on a sample where label 1 means toxic. If either class is missing, the model predicts the prior."""
    if not sample.has_both_classes():
        empty_embeddings = np.zeros((0, settings.dimensions))
        prior = np.array([0, sample.prior_log_odds()])
        return ToxicityModel(
            np.zeros(0, np.int64),
            empty_embeddings,
            np.zeros((settings.dimensions, 2)),
            prior,
        )
    train_masks = [
        np.ones(len(sample.labels), bool),
        *sample.training_parts(settings.folds),
    ]
    vocabularies = _select_vocabularies(sample, train_masks, settings.subwords)
    text_ids, buckets, frequencies = _compute_bucket_weights(
        sample.texts, np.concatenate(vocabularies)
    )

    models, margins = [], np.zeros(len(sample.labels))
    for train_mask, vocabulary in zip(train_masks, vocabularies):
        entry_mask = train_mask[text_ids] & np.isin(buckets, vocabulary)
        rows = (np.cumsum(train_mask) - 1)[text_ids[entry_mask]]
        columns = np.searchsorted(vocabulary, buckets[entry_mask])
        model = _train(
            rows,
            columns,
            frequencies[entry_mask],
            sample.labels[train_mask],
            vocabulary,
            settings,
        )
        log_odds = (
            np.bincount(text_ids, model.pulls()[buckets] * frequencies, len(margins))
            + model.bias[1]
            - model.bias[0]
        )
        # Use out-of-fold margins, falling back to the full model for texts that are never held out.
        margins = np.where(train_mask, margins, log_odds) if models else log_odds
        models.append(model)
    slope, intercept = sample.calibrate(margins)
    full_model = models[0]
    return ToxicityModel(
        full_model.buckets,
        full_model.embeddings,
        slope * full_model.head,
        slope * full_model.bias + [0, intercept],
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, and ``predicted``, which is 1 if ``score >= threshold``.

    Null or empty text maps to the zero vector, so its score depends only on the bias. Long texts are not truncated
    and are scored by their density of abusive terms. Rows are scored independently, so duplicates are preserved and
    empty input produces empty output. Existing columns with these two names are overwritten; all others pass through.
    """
    scored_df = documents.withColumn(
        "score",
        map_text_batches(
            documents, model.scores, "double", max_bytes=MAX_BATCH_BYTES // 2
        ),
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _select_vocabularies(
    sample: LabelledSample, train_masks: Sequence[np.ndarray], vocab_size: int
) -> list[np.ndarray]:
    """For each training split, select the top buckets overrepresented in toxic texts, ranked by likelihood ratio."""
    doc_frequencies = np.zeros(
        (len(train_masks), 2, NUM_BUCKETS), np.min_scalar_type(len(sample.texts))
    )
    all_buckets_mask = np.ones(NUM_BUCKETS, bool)
    for batch in iter_batch_slices(sample.texts, _MAX_CHUNK_BYTES):
        text_ids, buckets, _ = SubwordBags(sample.texts[batch]).entries(
            all_buckets_mask
        )
        flat_indices = sample.labels[batch][text_ids] * NUM_BUCKETS + buckets
        for counts, train_mask in zip(doc_frequencies, train_masks):
            np.add.at(
                counts.ravel(),
                flat_indices,
                train_mask[batch][text_ids].astype(counts.dtype),
            )

    vocabularies = []
    for counts in doc_frequencies:
        class_rates = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
        candidates = np.flatnonzero(counts[1])
        candidates = candidates[
            counts[1, candidates] * class_rates[0]
            > counts[0, candidates] * class_rates[1]
        ]
        observed = counts[:, candidates].astype(np.float32)
        log_likelihood_ratios = (
            observed
            * np.log(np.maximum(observed, 1) / (observed.sum(axis=0) * class_rates))
        ).sum(axis=0)
        vocabularies.append(
            np.sort(
                candidates[
                    np.argsort(-log_likelihood_ratios, kind="stable")[:vocab_size]
                ]
            )
        )
    return vocabularies


def _compute_bucket_weights(
    texts: Sequence[bytes], selected_buckets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return sparse (text index, bucket, weight in the mean embedding) arrays for the selected buckets."""
    bucket_mask = np.zeros(NUM_BUCKETS, bool)
    batch_entries = []
    bucket_mask[selected_buckets] = True
    for batch in iter_batch_slices(texts, _MAX_CHUNK_BYTES):
        bags = SubwordBags(texts[batch])
        text_ids, buckets, counts = bags.entries(bucket_mask)
        batch_entries.append(
            (
                text_ids + batch.start,
                buckets,
                counts / (bags.sizes()[text_ids] + _PADDING),
            )
        )
    return tuple(map(np.concatenate, zip(*batch_entries)))


def _train(
    rows: np.ndarray,
    columns: np.ndarray,
    frequencies: np.ndarray,
    labels: np.ndarray,
    vocabulary: np.ndarray,
    settings: ToxicitySettings,
) -> ToxicityModel:
    """Jointly train the embeddings and softmax head on a sparse frequency matrix, with balanced class weights."""
    # Scale features so that the embeddings of subwords common in non-toxic text are updated most slowly.
    nontoxic_frequencies = np.bincount(
        columns, frequencies * (labels[rows] == 0), len(vocabulary)
    ) / np.count_nonzero(labels == 0)
    feature_scales = 1 / (
        _TELLING_SHARE * np.sqrt(1 + nontoxic_frequencies / _COMMON_SHARE)
    )
    inputs = frequencies * feature_scales[columns]
    sample_weights = len(labels) / 2 / np.bincount(labels)[labels]

    rng = np.random.default_rng(settings.seed)
    embeddings = rng.normal(0, 0.001, (len(vocabulary), settings.dimensions))
    head = rng.normal(0, 0.15, (settings.dimensions, 2))
    bias = np.zeros(2)
    optimizers = [_AdamOptimizer(parameters) for parameters in (embeddings, head, bias)]
    # With two classes, the softmax and its gradient depend only on the difference between the logits.
    class_signs = np.array([-1.0, 1.0])
    for step in range(settings.steps):
        log_odds = (
            np.bincount(
                rows, (embeddings @ (head @ class_signs))[columns] * inputs, len(labels)
            )
            + bias @ class_signs
        )
        errors = (sigmoid(log_odds) - labels) * sample_weights
        bucket_gradients = np.outer(
            np.bincount(columns, errors[rows] * inputs, len(vocabulary)), class_signs
        )
        gradients = (
            bucket_gradients @ head.T + settings.penalty * embeddings,
            embeddings.T @ bucket_gradients + settings.penalty * head,
            errors.sum() * class_signs,
        )
        for optimizer, gradient in zip(optimizers, gradients):
            optimizer.step(
                gradient, settings.learning_rate * (1 - step / settings.steps)
            )
    return ToxicityModel(vocabulary, embeddings * feature_scales[:, None], head, bias)


class _AdamOptimizer:
    """Adam optimizer that updates a parameter array in place (Kingma and Ba, 2015)."""

    def __init__(self, parameters: np.ndarray) -> None:
        self._parameters = parameters
        self._mean = 0.0
        self._square = 0.0
        self._steps = 0

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        self._steps += 1
        self._mean = 0.9 * self._mean + 0.1 * gradient
        self._square = 0.99 * self._square + 0.01 * gradient**2
        denominator = np.sqrt(self._square / (1 - 0.99**self._steps)) + 1e-8
        self._parameters -= (
            learning_rate * self._mean / (1 - 0.9**self._steps) / denominator
        )
