"""Text quality classification with NBSVM, a support vector machine on Naive Bayes features (Wang and Manning, 2012).

Binary n-gram features are scaled by their log-count ratio between high-quality and low-quality texts. A linear model
with hinge loss is trained on these vectors by dual coordinate descent (Hsieh et al., 2008), and its margins are
converted to probabilities by Platt scaling fitted on cross-validated margins (Platt, 1999).

N-grams are extracted from both words and word shapes. A shape encodes a word's case pattern, its punctuation and
whether it repeats the previous word, so the model generalizes to words and languages with no labelled data.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import run_start_mask, distinct, extend_hash
from tillhouse.llm.labelled import LabelledSample, sigmoid
from tillhouse.llm.tasks import map_text_batches, iter_batch_slices
from tillhouse.llm.words import split_words

QUALITY_THRESHOLD = 0.7

_BUCKET_BITS = 21
_WORD_ORDER, _SHAPE_ORDER = 2, 3
_BYTES_PER_CHUNK = 1 << 19

# Map uppercase letters to "A", digits to "0", whitespace to " ", and lowercase letters and non-ASCII bytes to "a".
_CHAR_SHAPE_TABLE = bytes.maketrans(
    (
        string.ascii_uppercase
        + string.digits
        + string.whitespace
        + string.ascii_lowercase
    ).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b" " * 6 + b"a" * (26 + 128),
)


@dataclass(frozen=True)
class QualitySettings:
    """Training hyperparameters for the quality classifier.

    Attributes:
        smoothing: Additive smoothing applied to n-gram counts after both classes are scaled to the same total.
        cost: Penalty for margin violations (the SVM parameter C).
        tolerance: Training stops when all projected gradients are below this value, or after ``max_passes``.
        folds: Number of cross-validation folds used for probability calibration.
    """

    smoothing: float = 1.0
    cost: float = 10.0
    tolerance: float = 0.1
    max_passes: int = 30
    folds: int = 3
    seed: int = 42


@dataclass(frozen=True)
class QualityModel:
    """Log-count ratios and weights per n-gram bucket, with the slope and intercept that map margins to log-odds."""

    ratios: np.ndarray
    weights: np.ndarray
    slope: float
    intercept: float

    def margins(self, rows: Sequence[np.ndarray]) -> np.ndarray:
        """Return the margin, excluding the bias, for each text given as an array of distinct bucket indices."""
        return np.array(
            [
                self.weights.take(row) @ _l2_normalize(self.ratios.take(row))
                for row in rows
            ],
            np.float64,
        )

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability that each UTF-8 text is high quality."""
        return sigmoid(self.slope * self.margins(hash_ngrams(texts)) + self.intercept)


def fit_quality(
    sample: LabelledSample, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Train on a sample where label 1 means high quality. If either class is missing, the model predicts the prior."""
    if not sample.has_both_classes():
        zeros = np.zeros(1 << _BUCKET_BITS, np.float32)
        return QualityModel(zeros, zeros, 0.0, sample.prior_log_odds())
    rows = [
        row
        for batch in iter_batch_slices(sample.texts, _BYTES_PER_CHUNK)
        for row in hash_ngrams(sample.texts[batch])
    ]
    model = _fit_svm(rows, sample.labels, settings)

    margins = model.margins(rows) + model.intercept
    for train_mask in sample.training_parts(settings.folds):
        fold_model = _fit_svm(
            list(compress(rows, train_mask)), sample.labels[train_mask], settings
        )
        margins[~train_mask] = (
            fold_model.margins(list(compress(rows, ~train_mask))) + fold_model.intercept
        )
    slope, intercept = sample.calibrate(margins)
    return QualityModel(
        model.ratios, model.weights, slope, slope * model.intercept + intercept
    )


def score_quality(
    documents: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Add ``score``, the probability of high quality, and ``predicted``, which is 1 when ``score >= threshold``.

    Null or empty text has no n-grams, so its score depends only on the intercept. Long text is not truncated; L2
    normalization keeps scores comparable. Rows are scored independently, so duplicates are preserved and empty input
    produces empty output. Existing ``score`` and ``predicted`` columns are replaced; all others pass through.
    """
    scored = documents.withColumn(
        "score", map_text_batches(documents, model.scores, "double")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows that ``score_quality`` classifies as high quality, preserving the input schema."""
    return documents.filter(
        map_text_batches(documents, model.scores, "double") >= threshold
    )


def hash_ngrams(texts: Sequence[bytes]) -> list[np.ndarray]:
    """Return the distinct hash buckets of each text's word and shape n-grams."""
    words = split_words(texts)
    text_indices = words.owners()
    word_hashes = words.hashes()
    is_repeat = ~run_start_mask(word_hashes) & ~run_start_mask(text_indices)
    char_shapes = (
        np.frombuffer(text.translate(_CHAR_SHAPE_TABLE), np.uint8) for text in texts
    )
    shape_hashes = split_words(
        [chars.compress(run_start_mask(chars)).tobytes() for chars in char_shapes], None
    ).hashes()

    keys = []
    for tokens, order in (
        (word_hashes, _WORD_ORDER),
        (extend_hash(shape_hashes, is_repeat), _SHAPE_ORDER),
    ):
        ngrams = tokens
        for offset in range(order):
            ngrams = extend_hash(ngrams[:-1], tokens[offset:]) if offset else ngrams
            packed_keys = text_indices[offset:] << _BUCKET_BITS | (
                ngrams >> np.uint64(64 - _BUCKET_BITS)
            ).view(np.int64)
            keys.append(
                packed_keys.compress(
                    text_indices[: len(packed_keys)] == text_indices[offset:]
                )
            )
    keys = distinct(np.concatenate(keys))
    buckets = (keys & ((1 << _BUCKET_BITS) - 1)).astype(np.int32)
    return np.split(
        buckets, np.searchsorted(keys, np.arange(1, len(texts)) << _BUCKET_BITS)
    )


def log_count_ratios(
    rows: Sequence[np.ndarray], labels: np.ndarray, smoothing: float
) -> np.ndarray:
    """Return the log ratio of each bucket's relative frequency in positive versus negative texts, or 0 if unseen."""
    counts = np.zeros((2, 1 << _BUCKET_BITS), np.float32)
    for row, label in zip(rows, labels):
        counts[label, row] += 1
    totals = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    counts *= totals.mean() / totals
    counts += smoothing
    return np.log(counts[1] / counts[0])


def dual_coordinate_descent(
    rows: Sequence[np.ndarray],
    scales: np.ndarray,
    signs: np.ndarray,
    settings: QualitySettings,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimize half the squared L2 norm plus ``cost`` times the hinge loss.

    A row's feature vector is ``scales`` indexed by its buckets, then L2-normalized. Each step solves exactly for one
    row's dual variable and updates the weights along that row's vector.
    """
    vectors = [_l2_normalize(scales.take(row)) for row in rows]
    weights = np.zeros_like(scales)
    bias = 0.0
    duals = [0.0] * len(rows)
    rng = np.random.default_rng(settings.seed)
    for _ in range(settings.max_passes):
        max_gradient = 0.0
        for index in rng.permutation(len(rows)).tolist():
            row_weights = weights.take(rows[index])
            vector = vectors[index]
            sign = int(signs[index])
            gradient = sign * (float(row_weights @ vector) + bias) - 1
            dual = min(
                max(duals[index] - gradient / (float(vector @ vector) + 1), 0.0),
                settings.cost,
            )
            if step := sign * (dual - duals[index]):
                weights[rows[index]] = row_weights + step * vector
                bias, duals[index], max_gradient = (
                    bias + step,
                    dual,
                    max(max_gradient, abs(gradient)),
                )
        if max_gradient < settings.tolerance:
            break
    return weights, bias


def _fit_svm(
    rows: Sequence[np.ndarray], labels: np.ndarray, settings: QualitySettings
) -> QualityModel:
    """Train an uncalibrated model that uses the raw margins as log-odds."""
    ratios = log_count_ratios(rows, labels, settings.smoothing)
    weights, bias = dual_coordinate_descent(rows, ratios, 2 * labels - 1, settings)
    return QualityModel(ratios, weights, 1.0, bias)


def _l2_normalize(vector: np.ndarray) -> np.ndarray:
    return vector / (np.sqrt(vector @ vector) or 1)
