"""MinHash sketches of word shingles, and the sequential Bayesian test of Satuluri and Parthasarathy (2012).

Two sets share a MinHash value with probability equal to their Jaccard similarity. LSH banding generates candidate
pairs. Additional independent values are then compared in batches, and a candidate is pruned as soon as its posterior
probability of reaching the threshold is negligible. Exact similarity is computed only for the remaining candidates.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from math import ceil, comb, log

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_hexdigest

from tillhouse.llm.arrays import distinct, extend_hash, offsets, concat_ranges
from tillhouse.llm.words import TokenizedTexts, split_words

SKETCH_SCHEMA = (
    "n_shingles long, fingerprint string, bands array<long>, signature binary"
)

_SHINGLES_PER_CHUNK = 256
_MAX_BAND_ROWS = 16


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and accuracy settings for near-duplicate detection.

    Attributes:
        shingle_words: Number of consecutive words per shingle. A shorter, non-empty text forms a single shingle.
        threshold: Minimum Jaccard similarity for two shingle sets to count as near duplicates.
        miss_probability: Maximum probability that a pair exactly at the threshold shares no band. Candidates are also
            pruned when their posterior probability of reaching the threshold falls below this value.
        batch_size: Number of signature values compared between posterior checks.
        n_batches: Number of batches per signature.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-6
    batch_size: int = 64
    n_batches: int = 4
    seed: int = 42

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_probability < 1
            and self.shingle_words > 0
        ):
            raise ValueError(
                "The threshold and the miss probability are fractions, and a shingle needs a word"
            )

    @property
    def band_rows(self) -> int:
        """The largest band size at which a pair at the threshold matches a band with probability at least 0.3."""
        return max(
            (
                rows
                for rows in range(1, _MAX_BAND_ROWS + 1)
                if self.threshold**rows >= 0.3
            ),
            default=1,
        )

    @property
    def n_bands(self) -> int:
        """The number of bands needed to stay within ``miss_probability``."""
        band_miss_probability = 1 - self.threshold**self.band_rows
        return (
            ceil(log(self.miss_probability) / log(band_miss_probability))
            if band_miss_probability
            else 1
        )

    def fewest_matches(self) -> list[int]:
        """Return the minimum cumulative match count a candidate needs after each batch to avoid pruning.

        Under a uniform prior, ``m`` matches in ``n`` values give a Beta(m + 1, n - m + 1) posterior. Its mass above
        the threshold equals the binomial CDF at ``m`` for ``n + 1`` trials with the threshold as success probability.
        """
        t, min_matches = Fraction(str(self.threshold)), []
        for trials in range(
            self.batch_size + 1, self.batch_size * self.n_batches + 2, self.batch_size
        ):
            cdf = accumulate(
                float(comb(trials, m) * t**m * (1 - t) ** (trials - m))
                for m in range(trials - 1)
            )
            min_matches.append(
                sum(probability < self.miss_probability for probability in cdf)
            )
        return min_matches


def sketch(settings: SimilaritySettings, texts: Sequence[bytes]) -> list[tuple]:
    """Compute a ``SKETCH_SCHEMA`` tuple for each text.

    The fingerprint hashes the full shingle set; the signature stores one byte per MinHash value.
    """
    words = split_words(texts)
    columns, bounds = _shingle_columns(words, words.hashes(), settings.shingle_words)
    shingles = next(columns)
    for column in columns:
        shingles = extend_hash(shingles, column)

    n_band_hashes = settings.n_bands * settings.band_rows
    n_hashes = n_band_hashes + settings.batch_size * settings.n_batches
    multipliers = (
        np.random.default_rng(settings.seed).integers(
            1 << 32, size=n_hashes, dtype=np.uint32
        )
        | 1
    )
    minhashes = np.full((len(texts), n_hashes), np.iinfo(np.uint32).max, np.uint32)
    sizes, fingerprints = [], []
    for text_minhashes, start, end in zip(minhashes, bounds, bounds[1:]):
        shingle_set = distinct(shingles[start:end])
        sizes.append(len(shingle_set))
        fingerprints.append(xxh3_128_hexdigest(shingle_set))
        odd_hashes = shingle_set.astype(np.uint32) | 1
        for chunk_start in range(0, len(odd_hashes), _SHINGLES_PER_CHUNK):
            permuted = (
                odd_hashes[chunk_start : chunk_start + _SHINGLES_PER_CHUNK, None]
                * multipliers
            )
            np.minimum(text_minhashes, permuted.min(axis=0), out=text_minhashes)

    bands = np.arange(settings.n_bands, dtype=np.uint64)
    for row in np.split(minhashes[:, :n_band_hashes], settings.band_rows, axis=1):
        bands = extend_hash(bands, row)
    # Truncating to one byte adds random collisions, which can only delay pruning.
    signatures = (minhashes[:, n_band_hashes:] >> 1).astype(np.uint8)
    return list(zip(sizes, fingerprints, bands.view(np.int64), map(bytes, signatures)))


def prune_candidates(
    signatures: np.ndarray,
    query_index: int,
    candidates: np.ndarray,
    min_matches: Sequence[int],
) -> np.ndarray:
    """Return the candidates that pass every batch of ``signatures`` (batch, text, value), most similar first."""
    matches = np.zeros(len(candidates), np.int64)
    for batch, cutoff in zip(signatures, min_matches):
        if not len(candidates):
            break
        matches += (batch[candidates] == batch[query_index]).sum(axis=1)
        candidates = candidates[matches >= cutoff]
        matches = matches[matches >= cutoff]
    return candidates[np.argsort(-matches, kind="stable")]


class ShingleSets:
    """Exact shingle sets for a batch of texts. Words and shingles are dictionary-encoded to avoid hash collisions."""

    def __init__(self, texts: Sequence[bytes], settings: SimilaritySettings) -> None:
        words = split_words(texts)
        word_ids = (
            words.strings().dictionary_encode().indices.to_numpy().astype(np.int64) + 1
        )
        word_bits = int(word_ids.max(initial=0)).bit_length()
        columns, bounds = _shingle_columns(words, word_ids, settings.shingle_words)
        shingles = next(columns)
        for column in columns:
            if int(shingles.max(initial=0)).bit_length() + word_bits > 63:
                shingles = np.unique(shingles, return_inverse=True)[1]
            shingles = shingles << word_bits | column
        encoded = pa.array(shingles).dictionary_encode()
        shingles = encoded.indices.to_numpy()

        shingle_sets = [
            distinct(shingles[start:end]) for start, end in zip(bounds, bounds[1:])
        ]
        self._sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
        self._starts = offsets(self._sizes)
        self._members = np.concatenate(shingle_sets)
        self._is_held = np.zeros(len(encoded.dictionary), bool)
        self._threshold = Fraction(settings.threshold).limit_denominator()

    def are_similar(self, query_index: int, candidates: np.ndarray) -> np.ndarray:
        """Test each non-empty candidate set against the query set for the Jaccard threshold, in integer arithmetic."""
        query_set = self._members[
            self._starts[query_index] : self._starts[query_index + 1]
        ]
        self._is_held[query_set] = True
        sizes = self._sizes[candidates]
        is_shared = self._is_held.take(
            self._members.take(concat_ranges(self._starts[candidates], sizes))
        )
        self._is_held[query_set] = False
        n_shared = np.add.reduceat(is_shared, offsets(sizes)[:-1], dtype=np.int64)
        return (
            n_shared * self._threshold.denominator
            >= (sizes + len(query_set) - n_shared) * self._threshold.numerator
        )


def _shingle_columns(
    words: TokenizedTexts, values: np.ndarray, width: int
) -> tuple[Iterator[np.ndarray], np.ndarray]:
    """Return one array of word values per shingle position, and the offsets of each text's shingles.

    A non-empty text with fewer than ``width`` words produces a single zero-padded shingle.
    """
    counts = words.counts()
    padded = np.zeros(len(values) + len(counts) * width, values.dtype)
    text_starts = words.bounds[:-1] + np.arange(len(counts)) * width
    padded[concat_ranges(text_starts, counts)] = values
    n_shingles = np.minimum(counts, np.maximum(counts - width + 1, 1))
    shingle_starts = concat_ranges(text_starts, n_shingles)
    return (padded[offset:].take(shingle_starts) for offset in range(width)), offsets(
        n_shingles
    )
