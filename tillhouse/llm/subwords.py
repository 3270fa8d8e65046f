"""Hashed bag-of-subwords features: each word plus its character n-grams, including word boundary markers."""

from collections.abc import Sequence

import numpy as np

from tillhouse.llm.arrays import run_start_mask, extend_hash, offsets, concat_ranges
from tillhouse.llm.words import PUNCTUATION_TABLE, split_words

NUM_BUCKETS = 1 << 21

_HASH_SHIFT_BITS = np.uint64(65 - NUM_BUCKETS.bit_length())
_SHORTEST, _LONGEST = 3, 6
_WORDS_PER_BATCH = 1 << 12


class SubwordBags:
    """Subword features for a batch of UTF-8 texts, lowercased and split on non-alphanumeric ASCII characters.

    Consecutive repeats of a word count once. Subwords are computed once per distinct word, not per occurrence.
    """

    def __init__(self, texts: Sequence[bytes]) -> None:
        words = split_words(
            [text.decode(errors="replace").lower().encode() for text in texts],
            PUNCTUATION_TABLE,
        )
        encoded = words.strings().dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        text_ids = words.owners()
        is_run_start = run_start_mask(word_ids) | run_start_mask(text_ids)
        self._words = word_ids[is_run_start]
        self._words_in_text = np.bincount(text_ids[is_run_start], minlength=len(texts))
        vocabulary = encoded.dictionary.to_pylist()
        batches = [
            _hash_subwords(vocabulary[start : start + _WORDS_PER_BATCH])
            for start in range(0, len(vocabulary), _WORDS_PER_BATCH)
        ]
        self._buckets, self._buckets_in_word = map(
            np.concatenate, zip([np.zeros(0, np.int32)] * 2, *batches)
        )

    def sizes(self) -> np.ndarray:
        """Return the number of subwords in each text."""
        return _segment_sums(
            self._buckets_in_word.take(self._words), self._words_in_text
        )

    def sums(self, bucket_values: np.ndarray) -> np.ndarray:
        """Return the sum of ``bucket_values`` over the subwords of each text."""
        word_sums = _segment_sums(
            bucket_values.take(self._buckets), self._buckets_in_word
        )
        return _segment_sums(word_sums.take(self._words), self._words_in_text)

    def entries(
        self, bucket_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse (text index, bucket, count) arrays for the buckets selected by ``bucket_mask``."""
        text_ids = np.repeat(np.arange(len(self._words_in_text)), self._words_in_text)
        text_word_pairs, counts = np.unique(
            text_ids << 32 | self._words, return_counts=True
        )
        is_selected = bucket_mask.take(self._buckets)
        selected_per_word = _segment_sums(is_selected, self._buckets_in_word).astype(
            np.int64
        )
        word_ids = text_word_pairs & 0xFFFFFFFF
        buckets = self._buckets[is_selected][
            concat_ranges(
                offsets(selected_per_word)[word_ids], selected_per_word[word_ids]
            )
        ]

        # Pack the count into the low-order part of the sort key.
        stride = counts.max(initial=0) + 1
        packed = np.sort(
            np.repeat(
                (text_word_pairs >> 32) * NUM_BUCKETS * stride + counts,
                selected_per_word[word_ids],
            )
            + buckets * stride
        )
        keys = packed // stride
        run_starts = np.flatnonzero(run_start_mask(keys))
        return (
            keys[run_starts] // NUM_BUCKETS,
            keys[run_starts] % NUM_BUCKETS,
            np.add.reduceat(packed - keys * stride, run_starts),
        )


def _hash_subwords(words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the subword buckets in word order and the count per word. Spaces serve as boundary markers."""
    padded = b" " + b"  ".join(words) + b" "
    code_points = np.frombuffer(padded.decode().encode("utf-32-le"), "<u4")
    start_markers, end_markers = (
        np.flatnonzero(code_points == ord(" ")).reshape(-1, 2).T
    )
    padded_lengths = end_markers + 1 - start_markers
    ngram_lengths = np.arange(_SHORTEST, _LONGEST + 1)

    buckets = np.zeros((len(code_points), len(ngram_lengths)), np.int32)
    hashes = code_points.astype(np.uint64)
    for length in range(2, _LONGEST + 1):
        hashes = extend_hash(hashes[:-1], code_points[length - 1 :])
        if length >= _SHORTEST:
            buckets[: len(hashes), length - _SHORTEST] = hashes >> _HASH_SHIFT_BITS
    is_valid = (
        np.repeat(end_markers + 1, padded_lengths) - np.arange(len(code_points))
    )[:, None] >= ngram_lengths
    # No n-gram starts at the end marker, so reuse that slot for the whole-word hash.
    buckets[end_markers, 0], is_valid[end_markers, 0] = (
        split_words([padded], None).hashes() >> _HASH_SHIFT_BITS,
        True,
    )
    return (
        buckets[is_valid],
        np.maximum(padded_lengths[:, None] + 1 - ngram_lengths, 0).sum(axis=1) + 1,
    )


def _segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of the given sizes. Empty segments sum to 0."""
    sums = np.zeros(len(sizes))
    sums[sizes > 0] = np.add.reduceat(
        values, offsets(sizes)[:-1][sizes > 0], dtype=np.float64
    )
    return sums
