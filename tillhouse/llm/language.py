"""Language identification by rank-order profiles, based on Cavnar and Trenkle (1994).

A profile lists the top character n-grams of a language or document in descending order of frequency. The out-of-place
distance sums the differences between each n-gram's rank in the document profile and in the language profile.

N-grams have one to three characters and are taken from lowercased runs of letters, padded with a space on each side.
Up to three code points are packed into one integer that preserves n-gram sort order, so counting needs no hashing.
"""

import sys
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import run_start_mask, distinct
from tillhouse.llm.tasks import limit_arrow_batch_size, map_text_batches, text_or_empty

PROFILE_SIZE = 800
UNDETERMINED_LANG = "und"

Profiles = Mapping[str, Sequence[str]]

_SPACE = ord(" ")
_CODE_POINT_BITS = 21
_CODE_POINT_MASK = (1 << _CODE_POINT_BITS) - 1
_SHIFTS = (2 * _CODE_POINT_BITS, _CODE_POINT_BITS, 0)
_CHARS_PER_CHUNK = 1 << 18


def learn_profiles(
    documents: DataFrame, size: int = PROFILE_SIZE
) -> dict[str, list[str]]:
    """Return the ``size`` most frequent n-grams for each ``lang``, counted over all its texts.

    Ties are broken by code point. Rows with a null language or no letters are ignored; duplicate rows are all counted.
    """
    limit_arrow_batch_size(documents.sparkSession)
    labelled = documents.filter(F.col("lang").isNotNull())
    counts = (
        labelled.select(
            F.col("lang").cast("string"), text_or_empty().cast("binary").alias("text")
        )
        .mapInArrow(
            _count_ngrams_by_language, "lang string, gram long, occurrences long"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("occurrences").alias("occurrences"))
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("occurrences"), "gram")
    )
    profiles = defaultdict(list)
    for lang, _, ngram in sorted(
        counts.select("lang", rank.alias("rank"), "gram")
        .filter(f"rank <= {size}")
        .collect()
    ):
        profiles[lang].append(_decode_ngram(ngram))
    return dict(profiles)


def identify_languages(
    documents: DataFrame, profiles: Profiles, size: int = PROFILE_SIZE
) -> DataFrame:
    """Add ``lang_pred``, the language with the nearest profile, and ``score``, from 0 (farthest) to 1 (same ranking).

    An n-gram missing from a profile incurs a penalty of ``size``. Ties go to the language that sorts first. The result
    is ``und`` with score 0 if the text is null or has no letters, or if there are no profiles. Long texts are not
    truncated. Rows are processed independently, so duplicates are preserved and empty input gives empty output.
    Existing columns with the output names are overwritten; all others pass through.
    """
    languages = sorted(profiles)
    encoded_profiles = [
        np.array([_encode_ngram(ngram) for ngram in profiles[lang][:size]], np.int64)
        for lang in languages
    ]
    # A trailing sentinel, greater than any n-gram, represents out-of-vocabulary n-grams.
    vocabulary = distinct(np.concatenate([*encoded_profiles, [np.iinfo(np.int64).max]]))
    ranks = np.full((len(languages), len(vocabulary)), 2 * size, np.int32)
    for language_ranks, ngrams in zip(ranks, encoded_profiles):
        language_ranks[np.searchsorted(vocabulary, ngrams)] = np.arange(len(ngrams))
    is_letter = _build_letter_mask()

    def predict_language(text: bytes) -> tuple[str, float]:
        ngrams, counts = _count_ngrams(text, is_letter)
        if not (len(ngrams) and languages):
            return UNDETERMINED_LANG, 0.0
        profile = ngrams[np.argsort(-counts, kind="stable")[:size]]
        vocab_indices = np.searchsorted(vocabulary, profile)
        vocab_indices[vocabulary[vocab_indices] != profile] = len(vocabulary) - 1
        rank_diffs = np.abs(
            ranks.take(vocab_indices, axis=1) - np.arange(len(profile), dtype=np.int32)
        )
        distances = np.minimum(rank_diffs, size).sum(axis=1)
        return languages[distances.argmin()], 1 - distances.min() / (
            size * len(profile)
        )

    prediction = map_text_batches(
        documents,
        lambda texts: [predict_language(text) for text in texts],
        "lang string, score double",
    )
    return documents.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    is_letter = _build_letter_mask()
    for batch in batches:
        texts_by_language = defaultdict(list)
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            texts_by_language[lang].append(text)
        for lang, texts in texts_by_language.items():
            ngrams, counts = _count_ngrams(b" ".join(texts), is_letter)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(ngrams)),
                    "gram": ngrams,
                    "occurrences": counts,
                }
            )


def _count_ngrams(text: bytes, is_letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's sorted n-grams and their counts. Unigram and bigram counts are derived from trigram prefixes."""
    chars = f" {text.decode(errors='replace').lower()}  "
    chunk_counts = []
    for start in range(0, len(chars) - 2, _CHARS_PER_CHUNK):
        code_points = np.frombuffer(
            chars[start : start + _CHARS_PER_CHUNK + 2].encode("utf-32-le"), "<u4"
        ).astype(np.int64)
        code_points = (code_points - _SPACE) * is_letter.take(code_points) + _SPACE
        trigrams = np.sort(
            code_points[:-2] << _SHIFTS[0]
            | code_points[1:-1] << _SHIFTS[1]
            | code_points[2:]
        )
        run_starts = np.flatnonzero(run_start_mask(trigrams))
        chunk_counts.append(
            (
                trigrams[run_starts],
                np.append(run_starts[1:], len(trigrams)) - run_starts,
            )
        )
    trigrams, counts = map(np.concatenate, zip(*chunk_counts))

    first_is_letter, second_is_letter = (
        (trigrams >> shift & _CODE_POINT_MASK) != _SPACE for shift in _SHIFTS[:2]
    )
    is_valid = np.concatenate(
        [first_is_letter, first_is_letter | second_is_letter, second_is_letter]
    )
    ngrams = np.concatenate([trigrams >> shift << shift for shift in _SHIFTS])[is_valid]
    order = np.argsort(ngrams, kind="stable")
    run_starts = np.flatnonzero(run_start_mask(ngrams[order]))
    return ngrams[order[run_starts]], np.add.reduceat(
        np.tile(counts, len(_SHIFTS))[is_valid][order], run_starts
    )


def _build_letter_mask() -> np.ndarray:
    """Build a boolean lookup table indicating which code points are letters."""
    return np.strings.isalpha(np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1"))


def _encode_ngram(ngram: str) -> int:
    return sum(ord(char) << shift for char, shift in zip(ngram, _SHIFTS))


def _decode_ngram(code: int) -> str:
    return "".join(chr(code >> shift & _CODE_POINT_MASK) for shift in _SHIFTS).rstrip(
        "\0"
    )
