"""Tests for the array helpers against pure-Python reference implementations."""

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tillhouse.llm.arrays import merge_spans
from tillhouse.llm.tasks import iter_batch_slices
from tillhouse.llm.words import PUNCTUATION_TABLE, split_words

TEXTS = st.lists(
    st.lists(
        st.sampled_from([*"aB9é \t\x0b\x1c\xa0,_\0", "long" * 4]), max_size=20
    ).map("".join)
)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_split_words_matches_regex_tokenization(texts):
    encoded = [text.encode() for text in texts]
    patterns = (rb"[^\x20\x09-\x0D]+", rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for words, pattern in zip(
        (split_words(encoded), split_words(encoded, PUNCTUATION_TABLE)), patterns
    ):
        expected = [re.findall(pattern, text.lower()) for text in encoded]
        strings = words.strings().to_pylist()
        hashes = words.hashes().tolist()
        assert (strings, words.counts().tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )
        assert len(set(strings)) == len(set(hashes)) == len(set(zip(strings, hashes)))


@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 30), st.integers(1, 6))))
@settings(deadline=None, database=None)
def test_merge_spans_returns_maximal_contiguous_ranges(spans):
    coverage_mask = np.zeros((3, 40), np.uint8)
    for doc_index, start, length in spans:
        coverage_mask[doc_index, start : start + length] = 1
    doc_indices, starts, lengths = np.array(spans, np.int64).reshape(-1, 3).T
    expected = [
        (doc_index, *match.span())
        for doc_index in range(3)
        for match in re.finditer(b"\1+", coverage_mask[doc_index].tobytes())
    ]
    assert list(zip(*merge_spans(doc_indices, starts, starts + lengths))) == expected


def test_batch_slices_cover_all_texts_without_splitting_any():
    assert list(iter_batch_slices([b"a", b"b" * 50, b"", b"c"], 10)) == [
        slice(0, 2),
        slice(2, 4),
    ]
