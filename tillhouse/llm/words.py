"""Vectorized word tokenization that avoids allocating a Python object per word."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tillhouse.llm.arrays import extend_hash, offsets

_SPACE = ord(" ")
_LONG_WORD_BYTES = 32


def make_translation_table(separators: bytes) -> bytes:
    """Build a ``bytes.translate`` table that lowercases ASCII letters and maps the separators to spaces."""
    upper = string.ascii_uppercase.encode()
    lower = string.ascii_lowercase.encode()
    return bytes.maketrans(upper + separators, lower + b" " * len(separators))


# Split on ASCII whitespace, or on any non-alphanumeric ASCII character.
WHITESPACE_TABLE = make_translation_table(string.whitespace.encode())
PUNCTUATION_TABLE = make_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, indexed consecutively across the batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` starts at byte offset ``origins[t]`` in ``data`` and
    contains the words from ``bounds[t]`` (inclusive) to ``bounds[t + 1]`` (exclusive).
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    origins: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def strings(self) -> pa.LargeBinaryArray:
        """Return the words as an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(offsets(self.ends - self.starts)),
            pa.py_buffer(self.data.translate(None, b" ")),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks. Short words are hashed in 8-byte chunks."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts

        def read_chunk(word_indices: np.ndarray | slice, offset: int) -> np.ndarray:
            excess_bits = np.maximum(offset + 8 - lengths[word_indices], 0).astype(
                np.uint64
            ) << np.uint64(3)
            return uint64_view[self.starts[word_indices] + offset] << excess_bits

        hashes = extend_hash(lengths.astype(np.uint64), read_chunk(slice(None), 0))
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_indices = np.flatnonzero(lengths > offset)
            hashes[remaining_indices] = extend_hash(
                hashes[remaining_indices], read_chunk(remaining_indices, offset)
            )
        for index in np.flatnonzero(lengths > _LONG_WORD_BYTES):
            hashes[index] = xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes


def split_words(
    texts: Sequence[bytes], translation_table: bytes | None = WHITESPACE_TABLE
) -> TokenizedTexts:
    """Apply ``translation_table``, if any, to the UTF-8 texts and split them on spaces."""
    data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
    in_word = np.frombuffer(data, np.uint8) != _SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[::2] + 1
    ends = boundaries[1::2] + 1
    text_offsets = offsets([len(text) + 1 for text in texts]) + 1
    return TokenizedTexts(
        data, starts, ends, text_offsets, np.searchsorted(starts, text_offsets)
    )
