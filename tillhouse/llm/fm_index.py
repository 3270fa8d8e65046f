"""An FM-index (Ferragina and Manzini, 2000) over one shard of words, with vectorized phrase search."""

import numpy as np

from tillhouse.llm.arrays import run_start_mask, offsets

# Two ranks and a position are packed into one 64-bit sort key.
_POSITION_BITS = 21
MAX_SYMBOLS = (1 << _POSITION_BITS) - 1


class RankBitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.concatenate(
            [packed, np.zeros(8 - len(packed) % 8, np.uint8)]
        ).view("<u8")
        self._ones_before = offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones_before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
            & np.uint64(1)
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )


class WaveletTree:
    """A pointerless wavelet tree that stores one bit vector per level (Claude and Navarro, 2012).

    Each level partitions on one bit, least significant first, so the leaves are sorted by symbol. A position maps to
    a leaf index equal to the total count of smaller symbols plus the rank of its symbol at that position.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            is_bit_set = (symbols & (1 << level)).astype(bool)
            self._levels.append(RankBitVector(is_bit_set))
            symbols = np.concatenate(
                [symbols.compress(~is_bit_set), symbols.compress(is_bit_set)]
            )

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols plus the equal ones before each position. Defaults to each position's symbol."""
        for level, bits in enumerate(self._levels):
            is_bit_set = (
                bits.at(positions) if symbols is None else symbols & (1 << level)
            )
            ones_before = bits.rank(positions)
            positions = np.where(
                is_bit_set, bits.zeros + ones_before, positions - ones_before
            )
        return positions


class FMIndex:
    """A text's Burrows-Wheeler transform in a wavelet tree, plus every ``sample_rate``-th suffix position.

    The text may have at most ``MAX_SYMBOLS`` symbols, each between 1 and ``MAX_SYMBOLS``. A row is an index into the
    suffix array. Neither the text nor the full suffix array is retained.
    """

    def __init__(self, symbols: np.ndarray, sample_rate: int = 16) -> None:
        if len(symbols) > MAX_SYMBOLS:
            raise ValueError(f"A shard holds at most {MAX_SYMBOLS} symbols")
        text = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(text)
        self._transform = WaveletTree(text.take(suffix_array - 1))
        is_sampled = suffix_array // sample_rate * sample_rate == suffix_array
        self._is_sampled = RankBitVector(is_sampled)
        self._samples = suffix_array.compress(is_sampled)
        self._n_rows = len(text)

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first row and the occurrence count of each phrase ``symbols[start:start + length]``.

        Backward search narrows each phrase's row range one symbol at a time, from the end. Symbol 0 never matches.
        """
        row_ranges = np.repeat([[0], [self._n_rows]], len(starts), axis=1)
        unknown_before = offsets(symbols == 0)
        row_ranges[1, unknown_before[starts + lengths] > unknown_before[starts]] = 0
        for n_matched in range(lengths.max(initial=0)):
            active = np.flatnonzero(
                (row_ranges[0] < row_ranges[1]) & (lengths > n_matched)
            )
            preceding_symbols = symbols[
                starts[active] + lengths[active] - 1 - n_matched
            ]
            row_ranges[:, active] = self._transform.sorted_rank(
                row_ranges[:, active], preceding_symbols
            )
        return row_ranges[0], row_ranges[1] - row_ranges[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row by following the LF mapping back to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending, steps = np.arange(len(rows)), 0
        while len(pending):
            is_sampled = self._is_sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.sorted_rank(rows[~is_sampled])
            steps += 1
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only ties. The text must end in a unique 0 sentinel."""
    ranks = text.astype(np.int32)
    suffix_array = np.arange(len(text))
    rows = suffix_array.copy()
    tied = suffix_array.copy()
    prefix_length = 1
    while len(tied):
        rank_pairs = ranks.take(tied).astype(np.int64) << _POSITION_BITS | ranks.take(
            tied + prefix_length, mode="clip"
        )
        keys = np.sort(rank_pairs << _POSITION_BITS | tied)
        tied = keys & MAX_SYMBOLS
        is_group_start = run_start_mask(keys >> _POSITION_BITS)
        suffix_array[rows] = tied
        ranks[tied] = np.maximum.accumulate(rows * is_group_start)
        still_tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        rows = rows.take(still_tied)
        tied = tied.take(still_tied)
        prefix_length = prefix_length * 2
    return suffix_array
