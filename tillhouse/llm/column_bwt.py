"""Column-wise Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array for a collection of strings.

Implements the algorithm of Bauer, Cox and Rosone (2013), including their LCP extension. Iteration ``j`` inserts the
suffix of length ``j`` of every string. The partial BWT is stored in a file that each iteration reads sequentially and
rewrites. During an iteration, memory holds only one cursor per string and a few segments, where a segment is the
set of suffixes that start with the same symbol.

Run time grows with string length times total input size, so the algorithm is best suited to many short strings.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from tillhouse.llm.arrays import offsets

# Sentinel prepended to each string. Any 0xFF in the input is replaced with 0xFE; neither occurs in valid UTF-8.
BOUNDARY_SYMBOL = 0xFF

# Each file entry packs a suffix's LCP with the previous suffix (high bits) and its BWT symbol (low bits).
_SYMBOL_BITS = 8
_ENTRIES_PER_CHUNK = 1 << 17


@dataclass(frozen=True)
class CollectionIndex:
    """The BWT (``transform``) and LCP array (``common``) of a string collection, in sorted suffix order.

    Empty suffixes come first, in input string order. Ties between equal suffixes are broken by the same order.
    """

    transform: np.ndarray
    common: np.ndarray
    lengths: np.ndarray

    def longest_repeats(self) -> np.ndarray:
        """Return the maximum LCP with any other suffix for each position in the concatenated strings."""
        max_lcp = np.maximum(self.common, np.roll(self.common, -1))
        n_strings = len(self.lengths)
        lf_mapping = np.empty(len(max_lcp), np.int64)
        lf_mapping[np.argsort(self.transform, kind="stable")] = np.arange(
            n_strings, n_strings + len(max_lcp)
        )

        repeat_lengths = np.empty(len(max_lcp) - n_strings, max_lcp.dtype)
        rows = np.arange(n_strings)
        positions = np.cumsum(self.lengths)
        while len(rows):
            is_active = self.transform[rows] != BOUNDARY_SYMBOL
            rows = lf_mapping[rows[is_active]]
            positions = positions[is_active] - 1
            repeat_lengths[positions] = max_lcp[rows]
        return repeat_lengths


@dataclass(frozen=True)
class _SuffixColumn:
    """The suffixes inserted in one iteration, sorted by ``rows``.

    ``cursors`` point to the symbol preceding each suffix. ``above`` and ``below`` are the LCPs with the previous and
    next suffix, and ``segment_ends`` holds the exclusive end row of each segment.
    """

    rows: np.ndarray
    cursors: np.ndarray
    above: np.ndarray
    below: np.ndarray
    segment_ends: np.ndarray


def build_index(
    strings: Sequence[bytes], max_lcp: int, work_uri: str
) -> CollectionIndex:
    """Build the BWT and LCP array for the strings, capping LCP values at ``max_lcp``.

    Temporary files under ``work_uri`` have unique names, so a retried task never collides with files from a failed
    attempt. Each file is deleted after it has been read.
    """
    sentinel = bytes([BOUNDARY_SYMBOL])
    text = np.frombuffer(
        b"".join(
            sentinel + s.replace(sentinel, bytes([BOUNDARY_SYMBOL - 1]))
            for s in strings
        ),
        np.uint8,
    )
    lengths = np.array([len(s) for s in strings], np.int64)
    dtype = np.min_scalar_type(max_lcp << _SYMBOL_BITS | BOUNDARY_SYMBOL)
    zeros = np.zeros(len(strings), dtype)
    column = _SuffixColumn(
        np.arange(len(strings)),
        np.cumsum(lengths + 1) - 1,
        zeros,
        zeros,
        np.array([len(strings)]),
    )

    fs, work_dir = FileSystem.from_uri(work_uri)
    current_path = f"{work_dir}/{uuid4().hex}"
    fs.open_output_stream(current_path).close()
    while len(column.rows):
        previous_path = current_path
        current_path = f"{work_dir}/{uuid4().hex}"
        with fs.open_input_stream(previous_path) as source, fs.open_output_stream(
            current_path
        ) as sink:
            column = _next_column(
                _insert_column(column, text, source, sink), len(strings), max_lcp
            )
        fs.delete_file(previous_path)
    with fs.open_input_stream(current_path) as source:
        entries = np.frombuffer(source.read(len(text) * dtype.itemsize), dtype)
    fs.delete_file(current_path)
    return CollectionIndex(entries.astype(np.uint8), entries >> _SYMBOL_BITS, lengths)


def _insert_column(
    column: _SuffixColumn, text: np.ndarray, source: pa.NativeFile, sink: pa.NativeFile
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Copy ``source`` to ``sink`` in chunks of whole segments, inserting the column's suffixes.

    Yields each chunk, with one trailing padding entry, along with the positions and cursors of its new suffixes.
    """
    dtype = column.above.dtype
    chunk_ends = np.unique(column.segment_ends)
    chunk_ends = chunk_ends[
        np.diff(chunk_ends // _ENTRIES_PER_CHUNK, append=-1) != 0
    ].tolist()
    for start, end in zip([0, *chunk_ends], chunk_ends):
        chunk_slice = slice(*np.searchsorted(column.rows, (start, end)))
        positions = column.rows[chunk_slice] - start
        is_existing = np.ones(end - start + 1, bool)
        is_existing[positions] = is_existing[-1] = False
        entries = np.zeros(len(is_existing), dtype)
        entries[is_existing] = np.frombuffer(
            source.read((end - start - len(positions)) * dtype.itemsize), dtype
        )
        entries[positions + 1] = (
            column.below[chunk_slice] << _SYMBOL_BITS
            | entries[positions + 1] & BOUNDARY_SYMBOL
        )
        entries[positions] = (
            column.above[chunk_slice] << _SYMBOL_BITS
            | text[column.cursors[chunk_slice]]
        )
        sink.write(entries[:-1])
        yield entries, positions, column.cursors[chunk_slice]


def _next_column(
    chunks: Iterator[tuple[np.ndarray, ...]], n_strings: int, max_lcp: int
) -> _SuffixColumn:
    """Build the next column by extending each newly inserted suffix with its preceding symbol.

    The new row is derived from that symbol's rank in the BWT (LF mapping). Its neighbors are the extensions of the
    nearest suffixes with the same preceding symbol, and its LCP with each of them increases by one.
    """
    symbol_counts = np.zeros(BOUNDARY_SYMBOL + 1, np.int64)
    chunk_results = []
    for entries, positions, cursors in chunks:
        order = np.argsort(entries[positions].astype(np.uint8), kind="stable")
        positions = positions[order]
        symbols = entries[positions].astype(np.uint8)
        chunk_counts, ranks, prev_pos, next_pos = _locate_symbol_occurrences(
            entries[:-1].astype(np.uint8), positions
        )
        # A neighbor in another chunk starts with a different symbol, so the LCP with it is 0.
        prev_lcp = _range_lcp(entries, prev_pos, positions)
        next_lcp = _range_lcp(entries, positions, next_pos)
        chunk_results.append(
            (
                symbols,
                symbol_counts[symbols] + ranks,
                cursors[order],
                prev_lcp,
                next_lcp,
            )
        )
        symbol_counts += chunk_counts
    symbols, ranks, cursors, prev_lcp, next_lcp = map(
        np.concatenate, zip(*chunk_results)
    )

    segment_starts = n_strings + offsets(symbol_counts[:BOUNDARY_SYMBOL])
    prev_lcp = (np.minimum(prev_lcp, max_lcp - 1) + 1) * (ranks > 0)
    next_lcp = (np.minimum(next_lcp, max_lcp - 1) + 1) * (
        ranks + 1 < symbol_counts[symbols]
    )
    active = np.argsort(symbols, kind="stable")[
        : np.count_nonzero(symbols != BOUNDARY_SYMBOL)
    ]
    rows = segment_starts[symbols] + ranks
    return _SuffixColumn(
        rows[active],
        cursors[active] - 1,
        prev_lcp[active],
        next_lcp[active],
        segment_starts,
    )


def _locate_symbol_occurrences(
    bwt: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return per-symbol counts, plus the rank and the previous and next occurrence of the symbol at each position.

    If there is no such occurrence, the position itself is returned. The BWT consists of runs of the same symbol, so
    this sorts runs rather than individual symbols, treating each queried position as its own run.
    """
    is_run_start = np.ones(len(bwt) + 1, bool)
    np.not_equal(bwt[1:], bwt[:-1], out=is_run_start[1:-1])
    is_run_start[positions] = is_run_start[positions + 1] = True
    bounds = np.flatnonzero(is_run_start)
    n_runs = len(bounds) - 1

    run_bits = n_runs.bit_length()
    key_dtype = np.uint32 if run_bits + _SYMBOL_BITS < 32 else np.int64
    keys = bwt.take(bounds[:-1]).astype(key_dtype) << run_bits | np.arange(
        n_runs, dtype=key_dtype
    )
    query_keys = keys[np.searchsorted(bounds, positions)]
    keys.sort()
    run_ids = keys & ((1 << run_bits) - 1)
    run_offsets = offsets(np.diff(bounds).take(run_ids))
    symbol_starts = np.searchsorted(
        keys, np.arange(BOUNDARY_SYMBOL + 2, dtype=key_dtype) << run_bits
    )

    idx = np.searchsorted(keys, query_keys)
    symbols = query_keys >> run_bits
    prev_pos = np.where(
        idx > symbol_starts[symbols], bounds[run_ids[idx - 1] + 1] - 1, positions
    )
    next_pos = np.where(
        idx + 1 < symbol_starts[symbols + 1],
        bounds[run_ids.take(idx + 1, mode="clip")],
        positions,
    )
    return (
        np.diff(run_offsets[symbol_starts]),
        run_offsets[idx] - run_offsets[symbol_starts[symbols]],
        prev_pos,
        next_pos,
    )


def _range_lcp(
    entries: np.ndarray, start_rows: np.ndarray, end_rows: np.ndarray
) -> np.ndarray:
    """Return the LCP of each suffix pair as the range minimum of the LCPs between them, or 0 if the rows are equal."""
    # reduceat also reduces the gaps between ranges; in descending order those gaps are mostly empty.
    bounds = np.column_stack([start_rows, end_rows])[::-1].ravel() + 1
    return (np.minimum.reduceat(entries, bounds)[-2::-2] >> _SYMBOL_BITS) * (
        start_rows < end_rows
    )
