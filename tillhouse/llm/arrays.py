"""NumPy helpers shared by the corpus operators."""

import numpy as np
import pyarrow as pa

# Odd 64-bit multipliers with well-distributed bits: the golden ratio, and a constant from the SplitMix generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def extend_hash(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the 64-bit hash of each sequence after appending one value to it."""
    mixed = hashes * GOLDEN_RATIO_64 + values
    mixed ^= mixed >> np.uint64(32)
    mixed *= _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted unique values."""
    sorted_values = np.sort(values)
    return sorted_values.compress(run_start_mask(sorted_values))


def offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given lengths, followed by the final end offset."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:], dtype=np.int64)
    return bounds


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def merge_spans(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans within each group. The result is sorted by group and start."""
    stride = int(ends.max(initial=0)) + 1
    group_offsets = group_ids.astype(np.int64) * stride
    starts = np.sort(group_offsets + starts)
    ends = np.sort(group_offsets + ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    return (
        starts[is_new_span] // stride,
        starts[is_new_span] % stride,
        ends[np.roll(is_new_span, -1)] % stride,
    )


def group_records_by_owner(
    group_ids: np.ndarray, n_groups: int, **fields: np.ndarray
) -> pa.ListArray:
    """Build one list of structs for each of ``n_groups`` groups. The input arrays must be sorted by group ID."""
    records = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(group_ids, np.arange(n_groups + 1)).astype(np.int32), records
    )
