"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uniformly distributed 64-bit values with the bijective SplitMix64 mixer."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each position, zero-padding past the end of the array."""
    combined = hashes.copy()
    for offset in range(1, ngram_size):
        combined *= GOLDEN_GAMMA
        shifted = hashes[offset:]
        combined[: len(shifted)] += shifted
    return mix64(combined)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert sequence sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(sizes: np.ndarray, starts: np.ndarray | int = 0) -> np.ndarray:
    """Concatenate the integer ranges with the given sizes and starts."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row of each run of rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def duplicate_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking every occurrence of a duplicated value."""
    sorted_values = np.sort(values)
    duplicates = sorted_values[~run_start_mask(sorted_values)]
    is_duplicate = pc.is_in(
        pa.array(values), pa.array(duplicates[run_start_mask(duplicates)])
    )
    return is_duplicate.to_numpy(zero_copy_only=False)


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals within each group.

    Groups must span disjoint ranges. Returns starts, ends and groups, sorted by start.
    """
    order = np.argsort(starts, kind="stable")
    starts, groups = starts[order], groups[order]
    running_max_end = np.maximum.accumulate(ends[order])
    is_start = run_start_mask(groups)
    is_start[1:] |= starts[1:] > running_max_end[:-1]
    return starts[is_start], running_max_end[np.roll(is_start, -1)], groups[is_start]
