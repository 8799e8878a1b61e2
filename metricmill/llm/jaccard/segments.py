"""Pigeonhole partitioning for set similarity joins (Deng, Li, Wen and Feng, VLDB 2015).

Sets are grouped into *bands* by size, and each band hash-partitions the token universe into its own
number of *segments*. Two similar sets differ in a bounded number of tokens. A segment that does not
match exactly accounts for at least one difference, and one that does not match within one deletion
accounts for at least two. Each of these two checks is a *unit*: if more units are probed than the
bound allows differences, at least one must match.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from metricmill.llm.common.arrays import (
    sizes_to_offsets,
    mix64,
    parent_indices,
    concat_ranges,
)

# Segments per unit required by a band's largest set. The surplus lets a set skip frequent segments.
SEGMENT_SURPLUS = 1.25


@dataclass(frozen=True)
class Layout:
    """Partitioning parameters for a batch of sets, each in one of its bands.

    ``sets`` holds the indices of the included sets. Each has ``n_segments`` segments and must probe
    ``needed`` units to guarantee that every similar set is found.
    """

    sets: np.ndarray
    band: np.ndarray
    n_segments: np.ndarray
    needed: np.ndarray


def layouts(sizes: np.ndarray, threshold: Fraction) -> tuple[Layout, Layout]:
    """Return layouts for each set's own band and, if it can have a match there, the band below.

    Band ``b`` covers sizes in ``(2**(b - 1), 2**b]``. A pair is found in the band of its smaller
    set. Empty sets are excluded.
    """
    numer, denom = threshold.as_integer_ratio()
    own_band = np.frexp(np.maximum(sizes - 1, 0))[1].astype(np.int64)

    def build_layout(
        mask: np.ndarray, band: np.ndarray, max_differences: np.ndarray
    ) -> Layout:
        max_units = (denom - numer) * (1 << band[mask]) // numer + 1
        n_segments = np.ceil(SEGMENT_SURPLUS * max_units).astype(np.int64)
        return Layout(
            np.flatnonzero(mask), band[mask], n_segments, max_differences[mask] + 1
        )

    lower_band_max = (1 << own_band) // 2
    return (
        build_layout(sizes > 0, own_band, (denom - numer) * sizes // numer),
        build_layout(
            (sizes > 0) & (numer * sizes <= denom * lower_band_max),
            own_band - 1,
            (denom - numer) * (sizes + lower_band_max) // (denom + numer),
        ),
    )


class Segments:
    """Flattened segments of a layout's sets; ``member`` maps each to its set's index in the layout.

    A subset's key is a hash of the sum of its tokens, so deleting a token is a subtraction.
    """

    def __init__(self, tokens: np.ndarray, sizes: np.ndarray, layout: Layout) -> None:
        set_sizes = sizes[layout.sets]
        self._tokens = tokens[
            concat_ranges(set_sizes, sizes_to_offsets(sizes)[layout.sets])
        ]
        high_bits = (self._tokens >> 33).view(np.int64)
        self.of_token = (
            high_bits * np.repeat(layout.n_segments, set_sizes) >> 31
        ) + np.repeat(sizes_to_offsets(layout.n_segments)[:-1], set_sizes)
        self.member = parent_indices(layout.n_segments)
        self.number = concat_ranges(layout.n_segments)
        self._sums = mix64(layout.band[self.member] << 40 | self.number)
        np.add.at(self._sums, self.of_token, self._tokens)

    def subset_keys(self) -> np.ndarray:
        """Return the hash key of each segment's token subset."""
        return mix64(self._sums)

    def deletion_keys(self) -> np.ndarray:
        """Return, for each token, the hash key of its segment with that token removed."""
        return mix64(self._sums[self.of_token] - self._tokens)
