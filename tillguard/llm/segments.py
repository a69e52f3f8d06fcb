"""Pigeonhole filter for set similarity joins (Deng, Li, Wen and Feng, VLDB 2015).

Sets are grouped into size bands, and each band hash-partitions the shingle universe into its own
number of segments. Two sets are compared in the band of the smaller one. Similar sets differ in at
most H shingles. If each segment is assigned a level from 0 to 2 and the levels sum to H + 1, some
segment must differ in fewer shingles than its level. Level 1 matches an identical subset, and
level 2 also matches a subset that is one deletion away.
"""

from collections.abc import Callable

import numpy as np

from tillguard.llm.arrays import (
    lengths_to_offsets,
    splitmix64,
    lengths_to_row_indices,
    positions_in_runs,
    concat_ranges,
)
from tillguard.llm.shingles import ShingleSets

# A key is a subset's signature with two flags in its lowest bits.
WHOLE, SHARED = np.uint64(1), np.uint64(2)
FLAG_BITS = 2

# Extra segments per band beyond what the bound requires, so expensive ones can be skipped.
_SPARE_PERCENT, _SPARE_SEGMENTS = 15, 3


class SizeBands:
    """Set size ranges, wide enough that similar sets fall in the same or adjacent bands."""

    def __init__(self, percent: int):
        edges = [1]
        while edges[-1] < 2**31:
            edges.append(-(-edges[-1] * 100 // min(percent, 66)))
        self.percent = percent
        self._edges = np.array(edges)
        self.tops = self._edges[1:] - 1
        max_differences = (100 - percent) * self.tops // percent
        self.segments = (
            max_differences * (100 + _SPARE_PERCENT) // 100 + _SPARE_SEGMENTS
        )

    def band_of(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._edges, sizes, side="right") - 1


class SegmentedSets:
    """Sets partitioned into segments for their own band and, if needed, the band below."""

    def __init__(self, sets: ShingleSets, bands: SizeBands):
        percent, sizes = bands.percent, sets.sizes
        min_band = bands.band_of(-(-sizes * percent // 100))
        n_bands = np.where(sizes > 0, bands.band_of(sizes) - min_band + 1, 0)
        self._visitor = lengths_to_row_indices(n_bands)
        band = concat_ranges(min_band, n_bands)
        size = sizes[self._visitor]
        max_size = bands.tops[band]
        n_segments = bands.segments[band]
        self._set_count = len(sizes)
        # Maximum symmetric difference from a match that is no larger, and from any match in the band.
        self._to_smaller = (
            (100 - percent) * (size + np.minimum(size, max_size)) // (100 + percent)
        )
        self._to_any = np.where(
            size <= max_size, (100 - percent) * size // percent, self._to_smaller
        )

        self._visit = lengths_to_row_indices(n_segments)
        self._tokens = sets.tokens[concat_ranges(sets.bounds[self._visitor], size)]
        self._segment = (self._tokens >> 33).view(np.int64) * np.repeat(
            n_segments, size
        ) >> 31
        self._segment += np.repeat(lengths_to_offsets(n_segments)[:-1], size)
        counts = np.bincount(self._segment, minlength=len(self._visit))
        self._is_filled = counts > 0
        prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self._tokens)])
        salts = splitmix64(concat_ranges((band + 1) << 40, n_segments).view(np.uint64))
        self._signatures = np.diff(prefix_sums[lengths_to_offsets(counts)]) + salts

    def whole_keys(self) -> np.ndarray:
        return self._signatures << FLAG_BITS | WHOLE

    def deletion_keys(self) -> np.ndarray:
        """Return the one-deletion neighbourhood keys: each subset with one shingle removed."""
        return self._signatures[self._segment] - self._tokens << FLAG_BITS

    def filled_keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys of the non-empty subsets and the set index of each."""
        return (
            self.whole_keys()[self._is_filled],
            self._visitor[self._visit[self._is_filled]],
        )

    def filled_and_spare(self) -> tuple[np.ndarray, np.ndarray]:
        """Count each set's non-empty segments and how many it can share with no match possible."""
        n_non_empty = np.bincount(
            self._visit[self._is_filled], minlength=len(self._visitor)
        )
        totals = np.bincount(self._visitor, n_non_empty, self._set_count).astype(
            np.int64
        )
        slack = totals.copy()
        np.minimum.at(slack, self._visitor, n_non_empty - (self._to_any + 1))
        return totals, slack

    def cheapest_probes(
        self, get_posting_lengths: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Greedily select the lowest-cost probe keys that guarantee no match is missed."""
        whole_probes = self.whole_keys()
        subset_probes = self.deletion_keys() | WHOLE
        superset_probes = whole_probes ^ WHOLE
        level_one_cost = get_posting_lengths(whole_probes)
        level_two_cost = np.bincount(
            self._segment, get_posting_lengths(subset_probes), len(level_one_cost)
        )
        level_two_cost += get_posting_lengths(superset_probes)
        # The sort is stable, so a segment's level 2 never sorts before its level 1.
        set_band_ids = np.tile(self._visit, 2)
        order = np.lexsort(
            (
                np.concatenate(
                    [level_one_cost, np.maximum(level_one_cost, level_two_cost)]
                ),
                set_band_ids,
            )
        )
        is_selected = np.zeros(len(set_band_ids), bool)
        is_selected[order] = (
            positions_in_runs(set_band_ids[order])
            <= self._to_smaller[set_band_ids[order]]
        )
        level_one, level_two = is_selected.reshape(2, -1)
        probes = [
            whole_probes[level_one],
            superset_probes[level_two],
            subset_probes[level_two[self._segment]],
        ]
        return np.unique(
            np.concatenate([keys[get_posting_lengths(keys) > 0] for keys in probes])
        )
