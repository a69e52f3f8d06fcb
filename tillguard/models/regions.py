"""Assign binned rows to tree nodes or grid cells."""

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby, product
from math import prod
from operator import itemgetter

import numpy as np

from tillguard.schema import FEATURES

_MAX_CELLS = 32

# A split is (feature index, last bin of the left branch). A path adds a flag to each split that is
# true for the right branch.
Split = tuple[int, int]
Path = tuple[tuple[int, int, bool], ...]


def places(bins: np.ndarray, paths: Sequence[Path]) -> np.ndarray:
    """Return the 1-based index of the tree path that each row matches, or 0 if none matches.

    Splits shared by several paths are evaluated once, and branches that no row takes are skipped.
    """
    index_type = np.min_scalar_type(len(paths)).type
    offsets, base = _numbers(bins, list(enumerate(paths, start=1)), 0, index_type)
    return offsets + np.full(bins.shape[1], base, index_type)


def _numbers(
    bins: np.ndarray, paths: list[tuple[int, Path]], depth: int, index_type: type
) -> tuple[np.ndarray | int, int]:
    """Return path indices as (per-row offsets, base) for paths that are equal up to ``depth``."""
    if not paths or len(paths[0][1]) == depth:
        return 0, paths[0][0] if paths else 0
    branches = [], []
    for indexed_path in paths:
        feature, last_bin, is_right = indexed_path[1][depth]
        branches[is_right].append(indexed_path)
    right_mask = bins[feature] > last_bin
    if (right_count := np.count_nonzero(right_mask)) in (0, len(right_mask)):
        return _numbers(bins, branches[bool(right_count)], depth + 1, index_type)
    left, left_base = _numbers(bins, branches[False], depth + 1, index_type)
    right, right_base = _numbers(bins, branches[True], depth + 1, index_type)
    offsets = right_mask.view(np.uint8).astype(index_type, copy=False)
    # Unsigned integers wrap around, so this selects left or right without branching per row.
    right -= left
    right += (right_base - left_base) % 256**offsets.itemsize
    if not isinstance(right, int) or right != 1:
        offsets *= right
        offsets += left
    return offsets, left_base


def order_by_splits(bins: np.ndarray, splits: Sequence[Split]) -> np.ndarray:
    """Return row indices sorted lexicographically by the branch taken at the first 16 splits."""
    sort_keys = np.zeros(bins.shape[1], np.uint16)
    for feature, last_bin in splits[: np.iinfo(sort_keys.dtype).bits]:
        sort_keys <<= 1
        sort_keys |= bins[feature] > last_bin
    return np.argsort(sort_keys, kind="stable")


@dataclass(frozen=True)
class Grid:
    """A partition of the binned feature space into cells, defined by a few sorted splits."""

    cuts: tuple[Split, ...]

    @classmethod
    def of(cls, wanted: Iterable[Split]) -> "Grid":
        """Add the ``wanted`` splits in order, skipping any that would exceed ``_MAX_CELLS``."""
        splits, split_counts = [], Counter()
        for feature, last_bin in wanted:
            split_counts[feature] += 1
            if prod(count + 1 for count in split_counts.values()) <= _MAX_CELLS:
                splits.append((feature, last_bin))
            else:
                split_counts[feature] -= 1
        return cls(tuple(sorted(splits)))

    @property
    def size(self) -> int:
        return prod(len(last_bins) + 1 for last_bins in self._by_slot.values())

    def cells(self, bins: np.ndarray) -> np.ndarray:
        """Return the 0-based cell index of each row."""
        cell_ids = np.zeros(bins.shape[1], np.uint8)
        for feature, last_bins in self._by_slot.items():
            cell_ids *= len(last_bins) + 1
            for last_bin in last_bins:
                cell_ids += (bins[feature] > last_bin).view(np.uint8)
        return cell_ids

    def follows(self, path: Path) -> bool:
        """Return whether the grid has every split in ``path``, so the path covers whole cells."""
        return all(condition[:2] in self.cuts for condition in path)

    def inside(self, path: Path) -> np.ndarray:
        """Return a mask of the cells covered by ``path``, which must align with the grid."""
        first_bins = (
            [0, *(last + 1 for last in bounds)] for bounds in self._by_slot.values()
        )
        corners = np.zeros((self.size, len(FEATURES)), int)
        corners[:, list(self._by_slot)] = list(product(*first_bins))
        return places(corners.T, [path]) > 0

    @cached_property
    def _by_slot(self) -> dict[int, list[int]]:
        return {
            feature: [last for _, last in splits]
            for feature, splits in groupby(self.cuts, itemgetter(0))
        }
