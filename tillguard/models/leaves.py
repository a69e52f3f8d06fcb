"""Vectorized leaf lookup for batches of rows, without per-row tree traversal.

Each leaf is an axis-aligned box in feature space. A per-feature lookup table maps a value to a
bitmask of the leaves whose bounds contain it. ANDing the masks of all features leaves one bit set
per tree: the leaf that a traversal would reach (based on Lucchese et al., QuickScorer, SIGIR 2015).
"""

from collections.abc import Iterator, Mapping, Sequence
from math import ceil

import numpy as np

from tillguard.schema import FEATURES

_LEAF = -1
_WORD = np.dtype("<u4")
_WORD_BITS = 32


class LeafTables:
    """Leaf lookup tables for a batch of trees, each given as a mapping of its node lists."""

    def __init__(self, trees: Sequence[Mapping[str, list]]):
        leaves_by_tree = [list(_leaf_bounds(tree)) for tree in trees]
        self._words_per_tree = ceil(max(map(len, leaves_by_tree)) / _WORD_BITS)
        shape = (len(trees), self._words_per_tree * _WORD_BITS)
        lower, upper = np.full((2, *shape, len(FEATURES)), np.inf)
        values = np.zeros(shape)
        for tree_index, leaves in enumerate(leaves_by_tree):
            leaf_slice = (tree_index, slice(len(leaves)))
            lower[leaf_slice], upper[leaf_slice], values[leaf_slice] = zip(
                *leaves, strict=True
            )

        self._tables = [
            _reachable_leaves_by_range(
                lower[..., slot].ravel(), upper[..., slot].ravel()
            )
            for slot in range(len(FEATURES))
        ]
        # Pad each word's values with a 0, which is selected when the exit leaf is in another word.
        self._values = np.pad(values.reshape(-1, _WORD_BITS), [(0, 0), (0, 1)]).ravel()
        self._word_starts = np.arange(0, len(self._values), _WORD_BITS + 1)

    def leaf_values(self, features: np.ndarray) -> np.ndarray:
        """Return the value of the leaf that each feature row reaches in each tree."""
        reachable = np.full(
            (len(features), len(self._word_starts)), np.iinfo(_WORD).max, _WORD
        )
        for values, (thresholds, leaf_masks) in zip(
            features.T, self._tables, strict=True
        ):
            reachable &= leaf_masks.take(np.searchsorted(thresholds, values), axis=0)
        word_values = self._values.take(
            self._word_starts + np.bitwise_count(reachable - 1)
        )
        return sum(
            word_values[:, word :: self._words_per_tree]
            for word in range(self._words_per_tree)
        )


def _leaf_bounds(
    tree: Mapping[str, list],
) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Yield each leaf's bounds, ``lower < features <= upper``, and its value."""
    stack = [(0, np.full(len(FEATURES), -np.inf), np.full(len(FEATURES), np.inf))]
    while stack:
        node, lower, upper = stack.pop()
        slot = tree["split_slot"][node]
        threshold = tree["threshold"][node]
        if slot == _LEAF:
            yield lower, upper, tree["leaf_value"][node]
            continue
        left_upper = upper.copy()
        right_lower = lower.copy()
        left_upper[slot] = min(upper[slot], threshold)
        right_lower[slot] = max(lower[slot], threshold)
        stack.append((tree["left_child"][node], lower, left_upper))
        stack.append((tree["right_child"][node], right_lower, upper))


def _reachable_leaves_by_range(
    lower: np.ndarray, upper: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one feature's thresholds and a reachable-leaf bitmask for each range they define."""
    thresholds = np.unique(np.concatenate([lower, upper]))
    thresholds = thresholds[thresholds < np.inf]
    range_ends = np.append(thresholds, np.inf)[:, None]
    is_reachable = (lower < range_ends) & (range_ends <= upper)
    return thresholds, np.packbits(is_reachable, axis=1, bitorder="little").view(_WORD)
