"""Bit-parallel longest common subsequence (LCS), with one big integer per DP row (Hyyrö, 2004)."""

from collections.abc import Hashable, Iterator, Sequence

import numpy as np

# Larger DP tables are split in half first (Hirschberg, 1975) to keep memory usage linear.
_MAX_TABLE_CELLS = 1 << 26
_STRIP_COLUMNS = 1 << 13


def align(
    first: Sequence[Hashable], second: Sequence[Hashable]
) -> list[tuple[int, int]]:
    """Return the index pairs of one longest common subsequence, in ascending order."""
    common = set(first).intersection(second)
    first_indices, second_indices = (
        [index for index, item in enumerate(items) if item in common]
        for items in (first, second)
    )
    pairs = _align(
        [first[index] for index in first_indices],
        [second[index] for index in second_indices],
    )
    return [(first_indices[i], second_indices[j]) for i, j in pairs]


def _align(first: list, second: list) -> list[tuple[int, int]]:
    if first == second:
        return [(index, index) for index in range(len(first))]
    if len(first) * max(len(first), len(second)) <= _MAX_TABLE_CELLS:
        return _traceback_alignment(first, second)
    if len(second) <= 1:
        return [(first.index(item), 0) for item in second if item in first]
    mid = len(second) // 2
    prefix_lengths = _prefix_lcs_lengths(first, second[:mid])
    suffix_lengths = _prefix_lcs_lengths(first[::-1], second[mid:][::-1])[::-1]
    split = int(np.argmax(prefix_lengths + suffix_lengths))
    suffix_pairs = _align(first[split:], second[mid:])
    return _align(first[:split], second[:mid]) + [
        (split + i, mid + j) for i, j in suffix_pairs
    ]


def _traceback_alignment(first: list, second: list) -> list[tuple[int, int]]:
    rows = list(_rows(first, second, [0] * len(second)))
    pairs, i, j = [], len(first) - 1, len(second) - 1
    while i >= 0 and j >= 0:
        if first[i] == second[j]:
            pairs.append((i, j))
            i, j = i - 1, j - 1
        elif rows[j] >> i & 1:
            i -= 1
        else:
            j -= 1
    return pairs[::-1]


def _prefix_lcs_lengths(first: list, second: list) -> np.ndarray:
    """Return the LCS length between ``second`` and each prefix of ``first``."""
    increments, carries = [0], [0] * len(second)
    for start in range(0, len(first), _STRIP_COLUMNS):
        strip = first[start : start + _STRIP_COLUMNS]
        for row in _rows(strip, second, carries):
            last_row = row
        increments += [1 - (last_row >> i & 1) for i in range(len(strip))]
    return np.cumsum(increments)


def _rows(first: list, second: list, carries: list[int]) -> Iterator[int]:
    """Yield one DP row per item of ``second``, with a zero bit wherever the LCS length increases.

    ``carries`` is updated in place with each row's carry bit for the next strip of columns.
    """
    match_masks: dict[Hashable, int] = {}
    for i, item in enumerate(first):
        match_masks[item] = match_masks.get(item, 0) | 1 << i
    row = full_mask = (1 << len(first)) - 1
    for j, item in enumerate(second):
        matched = row & match_masks.get(item, 0)
        total = row + matched + carries[j]
        carries[j] = total >> len(first)
        row = (total | row - matched) & full_mask
        yield row
