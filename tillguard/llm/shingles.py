"""Word n-gram shingle sets and their exact intersection sizes."""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillguard.llm.arrays import (
    lengths_to_offsets,
    splitmix64,
    lengths_to_row_indices,
    concat_ranges,
    run_start_mask,
)
from tillguard.llm.text import Words, is_not_space

_COLUMNS_PER_BATCH = 4096


class ShingleSets(NamedTuple):
    """Sorted sets of 64-bit shingle hashes, concatenated in ``tokens`` with offsets in ``bounds``."""

    tokens: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, n: int) -> "ShingleSets":
        """Build the set of ``n``-word shingles for each text.

        Words are split on ASCII whitespace and A-Z are lowercased. A text with at least one but
        fewer than ``n`` words produces a single shingle.
        """
        words = Words(pc.ascii_lower(texts), is_not_space)
        padded_offsets = lengths_to_offsets(words.counts + n)
        padded_hashes = words.spread(words.hashes(), padded_offsets)
        ngram_hashes = np.zeros(len(padded_hashes) - n, np.uint64)
        for i in range(n):
            ngram_hashes *= 0xD1342543DE82EF95
            ngram_hashes += padded_hashes[i : i - n]
        counts = np.where(words.counts > 0, np.maximum(words.counts - n + 1, 1), 0)
        tokens = splitmix64(ngram_hashes[concat_ranges(padded_offsets[:-1], counts)])
        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            tokens[start:end].sort()
        is_first = run_start_mask(tokens)
        is_first[offsets[:-1][counts > 0]] = True
        return cls(
            tokens[is_first],
            offsets - np.searchsorted(np.flatnonzero(~is_first), offsets),
        )

    @classmethod
    def of_bytes(cls, buffers: Sequence[bytes]) -> "ShingleSets":
        sizes = [len(buffer) // 8 for buffer in buffers]
        return cls(
            np.frombuffer(b"".join(buffers), np.uint64), lengths_to_offsets(sizes)
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def each(self) -> Iterator[np.ndarray]:
        return (self.tokens[start:end] for start, end in pairwise(self.bounds.tolist()))

    def fingerprints(self) -> np.ndarray:
        """Return a 128-bit hash of each set, as two rows of 64-bit halves."""
        digests = b"".join(map(xxhash.xxh3_128_digest, self.each()))
        return np.frombuffer(digests, np.int64).reshape(-1, 2).T.copy()


def intersection_sizes(left: ShingleSets, right: ShingleSets) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the left and right sets."""
    distinct = [
        tokens[run_start_mask(tokens)]
        for tokens in map(np.sort, (left.tokens, right.tokens))
    ]
    common = np.intersect1d(*distinct, assume_unique=True)
    counts = np.zeros((len(left.sizes), len(right.sizes)), np.int64)
    if counts.size == 1:
        return counts + len(common)
    for start in range(0, len(common), _COLUMNS_PER_BATCH):
        columns = common[start : start + _COLUMNS_PER_BATCH]
        counts += (
            _incidence_matrix(left, columns) @ _incidence_matrix(right, columns).T
        ).astype(np.int64)
    return counts


def _incidence_matrix(sets: ShingleSets, columns: np.ndarray) -> np.ndarray:
    token_indices = np.flatnonzero(
        (sets.tokens >= columns[0]) & (sets.tokens <= columns[-1])
    )
    column_indices = np.searchsorted(columns, sets.tokens[token_indices])
    is_present = columns[column_indices] == sets.tokens[token_indices]
    matrix = np.zeros((len(sets.sizes), len(columns)), np.float32)
    matrix[
        lengths_to_row_indices(sets.sizes)[token_indices[is_present]],
        column_indices[is_present],
    ] = 1
    return matrix
