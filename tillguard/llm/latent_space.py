"""Latent semantic analysis: a distributed randomised SVD of TF-IDF passages.

Follows Halko, Martinsson and Tropp (2011). A passage is a row of term ids, and the sparse matrix of
all passages is never materialised: each task multiplies its rows by a tall-skinny matrix and Spark
sums the partial products.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillguard.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    lengths_to_row_indices,
    concat_ranges,
    run_start_mask,
)
from tillguard.llm.tasks import broadcast_function
from tillguard.llm.text import (
    Words,
    is_letter_or_digit,
    to_valid_utf8,
    iter_text_chunks,
)

PADDING, UNKNOWN = 0, 1
STRIDE = 16
PASSAGE_WORDS = 2 * STRIDE

_OVERSAMPLING, _POWER_PASSES = 16, 2
_ROW_BATCH_SIZE = 256
_PAIRED_TERMS = 2560
_PASSAGE_BATCH_SIZE = 4096
_ACCUMULATION_BATCH_SIZE = 16
_TASKS_PER_CORE = 2


@dataclass(frozen=True)
class Vocabulary:
    """Maps words whose hash is in ``hashes`` to term ids starting at 2, and others to ``UNKNOWN``."""

    hashes: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array) -> "Vocabulary":
        return cls(np.unique(_words(texts).hashes()))

    def __len__(self) -> int:
        return len(self.hashes) + 2

    def read(self, texts: pa.Array) -> tuple[Words, np.ndarray]:
        """Tokenise ``texts`` and return the words with their term ids."""
        words = _words(texts)
        indices = pc.index_in(words.hashes(), pa.array(self.hashes))
        return words, indices.fill_null(UNKNOWN - 2).to_numpy() + 2


class Passages:
    """Half-overlapping passages that cover whole texts. Each is a pair of consecutive ``strides``.

    Passage ``i`` is made of the strides ``first[i]`` and ``first[i] + 1``, and starts at word
    ``offsets[i]`` of text ``texts[i]``.
    """

    def __init__(self, words: Words, terms: np.ndarray):
        counts = np.maximum(-(-words.counts // STRIDE) - 1, 1) * (words.counts > 0)
        stride_offsets = lengths_to_offsets(counts + 1)
        self.strides = deduplicate_terms(
            words.spread(terms, stride_offsets * STRIDE).reshape(-1, STRIDE)
        )
        self.texts = lengths_to_row_indices(counts)
        self.first = concat_ranges(stride_offsets[:-1], counts)
        self.offsets = concat_ranges(0, counts) * STRIDE

    def rows(self) -> np.ndarray:
        return np.hstack([self.strides[self.first], self.strides[self.first + 1]])

    def unit_vectors(
        self, chunk: slice, idf: np.ndarray, term_vectors: np.ndarray
    ) -> np.ndarray:
        """Project a slice of passages into the latent space, dividing each by its TF-IDF norm."""
        first = self.first[chunk]
        strides = self.strides[first[0] : first[-1] + 2]
        vectors = embed(strides, term_vectors)
        squared_norms = np.square(idf[strides]).sum(axis=1)
        first = first - first[0]
        norms = np.sqrt(squared_norms[first] + squared_norms[first + 1])
        return (vectors[first] + vectors[first + 1]) / norms[:, None]


def deduplicate_terms(rows: np.ndarray) -> np.ndarray:
    """Sort each row and replace duplicate known terms with ``PADDING`` to damp term frequency."""
    rows = np.sort(rows, axis=1)
    rows[:, 1:][(rows[:, 1:] == rows[:, :-1]) & (rows[:, 1:] != UNKNOWN)] = PADDING
    return rows


def embed(rows: np.ndarray, term_vectors: np.ndarray) -> np.ndarray:
    """Sum each row's term vectors, in batches small enough to stay in the CPU cache."""
    sums = np.zeros((len(rows), term_vectors.shape[1]), term_vectors.dtype)
    for start in range(0, len(rows), _ROW_BATCH_SIZE):
        chunk = slice(start, start + _ROW_BATCH_SIZE)
        for terms in rows[chunk].T:
            sums[chunk] += term_vectors.take(terms, axis=0)
    return sums


def compute_idf(docs: DataFrame, vocabulary: Vocabulary) -> tuple[np.ndarray, int]:
    """Return each term's IDF over all documents, and the total word count.

    Unknown words get the median IDF and contribute only to a passage's norm.
    """
    tokenize = broadcast_function(docs.sparkSession, vocabulary.read)
    size = len(vocabulary)

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            for chunk in iter_text_chunks(batch.column(0)):
                words, terms = tokenize(batch.column(0)[chunk])
                pairs = np.sort((words.texts() * size + terms)[terms != UNKNOWN])
                counts += np.bincount(
                    pairs[run_start_mask(pairs)] % size, minlength=size
                )
                # The two reserved term ids hold the total document and word counts.
                counts[[PADDING, UNKNOWN]] += len(words.counts), len(terms)
        seen = np.flatnonzero(counts)
        yield pa.record_batch({"term": seen, "count": counts[seen]})

    partial_counts = docs.select(to_valid_utf8("text")).mapInArrow(
        count_doc_frequencies, "term bigint, count bigint"
    )
    terms, totals = partial_counts.groupBy("term").sum("count").toArrow().columns
    counts = np.zeros(len(vocabulary), np.int64)
    counts[terms.to_numpy()] = totals.to_numpy()
    idf = np.log((counts[PADDING] + 2) / (counts + 1)).astype(np.float32)
    idf[[PADDING, UNKNOWN]] = 0, np.median(idf[2:])
    return idf, int(counts[UNKNOWN])


def fit_term_vectors(
    passages: DataFrame, idf: np.ndarray, rank: int, seed: int
) -> np.ndarray:
    """Fit a latent vector for each term from ``passages`` of 32-bit ``terms`` and a ``weight``.

    A row may hold several passages of the same weight. A passage's vector is the sum of its terms'
    vectors. Components are damped by their singular values to down-weight those common to most
    passages.
    """
    sketch_width = min(rank + _OVERSAMPLING, len(idf))
    sketch = np.random.default_rng(seed).standard_normal(
        (len(idf), sketch_width), np.float32
    )
    for _ in range(_POWER_PASSES):
        basis = np.linalg.qr(sketch)[0]
        sketch = _gram_product(passages, idf, basis)
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T.astype(np.float64) @ sketch)
    singular_vectors = basis @ eigenvectors[:, -rank:]
    damping = 1 / np.sqrt(1 + np.maximum(eigenvalues[-rank:], 0))
    vectors = (singular_vectors * damping * idf[:, None]).astype(np.float32)
    vectors[[PADDING, UNKNOWN]] = 0
    return vectors


def _gram_product(
    passages: DataFrame, idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute ``A.T @ A @ basis``, where the rows of ``A`` are weighted passage TF-IDF unit vectors."""
    weighted_basis = basis * idf[:, None]
    weighted_basis[[PADDING, UNKNOWN]] = 0
    broadcast_basis = passages.sparkSession.sparkContext.broadcast(weighted_basis)

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        acc = _PartialGramProduct(idf, broadcast_basis.value)
        for batch in batches:
            rows = np.frombuffer(b"".join(batch["terms"].to_pylist()), np.int32)
            counts = pc.binary_length(batch["terms"]).to_numpy() // (
                rows.itemsize * PASSAGE_WORDS
            )
            acc.add(
                rows.reshape(-1, PASSAGE_WORDS),
                np.repeat(batch["weight"].to_numpy(), counts),
            )
        total = acc.total()
        seen = np.flatnonzero(total.any(axis=1))
        offsets = np.arange(len(seen) + 1) * total.shape[1]
        yield pa.record_batch(
            {"term": seen, "sums": to_list_array(total[seen].ravel(), offsets)}
        )

    vector_sum_sql = f"""aggregate(collect_list(sums), array_repeat(0D, {basis.shape[1]}),
        (total, sums) -> zip_with(total, sums, (a, b) -> a + b))"""
    n_partitions = (
        _TASKS_PER_CORE * passages.sparkSession.sparkContext.defaultParallelism
    )
    partial_sums = passages.coalesce(n_partitions).mapInArrow(
        multiply_partition, "term bigint, sums array<double>"
    )
    terms, sums = (
        partial_sums.groupBy("term").agg(expr(vector_sum_sql)).toArrow().columns
    )
    broadcast_basis.unpersist()
    product = np.zeros_like(basis)
    product[terms.to_numpy()] = (
        pc.list_flatten(sums).to_numpy().reshape(-1, basis.shape[1])
    )
    return product * idf[:, None]


class _PartialGramProduct:
    """Accumulates one partition's contribution to ``_gram_product``.

    Most passages contain only frequent terms. Their term pairs are counted in a bounded
    co-occurrence matrix, which is multiplied once at the end. The rest are multiplied per batch.
    """

    def __init__(self, idf: np.ndarray, basis: np.ndarray):
        self._squares = np.square(idf)
        self._thin = basis
        self._total = np.zeros(basis.shape)
        self._frequent = np.argsort(idf[2:], kind="stable")[:_PAIRED_TERMS] + 2
        size = len(self._frequent)
        self._ranks = np.full(len(idf), size, np.int32)
        self._ranks[self._frequent], self._ranks[[PADDING, UNKNOWN]] = (
            np.arange(size),
            -1,
        )
        self._pairs = np.zeros((size, size))

    def add(self, rows: np.ndarray, weights: np.ndarray) -> None:
        scales = weights / self._squares[rows].sum(axis=1)
        ranks = np.sort(self._ranks[rows], axis=1)
        has_rare_term = ranks[:, -1] == len(self._pairs)
        n_frequent_terms = np.where(
            has_rare_term, 0, np.count_nonzero(ranks >= 0, axis=1)
        )
        for count in range(1, PASSAGE_WORDS + 1):
            for indices in _iter_index_batches(n_frequent_terms == count):
                self._count_pairs(ranks[indices, -count:], scales[indices])
        for indices in _iter_index_batches(has_rare_term):
            self._multiply(rows[indices], scales[indices])

    def total(self) -> np.ndarray:
        pairs = self._pairs
        basis = self._thin[self._frequent]
        total = self._total.copy()
        total[self._frequent] += pairs @ basis + pairs.T @ basis
        return total

    def _count_pairs(self, ranks: np.ndarray, scales: np.ndarray) -> None:
        """Accumulate co-occurrences in the lower triangle, giving self-pairs half weight."""
        ranks, scales = ranks.T.astype(np.intp, order="C"), np.tile(
            scales, ranks.shape[1]
        )
        size = len(self._pairs)
        pairs = self._pairs.reshape(-1)
        np.add.at(pairs, ranks.ravel() * (size + 1), scales / 2)
        for position, row_offsets in enumerate(ranks * size):
            flat_indices = (ranks[:position] + row_offsets).ravel()
            np.add.at(pairs, flat_indices, scales[: len(flat_indices)])

    def _multiply(self, rows: np.ndarray, scales: np.ndarray) -> None:
        vectors = np.zeros((len(rows) + 1, self._thin.shape[1]), self._thin.dtype)
        np.multiply(embed(rows, self._thin), scales[:, None], vectors[:-1])
        row_indices, col_indices = np.nonzero(rows > UNKNOWN)
        term_ids = rows[row_indices, col_indices]
        unique_terms, counts = np.unique(term_ids, return_counts=True)
        # Group each term's passages into fixed-size batches, padded with the zero vector.
        offsets = lengths_to_offsets(-(-counts // _ACCUMULATION_BATCH_SIZE))
        padded_indices = np.full(offsets[-1] * _ACCUMULATION_BATCH_SIZE, len(rows))
        padded_indices[
            concat_ranges(offsets[:-1] * _ACCUMULATION_BATCH_SIZE, counts)
        ] = row_indices[np.argsort(term_ids)]
        sums = embed(padded_indices.reshape(-1, _ACCUMULATION_BATCH_SIZE), vectors)
        self._total[unique_terms] += np.add.reduceat(sums, offsets[:-1])


def _iter_index_batches(mask: np.ndarray) -> Iterator[np.ndarray]:
    indices = np.flatnonzero(mask)
    for start in range(0, len(indices), _PASSAGE_BATCH_SIZE):
        yield indices[start : start + _PASSAGE_BATCH_SIZE]


def _words(texts: pa.Array) -> Words:
    return Words(pc.utf8_lower(texts), is_letter_or_digit)
