"""Detect verbatim or paraphrased benchmark items in documents.

Every document passage is embedded in a latent semantic space and compared with the benchmark
passages. Where cosine similarity is high, the surrounding words are aligned with the item by
longest common subsequence and searched for its answer. A short quote can have low similarity, so
every word n-gram is also looked up in an index of the items. Case and punctuation are ignored.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline, lit, pmod, struct, xxhash64

from tillguard.llm import latent_space
from tillguard.llm.arrays import (
    to_binary_array,
    splitmix64,
    lengths_to_row_indices,
    concat_ranges,
    run_start_mask,
)
from tillguard.llm.latent_space import PASSAGE_WORDS, Passages, Vocabulary
from tillguard.llm.subsequence import align
from tillguard.llm.tasks import broadcast_function
from tillguard.llm.text import map_texts, to_valid_utf8, iter_text_chunks
from tillguard.operators.joins import lookup
from tillguard.storage.scratch import scratch_scope, stage_table

_MATCH_ARROW_TYPE = pa.struct(
    {"item_id": pa.int64(), "overlap": pa.float64(), "has_answer": pa.bool_()}
)
_MATCHES_SQL_TYPE = (
    "array<struct<item_id: bigint, overlap: double, has_answer: boolean>>"
)
_ANSWER_MARKER_PATTERN = re.compile(r"\b(?:answer|solution)\s*:", re.IGNORECASE)
_CLOSING_WORDS = 4
_BLOCK_BYTES = 1 << 19
_PASSAGES_PER_ROW = 32
_FULL_WEIGHT_PASSAGES = 20_000
_MAX_WORKING_CELLS = 1 << 19
_HASH_FACTOR = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds for deciding whether a document contains a benchmark item.

    ``overlap`` is the IDF-weighted fraction of the item's words that appear in order in a span of
    the document. It must reach ``min_overlap``, or ``min_overlap_with_answer`` if the answer is also
    present, unless ``quoted_words`` consecutive words match exactly. A match requires at least
    ``min_words`` words in common, so shorter items never match.

    A passage is a candidate when its cosine similarity, relative to that of an exact copy, reaches
    ``min_cosine``. The latent space has ``rank`` dimensions and is fitted on all benchmark and
    document passages. Exact quotes are detected regardless of cosine similarity.
    """

    min_overlap: float = 0.6
    min_overlap_with_answer: float = 0.35
    quoted_words: int = 13
    min_words: int = 6
    min_cosine: float = 0.33
    rank: int = 256
    seed: int = 0


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``overlap`` and ``has_answer`` for each benchmark match.

    ``benchmark`` has ``item_id``, ``text`` and an optional ``answer`` column. A missing answer
    defaults to the text after "Answer:", or else the item's last few words. Null and empty texts
    match nothing, results are deduplicated, null ids are preserved, and other columns are ignored.
    Documents are not shuffled; a large benchmark is broadcast one block at a time.
    """
    return _matches(docs, benchmark, criteria).drop("row_key").distinct()


def drop_contaminated_docs(
    docs: DataFrame, benchmark: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Drop the rows matched by ``find_contamination`` and return the rest unchanged."""
    contaminated_keys = _matches(docs, benchmark, criteria).select("row_key")
    keyed_docs = docs.select(_row_key(), struct("*").alias("row"))
    return lookup(
        keyed_docs, contaminated_keys, ["row_key"], spread_by="row_key", how="left_anti"
    ).select("row.*")


def _row_key() -> Column:
    return xxhash64("doc_id", "text").alias("row_key")


def _matches(
    docs: DataFrame, benchmark: DataFrame, criteria: MatchCriteria
) -> DataFrame:
    docs = docs.select("doc_id", "text")
    items = benchmark.select(
        col("item_id").cast("bigint").alias("item_id"),
        to_valid_utf8("text").alias("text"),
        to_valid_utf8("answer" if "answer" in benchmark.columns else lit("")).alias(
            "answer"
        ),
    ).distinct()
    total_bytes = items.selectExpr(
        "sum(octet_length(text) + octet_length(answer) + 32)"
    ).first()[0]
    num_blocks = ceil((total_bytes or 1) / _BLOCK_BYTES)
    block_id_col = pmod(xxhash64(*items.columns), lit(num_blocks))
    block_matches = (
        _find_block_matches(
            docs, items.filter(block_id_col == block_id).toArrow(), criteria
        )
        for block_id in range(num_blocks)
    )
    return reduce(DataFrame.union, map(stage_table, block_matches))


def _find_block_matches(
    docs: DataFrame, block: pa.Table, criteria: MatchCriteria
) -> DataFrame:
    items = _BenchmarkBlock(block, criteria)
    if not len(items.passages):
        docs = docs.limit(0)
        matches = lit(None).cast(_MATCHES_SQL_TYPE)
    else:
        idf, total_words = latent_space.compute_idf(docs, items.vocabulary)
        with scratch_scope():
            training_passages = stage_table(
                _build_training_passages(docs, items, total_words)
            )
            vectors = latent_space.fit_term_vectors(
                training_passages, idf, criteria.rank, criteria.seed
            )
        matcher = _Matcher(items, idf, vectors, criteria)
        matches = map_texts(
            broadcast_function(docs.sparkSession, matcher.matches),
            "text",
            _MATCHES_SQL_TYPE,
        )
    return docs.select("doc_id", _row_key(), matches.alias("matches")).select(
        "doc_id", "row_key", inline("matches")
    )


class _BenchmarkBlock:
    """A block of benchmark items, encoded as term ids and split into ``passages`` with 50% overlap."""

    def __init__(self, block: pa.Table, criteria: MatchCriteria):
        block = block.sort_by([(name, "ascending") for name in block.column_names])
        self.ids, texts, answers = (column.to_pylist() for column in block.columns)
        parsed_answers = (
            _ANSWER_MARKER_PATTERN.split(text)[1:] or [""] for text in texts
        )
        answers = [
            provided or parsed[-1]
            for provided, parsed in zip(answers, parsed_answers, strict=True)
        ]
        texts_and_answers = pa.array(texts + answers, pa.string())
        self.vocabulary = Vocabulary.of_texts(texts_and_answers)
        words, terms = self.vocabulary.read(texts_and_answers)
        term_lists = [
            text_terms.tolist() for text_terms in np.split(terms, words.bounds[1:])[:-1]
        ]
        self.terms = term_lists[: len(texts)]
        self.answers = [
            answer_terms or item_terms[-_CLOSING_WORDS:]
            for item_terms, answer_terms in zip(
                self.terms, term_lists[len(texts) :], strict=True
            )
        ]
        self.places, rows = [], []
        for item_idx, item_terms in enumerate(self.terms):
            if len(item_terms) >= criteria.min_words:
                num_chunks = ceil(len(item_terms) / PASSAGE_WORDS)
                length = ceil(len(item_terms) / num_chunks)
                for offset in (i * length // 2 for i in range(2 * num_chunks - 1)):
                    self.places.append((item_idx, offset))
                    passage = item_terms[offset : offset + length]
                    rows.append(
                        passage
                        + [latent_space.PADDING] * (PASSAGE_WORDS - len(passage))
                    )
        rows = np.array(rows, np.int32).reshape(-1, PASSAGE_WORDS)
        self.passages = latent_space.deduplicate_terms(rows)


def _build_training_passages(
    docs: DataFrame, items: _BenchmarkBlock, total_words: int
) -> DataFrame:
    """Union the benchmark and document passages into a weighted training set.

    Both sources get about the same total weight, except that a small corpus gets less.
    """
    tokenize = broadcast_function(docs.sparkSession, items.vocabulary.read)
    doc_weight = len(items.passages) / max(
        total_words / latent_space.STRIDE, _FULL_WEIGHT_PASSAGES
    )

    def serialize_passages(rows: np.ndarray) -> pa.Array:
        offsets = np.append(np.arange(0, len(rows), _PASSAGES_PER_ROW), len(rows))
        return to_binary_array(rows.ravel(), offsets * PASSAGE_WORDS)

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_chunks(batch.column(0)):
                passages = Passages(*tokenize(batch.column(0)[chunk]))
                yield pa.record_batch({"terms": serialize_passages(passages.rows())})

    doc_passages = docs.select(to_valid_utf8("text")).mapInArrow(
        extract_passages, "terms binary"
    )
    item_passages = docs.sparkSession.createDataFrame(
        pa.table({"terms": serialize_passages(items.passages)})
    )
    return doc_passages.withColumn("weight", lit(doc_weight)).union(
        item_passages.withColumn("weight", lit(1.0))
    )


class _NgramIndex:
    """An inverted index of all n-grams of ``length`` words in the benchmark items."""

    def __init__(self, items: list[list[int]], length: int):
        hashes_by_item = [
            _ngram_hashes(np.array(item, np.int32), length) for item in items
        ]
        hashes = np.concatenate(hashes_by_item)
        counts = np.array([len(item_hashes) for item_hashes in hashes_by_item])
        item_indices = lengths_to_row_indices(counts)
        order = np.argsort(hashes, kind="stable")
        order = order[run_start_mask(hashes[order], item_indices[order])]
        self._length = length
        self._items = item_indices[order]
        self._offsets = concat_ranges(0, counts)[order]
        self._hashes, posting_starts = np.unique(hashes[order], return_index=True)
        self._bounds = np.append(posting_starts, len(order))

    def find(
        self, terms: np.ndarray, doc_offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the document index, item index and estimated item start for n-gram matches.

        The start offset is rounded down to a multiple of the stride.
        """
        ngram_ids = pc.index_in(
            _ngram_hashes(terms, self._length), pa.array(self._hashes)
        )
        ngram_ids = ngram_ids.fill_null(-1).to_numpy()
        positions = np.flatnonzero(ngram_ids >= 0)
        last_match = {}
        for position, doc_idx in zip(
            positions, np.searchsorted(doc_offsets, positions, "right") - 1, strict=True
        ):
            postings = slice(
                self._bounds[ngram_ids[position]], self._bounds[ngram_ids[position] + 1]
            )
            starts = position - doc_offsets[doc_idx] - self._offsets[postings]
            starts -= starts % latent_space.STRIDE
            for item_idx, start in zip(
                self._items[postings].tolist(), starts.tolist(), strict=True
            ):
                if last_match.get(item_idx) != (doc_idx, start):
                    last_match[item_idx] = doc_idx, start
                    yield int(doc_idx), item_idx, start


class _Matcher:
    def __init__(
        self,
        items: _BenchmarkBlock,
        idf: np.ndarray,
        vectors: np.ndarray,
        criteria: MatchCriteria,
    ):
        self._items = items
        self._idf = idf
        self._vectors = vectors
        self._criteria = criteria
        norms = np.linalg.norm(idf[items.passages], axis=1)
        embeddings = latent_space.embed(items.passages, vectors) / norms[:, None]
        # The projection retains only part of each passage's norm, and surrounding document words
        # dilute the similarity. Correct for both so that an exact copy scores about 1, however
        # short or common the item is.
        retained_energy = np.maximum(np.square(embeddings).sum(axis=1), 1e-12)
        num_context_words = np.count_nonzero(
            items.passages == latent_space.PADDING, axis=1
        )
        num_context_words = np.maximum(num_context_words, latent_space.STRIDE // 2)
        dilution_factor = norms / np.sqrt(
            norms**2 + num_context_words * idf[latent_space.UNKNOWN] ** 2
        )
        self._queries = (embeddings.T / (retained_energy * dilution_factor)).astype(
            np.float32
        )
        self._quotes = _NgramIndex(items.terms, criteria.quoted_words)

    def matches(self, texts: pa.Array) -> pa.Array:
        words, terms = self._items.vocabulary.read(texts)
        doc_offsets = words.bounds.tolist()
        matches_by_doc = [{} for _ in texts]
        semantic_candidates = self._candidates(Passages(words, terms))
        for doc_idx, item_idx, offset in chain(
            self._quotes.find(terms, words.bounds), semantic_candidates
        ):
            best_match = matches_by_doc[doc_idx].get(item_idx, (0.0, False))
            if best_match == (1.0, True):
                continue
            item_length = len(self._items.terms[item_idx])
            start = doc_offsets[doc_idx] + offset
            margin = PASSAGE_WORDS + item_length // 2
            end = start + item_length + len(self._items.answers[item_idx]) + margin
            context_terms = terms[
                max(start - margin, doc_offsets[doc_idx]) : min(
                    end, doc_offsets[doc_idx + 1]
                )
            ]
            if match := self._check(item_idx, context_terms.tolist()):
                matches_by_doc[doc_idx][item_idx] = max(best_match, match)
        rows = [
            [(self._items.ids[item_idx], *hits[item_idx]) for item_idx in sorted(hits)]
            for hits in matches_by_doc
        ]
        return pa.array(rows, pa.list_(_MATCH_ARROW_TYPE))

    def _candidates(self, passages: Passages) -> Iterator[tuple[int, int, int]]:
        """Yield the document index, item index and estimated item start for similar passage pairs."""
        batch_size = max(_MAX_WORKING_CELLS // max(self._queries.shape), 64)
        for start in range(0, len(passages.first), batch_size):
            batch = slice(start, start + batch_size)
            similarities = (
                passages.unit_vectors(batch, self._idf, self._vectors) @ self._queries
            )
            flat_indices = np.flatnonzero(similarities >= self._criteria.min_cosine)
            doc_passage_ids, item_passage_ids = np.divmod(
                flat_indices, similarities.shape[1]
            )
            columns = (
                passages.texts[batch][doc_passage_ids],
                passages.offsets[batch][doc_passage_ids],
                item_passage_ids,
            )
            for doc_idx, offset, item_passage_id in zip(
                *(column.tolist() for column in columns), strict=True
            ):
                item_idx, item_offset = self._items.places[item_passage_id]
                yield doc_idx, item_idx, offset - item_offset

    def _check(
        self, item_idx: int, context_terms: list[int]
    ) -> tuple[float, bool] | None:
        criteria = self._criteria
        item_terms = self._items.terms[item_idx]
        answer_terms = self._items.answers[item_idx]
        alignment = align(item_terms, context_terms)
        if len(alignment) < criteria.min_words:
            return None
        weights = self._idf[item_terms].tolist()
        overlap = sum(weights[position] for position, _ in alignment) / sum(weights)
        has_answer = tuple(answer_terms) in _runs(context_terms, len(answer_terms))
        threshold = (
            criteria.min_overlap_with_answer if has_answer else criteria.min_overlap
        )
        is_quoted = len(alignment) >= criteria.quoted_words and not set(
            _runs(item_terms, criteria.quoted_words)
        ).isdisjoint(_runs(context_terms, criteria.quoted_words))
        return (overlap, has_answer) if overlap >= threshold or is_quoted else None


def _ngram_hashes(terms: np.ndarray, length: int) -> np.ndarray:
    """Return the hash of each n-gram of ``length`` terms, ordered by start position."""
    term_hashes = splitmix64(terms.astype(np.uint64))
    hashes = np.zeros(max(len(terms) - length + 1, 0), np.uint64)
    for shift in range(length):
        hashes *= _HASH_FACTOR
        hashes += term_hashes[shift : shift + len(hashes)]
    return hashes


def _runs(terms: list[int], length: int) -> Iterator[tuple[int, ...]]:
    return zip(*(terms[shift:] for shift in range(length)), strict=False)
