"""Maximum inner product search with one-bit quantization (RaBitQ; Gao and Long, SIGMOD 2024).

Each vector is mean-centred, randomly rotated and quantized to its sign bits. The bits and two
scalars give an unbiased estimate of any inner product and an error bound. Only vectors whose upper
bound reaches a query's top-k threshold are reranked with exact scores.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    xxhash64,
)

from tillguard.errors import InputError
from tillguard.llm.arrays import to_binary_array, positions_in_runs, run_start_mask
from tillguard.storage.scratch import stage_table

_CODES_SCHEMA = (
    "vec_id bigint, vector array<double>, bits binary, scale double, spread double"
)
_MIN_BITS = 256
_BLOCK_COMPONENTS = 1 << 20
_MAX_TILE_BLOCKS = 8
_WORKING_CELLS = 1 << 20

_SearchResult = tuple[np.ndarray, np.ndarray, np.ndarray]
_EMPTY_RESULT: _SearchResult = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)


@dataclass(frozen=True)
class VectorIndex:
    """Quantized ``codes`` for ``size`` vectors, with the centroid and rotation seed they use."""

    codes: DataFrame
    size: int
    centre: np.ndarray
    seed: int


def build_index(vectors: DataFrame, seed: int = 0) -> VectorIndex:
    """Quantize each valid ``embedding``, keyed by ``vec_id``. Other columns are ignored.

    A row is dropped if its id is null, or its vector is null, empty, zero, or has a null or
    non-finite component. Shorter vectors are treated as zero-padded to the longest length.
    """
    valid_df = stage_table(_filter_valid_vectors(vectors, "vec_id"))
    sums = (
        valid_df.select(posexplode("vector"))
        .groupBy("pos")
        .agg(F.sum("col").alias("total"), F.count("*").alias("rows"))
        .collect()
    )
    size = max((row.rows for row in sums), default=0)
    # The centroid need not be exact, so round away nondeterminism from the summation order.
    centroid = np.array(
        [float(f"{row.total / size:.6g}") for row in sorted(sums)] or [0.0]
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rotation = random_rotation(len(centroid), seed)
        for batch in batches:
            residuals = _to_matrix(batch["vector"], len(centroid)) - centroid
            bits, scale, std_error = one_bit_codes(residuals, rotation)
            packed = to_binary_array(
                bits.ravel(), np.arange(len(bits) + 1) * bits.shape[1]
            )
            names = [*batch.column_names, "bits", "scale", "spread"]
            yield pa.record_batch([*batch.columns, packed, scale, std_error], names)

    return VectorIndex(
        stage_table(valid_df.mapInArrow(encode, _CODES_SCHEMA)), size, centroid, seed
    )


def search(
    index: VectorIndex, queries: DataFrame, k: int, confidence: float = 3.0
) -> DataFrame:
    """Return the top ``k`` vectors for each ``query_id`` by inner product with its ``embedding``.

    The output has ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact ``score``; ties go to
    the smaller id. The vector with the query's own id is excluded, and if fewer than ``k`` remain,
    all are returned. Queries are validated like indexed vectors. Duplicate ids on either side are
    deduplicated to their best score. ``confidence`` is the error bound in standard deviations.

    Each task compares one query shard with one code shard, block by block, and uses the running
    top-k scores to prune most of each later block. Shards are bounded in size and hash-partitioned
    by id, so duplicate vectors do not cause skew.
    """
    if k < 1:
        raise InputError("Ask for at least one neighbour.")
    centroid, seed = index.centre, index.seed
    queries = stage_table(_filter_valid_vectors(queries, "query_id"))
    block_rows = max(_BLOCK_COMPONENTS // max(len(centroid), _MIN_BITS // 2), 1)
    num_code_shards = _shard_count(index.size, block_rows)
    num_query_shards = _shard_count(queries.count(), block_rows)
    code_tiles = index.codes.select(
        "*",
        _shard_id("vec_id", num_code_shards).alias("code_share"),
        _explode_shard_ids(num_query_shards).alias("query_share"),
    )
    query_tiles = queries.select(
        "*",
        _explode_shard_ids(num_code_shards).alias("code_share"),
        _shard_id("query_id", num_query_shards).alias("query_share"),
    )

    def search_tile(code_shard: pa.Table, query_shard: pa.Table) -> pa.Table:
        rotation = random_rotation(len(centroid), seed)
        ids = query_shard["query_id"].to_numpy()
        vectors = _to_matrix(query_shard["vector"], len(centroid))
        chunks = _steps(len(ids), _WORKING_CELLS // block_rows)
        rankings = [_TopK(ids[chunk], vectors[chunk], k) for chunk in chunks]
        for rows in _steps(code_shard.num_rows, block_rows):
            block = _CodeBlock(code_shard[rows], centroid, rotation, k)
            for ranking in rankings:
                ranking.visit(block, confidence)
        columns = zip(
            _EMPTY_RESULT, *(ranking.found() for ranking in rankings), strict=True
        )
        return pa.table(
            list(map(np.concatenate, columns)), ["query_id", "vec_id", "score"]
        )

    tile_keys = ["code_share", "query_share"]
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        code_tiles.groupBy(tile_keys)
        .cogroup(query_tiles.groupBy(tile_keys))
        .applyInArrow(search_tile, "query_id bigint, vec_id bigint, score double")
        .repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def random_rotation(dimensions: int, seed: int) -> np.ndarray:
    """Return a random matrix with orthonormal rows and one column per code bit."""
    num_bits = max(_MIN_BITS, 64 * ceil(dimensions / 64))
    q, r = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((num_bits, dimensions))
    )
    return (q * np.sign(np.diag(r))).T


def one_bit_codes(
    residuals: np.ndarray, rotation: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the packed sign bits, bias-correction scale and standard error of each vector.

    The standard error applies to the inner product with a unit-norm query.
    """
    rotated = residuals @ rotation
    num_bits = rotated.shape[1]
    squared_norms = np.square(rotated).sum(axis=1)
    l1_norms = np.abs(rotated).sum(axis=1)
    scale = np.divide(
        squared_norms, l1_norms, out=np.zeros(len(rotated)), where=l1_norms > 0
    )
    std_error = np.sqrt(
        np.maximum(num_bits * scale**2 - squared_norms, 0) / (num_bits - 1)
    )
    return np.packbits(rotated > 0, axis=1), scale, std_error


class _CodeBlock:
    """One block of the index, unpacked in memory for searching."""

    def __init__(
        self, codes: pa.Table, centroid: np.ndarray, rotation: np.ndarray, k: int
    ):
        ids = codes["vec_id"].to_numpy()
        vectors = _to_matrix(codes["vector"], len(centroid))
        # Ties go to smaller ids, so only the first k + 1 duplicates of a vector can be returned.
        group_ids = np.unique(
            vectors.view(f"V{vectors.strides[0]}").ravel(), return_inverse=True
        )[1]
        order = np.lexsort((ids, group_ids))
        keep_idx = order[positions_in_runs(group_ids[order]) <= k]
        bits = np.frombuffer(b"".join(codes["bits"].to_pylist()), np.uint8).reshape(
            len(ids), -1
        )
        self._ids = ids[keep_idx]
        self._vectors = vectors[keep_idx]
        self._signs = np.unpackbits(bits[keep_idx], axis=1).astype(np.float32) * 2 - 1
        self._scale, self._spread = (
            codes[name].to_numpy()[keep_idx] for name in ("scale", "spread")
        )
        self._centre = centroid
        self._rotation = rotation
        self._k = k
        self._repeated_ids = len(keep_idx) - len(np.unique(self._ids))

    def rerank(
        self, queries: np.ndarray, thresholds: np.ndarray, confidence: float
    ) -> _SearchResult:
        """Return query indices, ids and exact scores of vectors that may reach ``thresholds``."""
        norms = np.maximum(
            np.linalg.norm(queries, axis=1, keepdims=True), np.finfo(float).tiny
        )
        products = (queries / norms @ self._rotation).astype(np.float32) @ self._signs.T
        estimates = products * self._scale
        if np.isneginf(thresholds).any():
            thresholds = np.maximum(thresholds, self._floors(queries, estimates))
        cutoffs = (thresholds - 1e-9 * np.abs(thresholds) - queries @ self._centre)[
            :, None
        ] / norms
        estimates += confidence * self._spread
        query_idx, row_idx = np.divmod(
            np.flatnonzero(~(estimates < cutoffs)), len(self._ids)
        )
        return query_idx, self._ids[row_idx], self._exact(queries, query_idx, row_idx)

    def _floors(self, queries: np.ndarray, estimates: np.ndarray) -> np.ndarray:
        """Return a lower bound on each query's k-th best score by scoring its top candidates.

        Sets their ``estimates`` to infinity in place so that they are not pruned.
        """
        num_required = self._k + 1 + self._repeated_ids
        num_candidates = 3 * num_required
        if len(self._ids) <= num_candidates:
            return np.full(len(queries), -np.inf)
        rows = np.argpartition(estimates, -num_candidates, axis=1)[:, -num_candidates:]
        np.put_along_axis(estimates, rows, np.inf, axis=1)
        scores = self._exact(
            queries, np.repeat(np.arange(len(queries)), num_candidates), rows.ravel()
        )
        return np.sort(scores.reshape(rows.shape), axis=1)[:, -num_required]

    def _exact(
        self, queries: np.ndarray, query_idx: np.ndarray, row_idx: np.ndarray
    ) -> np.ndarray:
        """Compute inner products, summing in order so equal vectors get bit-identical scores."""
        scores = np.empty(len(query_idx))
        for chunk in _steps(len(query_idx), _WORKING_CELLS // 16 // queries.shape[1]):
            scores[chunk] = np.cumsum(
                queries[query_idx[chunk]] * self._vectors[row_idx[chunk]], axis=1
            )[:, -1]
        return scores


class _TopK:
    """Running top-``k`` results and score thresholds for a batch of queries."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self._ids = ids
        self._queries = queries
        self._k = k
        self._best = _EMPTY_RESULT
        self._floors = np.full(len(ids), -np.inf)

    def visit(self, block: _CodeBlock, confidence: float) -> None:
        query_idx, ids, scores = hits = block.rerank(
            self._queries, self._floors, confidence
        )
        is_candidate = (ids != self._ids[query_idx]) & ~(
            scores < self._floors[query_idx]
        )
        query_idx, ids, scores = (
            np.concatenate([old, new[is_candidate]])
            for old, new in zip(self._best, hits, strict=True)
        )
        by_id = np.lexsort((-scores, ids, query_idx))
        deduped = by_id[run_start_mask(query_idx[by_id], ids[by_id])]
        order = deduped[
            np.lexsort((ids[deduped], -scores[deduped], query_idx[deduped]))
        ]
        ranks = positions_in_runs(query_idx[order])
        top_k = order[ranks < self._k]
        kth = order[ranks == self._k - 1]
        self._best = query_idx[top_k], ids[top_k], scores[top_k]
        self._floors[query_idx[kth]] = scores[kth]

    def found(self) -> _SearchResult:
        """Return the query ids, vector ids and exact scores of the current top-k results."""
        query_idx, ids, scores = self._best
        return self._ids[query_idx], ids, scores


def _filter_valid_vectors(rows: DataFrame, id_column: str) -> DataFrame:
    is_finite = "forall(vector, x -> coalesce(abs(x) < double('inf'), false))"
    return (
        rows.select(
            col(id_column).cast("bigint").alias(id_column),
            col("embedding").cast("array<double>").alias("vector"),
        )
        .filter(
            f"{id_column} IS NOT NULL AND {is_finite} AND exists(vector, x -> x <> 0)"
        )
        .distinct()
    )


def _shard_count(rows: int, block_rows: int) -> int:
    """Use larger shards for larger tables, because the other side is shuffled once per shard."""
    num_blocks = max(ceil(rows / block_rows), 1)
    return ceil(num_blocks / min(isqrt(num_blocks), _MAX_TILE_BLOCKS))


def _shard_id(id_column: str, num_shards: int) -> Column:
    return pmod(xxhash64(id_column), lit(num_shards)).cast("int")


def _explode_shard_ids(num_shards: int) -> Column:
    return explode(sequence(lit(0), lit(num_shards - 1)))


def _steps(count: int, step: int) -> Iterator[slice]:
    step = max(step, 1)
    return (slice(start, start + step) for start in range(0, count, step))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Stack vectors, zero-padded or truncated to ``dimensions`` (any excess multiplies zeros)."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return np.ascontiguousarray(matrix[:, :dimensions])
