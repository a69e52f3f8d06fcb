import math

import numpy as np
import pytest

from tests.llm.corpora import with_conflicting_columns
from tillguard.llm import queries, vector_search
from tillguard.llm.vector_search import (
    build_index,
    one_bit_codes,
    random_rotation,
    search,
)
from tillguard.session import create_small_df


def run_index_search(spark, rows, query_rows, k):
    def create_df(rows, id_column):
        schema = f"{id_column} bigint, embedding array<double>"
        return with_conflicting_columns(create_small_df(spark, rows, schema))

    return sorted(
        search(
            build_index(create_df(rows, "vec_id")), create_df(query_rows, "query_id"), k
        ).collect()
    )


def run_brute_force_search(rows, query_rows, k):
    results = []
    for query_id, query in query_rows:
        candidates = (row for row in rows if row[0] != query_id)
        scores = [
            (-np.cumsum(np.multiply(query, vector))[-1], vec_id)
            for vec_id, vector in candidates
        ]
        top_k = enumerate(sorted(scores)[:k], start=1)
        results += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k]
    return sorted(results)


def recall(actual, expected):
    pairs = [{(row[0], *row[2:]) for row in rows} for rows in (actual, expected)]
    return len(pairs[0] & pairs[1]) / len(expected)


def test_estimates_are_unbiased_and_within_error_bound():
    rng = np.random.default_rng(0)
    rotation = random_rotation(200, seed=1)
    vectors = rng.normal(size=(4000, 200)) * rng.uniform(1, 9, (4000, 1))
    query = np.eye(200)[0]
    bits, scale, error_std = one_bit_codes(vectors, rotation)
    estimates = (np.unpackbits(bits, axis=1) * 2.0 - 1) @ (query @ rotation) * scale
    errors = (estimates - vectors @ query) / error_std
    assert abs(errors.mean()) < 0.1 and (abs(errors) > 3).mean() < 0.005


def test_recall_with_varying_norms_and_duplicates_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "_BLOCK_COMPONENTS", 128 * 150)
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(900, 24)) + 1) * rng.lognormal(size=(900, 1))
    vectors[::3] = 4 * vectors[0]
    rows = list(enumerate(vectors.tolist()))
    actual = run_index_search(spark, rows, rows[::5], k=8)
    expected = run_brute_force_search(rows, rows[::5], k=8)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert recall(actual, expected) >= 0.99


def test_handles_invalid_duplicate_and_tied_vectors(spark):
    rows = [
        (5, [1.0, 0.0]),
        (3, [1.0, 7.0]),
        (3, [1.0, 7.0]),
        (2, [1.0]),
        (9, [-2.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows += [
        (9, [-3.0, 0.0]),
        (None, [8.0, 8.0]),
        *enumerate(invalid_vectors, start=20),
    ]
    actual = run_index_search(spark, rows, [rows[0], rows[0], *rows[6:]], k=20)
    assert actual == [(5, 1, 2, 1.0), (5, 2, 3, 1.0), (5, 3, 9, -2.0)]


def test_handles_ties_and_duplicate_ids_across_blocks_in_one_task(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "_BLOCK_COMPONENTS", 128 * 20)
    vectors = np.random.default_rng(3).integers(1, 4, size=(800, 3)).astype(float)
    ids = np.arange(len(vectors)) % 300
    rows = list(zip(ids.tolist(), vectors.tolist(), strict=True))
    expected = []
    for query_id, query in rows[:30]:
        scores = vectors @ query
        best_per_id = [
            (-scores[ids == vec_id].max(), vec_id)
            for vec_id in range(300)
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(best_per_id)[:40], start=1)
        expected += [
            (query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k
        ]
    assert run_index_search(spark, rows, rows[:30], k=40) == expected


def test_empty_index_or_query_set_returns_no_rows(spark):
    assert run_index_search(spark, [], [(1, [1.0, 2.0])], k=3) == []
    assert run_index_search(spark, [(1, [1.0, 2.0])], [], k=3) == []


def test_recall_on_sample_embeddings(spark, medium_data):
    rows = queries.read_corpus_table(spark, medium_data, "embeddings").select(
        "vec_id", "embedding"
    )
    rows = rows.collect()
    expected = run_brute_force_search(
        rows, [row for row in rows if row.vec_id % 20 == 0], 20
    )
    result_df = queries.nearest_vectors(spark, medium_data)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert recall(result_df.collect(), expected) == pytest.approx(1, abs=0.01)
