from collections import Counter
from itertools import product

import numpy as np
import pytest

from tests.comparing import assert_same_rows, run_sql
from tillguard.errors import TooFewRowsError
from tillguard.operators.cells import Points, find_nearest
from tillguard.operators.neighbors import nearest_neighbors
from tillguard.operators.smote import oversample
from tillguard.plans import sampling
from tillguard.plans.sql import build_statement
from tillguard.schema import FEATURES
from tillguard.session import create_small_df

FEATURE_COLUMNS = ["x", "y", "z"]


def brute_force_neighbours(ids, points, k=5):
    ids, points = np.array(ids), np.array(points, float)
    for point_id, point in zip(ids.tolist(), points, strict=True):
        distances = np.sqrt(((points - point) ** 2).sum(axis=1))
        neighbor_indices = [
            index
            for index in np.lexsort([ids, distances])[: k + 1]
            if ids[index] != point_id
        ]
        for rank, index in enumerate(neighbor_indices[:k], start=1):
            yield point_id, rank, int(ids[index]), float(distances[index])


def create_points_df(spark, ids, points):
    rows = [
        (point_id, *point) for point_id, point in zip(ids, points.tolist(), strict=True)
    ]
    return create_small_df(
        spark, rows, "transaction_id bigint, x double, y double, z double"
    )


def create_labelled_df(spark, legitimate, frauds):
    return spark.range(legitimate + frauds).selectExpr(
        "id AS transaction_id", "sin(id) AS x", f"int(id < {frauds}) AS tx_fraud"
    )


def assert_neighbour_recall(actual, ids, points):
    points_by_id = dict(zip(ids, np.array(points, float), strict=True))
    radii = {
        point_id: distance
        for point_id, rank, _, distance in brute_force_neighbours(ids, points)
        if rank == 5
    }
    assert sorted(row[:2] for row in actual) == sorted(product(ids, range(1, 6)))
    assert len(
        {
            (point_id, other_id)
            for point_id, _, other_id, _ in actual
            if point_id != other_id
        }
    ) == len(actual)
    assert sorted(actual) == sorted(actual, key=lambda row: (row[0], row[3], row[1]))
    for point_id, _, other_id, distance in actual:
        assert distance == pytest.approx(
            np.linalg.norm(points_by_id[point_id] - points_by_id[other_id])
        )
    assert (
        np.mean(
            [
                distance <= radii[point_id] * (1 + 1e-9)
                for point_id, _, _, distance in actual
            ]
        )
        >= 0.9
    )


@pytest.fixture(scope="module")
def awkward_points():
    """Return a grid with many ties, duplicates (a third of all rows), a Gaussian cluster and two outliers."""
    rng = np.random.default_rng(8)
    points = np.vstack(
        [
            rng.integers(0, 6, (500, 3)),
            np.full((700, 3), 2.5),
            rng.normal(0, [100, 10, 1], (900, 3)),
            [[4e5, 0, 0], [0, 0, -3e5]],
        ]
    )
    return (rng.permutation(len(points)) * 7 - 99).tolist(), points


@pytest.fixture(scope="module")
def features(small_data):
    rows = run_sql(build_statement("transaction_features"), small_data).to_pylist()
    return {row["transaction_id"]: row for row in rows}


@pytest.fixture(scope="module")
def frauds(features):
    ids = [
        transaction_id for transaction_id, row in features.items() if row["tx_fraud"]
    ]
    return ids, [
        [features[transaction_id][name] for name in FEATURES] for transaction_id in ids
    ]


def test_neighbors_match_brute_force(spark, awkward_points, as_if_huge):
    neighbors_df = nearest_neighbors(
        create_points_df(spark, *awkward_points), FEATURE_COLUMNS, 5
    )
    assert_same_rows(neighbors_df, brute_force_neighbours(*awkward_points))


def test_task_local_search_matches_brute_force(awkward_points):
    points = Points(*map(np.array, awkward_points))
    neighbor_ids, _ = find_nearest(points, points, 5)
    assert neighbor_ids.ravel().tolist() == [
        row[2] for row in brute_force_neighbours(*awkward_points)
    ]


def test_approximate_neighbors_meet_recall_target(spark):
    points = np.random.default_rng(2).normal(size=(3_000, 3))
    ids = list(range(len(points)))
    neighbors_df = nearest_neighbors(
        create_points_df(spark, ids, points), FEATURE_COLUMNS, 5, allowed_misses=0.1
    )
    assert_neighbour_recall(neighbors_df.collect(), ids, points)


def test_nearest_neighbors_requires_more_than_k_rows(spark):
    points = np.arange(18.0).reshape(6, 3) ** 2
    points_df = create_points_df(spark, range(6), points)
    assert_same_rows(
        nearest_neighbors(points_df, FEATURE_COLUMNS, 5),
        brute_force_neighbours(range(6), points),
    )
    with pytest.raises(TooFewRowsError):
        nearest_neighbors(points_df.filter("transaction_id > 0"), FEATURE_COLUMNS, 5)


def test_minority_neighbors_on_sample_data(spark, small_data, frauds):
    assert_same_rows(
        sampling.minority_neighbors(spark, small_data), brute_force_neighbours(*frauds)
    )
    assert_neighbour_recall(
        sampling.approx_minority_neighbors(spark, small_data).collect(), *frauds
    )


def test_synthetic_rows_interpolate_between_exact_neighbors(
    spark, small_data, features, frauds
):
    rows = sampling.smote_oversample(spark, small_data).collect()
    assert len(set(Counter(row.tx_fraud for row in rows).values())) == 1
    assert_same_rows(
        [row[1:] for row in rows if not row.is_synthetic],
        [
            (key, None, None, None, *list(row.values())[2:])
            for key, row in features.items()
        ],
    )

    synthetic = [row for row in rows if row.is_synthetic]
    assert sorted(row.row_id for row in synthetic) == list(range(len(synthetic)))
    pairs = {
        (base_id, neighbor_id)
        for base_id, _, neighbor_id, _ in brute_force_neighbours(*frauds)
    }
    assert {(row.base_id, row.neighbor_id) for row in synthetic} == pairs
    assert np.mean([row.gap for row in synthetic]) == pytest.approx(0.5, abs=0.03)
    for row in synthetic:
        assert 0 <= row.gap < 1
        for name in FEATURES:
            start = features[row.base_id][name]
            end = features[row.neighbor_id][name]
            assert row[name] == pytest.approx(
                type(start)(start + row.gap * (end - start))
            )


def test_oversamples_either_minority_label_regardless_of_partitioning(spark):
    df = create_labelled_df(spark, legitimate=10, frauds=30)
    balanced = oversample(df, neighbors=2, features=["x"]).collect()
    assert [row.tx_fraud for row in balanced if row.is_synthetic] == [0] * 20
    assert_same_rows(
        oversample(df.repartition(3, "x"), neighbors=2, features=["x"]), balanced
    )


def test_balanced_classes_are_not_oversampled(spark):
    df = create_labelled_df(spark, legitimate=6, frauds=6)
    assert [row.is_synthetic for row in oversample(df, features=["x"]).collect()] == [
        False
    ] * 12
