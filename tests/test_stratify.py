from collections import Counter

import pytest

from tillguard.operators.stratify import (
    stratified_folds,
    stratified_split,
    training_quotas,
)
from tillguard.plans import sampling


def create_labelled_df(spark, num_rows, frauds):
    return spark.range(num_rows).selectExpr(
        "3 * id AS transaction_id", f"int(id < {frauds}) AS tx_fraud"
    )


def sizes(df, group_col):
    counts = df.groupBy("tx_fraud", group_col).count().collect()
    return {(label, group): count for label, group, count in counts}


def held_out(split_df):
    return {row.transaction_id for row in split_df.filter("split = 'test'").collect()}


@pytest.mark.parametrize(
    ("class_sizes", "test_share", "quotas"),
    [
        ({0: 983, 1: 17}, 0.2, {0: 786, 1: 14}),
        ({0: 2, 1: 2}, 0.2, {0: 2, 1: 1}),
        ({0: 100}, 0.07, {0: 93}),
        ({1: 1}, 0.2, {1: 0}),
        ({}, 0.2, {}),
    ],
)
def test_training_quotas_use_largest_remainder_method(class_sizes, test_share, quotas):
    assert training_quotas(class_sizes, test_share) == quotas


@pytest.mark.parametrize(
    ("size", "frauds"), [(300_001, 2_989), (11, 1), (1, 0), (0, 0)]
)
def test_split_sizes_are_exact(spark, size, frauds):
    class_sizes = {
        label: count for label, count in enumerate([size - frauds, frauds]) if count
    }
    counts = Counter(
        sizes(stratified_split(create_labelled_df(spark, size, frauds)), "split")
    )
    for label, quota in training_quotas(class_sizes, 0.2).items():
        assert (counts[label, "train"], counts[label, "test"]) == (
            quota,
            class_sizes[label] - quota,
        )
    assert counts.total() == size


def test_split_depends_on_seed_not_partitioning(spark):
    df = create_labelled_df(spark, 5_000, 100)
    test_ids = held_out(stratified_split(df))
    assert held_out(stratified_split(df.repartition(3, "transaction_id"))) == test_ids
    other_seed_ids = held_out(stratified_split(df, seed=7))
    assert len(other_seed_ids) == len(test_ids) and len(other_seed_ids & test_ids) < 300
    counts_by_id_range = Counter(transaction_id // 3_000 for transaction_id in test_ids)
    assert all(150 < count < 250 for count in counts_by_id_range.values())


def test_folds_are_balanced_within_each_class(spark):
    counts = sizes(stratified_folds(create_labelled_df(spark, 40_003, 3), 5), "fold")
    assert [counts[0, fold] for fold in range(5)] == [8_000] * 5
    assert sorted(count for (label, _), count in counts.items() if label) == [1, 1, 1]


def test_split_treats_unknown_labels_as_legitimate(spark, small_data):
    counts = sizes(sampling.stratified_split(spark, small_data), "split")
    assert {label for label, _ in counts} == {0, 1}
    assert counts[0, "test"] + counts[1, "test"] == -(-sum(counts.values()) // 5)


def test_rejects_invalid_test_share(spark):
    with pytest.raises(ValueError, match="test share"):
        stratified_split(create_labelled_df(spark, 5, 1), test_share=1)
