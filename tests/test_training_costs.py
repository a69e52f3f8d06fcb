"""Tests for the computational cost of training, using synthetic feature rows."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.measuring import measure_row_metrics
from tests.test_balancing import create_labelled_df
from tests.test_boosting import create_training_df
from tillguard.models import boosting, classifier, experiments
from tillguard.models.classifier import Classifier, TrainingConfig
from tillguard.operators.smote import oversample


def test_leaves_reuse_ancestor_split_evaluations():
    reads = []

    class ReadTrackingBins(np.ndarray):
        def __getitem__(self, index):
            reads.append(index)
            return np.asarray(self)[index]

    branches = list(product([False, True], repeat=5))
    paths = [
        tuple((i, 0, is_above) for i, is_above in enumerate(branch))
        for branch in branches
    ]
    leaves = [(path, float(i)) for i, path in enumerate(paths)]
    block = (
        np.array(branches, np.uint8).T.view(ReadTrackingBins),
        np.ones(32, np.int8),
        np.ones(32),
    )
    assert boosting._update_margins([leaves], block)[2].tolist() == list(range(1, 33))
    assert len(reads) <= 62 and block[2].tolist() == [1] * 32


def test_oversampling_extracts_minority_class_once(spark):
    df = create_labelled_df(spark, legitimate=100_000, frauds=20)
    assert (
        measure_row_metrics(spark, lambda: oversample(df, features=["x"]))["read"]
        < 250_000
    )


@pytest.mark.parametrize("frauds", [20, 280])
def test_oversampled_rows_are_not_recomputed_for_counts(spark, monkeypatch, frauds):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    def counting_oversample(*args):
        balanced_df = oversample(*args)
        return balanced_df.mapInArrow(count_rows, balanced_df.schema)

    monkeypatch.setattr(classifier, "oversample", counting_oversample)
    df = create_training_df(spark, 300).withColumn(
        "tx_fraud", expr(f"int(transaction_id < {frauds})")
    )
    model = Classifier.fit(df, TrainingConfig(trees=1))
    assert (model.fitted_rows, model.fitted_frauds, row_counter.value) == (
        560,
        280,
        2 * 560,
    )


def test_configs_with_same_balancing_reuse_oversampled_data(spark, monkeypatch):
    recorded_neighbors = []

    def recording_oversample(df, neighbors, seed):
        recorded_neighbors.append(neighbors)
        return oversample(df, neighbors, seed)

    df = create_training_df(spark, 400)
    configs = [
        TrainingConfig(trees=2, max_depth=1),
        TrainingConfig(trees=2),
        TrainingConfig(trees=1, neighbors=2),
    ]
    (standalone_result,) = experiments.evaluate_configs(df, configs[1:2])
    monkeypatch.setattr(classifier, "oversample", recording_oversample)
    assert experiments.evaluate_configs(df, configs)[1] == standalone_result
    assert sorted(recorded_neighbors) == [2, 5]


def test_uses_few_tasks_per_core_with_bounded_task_size(spark):
    df = create_training_df(spark, 1)
    cores = spark.sparkContext.defaultParallelism
    assert boosting._task_count(df, cores * 5_000_000) == cores
    assert boosting._task_count(df, cores * 80_000_000) == 10 * cores
