"""Test that boosting reduces data passes without changing the model, using synthetic feature rows."""

from itertools import product

import numpy as np
import pytest
from pyspark import RDD
from pyspark.sql.functions import expr

from tests.test_boosting import create_training_df
from tillguard.models import boosting, regions
from tillguard.models.classifier import Classifier, TrainingConfig


def test_trees_with_same_initial_splits_share_jobs_and_cached_margins(
    spark, monkeypatch
):
    calls = []

    def spy_on(name):
        method = getattr(RDD, name)
        monkeypatch.setattr(
            RDD, name, lambda *args: calls.append(name) or method(*args)
        )

    spy_on("treeReduce")
    spy_on("persist")
    df = create_training_df(spark, 2000).withColumn(
        "tx_amount", expr("double(tx_fraud)")
    )
    Classifier.fit(df, TrainingConfig(trees=8, max_depth=2, balance=False))
    assert (calls.count("treeReduce"), calls.count("persist")) == (9, 2)


@pytest.mark.parametrize("bins", [4, 300])
def test_grid_and_cached_margin_reuse_do_not_change_model(spark, monkeypatch, bins):
    df = create_training_df(spark, 110_000)
    config = TrainingConfig(trees=10, bins=bins, balance=False)
    monkeypatch.setattr(boosting, "_TREES_PER_LINEAGE", 8)
    optimized_model = Classifier.fit(df, config)
    monkeypatch.setattr(regions, "_MAX_CELLS", 1)
    monkeypatch.setattr(boosting, "_TREES_PER_CACHE", 1)
    assert Classifier.fit(df, config) == optimized_model


@pytest.mark.parametrize("kept", [1, 9, 255, 400])
def test_assigns_rows_to_paths_for_any_subset_and_order(kept):
    branches = list(product([False, True], repeat=9))
    selected = np.random.default_rng(kept).permutation(len(branches))[:kept]
    paths = [
        tuple((feature, 0, is_above) for feature, is_above in enumerate(branches[row]))
        for row in selected
    ]
    path_ids = regions.places(np.array(branches, np.uint8).T, paths)
    assert (
        path_ids[selected].tolist() == list(range(1, kept + 1))
        and np.count_nonzero(path_ids) == kept
    )
