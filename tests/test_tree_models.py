from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from tests.untidy_data import random_tree
from tillguard.functions.metrics import confusion_counts, classification_metrics
from tillguard.models.diagnostics import compare_versions, for_all_versions
from tillguard.models.ensemble import TreeEnsemble
from tillguard.schema import FEATURES, MODEL_TREES
from tillguard.session import create_small_df


def walk(tree, features):
    node = 0
    while (feature_idx := tree["split_slot"][node]) != -1:
        branch = (
            "left_child"
            if features[feature_idx] <= tree["threshold"][node]
            else "right_child"
        )
        node = tree[branch][node]
    return tree["leaf_value"][node]


def test_leaf_lookup_matches_tree_traversal():
    rng = Random(9)
    trees = [
        random_tree(rng, num_leaves)
        for num_leaves in [1, 2, 31, 32, 33, 64, 200, *[5] * 130]
    ]
    thresholds = [value for tree in trees for value in tree["threshold"]]
    values = [
        *thresholds,
        *(np.nextafter(value, np.inf) for value in thresholds),
        -9.0,
        1e9,
    ]
    rows = np.array([rng.choices(values, k=len(FEATURES)) for _ in range(300)])
    expected = [[walk(tree, row) for tree in trees] for row in rows]
    assert TreeEnsemble(1, trees).leaf_values(rows).tolist() == expected


def test_metrics_use_fraud_class_and_are_zero_without_positive_predictions(spark):
    confusion_matrix = [
        (0, False, 345_880),
        (0, True, 2_015),
        (1, False, 526),
        (1, True, 2_410),
    ]
    scored_df = create_small_df(
        spark, confusion_matrix, "tx_fraud int, is_flagged boolean, size int"
    ).withColumn("copy", expr("explode(sequence(1, size))"))

    def compute_metrics(df):
        return tuple(
            df.agg(*confusion_counts()).withColumns(classification_metrics()).first()
        )

    counts = [count for _, _, count in confusion_matrix]
    assert compute_metrics(scored_df) == pytest.approx(
        (*counts, 0.5446, 0.8208, 0.6548), abs=5e-5
    )
    unflagged_df = scored_df.withColumn("is_flagged", lit(False))
    assert compute_metrics(unflagged_df) == (347_895, 0, 2_936, 0, 0, 0, 0)
