"""Test the row block layout used by boosting, using synthetic feature rows."""

from itertools import product

import numpy as np

from tests.test_boosting import create_training_df
from tillguard.models import boosting, regions
from tillguard.models.classifier import Classifier, TrainingConfig


def test_skips_branches_with_no_rows_in_block():
    accessed_features = []

    class TrackedBins(np.ndarray):
        def __getitem__(self, feature):
            accessed_features.append(feature)
            return np.asarray(self)[feature]

    branches = list(product([False, True], repeat=5))
    paths = [
        tuple((feature, 0, is_above) for feature, is_above in enumerate(branch))
        for branch in branches
    ]
    sibling_bins = np.array(branches[20:22], np.uint8).T.view(TrackedBins)
    assert regions.places(sibling_bins, paths).tolist() == [21, 22]
    assert accessed_features == [0, 1, 2, 3, 4]


def test_rows_are_evenly_distributed_across_partitions(spark):
    binned = boosting.BinnedExamples.of(
        create_training_df(spark, 200_000), 200_000, bins=8
    )
    partition_sizes = (
        binned.blocks.map(lambda block: len(block[1])).glom().map(sum).collect()
    )
    assert sum(partition_sizes) == 200_000 and max(partition_sizes) < 1.07 * np.mean(
        partition_sizes
    )


def test_sorting_preserves_rows_and_uses_bounded_batches(monkeypatch):
    monkeypatch.setattr(boosting, "_BLOCK_ROWS", 4)
    monkeypatch.setattr(boosting, "_SORTED_ROWS", 16)
    ids = np.arange(35)
    arrays = (
        np.array([ids % 2, ids // 2 % 2], np.uint8),
        np.where(ids % 3, 1, -1),
        ids.astype(float),
    )
    input_blocks = (
        tuple(array[..., start : start + 4] for array in arrays) for start in ids[::4]
    )
    sorted_blocks = list(boosting._sorted_by([(1, 0), (0, 0)], input_blocks))
    assert [block[2].tolist() for block in sorted_blocks[:4]] == [
        list(range(n, 16, 4)) for n in range(4)
    ]
    actual = np.hstack([np.vstack(block) for block in sorted_blocks])
    assert actual[:, np.argsort(actual[-1])].tolist() == np.vstack(arrays).tolist()


def test_sorting_does_not_change_model(spark, monkeypatch):
    df = create_training_df(spark, 150_000)
    config = TrainingConfig(trees=7, balance=False)
    baseline_model = Classifier.fit(df, config)
    row_count = spark.sparkContext.accumulator(0)

    def count_without_sorting(splits, blocks):
        for block in blocks:
            row_count.add(len(block[1]))
            yield block

    monkeypatch.setattr(boosting, "_sorted_by", count_without_sorting)
    assert Classifier.fit(df, config) == baseline_model and row_count.value == 150_000
