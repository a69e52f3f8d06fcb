"""Test histogram-based gradient boosting, using synthetic feature rows."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.measuring import measure_row_metrics
from tillguard.errors import InputError, TooFewRowsError
from tillguard.models.binning import bin_limits
from tillguard.models.classifier import Classifier, TrainingConfig
from tillguard.schema import FEATURES

UNBALANCED_CONFIG = TrainingConfig(trees=4, balance=False)


def create_training_df(spark, num_rows):
    feature_exprs = (f"abs(hash(id, '{name}') / 2e9) AS {name}" for name in FEATURES)
    df = spark.range(num_rows, numPartitions=3).selectExpr(
        "id AS transaction_id", *feature_exprs
    )
    noisy_score = "tx_amount * tx_hour_of_day + hash(transaction_id) / 4e9"
    return df.withColumn("tx_fraud", expr(f"int({noisy_score} > 0.5)"))


def test_additional_trees_read_blocks_instead_of_rows(spark):
    def count_records_read(num_trees):
        config = replace(UNBALANCED_CONFIG, trees=num_trees)
        return measure_row_metrics(
            spark, lambda: Classifier.fit(create_training_df(spark, 20_000), config)
        )["read"]

    assert count_records_read(3) - count_records_read(1) < 1000


def test_bins_are_equal_frequency_over_entire_large_table(spark):
    rare_feature = expr("double(transaction_id = 77)")
    df = create_training_df(spark, 200_000).withColumn("terminal_id_enc", rare_feature)
    edges = bin_limits(df, 200_000, 20)
    bin_counts = np.bincount(
        np.searchsorted(edges[0], df.select("tx_amount").toArrow()[0])
    )
    assert bin_counts == pytest.approx([10_000] * 20, rel=0.03) and edges[
        -1
    ].tolist() == [0.5]


def test_invalid_training_data_raises_clear_errors(spark):
    with pytest.raises(TooFewRowsError):
        Classifier.fit(create_training_df(spark, 0), UNBALANCED_CONFIG)
    with pytest.raises(InputError, match="missing or infinite"):
        Classifier.fit(
            create_training_df(spark, 50).withColumn("tx_amount", expr("double(NULL)")),
            UNBALANCED_CONFIG,
        )
