"""Tests for training invariants and held-out accuracy, as trained models have no fixed output."""

from dataclasses import replace
from datetime import date, datetime, timedelta
from functools import partial
from math import ceil

import pandas as pd
import pytest
from pyspark import SparkContext
from pyspark.sql.functions import expr

from tests.comparing import assert_same_rows
from tillguard.errors import TooFewRowsError
from tillguard.jobs.features import build_features
from tillguard.models import experiments
from tillguard.models.classifier import Classifier, TrainingConfig
from tillguard.models.training import prepare_features
from tillguard.plans.data_folder import table, table_path
from tillguard.plans.sampling import stratified_split
from tillguard.schema import FEATURES, FEED
from tillguard.streaming.scoring import answer_cold

SMALL_MODEL_CONFIG = TrainingConfig(trees=3)


@pytest.fixture(scope="module")
def source(medium_data):
    return partial(table_path, medium_data)


@pytest.fixture(scope="module")
def features(spark, medium_data):
    return prepare_features(table(spark, medium_data, "tx_history")).rows


@pytest.fixture
def fitted_ids(monkeypatch):
    """Record the transaction IDs passed to each ``Classifier.fit`` call, before balancing."""
    recorded_ids, original_fit = [], Classifier.fit

    def recording_fit(train_df, recipe):
        recorded_ids.append(
            {row.transaction_id for row in train_df.select("transaction_id").collect()}
        )
        return original_fit(train_df, recipe)

    monkeypatch.setattr(Classifier, "fit", recording_fit)
    return recorded_ids


def test_cross_validation_scores_rows_out_of_fold(features, fitted_ids):
    predictions = experiments.cross_validate(
        features, folds=3, recipe=SMALL_MODEL_CONFIG
    ).collect()
    assert (
        len({row.transaction_id for row in predictions})
        == len(predictions)
        == features.count()
    )
    for fold in range(3):
        assert {
            row.transaction_id for row in predictions if row.fold != fold
        } in fitted_ids
    assert all(row.predicted == (row.fraud_probability > 0.5) for row in predictions)
    true_positives = sum(row.predicted and row.tx_fraud for row in predictions)
    assert true_positives >= 0.4 * sum(row.tx_fraud for row in predictions)
    assert true_positives >= 0.1 * sum(row.predicted for row in predictions)


def test_backtest_trains_only_on_earlier_months(features, fitted_ids):
    two_months_df = features.where("month(tx_date) IN (1, 3)")
    january, march = sorted(
        experiments.backtest(two_months_df, recipe=SMALL_MODEL_CONFIG).collect()
    )
    assert january[:3] == (date(2024, 1, 1), 0, 0) and january[5:] == (None,) * 7
    assert march[:3] == (date(2024, 3, 1), january.test_rows, january.test_frauds)
    assert march.tn + march.fp + march.fn + march.tp == march.test_rows
    assert fitted_ids == [
        {row[0] for row in features.where("month(tx_date) = 1").collect()}
    ]


def test_class_balancing_improves_recall(features):
    balanced, baseline = sorted(
        experiments.compare_balancing(features, recipe=SMALL_MODEL_CONFIG).collect()
    )
    assert (balanced.variant, baseline.variant) == ("balanced", "plain")
    assert balanced.fitted_frauds == baseline.fitted_rows - baseline.fitted_frauds
    assert (
        balanced.test_rows
        == baseline.test_rows
        == features.count() - baseline.fitted_rows
    )
    assert balanced.recall > baseline.recall


def test_class_balancing_raises_on_too_few_frauds(features):
    with pytest.raises(TooFewRowsError):
        Classifier.fit(features.where("tx_fraud = 0"), SMALL_MODEL_CONFIG)


def test_model_is_independent_of_core_count(spark, monkeypatch):
    feature_exprs = (f"abs(hash(id, '{name}')) / 2e9 AS {name}" for name in FEATURES)
    df = spark.range(70_000).selectExpr("id AS transaction_id", *feature_exprs)
    df = df.withColumn("tx_fraud", expr("int(tx_amount * tx_hour_of_day > 0.4)"))

    def fit_and_score(cores):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        classifier = Classifier.fit(
            df.repartition(cores), TrainingConfig(trees=2, balance=False)
        )
        return classifier.score(df.limit(2000)).select(
            "transaction_id", "fraud_probability"
        )

    assert_same_rows(fit_and_score(2), fit_and_score(7).collect())


def generate_payments(first_id, count):
    """Generate synthetic payments from 2024-01-01, labelling just those of customer 5 as fraud."""
    timestamps = (datetime(2024, 1, 1) + timedelta(days=i // 10) for i in range(count))
    return [
        (first_id + i, ts, i % 10, 1, 9.0, int(i % 10 == 5))
        for i, ts in enumerate(timestamps)
    ]
