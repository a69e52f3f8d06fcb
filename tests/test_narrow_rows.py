"""Tests for Arrow batching of narrow rows in Python tasks. Uses synthetic payments and IDs."""

import pytest

from tests.test_costs import create_payments_df
from tillguard.jobs import features as feature_jobs
from tillguard.models import binning, training
from tillguard.models.classifier import Classifier, TrainingConfig
from tillguard.operators.narrow_rows import batches_by_count
from tillguard.plans.data_folder import table, table_path
from tillguard.streaming import scoring

MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def batch_count(df):
    with batches_by_count(df):
        return df.mapInArrow(
            lambda batches: (batch[:1] for batch in batches), df.schema
        ).count()


@pytest.fixture
def calls_by_count(monkeypatch):
    """Spy on a function, recording for each call whether batches are limited by row count."""

    def spy_on(target, name):
        calls, original = [], getattr(target, name)

        def wrapper(*args):
            spark = getattr(args[0], "sparkSession", args[0])
            calls.append(
                spark.sparkContext.getLocalProperty(MAX_BATCH_BYTES_CONF) is not None
            )
            return original(*args)

        monkeypatch.setattr(target, name, wrapper)
        return calls

    return spy_on


def test_byte_limit_applies_to_non_id_strings_or_when_set_in_session(spark):
    session = spark.newSession()
    ids_df = session.range(9000, numPartitions=1).selectExpr(
        "lpad(id, 8192, 'x') AS customer_id"
    )
    assert batch_count(ids_df) == 1
    assert batch_count(ids_df.toDF("note")) == 2
    session.conf.set(MAX_BATCH_BYTES_CONF, "32m")
    assert batch_count(ids_df) == 3
    assert spark.sparkContext.getLocalProperty(MAX_BATCH_BYTES_CONF) is None


def test_training_batches_by_row_count(spark, calls_by_count):
    staging_calls = calls_by_count(training, "stage_table")
    binning_calls = calls_by_count(binning, "bin_limits")
    features_df = training.prepare_features(create_payments_df(spark, 200)).rows
    Classifier.fit(features_df, TrainingConfig(trees=1, balance=False))
    assert staging_calls == binning_calls == [True]


def test_build_features_batches_by_row_count(spark, calls_by_count, tmp_path):
    write_calls = calls_by_count(feature_jobs, "concurrently")
    create_payments_df(spark, 200).write.parquet(f"{tmp_path}/paid")
    stored_df = feature_jobs.build_features(
        spark, f"{tmp_path}/paid", f"{tmp_path}/built"
    )
    assert stored_df.count() == 200 and write_calls == [True]


def test_streaming_scoring_batches_by_row_count(
    spark, calls_by_count, untidy_data, tmp_path
):
    write_calls = calls_by_count(scoring, "concurrently")
    inbox = f"{tmp_path}/inbox"
    table(spark, untidy_data, "scoring_requests").write.parquet(inbox)
    model_path = table_path(untidy_data, "model_trees")
    scoring.answer_cold(spark, inbox, model_path, f"{tmp_path}/out").awaitTermination()
    assert write_calls == [True]
