"""Tests for cache and scratch storage usage during experiments. Uses synthetic feature rows."""

from tests.test_boosting import create_training_df
from tillguard import settings
from tillguard.models import experiments
from tillguard.models.classifier import Classifier, TrainingConfig


def test_large_folds_are_fitted_sequentially_and_cleaned_up(
    spark, configure, monkeypatch, own_scratch
):
    configure(settings.TASK_ROWS, 1)
    events, original_fit = [], Classifier.fit

    def recording_fit(training_df, config):
        events.append("start")
        classifier = original_fit(training_df, config)
        events.append("end")
        return classifier

    monkeypatch.setattr(Classifier, "fit", recording_fit)
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    experiments.cross_validate(
        create_training_df(spark, 3000), 2, TrainingConfig(trees=2, balance=False)
    )
    assert events == ["start", "end"] * 2
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before
    assert not any(path.is_file() for path in own_scratch.rglob("*"))
