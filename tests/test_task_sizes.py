"""Tests that task size stays bounded as the table grows, using synthetic payments."""

from tests.measuring import measure_row_metrics
from tests.test_costs import run_noop_write, create_payments_df
from tillguard import settings
from tillguard.features.table import build_model_features


def test_feature_table_is_sorted_in_bounded_tasks(spark, configure):
    configure(settings.TASK_ROWS, 1000)
    features_df = build_model_features(create_payments_df(spark, 20_000))
    assert (
        0
        < measure_row_metrics(spark, lambda: run_noop_write(features_df))["per_task"]
        < 1500
    )
