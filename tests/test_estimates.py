"""Tests that sketches meet their error bounds and calibration fits maximize the likelihood."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest

from tests.comparing import run_sql
from tests.untidy_data import read_rows
from tillguard.analysis.calibration import fit_platt_scaling
from tillguard.analysis.loads import estimate_distinct_ids
from tillguard.plans.monitoring import recalibrate_scores
from tillguard.plans.profiling import approx_feature_quantiles, approx_id_counts
from tillguard.plans.sql import build_statement
from tillguard.schema import FEATURES
from tillguard.session import create_small_df


def test_approx_quantiles_are_within_rank_error_bound(spark, medium_data):
    features_pdf = run_sql(
        build_statement("transaction_features"), medium_data
    ).to_pandas()
    estimates = approx_feature_quantiles(spark, medium_data).collect()
    assert (
        len({row[:3] for row in estimates}) == len(estimates) == len(FEATURES) * 2 * 7
    )
    for feature, label, percentile, row_count, estimate in estimates:
        values = sorted(features_pdf[features_pdf.tx_fraud == label][feature])
        # Spark and DuckDB sum in different orders, so their means differ by floating-point error.
        min_rank = bisect_left(values, estimate - 1e-9) + 1
        max_rank = bisect_right(values, estimate + 1e-9)
        tolerance = 0.001 * row_count + 1
        assert row_count == len(values) and min_rank <= max_rank
        assert (
            min_rank - tolerance <= row_count * percentile / 100 <= max_rank + tolerance
        )


def test_approx_id_counts_are_within_five_percent(spark, untidy_data):
    history = read_rows(untidy_data, "tx_history")
    estimates = approx_id_counts(spark, untidy_data).collect()
    assert dict(row[:2] for row in estimates) == Counter(
        row[1].date() for row in history
    )
    for day, _, *approx_counts in estimates:
        exact_counts = [
            len(
                {row[column] for row in history if day - window < row[1].date() <= day}
                - {None}
            )
            for column, days in [(2, 7), (3, 28), (2, 9_999), (3, 9_999)]
            for window in [timedelta(days=days)]
        ]
        assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_approx_id_counts_with_high_cardinality_and_null_terminals(spark):
    df = spark.range(300_000).selectExpr(
        "TIMESTAMP_NTZ '2024-01-01' AS tx_datetime",
        "id AS customer_id",
        "bigint(NULL) AS terminal_id",
    )
    assert estimate_distinct_ids(df).first()[2:] == pytest.approx(
        (300_000, 0, 300_000, 0), rel=0.05
    )


def classes_overlap(positives, negatives):
    return positives.max() > negatives.min() and negatives.max() > positives.min()


def assert_optimal(fit, scores, labels):
    """Assert that the gradient is zero, which is the maximum of the concave log-likelihood."""
    scores = np.clip(scores, 0.000001, 0.999999)
    labels = np.array(labels)
    logits = np.log(scores / (1 - scores))
    positives = logits[labels == 1]
    negatives = logits[labels == 0]
    assert (fit.transactions, fit.frauds) == (len(logits), len(positives))
    if not (
        len(positives) and len(negatives) and classes_overlap(positives, negatives)
    ):
        assert fit[3:] == (None, None, None)
        return
    margins = fit.slope * logits + fit.intercept
    residuals = labels - np.exp(-np.logaddexp(0, -margins))
    assert [
        residuals.mean(),
        (residuals * (logits - logits.mean()) / logits.std()).mean(),
    ] == pytest.approx([0, 0], abs=1e-9)
    losses = np.logaddexp(0, (1 - 2 * labels) * margins)
    assert fit.log_loss == pytest.approx(losses.mean(), rel=1e-9)


def test_platt_scaling_is_optimal_on_logged_scores(spark, untidy_data):
    scores_by_model = (
        run_sql(build_statement("usable_scores"), untidy_data)
        .to_pandas()
        .groupby("model_name")
    )
    fits = {
        fit.model_name: fit for fit in recalibrate_scores(spark, untidy_data).collect()
    }
    assert len(fits) == len(scores_by_model)
    for name, scores_pdf in scores_by_model:
        assert_optimal(fits[name], scores_pdf.score.to_numpy(), scores_pdf.tx_fraud)


def test_platt_scaling_is_optimal_on_edge_cases(spark):
    score_grid = np.linspace(0, 1, 400).tolist()
    nearly_separated = [0] * 390 + [1, 0] + [1] * 8
    models = {
        "separated": (score_grid, sorted(nearly_separated)),
        "nearly separated": (score_grid, nearly_separated),
        "inverted": (score_grid, nearly_separated[::-1]),
        "narrow": (
            [0.9 + score / 1e5 for score in score_grid],
            [0, 0, 0, 1] * 50 + [0, 1] * 100,
        ),
        "touching": ([0.2, 0.5, 0.5, 0.8], [0, 0, 1, 1]),
        "constant": ([0.5] * 4, [0, 1, 0, 1]),
        "useless": ([0.2, 0.2, 0.8, 0.8], [0, 1, 0, 1]),
    }
    rows = [(name, *row) for name in models for row in zip(*models[name], strict=True)]
    scores_df = create_small_df(
        spark, rows, "model_name string, score double, tx_fraud int"
    )
    fits_df = fit_platt_scaling(scores_df)
    assert fits_df.count() == len(models)
    for fit in fits_df.collect():
        assert_optimal(fit, *models[fit.model_name])
