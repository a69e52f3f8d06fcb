"""Tests reports against hand-computed results on synthetic rows with ties and boundary cases."""

from datetime import date, datetime, timedelta
from math import exp, log, nan

import pytest

from tests.comparing import assert_same_rows
from tillguard.analysis import feature_stats, fraud_patterns, thresholds, verdicts
from tillguard.features.history import explode_payments_by_key
from tillguard.features.id_codes import IdCodes
from tillguard.features.known_labels import compute_point_in_time_fraud_counts
from tillguard.features.snapshot import build_snapshot
from tillguard.models import diagnostics
from tillguard.models.ensemble import TreeEnsemble
from tillguard.schema import FEATURES, KEY_IDS, REPORTS, SCORE_LOG, TRANSACTIONS
from tillguard.session import create_small_df

MONDAY = datetime(2024, 1, 1)


def day(offset):
    return MONDAY + timedelta(days=offset)


def expected_probability(margin):
    return 1 / (1 + exp(-margin))


@pytest.fixture(scope="module")
def scores(spark):
    """Model a scores frauds at 0.9, 0.5 and 0, and legitimate payments at 0.9, 0.5 and 0.2."""
    rows = [
        (1, "a", day(0), 7, 1, 100.0, 1, 0.9),
        (1, "a", day(0), 7, 1, 100.0, 1, 0.9),
        (2, "a", day(0), 5, 1, 10.0, 0, 0.9),
        (3, "a", day(0), 5, None, 10.0, 1, 0.5),
        (4, "a", day(0), 6, 1, nan, None, 0.5),
        (5, "a", day(1), None, 1, 1.0, 0, 0.2),
        (6, "a", day(1), 6, 1, 2.0, 1, 0.0),
        (7, "a", day(1), 6, 1, 9.0, 1, -1.0),
        (8, "a", day(1), 6, 1, 9.0, 1, nan),
        (1, "b", day(0), 7, 1, 100.0, 1, 0.4),
        (3, "b", day(0), 5, None, 10.0, 1, 1.0),
    ]
    score_log_df = create_small_df(
        spark, [(*row, None) for row in rows], SCORE_LOG.toDDL()
    )
    return verdicts.usable_scores(score_log_df.coalesce(1))


@pytest.fixture(scope="module")
def model_a(scores):
    return scores.filter("model_name = 'a'")


@pytest.fixture(scope="module")
def payments(spark):
    """Terminal 1 has frauds on days 0, 27 and 55, and two payments at the same time on day 27."""
    rows = [
        (9, day(0), 8, 1, 10.0, 1),
        (2, day(21), 3, 1, 40.0, 0),
        (3, day(27), 8, 1, nan, 1),
        (4, day(27), 2, 1, 20.0, None),
        (5, day(28), 3, None, 6.0, 0),
        (6, day(55), None, 1, 30.0, 1),
    ]
    return create_small_df(spark, rows, TRANSACTIONS.toDDL()).coalesce(1)


@pytest.fixture(scope="module")
def reports(spark):
    """Payment 9 is reported on day 7 and cleared on day 27. Payment 3 has conflicting reports."""
    rows = [
        (1, 9, day(7), 1),
        (2, 9, day(27), 0),
        (3, 3, day(30), 0),
        (4, 3, day(30), 1),
    ]
    return create_small_df(
        spark, [*rows, (5, 3, day(31), None)], REPORTS.toDDL()
    ).coalesce(1)


@pytest.fixture(scope="module")
def stumps():
    """Two stumps: +2 if amount > 100 and +1 for prior terminal fraud, otherwise -1 each."""

    def build_stump(feature_index, threshold, right_value):
        children = {"left_child": [1, -1, -1], "right_child": [2, -1, -1]}
        splits = {"split_slot": [feature_index, -1, -1], "threshold": [threshold, 0, 0]}
        return children | splits | {"leaf_value": [0, -1, right_value]}

    return TreeEnsemble(4, [build_stump(0, 100, 2), build_stump(6, 0, 1)])


@pytest.fixture(scope="module")
def feature_rows(spark):
    """Feature rows with margins of 3, 1, exactly 0, and -2 under the `stumps` ensemble."""
    rows = [
        (1, 101.0, 1.0, 1),
        (2, 101.0, 0.0, 0),
        (3, 100.0, 1.0, 1),
        (4, 100.0, 0.0, 0),
    ]
    schema = "transaction_id bigint, tx_amount double, term_fraud_count_28d double, tx_fraud int"
    df = create_small_df(spark, rows, schema).coalesce(1)
    zero_exprs = [
        f"0 {name}" for name in (*FEATURES, *KEY_IDS.names) if name not in df.columns
    ]
    time_exprs = f"TIMESTAMP_NTZ '{MONDAY}' tx_datetime", f"DATE '{MONDAY:%F}' tx_date"
    return df.selectExpr("*", *time_exprs, *zero_exprs)


def test_confusion_matrix(model_a):
    cells = [(0, 0, 2, 1.0), (0, 1, 1, 10.0), (1, 0, 2, 12.0), (1, 1, 1, 100.0)]
    expected = [("a", *cell) for cell in cells]
    assert_same_rows(verdicts.compute_confusion_matrix(model_a), expected)


def test_segment_metrics(model_a):
    metrics_df = verdicts.compute_segment_metrics(model_a).filter(
        "segment_kind IN ('weekday', 'terminal')"
    )
    assert_same_rows(
        metrics_df.select("segment_kind", "segment", "tn", "fp", "fn", "tp", "f1"),
        [
            ("weekday", "0", 1, 1, 1, 1, 0.5),
            ("weekday", "1", 1, 0, 1, 0, 0.0),
            ("terminal", "1", 2, 1, 1, 1, 0.5),
            ("terminal", "unknown", 0, 0, 1, 0, 0.0),
        ],
    )


def test_review_queue(model_a):
    assert_same_rows(
        verdicts.build_review_queue(model_a, length=2).drop("model_name"),
        [
            (date(2024, 1, 1), 1, 5, 0.9, 2, 1, True),
            (date(2024, 1, 1), 2, 7, 0.9, 1, 1, True),
            (date(2024, 1, 2), 1, 6, 0.0, 6, 0, True),
        ],
    )


def test_model_agreement(scores):
    assert_same_rows(
        verdicts.compute_model_agreement(scores), [("a", "b", 1, 0, 1, 1, 0, 0.5)]
    )


def test_score_equal_to_threshold_is_not_flagged(model_a):
    sweep_df = thresholds.sweep_thresholds(model_a).filter(
        "threshold_pct IN (0, 49, 50, 90)"
    )
    expected = [(0, 0, 3, 1, 2), (49, 1, 2, 1, 2), (50, 2, 1, 2, 1), (90, 3, 0, 3, 0)]
    assert_same_rows(sweep_df.select("threshold_pct", "tn", "fp", "fn", "tp"), expected)


def test_thresholds_for_target_recall(model_a):
    thresholds_df = thresholds.find_thresholds_for_recall(model_a, [33, 34, 100])
    expected = [(33, 0.9, 1, 1, 2), (34, 0.5, 2, 2, 1), (100, 0.0, 3, 3, 0)]
    assert_same_rows(
        thresholds_df.select("target_pct", "cutoff", "tp", "fp", "fn"), expected
    )


@pytest.mark.parametrize(
    "cost, best", [(5, (0.9, 2, 12.0, 22.0)), (50, (None, 0, 112.0, 112.0))]
)
def test_min_cost_threshold_breaks_ties_by_fewest_reviews(model_a, cost, best):
    assert_same_rows(thresholds.find_min_cost_thresholds(model_a, cost), [("a", *best)])


def test_auc_gives_half_credit_to_tied_scores(scores):
    expected = [("a", 6, 3, (2.5 + 1.5 + 0) / 9, 0.5), ("b", 2, 2, None, 1.0)]
    assert_same_rows(thresholds.compute_ranking_metrics(scores), expected)


def test_gap_of_exactly_28_days_splits_fraud_episodes_and_linked_groups(payments):
    episodes = [
        (1, day(0), day(27), 2, 10.0, 4, 3),
        (1, day(55), day(55), 1, 30.0, 1, 0),
    ]
    assert_same_rows(fraud_patterns.find_terminal_fraud_episodes(payments), episodes)
    assert_same_rows(
        fraud_patterns.group_linked_frauds(payments), [(9, 3, 2), (3, 3, 2), (6, 6, 1)]
    )


def test_reporting_delay_upper_bound_is_exclusive(payments, reports):
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    expected = [(january, 7, 2, 1, 0.5), (january, 8, 2, 2, 1.0)]
    expected += [(february, 7, 1, 0, 0.0), (february, 8, 1, 0, 0.0)]
    assert_same_rows(
        fraud_patterns.compute_reporting_delays(payments, reports, [7, 8]), expected
    )


def test_point_in_time_fraud_counts_use_only_earlier_reports(payments, reports):
    counts_by_id = {9: (0, 0), 2: (1, 1), 3: (1, 1), 4: (2, 1), 5: (0, 0), 6: (2, 1)}
    expected = [(tx_id, *map(float, counts)) for tx_id, counts in counts_by_id.items()]
    assert_same_rows(compute_point_in_time_fraud_counts(payments, reports), expected)


def test_snapshot_window_start_is_exclusive(payments):
    assert_same_rows(
        build_snapshot(explode_payments_by_key(payments)),
        [
            ("customer", 2, day(27), 1, 20.0, 20.0, 20.0, 0),
            ("customer", 3, day(28), 1, 6.0, 6.0, 6.0, 0),
            ("customer", 8, day(27), 0, 0.0, 0.0, 0.0, 2),
            ("terminal", 1, day(55), 1, 30.0, 30.0, 30.0, 1),
        ],
    )


def test_first_seen_codes_are_ordered_by_time_then_id(payments):
    codes = IdCodes.in_first_seen_order(payments.filter("transaction_id <> 9"))
    encoded_df = codes.encode(payments, "transaction_id").select(
        "transaction_id", "customer_id_enc"
    )
    assert_same_rows(encoded_df, [(2, 0), (5, 0), (3, 1), (9, 1), (4, 2), (6, -1)])


def test_drift_population_stability_index(spark):
    amounts = {date(2024, 1, 31): [1, 1, 2], date(2024, 2, 1): [1.0000001, 3, 3]}
    rows = [
        (tx_date, float(amount)) for tx_date in amounts for amount in amounts[tx_date]
    ]
    features_df = create_small_df(spark, rows, "tx_date date, tx_amount double")
    drift_df = feature_stats.compute_drift(
        features_df.selectExpr("*", *(f"0 {name}" for name in FEATURES[1:]))
    )
    proportions = [
        (1.5 / 4.5, 2.5 / 4.5),
        (0.5 / 4.5, 1.5 / 4.5),
        (2.5 / 4.5, 0.5 / 4.5),
    ]
    psi = sum(
        (current - baseline) * log(current / baseline)
        for current, baseline in proportions
    )
    nonzero_drift_df = drift_df.filter("stability_index <> 0").select(
        "feature", "bins", "stability_index"
    )
    assert_same_rows(nonzero_drift_df, [("tx_amount", 3, psi)])


def test_zero_margin_is_not_flagged(feature_rows, stumps):
    comparison_df = diagnostics.compare_versions(feature_rows, [stumps])
    assert_same_rows(comparison_df, [(4, 1, 1, 1, 1, 0.5, 0.5, 0.5)])
    losses = [
        -sum(log(expected_probability(m)) for m in true_class_margins) / 4
        for true_class_margins in ([2, -2, -1, 1], [3, -1, 0, 2])
    ]
    loss_curve_df = diagnostics.trace_boosting(feature_rows, [stumps]).select(
        "trees_used", "log_loss"
    )
    assert_same_rows(loss_curve_df, enumerate(losses, start=1))


def test_feature_ablation_and_flag_explanations(feature_rows, stumps):
    ablation_df = diagnostics.ablate_features(feature_rows, stumps).filter(
        "tp + fp <> 2"
    )
    assert_same_rows(ablation_df.select("feature", "tn", "fn"), [("tx_amount", 2, 2)])
    assert_same_rows(
        diagnostics.explain_flags(feature_rows, stumps).select(
            "transaction_id", "main_reason", "probability_without"
        ),
        [(1, "tx_amount", 0.5), (2, "tx_amount", expected_probability(-2))],
    )


def test_cold_start_comparison(feature_rows, stumps):
    assert_same_rows(
        diagnostics.compare_cold_start(feature_rows, stumps).filter("tx_fraud = 1"),
        [
            (1, True, True, 1, expected_probability(3), expected_probability(1)),
            (1, False, False, 1, 0.5, expected_probability(-2)),
        ],
    )
