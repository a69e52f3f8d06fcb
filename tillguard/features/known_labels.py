"""Jobs that measure and remove label leakage in the terminal fraud count."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, xxhash64

from tillguard.features.keys import FRAUD_WINDOW
from tillguard.functions.values import binary_label, is_fraud
from tillguard.operators.joins import salted_join
from tillguard.operators.rolling import Timeline
from tillguard.operators.scan import preceding_value, running_totals
from tillguard.operators.sliding import Statistic
from tillguard.operators.stratify import (
    DEFAULT_SEED,
    DEFAULT_TEST_SHARE,
    stratified_split,
)
from tillguard.schema import LABEL
from tillguard.sources.reports import get_verdict_changes
from tillguard.storage.scratch import materialize

# Sort key of a terminal's timeline. Timestamp ties are ordered as expiries, payments (by id), then
# reports. ``mark`` is null for payments, so other events at the same position sort just after them.
_TIMELINE_ORDER = ("at", "phase", "id", "mark")
_EXPIRIES, _PAYMENTS, _REPORTS = range(3)


def compute_point_in_time_fraud_counts(
    transactions: DataFrame, reports: DataFrame
) -> DataFrame:
    """Count the frauds in each transaction's terminal history, with and without label leakage.

    ``term_fraud_count_28d`` uses the final labels, which were not yet known when the payment was
    made. ``known_fraud_count_28d`` uses only the reports in effect at that time.
    """
    labelled_frauds = _get_payment_positions(
        transactions.filter(is_fraud())
    ).selectExpr(
        "*",
        "1 AS by_label",
        "0 AS by_report",
        "CAST(NULL AS timestamp_ntz) AS reported_at",
    )
    changes = labelled_frauds.unionByName(_get_label_changes(transactions, reports))
    return _sum_active_changes(
        _get_payment_positions(transactions), transactions, changes
    ).selectExpr(
        "id AS transaction_id",
        "double(labelled) AS term_fraud_count_28d",
        "double(reported) AS known_fraud_count_28d",
    )


def compute_label_leakage(
    transactions: DataFrame,
    test_fraction: float = DEFAULT_TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Count the test-set frauds in each row's terminal history under a random split."""
    labelled = transactions.select(
        "transaction_id", "tx_datetime", "terminal_id", binary_label().alias(LABEL)
    )
    split_df = stratified_split(labelled, test_fraction, seed).withColumn(
        "test_fraud", expr(f"IF(split = 'test', {LABEL}, 0)")
    )
    statistics = {
        "frauds": Statistic("sum", LABEL, FRAUD_WINDOW),
        "test_frauds": Statistic("sum", "test_fraud", FRAUD_WINDOW),
    }
    return (
        Timeline(split_df, ["terminal_id"], statistics)
        .with_previous_window(split_df)
        .selectExpr(
            "transaction_id",
            "split",
            "bigint(coalesce(frauds, 0)) AS history_frauds",
            "bigint(coalesce(test_frauds, 0)) AS test_frauds_seen",
        )
        .withColumn("is_leaked", expr("split = 'train' AND test_frauds_seen > 0"))
    )


def _get_payment_positions(transactions: DataFrame) -> DataFrame:
    """Return each payment's position on its terminal's timeline."""
    return transactions.selectExpr(
        "terminal_id",
        "tx_datetime AS at",
        f"{_PAYMENTS} AS phase",
        "transaction_id AS id",
    )


def _get_label_changes(transactions: DataFrame, reports: DataFrame) -> DataFrame:
    """Join each verdict change to the timeline position of its payment."""
    changes = get_verdict_changes(reports).selectExpr(
        "transaction_id AS id", "0 AS by_label", "change AS by_report", "reported_at"
    )
    payments = _get_payment_positions(transactions)
    keyed_reports = reports.withColumnRenamed("transaction_id", "id")
    return salted_join(
        changes,
        payments,
        ["id"],
        spread_by="reported_at",
        how="inner",
        outline=keyed_reports,
    )


def _sum_active_changes(
    probes: DataFrame, transactions: DataFrame, changes: DataFrame
) -> DataFrame:
    """Sum the changes that are active at each probe's position on its terminal's timeline.

    Each change is added at the start of its validity interval and subtracted at the end, so a
    single running total avoids joining every probe to the payments in its history.
    """
    start_event = "struct(start AS place, by_label, by_report)"
    end_event = "struct(end AS place, -by_label AS by_label, -by_report AS by_report)"
    deltas = materialize(
        _build_validity_intervals(transactions, changes)
        .selectExpr("terminal_id", "mark", f"inline(array({start_event}, {end_event}))")
        .filter("place IS NOT NULL")
        .select("terminal_id", "place.*", "mark", "by_label", "by_report")
    )
    timeline = probes.selectExpr("*", "0 AS by_label", "0 AS by_report").unionByName(
        deltas, allowMissingColumns=True
    )
    totals = {"labelled": "by_label", "reported": "by_report"}
    return running_totals(timeline, ["terminal_id"], _TIMELINE_ORDER, totals).filter(
        "mark IS NULL"
    )


def _build_validity_intervals(transactions: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute the timeline interval during which each change is active.

    The interval starts at the later of the payment and the report. History windows are anchored at
    the previous payment, so it ends only after the first payment that is at least
    ``FRAUD_WINDOW`` later than the original payment, if any.
    """
    payment_position = "struct(at, phase, id)"
    report_position = f"struct(reported_at AS at, {_REPORTS} AS phase, id)"
    expiries = materialize(
        changes.filter("terminal_id IS NOT NULL").withColumns(
            {
                "start": expr(f"greatest({payment_position}, {report_position})"),
                "mark": xxhash64("id", "reported_at"),
                "at": col("at") + lit(FRAUD_WINDOW),
                "phase": lit(_EXPIRIES),
            }
        )
    )
    payments = (
        _get_payment_positions(transactions)
        .dropna()
        .withColumn("payment", expr(payment_position))
    )
    timeline = payments.unionByName(expiries, allowMissingColumns=True)
    intervals = preceding_value(
        timeline, ["terminal_id"], _TIMELINE_ORDER, "payment", "end", backward=True
    )
    return intervals.filter("mark IS NOT NULL AND (end IS NULL OR start < end)")
