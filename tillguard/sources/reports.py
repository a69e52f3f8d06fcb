"""Fraud reports: labels that arrive after the transaction and may be duplicated or retracted."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from tillguard.operators.joins import salted_join
from tillguard.operators.latest import latest_per_key
from tillguard.operators.scan import preceding_value
from tillguard.schema import LABEL, REPORTS

REPORTING_PERIOD = timedelta(days=28)


def with_reported_labels(transactions: DataFrame, reports: DataFrame) -> DataFrame:
    """Update each transaction's label from its latest report with a verdict of 0 or 1.

    Adds ``old_label``, ``is_changed`` and that report's ``report_id`` and ``reported_at``.
    """
    latest_reports = latest_per_key(
        _filter_decided_reports(reports),
        ["transaction_id"],
        ["reported_at", "report_id"],
    )
    return (
        transactions.withColumnRenamed(LABEL, "old_label")
        .join(latest_reports, "transaction_id", "left")
        .withColumn(LABEL, coalesce("verdict", "old_label"))
        .withColumn("is_changed", expr(f"{LABEL} IS DISTINCT FROM old_label"))
        .drop("verdict")
    )


def get_unmatched_reports(reports: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return the deduplicated reports that have no matching transaction."""
    return salted_join(
        reports.dropDuplicates(["report_id"]),
        transactions.select("transaction_id"),
        ["transaction_id"],
        spread_by="report_id",
        how="left_anti",
        outline=reports,
    )


def match_reports(
    reports: DataFrame, transactions: DataFrame, period: timedelta = REPORTING_PERIOD
) -> DataFrame:
    """Join distinct reports to their transactions where ``0 <= reporting delay < period``."""
    tx_details = transactions.select(
        "transaction_id", "customer_id", "terminal_id", "tx_datetime"
    )
    return (
        salted_join(
            reports, tx_details, ["transaction_id"], spread_by="report_id", how="inner"
        )
        .filter("reported_at >= tx_datetime")
        .filter(col("reported_at") < col("tx_datetime") + lit(period))
        .select("report_id", *tx_details.columns, "reported_at", "verdict")
    )


def get_verdict_changes(reports: DataFrame) -> DataFrame:
    """Return the times a transaction becomes (``change`` 1) or stops being (-1) a known fraud."""
    effective_verdicts = (
        _filter_decided_reports(reports)
        .groupBy("transaction_id", "reported_at")
        .agg(expr("max_by(verdict, report_id) AS verdict"))
    )
    return (
        preceding_value(
            effective_verdicts, ["transaction_id"], ["reported_at"], "verdict", "before"
        )
        .selectExpr(
            "transaction_id", "reported_at", "verdict - coalesce(before, 0) AS change"
        )
        .filter("change <> 0")
    )


def _filter_decided_reports(reports: DataFrame) -> DataFrame:
    return reports.select(*REPORTS.names).filter(
        "verdict IN (0, 1) AND transaction_id IS NOT NULL"
    )
