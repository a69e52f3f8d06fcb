"""Snapshot of the history features that each customer's and terminal's next payment would use."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from tillguard.features.keys import AMOUNT_WINDOW, FRAUD_WINDOW, KEY_COLUMNS
from tillguard.functions.values import finite_or_null
from tillguard.operators.joins import lookup
from tillguard.schema import LABEL
from tillguard.storage.scratch import materialize


def build_snapshot(payments: DataFrame) -> DataFrame:
    """Aggregate ``explode_payments_by_key`` output to one row per key, as of its latest payment."""
    in_amount_window = col("tx_datetime") > col("last_tx_datetime") - lit(AMOUNT_WINDOW)
    return (
        recent_payments(payments)
        .withColumn("amount", when(in_amount_window, finite_or_null("tx_amount")))
        .groupBy("key_kind", "key_id", "last_tx_datetime")
        .agg(
            expr("count(amount) AS tx_count_7d"),
            expr("coalesce(avg(amount), 0) AS avg_amt_7d"),
            expr("coalesce(max(amount), 0) AS max_amt_7d"),
            expr("coalesce(min(amount), 0) AS min_amt_7d"),
            expr(f"sum({LABEL}) AS fraud_count_28d"),
        )
    )


def recent_payments(payments: DataFrame) -> DataFrame:
    """Return the payments in the snapshot lookback window, with their key's ``last_tx_datetime``."""
    latest_times = materialize(
        payments.groupBy(*KEY_COLUMNS).agg(expr("max(tx_datetime) AS last_tx_datetime"))
    )
    joined = lookup(
        payments, latest_times, KEY_COLUMNS, spread_by="transaction_id", how="inner"
    )
    return joined.filter(
        col("tx_datetime") > col("last_tx_datetime") - lit(FRAUD_WINDOW)
    )
