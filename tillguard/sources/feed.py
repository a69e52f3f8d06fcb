"""Validation of delivered transactions and corrections before they reach the stored table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tillguard.functions.times import calendar_fields, parse_strict_time
from tillguard.functions.values import finite_or_null
from tillguard.operators.latest import latest_per_key
from tillguard.schema import FEED, TRANSACTIONS
from tillguard.sources.tables import require_columns
from tillguard.storage.layouts import partition_by_month

DELIVERY_ORDER = ("delivered_at", "delivery_id")
QUARANTINE_LAYOUT = partition_by_month(*DELIVERY_ORDER)

_STATUS_EXPR = """
    CASE WHEN transaction_id IS NULL THEN 'no_id'
         WHEN tx_datetime IS NULL THEN 'bad_time'
         WHEN abs(tx_amount) = double('infinity') THEN 'bad_amount'
         WHEN tx_fraud NOT IN (0, 1) THEN 'bad_label'
         ELSE 'ok' END
"""


def validate_deliveries(feed: DataFrame) -> DataFrame:
    """Deduplicate deliveries, parse timestamps and add a ``copies`` count and a ``status``.

    The original timestamp string is kept in ``raw_datetime``. Missing customer and terminal ids,
    missing labels and missing or negative amounts are allowed.
    """
    require_columns(feed, FEED, "the feed")
    return (
        feed.groupBy(*FEED.names)
        .agg(expr("count(*) AS copies"))
        .withColumnRenamed("tx_datetime", "raw_datetime")
        .withColumn("tx_datetime", parse_strict_time(col("raw_datetime")))
        .withColumns({"status": expr(_STATUS_EXPR), **calendar_fields()})
    )


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter("status = 'ok'")


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter("status <> 'ok'")


def get_latest_accepted_deliveries(validated_df: DataFrame) -> DataFrame:
    """Return the latest accepted delivery for each transaction. NaN amounts become null."""
    deliveries = filter_accepted(validated_df).select(
        *TRANSACTIONS.names, "delivery_id", "delivered_at"
    )
    latest_df = latest_per_key(deliveries, ["transaction_id"], DELIVERY_ORDER)
    return latest_df.withColumn("tx_amount", finite_or_null("tx_amount"))


def deliveries_to_transactions(deliveries: DataFrame) -> DataFrame:
    """Convert deliveries to transaction rows, using the delivery date as ``batch_date``."""
    return deliveries.selectExpr(
        *TRANSACTIONS.names, "date(delivered_at) AS batch_date"
    )
