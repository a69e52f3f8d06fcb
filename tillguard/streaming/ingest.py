"""Streaming ingestion of transactions and labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tillguard.schema import FEED, REPORTS, TRANSACTIONS, with_id_type
from tillguard.session import concurrently
from tillguard.sources import feed
from tillguard.sources.reports import REPORTING_PERIOD, match_reports
from tillguard.storage.layouts import partition_by_key, partition_by_month
from tillguard.storage.stored_table import StoredTable
from tillguard.streaming.batches import (
    MicroBatch,
    read_inbox_stream,
    for_each_batch,
    union_streams,
)

_TRANSACTION_KEY = ["transaction_id"]


def follow_feed(
    spark: SparkSession,
    inbox: str,
    output_path: str,
    every_seconds: int | None = None,
    text_ids: bool = False,
) -> StreamingQuery:
    """Upsert the latest valid delivery of each transaction into ``transactions``.

    Rejected deliveries are appended to ``quarantine``. A delivery older than the stored one is
    ignored, so the result does not depend on arrival order.
    """
    stream = read_inbox_stream(spark, inbox, with_id_type(FEED, text_ids))
    return for_each_batch(stream, _merge_deliveries, output_path, every_seconds)


def follow_reports(
    spark: SparkSession,
    transactions_inbox: str,
    reports_inbox: str,
    output_path: str,
    every_seconds: int | None = None,
    text_ids: bool = False,
) -> StreamingQuery:
    """Append each report-payment match to ``matches`` exactly once, regardless of arrival order."""
    combined_stream = union_streams(
        transactions=read_inbox_stream(
            spark, transactions_inbox, with_id_type(TRANSACTIONS, text_ids)
        ),
        reports=read_inbox_stream(spark, reports_inbox, REPORTS),
    )
    return for_each_batch(
        combined_stream, _match_batch_reports, output_path, every_seconds
    )


def _merge_deliveries(batch: MicroBatch) -> None:
    validated = feed.validate_deliveries(batch.rows)

    def upsert_accepted() -> None:
        latest_deliveries = feed.get_latest_accepted_deliveries(validated)
        table = batch.table(
            "transactions", partition_by_key(batch.spark, "transaction_id")
        )
        if table.exists():
            delivery_order = struct(*feed.DELIVERY_ORDER)
            existing = table.read_like(batch.rows, _TRANSACTION_KEY).select(
                *_TRANSACTION_KEY, delivery_order.alias("rival")
            )
            latest_deliveries = (
                latest_deliveries.join(
                    existing.join(latest_deliveries, _TRANSACTION_KEY, "left_semi"),
                    _TRANSACTION_KEY,
                    "left",
                )
                .filter(isnull("rival") | (delivery_order > col("rival")))
                .drop("rival")
            )
        table.upsert(latest_deliveries, _TRANSACTION_KEY, batch.number)

    def quarantine_rejected() -> None:
        rejected = batch.unseen(
            feed.filter_rejected(validated), "quarantine", ["delivery_id"]
        )
        batch.append("quarantine", rejected.drop("copies"), feed.QUARANTINE_LAYOUT)

    concurrently(batch.spark, quarantine_rejected, upsert_accepted)


def _match_batch_reports(batch: MicroBatch) -> None:
    """Join new reports to all stored payments, and existing reports to the new payments.

    Reports are written last, so a retried batch identifies the same reports as new.
    """
    new_payments = batch.part("transactions").drop("tx_amount", "tx_fraud")
    payments_table, new_reports = concurrently(
        batch.spark,
        lambda: batch.append("payments", new_payments, partition_by_month()),
        lambda: batch.unseen(batch.part("reports"), "reports", ["report_id"]),
    )
    matches = match_reports(
        new_reports, _find_match_candidates(payments_table, new_reports, "reported_at")
    )
    if (reports_table := batch.table("reports")).exists():
        existing_reports = _find_match_candidates(
            reports_table, new_payments, "tx_datetime"
        )
        matches = matches.union(match_reports(existing_reports, new_payments))
    batch.append("matches", matches, partition_by_month())
    batch.append("reports", new_reports, partition_by_month("reported_at"))


def _find_match_candidates(
    table: StoredTable, df: DataFrame, timestamp_col: str
) -> DataFrame:
    """Read the stored rows that could match ``df``, pruning by transaction id and time range."""
    time_bounds = df.selectExpr(
        f"string(min({timestamp_col}))", f"string(max({timestamp_col}))"
    ).first()
    min_time, max_time = (lit(bound).cast("timestamp_ntz") for bound in time_bounds)
    period = lit(REPORTING_PERIOD)
    in_time_range = col(table.layout.source).between(
        min_time - period, max_time + period
    )
    return table.read_like(df, _TRANSACTION_KEY).filter(in_time_range)
