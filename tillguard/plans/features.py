"""Queries that compute and maintain features and id encodings."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillguard.features import known_labels, requests, windows
from tillguard.features.history import explode_payments_by_key
from tillguard.features.id_codes import IdCodes
from tillguard.features.table import FEATURE_TABLE_COLUMNS
from tillguard.jobs import features as jobs
from tillguard.jobs.ingest import store_transactions
from tillguard.operators.numbering import number_rows
from tillguard.plans.data_folder import table, table_path
from tillguard.schema import FEATURES, HISTORY_FEATURES
from tillguard.session import concurrently
from tillguard.storage.scratch import create_scratch_folder

_CODES = ("customer_id_enc", "terminal_id_enc")


def transaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table: history features, calendar fields and encoded ids per transaction."""
    output_dir = create_scratch_folder(spark, "features")
    features_df = jobs.build_features(
        spark, table_path(data_dir, "tx_history"), output_dir
    )
    return features_df.select(*FEATURE_TABLE_COLUMNS)


def rolling_time_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 28-day amount statistics per terminal, including the current row."""
    payments_df = table(spark, data_dir, "tx_history").select(
        "transaction_id", "terminal_id", "tx_datetime", "tx_amount"
    )
    stats_df = windows.with_rolling_stats(
        payments_df,
        key="terminal_id",
        value="tx_amount",
        period=timedelta(days=28),
        prefix="amount",
    )
    stat_cols = (f"amount_{name}" for name in ("count", "sum", "mean", "min", "max"))
    return stats_df.select("transaction_id", "terminal_id", *stat_cols)


def lag_within_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's previous transaction by customer and by terminal, and the time since it."""
    history_df = table(spark, data_dir, "tx_history")
    lagged_df = windows.with_previous_transaction(
        history_df, cust="customer_id", term="terminal_id"
    )
    return lagged_df.drop(
        *(name for name in history_df.columns if name != "transaction_id")
    )


def order_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number transactions in timestamp order, breaking ties by ascending id."""
    timestamps_df = table(spark, data_dir, "tx_history").select(
        "transaction_id", "tx_datetime"
    )
    return number_rows(timestamps_df, windows.TIME_ORDER, "time_position")


def encode_sorted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the string ids of deduplicated requests by sort rank. Null ids stay null."""
    requests_df = table(spark, data_dir, "scoring_requests")
    codes = IdCodes.in_sorted_order(requests_df).save(
        spark, create_scratch_folder(spark, "codes")
    )
    encoded_df = codes.encode(requests_df.distinct(), "request_id", missing=None)
    return encoded_df.select("request_id", *_CODES)


def encode_first_seen_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each transaction's ids in order of first appearance. Null ids map to -1."""
    history_df = table(spark, data_dir, "tx_history")
    encoded_df = IdCodes.in_first_seen_order(history_df).encode(
        history_df, "transaction_id"
    )
    return encoded_df.select("transaction_id", *_CODES)


def extend_id_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history's saved id encodings, extended with the new ids in the feed."""
    codes_dir = create_scratch_folder(spark, "codes")
    jobs.save_codes(spark, table_path(data_dir, "tx_history"), codes_dir)
    return jobs.extend_codes(spark, table_path(data_dir, "tx_feed"), codes_dir)


def refresh_features_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed and return the stored history features, recomputing only those affected."""
    work_dir = create_scratch_folder(spark, "refresh")
    source_path = table_path(data_dir, "tx_history")
    tx_dir = f"{work_dir}/transactions"
    history_dir = f"{work_dir}/history"
    concurrently(
        spark,
        lambda: store_transactions(spark, source_path, tx_dir),
        lambda: jobs.build_history(spark, source_path, history_dir),
    )
    feed_path = table_path(data_dir, "tx_feed")
    return jobs.refresh_history(
        spark, feed_path, tx_dir, history_dir, f"{work_dir}/quarantine"
    )


def backfill_feature_dates(
    spark: SparkSession,
    data_dir: str,
    first_date: date = date(2024, 4, 1),
    last_date: date = date(2024, 4, 30),
) -> DataFrame:
    """Backfill history features for a date range, matching the results of a full recompute."""
    source_path = table_path(data_dir, "tx_history")
    history_dir = create_scratch_folder(spark, "backfill")
    backfill_df = jobs.backfill_history(
        spark, source_path, history_dir, first_date, last_date
    )
    return backfill_df.selectExpr(
        "transaction_id", "date(tx_datetime) AS tx_date", *HISTORY_FEATURES
    )


def feature_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest history features for every customer and terminal."""
    output_dir = create_scratch_folder(spark, "snapshot")
    return jobs.publish_snapshot(spark, table_path(data_dir, "tx_history"), output_dir)


def cold_start_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build model features for each timestamped request when no history is available."""
    requests_df = requests.timed(table(spark, data_dir, "scoring_requests"))
    return requests.with_cold_start_features(requests_df).select(
        "request_id", *FEATURES
    )


def request_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build point-in-time features for each deduplicated, timestamped request from prior history."""
    history_df = table(spark, data_dir, "tx_history")
    requests_df, codes = concurrently(
        spark,
        lambda: requests.timed_once(table(spark, data_dir, "scoring_requests")),
        lambda: IdCodes.for_training(history_df),
    )
    features_df = requests.point_in_time_features(
        requests_df, explode_payments_by_key(history_df), codes
    )
    return features_df.select("request_id", *FEATURES)


def known_fraud_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute terminal fraud counts from final labels and from reports known at payment time."""
    history_df, reports_df = (
        table(spark, data_dir, name) for name in ("tx_history", "fraud_reports")
    )
    return known_labels.compute_point_in_time_fraud_counts(history_df, reports_df)


def label_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the holdout fraud labels that leak into each row's terminal fraud count."""
    return known_labels.compute_label_leakage(table(spark, data_dir, "tx_history"))
