"""Jobs that build and maintain stored features and id codes."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, to_date, when

from tillguard.features import incremental
from tillguard.features.history import explode_payments_by_key
from tillguard.features.id_codes import IdCodes
from tillguard.features.snapshot import build_snapshot
from tillguard.features.table import build_feature_table
from tillguard.jobs.ingest import read_checked_feed, set_aside
from tillguard.operators.latest import upsert_rows
from tillguard.operators.narrow_rows import batches_by_count
from tillguard.schema import KEY_IDS
from tillguard.session import concurrently
from tillguard.sources import feed
from tillguard.sources.tables import read_table, read_transactions
from tillguard.storage.layouts import partition_by_key, partition_by_month
from tillguard.storage.scratch import materialize
from tillguard.storage.stored_table import StoredTable

_ID_COLUMNS = ["transaction_id"]


def build_features(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    time_format: str | None = None,
) -> DataFrame:
    """Write the ``features`` table, with all input columns, and both id tables under ``codes``."""
    transactions = read_transactions(
        spark, input_path, keep_extra=True, time_format=time_format
    )
    table = build_feature_table(transactions)
    with batches_by_count(table.rows):
        output_table, _ = concurrently(
            spark,
            lambda: StoredTable(
                spark, f"{output_path}/features", partition_by_month()
            ).replace(table.rows),
            lambda: table.codes.save(spark, f"{output_path}/codes"),
        )
    return output_table.read()


def build_history(spark: SparkSession, input_path: str, history_path: str) -> DataFrame:
    """Write the six history features of every transaction, for later refreshes and backfills."""
    history = incremental.history_table(read_transactions(spark, input_path))
    return (
        StoredTable(spark, history_path, partition_by_month()).replace(history).read()
    )


def refresh_history(
    spark: SparkSession,
    feed_path: str,
    table_path: str,
    history_path: str,
    quarantine_path: str,
) -> DataFrame:
    """Upsert a feed into the stored transactions and update the affected history features.

    ``history_path`` points to the ``build_history`` table or the ``build_features`` feature table.
    The transactions are written last, so retrying an interrupted run detects the same changes.
    """
    tx_table = StoredTable(spark, table_path)
    history_table = StoredTable(spark, history_path)
    transactions = tx_table.read()
    stored_history = history_table.read()
    validated_feed = read_checked_feed(spark, feed_path)
    latest_records = materialize(
        feed.deliveries_to_transactions(
            feed.get_latest_accepted_deliveries(validated_feed)
        )
    )

    def update_history() -> None:
        changes = materialize(
            incremental.changed_versions(
                tx_table.read_like(latest_records, _ID_COLUMNS), latest_records
            )
        )
        merged = upsert_rows(transactions, latest_records, _ID_COLUMNS)
        read_matching_history = partial(history_table.read_like, columns=_ID_COLUMNS)
        updates = incremental.history_updates(
            explode_payments_by_key(merged), read_matching_history, changes
        )
        history_table.upsert(
            incremental.in_columns_of(stored_history, updates, merged), _ID_COLUMNS
        )

    concurrently(
        spark, update_history, lambda: set_aside(validated_feed, quarantine_path)
    )
    tx_table.upsert(latest_records, _ID_COLUMNS)
    return history_table.read()


def backfill_history(
    spark: SparkSession,
    input_path: str,
    history_path: str,
    first_date: date,
    last_date: date,
) -> DataFrame:
    """Overwrite the stored history features for an inclusive date range and return them.

    Additional columns in the target table, such as those from ``build_features``, are preserved.
    """
    transactions = read_transactions(spark, input_path, keep_extra=True)
    history_table = StoredTable(spark, history_path, partition_by_month())
    recomputed = incremental.history_between(transactions, first_date, last_date)
    if history_table.exists():
        transactions_in_range = transactions.filter(
            to_date("tx_datetime").between(first_date, last_date)
        )
        recomputed = incremental.in_columns_of(
            history_table.read(), recomputed, transactions_in_range
        )
    date_filter = history_table.layout.dates(first_date, last_date)
    return history_table.replace_where(recomputed, date_filter).read(date_filter)


def publish_snapshot(
    spark: SparkSession, input_path: str, snapshot_path: str
) -> DataFrame:
    """Overwrite the lookup table of current history features for every customer and terminal."""
    payments = explode_payments_by_key(read_transactions(spark, input_path))
    snapshot_table = StoredTable(
        spark, snapshot_path, partition_by_key(spark, "key_id")
    )
    return snapshot_table.replace(build_snapshot(payments)).read()


def save_codes(spark: SparkSession, input_path: str, codes_path: str) -> DataFrame:
    """Save the id codes that training on these transactions would use."""
    codes = IdCodes.for_training(read_transactions(spark, input_path))
    return codes.save(spark, codes_path).stacked()


def extend_codes(spark: SparkSession, input_path: str, codes_path: str) -> DataFrame:
    """Assign codes to unseen ids from any table with both id columns, preserving existing codes.

    Returns all codes, with ``is_new`` marking those added by this run.
    """
    ids = read_table(spark, input_path, KEY_IDS)
    code_counts = {
        kind: codes.count()
        for kind, codes in IdCodes.load(spark, codes_path).tables.items()
    }
    first_new_code = coalesce(
        *(when(col("key_kind") == kind.name, code_counts[kind]) for kind in code_counts)
    )
    extended_codes = IdCodes.extend_saved(codes_path, ids).stacked()
    return extended_codes.withColumn("is_new", col("code") >= first_new_code)
