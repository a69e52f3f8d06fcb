"""Streaming jobs that incrementally update history features as transactions arrive."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from tillguard.features.history import explode_payments_by_key
from tillguard.features.incremental import history_table, history_updates
from tillguard.features.keys import KEY_COLUMNS
from tillguard.features.snapshot import recent_payments, build_snapshot
from tillguard.schema import TRANSACTIONS, with_id_type
from tillguard.storage.layouts import partition_by_key, partition_by_month
from tillguard.streaming.batches import MicroBatch, read_inbox_stream, for_each_batch
from tillguard.streaming.payments import (
    recall,
    lookup_candidate_payments,
    store_payments,
)


def follow_history(
    spark: SparkSession,
    inbox: str,
    output_path: str,
    every_seconds: int | None = None,
    text_ids: bool = False,
) -> StreamingQuery:
    """Incrementally maintain the ``history`` table so that it matches a full recompute.

    A late-arriving transaction updates the features of later transactions with the same customer
    or terminal.
    """
    stream = read_inbox_stream(spark, inbox, with_id_type(TRANSACTIONS, text_ids))
    return for_each_batch(stream, _update_history, output_path, every_seconds)


def follow_snapshot(
    spark: SparkSession,
    inbox: str,
    output_path: str,
    every_seconds: int | None = None,
    text_ids: bool = False,
) -> StreamingQuery:
    """Maintain the ``snapshot`` table with the latest features of every customer and terminal."""
    stream = read_inbox_stream(spark, inbox, with_id_type(TRANSACTIONS, text_ids))
    return for_each_batch(stream, _update_snapshot, output_path, every_seconds)


def _update_history(batch: MicroBatch) -> None:
    new_payments = explode_payments_by_key(batch.rows)
    payments_table = store_payments(batch, new_payments)
    history = batch.table("history", partition_by_month())
    if history.exists():
        affected_keys = new_payments.groupBy(*KEY_COLUMNS).agg(
            expr("min(tx_datetime) AS since")
        )
        updates = history_updates(
            lookup_candidate_payments(payments_table, affected_keys),
            lambda df: history.read_like(df, ["transaction_id", "tx_datetime"]),
            batch.rows.withColumn("is_current", lit(True)),
        )
    else:
        updates = history_table(batch.rows)
    history.upsert(
        updates, ["transaction_id"], batch.number, unchanging=["tx_datetime"]
    )


def _update_snapshot(batch: MicroBatch) -> None:
    """Recompute features for the batch's keys. Expired payments are pruned during compaction."""
    new_payments = explode_payments_by_key(batch.rows)
    payments_table = store_payments(batch, new_payments, prune=recent_payments)
    affected_keys = new_payments.groupBy(*KEY_COLUMNS).agg(
        expr("max(tx_datetime) AS since")
    )
    batch.upsert(
        "snapshot",
        build_snapshot(recall(payments_table, affected_keys)),
        KEY_COLUMNS,
        partition_by_key(batch.spark, "key_id"),
    )
