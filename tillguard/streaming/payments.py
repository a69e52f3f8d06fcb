"""Payment history for streaming jobs, keyed by customer and by terminal.

Payments are bucketed by key and sorted by key and time. A micro-batch reads the recent payments for
its own keys, and scans older data only for keys that are late-arriving, new or previously idle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from tillguard.features.keys import FRAUD_WINDOW, KEY_COLUMNS
from tillguard.operators.joins import lookup
from tillguard.storage.layouts import partition_by_key
from tillguard.storage.scratch import materialize
from tillguard.storage.stored_table import Prune, StoredTable
from tillguard.streaming.batches import MicroBatch


def store_payments(
    batch: MicroBatch, payments: DataFrame, prune: Prune | None = None
) -> StoredTable:
    """Append rows produced by ``explode_payments_by_key`` to the job's ``payments`` table."""
    layout = partition_by_key(batch.spark, "key_id", "key_kind", "tx_datetime")
    return batch.table("payments", layout).append(payments, batch.number, prune)


def recall(
    table: StoredTable, affected_keys: DataFrame, is_known: str = "true"
) -> DataFrame:
    """Materialize a superset of the payments needed for features from each key's ``since`` onward.

    ``affected_keys`` has one row per key. A key's lookback is anchored at an earlier payment, which
    must satisfy ``is_known``, a SQL predicate over the columns of ``table`` and ``affected_keys``.
    """
    affected_keys = materialize(affected_keys.filter("key_id IS NOT NULL"))
    anchor_cutoff, is_recent = _get_recent_period(affected_keys)
    recent_payments = _lookup_by_keys(table, affected_keys, is_recent)
    is_anchor = (col("tx_datetime") >= anchor_cutoff) & expr(
        f"tx_datetime < since AND {is_known}"
    )
    older_payments = _lookup_unanchored_payments(
        table, affected_keys, recent_payments.filter(is_anchor), ~is_recent
    )
    return recent_payments.select(*table.schema.names).union(older_payments)


def lookup_candidate_payments(
    table: StoredTable, affected_keys: DataFrame
) -> DataFrame:
    """Return the rows from ``recall``, possibly with other keys' recent rows, to avoid a join."""
    affected_keys = materialize(affected_keys.filter("key_id IS NOT NULL"))
    anchor_cutoff, is_recent = _get_recent_period(affected_keys)
    recent_payments = table.read_like(affected_keys, KEY_COLUMNS).filter(is_recent)
    candidates_by_key = recent_payments.filter(
        col("tx_datetime") >= anchor_cutoff
    ).groupBy(*KEY_COLUMNS)
    anchors = candidates_by_key.agg(expr("min(tx_datetime) AS anchor")).join(
        affected_keys, list(KEY_COLUMNS)
    )
    return recent_payments.union(
        _lookup_unanchored_payments(
            table, affected_keys, anchors.filter("anchor < since"), ~is_recent
        )
    )


def _get_recent_period(affected_keys: DataFrame) -> tuple[Column, Column]:
    """Return the anchor cutoff and a predicate for payments in or after its lookback window.

    The cutoff is one ``FRAUD_WINDOW`` before the median ``since``. Most keys have an anchor payment
    at or after it.
    """
    median_since = affected_keys.selectExpr(
        "string(approx_percentile(since, 0.5))"
    ).first()[0]
    anchor_cutoff = lit(median_since).cast("timestamp_ntz") - lit(FRAUD_WINDOW)
    return anchor_cutoff, col("tx_datetime") > anchor_cutoff - lit(FRAUD_WINDOW)


def _lookup_unanchored_payments(
    table: StoredTable,
    affected_keys: DataFrame,
    anchors: DataFrame,
    time_filter: Column,
) -> DataFrame:
    unanchored_keys = affected_keys.join(
        anchors.select(*KEY_COLUMNS).distinct(), list(KEY_COLUMNS), "left_anti"
    )
    return _lookup_by_keys(table, materialize(unanchored_keys), time_filter).select(
        *table.schema.names
    )


def _lookup_by_keys(
    table: StoredTable, keys: DataFrame, time_filter: Column
) -> DataFrame:
    candidates = table.read_like(keys, KEY_COLUMNS).filter(time_filter)
    return materialize(
        lookup(candidates, keys, KEY_COLUMNS, spread_by="transaction_id", how="inner")
    )
