"""The six lagged rolling-window history features.

Each window ends at the key's previous transaction, however old, and includes the transactions less
than 7 or 28 days before that one. A customer who returns after months therefore gets features from
their last active week, and a row's amount and label never leak into its own features.
"""

from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, explode, expr, lit, xxhash64

from tillguard import settings
from tillguard.errors import InputError
from tillguard.features.id_codes import UNKNOWN_CODE, IdCodes, id_or_zero
from tillguard.features.keys import (
    CUSTOMER,
    KEY_COLUMNS,
    KEY_KINDS,
    STATISTICS,
    TERMINAL,
    KeyKind,
    explode_by_key,
    value_for_kind,
)
from tillguard.functions.values import binary_label, is_one_of
from tillguard.operators.rolling import Timeline
from tillguard.schema import KEY_IDS, LABEL, TRANSACTIONS
from tillguard.session import concurrently
from tillguard.sources.tables import require_columns
from tillguard.storage.scratch import materialize, stage_table

# Process terminals first because they add fewer columns to the second shuffle.
_KEY_PASS_ORDER = (TERMINAL, CUSTOMER)
_ORDER_COLUMNS = ("tx_datetime", "transaction_id")


class TransactionHistory:
    """Customer and terminal timelines for computing the history features of transactions."""

    def __init__(self, transactions: DataFrame):
        """Count rows per key in one pass, and fail if any timestamp or transaction id is null.

        A second pass runs only if there are hot keys, staging their rows to plan how to split them.
        """
        require_columns(transactions, TRANSACTIONS, "the transactions")
        self._rows = transactions.withColumn(LABEL, binary_label())
        self._keys = materialize(_count_by_key(transactions))
        row_count = _validate_and_count_rows(self._keys)
        hot_rows = self._busy_rows(row_count)
        self._timelines = concurrently(
            transactions.sparkSession,
            *(
                partial(self._timeline, kind, hot_rows.get(kind), row_count)
                for kind in _KEY_PASS_ORDER
            ),
        )

    def fresh_codes(self) -> IdCodes:
        """Build the same codes as ``IdCodes.for_training`` without rescanning the transactions."""
        ids_by_kind = {
            kind: self._keys.selectExpr(f"{kind.id_column} AS key_id")
            for kind in KEY_KINDS
        }
        return IdCodes.of_distinct(
            {kind: ids.dropna() for kind, ids in ids_by_kind.items()}
        )

    def features(self, codes: IdCodes | None = None) -> DataFrame:
        """Return transactions with a 0/1 label and history features, in one shuffle per key kind.

        If ``codes`` is given, also add the two encoded id columns.
        """
        df = self._rows
        for kind, timeline in zip(_KEY_PASS_ORDER, self._timelines, strict=True):
            feature_columns = {
                name: expr(f"IF({kind.id_column} IS NULL, 0, coalesce({measure}, 0))")
                for name, measure in kind.features.items()
            }
            if codes:
                feature_columns[kind.code_column] = expr(
                    f"coalesce(_code, {UNKNOWN_CODE})"
                )
            window_stats = timeline.with_previous_window(
                _with_key_columns(df, kind),
                codes.tables[kind].toDF("_key", "_code") if codes else None,
            )
            df = (
                _with_avg_amount(window_stats)
                .withColumns(feature_columns)
                .drop("_key", "_code", "avg_amt_7d", *kind.statistics)
            )
        return df

    def _busy_rows(self, row_count: int) -> dict[KeyKind, DataFrame]:
        """Return the rows of hot keys (too large for one task) for each key kind that has any."""
        # A timeline counts each row twice: when it enters the window and when it leaves.
        threshold = settings.hot_key_threshold(self._rows.sparkSession, 2 * row_count)
        hot_keys = self._keys.filter(f"2 * rows > {threshold}")
        hot_key_hashes = hot_keys.select("key_kind", xxhash64(*KEY_IDS.names)).collect()
        predicates = {
            kind: is_one_of(f"xxhash64({id_or_zero(self._rows, kind)})", hashes)
            for kind in KEY_KINDS
            if (
                hashes := [
                    key_hash for name, key_hash in hot_key_hashes if name == kind.name
                ]
            )
        }
        if not predicates:
            return {}
        is_hot_key = reduce(or_, predicates.values())
        staged = stage_table(self._rows.select(*TRANSACTIONS.names).filter(is_hot_key))
        return {
            kind: staged.filter(predicate) for kind, predicate in predicates.items()
        }

    def _timeline(
        self, kind: KeyKind, hot_rows: DataFrame | None, row_count: int
    ) -> Timeline:
        return Timeline(
            _with_key_columns(hot_rows or self._rows, kind),
            ["_key"],
            kind.statistics,
            is_member=f"{kind.id_column} IS NOT NULL",
            row_count=row_count,
            may_be_busy=hot_rows is not None,
        )


def explode_payments_by_key(transactions: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per transaction and non-null key, with a 0/1 label and ``extra_columns``."""
    labelled = transactions.select(*TRANSACTIONS.names, *extra_columns).withColumn(
        LABEL, binary_label()
    )
    return explode_by_key(labelled).filter("key_id IS NOT NULL")


def with_lagged_measures(
    keyed_df: DataFrame,
    *,
    is_member: str = "true",
    per_key: DataFrame | None = None,
    how: str = "left",
) -> DataFrame:
    """Add all lagged window statistics to rows in the format of ``explode_payments_by_key``."""
    timeline = Timeline(keyed_df, KEY_COLUMNS, STATISTICS, is_member=is_member)
    return _with_avg_amount(timeline.with_previous_window(keyed_df, per_key, how))


def pivot_measures_to_features() -> list[Column]:
    """Return aggregates that pivot a transaction's customer and terminal rows into one feature row.

    If a key's row is missing, its features are null.
    """
    return [
        value_for_kind(kind, f"coalesce(double({measure}), 0)", name)
        for kind in KEY_KINDS
        for name, measure in kind.features.items()
    ]


def _count_by_key(transactions: DataFrame) -> DataFrame:
    """Count rows, non-null timestamps and non-null transaction ids per customer and per terminal."""
    id_columns = [
        expr(
            f"IF(key_kind = '{kind.name}', {id_or_zero(transactions, kind)}, NULL)"
        ).alias(kind.id_column)
        for kind in KEY_KINDS
    ]
    return (
        transactions.withColumn(
            "key_kind", explode(lit([kind.name for kind in KEY_KINDS]))
        )
        .groupBy("key_kind", *id_columns)
        .agg(
            expr("count(*) AS rows"),
            *(count(name).alias(name) for name in _ORDER_COLUMNS),
        )
    )


def _validate_and_count_rows(key_counts: DataFrame) -> int:
    sum_exprs = (f"coalesce(sum({name}), 0)" for name in ("rows", *_ORDER_COLUMNS))
    total, *non_null_counts = (
        key_counts.filter(col("key_kind") == TERMINAL.name)
        .selectExpr(*sum_exprs)
        .first()
    )
    for column, non_null in zip(_ORDER_COLUMNS, non_null_counts, strict=True):
        if non_null < total:
            raise InputError(
                f"{column} is missing in {total - non_null} of {total} transactions."
            )
    return total


def _with_key_columns(df: DataFrame, kind: KeyKind) -> DataFrame:
    """Add ``_key``. Null numeric ids share the partition and code of id 0, but not its history."""
    return df.withColumn("_key", expr(id_or_zero(df, kind)))


def _with_avg_amount(window_stats: DataFrame) -> DataFrame:
    return window_stats.withColumn(
        "avg_amt_7d", expr("try_divide(sum_amt_7d, tx_count_7d)")
    )
