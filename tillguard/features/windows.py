"""General-purpose window features per key: rolling statistics and lag features."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct, try_divide

from tillguard.functions.times import micros_between
from tillguard.functions.values import finite_or_null
from tillguard.operators.rolling import Timeline
from tillguard.operators.scan import preceding_value
from tillguard.operators.sliding import Statistic

TIME_ORDER = ("tx_datetime", "transaction_id")


def with_rolling_stats(
    transactions: DataFrame, key: str, value: str, period: timedelta, prefix: str
) -> DataFrame:
    """Add ``<prefix>_count``, ``_sum``, ``_mean``, ``_min`` and ``_max`` of the finite values.

    The window covers the current row and earlier rows with the same key that are less than
    ``period`` older. All statistics are null for a null key, and all except the count are null for
    a window with no finite values.
    """
    count_col = f"{prefix}_count"
    sum_col = f"{prefix}_sum"
    statistics = {
        f"{prefix}_{function}": Statistic(function, value, period)
        for function in ("count", "sum", "min", "max")
    }
    return (
        Timeline(transactions, [key], statistics)
        .with_own_window(transactions)
        .withColumns(
            {
                count_col: expr(f"bigint({count_col})"),
                sum_col: expr(f"CASE WHEN {count_col} > 0 THEN {sum_col} END"),
                f"{prefix}_mean": try_divide(sum_col, count_col),
            }
        )
    )


def with_previous_transaction(transactions: DataFrame, **keys: str) -> DataFrame:
    """Add lag features from the previous transaction of each key, given as ``prefix=column``.

    Adds ``<prefix>_prev_id``, ``_prev_amount`` and ``_gap_micros``. The gap shows how stale the
    history features are. All three are null for a key's first row and for a null key.
    """
    current_row = struct(*TIME_ORDER, finite_or_null("tx_amount").alias("amount"))
    base_df = df = transactions.withColumn("_row", current_row)
    for prefix, key in keys.items():
        df = (
            preceding_value(df, [key], TIME_ORDER, "_row", "_previous", outline=base_df)
            .withColumn(
                "_previous", expr(f"CASE WHEN {key} IS NOT NULL THEN _previous END")
            )
            .withColumns(
                {
                    f"{prefix}_prev_id": expr("_previous.transaction_id"),
                    f"{prefix}_prev_amount": expr("_previous.amount"),
                    f"{prefix}_gap_micros": micros_between(
                        "_previous.tx_datetime", "tx_datetime"
                    ),
                }
            )
            .drop("_previous")
        )
    return df.drop("_row")
