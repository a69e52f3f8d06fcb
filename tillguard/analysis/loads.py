"""Ingestion reports: batch volumes, data quality and id cardinality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, datediff, expr, hll_sketch_agg, lit, to_date

from tillguard.features.keys import CUSTOMER, KEY_KINDS, TERMINAL, value_for_kind
from tillguard.functions.values import finite_or_null

_PAYMENT_KEY = ("tx_datetime", "customer_id", "terminal_id", "tx_amount")

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def compute_batch_totals(batches: DataFrame) -> DataFrame:
    """Count rows, distinct transactions, frauds and unlabelled rows, and sum amounts, per batch."""
    return batches.groupBy("batch_date").agg(
        expr("count(*) AS loaded_rows"),
        expr("count(DISTINCT transaction_id) AS distinct_transactions"),
        expr("count_if(tx_fraud = 1) AS frauds"),
        expr("count_if(tx_fraud IS NULL) AS unlabelled_rows"),
        coalesce(F.sum(finite_or_null("tx_amount")), lit(0.0)).alias("total_amount"),
    )


def compute_batch_quality(batches: DataFrame) -> DataFrame:
    """Count missing values, late-arriving rows and duplicate payments in each batch.

    Among rows with the same payment key, all but the one with the smallest id are duplicates.
    Counting the originals needs only aggregations, so it scales to any number of duplicates.
    """
    normalized = batches.withColumns(
        {
            "tx_amount": finite_or_null("tx_amount"),
            "days_late": datediff("batch_date", "tx_datetime"),
        }
    )
    original_counts = (
        normalized.groupBy(*_PAYMENT_KEY)
        .agg(expr("min_by(batch_date, transaction_id) AS batch_date"))
        .groupBy("batch_date")
        .agg(expr("count(*) AS original_rows"))
    )
    return (
        normalized.groupBy("batch_date")
        .agg(
            expr("count(*) AS loaded_rows"),
            expr("count_if(tx_fraud = 1) AS frauds"),
            expr("count_if(tx_fraud IS NULL) AS missing_labels"),
            expr("count_if(customer_id IS NULL) AS missing_customers"),
            expr("count_if(terminal_id IS NULL) AS missing_terminals"),
            expr("count_if(tx_amount IS NULL) AS missing_amounts"),
            expr("count_if(days_late > 0) AS late_rows"),
            expr("greatest(max(days_late), 0) AS max_days_late"),
        )
        .join(original_counts, "batch_date", "left")
        .withColumn("repeated_rows", expr("loaded_rows - coalesce(original_rows, 0)"))
        .drop("original_rows")
    )


def estimate_distinct_ids(transactions: DataFrame) -> DataFrame:
    """Estimate distinct ids for each date, both over the feature lookback window and cumulatively.

    The table is pre-aggregated to one HLL sketch per day and key kind, and only those are merged.
    """
    daily_sketches = transactions.groupBy(to_date("tx_datetime").alias("tx_date")).agg(
        expr("count(*) AS transactions"),
        *(
            hll_sketch_agg(kind.id_column, _SKETCH_BITS).alias(kind.name)
            for kind in KEY_KINDS
        ),
    )

    def cardinality_sql(lookback_days: int | str) -> str:
        return (
            "hll_sketch_estimate(hll_union_agg(sketch, true) OVER (PARTITION BY key_kind "
            f"ORDER BY unix_date(tx_date) RANGE BETWEEN {lookback_days} PRECEDING AND CURRENT ROW))"
        )

    return (
        daily_sketches.unpivot(["tx_date", "transactions"], None, "key_kind", "sketch")
        .selectExpr(
            "*",
            f"{cardinality_sql('UNBOUNDED')} AS so_far",
            *(
                f"{cardinality_sql(kind.reach.days - 1)} AS {kind.name}_reach"
                for kind in KEY_KINDS
            ),
        )
        .groupBy("tx_date", "transactions")
        .agg(
            value_for_kind(CUSTOMER, "customer_reach", "customers_7d"),
            value_for_kind(TERMINAL, "terminal_reach", "terminals_28d"),
            value_for_kind(CUSTOMER, "so_far", "customers_so_far"),
            value_for_kind(TERMINAL, "so_far", "terminals_so_far"),
        )
    )
