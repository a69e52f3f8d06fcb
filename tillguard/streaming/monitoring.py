"""A streaming job that tracks model quality as scored payments are logged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, to_date
from pyspark.sql.streaming import StreamingQuery

from tillguard.analysis.verdicts import SCORE_KEY, usable_scores
from tillguard.functions.metrics import (
    confusion_counts,
    classification_metrics,
    sum_confusion_counts,
)
from tillguard.schema import LABEL, SCORE_LOG
from tillguard.storage.layouts import partition_by_month
from tillguard.streaming.batches import MicroBatch, read_inbox_stream, for_each_batch

_WINDOW_KEY = ["model_name", "window_start"]


def follow_metrics(
    spark: SparkSession,
    inbox: str,
    output_path: str,
    window_days: int = 7,
    every_seconds: int | None = None,
) -> StreamingQuery:
    """Maintain the ``metrics`` table per model over sliding windows that start every midnight.

    Each score is counted exactly once, no matter how late it or its duplicates arrive.
    """

    def update_metrics(batch: MicroBatch) -> None:
        scores = usable_scores(batch.rows).select(
            *SCORE_KEY, "tx_datetime", LABEL, "is_flagged"
        )
        new_scores = batch.unseen(scores, "counted", SCORE_KEY)
        counts = _compute_window_counts(new_scores, window_days)
        if (metrics_table := batch.table("metrics")).exists():
            existing_metrics = metrics_table.read().join(
                counts, _WINDOW_KEY, "left_semi"
            )
            counts = counts.union(existing_metrics.select(*counts.columns))
        totals = counts.groupBy(*_WINDOW_KEY).agg(*sum_confusion_counts())
        # Mark scores as counted last, so a retried batch identifies the same scores as new.
        batch.upsert(
            "metrics", totals.withColumns(classification_metrics()), _WINDOW_KEY
        )
        batch.append(
            "counted",
            new_scores.select(*SCORE_KEY, "tx_datetime"),
            partition_by_month(),
        )

    return for_each_batch(
        read_inbox_stream(spark, inbox, SCORE_LOG),
        update_metrics,
        output_path,
        every_seconds,
    )


def _compute_window_counts(scores: DataFrame, window_days: int) -> DataFrame:
    """Compute daily confusion counts per model, exploded into every window containing the day."""
    window_start_expr = (
        f"explode(sequence(date_sub(tx_date, {window_days - 1}), tx_date))"
    )
    return (
        scores.groupBy("model_name", to_date("tx_datetime").alias("tx_date"))
        .agg(*confusion_counts())
        .withColumn("window_start", expr(window_start_expr))
        .drop("tx_date")
    )
