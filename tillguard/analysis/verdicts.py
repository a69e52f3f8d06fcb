"""Evaluate logged scores at a fixed threshold. All reports take the output of ``usable_scores``."""

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, expr, row_number, to_date

from tillguard.functions.metrics import (
    DEFAULT_THRESHOLD,
    confusion_counts,
    is_flagged,
    classification_metrics,
)
from tillguard.functions.times import calendar_fields
from tillguard.functions.values import binary_label, finite_or_null
from tillguard.schema import LABEL

SCORE_KEY = ("model_name", "transaction_id")

_SEGMENTS = {
    "date": "tx_date",
    "weekday": "tx_day_of_week",
    "hour": "tx_hour_of_day",
    "terminal": "terminal_id",
}


def usable_scores(
    score_log: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Drop failed scoring calls and duplicates, normalize the label to 0/1 and add ``is_flagged``."""
    return (
        score_log.filter("score BETWEEN 0 AND 1")
        .dropDuplicates(SCORE_KEY)
        .withColumns(
            {LABEL: binary_label(), "is_flagged": is_flagged("score", threshold)}
        )
    )


def compute_confusion_matrix(scores: DataFrame) -> DataFrame:
    """Compute the transaction count and total amount of all four confusion matrix cells per model."""
    cells = []
    for actual, predicted in product((0, 1), repeat=2):
        cell_filter = (
            f"FILTER (WHERE {LABEL} = {actual} AND int(is_flagged) = {predicted})"
        )
        cells.append(
            f"struct({actual} AS actual, {predicted} AS predicted, "
            f"count(*) {cell_filter} AS transactions, "
            f"coalesce(sum(tx_amount) {cell_filter}, 0) AS total_amount)"
        )
    return (
        scores.withColumn("tx_amount", finite_or_null("tx_amount"))
        .groupBy("model_name")
        .agg(expr(f"array({', '.join(cells)}) AS cells"))
        .selectExpr("model_name", "inline(cells)")
    )


def compute_segment_metrics(scores: DataFrame) -> DataFrame:
    """Compute model metrics overall and by date, weekday, hour and terminal in one aggregation."""
    cases = " ".join(
        f"WHEN grouping({name}) = 0 THEN '{kind}'" for kind, name in _SEGMENTS.items()
    )
    segment_values = ", ".join(f"string({name})" for name in _SEGMENTS.values())
    grouping_sets = [
        ["model_name"],
        *(["model_name", name] for name in _SEGMENTS.values()),
    ]
    return (
        scores.withColumns(calendar_fields())
        .groupingSets(grouping_sets, "model_name", *_SEGMENTS.values())
        .agg(expr(f"CASE {cases} ELSE 'all' END AS segment_kind"), *confusion_counts())
        .selectExpr(
            "model_name",
            "segment_kind",
            f"coalesce({segment_values}, IF(segment_kind = 'all', 'all', 'unknown')) AS segment",
            "tn",
            "fp",
            "fn",
            "tp",
        )
        .withColumns(classification_metrics())
    )


def build_review_queue(scores: DataFrame, length: int = 25) -> DataFrame:
    """Return the top ``length`` customers per model and day, ranked by their highest score.

    Spark applies the limit in every task before the last shuffle, so a full day of rows is never
    shuffled to one partition.
    """
    partition_columns = ("model_name", "tx_date")
    other_columns = "* EXCEPT (model_name, tx_date)"
    window = Window.partitionBy(*partition_columns).orderBy(
        desc("top_score"), "customer_id"
    )
    return (
        scores.filter("customer_id IS NOT NULL")
        .groupBy("model_name", to_date("tx_datetime").alias("tx_date"), "customer_id")
        .agg(
            expr("max(score) AS top_score"),
            expr(
                "min_by(transaction_id, struct(-score, transaction_id)) AS top_transaction_id"
            ),
            expr("count_if(is_flagged) AS flagged_rows"),
            expr(f"bool_or({LABEL} = 1) AS had_fraud"),
        )
        .select(
            *partition_columns,
            row_number().over(window).alias("queue_rank"),
            expr(other_columns),
        )
        .filter(col("queue_rank") <= length)
    )


def compute_model_agreement(scores: DataFrame) -> DataFrame:
    """Compute pairwise model agreement per class on the transactions that both models scored."""
    model_scores_sql = (
        f"sort_array(collect_list(struct(model_name, score, is_flagged, {LABEL})))"
    )
    return (
        scores.groupBy("transaction_id")
        .agg(expr(f"{model_scores_sql} AS logged"))
        .selectExpr("logged", "posexplode(logged) AS (place, a)")
        .selectExpr("a", "explode(slice(logged, place + 2, size(logged))) AS b")
        .groupBy(
            expr("a.model_name AS model_a"),
            expr("b.model_name AS model_b"),
            expr(f"a.{LABEL} AS actual"),
        )
        .agg(
            expr("count_if(a.is_flagged AND b.is_flagged) AS both_flagged"),
            expr("count_if(a.is_flagged AND NOT b.is_flagged) AS only_a"),
            expr("count_if(NOT a.is_flagged AND b.is_flagged) AS only_b"),
            expr("count_if(NOT a.is_flagged AND NOT b.is_flagged) AS neither"),
            expr("avg(abs(a.score - b.score)) AS mean_abs_difference"),
        )
    )
