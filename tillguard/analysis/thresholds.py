"""Evaluate logged scores across thresholds. All reports take the output of ``usable_scores``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, rint

from tillguard.functions.metrics import classification_metrics
from tillguard.functions.values import finite_or_null, zero_if_null
from tillguard.operators.joins import lookup
from tillguard.operators.scan import running_totals
from tillguard.schema import LABEL
from tillguard.storage.scratch import materialize

DEFAULT_REVIEW_COST = 5.0

_CLASS_COUNTS = (
    f"count_if({LABEL} = 1) AS frauds",
    f"count_if({LABEL} = 0) AS legitimate",
)


def sweep_thresholds(scores: DataFrame) -> DataFrame:
    """Compute each model's confusion counts and metrics at every threshold from 0 to 100 percent."""
    num_exceeded_sql = "int(rint(score * 100)) + int(score > rint(score * 100) / 100)"
    return (
        scores.groupBy("model_name", expr(f"{num_exceeded_sql} AS exceeded"))
        .agg(*map(expr, _CLASS_COUNTS))
        .withColumn("threshold_pct", expr("explode(sequence(0, 100))"))
        .groupBy("model_name", "threshold_pct")
        .agg(
            expr("sum(IF(threshold_pct < exceeded, 0, legitimate)) AS tn"),
            expr("sum(IF(threshold_pct < exceeded, legitimate, 0)) AS fp"),
            expr("sum(IF(threshold_pct < exceeded, 0, frauds)) AS fn"),
            expr("sum(IF(threshold_pct < exceeded, frauds, 0)) AS tp"),
        )
        .withColumns(classification_metrics())
    )


def find_thresholds_for_recall(
    scores: DataFrame, targets: Sequence[int] = (50, 80, 90, 95)
) -> DataFrame:
    """Find each model's highest cutoff that meets each recall target, given in percent."""
    counts = _count_by_score(scores)
    fraud_totals = counts.groupBy("model_name").agg(expr("sum(frauds) AS all_frauds"))
    curve = _with_cumulative_counts(counts).filter("frauds > 0")
    metrics = classification_metrics()
    return (
        lookup(curve, fraud_totals, ["model_name"], spread_by="score", outline=counts)
        .withColumn("target_pct", explode(lit(list(targets))))
        .filter("100 * tp >= target_pct * all_frauds")
        .groupBy("model_name", "target_pct")
        .agg(
            expr("max(score) AS cutoff"),
            expr("min(tp) AS tp"),
            expr("min(fp) AS fp"),
            expr("max(all_frauds - tp) AS fn"),
        )
        .withColumns({name: metrics[name] for name in ("precision", "recall")})
    )


def find_min_cost_thresholds(
    scores: DataFrame, review_cost: float = DEFAULT_REVIEW_COST
) -> DataFrame:
    """Find each model's cutoff that minimizes the total cost of reviews and missed frauds.

    Each row at or above the cutoff costs ``review_cost``, and each fraud below it costs its amount.
    Ties go to the higher cutoff. The cutoff is null if flagging nothing is cheapest.
    """
    # Sum whole cents so totals are exact in any order and floating-point error cannot break ties.
    fraud_cents = F.sum(
        zero_if_null(rint(finite_or_null("tx_amount") * 100)) * col(LABEL)
    )
    score_totals = materialize(
        scores.groupBy("model_name", "score").agg(
            expr("count(*) AS payments"), fraud_cents.alias("fraud_cents")
        )
    )
    cumulative_columns = {"reviews": "payments", "caught_cents": "fraud_cents"}
    savings_sql = f"caught_cents - reviews * rint({review_cost}D * 100)"
    return (
        running_totals(
            score_totals, ["model_name"], ["score"], cumulative_columns, backward=True
        )
        .withColumn(
            "option",
            expr(f"struct({savings_sql} AS saved, score, reviews, caught_cents)"),
        )
        .groupBy("model_name")
        .agg(
            expr("max(option) FILTER (WHERE option.saved > 0) AS best"),
            expr("sum(fraud_cents) AS all_cents"),
        )
        .selectExpr(
            "model_name",
            "best.score AS cutoff",
            "coalesce(best.reviews, 0) AS reviews",
            "(all_cents - coalesce(best.caught_cents, 0)) / 100 AS missed_amount",
            "(all_cents - coalesce(best.saved, 0)) / 100 AS total_cost",
        )
    )


def compute_ranking_metrics(scores: DataFrame) -> DataFrame:
    """Compute each model's exact ROC AUC and average precision, without binning."""
    concordant_pairs = "sum(legitimate * (tp - frauds / 2))"
    total_pairs = "double(sum(frauds)) * sum(legitimate)"
    return (
        _with_cumulative_counts(_count_by_score(scores))
        .groupBy("model_name")
        .agg(
            expr("sum(frauds + legitimate) AS transactions"),
            expr("sum(frauds) AS frauds"),
            expr(f"try_divide({concordant_pairs}, {total_pairs}) AS roc_auc"),
            expr(
                "try_divide(sum(frauds * (tp / (tp + fp))), sum(frauds)) AS average_precision"
            ),
        )
    )


def _count_by_score(scores: DataFrame) -> DataFrame:
    return materialize(
        scores.groupBy("model_name", "score").agg(*map(expr, _CLASS_COUNTS))
    )


def _with_cumulative_counts(counts: DataFrame) -> DataFrame:
    """Add ``tp`` and ``fp``: the counts of fraud and legitimate rows at or above each score."""
    cumulative_columns = {"tp": "frauds", "fp": "legitimate"}
    return running_totals(
        counts, ["model_name"], ["score"], cumulative_columns, backward=True
    )
