"""Model monitoring queries over the score log. Failed calls and duplicates are excluded."""

from pyspark.sql import DataFrame, SparkSession

from tillguard.analysis import calibration, thresholds, verdicts
from tillguard.plans.data_folder import table


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, with the total payment amount per cell."""
    return verdicts.compute_confusion_matrix(_load_scores(spark, data_dir))


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 overall and by date, weekday, hour and terminal."""
    return verdicts.compute_segment_metrics(_load_scores(spark, data_dir))


def daily_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 highest-risk customers per day and model."""
    return verdicts.build_review_queue(_load_scores(spark, data_dir))


def compare_logged_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise model agreement on the payments scored by both models."""
    return verdicts.compute_model_agreement(_load_scores(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts and rates for thresholds from 0 to 1, in steps of 0.01."""
    return thresholds.sweep_thresholds(_load_scores(spark, data_dir))


def threshold_for_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the highest thresholds that reach 50, 80, 90 and 95 percent recall, and their cost."""
    return thresholds.find_thresholds_for_recall(_load_scores(spark, data_dir))


def threshold_by_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each model's minimum-cost threshold, assuming a review cost of 5 per payment."""
    return thresholds.find_min_cost_thresholds(_load_scores(spark, data_dir))


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC and average precision for each model."""
    return thresholds.compute_ranking_metrics(_load_scores(spark, data_dir))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed fraud rates by score bin."""
    return calibration.compute_calibration_bins(_load_scores(spark, data_dir))


def recalibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the Platt scaling slope and intercept that calibrate each model's scores."""
    return calibration.fit_platt_scaling(_load_scores(spark, data_dir))


def _load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return verdicts.usable_scores(table(spark, data_dir, "score_log"))
