"""Queries that apply a model to requests and to stored transactions."""

from pyspark.sql import DataFrame, SparkSession

from tillguard.features.table import build_feature_table, build_model_features
from tillguard.jobs import scoring
from tillguard.jobs.models import evaluate_imported
from tillguard.models import diagnostics
from tillguard.models.ensemble import TreeEnsemble
from tillguard.plans.data_folder import table, table_path
from tillguard.plans.training import train_and_save_model
from tillguard.storage.scratch import create_scratch_folder


def score_new_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then score every timestamped request without history."""
    requests_path = table_path(data_dir, "scoring_requests")
    output_path = create_scratch_folder(spark, "verdicts")
    return scoring.score(
        spark, requests_path, train_and_save_model(spark, data_dir), output_path
    )


def score_requests_imported_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every timestamped request without history, using the latest tree model."""
    requests_path = table_path(data_dir, "scoring_requests")
    output_path = create_scratch_folder(spark, "verdicts")
    verdicts = scoring.score(
        spark, requests_path, table_path(data_dir, "model_trees"), output_path
    )
    return verdicts.select("request_id", "model_version", *scoring.VERDICT)


def score_requests_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each distinct, timestamped request using only the history before its timestamp."""
    return scoring.score_with_history(
        spark,
        requests_path=table_path(data_dir, "scoring_requests"),
        input_path=table_path(data_dir, "tx_history"),
        model_path=table_path(data_dir, "model_trees"),
        output_path=create_scratch_folder(spark, "verdicts"),
    )


def rescore_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore every stored transaction with the latest tree model."""
    history_path = table_path(data_dir, "tx_history")
    trees_path = table_path(data_dir, "model_trees")
    return scoring.rescore(
        spark, history_path, trees_path, create_scratch_folder(spark, "scores")
    )


def evaluate_imported_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tree model's confusion counts, precision, recall and F1 on the full history."""
    history_path = table_path(data_dir, "tx_history")
    trees_path = table_path(data_dir, "model_trees")
    return evaluate_imported(spark, history_path, trees_path)


def loss_by_boosting_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tree model's loss and confusion counts after every boosting round."""
    trees, history = (
        table(spark, data_dir, name) for name in ("model_trees", "tx_history")
    )
    return diagnostics.for_all_versions(
        diagnostics.trace_boosting, build_model_features(history), trees
    )


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the latest tree model degrades when each feature in turn is set to zero."""
    model = TreeEnsemble.newest(table(spark, data_dir, "model_trees"))
    return diagnostics.ablate_features(
        build_model_features(table(spark, data_dir, "tx_history")), model
    )


def explain_flagged_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction the latest tree model flags, with the main reason for the flag."""
    model = TreeEnsemble.newest(table(spark, data_dir, "model_trees"))
    return diagnostics.explain_flags(
        build_model_features(table(spark, data_dir, "tx_history")), model
    )


def cold_start_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest tree model's predictions with and without history."""
    model = TreeEnsemble.newest(table(spark, data_dir, "model_trees"))
    history = table(spark, data_dir, "tx_history").drop("batch_date")
    return diagnostics.compare_cold_start(build_feature_table(history).rows, model)
