"""Queries that train and evaluate classifiers on the transaction history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillguard.jobs import models as jobs
from tillguard.jobs.features import build_features
from tillguard.models import experiments
from tillguard.models.store import load_trained
from tillguard.models.training import prepare_features
from tillguard.plans.data_folder import table, table_path
from tillguard.storage.scratch import create_scratch_folder


def train_fraud_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the classifier, returning one row of stage counts and holdout metrics."""
    report = jobs.train(
        spark, table_path(data_dir, "tx_history"), create_scratch_folder(spark, "model")
    )
    return report.drop("test_frauds")


def evaluate_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the metrics recorded at training time with those of the reloaded model."""
    return jobs.evaluate(
        spark, table_path(data_dir, "tx_history"), train_and_save_model(spark, data_dir)
    )


def export_trained_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on a stored feature table and return its exported trees."""
    features_path = create_scratch_folder(spark, "features")
    build_features(spark, table_path(data_dir, "tx_history"), features_path)
    exported_trees = jobs.train_and_export(
        spark, features_path, create_scratch_folder(spark, "trees")
    )
    return exported_trees.drop("tree_id", "model_version")


def tune_fraud_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate four hyperparameter settings on the validation set, and the best on the holdout."""
    return jobs.tune(
        spark, table_path(data_dir, "tx_history"), create_scratch_folder(spark, "model")
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the eleven features by their importance in a newly trained classifier."""
    model = load_trained(spark, train_and_save_model(spark, data_dir))
    return experiments.rank_features(spark, model.classifier)


def out_of_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every transaction's out-of-fold score from five-fold cross-validation."""
    return experiments.cross_validate(_load_features(spark, data_dir))


def time_split_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each of the last three months with a model trained on all earlier data."""
    return experiments.backtest(_load_features(spark, data_dir))


def balancing_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holdout metrics for the same training setup with and without class balancing."""
    return experiments.compare_balancing(_load_features(spark, data_dir))


def retrain_and_promote(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Compare a retrained model with the latest tree model and report which one is published."""
    return jobs.retrain(
        spark,
        input_path=table_path(data_dir, "tx_history"),
        feed_path=table_path(data_dir, "tx_feed"),
        incumbent_path=table_path(data_dir, "model_trees"),
        model_path=create_scratch_folder(spark, "models"),
        cutoff=cutoff,
    )


def train_and_save_model(spark: SparkSession, data_dir: str) -> str:
    """Train a classifier on the history, save it to a scratch folder and return the path."""
    model_path = create_scratch_folder(spark, "model")
    jobs.train(spark, table_path(data_dir, "tx_history"), model_path)
    return model_path


def _load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_features(table(spark, data_dir, "tx_history")).rows
