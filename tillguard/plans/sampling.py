"""Queries that split and balance the training data."""

from pyspark.sql import DataFrame, SparkSession

from tillguard.features.table import build_model_features
from tillguard.functions.values import binary_label
from tillguard.models.training import prepare_features
from tillguard.operators import stratify
from tillguard.operators.neighbors import nearest_neighbors
from tillguard.operators.smote import DEFAULT_NEIGHBORS, Minority, oversample
from tillguard.plans.data_folder import table
from tillguard.schema import FEATURES, LABEL
from tillguard.session import concurrently
from tillguard.storage.scratch import materialize


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 80/20 split of the transactions, with exact sizes per class."""
    history = table(spark, data_dir, "tx_history")
    return stratify.stratified_split(
        history.select("transaction_id", binary_label().alias(LABEL))
    )


def minority_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each minority row's five nearest minority-class neighbors in feature space."""
    return nearest_neighbors(
        _minority_rows(spark, data_dir), FEATURES, DEFAULT_NEIGHBORS
    )


def approx_minority_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each minority row's five nearest minority neighbors with at least 90% recall."""
    minority_df = _minority_rows(spark, data_dir)
    return nearest_neighbors(
        minority_df, FEATURES, DEFAULT_NEIGHBORS, allowed_misses=0.1
    )


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add synthetic minority rows to the feature table until the classes are balanced."""
    return oversample(prepare_features(table(spark, data_dir, "tx_history")).rows)


def _minority_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    history = table(spark, data_dir, "tx_history").withColumn(LABEL, binary_label())
    features, minority = concurrently(
        spark, lambda: build_model_features(history), lambda: Minority.of(history)
    )
    return materialize(features.filter(f"{LABEL} = {minority.label}"))
