"""Queries that profile the transaction history: batch loads, features and fraud patterns."""

from pyspark.sql import DataFrame, SparkSession

from tillguard.analysis import feature_stats, fraud_patterns, loads
from tillguard.features.table import build_model_features, build_unencoded_features
from tillguard.plans.data_folder import table


def batch_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, frauds, missing values, late-arriving rows and duplicate payments per batch."""
    return loads.compute_batch_quality(table(spark, data_dir, "tx_history"))


def approx_id_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily active and cumulative distinct counts of customers and terminals."""
    return loads.estimate_distinct_ids(table(spark, data_dir, "tx_history"))


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each feature's range, mean, dispersion and zero values by class."""
    return feature_stats.profile_features(_load_features(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of each feature by class."""
    return feature_stats.compute_quantiles(_load_features(spark, data_dir))


def fraud_rate_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate for each value of the discrete features, and for large amounts."""
    return feature_stats.compute_fraud_rates(
        build_unencoded_features(table(spark, data_dir, "tx_history"))
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's monthly distribution drift, using the first month as the baseline."""
    return feature_stats.compute_drift(_load_features(spark, data_dir))


def terminal_fraud_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fraud episodes at each terminal, with the amounts and customers involved."""
    return fraud_patterns.find_terminal_fraud_episodes(
        table(spark, data_dir, "tx_history")
    )


def label_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each month's frauds reported within 1, 3, 7, 14, 28 and 56 days."""
    history_df, reports_df = (
        table(spark, data_dir, name) for name in ("tx_history", "fraud_reports")
    )
    return fraud_patterns.compute_reporting_delays(history_df, reports_df)


def linked_fraud_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each fraud to a case: a connected component of shared customers and terminals."""
    return fraud_patterns.group_linked_frauds(table(spark, data_dir, "tx_history"))


def _load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_model_features(table(spark, data_dir, "tx_history"))
