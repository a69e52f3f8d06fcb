"""Experiments that evaluate the training configuration. Each one fits several models."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, trunc

from tillguard import settings
from tillguard.models.classifier import Classifier, TrainingConfig, shared_examples
from tillguard.models.training import METRIC_COLUMNS, measure, with_predictions
from tillguard.operators.stratify import (
    DEFAULT_TEST_SHARE,
    stratified_folds,
    stratified_split,
)
from tillguard.schema import FEATURES, LABEL
from tillguard.session import concurrently, create_small_df

QUICK_TRAINING_CONFIG = TrainingConfig(trees=20)

_BACKTEST_SCHEMA = """
    month_start date, train_rows bigint, train_frauds bigint, test_rows bigint, test_frauds bigint,
    tn bigint, fp bigint, fn bigint, tp bigint, precision double, recall double, f1 double
"""


def cross_validate(
    features: DataFrame, folds: int = 5, recipe: TrainingConfig = QUICK_TRAINING_CONFIG
) -> DataFrame:
    """Return out-of-fold predictions. Each fold is held out from both balancing and training."""
    folds_df = stratified_folds(features, folds, recipe.seed)

    def score_fold(fold: int) -> DataFrame:
        classifier = Classifier.fit(folds_df.filter(f"fold <> {fold}"), recipe)
        return with_predictions(
            classifier, folds_df.filter(f"fold = {fold}")
        ).selectExpr(
            "transaction_id",
            LABEL,
            "fold",
            "fraud_probability",
            "int(is_flagged) AS predicted",
        )

    predictions = _run_fits(
        folds_df, *(partial(score_fold, fold) for fold in range(folds))
    )
    return reduce(DataFrame.union, predictions)


def backtest(
    features: DataFrame, months: int = 3, recipe: TrainingConfig = QUICK_TRAINING_CONFIG
) -> DataFrame:
    """For each of the latest months, train on all earlier rows and evaluate on that month.

    Metrics are null when the training data has too few rows of either class to oversample.
    """
    spark = features.sparkSession
    df = features.withColumn("month_start", trunc("tx_date", "month"))
    monthly_counts = sorted(
        df.groupBy("month_start").agg(F.count("*"), F.sum(LABEL)).collect()
    )

    def evaluate_month(month: date, test_rows: int, test_frauds: int) -> tuple:
        train_rows = sum(count for start, count, _ in monthly_counts if start < month)
        train_frauds = sum(
            frauds for start, _, frauds in monthly_counts if start < month
        )
        metrics = [None] * len(METRIC_COLUMNS)
        if min(train_frauds, train_rows - train_frauds) > recipe.neighbors:
            classifier = Classifier.fit(df.filter(col("month_start") < month), recipe)
            test_df = df.filter(col("month_start") == month)
            metrics = measure(classifier, test_df).select(*METRIC_COLUMNS).first()
        return (month, train_rows, train_frauds, test_rows, test_frauds, *metrics)

    results = _run_fits(
        df, *(partial(evaluate_month, *row) for row in monthly_counts[-months:])
    )
    return create_small_df(spark, results, _BACKTEST_SCHEMA)


def compare_balancing(
    features: DataFrame,
    test_share: float = DEFAULT_TEST_SHARE,
    recipe: TrainingConfig = QUICK_TRAINING_CONFIG,
) -> DataFrame:
    """Fit and evaluate with and without class balancing, using the same train/test split."""
    split_df = stratified_split(features, test_share, recipe.seed)

    def evaluate_variant(variant: str, balance: bool) -> DataFrame:
        classifier = Classifier.fit(
            split_df.filter("split = 'train'"), replace(recipe, balance=balance)
        )
        return measure(classifier, split_df.filter("split = 'test'")).selectExpr(
            f"'{variant}' AS variant",
            f"{classifier.fitted_rows}L AS fitted_rows",
            f"{classifier.fitted_frauds}L AS fitted_frauds",
            "*",
        )

    plain_metrics, balanced_metrics = _run_fits(
        split_df,
        partial(evaluate_variant, "plain", balance=False),
        partial(evaluate_variant, "balanced", balance=True),
    )
    return plain_metrics.union(balanced_metrics)


def evaluate_configs(
    training: DataFrame, configs: Sequence[TrainingConfig]
) -> list[Row]:
    """Fit each config on 80% of ``training`` and evaluate it on the remaining 20%."""
    split_df = stratified_split(
        training.drop("split"), DEFAULT_TEST_SHARE, configs[0].seed
    )
    train_df = split_df.filter("split = 'train'")

    def evaluate_config(recipe: TrainingConfig) -> Row:
        classifier = Classifier.fit(train_df, recipe)
        metrics = measure(classifier, split_df.filter("split = 'test'"))
        return metrics.withColumn("fitted_rows", lit(classifier.fitted_rows)).first()

    with shared_examples():
        return _run_fits(
            split_df, *(partial(evaluate_config, config) for config in configs)
        )


def rank_features(spark: SparkSession, classifier: Classifier) -> DataFrame:
    """Rank features by importance, breaking ties by the lower slot index."""
    importances = classifier.importances()
    ranking = sorted(range(len(FEATURES)), key=lambda slot: (-importances[slot], slot))
    return create_small_df(
        spark,
        [
            (FEATURES[slot], slot, importances[slot], rank)
            for rank, slot in enumerate(ranking, start=1)
        ],
        "feature string, slot int, importance double, importance_rank int",
    )


def _run_fits(df: DataFrame, *fits: Callable[[], object]) -> list:
    """Run fits concurrently, unless one saturates the cluster and needs its memory and disk."""
    spark = df.sparkSession
    if df.count() > settings.task_rows(spark) * spark.sparkContext.defaultParallelism:
        return [fit() for fit in fits]
    return concurrently(spark, *fits)
