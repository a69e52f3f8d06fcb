"""Train a classifier and evaluate it on a holdout set."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillguard.features.id_codes import IdCodes
from tillguard.features.table import (
    FEATURE_TABLE_COLUMNS,
    FeatureTable,
    build_feature_table,
)
from tillguard.functions.metrics import (
    DEFAULT_THRESHOLD,
    confusion_counts,
    is_flagged,
    classification_metrics,
)
from tillguard.models.classifier import Classifier, TrainingConfig
from tillguard.models.ensemble import TreeEnsemble
from tillguard.operators.narrow_rows import batches_by_count
from tillguard.schema import KEY_IDS, LABEL, TRANSACTIONS
from tillguard.storage.scratch import stage_table

Model = Classifier | TreeEnsemble

METRIC_COLUMNS = ("tn", "fp", "fn", "tp", "precision", "recall", "f1")


@dataclass(frozen=True)
class TrainedModel:
    """A fitted classifier and the artifacts needed for scoring and auditing.

    ``holdout`` holds the ids of the test rows. ``report`` is a single row with the row and fraud
    counts of each stage and the holdout metrics.
    """

    classifier: Classifier
    codes: IdCodes
    holdout: DataFrame
    report: DataFrame


def prepare_features(transactions: DataFrame) -> FeatureTable:
    """Build the feature table and materialize it, since training reads it many times."""
    table = build_feature_table(transactions.select(*TRANSACTIONS.names))
    features = table.rows.select(*FEATURE_TABLE_COLUMNS, *KEY_IDS.names)
    with batches_by_count(features):
        return FeatureTable(stage_table(features), table.codes)


def train_on_split(
    rows: DataFrame, codes: IdCodes, recipe: TrainingConfig
) -> TrainedModel:
    """Fit on the 'train' split and evaluate on 'test'. Only the training rows are balanced."""
    train_df = rows.filter("split = 'train'")
    test_df = rows.filter("split = 'test'")
    classifier = Classifier.fit(train_df, recipe)
    train_rows, train_frauds = train_df.selectExpr(
        "count(*)", f"count_if({LABEL} = 1)"
    ).first()
    report = measure(classifier, test_df).selectExpr(
        f"test_rows + {train_rows} AS loaded_rows",
        f"{train_rows}L AS train_rows",
        "test_rows",
        f"{train_frauds}L AS train_frauds",
        "test_frauds",
        f"{classifier.fitted_rows}L AS balanced_rows",
        f"{classifier.fitted_frauds}L AS balanced_frauds",
        *METRIC_COLUMNS,
    )
    return TrainedModel(classifier, codes, test_df.select("transaction_id"), report)


def with_predictions(
    model: Model, rows: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add ``fraud_probability`` and ``is_flagged`` to rows that have the eleven features."""
    return model.score(rows).withColumn(
        "is_flagged", is_flagged("fraud_probability", threshold)
    )


def measure(
    model: Model, test_df: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return one row: ``test_rows``, ``test_frauds``, confusion counts, precision, recall, F1."""
    totals = [
        expr("count(*) AS test_rows"),
        expr(f"count_if({LABEL} = 1) AS test_frauds"),
    ]
    counts = with_predictions(model, test_df, threshold).agg(
        *totals, *confusion_counts()
    )
    return counts.withColumns(classification_metrics())
