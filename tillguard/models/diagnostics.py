"""Evaluate fitted tree models and their variants in a single pass over the feature table."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_min, arrow_udf, expr, get, lit, when

from tillguard.features.requests import with_cold_start_features
from tillguard.functions.metrics import (
    CONFUSION_CELLS,
    classification_metrics,
    sigmoid,
    sum_confusion_counts,
)
from tillguard.models.ensemble import TreeEnsemble, feature_blocks
from tillguard.models.training import Model, with_predictions
from tillguard.schema import FEATURES, LABEL
from tillguard.storage.scratch import materialize, stage_table


def for_all_versions(
    evaluate: Callable[[DataFrame, Sequence[TreeEnsemble]], DataFrame],
    features: DataFrame,
    trees: DataFrame,
) -> DataFrame:
    """Run ``compare_versions`` or ``trace_boosting`` in batches over a tree table of any size."""
    groups = TreeEnsemble.in_groups(trees)
    first_groups = list(islice(groups, 2))
    if len(first_groups) == 1:
        return evaluate(features, first_groups[0])
    features = stage_table(features)
    results = (
        materialize(evaluate(features, models))
        for models in chain(first_groups, groups)
    )
    return reduce(DataFrame.union, results)


def compare_versions(features: DataFrame, models: Sequence[TreeEnsemble]) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 for each model version."""

    def compute_margins(block: np.ndarray) -> np.ndarray:
        return np.column_stack([model.margins(block) for model in models])

    versions = pa.array([model.version for model in models], pa.int32())
    metrics = _aggregate_metrics(
        features, compute_margins, pa.table({"model_version": versions})
    )
    return metrics.drop("log_loss").withColumns(classification_metrics())


def trace_boosting(features: DataFrame, models: Sequence[TreeEnsemble]) -> DataFrame:
    """Compute log loss and confusion counts per boosting round, to help choose the tree count."""

    def compute_margins(block: np.ndarray) -> np.ndarray:
        return np.hstack([model.leaf_values(block).cumsum(axis=1) for model in models])

    stages = [
        (model.version, index + 1)
        for model in models
        for index in range(len(model.trees))
    ]
    versions, trees_used = (
        pa.array(column, pa.int32()) for column in zip(*stages, strict=True)
    )
    variants = pa.table({"model_version": versions, "trees_used": trees_used})
    return _aggregate_metrics(features, compute_margins, variants)


def ablate_features(features: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Evaluate the model with each feature set to 0 in turn; the 'none' row is the baseline."""
    variants = pa.table({"feature": ["none", *FEATURES]})
    metrics = _aggregate_metrics(features, model.margins_without_each, variants)
    ratios = classification_metrics()
    return metrics.withColumns(ratios).select(
        "feature", *CONFUSION_CELLS, *ratios, "log_loss"
    )


def explain_flags(features: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Return the flagged rows, each with the feature that contributes most to its prediction.

    ``main_reason`` is the feature that lowers the probability most when set to 0, and
    ``probability_without`` is the resulting probability. Both are null if no single feature
    lowers it.
    """

    @arrow_udf("array<double>")
    def margins(*columns: pa.Array) -> pa.Array:
        ablated_margins = np.vstack(
            [model.margins_without_each(block) for block in feature_blocks(columns)]
        )
        return pa.array(list(ablated_margins), pa.list_(pa.float64()))

    slot = expr("int(array_position(margins, array_min(margins))) - 2")
    return (
        with_predictions(model, features)
        .filter("is_flagged")
        .withColumn("margins", margins(*FEATURES))
        .select(
            "transaction_id",
            "tx_date",
            "fraud_probability",
            get(lit(list(FEATURES)), slot).alias("main_reason"),
            when(slot >= 0, sigmoid(array_min("margins"))).alias("probability_without"),
        )
    )


def compare_cold_start(features: DataFrame, model: Model) -> DataFrame:
    """Compare predictions before and after replacing history and encoded IDs with placeholders.

    ``features`` must still include the customer and terminal IDs.
    """

    def score_with_prefix(df: DataFrame, prefix: str) -> DataFrame:
        return with_predictions(model, df).withColumnsRenamed(
            {
                "fraud_probability": f"{prefix}_probability",
                "is_flagged": f"{prefix}_flagged",
            }
        )

    return (
        score_with_prefix(
            with_cold_start_features(score_with_prefix(features, "full")), "cold"
        )
        .groupBy(LABEL, "full_flagged", "cold_flagged")
        .agg(
            expr("count(*) AS transactions"),
            expr("avg(full_probability) AS mean_full_probability"),
            expr("avg(cold_probability) AS mean_cold_probability"),
        )
    )


def _aggregate_metrics(
    features: DataFrame,
    compute_margins: Callable[[np.ndarray], np.ndarray],
    variants: pa.Table,
) -> DataFrame:
    """Compute mean log loss and confusion counts for each row of ``variants``.

    ``compute_margins`` must return one column per variant. Each task pre-aggregates its partition,
    so only one row per task and variant is shuffled.
    """

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        confusion = np.zeros((2, 2, len(variants)), np.int64)
        loss = np.zeros(len(variants))
        for batch in batches:
            for block in feature_blocks(batch.columns):
                margins = compute_margins(block[:, :-1])
                labels = block[:, -1]
                for label, sign in enumerate((1, -1)):
                    class_margins = margins[labels == label]
                    flagged_counts = (class_margins > 0).sum(axis=0)
                    confusion[label] += [
                        len(class_margins) - flagged_counts,
                        flagged_counts,
                    ]
                    loss += np.logaddexp(0, sign * class_margins).sum(axis=0)
        columns = [
            *variants.columns,
            *confusion.reshape(len(CONFUSION_CELLS), -1),
            loss,
        ]
        yield from pa.table(
            columns, [*variants.column_names, *CONFUSION_CELLS, "loss"]
        ).to_batches()

    # Aggregating empty input provides the schema, and a row per variant even if the table is empty.
    zero_counts = features.sparkSession.createDataFrame(
        pa.Table.from_batches(aggregate_partition([]))
    )
    log_loss = expr("try_divide(sum(loss), sum(tn + fp + fn + tp)) AS log_loss")
    return (
        features.select(*FEATURES, LABEL)
        .mapInArrow(aggregate_partition, zero_counts.schema)
        .union(zero_counts)
        .groupBy(*variants.column_names)
        .agg(log_loss, *sum_confusion_counts())
    )
