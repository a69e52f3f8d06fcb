"""Predictions, confusion matrix counts and classification metrics. Fraud is the positive class."""

from pyspark.sql import Column
from pyspark.sql.functions import col, exp, expr

from tillguard.schema import LABEL

DEFAULT_THRESHOLD = 0.5
CONFUSION_CELLS = ("tn", "fp", "fn", "tp")


def is_flagged(probability_col: str, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """Return true where the probability is strictly above the threshold."""
    return col(probability_col) > threshold


def confusion_counts() -> list[Column]:
    """Return confusion matrix aggregates over the binary label and the ``is_flagged`` column."""
    return [
        expr(f"count_if({LABEL} = 0 AND NOT is_flagged) AS tn"),
        expr(f"count_if({LABEL} = 0 AND is_flagged) AS fp"),
        expr(f"count_if({LABEL} = 1 AND NOT is_flagged) AS fn"),
        expr(f"count_if({LABEL} = 1 AND is_flagged) AS tp"),
    ]


def sum_confusion_counts() -> list[Column]:
    """Return aggregates that sum partial confusion matrix counts."""
    return [expr(f"sum({cell}) AS {cell}") for cell in CONFUSION_CELLS]


def classification_metrics() -> dict[str, Column]:
    """Compute precision, recall and F1 from the ``tp``, ``fp`` and ``fn`` columns; 0/0 gives 0."""
    return {
        "precision": expr("coalesce(try_divide(tp, tp + fp), 0)"),
        "recall": expr("coalesce(try_divide(tp, tp + fn), 0)"),
        "f1": expr("coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0)"),
    }


def sigmoid(margin: Column) -> Column:
    """Convert a log-odds margin to a probability."""
    return 1 / (1 + exp(-margin))
