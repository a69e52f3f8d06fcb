"""The fraud classifier: gradient-boosted trees, fitted on balanced classes."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cache
from threading import Lock

from pyspark.sql import DataFrame

from tillguard.models.boosting import BinnedExamples, fit_trees
from tillguard.models.ensemble import TreeEnsemble
from tillguard.operators.smote import DEFAULT_NEIGHBORS, oversample
from tillguard.operators.stratify import DEFAULT_SEED
from tillguard.schema import LABEL

_preparation: ContextVar[Callable] = ContextVar("preparation")


@dataclass(frozen=True)
class TrainingConfig:
    """Classifier hyperparameters. A depth of 5 allows up to 32 leaves per tree."""

    trees: int = 100
    learning_rate: float = 0.1
    max_depth: int = 5
    min_leaf_rows: int = 20
    bins: int = 255
    balance: bool = True
    neighbors: int = DEFAULT_NEIGHBORS
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class Classifier:
    """Fitted trees, with per-feature gains and the row and fraud counts used in training."""

    trees: list[dict]
    gains: list[float]
    fitted_rows: int
    fitted_frauds: int

    @classmethod
    def fit(cls, training: DataFrame, recipe: TrainingConfig) -> "Classifier":
        """Fit on all of ``training``, balancing if configured. The input should be materialized."""
        examples, fraud_count = _preparation.get(_prepare_examples)(
            training, recipe.balance, recipe.neighbors, recipe.seed, recipe.bins
        )
        trees, gains = fit_trees(
            examples,
            trees=recipe.trees,
            learning_rate=recipe.learning_rate,
            max_depth=recipe.max_depth,
            min_leaf_rows=recipe.min_leaf_rows,
        )
        return cls(trees, gains, examples.size, fraud_count)

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``fraud_probability`` to a DataFrame that has the eleven feature columns."""
        return TreeEnsemble(0, self.trees).score(rows)

    def importances(self) -> list[float]:
        """Return each feature's fraction of the total split gain, in slot order."""
        return [gain / (sum(self.gains) or 1) for gain in self.gains]


@contextmanager
def shared_examples() -> Iterator[None]:
    """Cache balanced, binned examples for fits that share a DataFrame and preprocessing config."""
    lock = Lock()
    cached_prepare = cache(_prepare_examples)

    def prepare(*args: object) -> tuple[BinnedExamples, int]:
        with lock:
            return cached_prepare(*args)

    token = _preparation.set(prepare)
    try:
        yield
    finally:
        _preparation.reset(token)


def _prepare_examples(
    training: DataFrame, balance: bool, neighbors: int, seed: int, bins: int
) -> tuple[BinnedExamples, int]:
    """Return the binned training examples, optionally oversampled, and their fraud count."""
    examples = training
    row_count, legitimate_count, fraud_count = training.selectExpr(
        "count(*)", f"count_if({LABEL} = 0)", f"count_if({LABEL} = 1)"
    ).first()
    if balance:
        examples = oversample(training, neighbors, seed)
        row_count = row_count + abs(legitimate_count - fraud_count)
        fraud_count = max(legitimate_count, fraud_count)
    return BinnedExamples.of(examples, row_count, bins), fraud_count
