"""Boosted tree ensembles, including externally trained ones, stored as one table row per tree."""

from collections.abc import Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import arrow_udf, col

from tillguard.errors import ModelNotFoundError
from tillguard.functions.metrics import sigmoid
from tillguard.models.leaves import LeafTables
from tillguard.schema import FEATURES

_TREES_PER_GROUP = 4096
_TREES_PER_TABLE = 128
_ROWS_PER_BLOCK = 512


class TreeEnsemble:
    """A single model version. A row's margin is the sum of its leaf values across all trees."""

    def __init__(self, version: int, trees: Sequence[dict]):
        self.version = version
        self.trees = list(trees)
        self._tables = [
            LeafTables(batch) for batch in batched(self.trees, _TREES_PER_TABLE)
        ]

    @classmethod
    def in_groups(cls, trees: DataFrame) -> Iterator[list["TreeEnsemble"]]:
        """Yield all models in the table, oldest first, in batches of a few thousand trees."""
        versions, buffered_trees = [], 0
        for version, num_trees in _version_sizes(trees):
            if versions and buffered_trees + num_trees > _TREES_PER_GROUP:
                yield cls._fetch(trees, versions)
                versions, buffered_trees = [], 0
            versions.append(version)
            buffered_trees += num_trees
        yield cls._fetch(trees, versions)

    @classmethod
    def newest(cls, trees: DataFrame) -> "TreeEnsemble":
        return cls._fetch(trees, [_version_sizes(trees)[-1].model_version])[0]

    @classmethod
    def _fetch(cls, trees: DataFrame, versions: list[int]) -> list["TreeEnsemble"]:
        rows = trees.filter(
            col("model_version").between(versions[0], versions[-1])
        ).toArrow()
        rows = sorted(
            rows.to_pylist(), key=itemgetter("model_version", "tree_index", "tree_id")
        )
        return [
            cls(version, group)
            for version, group in groupby(rows, itemgetter("model_version"))
        ]

    def leaf_values(self, features: np.ndarray) -> np.ndarray:
        """Return each tree's contribution to each row's margin, in tree order."""
        return np.hstack([table.leaf_values(features) for table in self._tables])

    def margins(self, features: np.ndarray) -> np.ndarray:
        return self.leaf_values(features).sum(axis=1)

    def margins_without_each(self, features: np.ndarray) -> np.ndarray:
        """Return each row's baseline margin, then its margin with each feature set to 0 in turn."""
        is_zeroed = np.eye(len(FEATURES) + 1, len(FEATURES), k=-1, dtype=bool)
        return np.column_stack(
            [self.margins(np.where(mask, 0, features)) for mask in is_zeroed]
        )

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``fraud_probability`` to a DataFrame that has the eleven feature columns."""

        @arrow_udf("double")
        def margin(*columns: pa.Array) -> pa.Array:
            return pa.array(
                np.hstack([self.margins(block) for block in feature_blocks(columns)])
            )

        return rows.withColumn("fraud_probability", sigmoid(margin(*FEATURES)))


def feature_blocks(columns: Sequence[pa.Array]) -> Iterator[np.ndarray]:
    """Convert Arrow columns to NumPy matrices small enough to process within the CPU cache."""
    matrix = np.column_stack([np.asarray(column, float) for column in columns])
    yield from np.array_split(matrix, len(matrix) // _ROWS_PER_BLOCK + 1)


def _version_sizes(trees: DataFrame) -> list[Row]:
    if tree_counts := sorted(trees.groupBy("model_version").count().collect()):
        return tree_counts
    raise ModelNotFoundError("The model table holds no trees.")
