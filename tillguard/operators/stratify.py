"""Seeded stratified splits with exact per-class sizes, without sorting or shuffling the table.

Rows in each class are ordered by a seeded hash of the row id. A few histogram passes locate the
hash value at each split boundary, after which a row's split depends only on its id and label. The
hash is collision-free for 64-bit ids, so the sizes are exact.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, shiftleft, shiftright, when

from tillguard.schema import LABEL

DEFAULT_SEED = 42
DEFAULT_TEST_SHARE = 0.2

_HASH_BITS = 64
_BITS_PER_PASS = 12

ClassSizes = Mapping[int, int]


def stratified_split(
    df: DataFrame,
    test_share: float = DEFAULT_TEST_SHARE,
    seed: int = DEFAULT_SEED,
    row_id: str = "transaction_id",
) -> DataFrame:
    """Add a ``split`` column ('train' or 'test'), stratified by the binary label."""
    if not 0 < test_share < 1:
        raise ValueError(f"The test share must lie between 0 and 1, not {test_share}.")

    def get_train_boundaries(sizes: ClassSizes) -> dict[int, list[int]]:
        return {
            label: [quota]
            for label, quota in training_quotas(sizes, test_share).items()
        }

    split_index = _part_number(df, row_id, seed, get_train_boundaries)
    return df.withColumn("split", when(split_index == 0, "train").otherwise("test"))


def stratified_folds(
    df: DataFrame,
    num_folds: int,
    seed: int = DEFAULT_SEED,
    row_id: str = "transaction_id",
) -> DataFrame:
    """Add a zero-based ``fold`` column. Fold sizes within a class differ by at most one row."""
    if num_folds < 2:
        raise ValueError(f"At least two folds are needed, not {num_folds}.")

    def get_fold_boundaries(sizes: ClassSizes) -> dict[int, list[int]]:
        return {
            label: [size * fold // num_folds for fold in range(1, num_folds)]
            for label, size in sizes.items()
        }

    return df.withColumn("fold", _part_number(df, row_id, seed, get_fold_boundaries))


def training_quotas(sizes: ClassSizes, test_share: float) -> dict[int, int]:
    """Allocate training rows to classes proportionally, using the largest remainder method."""
    total = sum(sizes.values())
    train_size = total - ceil(total * Fraction(str(test_share)))
    quotas = {label: size * train_size // total for label, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda label: (-(sizes[label] * train_size % total), label)
    )
    for label in by_remainder[: train_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


@dataclass
class _SplitBoundary:
    """A split boundary within a class, ``rows_ahead`` rows after the hash value ``start``."""

    label: int
    rows_ahead: int
    start: int = -(2 ** (_HASH_BITS - 1))

    def advance(self, buckets: list[tuple[int, int]]) -> None:
        """Advance to the start of the bucket containing the boundary, given (start, size) pairs."""
        remaining = [(start, size) for start, size in buckets if start >= self.start]
        for (start, size), cum_size in zip(
            remaining, accumulate(size for _, size in remaining), strict=True
        ):
            if cum_size > self.rows_ahead:
                self.start, self.rows_ahead = start, self.rows_ahead - (cum_size - size)
                return


def _part_number(
    df: DataFrame,
    row_id: str,
    seed: int,
    boundary_fn: Callable[[ClassSizes], dict[int, list[int]]],
) -> Column:
    """Count the boundaries at or before each row. ``boundary_fn`` returns their ranks per class."""
    hash_sql = f"xxhash64({seed}L, {row_id})"
    hashed_df = df.selectExpr(LABEL, f"{hash_sql} AS draw")
    remaining_bits = _HASH_BITS - _BITS_PER_PASS
    buckets = _count_buckets(hashed_df, remaining_bits)
    sizes = {
        label: sum(size for _, size in histogram)
        for label, histogram in buckets.items()
    }
    boundaries = [
        _SplitBoundary(label, rank)
        for label, ranks in boundary_fn(sizes).items()
        for rank in ranks
        if rank < sizes[label]
    ]
    unresolved = boundaries
    while True:
        for boundary in unresolved:
            boundary.advance(buckets[boundary.label])
        unresolved = [boundary for boundary in unresolved if boundary.rows_ahead]
        if not unresolved or not remaining_bits:
            break
        prefixes = [boundary.start >> remaining_bits for boundary in unresolved]
        candidates_df = hashed_df.filter(
            shiftright("draw", remaining_bits).isin(prefixes)
        )
        remaining_bits = max(remaining_bits - _BITS_PER_PASS, 0)
        buckets = _count_buckets(candidates_df, remaining_bits)

    indicators = [
        f"int({LABEL} = {b.label} AND {hash_sql} >= {b.start}L)" for b in boundaries
    ]
    return expr(" + ".join(indicators) or "0")


def _count_buckets(
    hashed_df: DataFrame, remaining_bits: int
) -> dict[int, list[tuple[int, int]]]:
    """Return per-class (first hash, row count) pairs for buckets of width ``2 ** remaining_bits``."""
    bucket_start = shiftleft(shiftright("draw", remaining_bits), remaining_bits)
    buckets = defaultdict(list)
    for label, first_hash, size in sorted(
        hashed_df.groupBy(LABEL, bucket_start).count().collect()
    ):
        buckets[label].append((first_hash, size))
    return buckets
