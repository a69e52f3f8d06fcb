"""Class balancing by synthetic minority over-sampling (SMOTE; Chawla et al., JAIR 16, 2002)."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from tillguard.operators.joins import lookup
from tillguard.operators.neighbors import nearest_neighbors
from tillguard.operators.numbering import number_rows
from tillguard.operators.stratify import DEFAULT_SEED
from tillguard.schema import FEATURES, LABEL
from tillguard.storage.scratch import materialize

DEFAULT_NEIGHBORS = 5

_DRAWS_PER_TASK = 4_000_000
_MANTISSA_BITS = 53


@dataclass(frozen=True)
class Minority:
    """The minority class of a binary label (fraud on a tie) and the row count needed to balance it."""

    label: int
    rows: DataFrame
    size: int
    shortfall: int

    @classmethod
    def of(cls, df: DataFrame) -> "Minority":
        legit_count, fraud_count = df.selectExpr(
            f"count_if({LABEL} = 0)", f"count_if({LABEL} = 1)"
        ).first()
        label = int(fraud_count <= legit_count)
        class_df = df.filter(f"{LABEL} = {label}")
        return cls(
            label,
            class_df,
            min(fraud_count, legit_count),
            abs(legit_count - fraud_count),
        )


def oversample(
    df: DataFrame,
    neighbors: int = DEFAULT_NEIGHBORS,
    seed: int = DEFAULT_SEED,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Add synthetic minority rows until the classes are balanced.

    Each synthetic row is interpolated by a fraction ``gap`` from a minority row, ``base_id``, to
    one of its nearest minority neighbors, ``neighbor_id``. Integer features are truncated. Random
    values are hashes of the seed and the synthetic row id, so they do not depend on how ``df`` is
    partitioned. ``df`` is scanned several times and should be materialized.
    """
    spark, minority = df.sparkSession, Minority.of(df)
    pairs_df = number_rows(
        _neighbor_pairs(minority.rows, neighbors, features),
        ["base_id", "neighbor_rank"],
        "pair",
    )
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        ceil(minority.shortfall / _DRAWS_PER_TASK),
    )
    random_bits = (
        f"shiftrightunsigned(xxhash64({seed}L, 'gap', id), {64 - _MANTISSA_BITS})"
    )
    samples_df = spark.range(minority.shortfall, numPartitions=num_tasks).selectExpr(
        "id AS row_id",
        f"pmod(xxhash64({seed}L, 'pair', id), {minority.size * neighbors}L) AS pair",
        f"{random_bits} / {2**_MANTISSA_BITS}D AS gap",
    )
    dtypes = dict(df.dtypes)
    synthetic_df = lookup(
        samples_df, pairs_df, ["pair"], spread_by="row_id"
    ).selectExpr(
        "true AS is_synthetic",
        "row_id",
        "base_id",
        "neighbor_id",
        "gap",
        *(
            f"CAST(base.{name} + gap * (neighbor.{name} - base.{name}) AS {dtypes[name]}) AS {name}"
            for name in features
        ),
        f"{minority.label} AS {LABEL}",
    )
    original_df = df.selectExpr(
        "false AS is_synthetic", "transaction_id AS row_id", *features, LABEL
    )
    return synthetic_df.unionByName(original_df, allowMissingColumns=True)


def _neighbor_pairs(
    minority_df: DataFrame, neighbors: int, features: Sequence[str]
) -> DataFrame:
    minority_df = materialize(minority_df.select("transaction_id", *features))
    features_df = minority_df.select("transaction_id", struct(*features))
    return (
        nearest_neighbors(minority_df, features, neighbors)
        .selectExpr("transaction_id AS base_id", "neighbor_rank", "neighbor_id")
        .join(features_df.toDF("base_id", "base"), "base_id")
        .join(features_df.toDF("neighbor_id", "neighbor"), "neighbor_id")
    )
