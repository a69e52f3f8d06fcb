"""Deduplicate and upsert rows by key, keeping the latest version."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct

from tillguard.operators.membership import KeySet


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``. Each task shuffles only one row per key."""
    return (
        df.groupBy(*key)
        .agg(max_by(struct("*"), struct(*order_by)).alias("_latest"))
        .select("_latest.*")
    )


def upsert_rows(target: DataFrame, updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return ``target`` with ``updates`` added, replacing existing rows that have the same key."""
    anti_joined, bypassed = KeySet(updates, key, target.schema).others(target)
    return bypassed.unionByName(anti_joined).unionByName(updates)
