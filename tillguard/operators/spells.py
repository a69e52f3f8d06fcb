"""Sessionize each key's events into episodes, where consecutive events are less than a gap apart."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lag, lit

from tillguard.functions.times import period_start
from tillguard.operators.joins import lookup
from tillguard.storage.scratch import materialize


class Episodes:
    """The episodes (spells) of every non-null key in ``events_df``.

    Events are bucketed into tumbling windows of length ``gap_duration``. Events in a bucket always
    belong to the same episode, so they are pre-aggregated, and the window function that links the
    buckets sees at most one row per bucket even for hot keys. An episode cannot skip a bucket, so
    a key and a timestamp identify it.
    """

    def __init__(self, events_df: DataFrame, key: str, gap_duration: timedelta):
        self._key = key
        self._block = period_start("tx_datetime", gap_duration)
        key_window = Window.partitionBy(key).orderBy("_block")
        is_within_gap = col("first_at") < lag("last_at").over(key_window) + lit(
            gap_duration
        )
        episode_window = Window.partitionBy(key, "spell")
        self._blocks = materialize(
            events_df.filter(f"{key} IS NOT NULL")
            .groupBy(key, self._block.alias("_block"))
            .agg(
                expr("min(tx_datetime) AS first_at"),
                expr("max(tx_datetime) AS last_at"),
                expr("min(transaction_id) AS least_id"),
            )
            .withColumn("is_start", ~is_within_gap.eqNullSafe(True))
            .withColumn("spell", count_if("is_start").over(key_window))
            .select(
                key,
                "_block",
                F.min("first_at").over(episode_window).alias("spell_start"),
                F.max("last_at").over(episode_window).alias("spell_end"),
                F.min("least_id").over(episode_window).alias("spell_id"),
            )
        )

    def rows_within(self, transactions_df: DataFrame) -> DataFrame:
        """Return the transactions that fall within an episode of their key, bounds inclusive.

        Adds ``spell_start``, ``spell_end`` and ``spell_id``, the episode's minimum event id.
        """
        return (
            lookup(
                transactions_df.withColumn("_block", self._block),
                self._blocks,
                [self._key, "_block"],
                spread_by="transaction_id",
                how="inner",
            )
            .filter("tx_datetime BETWEEN spell_start AND spell_end")
            .drop("_block")
        )
