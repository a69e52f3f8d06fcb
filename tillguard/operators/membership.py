"""Semi and anti joins that avoid shuffling rows whose key cannot match."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillguard import settings
from tillguard.operators.joins import measure_table_bytes
from tillguard.storage.scratch import materialize


class KeySet:
    """A table's keys, used for membership tests on rows with the given ``schema``.

    A small key set is broadcast directly. A large one is hashed into a bitmap of bounded size,
    which is broadcast as a prefilter so that only rows whose bit is set are joined with the actual
    keys. The table is read several times.
    """

    def __init__(self, table: DataFrame, key: Sequence[str], schema: StructType):
        spark = table.sparkSession
        self._key = list(key)
        self._keys = table.select(*key)
        self._bitmap = None
        if measure_table_bytes(self._keys) <= settings.max_broadcast_bytes(spark):
            self._keys = broadcast(self._keys)
            return
        # Cast first, since equal keys only have the same hash if their types match.
        key_hash = xxhash64(
            *(col(name).try_cast(schema[name].dataType) for name in key)
        )
        self._word = pmod(shiftright(key_hash, 6), lit(settings.summary_rows(spark)))
        self._bit = call_function(
            "shiftleft", expr("1L"), key_hash.bitwiseAND(63).cast("int")
        )
        keys_by_word = self._keys.groupBy(self._word.alias("_word"))
        self._bitmap = materialize(keys_by_word.agg(bit_or(self._bit).alias("_bits")))

    def members(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set."""
        return self._screen(df)[0].join(self._keys, self._key, "left_semi")

    def others(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the unmatched rows as (anti join output, rows ruled out by the bitmap alone)."""
        candidates, bypassed = self._screen(df)
        return candidates.join(self._keys, self._key, "left_anti"), bypassed

    def _screen(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        if self._bitmap is None:
            return df, df.limit(0)
        with_bitmap = df.join(
            broadcast(self._bitmap), self._word == col("_word"), "left"
        )
        is_set = expr("coalesce(_bits, 0)").bitwiseAND(self._bit) != 0
        return tuple(
            with_bitmap.filter(cond).drop("_word", "_bits")
            for cond in (is_set, ~is_set)
        )
