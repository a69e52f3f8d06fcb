"""Cutting busy keys into ordered slices, so that no key has to fit in one task."""

from collections import Counter
from collections.abc import Sequence
from functools import cached_property
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    explode,
    expr,
    from_json,
    get,
    lit,
    row_number,
    sequence,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from tillguard import settings
from tillguard.functions.values import long_array

SLICE = "_slice"

# Several slices make up one task's share, so that hashing them to tasks evens out.
_SLICES_PER_SHARE = 4
_SAMPLES_PER_SLICE = 64
_TIMESTAMP_FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


class Slicing:
    """Where the rows of each busy key are cut.

    A slice is a run of one key's rows in ``order``, which should tell those rows apart because
    equal rows cannot be separated. Slice numbers rise by one along that order, and a key that is
    not cut has the single slice 0.

    The cuts come from a sample. They decide where a row is processed, and so the order in which
    floating-point values are added, but no other part of a result. There are about four for every
    ``settings.busy_rows`` rows of a busy key. They are constants of the plan, so a task that is run
    again after a failure finds the same slices.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        *,
        row_count: int | None = None,
        row_id: str | None = None,
    ):
        """Sample ``rows`` for busy keys.

        A rough ``row_count`` saves counting the rows, and a ``row_id`` is cheaper to sample by.
        """
        self.key, self.order = list(key), list(order)
        self._rows = rows
        self._key_hash = f"xxhash64({', '.join(key)})"
        self._position = f"struct({self._key_hash} AS _key_hash, {', '.join(order)})"
        self.row_count = rows.count() if row_count is None else row_count
        found = sorted(
            self._sample_cuts(self.row_count, row_id or ", ".join([*key, *order]))
        )
        self._cuts = [cut for _, _, cut in found]
        self._cuts_per_key = Counter(key_hash for key_hash, _, _ in found)

    @property
    def has_cuts(self) -> bool:
        return bool(self._cuts)

    @property
    def partition_columns(self) -> list[str]:
        """The columns whose values identify one slice of one key."""
        return [*self.key, SLICE] if self.has_cuts else self.key

    @cached_property
    def is_busy(self) -> Column:
        """Whether a row's key is cut."""
        return expr(
            f"{self._key_hash} IN ({', '.join(f'{n}L' for n in self._cuts_per_key)})"
        )

    @cached_property
    def slice_range(self) -> tuple[Column, Column]:
        """The first and the last slice of a row's key, if that key is busy."""
        borders = long_array(accumulate(self._cuts_per_key.values(), initial=0))
        place = array_position(
            long_array(self._cuts_per_key), expr(self._key_hash)
        ).cast("int")
        return get(borders, place - 1).cast("int"), get(borders, place).cast("int")

    def assign(self, rows: DataFrame) -> DataFrame:
        """Give each row its slice, by a binary search, unrolled to stay in generated code."""
        if not self.has_cuts:
            return rows
        rows = rows.withColumns(
            {"_position": when(self.is_busy, expr(self._position)), SLICE: lit(0)}
        )
        for halving in self._halvings:
            rows = rows.withColumn(SLICE, halving)
        # Filters cannot be pushed through a generator, so they never inline the whole search.
        return rows.drop("_position").withColumn(SLICE, explode(array(SLICE)))

    def repeat(self, table: DataFrame) -> DataFrame:
        """Give each row of another table once to every slice of its key."""
        if not self.has_cuts:
            return table
        slices = when(self.is_busy, sequence(*self.slice_range)).otherwise(lit([0]))
        # Equal keys hash alike only if they have the same type.
        keys = {
            name: col(name).try_cast(self._rows.schema[name].dataType)
            for name in self.key
        }
        return table.withColumns(keys).withColumn(SLICE, explode(slices))

    def join(
        self, assigned: DataFrame, table: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Join rows that have their slices to a table with one row per key."""
        return assigned.join(self.repeat(table), self.partition_columns, how)

    def _sample_cuts(self, total: int, sampled_by: str) -> list[tuple[int, int, str]]:
        """Each cut as its key's hash, its rank in that key's sample and its position in JSON."""
        busy_rows = settings.hot_key_threshold(self._rows.sparkSession, total)
        if total <= busy_rows:
            return []
        slice_rows = ceil(busy_rows / _SLICES_PER_SHARE)
        stride = ceil(slice_rows / _SAMPLES_PER_SLICE)
        in_order = Window.partitionBy(*self.key).orderBy(*self.order)
        position = to_json(expr(self._position), _TIMESTAMP_FORMAT_OPTIONS)
        found = (
            self._rows.filter(f"xxhash64({sampled_by}) % {stride} = 0")
            .withColumn("_rank", row_number().over(in_order))
            .filter(f"_rank % {ceil(slice_rows / stride)} = 0")
            .select(expr(self._key_hash), "_rank", position)
            .collect()
        )
        per_key = Counter(key_hash for key_hash, _, _ in found)
        return [cut for cut in found if per_key[cut[0]] >= _SLICES_PER_SHARE]

    @cached_property
    def _halvings(self) -> list[Column]:
        """The steps of the search. Each adds one binary digit to the slice number."""
        cut_list = ArrayType(self._rows.selectExpr(self._position).schema[0].dataType)
        halvings = []
        for power in reversed(range(len(self._cuts).bit_length())):
            middles = ",".join(self._cuts[2**power - 1 :: 2 ** (power + 1)])
            middle = get(
                from_json(lit(f"[{middles}]"), cut_list, _TIMESTAMP_FORMAT_OPTIONS),
                SLICE,
            )
            digit = when(middle < col("_position"), 1).otherwise(0)
            halvings.append(expr(f"2 * {SLICE}") + digit)
        return halvings
