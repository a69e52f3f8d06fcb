"""Per-key rolling window aggregations using a single shuffle and sort.

Spark's ``RANGE`` frame is unsuitable here: it includes later rows with the same timestamp,
recomputes the whole frame for every row, and processes each key in a single task. Instead, Spark
shuffles and sorts the rows, and each task computes the sliding window over its Arrow batches.

To handle skew, hot keys are split into time slices. A row *enters* the window at its timestamp and
*exits* one period later, and the slice boundaries balance both event types. So that slices can be
processed independently, each receives context rows derived from earlier slices:

* a copy of every row that exits during the slice;
* a partial aggregate of the rows *retained* in the window for the entire slice;
* the *anchor*, an empty row at the timestamp of the last member before the slice;
* a partial aggregate of the rows in the anchor's window that have *expired* by the slice's start.
"""

from collections.abc import Iterator, Mapping, Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, expr, lit
from pyspark.sql.types import TimestampNTZType

from tillguard.errors import InputError
from tillguard.functions.times import interval_sql
from tillguard.operators import sliding
from tillguard.operators.partitioning import repartition_if_large
from tillguard.operators.slicing import SLICE, Slicing
from tillguard.operators.sliding import CONTEXT, IS_MEMBER, Statistic
from tillguard.storage.scratch import materialize


class Timeline:
    """Computes rolling statistics per key, with rows ordered by timestamp and then by unique id.

    A row's window contains the row itself and the preceding rows less than one period older.
    Rows with a null key, or for which ``is_member`` is false, are probe rows: they belong to no
    window and sort before members with the same timestamp, so they can look up statistics without
    affecting them.

    The constructor samples ``outline`` to detect hot keys, unless ``may_be_busy`` is false. The
    methods expect the same rows, optionally with extra columns, and scan them exactly once.
    """

    def __init__(
        self,
        outline: DataFrame,
        key: Sequence[str],
        statistics: Mapping[str, Statistic],
        *,
        is_member: str = "true",
        time_col: str = "tx_datetime",
        row_id: str = "transaction_id",
        row_count: int | None = None,
        may_be_busy: bool = True,
    ):
        if outline.select(time_col).schema[0].dataType != TimestampNTZType():
            raise InputError(
                f"{time_col} must be a timestamp_ntz, so that every day has 24 hours."
            )
        self._key = list(key)
        self._time = time_col
        self._statistics = dict(statistics)
        conditions = [f"({is_member})", *(f"{name} IS NOT NULL" for name in key)]
        self._is_member = expr(" AND ".join(conditions))
        self._outline = outline.withColumn(IS_MEMBER, self._is_member)

        self._row_count = outline.count() if row_count is None else row_count
        event_count = 2 * self._row_count if may_be_busy else 0
        events_df = self._exits(self._outline, and_entries=True)
        order = [time_col, IS_MEMBER, row_id]
        self._slicing = Slicing(
            events_df, key, order, row_count=event_count, row_id=row_id
        )
        self._context = self._find_context() if self._slicing.has_cuts else None

    def with_own_window(self, df: DataFrame) -> DataFrame:
        """Add statistics for the window ending at each member row. Probe rows get nulls."""
        return self._slide(self._by_slice(df), lagged=False)

    def with_previous_window(
        self, df: DataFrame, lookup_df: DataFrame | None = None, how: str = "left"
    ) -> DataFrame:
        """Add statistics as of the key's previous member row, regardless of its age.

        Rows with no previous member get nulls. ``lookup_df``, which has one row per key, is joined
        while the data is already partitioned by key to avoid another shuffle.
        """
        partitioned_df = self._by_slice(df)
        if lookup_df is not None:
            partitioned_df = self._slicing.join(partitioned_df, lookup_df, how)
        return self._slide(partitioned_df, lagged=True)

    def _by_slice(self, df: DataFrame) -> DataFrame:
        sliced_df = self._slicing.assign(df.withColumn(IS_MEMBER, self._is_member))
        if self._context is not None:
            # Use empty arrays: Spark takes quadratic time to convert mostly null arrays to Arrow.
            input_df = sliced_df.withColumn(CONTEXT, array().cast("array<double>"))
            sliced_df = input_df.unionByName(self._context, allowMissingColumns=True)
        group_cols = self._slicing.partition_columns
        return repartition_if_large(
            sliced_df.repartition(*group_cols), self._row_count, *group_cols
        )

    def _slide(self, df: DataFrame, lagged: bool) -> DataFrame:
        group_cols = self._slicing.partition_columns
        time_col = self._time
        statistics = self._statistics
        stat_cols = dict.fromkeys(statistics, expr("double(NULL)"))
        schema = df.drop(SLICE, IS_MEMBER, CONTEXT).withColumns(stat_cols).schema

        def aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in sliding.rebatch_by_group(batches, group_cols):
                result = sliding.add_statistics(
                    batch, group_cols, time_col, statistics, lagged
                )
                yield result.select(schema.names)

        # Context rows have a null id, so they sort before input rows with the same timestamp.
        return df.sortWithinPartitions(*group_cols, *self._slicing.order).mapInArrow(
            aggregate, schema
        )

    @property
    def _terms(self) -> list[str]:
        """SQL expressions for an exiting row's contribution to each statistic, null if none."""
        return [
            f"CASE WHEN _period = {interval_sql(statistic.period)} THEN {statistic.term_sql} END"
            for statistic in self._statistics.values()
        ]

    def _exits(self, df: DataFrame, and_entries: bool = False) -> DataFrame:
        """Emit each member once per ``_period`` it contributes to, shifted to its exit time."""
        time_col = self._time
        zero_offset = interval_sql(timedelta(0))
        periods = {
            interval_sql(statistic.period) for statistic in self._statistics.values()
        }
        offsets = sorted(periods | {zero_offset} if and_entries else periods)
        has_contribution = " OR ".join(f"{term} IS NOT NULL" for term in self._terms)
        return (
            df.withColumn("_period", expr(f"explode(array({', '.join(offsets)}))"))
            .filter(
                f"_period = {zero_offset} OR ({IS_MEMBER} AND ({has_contribution}))"
            )
            .withColumns(
                {
                    "_entry_time": expr(time_col),
                    time_col: expr(
                        f"IF(_period = {zero_offset}, {time_col}, {time_col} + _period)"
                    ),
                    IS_MEMBER: expr(f"{IS_MEMBER} AND _period = {zero_offset}"),
                }
            )
        )

    def _find_context(self) -> DataFrame:
        """Build the copies, anchors and partial aggregates that make hot key slices independent."""
        slicing, key = self._slicing, self._key
        members_df = slicing.assign(
            self._outline.filter(slicing.is_busy).filter(IS_MEMBER)
        )
        exits_df = slicing.assign(
            self._exits(members_df.withColumnRenamed(SLICE, "_entry_slice"))
        )
        copies_df = exits_df.filter(f"_entry_slice < {SLICE}").selectExpr(
            *key, SLICE, "_entry_time", f"array({', '.join(self._terms)}) AS {CONTEXT}"
        )
        slice_ends_df = materialize(
            members_df.groupBy(*key, SLICE).agg(F.max(self._time).alias("_slice_end"))
        )
        agg_funcs = [statistic.function for statistic in self._statistics.values()]

        def summarize(partials: pa.Table, ends: pa.Table) -> pa.Table:
            return _slice_summaries(partials, ends, key, agg_funcs)

        ends_df = slice_ends_df.withColumn("_last_slice", slicing.slice_range[1])
        summaries_df = (
            self._runs(exits_df, slice_ends_df)
            .groupBy(*key)
            .cogroup(ends_df.toDF(*ends_df.columns).groupBy(*key))
            .applyInArrow(summarize, copies_df.schema.toNullable())
        )
        return (
            copies_df.union(summaries_df)
            .withColumnRenamed("_entry_time", self._time)
            .withColumn(IS_MEMBER, lit(True))
        )

    def _runs(self, exits_df: DataFrame, slice_ends_df: DataFrame) -> DataFrame:
        """Pre-aggregate rows that are always summarized together: a few groups per slice and period."""
        group_cols = self._slicing.partition_columns
        outlasts_slice = expr(f"{self._time} > _slice_end AS _outlasts_slice")
        agg_exprs = [
            expr(f"{statistic.function}({self._terms[index]}) AS _total_{index}")
            for index, statistic in enumerate(self._statistics.values())
        ]
        # Safe to broadcast: there is one row per hot key slice, so at most two per boundary.
        return (
            exits_df.join(broadcast(slice_ends_df), group_cols, "left")
            .groupBy(*group_cols, "_period", "_entry_slice", outlasts_slice)
            .agg(F.max("_entry_time").alias("_entry_time"), *agg_exprs)
        )


def _slice_summaries(
    partials: pa.Table, ends: pa.Table, key: list[str], agg_funcs: list[str]
) -> pa.Table:
    """Compute the anchor and partial aggregates for each slice after a hot key's first member."""
    ends = ends.sort_by(SLICE)
    partials = partials.sort_by(
        [(name, "ascending") for name in ("_entry_slice", SLICE, "_entry_time")]
    )
    slices = (
        np.arange(
            ends[SLICE][0].as_py(), ends["_last_slice"][0].as_py(), dtype=np.int32
        )
        + 1
    )
    anchors = np.asarray(ends["_slice_end"])[
        np.searchsorted(np.asarray(ends[SLICE]), slices) - 1
    ]
    parts = [(slices, anchors, np.full((len(slices), len(agg_funcs)), np.nan))]

    for period in np.unique(partials["_period"]):
        group = partials.filter(np.asarray(partials["_period"]) == period)
        exit_slices = np.asarray(group[SLICE])
        times = np.asarray(group["_entry_time"])
        totals = [
            (name, np.asarray(group[f"_total_{i}"], float))
            for i, name in enumerate(agg_funcs)
        ]
        expired = times.searchsorted(
            anchors - period, "right"
        ), exit_slices.searchsorted(slices)
        retained = (
            exit_slices.searchsorted(slices, "right"),
            np.asarray(group["_entry_slice"]).searchsorted(slices),
        )
        for starts, stops in (expired, retained):
            non_empty = starts < stops
            merged = sliding.reduce_ranges(totals, starts[non_empty], stops[non_empty])
            parts.append(
                (
                    slices[non_empty],
                    times[stops[non_empty] - 1],
                    np.column_stack(merged),
                )
            )

    slices, times, terms = map(np.concatenate, zip(*parts, strict=True))
    return pa.table(
        {
            **{name: pa.repeat(ends[name][0], len(slices)) for name in key},
            SLICE: slices,
            "_entry_time": times,
            CONTEXT: pa.array(list(terms), pa.list_(pa.float64())),
        }
    )
