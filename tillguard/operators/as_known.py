"""Point-in-time window aggregates per key, using only the events known at an as-of time.

Events arrive out of order, so no single sort covers both event time and arrival time. Keys are
hashed into buckets, and each task uses a merge-sort tree to evaluate a tile: a bounded chunk of one
bucket's probes against a bounded chunk of its events. Spark merges the partial aggregates, so
probe-event pairs are never materialized. The bucket count scales with the row count, so only
buckets with a hot key are split into multiple chunks.
"""

from collections.abc import Sequence
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, xxhash64

from tillguard import settings
from tillguard.operators.partitioning import repartition_if_large

_PART_ROWS = 500_000
_BUCKETS_PER_PART = 8
_MISSING_TIMESTAMP = np.iinfo(np.int64).min
_AGGREGATIONS = {
    "last_at": "max",
    "count": "sum",
    "sum": "sum",
    "min": "min",
    "max": "max",
}


def point_in_time_aggregates(
    events: DataFrame, probes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return ``last_at`` and aggregates of ``value`` for each distinct probe with matching events.

    A probe matches events with the same ``key`` where ``after < at < before`` and
    ``known_at <= as_of``. These time columns are all 64-bit integers. ``count``, ``sum``, ``min``
    and ``max`` ignore null values.
    """
    row_count = events.select(*key).union(probes.select(*key)).count()
    min_buckets = settings.shuffle_partitions(events.sparkSession)
    num_buckets = max(min_buckets, ceil(_BUCKETS_PER_PART * row_count / _PART_ROWS))
    bucket = pmod(xxhash64(*key), lit(num_buckets)).alias("_bucket")
    columns = probes.columns
    events = events.select(*key, bucket, "at", "known_at", "value")
    probes = probes.select("*", bucket)
    tagged_rows = events.selectExpr("_bucket", "true AS is_event").union(
        probes.selectExpr("_bucket", "false")
    )
    part_counts = broadcast(
        tagged_rows.groupBy("_bucket").agg(
            expr(f"count_if(is_event) DIV {_PART_ROWS} + 1 AS _event_parts"),
            expr(f"count_if(NOT is_event) DIV {_PART_ROWS} + 1 AS _probe_parts"),
        )
    )
    tile_key = ["_bucket", "_event_part", "_probe_part"]
    events = events.join(part_counts, "_bucket").withColumns(
        _tile_columns(events, "_event_part", "_probe_part")
    )
    probes = probes.join(part_counts, "_bucket").withColumns(
        _tile_columns(probes, "_probe_part", "_event_part")
    )
    agg_columns = dict.fromkeys(_AGGREGATIONS, expr("double(NULL)")) | {
        "last_at": expr("bigint(NULL)")
    }

    def aggregate_cogroup(tile_events: pa.Table, tile_probes: pa.Table) -> pa.Table:
        return _aggregate_tile(tile_events, tile_probes, key)

    events, probes = (
        repartition_if_large(df, row_count, *tile_key) for df in (events, probes)
    )
    return (
        events.groupBy(tile_key)
        .cogroup(probes.toDF(*probes.columns).groupBy(tile_key))
        .applyInArrow(aggregate_cogroup, probes.withColumns(agg_columns).schema)
        .groupBy(columns)
        .agg(
            *(
                expr(f"{merge_fn}({name}) AS {name}")
                for name, merge_fn in _AGGREGATIONS.items()
            )
        )
    )


def _tile_columns(
    rows: DataFrame, salt_col: str, replica_col: str
) -> dict[str, Column]:
    """Hash each row to one chunk of its own side and replicate it for every chunk of the other."""
    return {
        salt_col: pmod(xxhash64(*rows.columns), col(f"{salt_col}s")),
        replica_col: expr(f"explode(sequence(0L, {replica_col}s - 1))"),
    }


def _factorize_keys(tables: Sequence[pa.Table], columns: Sequence[str]) -> np.ndarray:
    """Encode each row's key as a dense integer code that is consistent across ``tables``."""
    keys = pa.concat_tables(
        [table.select(columns) for table in tables], promote_options="permissive"
    )
    codes = np.zeros(len(keys), np.int64)
    for column in keys.columns:
        uniques = column.unique()
        combined_codes = pa.array(
            codes * len(uniques) + pc.index_in(column, uniques).to_numpy()
        )
        codes = combined_codes.dictionary_encode().indices.to_numpy().astype(np.int64)
    return codes


def _aggregate_tile(
    events: pa.Table, probes: pa.Table, columns: Sequence[str]
) -> pa.Table:
    event_keys, probe_keys = np.split(
        _factorize_keys([events, probes], columns), [len(events)]
    )
    order = np.lexsort((events["at"].to_numpy(), event_keys))
    at, known_at, value = (
        events[name].to_numpy()[order] for name in ("at", "known_at", "value")
    )
    event_times = np.sort(at)
    known_times = np.sort(known_at)
    stride = len(at) + 1
    sort_keys = event_keys[order] * stride + event_times.searchsorted(at)
    start = sort_keys.searchsorted(
        probe_keys * stride + event_times.searchsorted(probes["after"], "right")
    )
    end = sort_keys.searchsorted(
        probe_keys * stride + event_times.searchsorted(probes["before"])
    )
    terms = [
        (np.maximum, at, _MISSING_TIMESTAMP),
        (np.add, 1.0 - np.isnan(value), 0.0),
        (np.add, np.nan_to_num(value), 0.0),
        (np.fmin, value, np.nan),
        (np.fmax, value, np.nan),
    ]
    cutoffs = known_times.searchsorted(probes["as_of"], "right")
    aggregates = _reduce_ranges(
        terms, known_times.searchsorted(known_at), start, end, cutoffs
    )
    for name, aggregate in zip(_AGGREGATIONS, aggregates, strict=True):
        probes = probes.append_column(name, pa.array(aggregate, from_pandas=True))
    return probes.filter(aggregates[0] != _MISSING_TIMESTAMP)


def _reduce_ranges(
    terms: list[tuple],
    ranks: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    cutoffs: np.ndarray,
) -> list[np.ndarray]:
    """Reduce each term over the rows in ``[start, end)`` whose rank is below the range's cutoff.

    A range decomposes into at most two aligned blocks of each power-of-two width. Each block is
    sorted by rank, so the qualifying rows form a prefix.
    """
    aggregates = [np.full(len(start), identity) for _, _, identity in terms]
    width, stride = 1, len(ranks) + 1
    while (is_active := start < end).any():
        aligned_length = len(ranks) // width * width
        keys = np.arange(aligned_length) // width * stride + ranks[:aligned_length]
        order = np.argsort(keys)
        scans = [
            ufunc.accumulate(values[order].reshape(-1, width), 1)
            for ufunc, values, _ in terms
        ]
        for block, is_selected in ((start, start % 2 == 1), (end - 1, end % 2 == 1)):
            probe = np.flatnonzero(is_active & is_selected)
            prefix_len = (
                keys[order].searchsorted(block[probe] * stride + cutoffs[probe])
                - block[probe] * width
            )
            probe = probe[prefix_len > 0]
            prefix_len = prefix_len[prefix_len > 0]
            for (ufunc, _, _), acc, scan in zip(terms, aggregates, scans, strict=True):
                acc[probe] = ufunc(acc[probe], scan[block[probe], prefix_len - 1])
        start, end, width = (start + 1) // 2, end // 2, 2 * width
    return aggregates
