"""Quantize feature values into bin indices, so that a row takes one byte per feature."""

from collections.abc import Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillguard.errors import InputError
from tillguard.schema import FEATURES, LABEL

_BLOCK_ROWS = 60_000
# Small chunks repartition evenly. Skew matters because every job waits for its largest task.
_CHUNK_ROWS = 4_000
_EXACT_ROWS = 65_536
_FRACTION_BITS, _KEPT_BITS = 52, 10
_DROPPED_BITS = _FRACTION_BITS - _KEPT_BITS
# Bit prefixes of the values covered by the bin lookup table.
_LOOKUP_PREFIXES = range(*np.array([2.0**-8, 2.0**32]).view(np.int64) >> _DROPPED_BITS)
_LOOKUP_MISS = -1


def bin_limits(examples: DataFrame, size: int, bins: int) -> list[np.ndarray]:
    """Compute approximately equal-frequency bin edges for each feature over ``size`` examples.

    Every row is counted. For large tables, values are truncated to about three significant digits
    first, so the number of distinct values is bounded regardless of the row count.
    """
    mask = -1 if size <= _EXACT_ROWS else -1 << _DROPPED_BITS

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        value_counts = [(np.empty(0), np.empty(0))] * len(FEATURES)
        for block in _blocks(batches):
            for slot, column in enumerate(block):
                block_counts = np.unique(
                    (column.view(np.int64) & mask).view(float), return_counts=True
                )
                values, counts = map(
                    np.concatenate, zip(value_counts[slot], block_counts, strict=True)
                )
                values, inverse = np.unique(values, return_inverse=True)
                value_counts[slot] = values, np.bincount(inverse, counts)
        for slot, (values, counts) in enumerate(value_counts):
            slots = np.full(len(values), slot, np.int32)
            yield pa.record_batch({"slot": slots, "value": values, "rows": counts})

    partial_counts = examples.select(*FEATURES).mapInArrow(
        count_values, "slot int, value double, rows double"
    )
    totals = (
        partial_counts.groupBy("slot", "value").sum("rows").toArrow().sort_by("value")
    )
    slots, values, counts = (column.to_numpy() for column in totals.columns)
    if not np.isfinite(values).all():
        raise InputError(
            "A classifier cannot be fitted on missing or infinite features."
        )
    return [
        _equal_frequency_edges(values[slots == slot], counts[slots == slot], bins)
        for slot in range(len(FEATURES))
    ]


def binned_blocks(examples: DataFrame, limits: Sequence[np.ndarray]) -> DataFrame:
    """Pack many examples per row as feature-major ``bins`` and labels encoded as ``signs``."""
    bin_dtype = np.min_scalar_type(max(map(len, limits)))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup_tables = list(map(_bins_by_prefix, limits))
        for *columns, labels in _blocks(batches):
            bins = np.array(
                list(map(_assign_bins, limits, lookup_tables, columns)), bin_dtype
            )
            signs = np.where(labels == 1, 1, -1).astype(np.int8)
            yield pa.record_batch(
                {"bins": _serialize_chunks(bins), "signs": _serialize_chunks(signs)}
            )

    return examples.select(*FEATURES, LABEL).mapInArrow(
        pack, "bins binary, signs binary"
    )


def unpack_block(bins: bytes, signs: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a ``binned_blocks`` row into a feature-major matrix and labels of 1 or -1."""
    itemsize = len(bins) // (len(FEATURES) * len(signs))
    matrix = np.frombuffer(bins, f"u{itemsize}").reshape(len(FEATURES), -1)
    return matrix, np.frombuffer(signs, np.int8)


def _serialize_chunks(rows: np.ndarray) -> list[bytes]:
    num_chunks = ceil(rows.shape[-1] / _CHUNK_ROWS)
    return [chunk.tobytes() for chunk in np.array_split(rows, num_chunks, axis=-1)]


def _bins_by_prefix(limits: np.ndarray) -> np.ndarray:
    """Build the lookup table from bit prefix to bin index.

    Prefixes that span multiple bins map to ``_LOOKUP_MISS``, as does the padding entry at each end
    that catches out-of-range prefixes.
    """
    first_bits = (
        np.arange(_LOOKUP_PREFIXES.start, _LOOKUP_PREFIXES.stop) << _DROPPED_BITS
    )
    last_bits = first_bits + (2**_DROPPED_BITS - 1)
    low, high = (
        np.searchsorted(limits, bits.view(float)) for bits in (first_bits, last_bits)
    )
    table = np.where(low == high, low, _LOOKUP_MISS).astype(np.int32)
    return np.pad(table, 1, constant_values=_LOOKUP_MISS)


def _assign_bins(
    limits: np.ndarray, table: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Look up each value's bin by its bit prefix, falling back to binary search on a miss."""
    prefixes = values.view(np.int64) >> _DROPPED_BITS
    bin_indices = table.take(prefixes - (_LOOKUP_PREFIXES.start - 1), mode="clip")
    misses = np.flatnonzero(bin_indices == _LOOKUP_MISS)
    bin_indices[misses] = np.searchsorted(limits, values[misses])
    return bin_indices


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    def to_columns(buffer: list[pa.RecordBatch]) -> list[np.ndarray]:
        return [
            np.asarray(column, float)
            for column in pa.Table.from_batches(buffer).columns
        ]

    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= _BLOCK_ROWS:
            yield to_columns(buffer)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield to_columns(buffer)


def _equal_frequency_edges(
    values: np.ndarray, counts: np.ndarray, bins: int
) -> np.ndarray:
    """Return the midpoints of adjacent sorted values that best approximate equal-frequency bins."""
    midpoints = values[:-1] / 2 + values[1:] / 2
    if len(values) <= bins:
        return midpoints
    cumulative_counts = np.cumsum(counts).tolist()
    target = rows_per_bin = cumulative_counts[-1] / bins
    edge_indices = []
    for i in range(len(midpoints)):
        if abs(cumulative_counts[i] - target) < abs(cumulative_counts[i + 1] - target):
            edge_indices.append(i)
            target += rows_per_bin
    return midpoints[edge_indices]
