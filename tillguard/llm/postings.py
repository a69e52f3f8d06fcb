"""Find signatures shared by multiple owners when most signatures occur only once."""

from collections.abc import Callable, Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillguard import settings
from tillguard.llm.arrays import to_binary_array, splitmix64, run_start_mask
from tillguard.llm.segments import FLAG_BITS, SHARED, WHOLE

Postings = tuple[np.ndarray, np.ndarray]

_MAX_BUFFERED_POSTINGS = 1 << 19
_POSTINGS_PER_BUCKET = 1 << 18
_BUCKETS_PER_TASK = 4
_LONG_LIST_THRESHOLD = 8


def find_shared_postings(
    df: DataFrame,
    extract_postings: Callable[[Iterator[pa.RecordBatch]], Iterable[Postings]],
    estimated_postings: int,
) -> DataFrame:
    """Return the ``key`` and ``owner`` of each posting whose signature has multiple owners.

    ``extract_postings`` yields arrays of keys and owners, about ``estimated_postings`` in total.
    Signatures with no posting flagged ``WHOLE`` may be omitted, and the result may have duplicates.

    Postings are packed into one row per signature bucket before the shuffle. When a task finds a
    shared signature, it sends one posting to that signature's bucket and salts the rest across all
    buckets, so hot signatures do not cause skew.
    """
    n_partitions = settings.shuffle_partitions(df.sparkSession)
    n_buckets = max(
        ceil(estimated_postings / _POSTINGS_PER_BUCKET),
        _BUCKETS_PER_TASK * n_partitions,
    )

    def bucket_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, owners in _gathered(extract_postings(batches)):
            yield _pack_by_bucket(keys, owners, n_buckets)

    packed = df.mapInArrow(bucket_postings, "bucket bigint, keys binary, owners binary")
    return packed.groupBy("bucket").applyInArrow(
        _find_shared_in_bucket, "key bigint, owner bigint"
    )


def _gathered(batches: Iterable[Postings]) -> Iterator[Postings]:
    buffer, count = [], 0
    for batch in batches:
        buffer.append(batch)
        count += len(batch[0])
        if count >= _MAX_BUFFERED_POSTINGS:
            yield tuple(map(np.concatenate, zip(*buffer, strict=True)))
            buffer, count = [], 0
    if count:
        yield tuple(map(np.concatenate, zip(*buffer, strict=True)))


def _pack_by_bucket(
    keys: np.ndarray, owners: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    shared_indices = _find_shared_indices(keys, owners)
    partition_keys = keys >> FLAG_BITS
    salted_indices = shared_indices[~run_start_mask(partition_keys[shared_indices])]
    partition_keys[salted_indices] ^= splitmix64(owners[salted_indices].view(np.uint64))
    keys[shared_indices] |= SHARED
    bucket_ids = (splitmix64(partition_keys) % n_buckets).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    starts = np.flatnonzero(run_start_mask(bucket_ids[order]))
    offsets = np.append(starts, len(order))
    return pa.record_batch(
        {
            "bucket": bucket_ids[order[starts]].astype(np.int64),
            "keys": to_binary_array(keys[order], offsets),
            "owners": to_binary_array(owners[order], offsets),
        }
    )


def _find_shared_in_bucket(bucket: pa.Table) -> pa.Table:
    keys = np.frombuffer(b"".join(bucket["keys"].to_pylist()), np.uint64)
    owners = np.frombuffer(b"".join(bucket["owners"].to_pylist()), np.int64)
    shared_indices = _find_shared_indices(keys, owners)
    postings = pa.table(
        {
            "key": (keys[shared_indices] & ~SHARED).view(np.int64),
            "owner": owners[shared_indices],
        }
    )
    return postings.group_by(["key", "owner"], use_threads=False).aggregate([])


def _find_shared_indices(keys: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Return the indices of the shared postings, sorted by signature."""
    order = np.argsort(keys)
    is_start = run_start_mask(keys[order] >> FLAG_BITS)
    is_singleton = (
        is_start & np.append(is_start[1:], True) & (keys[order] & SHARED == 0)
    )
    order, starts = order[~is_singleton], np.flatnonzero(is_start[~is_singleton])
    lengths = np.diff(starts, append=len(order))
    flags = np.bitwise_or.reduceat(keys[order], starts)
    min_owner, max_owner = (
        ufunc.reduceat(owners[order], starts) for ufunc in (np.minimum, np.maximum)
    )
    can_match = (flags & WHOLE > 0) | (lengths > _LONG_LIST_THRESHOLD)
    return order[
        np.repeat((min_owner != max_owner) & can_match | (flags & SHARED > 0), lengths)
    ]
