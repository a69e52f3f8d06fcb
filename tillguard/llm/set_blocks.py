"""Similarity join between blocks of shingle sets: index, probe and verify.

A block is a row with its id in ``block`` and a bounded number of ``members``, each an ``id`` with
its ``tokens``. Blocks with the same ``unit`` need not be compared with each other. Indexing blocks
instead of sets reduces a group of thousands of near-duplicates to a few entries per posting list.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, flatten, shiftright

from tillguard.llm.arrays import run_start_mask
from tillguard.llm.postings import Postings, find_shared_postings
from tillguard.llm.segments import FLAG_BITS, SegmentedSets, SizeBands
from tillguard.llm.shingles import ShingleSets, intersection_sizes
from tillguard.operators.joins import salted_join
from tillguard.storage.scratch import stage_table

_LINK_COLUMNS = ["a", "b", "left_id", "right_id", "n_common", "n_either"]
_POSTINGS_PER_SHINGLE = 2


def candidate_units(blocks: DataFrame, bands: SizeBands) -> DataFrame:
    """Return candidate unit pairs ``a < b``, a superset of the pairs with matching members."""

    def generate_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[Postings]:
        for block, members in _rows(batches):
            segmented = SegmentedSets(_unpack_members(members)[1], bands)
            keys = np.sort(
                np.concatenate([segmented.whole_keys(), segmented.deletion_keys()])
            )
            keys = keys[run_start_mask(keys)]
            yield keys, np.full(len(keys), block.as_py())

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["members"], batch["lists"], strict=True)
            keys = [
                _select_probes(members, posting_lengths, bands)
                for members, posting_lengths in rows
            ]
            units = np.repeat(batch["unit"].to_numpy(), list(map(len, keys)))
            yield pa.record_batch({"key": np.concatenate(keys), "prober": units})

    n_shingles = blocks.agg(F.sum("n_shingles")).first()[0] or 0
    shared_postings = find_shared_postings(
        blocks.select("block", "members"),
        generate_postings,
        _POSTINGS_PER_SHINGLE * n_shingles,
    )
    postings = stage_table(
        shared_postings.withColumnRenamed("owner", "block").join(
            blocks.select("block", "unit"), "block"
        )
    ).withColumn("signature", shiftright("key", FLAG_BITS))
    inverted_index = postings.select("signature", "key", "unit").distinct()
    posting_counts = (
        inverted_index.groupBy("signature")
        .agg(expr("sum(key & 1) AS wholes"), expr("sum(~key & 1) AS deletions"))
        .filter("wholes > 0 AND wholes + deletions > 1")
    )
    # A whole key can probe both posting lists of its signature, excluding its own entry.
    # A deletion key can probe only the whole-key list.
    posting_lengths_sql = """IF(key & 1 = 1,
        array(struct(key, wholes - 1 AS length), struct(key - 1 AS key, deletions AS length)),
        array(struct(key + 1 AS key, wholes AS length)))"""
    probe_costs = (
        salted_join(
            postings, posting_counts, ["signature"], spread_by="block", how="inner"
        )
        .groupBy("block")
        .agg(flatten(collect_list(expr(posting_lengths_sql))).alias("lists"))
    )
    probes = blocks.join(probe_costs, "block").mapInArrow(
        generate_probes, "key bigint, prober bigint"
    )
    return (
        salted_join(
            postings, probes.distinct(), ["key"], spread_by="block", how="inner"
        )
        .filter("unit <> prober")
        .selectExpr("least(unit, prober) AS a", "greatest(unit, prober) AS b")
        .distinct()
    )


def verify(
    pairs: DataFrame, blocks: DataFrame, percent: int, *, every_link: bool
) -> DataFrame:
    """Compare the members of blocks ``a`` and ``b`` by exact Jaccard and return matching id pairs.

    Unless ``every_link`` is set, each comparison emits at most one pair per member, with null
    counts. These pairs form the same connected components as the full set of matches.
    """

    def compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for a, b, left, right in _rows(batches):
            links = _find_links(left, right, percent, every_link, is_same_block=a == b)
            if n_links := len(links[0]):
                block_ids = [pa.repeat(a, n_links), pa.repeat(b, n_links)]
                yield pa.record_batch([*block_ids, *links], _LINK_COLUMNS)

    # Join the smaller block first, because only the first one joined is shuffled once per pair.
    sized_pairs = pairs
    for side in "ab":
        sized_pairs = sized_pairs.join(
            blocks.selectExpr(f"block AS {side}", f"n_shingles AS n_{side}"), side
        )
    return (
        sized_pairs.selectExpr(
            "a", "b", "IF(n_a < n_b, a, b) AS small", "IF(n_a < n_b, b, a) AS large"
        )
        .join(blocks.selectExpr("block AS small", "members AS left"), "small")
        .join(blocks.selectExpr("block AS large", "members AS right"), "large")
        .select("a", "b", "left", "right")
        .mapInArrow(
            compare_blocks, ", ".join(f"{name} bigint" for name in _LINK_COLUMNS)
        )
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Scalar, ...]]:
    return (row for batch in batches for row in zip(*batch.columns, strict=True))


def _unpack_members(members: pa.ListScalar) -> tuple[np.ndarray, ShingleSets]:
    ids, tokens = members.values.flatten()
    return ids.to_numpy(), ShingleSets.of_bytes(tokens.to_pylist())


def _select_probes(
    members: pa.ListScalar, posting_lengths: pa.ListScalar, bands: SizeBands
) -> np.ndarray:
    keys, lengths = (column.to_numpy() for column in posting_lengths.values.flatten())
    order = np.lexsort((lengths, keys))
    keys, lengths = keys[order], lengths[order]

    def get_posting_lengths(probe_keys: np.ndarray) -> np.ndarray:
        probe_keys = probe_keys.view(np.int64)
        indices = np.minimum(np.searchsorted(keys, probe_keys), len(keys) - 1)
        return np.where(keys[indices] == probe_keys, lengths[indices], 0)

    return (
        SegmentedSets(_unpack_members(members)[1], bands)
        .cheapest_probes(get_posting_lengths)
        .view(np.int64)
    )


def _find_links(
    left: pa.ListScalar,
    right: pa.ListScalar,
    percent: int,
    every_link: bool,
    is_same_block: bool,
) -> list:
    (left_ids, left_sets), (right_ids, right_sets) = _unpack_members(
        left
    ), _unpack_members(right)
    n_common = intersection_sizes(left_sets, right_sets)
    n_union = left_sets.sizes[:, None] + right_sets.sizes - n_common
    is_linked = 100 * n_common >= percent * n_union
    if every_link:
        i, j = np.nonzero(np.triu(is_linked, 1) if is_same_block else is_linked)
        return [
            *np.sort([left_ids[i], right_ids[j]], axis=0),
            n_common[i, j],
            n_union[i, j],
        ]
    ids = np.concatenate([left_ids, right_ids])
    component_ids = _min_reachable_ids(is_linked, left_ids, right_ids)
    is_non_root = ids != component_ids
    return [
        component_ids[is_non_root],
        ids[is_non_root],
        *[pa.nulls(is_non_root.sum(), pa.int64())] * 2,
    ]


def _min_reachable_ids(
    is_linked: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while True:
        right = np.minimum(right, np.where(is_linked, left[:, None], right).min(axis=0))
        new_left = np.minimum(
            left, np.where(is_linked, right, left[:, None]).min(axis=1)
        )
        if (new_left == left).all():
            return np.concatenate([left, right])
        left = new_left
