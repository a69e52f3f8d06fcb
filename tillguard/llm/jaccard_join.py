"""Exact self-join of documents on the Jaccard similarity of their word n-grams.

1. Group documents with equal shingle sets into equivalence classes, identified by their minimum id.
2. Count the segment subsets of all classes. A class with enough unique subsets has a zero-cost
   allocation, so by the pigeonhole bound in ``segments`` it has no match and is pruned.
3. Group the remaining classes into blocks by a shared subset.
4. ``set_blocks`` indexes the blocks' subsets and one-deletion neighbourhoods, probes the cheapest
   posting lists that the bound allows, and verifies the candidates on the full sets.

No posting list or group is capped. Shingles are identified by 64-bit hashes, sets by 128-bit ones.

A text with fewer than ``n`` words has one shingle. A null text, or one without words, has none and
matches nothing. Rows with a null ``doc_id`` are skipped, rows with the same ``doc_id`` are treated
as one document using one of their texts, and other columns are ignored.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    max_by,
    struct,
)

from tillguard.errors import InputError
from tillguard.llm.arrays import to_binary_array, to_struct_array
from tillguard.llm.postings import Postings, find_shared_postings
from tillguard.llm.segments import SegmentedSets, SizeBands
from tillguard.llm.set_blocks import candidate_units, verify
from tillguard.llm.shingles import ShingleSets, intersection_sizes
from tillguard.llm.tasks import use_small_batches
from tillguard.llm.text import map_texts, to_valid_utf8, iter_text_chunks
from tillguard.operators.components import connected_components
from tillguard.operators.joins import lookup, salted_join
from tillguard.storage.scratch import stage_table

_FINGERPRINT_COLUMNS = ["owner", "checksum"]
_BLOCK_SHINGLES, _BLOCK_SETS = 1 << 17, 256
_MAX_SEEN_SETS = 1 << 18


def find_near_duplicate_groups(
    docs: DataFrame, n: int = 5, percent: int = 80
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``class_id`` for each ``doc_id``.

    Two documents match when their Jaccard similarity is at least ``percent``, and each connected
    component is identified by its minimum id. Sets already known to be connected are not compared,
    so a large group of near-duplicates costs about one comparison per member.
    """
    return _JaccardJoin(docs, n, percent).groups().drop("n_rows")


def find_similar_pairs(
    docs: DataFrame, n: int = 5, percent: int = 80
) -> tuple[DataFrame, DataFrame]:
    """Return all matching class pairs, and ``n_shingles`` and ``class_id`` for each ``doc_id``.

    Each pair has ``left_id < right_id``, intersection size ``n_common`` and union size ``n_either``.
    """
    join = _JaccardJoin(docs, n, percent)
    blocks = join.blocks(
        join.sets.selectExpr("id", "leader", "n_shingles", "false AS is_family")
    )
    candidate_pairs = candidate_units(blocks, join.bands).union(
        _self_block_pairs(blocks)
    )
    matches = verify(candidate_pairs, blocks, percent, every_link=True).drop("a", "b")
    return matches, join.members(join.classes).select(
        "doc_id", "n_shingles", "class_id"
    )


def drop_near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Keep one row for each component's minimum ``doc_id``, and rows with a null id, unchanged."""
    duplicates = stage_table(
        _JaccardJoin(docs, n, percent)
        .groups()
        .filter("doc_id <> component_id OR n_rows > 1")
        .selectExpr("doc_id", "doc_id = component_id AS stays")
    )
    rows = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), struct("*").alias("row")
    )
    join_rows = partial(lookup, rows, key=["doc_id"], spread_by="doc_id")
    deduplicated = join_rows(duplicates, how="left_anti")
    repeated_ids = duplicates.filter("stays")
    if not repeated_ids.isEmpty():
        rows_by_id = join_rows(repeated_ids, how="left_semi").groupBy("doc_id")
        deduplicated = deduplicated.union(
            rows_by_id.agg(max_by("row", to_valid_utf8("row.text")))
        )
    return deduplicated.select("row.*")


class _JaccardJoin:
    """Holds a join's staged tables: ``documents``, their ``classes``, and the candidate ``sets``."""

    def __init__(self, docs: DataFrame, n: int, percent: int):
        if n < 1 or not 1 <= percent <= 100:
            raise InputError(
                "Shingles need at least one word, and percent must be from 1 to 100."
            )
        use_small_batches(docs.sparkSession)
        self.n, self.bands = n, SizeBands(percent)
        self._texts = docs.select(
            col("doc_id").cast("bigint").alias("id"), "text"
        ).dropna(subset="id")
        self.documents = stage_table(self._describe_documents())
        self.classes = stage_table(
            self.documents.filter("n_shingles > 0")
            .groupBy(*_FINGERPRINT_COLUMNS, "n_shingles", "filled", "spare")
            .agg(F.min("doc_id").alias("id"))
        )
        self.sets = stage_table(self._sets_of(self._suspects()))

    def groups(self) -> DataFrame:
        families = stage_table(self._families())
        leader_edges = families.filter("is_family AND id <> leader").select(
            "id", "leader"
        )
        block_edges = self._connections(self.blocks(families))
        edges = stage_table(block_edges.union(leader_edges).toDF("a", "b"))
        nodes = stage_table(connected_components(edges))
        min_ids = stage_table(
            nodes.groupBy("component").agg(F.min("node").alias("component_id"))
        )
        labelled = salted_join(nodes, min_ids, ["component"], spread_by="node")
        classes = self.classes.join(
            labelled.selectExpr("node AS id", "component_id"), "id", "left"
        )
        return self.members(classes).selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(component_id, class_id) AS component_id",
            "class_id",
            "n_rows",
        )

    def members(self, classes: DataFrame) -> DataFrame:
        """Join each document to its class, adding ``class_id`` and any extra class columns."""
        classes = classes.drop("n_shingles", "filled", "spare")
        members = salted_join(
            self.documents, classes, _FINGERPRINT_COLUMNS, spread_by="doc_id"
        )
        return members.withColumn("class_id", coalesce("id", "doc_id"))

    def blocks(self, families: DataFrame) -> DataFrame:
        """Hash-partition each leader's sets into blocks, separating its family from the rest.

        A family (a leader and its matching sets) is one unit. That unit and the block containing
        the leader both use the leader's id. Each non-family block is its own unit.
        """
        keys = ["leader", "is_family"]
        weight = greatest("n_shingles", lit(_BLOCK_SHINGLES // _BLOCK_SETS))
        block_counts = families.groupBy(keys).agg(
            ceil(F.sum(weight) / _BLOCK_SHINGLES).alias("parts")
        )
        large_groups = stage_table(block_counts.filter("parts > 1"))
        assignments = lookup(families, large_groups, keys, spread_by="id").selectExpr(
            "id", "is_family", "pmod(xxhash64(id), coalesce(parts, 1)) AS part"
        )
        return stage_table(
            lookup(self.sets, stage_table(assignments), ["id"], spread_by="id")
            .groupBy(*keys, "part")
            .agg(
                expr("array_sort(collect_list(struct(id, tokens))) AS members"),
                expr("min_by(id, struct(id <> leader, id)) AS block"),
                F.sum("n_shingles").alias("n_shingles"),
            )
            .withColumn("unit", expr("IF(is_family, leader, block)"))
        )

    def _describe_documents(self) -> DataFrame:
        summarize = partial(_summarize_shingle_sets, n=self.n, bands=self.bands)
        schema = "owner bigint, checksum bigint, n_shingles bigint, filled bigint, spare bigint"
        return (
            self._texts.select("id", map_texts(summarize, "text", schema).alias("set"))
            .groupBy(col("id").alias("doc_id"))
            .agg(F.max("set").alias("set"), F.count("*").alias("n_rows"))
            .select("doc_id", "n_rows", "set.*")
        )

    def _suspects(self) -> DataFrame:
        """Return the candidate classes, each with a leader that shares one of its subsets.

        Among classes with the same minimum shared key, the leader is the one with the highest
        fraction of shared subsets.
        """
        generate_postings = partial(
            _generate_subset_postings, n=self.n, bands=self.bands
        )
        expected_count = self.documents.agg(F.sum("filled")).first()[0] or 0
        shared_counts = (
            find_shared_postings(
                self._texts.select(to_valid_utf8("text")),
                generate_postings,
                expected_count,
            )
            .groupBy("owner")
            .agg(F.count("*").alias("shared"), F.min("key").alias("anchor"))
        )
        candidates = stage_table(
            self.classes.join(shared_counts, "owner", "left")
            .filter("coalesce(shared, 0) > spare")
            .withColumn("anchor", coalesce("anchor", "owner"))
        )
        leader_expr = expr("max_by(id, struct(shared / filled, id)) AS leader")
        leaders = stage_table(candidates.groupBy("anchor").agg(leader_expr))
        with_leaders = salted_join(candidates, leaders, ["anchor"], spread_by="id")
        return stage_table(
            with_leaders.select("id", "checksum", "n_shingles", "leader")
        )

    def _sets_of(self, candidates: DataFrame) -> DataFrame:
        shingled = map_texts(
            partial(_shingle, n=self.n), "text", "checksum bigint, tokens binary"
        )
        sets = (
            lookup(self._texts, candidates, ["id"], spread_by="id", how="inner")
            .withColumn("set", shingled)
            .filter("set.checksum = checksum")
            .select("id", "leader", "n_shingles", "set.tokens")
        )
        return (
            sets if self.documents.filter("n_rows > 1").isEmpty() else sets.distinct()
        )

    def _families(self) -> DataFrame:
        """Flag each set with ``is_family``, which is true for leaders and sets matching their leader."""
        leaders = self.sets.filter("id = leader")
        leader_pairs = salted_join(
            self.sets.filter("id <> leader"),
            leaders.selectExpr("leader", "tokens AS leader_tokens"),
            ["leader"],
            spread_by="id",
        )
        matches_leader = _meets_jaccard_threshold(
            "tokens", "leader_tokens", self.bands.percent
        )
        columns = ["id", "leader", "n_shingles"]
        return leader_pairs.select(*columns, matches_leader.alias("is_family")).union(
            leaders.select(*columns, lit(True))
        )

    def _connections(self, blocks: DataFrame) -> DataFrame:
        """Return edges that, with the family edges, give the same components as all matching pairs."""
        find_edges = partial(
            verify, blocks=blocks, percent=self.bands.percent, every_link=False
        )
        unit_pairs = stage_table(candidate_units(blocks, self.bands))
        edges = find_edges(
            unit_pairs.union(_self_block_pairs(blocks.filter("NOT is_family")))
        )
        if not blocks.filter("block <> unit").isEmpty():
            edges = stage_table(edges)
            edges = edges.union(
                find_edges(_remaining_block_pairs(unit_pairs, edges, blocks))
            )
        return edges.select("left_id", "right_id")


def _self_block_pairs(blocks: DataFrame) -> DataFrame:
    return blocks.filter("size(members) > 1").select("block", "block")


def _remaining_block_pairs(
    unit_pairs: DataFrame, edges: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Return the block pairs left to verify after comparing the units' first blocks.

    Family pairs that already have an edge are skipped, as one edge is enough to connect them.
    """
    linked = edges.select("a", "b").distinct().withColumn("is_linked", lit(True))
    pairs = unit_pairs.join(linked, ["a", "b"], "left")
    for side in "ab":
        family_flags = blocks.selectExpr(
            f"block AS {side}", f"is_family AS whole_{side}"
        )
        pairs = pairs.join(family_flags, side)
    pairs = pairs.filter("(is_linked AND whole_a AND whole_b) IS NOT TRUE")
    for side in "ab":
        pairs = pairs.join(
            blocks.selectExpr(f"unit AS {side}", f"block AS block_{side}"), side
        )
    return pairs.filter("block_a <> a OR block_b <> b").selectExpr(
        "block_a AS a", "block_b AS b"
    )


def _summarize_shingle_sets(texts: pa.Array, n: int, bands: SizeBands) -> pa.Array:
    sets = ShingleSets.of_texts(texts, n)
    fingerprint, checksum = sets.fingerprints()
    filled, spare = SegmentedSets(sets, bands).filled_and_spare()
    return to_struct_array(
        owner=fingerprint,
        checksum=checksum,
        n_shingles=sets.sizes,
        filled=filled,
        spare=spare,
    )


def _generate_subset_postings(
    batches: Iterator[pa.RecordBatch], n: int, bands: SizeBands
) -> Iterator[Postings]:
    """Yield (subset key, set fingerprint) postings, skipping sets recently seen by this task."""
    columns = (batch.column(0) for batch in batches)
    first_rows, row_numbers = {}, count()
    for texts in (
        column[chunk] for column in columns for chunk in iter_text_chunks(column)
    ):
        sets = ShingleSets.of_texts(texts, n)
        fingerprints = sets.fingerprints()[0]
        rows = zip(fingerprints.tolist(), row_numbers, strict=False)
        is_first = np.array([first_rows.setdefault(fp, row) == row for fp, row in rows])
        keys, set_indices = SegmentedSets(sets, bands).filled_keys()
        yield keys[is_first[set_indices]], fingerprints[
            set_indices[is_first[set_indices]]
        ]
        if len(first_rows) > _MAX_SEEN_SETS:
            first_rows.clear()


def _shingle(texts: pa.Array, n: int) -> pa.Array:
    sets = ShingleSets.of_texts(texts, n)
    return to_struct_array(
        checksum=sets.fingerprints()[1], tokens=to_binary_array(*sets)
    )


def _meets_jaccard_threshold(left: str, right: str, percent: int) -> Column:
    def is_similar(a: bytes, b: bytes) -> bool:
        sets = ShingleSets.of_bytes([a]), ShingleSets.of_bytes([b])
        n_common = intersection_sizes(*sets).item()
        return 100 * n_common >= percent * (sum(len(s.tokens) for s in sets) - n_common)

    @arrow_udf("boolean")
    def compare(left_tokens: pa.Array, right_tokens: pa.Array) -> pa.Array:
        pairs = zip(left_tokens, right_tokens, strict=True)
        return pa.array(
            [is_similar(a.as_py(), b.as_py()) for a, b in pairs], pa.bool_()
        )

    return compare(left, right)
