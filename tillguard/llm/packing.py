"""Pack documents into training sequences using minimum bin slack (Gupta and Ho, 1999).

Chunks of equal length are interchangeable, so the packing plan is built from a histogram of chunk
lengths. One plan covers the whole corpus, and its size depends only on the sequence capacity.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    monotonically_increasing_id,
    struct,
    when,
)

from tillguard.errors import InputError
from tillguard.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)
from tillguard.llm.tasks import broadcast_function
from tillguard.llm.text import to_valid_utf8, iter_text_chunks
from tillguard.llm.tokens import TokenEncoder
from tillguard.operators.numbering import number_rows
from tillguard.operators.partitioning import repartition_if_large
from tillguard.session import create_small_df
from tillguard.storage.scratch import stage_table

_CHUNKS_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_SLOTS_SCHEMA = """slot_length bigint, first_place bigint, end_place bigint, per_sequence bigint,
    first_sequence bigint, first_offset bigint"""
_TOKENIZE_BATCH_BYTES = 2 << 20


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split documents that exceed ``capacity``.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32). Every
    chunk except a document's first has exactly ``capacity`` tokens. Null or empty text produces one
    chunk containing only ``end_id``. Each row is treated as a document, even if its id is null or
    duplicated. Other columns are ignored.
    """
    if capacity < 1:
        raise InputError("A sequence must hold at least one token.")
    encode = broadcast_function(
        docs.sparkSession, TokenEncoder(Path(tokenizer_file).read_text("utf-8")).encode
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, texts = batch.columns
            for row_slice in iter_text_chunks(texts, _TOKENIZE_BATCH_BYTES):
                yield _build_chunk_batch(
                    doc_ids[row_slice], encode(texts[row_slice]), capacity, end_id
                )

    return docs.select(col("doc_id").cast("bigint"), to_valid_utf8("text")).mapInArrow(
        tokenize_batches, _CHUNKS_SCHEMA
    )


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each chunk, replacing any columns with those names.

    Sequences are numbered from 0 and filled without gaps. Chunks of equal ``length`` are assigned
    slots in ``doc_id`` and ``piece`` order, and each duplicate row gets its own slot. Only those
    three columns are sorted. All others pass through a single join, so drop ``ids`` first if only
    the layout is needed.
    """
    wrapped = chunks.drop("sequence_id", "offset").select(struct("*").alias("row"))
    chunks = stage_table(wrapped.withColumn("row_id", monotonically_increasing_id()))
    valid_length = when(col("row.length").between(1, capacity), col("row.length"))
    counts = dict(chunks.groupBy(valid_length).count().collect())
    if None in counts:
        raise InputError(f"Every piece must hold from 1 to {capacity} tokens.")
    slots = create_small_df(
        chunks.sparkSession,
        _assign_slots(plan_sequences(counts, capacity)),
        _SLOTS_SCHEMA,
    )
    sort_keys = chunks.select("row.length", "row.doc_id", "row.piece", "row_id")
    numbered = number_rows(sort_keys, sort_keys.columns, "place")
    join_condition = expr(
        "length = slot_length AND place >= first_place AND place < end_place"
    )
    assignments = numbered.join(broadcast(slots), join_condition).selectExpr(
        "row_id",
        "first_sequence + (place - first_place) DIV per_sequence AS sequence_id",
        "first_offset + (place - first_place) % per_sequence * slot_length AS offset",
    )
    # Use a shuffle hash join to stream the token data; a sort-merge join would sort and spill it.
    assignments = repartition_if_large(
        assignments, sum(counts.values()), "row_id"
    ).hint("shuffle_hash")
    return chunks.join(assignments, "row_id").select("row.*", "sequence_id", "offset")


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Aggregate packed chunks into one row per sequence, with ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_chunks = expr(
        "array_sort(collect_list(struct(offset, doc_id, ids))) AS pieces"
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def plan_sequences(
    length_counts: Mapping[int, int], capacity: int
) -> list[tuple[Counter, int]]:
    """Return (packing pattern, repeat count) pairs that cover all chunks in ``length_counts``.

    Each pattern starts with the longest remaining chunk, so that long chunks are not left until the
    end (Fleszar and Hindi, 2002), then adds the combination that best fills the remaining capacity.
    """
    remaining = Counter(dict(sorted(length_counts.items(), reverse=True)))
    plan = []
    while remaining:
        longest = Counter([max(remaining)])
        pattern = longest + solve_subset_sum(
            remaining - longest, capacity - max(remaining)
        )
        repeats = min(remaining[length] // count for length, count in pattern.items())
        remaining -= Counter(
            {length: count * repeats for length, count in pattern.items()}
        )
        plan.append((pattern, repeats))
    return plan


def solve_subset_sum(length_counts: Mapping[int, int], capacity: int) -> Counter:
    """Return the lengths with the largest sum up to ``capacity``, using short ones only as needed.

    Bit ``s`` of the bitset is set if a subset of the lengths processed so far sums to ``s``.
    """
    reachable, steps = 1, []
    for length, count in _binary_split_counts(length_counts, capacity):
        if reachable >> capacity:
            break
        steps.append((length, count, reachable))
        reachable |= (reachable << length * count) & ((2 << capacity) - 1)
    selected = Counter()
    total = reachable.bit_length() - 1
    for length, count, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += count
            total -= length * count
    return selected


def _binary_split_counts(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, int]]:
    """Yield each length, longest first, with counts 1, 2, 4, ... that can sum to any usable count."""
    for length in sorted(length_counts, reverse=True):
        remaining = min(length_counts[length], capacity // length)
        count = 1
        while remaining > 0:
            yield length, min(count, remaining)
            remaining, count = remaining - count, 2 * count


def _assign_slots(plan: list[tuple[Counter, int]]) -> Iterator[tuple]:
    """Map each length in each pattern to a range of positions in the chunks sorted by length."""
    slots, sequence_id = [], 0
    for pattern, repeats in plan:
        offset = 0
        for length, count in pattern.items():
            slots.append((length, sequence_id, offset, count, repeats))
            offset += length * count
        sequence_id += repeats
    position = 0
    for length, sequence_id, offset, count, repeats in sorted(slots):
        yield length, position, position + count * repeats, count, sequence_id, offset
        position += count * repeats


def _build_chunk_batch(
    doc_ids: pa.Array, encoded: pa.ListArray, capacity: int, end_id: int
) -> pa.RecordBatch:
    offsets = encoded.offsets.to_numpy().astype(np.int64)
    token_ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id).astype(
        "<u4", copy=False
    )
    doc_lengths = np.diff(offsets) + 1
    chunk_counts = -(-doc_lengths // capacity)
    doc_indices = lengths_to_row_indices(chunk_counts)
    chunk_indices = concat_ranges(0, chunk_counts)
    ends = (
        doc_lengths[doc_indices]
        - (chunk_counts[doc_indices] - 1 - chunk_indices) * capacity
    )
    starts = np.maximum(ends - capacity, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": to_binary_array(token_ids, lengths_to_offsets(ends - starts)),
        }
    )
