import os
import zlib
from collections import Counter
from itertools import accumulate, combinations
from math import ceil
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, create_docs_df
from tillguard.errors import InputError
from tillguard.llm import packing, queries
from tillguard.llm.tokens import TokenEncoder

TEXT_FRAGMENTS = [
    *" \n\t.,'1aZé中🙂\xa0\x85\x1c 　",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


def expected_chunks(tokenizer_file, rows, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for chunk_index, end in enumerate(range(len(ids), 0, -capacity)[::-1]):
            start = max(end - capacity, 0)
            yield doc_id, chunk_index, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_cached_encoding_matches_reference_tokenizer(tokenizer_file, name):
    tokenizer_json = Path(tokenizer_file).with_name(name).read_text()
    encoder = TokenEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    random = Random(1)
    for _ in range(4):
        texts = [
            "".join(random.choices(TEXT_FRAGMENTS, k=random.randrange(12)))
            for _ in range(2000)
        ]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == expected
    assert encoder.encode(pa.array([""])).to_pylist() == [[]]


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=9), st.integers(0, 60))
def test_subset_sum_solution_is_optimal(lengths, capacity):
    selected = packing.solve_subset_sum(Counter(lengths), capacity)
    sums = {
        sum(subset)
        for size in range(len(lengths) + 1)
        for subset in combinations(lengths, size)
    }
    assert selected <= Counter(lengths)
    assert sum(selected.elements()) == max(total for total in sums if total <= capacity)


def test_plan_outperforms_best_fit_and_does_not_grow_with_corpus_size():
    num_chunks = 10**12
    plan = packing.plan_sequences(
        {5: num_chunks, 4: num_chunks, 3: 3 * num_chunks, 2: num_chunks}, 10
    )
    assert len(plan) <= 4 and sum(repeats for _, repeats in plan) == 2 * num_chunks
    assert all(sum(pattern.elements()) == 10 for pattern, _ in plan)


def test_sequences_contain_every_token_exactly_once(spark, tokenizer_file):
    random = Random(3)
    texts = EDGE_CASE_TEXTS + [prose(random, random.randrange(120)) for _ in range(200)]
    rows = [*enumerate(texts), (None, "ka"), (9, texts[9])]
    chunks_df = packing.tokenize_and_chunk(
        create_docs_df(spark, rows), tokenizer_file, capacity=128, end_id=2
    )
    packed_df = packing.pack_chunks(chunks_df.selectExpr("*", "'x' AS offset"), 128)
    expected = list(expected_chunks(tokenizer_file, rows, 128))
    assert_same_rows(packed_df.select(chunks_df.columns), expected)

    sequences = dict(
        packing.assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    assert sum(map(len, sequences.values())) == sum(
        len(chunk[-1]) for chunk in expected
    )
    assert max(map(len, sequences.values())) == 4 * 128
    assert all(
        sequences[row.sequence_id].startswith(row.ids, 4 * row.offset)
        for row in packed_df.collect()
    )


def test_handles_empty_input_and_rejects_oversized_chunk(spark, tokenizer_file):
    assert queries.sequence_layout(documents(spark, [])).collect() == []
    chunks_df = packing.tokenize_and_chunk(
        documents(spark, ["a b c d"]), tokenizer_file, 9, end_id=2
    )
    with pytest.raises(InputError, match="from 1 to 3"):
        packing.pack_chunks(chunks_df, 3)


def test_sample_documents_are_packed_near_lower_bound(
    spark, medium_data, tokenizer_file
):
    rows = (
        queries.read_corpus_table(spark, medium_data, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = queries.packed_sequences(spark, medium_data).orderBy("offset").collect()
    expected = expected_chunks(tokenizer_file, rows, 1024)
    assert_same_rows(
        [row[:5] for row in actual],
        [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected],
    )
    sequences = {}
    for row in actual:
        sequences.setdefault(row.sequence_id, []).append(row)
    for chunks in sequences.values():
        *offsets, total = accumulate((chunk.length for chunk in chunks), initial=0)
        assert [chunk.offset for chunk in chunks] == offsets and total <= 1024
    assert len(sequences) <= 1.01 * ceil(sum(row.length for row in actual) / 1024)


def test_chunk_numbering_does_not_write_extra_copy_of_tokens(spark, own_scratch):
    ids_expr = "unhex(array_join(transform(sequence(1, 64), n -> sha2(concat(id, '-', n), 512)), ''))"
    chunks_df = spark.range(500).selectExpr(
        "id doc_id", "0 piece", "1024L length", f"{ids_expr} ids"
    )
    packed_df = packing.pack_chunks(chunks_df, 1024)
    assert_same_rows(packed_df.select(chunks_df.columns), chunks_df.collect())
    assert (
        0
        < sum(file.stat().st_size for file in own_scratch.rglob("*"))
        < 1.3 * 500 * 4096
    )
