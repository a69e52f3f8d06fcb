"""All documents and addresses in these tests are synthetic."""

import os
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.comparing import assert_same_rows
from tests.llm.corpora import prose, with_conflicting_columns
from tillguard.llm.packing import assemble_sequences
from tillguard.llm.queries import END_OF_DOCUMENT_ID, TOKENIZER_FILE, sequence_layout
from tillguard.session import create_small_df
from tillguard.storage.scratch import stage_table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture
def data_dir(spark, tmp_path):
    def write_tables(doc_rows, benchmark_texts):
        docs_df = with_conflicting_columns(
            create_small_df(spark, doc_rows, DOCUMENTS_SCHEMA)
        )
        docs_df.coalesce(2).write.parquet(f"{tmp_path}/documents.parquet")
        benchmark_df = create_small_df(
            spark, enumerate(benchmark_texts), "item_id bigint, text string"
        )
        benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write_tables


def test_each_stage_processes_full_output_of_previous_stage(spark, data_dir):
    random = Random(1)
    clean_texts = [prose(random, 80) for _ in range(20)]
    benchmark_text = prose(random, 25)
    clean_texts.append(prose(random, 30_000))
    texts = dict(enumerate(clean_texts)) | {
        30: None,
        31: "",
        32: "1 2 3",
        40: clean_texts[3].upper(),
    }
    texts |= {
        41: f"{clean_texts[4]} ka",
        50: f"{clean_texts[5][:99]} {benchmark_text}",
        60: "ka mi@to.example ra",
    }
    rows = [(doc_id, text, "ka", None, None) for doc_id, text in texts.items()]
    input_dir = data_dir(
        [*rows, rows[0], (None, "kami tora", None, "web", 9)], [benchmark_text, None]
    )

    docs_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    expected_dtypes = docs_df.dtypes
    expected_ids = [*texts, 0, None]
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [(30, 31, 32), (0, 40, 41), (50,), ()]
    ):
        docs_df = stage_table(stage(spark, docs_df, input_dir))
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert docs_df.dtypes == expected_dtypes
        assert_same_rows(docs_df.select("doc_id"), zip(expected_ids))

    texts |= {60: "ka [EMAIL] ra", None: "kami tora"}
    expected = [(doc_id, texts[doc_id], len(texts[doc_id])) for doc_id in expected_ids]
    assert_same_rows(docs_df.select("doc_id", "text", "n_chars"), expected)
    _, pack = corpus_pipeline.STAGES[-1]
    assert_same_rows(
        pack(spark, docs_df, input_dir).drop("ids"), sequence_layout(docs_df).collect()
    )


def test_packed_output_contains_all_tokens_of_masked_texts(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-2:])
    texts = [
        "ka mi@to.example ra",
        *(prose(Random(size), size) for size in (40, 80, 2000)),
    ]
    input_dir = data_dir(
        [(doc_id, text, "ka", None, None) for doc_id, text in enumerate(texts)], []
    )
    packed_df = corpus_pipeline.run(spark, input_dir)
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    tokens_by_doc = [[] for _ in texts]
    for piece in packed_df.orderBy("piece").collect():
        token_ids = np.frombuffer(sequences[piece.sequence_id], "<u4")
        tokens_by_doc[piece.doc_id] += token_ids[
            piece.offset : piece.offset + piece.length
        ].tolist()

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    encodings = tokenizer.encode_batch(
        ["ka [EMAIL] ra", *texts[1:]], add_special_tokens=False
    )
    assert tokens_by_doc == [
        [*encoding.ids, END_OF_DOCUMENT_ID] for encoding in encodings
    ]


def test_pipeline_handles_empty_corpus(spark, data_dir):
    packed_df = corpus_pipeline.run(spark, data_dir([], []))
    assert "sequence_id" in packed_df.columns and packed_df.collect() == []
