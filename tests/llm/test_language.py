import zlib
from random import Random

import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_column_by_id,
    documents,
    prose,
)
from tillguard.llm import language, queries
from tillguard.session import create_small_df

LABELLED_DOCS_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    random = Random(1)
    rows = [(prose(random, 60, lang), lang) for lang in [*SYLLABLES] * 20]
    rows += [(None, "none"), ("123", "digits"), ("ka mi", None)]
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return language.train_language_model(
        create_small_df(spark, rows_with_ids + rows_with_ids[:1], LABELLED_DOCS_SCHEMA)
    )


def test_code_switched_text_is_labelled_per_span(spark, model):
    random = Random(2)
    segments = [(lang, prose(random, 150, lang)) for lang in ("zu", "ел", "ka", "zu")]
    text = " 🙂 — ".join(segment for _, segment in segments)
    docs = documents(spark, [text, None, "1 2"])
    spans, *empty_spans = collect_column_by_id(
        language.with_language_spans(docs, model), "spans"
    )
    assert [(span.lang, text[span.start : span.end]) for span in spans] == segments
    assert empty_spans == [[], []]


def test_unknown_word_is_labelled_from_context(model):
    spans = model.spans(
        pa.array(["kami tora λόγος nisa moki", "zügel berg λόγος pfeung lach"])
    )
    assert [
        [span["lang"] for span in doc_spans] for doc_spans in spans.to_pylist()
    ] == [["ka"], ["zu"]]


def test_prediction_uses_full_text(model):
    random = Random(3)
    (prediction,) = model.identify(
        pa.array([f"{prose(random, 9000, 'zu')} {prose(random, 27_000)}"])
    )
    assert prediction.as_py() == {"lang": "ka", "score": pytest.approx(0.75, abs=0.01)}


def test_handles_edge_case_texts(spark, model):
    predictions = collect_column_by_id(
        language.with_language(documents(spark, EDGE_CASE_TEXTS), model), "language"
    )
    assert predictions[:4] == [("und", 0.0)] * 4
    assert all(lang in SYLLABLES and 0 < score <= 1 for lang, score in predictions[4:])
    assert predictions[-1] == predictions[-2] and predictions[-1].lang == "ka"


def test_filter_keeps_only_documents_with_a_dominant_language(spark, model):
    random = Random(4)
    mixed_text = " ".join(prose(random, 30, lang) for lang in SYLLABLES)
    docs = documents(
        spark, [prose(random, 9), prose(random, 9, "zu"), mixed_text, None, "42"]
    )
    assert_same_rows(
        language.filter_by_language(docs, model), docs.filter("doc_id < 2").collect()
    )
    assert collect_column_by_id(
        language.filter_by_language(docs, model, wanted=["zu"]), "doc_id"
    ) == [1]


def test_model_without_labels_predicts_undetermined(spark):
    model = language.train_language_model(
        create_small_df(spark, [], LABELLED_DOCS_SCHEMA)
    )
    assert model.identify(pa.array(["ka"])).to_pylist() == [
        {"lang": "und", "score": 0.0}
    ]
    assert (
        language.filter_by_language(documents(spark, ["ka", None]), model).count() == 2
    )


def test_empty_input_returns_no_rows(spark, model):
    assert language.filter_by_language(documents(spark, []), model).collect() == []


def test_held_out_accuracy_on_sample_documents(spark, medium_data):
    docs = queries.read_corpus_table(spark, medium_data, "documents").select(
        "doc_id", "lang"
    )
    rows = queries.document_languages(spark, medium_data).join(docs, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert len(rows) == docs.count() and sum(is_correct) >= 0.98 * len(is_correct)
