from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    documents,
    create_labels_df,
    prose,
    random_words,
)
from tests.llm.numeric_gradients import assert_gradients_match
from tillguard.llm import quality, queries


def junk(random, count):
    """Generate deliberately corrupted, low-quality text."""
    suffixes = ["!!", " |", "$$"]
    return " ".join(
        word.upper() + random.choice(suffixes) for word in random_words(random, count)
    )


@pytest.fixture(scope="module")
def model(spark):
    random = Random(1)
    texts = [
        make_text(random, random.randint(5, 200)) for make_text in [junk, prose] * 60
    ] + [None, "ka", ""]
    labels_df = create_labels_df(spark, [0, 1] * 60 + [0, None, 7, 1])
    return quality.train_quality_model(documents(spark, texts), labels_df, steps=120)


def test_backpropagation_matches_numerical_gradients():
    rng = np.random.default_rng(1)
    initial_weights = quality.init_weights(rng)
    weights = {
        name: rng.normal(0, 0.2, values.shape)
        for name, values in initial_weights.items()
    }
    chunks = rng.integers(33, 127, (4, quality.CHUNK_BYTES))
    labels = np.array([0, 1, 1, 0])
    texts = pa.array([bytes(chunk.tolist()).decode() for chunk in chunks])

    def compute_loss(weights):
        scores = quality.QualityModel(weights).score(texts).to_numpy()
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    assert_gradients_match(
        weights, quality.gradients(weights, chunks, labels), compute_loss
    )


def test_corrupted_text_affects_score_at_any_position(model):
    random = Random(2)
    good = prose(random, 3000)
    bad = junk(random, 12_000)
    clean_score, bad_suffix_score, bad_prefix_score = model.score(
        pa.array([good, good + bad, bad + good])
    ).to_pylist()
    assert clean_score > 0.9 and bad_suffix_score < 0.1 and bad_prefix_score < 0.1
    assert (
        len(set(model.score(pa.array([good + "kakaka", good + "KA$$!!"])).to_pylist()))
        == 2
    )


def test_edge_case_texts_get_valid_scores(spark, model):
    scores = collect_column_by_id(
        quality.with_quality_score(documents(spark, EDGE_CASE_TEXTS), model), "score"
    )
    assert len(scores) == len(EDGE_CASE_TEXTS) and all(
        0 <= score <= 1 for score in scores
    )
    assert (scores[0], scores[-1]) == pytest.approx((scores[1], scores[-2]))
    assert quality.with_quality_score(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("labels, score", [([], 0.5), ([1, 1], 0.75)])
def test_score_falls_back_to_smoothed_prior_when_class_is_missing(spark, labels, score):
    model = quality.train_quality_model(
        documents(spark, ["a", "b"]), create_labels_df(spark, labels)
    )
    assert model.score(pa.array(["", "ka"])).to_pylist() == pytest.approx([score] * 2)


def test_held_out_accuracy_on_sample_documents(spark, medium_data):
    labels_df = queries.read_corpus_table(spark, medium_data, "labels")
    rows = (
        queries.quality_scores(spark, medium_data).join(labels_df, "doc_id").collect()
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and row.quality == label
        ]
        assert sum(is_correct) >= 0.8 * len(is_correct) > 0
