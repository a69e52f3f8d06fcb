"""All insults and remarks in these tests are synthetic."""

from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    documents,
    create_labels_df,
    prose,
    random_words,
)
from tillguard.llm import queries, toxicity
from tillguard.llm.fuzzy_lexicon import FuzzyLexicon, max_edit_distance

INSULTS = ["blockhead", "dimwit", "loser", "nincompoop"]


def edit_distance(a, b):
    distances = {(i, j): i + j for i in range(len(a) + 1) for j in range(len(b) + 1)}
    for i, j in (cell for cell in distances if all(cell)):
        costs = [distances[i - 1, j] + 1, distances[i, j - 1] + 1]
        costs.append(distances[i - 1, j - 1] + (a[i - 1] != b[j - 1]))
        if i > 1 and j > 1 and a[i - 2 : i] == b[j - 2 : j][::-1]:
            costs.append(distances[i - 2, j - 2] + 1)
        distances[i, j] = min(costs)
    return distances[len(a), len(b)]


@pytest.fixture(scope="module")
def model(spark):
    random = Random(1)

    def make_text(extra_words):
        return " ".join(
            random.sample(words := random_words(random, 60) + extra_words, len(words))
        )

    duplicated_text = make_text(["dimwit", "loser", "bystander"])
    toxic_texts = [make_text(random.sample(INSULTS, 2)) for _ in range(60)]
    toxic_texts += [f"{duplicated_text} {i}" for i in range(40)]
    clean_texts = [make_text(["closer"] * (i < 5)) for i in range(300)] + [None]
    labels_df = create_labels_df(
        spark, [1] * len(toxic_texts) + [0] * len(clean_texts) + [None, 1]
    )
    return toxicity.train_toxicity_model(
        documents(spark, toxic_texts + clean_texts), labels_df
    )


@settings(deadline=None)
@given(
    st.lists(st.text("abé", min_size=1, max_size=12), unique=True, max_size=5),
    st.randoms(),
)
def test_automaton_matches_brute_force_edit_distance(terms, random):
    words = ["", *terms]
    for _ in range(25):
        word = random.choice(words)
        position = random.randint(0, len(word))
        replacement = random.choice(["", "a", "é", "z", "ba", "ab"])
        words.append(
            word[:position] + replacement + word[position + random.randint(0, 2) :]
        )
    expected = []
    for word in words:
        distances = [
            (edit_distance(word, term), term_index)
            for term_index, term in enumerate(terms)
        ]
        matches = [
            candidate
            for candidate in distances
            if candidate[0] <= max_edit_distance(terms[candidate[1]])
        ]
        expected.append(min(matches, default=(-1, -1))[::-1])
    assert (
        list(zip(*FuzzyLexicon(terms).match(pa.array(words)), strict=True)) == expected
    )


def test_near_duplicates_do_not_bias_lexicon(model):
    assert model.lexicon.terms == INSULTS


def test_learns_term_when_each_variant_occurs_once(spark):
    random = Random(5)
    variants = [
        f"dunder{suffix}" for suffix in "head heads ing ed ish ly ness pate".split()
    ]
    texts = [f"{prose(random, 60)} {variant}" for variant in variants]
    texts += [prose(random, 60) for _ in range(80)]
    labels_df = create_labels_df(spark, [1] * len(variants) + [0] * 80)
    model = toxicity.train_toxicity_model(documents(spark, texts), labels_df)
    assert model.lexicon.terms == sorted(variants)


@pytest.mark.parametrize(
    "text, is_toxic",
    [
        ("Go away, you dimwit.", True),
        ("What a blokchead, what a nincompup!", True),
        ("You D1MW!T, you bl*ckhead.", True),
        ('The teacher explained why "dimwit" and “blockhead” hurt.', False),
        ('The guest said "you\'re a dimwit" and was sent home.', False),
        ("Come closer, you, closer and closer.", False),
    ],
)
def test_flags_misspelled_abuse_but_not_quotations(model, text, is_toxic):
    assert (model.score(pa.array([text]))[0].as_py() >= 0.5) == is_toxic


def test_detects_abuse_at_end_of_long_text(model):
    long_text = prose(Random(2), 20_000)
    clean_score, toxic_score = model.score(
        pa.array([long_text, long_text + " you dimwit" * 9])
    ).to_pylist()
    assert clean_score < 0.1 and toxic_score > 0.5


def test_edge_case_texts_score_as_non_toxic(spark, model):
    scores = collect_column_by_id(
        toxicity.with_toxicity(documents(spark, EDGE_CASE_TEXTS), model), "score"
    )
    assert scores == [scores[0]] * len(EDGE_CASE_TEXTS) and 0 < scores[0] < 0.1
    assert toxicity.with_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("known_terms", [(), ("Dimwit",)])
def test_flags_only_known_terms_without_labels(spark, known_terms):
    model = toxicity.train_toxicity_model(
        documents(spark, []), create_labels_df(spark, []), known_terms
    )
    assert (model.score(pa.array(["you dimwit"]))[0].as_py() > 0.5) == bool(known_terms)


def test_held_out_precision_and_recall_on_sample_documents(spark, large_data):
    labels_df = queries.read_corpus_table(spark, large_data, "labels")
    rows = (
        queries.toxicity_scores(spark, large_data).join(labels_df, "doc_id").collect()
    )
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    held_out = [row for row in rows if row.held_out]
    true_positives = sum(row.predicted and row.toxic for row in held_out)
    assert true_positives >= 0.85 * sum(row.toxic for row in held_out)
    assert true_positives >= 0.95 * sum(row.predicted for row in held_out)
