"""Test the array routines used in Spark tasks against pure-Python reference implementations."""

import re
from itertools import pairwise, product
from unicodedata import category

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import documents, create_labels_df
from tillguard.llm import chains, subsequence
from tillguard.llm.arrays import split_by_weight, run_start_mask
from tillguard.llm.learning import SampleLimits, sample_labelled_docs
from tillguard.llm.text import Words, is_letter, is_not_space

TEXTS = st.lists(st.text("ab Z9.\t\n\x0b\x00é́ß中🙂\xa0", max_size=90), max_size=5)


@settings(deadline=None)
@given(TEXTS)
def test_words_and_positions_match_regex_scan(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:], is_letter)
    masks = [
        "".join("x" if category(char)[0] in "LM" else " " for char in text)
        for text in texts
    ]
    spans = [
        (i, *match.span())
        for i, mask in enumerate(masks)
        for match in re.finditer("x+", mask)
    ]
    assert list(zip(words.texts(), *words.positions(np.arange(len(spans))))) == spans
    vocabulary, indices = words.vocabulary()
    assert vocabulary.take(indices).to_pylist() == [
        texts[i][start:end] for i, start, end in spans
    ]


def test_word_hash_depends_on_every_byte():
    distinct_words = [
        "a" * prefix_len + "\0" + "a" * suffix_len
        for prefix_len in range(70)
        for suffix_len in range(12)
    ]
    hashes = (
        Words(pa.array([" ".join(distinct_words)] * 2), is_not_space)
        .hashes()
        .reshape(2, -1)
    )
    assert len(set(hashes[0])) == len(distinct_words) and (hashes[0] == hashes[1]).all()


def test_split_by_weight_covers_all_rows_and_splits_after_oversized_row():
    assert list(split_by_weight(np.array([4, 4, 50, 1, 1]), 10)) == [
        slice(0, 3),
        slice(3, 5),
    ]
    assert list(split_by_weight(np.array([], int), 10)) == []


def lcs_length(left, right):
    row = [0] * (len(right) + 1)
    for left_item in left:
        prev_row = row[:]
        for j, right_item in enumerate(right):
            row[j + 1] = (
                prev_row[j] + 1
                if left_item == right_item
                else max(row[j], prev_row[j + 1])
            )
    return row[-1]


@settings(deadline=None, max_examples=300)
@given(st.text("abcd", max_size=40), st.text("abce", max_size=40), st.booleans())
def test_alignments_are_longest_common_subsequences(left, right, simulate_long_input):
    with pytest.MonkeyPatch.context() as patch:
        if simulate_long_input:
            patch.setattr(subsequence, "_MAX_TABLE_CELLS", 12)
            patch.setattr(subsequence, "_STRIP_COLUMNS", 5)
        pairs = subsequence.align(left, right)
    assert len(pairs) == lcs_length(left, right)
    assert all(left[i] == right[j] for i, j in pairs)
    assert all(i < k and j < m for (i, j), (k, m) in pairwise(pairs))


def test_chain_inference_matches_brute_force(monkeypatch):
    monkeypatch.setattr(chains, "_STRETCH", 2)
    rng = np.random.default_rng(0)
    lengths = np.array([7, 1, 4])
    emissions = rng.normal(size=(3, 12))
    transitions = 2 * rng.normal(size=(3, 3))
    expected_marginals, expected_labels = [], []
    for seq_emissions in np.split(emissions, np.cumsum(lengths)[:-1], axis=1):
        paths = np.array(list(product(range(3), repeat=seq_emissions.shape[1])))
        scores = seq_emissions[paths, np.arange(seq_emissions.shape[1])].sum(1)
        weights = np.exp(scores + transitions[paths[:, :-1], paths[:, 1:]].sum(1))
        expected_marginals.append(
            [weights @ (paths == label) / weights.sum() for label in range(3)]
        )
        expected_labels += paths[weights.argmax()].tolist()
    is_first = run_start_mask(np.repeat([0, 1, 2], lengths))
    actual_marginals = chains.Posterior(emissions, transitions, is_first).marginals
    assert actual_marginals == pytest.approx(np.hstack(expected_marginals), abs=1e-4)
    assert (
        chains.viterbi_decode(emissions, transitions, lengths).tolist()
        == expected_labels
    )


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    docs = documents(spark, [f"text {i:05}" for i in range(1000)])
    labels_df = create_labels_df(spark, [1] * 10 + [None] * 90 + [0] * 900)
    sample = sample_labelled_docs(docs, labels_df, SampleLimits(rows=50))
    assert sorted(sample.labels) == [0] * 40 + [1] * 10
    assert sample.class_sizes == {0: 900, 1: 10}
    byte_limited_sample = sample_labelled_docs(
        docs.repartition(5), labels_df, SampleLimits(rows=50, text_bytes=200)
    )
    assert byte_limited_sample.texts.to_pylist() == sample.texts.to_pylist()[:20]
