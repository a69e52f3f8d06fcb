"""All addresses and numbers in these tests are synthetic."""

import hashlib
import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_column_by_id, documents, prose
from tests.llm.numeric_gradients import assert_gradients_match
from tillguard.llm import pii, queries, span_tagger
from tillguard.llm.pii_patterns import PII_KINDS, find_pattern_spans


def reference_spans(text):
    def extract_digits(match):
        return [int(char) for char in match if char.isdigit()]

    def is_luhn_valid(digits):
        doubled = "".join(
            str(n * (1 + position % 2)) for position, n in enumerate(reversed(digits))
        )
        return sum(extract_digits(doubled)) % 10 == 0

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 12 <= len(extract_digits(m)) <= 19
            and is_luhn_valid(extract_digits(m)),
        ),
        (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(extract_digits(m)) <= 15),
    ]
    matches = [
        (match.start(), kind, match.end())
        for kind, (pattern, is_valid) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return [(PII_KINDS[kind], start, end) for start, kind, end in sorted(matches)]


def random_weights(seed):
    rng = np.random.default_rng(seed)
    initial_weights = span_tagger.initial_weights(rng, 5)
    return {
        name: rng.normal(0, 0.4, values.shape)
        for name, values in initial_weights.items()
    }


@pytest.fixture(scope="module")
def tagger(spark):
    random = Random(1)
    return pii.train_pii_tagger(
        documents(spark, [None, *(prose(random, 80) for _ in range(50))])
    )


def test_linear_time_patterns_match_reference_regexes():
    parts = [
        *"@@..-- +(_é0",
        "a",
        "b.c",
        "1.2",
        "255.",
        "0256",
        "007",
        "4111",
        "1111 1111",
        "+49",
    ]
    random, kinds = Random(2), set()
    for _ in range(20_000):
        text = "".join(random.choices(parts, k=12))
        assert (spans := find_pattern_spans(text)) == reference_spans(text)
        kinds |= {span.kind for span in spans}
    assert kinds == set(PII_KINDS)
    assert find_pattern_spans("a" * 10**6 + " @ " + "9" * 10**6 + ".1.1.1") == []


def test_backpropagation_matches_numerical_gradients():
    rng = np.random.default_rng(3)
    windows = rng.integers(0, 128, (9, 1))
    tags = rng.integers(0, 5, 9)

    def compute_loss(weights):
        hidden = span_tagger.run_lstm(weights, windows)
        scores = (weights["output"] @ hidden + weights["bias"])[..., 0]
        log_alpha = scores[0]
        transitions = weights["transitions"]
        gold_score = scores[np.arange(9), tags].sum()
        for row in scores[1:]:
            log_alpha = np.logaddexp.reduce(log_alpha[:, None] + transitions) + row
        crf_loss = (
            np.logaddexp.reduce(log_alpha)
            - gold_score
            - transitions[tags[:-1], tags[1:]].sum()
        )
        return crf_loss + np.logaddexp.reduce(scores, axis=1).sum() - gold_score

    weights = random_weights(4)
    cell_state = np.zeros((2, span_tagger._HIDDEN, 1))
    gradients = span_tagger.gradients(weights, windows, tags[:, None], cell_state)
    assert_gradients_match(weights, gradients, compute_loss)


def test_skipping_high_confidence_characters_preserves_decoded_spans(monkeypatch):
    weights = random_weights(5)
    weights["output"] *= 20
    weights["bias"][0] += 3
    tagger = span_tagger.SpanTagger("xy", weights)
    texts = pa.array([prose(Random(6), 900), "", "ka"])
    symbols, _ = span_tagger._concat_with_padding(texts)
    spans_with_skipping = tagger.find(texts)
    decoded_count = len(tagger._doubtful_characters(symbols)[0])
    monkeypatch.setattr(
        span_tagger,
        "_greatest_gains",
        lambda transitions: np.full(len(transitions), np.inf),
    )
    assert 0 < decoded_count < 0.9 * len(tagger._doubtful_characters(symbols)[0])
    assert spans_with_skipping[0] and spans_with_skipping == tagger.find(texts)


@pytest.mark.parametrize(
    "kind, value",
    [
        ("email", "kamito [at] rasino [dot] com"),
        ("phone", "(415) 555-0134"),
        ("card", "4111 1111 1111 1112"),
        ("ip", "10[.]21[.]133[.]4"),
    ],
)
def test_detects_nonstandard_formats_across_window_boundaries(tagger, kind, value):
    filler = prose(Random(7), 90)
    offsets = range(345, 395)
    spans = tagger.find(
        pa.array([f"{filler[1 - offset :]} {value} {filler}" for offset in offsets])
    )
    assert find_pattern_spans(value) == []
    assert spans == [[(kind, offset, offset + len(value))] for offset in offsets]


def test_spans_use_code_point_offsets_and_include_base_spans(spark, tagger):
    text = "🙂é a@b.co ka +4 111 111 111 119 mi 415-555-0134"
    docs_df = documents(spark, [*EDGE_CASE_TEXTS, text])
    *edge_case_spans, spans = collect_column_by_id(
        pii.with_pii_spans(docs_df, tagger), "pii"
    )
    assert edge_case_spans == [[]] * len(EDGE_CASE_TEXTS)
    assert [
        (span.kind, text[span.start : span.end], span.is_base) for span in spans
    ] == [
        ("email", "a@b.co", True),
        ("phone", "+4 111 111 111 119", True),
        ("card", "4 111 111 111 119", True),
        ("phone", "415-555-0134", False),
    ]


def test_masking_replaces_only_pii_spans(spark, tagger):
    clean_texts = [
        *EDGE_CASE_TEXTS,
        "ka 3.10.2 mi 2024-05-17 to $12.50 na 1,234,567",
        prose(Random(8), 9000),
    ]
    input_df = documents(
        spark, [*clean_texts, "é +4 111 111 111 119 10.20.30.1 ka a@b.co"]
    )
    expected_df = documents(spark, [*clean_texts, "é [PHONE] [IP] ka [EMAIL]"])
    assert_same_rows(pii.mask_pii(input_df, tagger), expected_df.collect())
    assert pii.mask_pii(documents(spark, []), tagger).collect() == []


def test_sample_document_spans_match_reference_regexes(spark, medium_data):
    docs_df = queries.read_corpus_table(spark, medium_data, "documents").select(
        "doc_id", "text"
    )
    extra_matches = []
    for row in (
        queries.personal_data(spark, medium_data)
        .join(docs_df, "doc_id", "full")
        .collect()
    ):
        base_spans = reference_spans(row.text)
        serialized = [f"{kind}:{start}:{end}" for kind, start, end in base_spans]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in base_spans) for kind in PII_KINDS
        ]
        spans = set(filter(None, row.spans.split(",")))
        assert spans >= set(serialized)
        extra_matches += [
            row.text[slice(*map(int, span.split(":")[1:]))]
            for span in spans - set(serialized)
        ]
    # In the sample data, the regexes only miss card numbers with an invalid check digit.
    assert extra_matches and all(
        re.fullmatch("[0-9]{16}( [0-9]{16})*", value) for value in extra_matches
    )
