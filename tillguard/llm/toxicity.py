"""Toxicity scoring with a learned lexicon, fuzzy matching and context weighting.

Each match has a weight. It is reduced for misspellings, strongly reduced for quotations and
reported speech, and increased when the match addresses the reader. Logistic regression converts the
total weight and its density into a probability.
"""

import re
from collections import Counter
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillguard.llm.arrays import run_start_mask
from tillguard.llm.fuzzy_lexicon import FuzzyLexicon
from tillguard.llm.learning import SampleLimits, sample_binary_labelled_docs, sigmoid
from tillguard.llm.shingles import ShingleSets
from tillguard.llm.tasks import broadcast_function
from tillguard.llm.text import Words, is_letter_or_digit, map_texts, iter_text_chunks

# Reported-speech markers and second-person words in English, German, French and Spanish.
_REPORTED_SPEECH_WORDS = frozenset(
    """said says wrote called calling quoted quote word words term slur insult sagte schrieb nannte
    wort begriff zitat déclaré écrit traité mot terme insulte dijo escribió llamó palabra término
    insulto""".split()
)
_SECOND_PERSON_WORDS = frozenset(
    "you your yourself dich dir dein deine bist tu toi vous tú eres usted ustedes".split()
)
_OPEN_QUOTE = re.compile(
    r"""(?:^|[\s(:])["“„«'‘](?:[^"“”„«»'‘’\n]|(?<=\w)['’](?=\w))*\Z"""
)
_CLOSE_QUOTE = re.compile(r"""[^\n]*?["”“»'’](?!\w)""")
_WINDOW_CHARACTERS, _WINDOW_WORDS = 160, 5
_QUOTED = 0.2
_REPORTED = 0.4
_AIMED = 2.0
_MISSPELLED = 0.9
_STEM_LENGTH = 5

# Prior for the logistic regression coefficients: intercept, total match weight and match density.
_PRIOR_COEFFICIENTS = np.array([-4.0, 2.0, 2.0])


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon scorer: ``harmless`` allowlists fuzzy matches; ``near_weights`` weights the rest."""

    lexicon: FuzzyLexicon
    harmless: frozenset[str]
    near_weights: np.ndarray
    curve: np.ndarray

    def score(self, texts: pa.Array) -> pa.Array:
        return pa.array(sigmoid((self.measure(texts) * self.curve).sum(axis=1)))

    def measure(self, texts: pa.Array) -> np.ndarray:
        """Return features per text: 1, log1p(total match weight), log1p(weight per 100 words)."""
        words = _words(texts)
        vocabulary, word_ids = words.vocabulary()
        term_ids, edits = self.lexicon.match(vocabulary)
        weights = (edits == 0).astype(float)
        fuzzy_ids = np.flatnonzero(edits > 0)
        is_suspect = [
            word not in self.harmless for word in vocabulary.take(fuzzy_ids).to_pylist()
        ]
        weights[fuzzy_ids] = self.near_weights[term_ids[fuzzy_ids]] * is_suspect
        matches = np.flatnonzero((weights > 0)[word_ids])
        text_ids = words.texts()[matches]
        strings = texts.to_pylist()
        spans = np.column_stack([text_ids, *words.positions(matches)]).tolist()
        factors = [
            context_factor(strings[text_id], start, end)
            for text_id, start, end in spans
        ]
        total_weight = np.bincount(
            text_ids, weights[word_ids[matches]] * factors, len(texts)
        )
        density = 100 * total_weight / (words.counts + 25)
        return np.column_stack(
            [np.ones(len(texts)), np.log1p(total_weight), np.log1p(density)]
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: tuple[str, ...] = (),
    limits: SampleLimits = SampleLimits(6000, 32 << 20),
) -> ToxicityModel:
    """Train on the 0/1 ``label`` of each ``doc_id`` in ``labels``, sampling up to ``limits``.

    The lexicon combines ``known_terms`` with words that distinguish toxic from clean texts. Without
    labels, the model uses only the known terms and the prior coefficients.
    """
    sample = sample_binary_labelled_docs(docs, labels, limits)
    dedup_mask = _near_dedup_mask(sample.texts)
    texts = sample.texts.filter(dedup_mask)
    is_toxic = sample.labels[dedup_mask] == 1
    vocabulary, text_ids, word_ids = _word_occurrences(texts)
    learned_terms = _select_discriminative_words(
        vocabulary, text_ids, word_ids, is_toxic
    )
    lexicon = FuzzyLexicon(sorted({*learned_terms, *map(str.lower, known_terms)}))

    term_ids, edits = lexicon.match(vocabulary)
    clean_freq = np.bincount(word_ids[~is_toxic[text_ids]], minlength=len(vocabulary))
    allowlist = frozenset(vocabulary.filter((edits > 0) & (clean_freq > 0)).to_pylist())
    # Good-Turing: benign fuzzy matches seen once estimate how many are unseen (Good, 1953).
    singletons = np.bincount(
        term_ids[(edits > 0) & (clean_freq == 1)], minlength=len(lexicon.terms)
    )
    model = ToxicityModel(
        lexicon, allowlist, _MISSPELLED / (1 + singletons), _PRIOR_COEFFICIENTS
    )
    if is_toxic.all() or not is_toxic.any():
        return model
    features = np.concatenate(
        [model.measure(texts[chunk]) for chunk in iter_text_chunks(texts)]
    )
    return replace(
        model, curve=_fit_logistic_regression(features, is_toxic, sample.class_sizes)
    )


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, output_column: str = "score"
) -> DataFrame:
    """Add or replace ``output_column`` with each row's probability of being toxic.

    Null and empty texts get the same score as a text with no matches. Requires no shuffle.
    """
    score_fn = broadcast_function(docs.sparkSession, model.score)
    return docs.withColumn(output_column, map_texts(score_fn, "text", "double"))


def context_factor(text: str, start: int, end: int) -> float:
    """Return the weight multiplier for a match, based on its context window."""
    before = text[max(start - _WINDOW_CHARACTERS, 0) : start]
    after = text[end : end + _WINDOW_CHARACTERS]
    is_quoted = _OPEN_QUOTE.search(before) and _CLOSE_QUOTE.match(after)
    prev_words = re.findall(r"\w+", re.split(r"[.!?\n]", before)[-1].lower())[
        -_WINDOW_WORDS:
    ]
    next_words = re.findall(r"\w+", re.split(r"[.!?\n]", after)[0].lower())[
        :_WINDOW_WORDS
    ]
    factor = (
        1.0 if _REPORTED_SPEECH_WORDS.isdisjoint(prev_words + next_words) else _REPORTED
    )
    if is_quoted:
        return factor * _QUOTED
    return (
        factor
        if _SECOND_PERSON_WORDS.isdisjoint(prev_words + next_words)
        else factor * _AIMED
    )


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    """Flag letters, digits and symbols that obfuscate a single letter inside a word."""
    mask = is_letter_or_digit(data)
    is_symbol = np.logical_or.reduce([data[1:-1] == symbol for symbol in b"*@$!"])
    mask[1:-1] |= is_symbol & mask[:-2] & mask[2:]
    return mask


def _words(texts: pa.Array) -> Words:
    return Words(pc.utf8_lower(texts), _is_word_byte)


def _near_dedup_mask(texts: pa.Array) -> np.ndarray:
    """Flag one text per near-duplicate group, so repeated words do not appear discriminative."""
    seen, is_first = set(), []
    for chunk in iter_text_chunks(texts):
        for shingles in ShingleSets.of_texts(texts[chunk], 3).each():
            sketch = set(shingles[:16].tolist())
            is_first.append(2 * len(sketch & seen) <= len(sketch))
            seen |= sketch
    return np.array(is_first, bool)


def _word_occurrences(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary and the distinct (text index, word index) pairs as parallel arrays."""
    vocabs = [pa.array([], pa.large_string())]
    pairs = [np.empty((2, 0), np.int32)]
    for chunk in iter_text_chunks(texts):
        words = _words(texts[chunk])
        vocabulary, vocab_idx = words.vocabulary()
        pair_keys = np.sort(words.texts() << 32 | vocab_idx)
        text_ids, word_ids = np.divmod(pair_keys[run_start_mask(pair_keys)], 1 << 32)
        pairs.append(
            np.array(
                [text_ids + chunk.start, word_ids + sum(map(len, vocabs))], np.int32
            )
        )
        vocabs.append(vocabulary)
    merged, (text_ids, word_ids) = pc.dictionary_encode(
        pa.concat_arrays(vocabs)
    ), np.hstack(pairs)
    return merged.dictionary, text_ids, merged.indices.to_numpy()[word_ids]


def _select_discriminative_words(
    vocabulary: pa.Array,
    text_ids: np.ndarray,
    word_ids: np.ndarray,
    is_toxic: np.ndarray,
) -> list[str]:
    """Select statistically significant words that are at least 20x as frequent in toxic texts.

    Inflected forms may be too rare to be significant individually, so stems are tested too. Words
    sharing a stem with a selected word are then retested with a weaker multiple-testing correction.
    """
    stems = pc.dictionary_encode(pc.utf8_slice_codeunits(vocabulary, 0, _STEM_LENGTH))
    stem_ids = stems.indices.to_numpy()
    toxic_freq, clean_freq = (
        _count_occurrences(word_ids[mask[text_ids]], len(vocabulary))
        for mask in (is_toxic, ~is_toxic)
    )
    is_overrepresented = _is_overrepresented(toxic_freq, clean_freq)
    is_selected = _is_discriminative(text_ids, word_ids, len(vocabulary), is_toxic)
    has_toxic_stem = _is_discriminative(
        text_ids, stem_ids[word_ids], len(stems.dictionary), is_toxic
    )[stem_ids]
    is_selected |= is_overrepresented & has_toxic_stem
    shares_stem = np.isin(stem_ids, stem_ids[is_selected])
    is_selected |= is_overrepresented & _is_significant(
        toxic_freq, clean_freq, shares_stem & ~is_selected
    )
    return vocabulary.filter(is_selected).to_pylist()


def _is_discriminative(
    text_ids: np.ndarray, term_ids: np.ndarray, num_terms: int, is_toxic: np.ndarray
) -> np.ndarray:
    """Select words or stems iteratively, retesting on toxic texts with no selected term yet."""
    toxic_freq, clean_freq = (
        _count_occurrences(term_ids[mask[text_ids]], num_terms)
        for mask in (is_toxic, ~is_toxic)
    )
    is_overrepresented = _is_overrepresented(toxic_freq, clean_freq)
    is_selected = np.zeros(num_terms, bool)
    is_uncovered = is_toxic.copy()
    while (
        is_new := is_overrepresented
        & _is_significant(toxic_freq, clean_freq, ~is_selected)
    ).any():
        is_selected |= is_new
        is_uncovered[text_ids[is_new[term_ids]]] = False
        toxic_freq = _count_occurrences(term_ids[is_uncovered[text_ids]], num_terms)
    return is_selected


def _count_occurrences(term_ids: np.ndarray, num_terms: int) -> np.ndarray:
    return np.bincount(term_ids, minlength=num_terms)


def _is_overrepresented(toxic_freq: np.ndarray, clean_freq: np.ndarray) -> np.ndarray:
    return toxic_freq * clean_freq.sum() >= 20 * clean_freq * toxic_freq.sum()


def _is_significant(
    toxic_freq: np.ndarray, clean_freq: np.ndarray, is_candidate: np.ndarray
) -> np.ndarray:
    """Run a likelihood-ratio test that allows about one false positive among the candidates."""
    if not (toxic_freq.any() and clean_freq.any()):
        return np.zeros_like(is_candidate)
    base_rate = toxic_freq.sum() / (toxic_freq.sum() + clean_freq.sum())
    rate = np.clip(toxic_freq / np.maximum(toxic_freq + clean_freq, 1), 1e-9, 1 - 1e-9)
    llr = toxic_freq * np.log(rate / base_rate) + clean_freq * np.log(
        (1 - rate) / (1 - base_rate)
    )
    return (
        is_candidate
        & (toxic_freq > 1)
        & (llr >= np.log(1 + np.count_nonzero(toxic_freq[is_candidate])))
    )


def _fit_logistic_regression(
    features: np.ndarray, is_toxic: np.ndarray, class_sizes: Counter
) -> np.ndarray:
    """Fit a logistic regression with damped Newton steps, L2-regularized towards the prior.

    Rows are reweighted to match the class proportions of the full label set.
    """
    toxic_fraction = class_sizes[1] / class_sizes.total()
    weights = np.where(is_toxic, toxic_fraction, 1 - toxic_fraction)
    weights /= np.where(is_toxic, is_toxic.mean(), 1 - is_toxic.mean())
    coefs = _PRIOR_COEFFICIENTS.copy()
    for _ in range(60):
        probs = sigmoid(features @ coefs)
        gradient = (
            features.T @ (weights * (probs - is_toxic)) + coefs - _PRIOR_COEFFICIENTS
        )
        hessian = features.T * (weights * probs * (1 - probs)) @ features + np.eye(
            len(coefs)
        )
        step = np.linalg.solve(hessian, gradient)
        coefs -= step / max(1.0, np.abs(step).max())
    return coefs
