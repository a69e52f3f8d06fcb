"""Word-level language identification with a linear-chain conditional random field.

A word's score for a language is the sum of learned weights for its affixes, its byte n-grams and
the whole word. Learned transitions disambiguate a word from its context, so code-switched text is
labelled span by span.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from tillguard.llm.arrays import (
    to_list_array,
    splitmix64,
    lengths_to_row_indices,
    concat_ranges,
    run_start_mask,
    to_struct_array,
)
from tillguard.llm.chains import Posterior
from tillguard.llm.learning import SampleLimits, sample_labelled_docs
from tillguard.llm.tasks import broadcast_function
from tillguard.llm.text import (
    Words,
    hash_spans,
    is_letter,
    load_bytes,
    map_texts,
    utf8_bytes,
)

UNDETERMINED = "und"

_FEATURE_BITS = 18
_GRAM_BYTES, _AFFIX_BYTES = (2, 3), (4, 6)
_STEPS, _RATE = 250, 0.1
_RUNS_PER_STEP, _LONGEST_RUN = 256, 24


@dataclass(frozen=True)
class LanguageModel:
    """A CRF with one row of hashed-feature ``weights`` per language and a ``transitions`` matrix."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def identify(self, texts: pa.Array) -> pa.Array:
        """Return each text's dominant language and the expected fraction of words in it."""
        labels = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        scorable = np.flatnonzero(pc.match_substring_regex(texts, r"\pL"))
        if self.languages and len(scorable):
            words = Words(texts.take(scorable), is_letter)
            counts = np.add.reduceat(
                self._marginals(words), words.bounds[:-1], 1, np.float64
            )
            labels[scorable], scores[scorable] = counts.argmax(0), counts.max(
                0
            ) / counts.sum(0)
        return to_struct_array(
            lang=pa.array([*self.languages, UNDETERMINED]).take(labels), score=scores
        )

    def spans(self, texts: pa.Array) -> pa.Array:
        """Return each text's spans of consecutive words with the same most probable language."""
        words = Words(texts, is_letter)
        text_ids = words.texts()
        labels = (
            self._marginals(words).argmax(0)
            if self.languages and len(text_ids)
            else 0 * text_ids
        )
        first_indices = np.flatnonzero(run_start_mask(text_ids, labels))
        last_indices = np.append(first_indices, len(labels))[1:] - 1
        runs = to_struct_array(
            start=words.positions(first_indices)[0],
            end=words.positions(last_indices)[1],
            lang=pa.array([*self.languages, UNDETERMINED]).take(labels[first_indices]),
        )
        return to_list_array(runs, np.searchsorted(first_indices, words.bounds))

    def _marginals(self, words: Words) -> np.ndarray:
        vocabulary, vocab_ids = words.vocabulary()
        emissions = _compute_emissions(
            self.weights, *_extract_features(vocabulary)
        ).take(vocab_ids, axis=1)
        return Posterior(
            emissions, self.transitions, run_start_mask(words.texts())
        ).marginals


def train_language_model(
    docs: DataFrame, limits: SampleLimits = SampleLimits(2000, 16 << 20), seed: int = 0
) -> LanguageModel:
    """Train on the ``text`` and non-null ``lang`` of a document sample capped by ``limits``.

    Documents have one label each, so code-switched examples are built by concatenating word runs.
    With no labelled words, the model has no languages and labels every text as undetermined.
    """
    sample = sample_labelled_docs(
        docs, docs.selectExpr("doc_id", "lang AS label"), limits
    )
    words = Words(sample.texts, is_letter)
    nonempty = np.flatnonzero(words.counts)
    languages, language_ids = np.unique(sample.labels[nonempty], return_inverse=True)
    model = LanguageModel(
        list(map(str, languages)),
        np.zeros((len(languages), 1 << _FEATURE_BITS), np.float32),
        np.zeros((len(languages), len(languages)), np.float32),
    )
    vocabulary, vocab_ids = words.vocabulary()
    trainer = _Trainer(model)
    rng = np.random.default_rng(seed)
    for _ in range(_STEPS if len(languages) > 1 else 0):
        batch_indices = rng.integers(len(nonempty), size=_RUNS_PER_STEP)
        counts = words.counts[nonempty[batch_indices]]
        lengths = np.minimum(
            rng.integers(1, _LONGEST_RUN + 1, len(batch_indices)), counts
        )
        starts = words.bounds[nonempty[batch_indices]] + rng.integers(
            counts - lengths + 1
        )
        sequence_ids = np.cumsum(rng.random(len(batch_indices)) < 0.5)
        trainer.step(
            vocabulary.take(vocab_ids[concat_ranges(starts, lengths)]),
            np.repeat(language_ids[batch_indices], lengths),
            run_start_mask(np.repeat(sequence_ids, lengths)),
        )
    return model


def with_language(
    docs: DataFrame, model: LanguageModel, name: str = "language"
) -> DataFrame:
    """Add or replace the column ``name`` with a struct of ``lang`` and ``score``.

    A null text, or one without letters, gets ``und`` with score 0. Ties between languages are
    broken alphabetically. No shuffle is needed, and identical texts get identical predictions.
    """
    identify = broadcast_function(docs.sparkSession, model.identify)
    return docs.withColumn(
        name, map_texts(identify, "text", "lang string, score double")
    )


def with_language_spans(
    docs: DataFrame, model: LanguageModel, name: str = "spans"
) -> DataFrame:
    """Add a column of single-language spans: ``start`` and ``end`` in code points, and ``lang``."""
    schema = "array<struct<start: bigint, end: bigint, lang: string>>"
    return docs.withColumn(
        name,
        map_texts(broadcast_function(docs.sparkSession, model.spans), "text", schema),
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    wanted: list[str] | None = None,
) -> DataFrame:
    """Keep, unchanged, rows whose dominant language is in ``wanted`` with at least ``min_score``.

    ``wanted`` defaults to all of the model's languages. A model with no languages cannot classify
    any text, so all rows are kept.
    """
    if not model.languages:
        return docs
    is_target_language = col("language.lang").isin(
        model.languages if wanted is None else wanted
    )
    return (
        with_language(docs.select("text", struct("*").alias("row")), model)
        .filter(is_target_language & (col("language.score") >= min_score))
        .select("row.*")
    )


class _Trainer:
    """Maximises the conditional likelihood with AdaGrad, updating only the features in each batch."""

    def __init__(self, model: LanguageModel):
        self._weights = model.weights
        self._transitions = model.transitions
        self._weight_squares = np.full_like(model.weights, 0.1)
        self._transition_squares = np.full_like(model.transitions, 0.1)

    def step(self, words: pa.Array, labels: np.ndarray, is_first: np.ndarray) -> None:
        word_indices, features = _extract_features(words)
        posterior = Posterior(
            _compute_emissions(self._weights, word_indices, features),
            self._transitions,
            is_first,
        )
        emission_grad, transition_grad = posterior.gradients(labels)
        active, inverse = np.unique(features, return_inverse=True)
        weight_grad = np.array(
            [np.bincount(inverse, row[word_indices]) for row in emission_grad],
            np.float32,
        )
        self._weight_squares[:, active] += np.square(weight_grad)
        self._weights[:, active] -= (
            _RATE * weight_grad / np.sqrt(self._weight_squares[:, active])
        )
        self._transition_squares += np.square(transition_grad)
        self._transitions -= (
            5 * _RATE * transition_grad / np.sqrt(self._transition_squares)
        )


def _extract_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of word indices and hashed features. Spaces mark word boundaries."""
    data, offsets = utf8_bytes(
        pc.binary_join_element_wise(" ", words.cast(pa.string()), " ", "")
    )
    starts = offsets[:-1]
    ends = offsets[1:]
    lengths = np.diff(offsets)
    word_indices = np.arange(len(words))
    feature_groups = [(word_indices, hash_spans(data, starts, ends))]
    for size in _AFFIX_BYTES:
        affix_lengths = np.minimum(lengths, size)
        feature_groups += [
            (word_indices, load_bytes(data, pos, affix_lengths))
            for pos in (starts, ends - affix_lengths)
        ]
    for size in _GRAM_BYTES:
        counts = lengths - size + 1
        feature_groups.append(
            (
                lengths_to_row_indices(counts),
                load_bytes(data, concat_ranges(starts, counts), size),
            )
        )
    tagged = [
        values + np.uint64(group_id << 56)
        for group_id, (_, values) in enumerate(feature_groups)
    ]
    features = splitmix64(np.concatenate(tagged)) >> 64 - _FEATURE_BITS
    return np.concatenate([indices for indices, _ in feature_groups]), features.view(
        np.int64
    )


def _compute_emissions(
    weights: np.ndarray, word_indices: np.ndarray, features: np.ndarray
) -> np.ndarray:
    return np.array(
        [np.bincount(word_indices, row[features]) for row in weights], np.float32
    )
