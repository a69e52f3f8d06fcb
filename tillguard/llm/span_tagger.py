"""Character-level BiLSTM-CRF span tagger (Lample et al., 2016), implemented in NumPy.

The input and forget gates are coupled, which keeps the cell state bounded for any window length.
Tags follow the BIO scheme: 0 is O (outside any span), and kind ``k`` uses ``2k + 1`` for B (begin)
and ``2k + 2`` for I (inside).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillguard.llm.arrays import lengths_to_offsets
from tillguard.llm.chains import Posterior, viterbi_decode
from tillguard.llm.learning import Adam, random_weights
from tillguard.llm.text import code_points

_BEYOND_ASCII, _GAP = 128, 129
_EMBEDDING, _HIDDEN = 7, 12
# Each window scores only its core. The margins overlap adjacent windows and provide context.
_CORE, _MARGIN = 384, 24
_WINDOWS_PER_BATCH = 384
_TRAINING_WINDOW, _TRAINING_BATCH = 64, 96
_SAMPLES_PER_CHARACTER = 1000
_OUTSIDE_TAG = 0


class Span(NamedTuple):
    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class SpanTagger:
    kinds: Sequence[str]
    weights: dict[str, np.ndarray]

    def find(self, texts: pa.Array) -> list[list[Span]]:
        """Return the spans on the highest-scoring tag path through each full text.

        Emission scores come from overlapping windows. Where the O tag leads by more than any
        transition scores could offset, the best path must use O. Viterbi decoding is therefore
        needed only between such characters, even if that range crosses several windows.
        """
        symbols, text_starts = _concat_with_padding(texts)
        positions, scores = self._doubtful_characters(symbols)
        tags = _viterbi_decode(positions, scores, self.weights["transitions"])
        positions = positions[tags != _OUTSIDE_TAG]
        tags = tags[tags != _OUTSIDE_TAG]
        kinds = (tags - 1) // 2
        is_continuation = (
            (tags % 2 == 0)
            & (np.diff(positions, prepend=0) == 1)
            & (kinds == np.roll(kinds, 1))
        )
        span_starts = np.flatnonzero(~is_continuation)
        lengths = np.diff(span_starts, append=len(tags))
        text_indices = (
            np.searchsorted(text_starts, positions[span_starts], side="right") - 1
        )
        columns = (
            text_indices,
            kinds[span_starts],
            positions[span_starts] - text_starts[text_indices],
            lengths,
        )
        spans_by_text = [[] for _ in range(len(texts))]
        for text_index, kind, start, length in np.column_stack(columns).tolist():
            spans_by_text[text_index].append(
                Span(self.kinds[kind], start, start + length)
            )
        return spans_by_text

    def _doubtful_characters(
        self, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions where the best path may use a non-O tag, and their emission scores."""
        max_gains = _greatest_gains(self.weights["transitions"])
        windows = np.lib.stride_tricks.sliding_window_view(
            symbols, _CORE + 2 * _MARGIN
        )[::_CORE]
        positions, scores = [], []
        for batch_start in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch = windows[batch_start : batch_start + _WINDOWS_PER_BATCH].T
            emissions = _emissions(
                self.weights, run_lstm(self.weights, batch)[_MARGIN:-_MARGIN]
            )
            is_candidate = (emissions[:, 1:] + max_gains[1:, None]).max(
                axis=1
            ) >= emissions[:, _OUTSIDE_TAG]
            window, step = np.nonzero(
                (is_candidate & (batch[_MARGIN:-_MARGIN] != _GAP)).T
            )
            positions.append((batch_start + window) * _CORE + _MARGIN + step)
            scores.append(emissions[step, :, window])
        return np.concatenate(positions), np.concatenate(scores)


def train_span_tagger(
    examples: Sequence[tuple[str, Sequence[Span]]],
    kinds: Sequence[str],
    steps: int = 400,
    seed: int = 0,
) -> SpanTagger:
    """Train a tagger by maximum likelihood on windows sampled from the labelled ``examples``.

    Half of the windows are sampled at spans, and a quarter at rare characters outside spans.
    """
    symbols, text_starts = _concat_with_padding(
        pa.array([text for text, _ in examples], pa.string())
    )
    tags = np.zeros(len(symbols), np.int8)
    for offset, (_, spans) in zip(text_starts.tolist(), examples, strict=True):
        for kind, start, end in spans:
            tags[offset + start : offset + end] = 2 * kinds.index(kind) + 2
            tags[offset + start] -= 1
    rng = np.random.default_rng(seed)
    pools = _sample_training_positions(symbols, tags, rng)
    weights = initial_weights(rng, 2 * len(kinds) + 1)
    optimiser = Adam(weights, rate=0.03, steps=steps)
    cell = np.zeros((2, _HIDDEN, _TRAINING_BATCH), np.float32)
    for _ in range(steps):
        sampled = np.concatenate(
            [rng.choice(pool, _TRAINING_BATCH // len(pools)) for pool in pools]
        )
        starts = rng.permutation(sampled) - rng.integers(
            4, _TRAINING_WINDOW - 16, len(sampled)
        )
        positions = np.clip(
            starts + np.arange(_TRAINING_WINDOW)[:, None], 0, len(symbols) - 1
        )
        # Carry over the cell state for half of the windows to simulate the middle of a long window.
        cell *= rng.random(_TRAINING_BATCH) < 0.5
        optimiser.step(gradients(weights, symbols[positions], tags[positions], cell))
        np.clip(weights["transitions"], -1, 1, out=weights["transitions"])
    return SpanTagger(tuple(kinds), weights)


def initial_weights(rng: np.random.Generator, n_tags: int) -> dict[str, np.ndarray]:
    n_inputs = _HIDDEN + _EMBEDDING + 1
    return {
        "embedding": random_weights(rng, _EMBEDDING, _GAP + 1, inputs=8),
        "gates": random_weights(rng, 2, 3 * _HIDDEN, n_inputs, inputs=n_inputs),
        "output": random_weights(rng, n_tags, 2 * _HIDDEN, inputs=2 * _HIDDEN),
        "bias": np.zeros((n_tags, 1), np.float32),
        "transitions": np.zeros((n_tags, n_tags), np.float32),
    }


def run_lstm(
    weights: dict,
    windows: np.ndarray,
    cell: np.ndarray | None = None,
    cache: list | None = None,
) -> np.ndarray:
    """Run the BiLSTM over each column of ``windows``. The output shape is (position, state, window).

    ``cell`` is the initial cell state and is updated in place. ``cache`` collects each step's
    activations for backpropagation.
    """
    seq_len, batch_size = windows.shape
    inputs = weights["embedding"].take(windows, axis=1)
    hidden = np.empty((seq_len, 2, _HIDDEN, batch_size), inputs.dtype)
    state = np.zeros((2, _HIDDEN + _EMBEDDING + 1, batch_size), inputs.dtype)
    state[:, -1] = 1
    cell = np.zeros_like(hidden[0]) if cell is None else cell
    for step in range(seq_len):
        state[0, _HIDDEN:-1], state[1, _HIDDEN:-1] = inputs[:, step], inputs[:, ~step]
        gates = weights["gates"] @ state
        np.tanh(gates, out=gates)
        gates[:, _HIDDEN:] += 1
        gates[:, _HIDDEN:] *= 0.5
        cell_delta = gates[:, :_HIDDEN] - cell
        cell += gates[:, _HIDDEN:-_HIDDEN] * cell_delta
        cell_tanh = np.tanh(cell)
        if cache is not None:
            cache.append((state.copy(), gates, cell_delta, cell_tanh))
        np.multiply(gates[:, -_HIDDEN:], cell_tanh, out=state[:, :_HIDDEN])
        hidden[step, 0], hidden[~step, 1] = state[:, :_HIDDEN]
    return hidden.reshape(seq_len, 2 * _HIDDEN, batch_size)


def gradients(
    weights: dict, windows: np.ndarray, tags: np.ndarray, cell: np.ndarray
) -> dict:
    """Compute the gradients of the mean per-window loss by backpropagation through time.

    The loss is the CRF negative log-likelihood of ``tags`` plus a per-character cross-entropy on
    the emission scores. The second term lets plain text be ruled out without Viterbi decoding.
    """
    seq_len, batch_size = windows.shape
    hidden = run_lstm(weights, windows, cell, cache := [])
    emissions = (
        _emissions(weights, hidden).transpose(1, 2, 0).reshape(-1, batch_size * seq_len)
    )
    is_first = np.arange(batch_size * seq_len) % seq_len == 0
    posterior = Posterior(emissions, weights["transitions"], is_first)
    grad_emissions, grad_transitions = posterior.gradients(tags.T.ravel())
    exp_scores = np.exp(emissions - emissions.max(axis=0))
    grad_emissions += exp_scores / exp_scores.sum(axis=0) - (
        np.arange(len(exp_scores))[:, None] == tags.T.ravel()
    )
    grad_emissions = (
        grad_emissions.reshape(-1, batch_size, seq_len).transpose(2, 0, 1).copy()
        / batch_size
    )
    grad_hidden = (weights["output"].T @ grad_emissions).reshape(
        seq_len, 2, _HIDDEN, batch_size
    )
    grad_hidden[:, 1] = grad_hidden[::-1, 1].copy()

    grad_gates = np.zeros_like(weights["gates"])
    grad_inputs = np.zeros((_EMBEDDING, seq_len, batch_size), hidden.dtype)
    grad_cell = grad_hidden_next = np.zeros_like(cell)
    for step, (state, gates, cell_delta, cell_tanh) in reversed(list(enumerate(cache))):
        candidate = gates[:, :_HIDDEN]
        input_gate = gates[:, _HIDDEN:-_HIDDEN]
        output_gate = gates[:, -_HIDDEN:]
        grad_cell_tanh = (grad_hidden[step] + grad_hidden_next) * output_gate
        grad_cell = grad_cell + grad_cell_tanh * (1 - cell_tanh**2)
        grad_candidate = grad_cell * input_gate
        grad_preactivations = np.concatenate(
            [
                grad_candidate * (1 - candidate**2),
                grad_candidate * cell_delta * (2 - 2 * input_gate),
                grad_cell_tanh * cell_tanh * (2 - 2 * output_gate),
            ],
            axis=1,
        )
        grad_gates += grad_preactivations @ state.transpose(0, 2, 1)
        grad_state = weights["gates"].transpose(0, 2, 1) @ grad_preactivations
        grad_cell = grad_cell - grad_candidate
        grad_hidden_next = grad_state[:, :_HIDDEN]
        grad_inputs[:, step] += grad_state[0, _HIDDEN:-1]
        grad_inputs[:, ~step] += grad_state[1, _HIDDEN:-1]
    grad_embedding = [
        np.bincount(windows.ravel(), row.ravel(), _GAP + 1) for row in grad_inputs
    ]
    return {
        "embedding": np.array(grad_embedding, hidden.dtype),
        "gates": grad_gates,
        "output": (grad_emissions @ hidden.transpose(0, 2, 1)).sum(axis=0),
        "bias": grad_emissions.sum(axis=(0, 2))[:, None],
        "transitions": grad_transitions / batch_size,
    }


def _sample_training_positions(
    symbols: np.ndarray, tags: np.ndarray, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return position pools: span starts, in-span, out-of-span balanced by character, and uniform."""
    outside = (
        np.flatnonzero((symbols == symbol) & (tags == _OUTSIDE_TAG))
        for symbol in range(_GAP)
    )
    stratified = [
        rng.choice(positions, min(len(positions), _SAMPLES_PER_CHARACTER))
        for positions in outside
    ]
    uniform = rng.integers(len(symbols), size=_GAP * _SAMPLES_PER_CHARACTER)
    pools = (
        np.flatnonzero(tags % 2),
        np.flatnonzero(tags),
        np.concatenate(stratified),
        uniform,
    )
    return [pool for pool in pools if len(pool)]


def _emissions(weights: dict, hidden: np.ndarray) -> np.ndarray:
    return weights["output"] @ hidden + weights["bias"]


def _greatest_gains(transitions: np.ndarray) -> np.ndarray:
    """Return each tag's maximum score gain over O from its incoming and outgoing transitions."""
    return (transitions - transitions[:, [_OUTSIDE_TAG]]).max(axis=0) + (
        transitions - transitions[_OUTSIDE_TAG]
    ).max(axis=1)


def _concat_with_padding(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the texts into one symbol array and return it with their start offsets.

    Each text is aligned to the start of a window core, after at least one margin of padding.
    """
    points, lengths = code_points(texts)
    offsets = lengths_to_offsets(-(-(lengths + _MARGIN) // _CORE) * _CORE) + _MARGIN
    symbols = np.full(offsets[-1] + _MARGIN, _GAP, np.uint8)
    for start, text_points in zip(
        offsets, np.split(points, np.cumsum(lengths)), strict=True
    ):
        symbols[start : start + len(text_points)] = np.minimum(
            text_points, _BEYOND_ASCII
        )
    return symbols, offsets[:-1]


def _viterbi_decode(
    positions: np.ndarray, scores: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Decode each run of consecutive ``positions``, assuming an O tag before and after it."""
    run_starts = np.flatnonzero(np.diff(positions, prepend=0) != 1)
    run_lengths = np.diff(run_starts, append=len(positions))
    scores[run_starts] += transitions[_OUTSIDE_TAG]
    scores[run_starts + run_lengths - 1] += transitions[:, _OUTSIDE_TAG]
    return viterbi_decode(scores.T, transitions, run_lengths)
