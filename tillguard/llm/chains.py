"""Batched inference in linear-chain conditional random fields over concatenated sequences.

``emissions`` has a row per label and a column per position. ``transitions[a, b]`` is the score of
label ``b`` following label ``a``.
"""

import numpy as np

from tillguard.llm.arrays import lengths_to_offsets

_STRETCH = 128
# Clip the log-odds of unlikely labels to this minimum to prevent underflow in products.
_MIN_LOG_ODDS = -30.0


class Posterior:
    """Forward-backward inference. ``marginals`` holds each label's probability at each position."""

    def __init__(
        self, emissions: np.ndarray, transitions: np.ndarray, is_first: np.ndarray
    ):
        factors = np.exp(np.maximum(emissions - emissions.max(axis=0), _MIN_LOG_ODDS))
        self._moves = np.exp(transitions)
        self._is_first = is_first
        self._up_to = factors * _incoming(factors, self._moves, is_first)
        backward_messages = _incoming(
            factors[:, ::-1], self._moves.T, np.roll(is_first, -1)[::-1]
        )
        self._onwards = factors * backward_messages[:, ::-1]
        self.marginals = self._up_to * backward_messages[:, ::-1]
        self.marginals /= self.marginals.sum(axis=0)

    def gradients(self, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return emission and transition gradients of the negative log-likelihood of ``labels``."""
        emission_grad = self.marginals.copy()
        emission_grad[labels, np.arange(len(labels))] -= 1
        positions = np.flatnonzero(~self._is_first)
        forward = self._up_to[:, positions - 1]
        backward = self._onwards[:, positions]
        normalizers = (self._moves.T @ forward * backward).sum(axis=0)
        transition_grad = self._moves * (forward / normalizers @ backward.T)
        np.subtract.at(transition_grad, (labels[positions - 1], labels[positions]), 1)
        return emission_grad, transition_grad


def viterbi_decode(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the Viterbi path of each sequence. Each step is vectorized across sequences."""
    offsets = lengths_to_offsets(lengths)
    order = np.argsort(-lengths)
    starts = offsets[order]
    active_counts = np.searchsorted(
        -lengths[order], -np.arange(lengths.max(initial=0))
    ).tolist()
    scores = emissions.T.astype(np.float64, order="C")
    backpointers = np.zeros(scores.shape, np.int16)
    for step in range(1, len(active_counts)):
        positions = starts[: active_counts[step]] + step
        candidate_scores = scores[positions - 1, :, None] + transitions
        backpointers[positions] = candidate_scores.argmax(axis=1)
        scores[positions] += candidate_scores.max(axis=1)
    labels = scores.argmax(axis=1)
    for step in range(len(active_counts) - 1, 0, -1):
        positions = starts[: active_counts[step]] + step
        labels[positions - 1] = backpointers[positions, labels[positions]]
    return labels


def _incoming(
    factors: np.ndarray, transition_factors: np.ndarray, is_first: np.ndarray
) -> np.ndarray:
    """Compute the forward message into each position from earlier positions in its sequence.

    Fixed-size chunks are processed in parallel. Each pass initializes a chunk with the preceding
    chunk's outgoing message from the previous pass, until the messages converge. The influence of
    earlier positions decays quickly, so two passes are usually enough.
    """
    num_labels, num_positions = factors.shape
    padding = -num_positions % _STRETCH
    factors = np.pad(factors, ((0, 0), (0, padding)), constant_values=1)
    factors = factors.reshape(num_labels, -1, _STRETCH).transpose(2, 0, 1).copy()
    is_first = (
        np.pad(is_first, (0, padding), constant_values=True)
        .reshape(-1, _STRETCH)
        .T.copy()
    )
    messages = np.empty_like(factors)
    boundary_messages = np.ones_like(factors[0])
    for _ in range(factors.shape[2]):
        message = boundary_messages
        for step in range(_STRETCH):
            messages[step] = np.where(is_first[step], 1, message)
            message = transition_factors.T @ (messages[step] * factors[step])
            message /= message.sum(axis=0)
        boundary_messages = np.where(is_first[0], 1, np.roll(message, 1, axis=1))
        if np.allclose(boundary_messages, messages[0], rtol=1e-5, atol=0):
            break
    return messages.transpose(1, 2, 0).reshape(num_labels, -1)[:, :num_positions]
