"""Score document quality with a byte-level convolutional network over the full text.

Each text is split into overlapping chunks, whose byte embeddings pass through a convolution, max
pooling and a hidden layer. The chunk logits are averaged to produce one probability, so low-quality
content anywhere in a long document affects the score in proportion to its length.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillguard.llm.arrays import lengths_to_row_indices, concat_ranges
from tillguard.llm.learning import (
    Adam,
    SampleLimits,
    sample_binary_labelled_docs,
    random_weights,
    sigmoid,
)
from tillguard.llm.tasks import broadcast_function
from tillguard.llm.text import map_texts, utf8_bytes

CHUNK_BYTES, _OVERLAP = 256, 16
_PADDING_ID = 256
_EMBEDDING = 8
_WIDTH = 6
_STRIDE = 2
_FILTERS = 32
_HIDDEN = 32
_CHUNK_BATCH_SIZE = 24
_TEXTS_PER_STEP, _CHUNKS_PER_TEXT = 32, 4


@dataclass(frozen=True)
class QualityModel:
    weights: dict[str, np.ndarray]

    def score(self, texts: pa.Array) -> pa.Array:
        data, offsets = utf8_bytes(texts)
        last_start = np.maximum(np.diff(offsets) - CHUNK_BYTES, 0)
        chunk_stride = CHUNK_BYTES - _OVERLAP
        chunk_counts = -(-last_start // chunk_stride) + 1
        doc_indices = lengths_to_row_indices(chunk_counts)
        starts = offsets[doc_indices] + np.minimum(
            concat_ranges(0, chunk_counts) * chunk_stride, last_start[doc_indices]
        )
        chunks = _Chunks(data).between(starts, offsets[doc_indices + 1])
        batch_starts = range(0, len(chunks), _CHUNK_BATCH_SIZE)
        pooled = [
            _convolve(self.weights, chunks[start:][:_CHUNK_BATCH_SIZE])[1].max(0)
            for start in batch_starts
        ]
        _, logits = _forward_head(
            self.weights, np.concatenate(pooled, dtype=np.float64)
        )
        return pa.array(sigmoid(np.bincount(doc_indices, logits) / chunk_counts))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(6000),
    steps: int = 600,
    seed: int = 0,
) -> QualityModel:
    """Train a classifier for the 0/1 ``label`` of each ``doc_id``, on a sample within ``limits``.

    Mini-batches are class-balanced, and the output bias is then corrected for the class priors.
    Each step uses chunks at random offsets in its texts. If either class has no examples, every
    text gets the same score: the smoothed positive rate, which is 0.5 when there are no labels.
    """
    sample = sample_binary_labelled_docs(docs, labels, limits)
    rng = np.random.default_rng(seed)
    weights = init_weights(rng)
    class_indices = [np.flatnonzero(sample.labels == label) for label in (0, 1)]
    data, offsets = utf8_bytes(sample.texts)
    chunks = _Chunks(data)
    optimiser = Adam(weights, rate=0.01, steps=steps)
    for _ in range(steps if all(map(len, class_indices)) else 0):
        batch_indices = np.concatenate(
            [rng.choice(indices, _TEXTS_PER_STEP // 2) for indices in class_indices]
        )
        starts, ends = (
            np.repeat(offsets[batch_indices + shift], _CHUNKS_PER_TEXT)
            for shift in (0, 1)
        )
        starts += rng.integers(np.maximum(ends - starts - CHUNK_BYTES, 0) + 1)
        optimiser.step(
            gradients(
                weights, chunks.between(starts, ends), sample.labels[batch_indices]
            )
        )
    weights["output_bias"] += np.log(
        (sample.class_sizes[1] + 1) / (sample.class_sizes[0] + 1)
    )
    return QualityModel(weights)


def with_quality_score(
    docs: DataFrame, model: QualityModel, output_col: str = "score"
) -> DataFrame:
    """Add or replace ``output_col`` with each row's predicted probability of label 1.

    Null or empty text is scored as a single chunk of padding. Scoring requires no shuffle.
    """
    score = broadcast_function(docs.sparkSession, model.score)
    return docs.withColumn(output_col, map_texts(score, "text", "double"))


def init_weights(rng: np.random.Generator) -> dict[str, np.ndarray]:
    return {
        "embedding": random_weights(rng, _PADDING_ID + 1, _EMBEDDING, inputs=1),
        "filters": random_weights(
            rng, _WIDTH * _EMBEDDING, _FILTERS, inputs=_WIDTH * _EMBEDDING
        ),
        "filter_bias": np.full(_FILTERS, -2, np.float32),
        "hidden": random_weights(rng, _FILTERS, _HIDDEN, inputs=_FILTERS),
        "hidden_bias": np.zeros(_HIDDEN, np.float32),
        "output": np.zeros(_HIDDEN, np.float32),
        "output_bias": np.zeros(1, np.float32),
    }


def gradients(
    weights: dict, chunks: np.ndarray, labels: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute the gradients of the mean cross-entropy loss over a batch of texts.

    Each text must contribute the same number of consecutive rows to ``chunks``.
    """
    patches, feature_maps = _convolve(weights, chunks)
    max_positions = feature_maps.argmax(axis=0)
    chunk_indices = np.arange(len(chunks))[:, None]
    pooled = feature_maps.max(axis=0)
    hidden, logits = _forward_head(weights, pooled)
    errors = sigmoid(logits.reshape(len(labels), -1).mean(axis=1)) - labels
    grad_logits = np.repeat(errors / len(chunks), len(chunks) // len(labels)).astype(
        logits.dtype
    )
    grad_hidden = np.outer(grad_logits, weights["output"]) * (hidden > 0)
    grad_pooled = grad_hidden @ weights["hidden"].T
    grad_patches = (grad_pooled[:, :, None] * weights["filters"].T).reshape(
        -1, _EMBEDDING
    )
    patch_bytes = chunks[
        chunk_indices[:, :, None],
        max_positions[:, :, None] * _STRIDE + np.arange(_WIDTH),
    ].ravel()
    grad_embedding = [
        np.bincount(patch_bytes, column, _PADDING_ID + 1) for column in grad_patches.T
    ]
    return {
        "embedding": np.array(grad_embedding, logits.dtype).T,
        "filters": np.einsum(
            "cfp,cf->pf", patches[max_positions, chunk_indices], grad_pooled
        ),
        "filter_bias": grad_pooled.sum(axis=0),
        "hidden": (pooled + weights["filter_bias"]).T @ grad_hidden,
        "hidden_bias": grad_hidden.sum(axis=0),
        "output": hidden.T @ grad_logits,
        "output_bias": grad_logits.sum(keepdims=True),
    }


class _Chunks:
    def __init__(self, data: np.ndarray):
        padded = np.pad(data, (0, CHUNK_BYTES))
        self._at_every_byte = np.lib.stride_tricks.sliding_window_view(
            padded, CHUNK_BYTES
        )

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a fixed-size chunk for each start offset, padded beyond its end offset."""
        chunks = self._at_every_byte[starts].astype(np.int16)
        chunks[np.arange(CHUNK_BYTES) >= (ends - starts)[:, None]] = _PADDING_ID
        return chunks


def _convolve(weights: dict, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the input patches and output feature maps, both indexed by (position, chunk)."""
    embedded = weights["embedding"].take(chunks, axis=0).reshape(len(chunks), -1)
    windows = np.lib.stride_tricks.sliding_window_view(
        embedded, _WIDTH * _EMBEDDING, axis=1
    )
    patches = windows[:, :: _STRIDE * _EMBEDDING].transpose(1, 0, 2).copy()
    feature_maps = patches.reshape(-1, _WIDTH * _EMBEDDING) @ weights["filters"]
    return patches, feature_maps.reshape(len(patches), len(chunks), _FILTERS)


def _forward_head(weights: dict, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hidden activations and logit for each chunk."""
    pre_activations = (pooled + weights["filter_bias"]) @ weights["hidden"] + weights[
        "hidden_bias"
    ]
    hidden = np.maximum(pre_activations, 0)
    return hidden, hidden @ weights["output"] + weights["output_bias"]
