"""Shared training utilities for the small models: bounded sampling and an optimiser."""

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from tillguard.errors import InputError
from tillguard.llm.tasks import use_small_batches
from tillguard.llm.text import to_valid_utf8

_MAX_CLASSES = 1000


@dataclass(frozen=True)
class SampleLimits:
    """Maximum document count and total text size, in bytes, of a training sample."""

    rows: int
    text_bytes: int = 48 << 20


@dataclass(frozen=True)
class Sample:
    """Sampled texts and labels, with per-class row counts for the full labelled dataset."""

    texts: pa.Array
    labels: np.ndarray
    class_sizes: Counter


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> Sample:
    """Sample full texts and their labels, roughly balanced by class where class sizes allow.

    ``labels`` must have ``doc_id`` and ``label`` columns. Rows with a null in either are dropped,
    as are texts larger than a quarter of the byte limit. Sampling is based on a hash of ``doc_id``,
    so it is independent of row order and partitioning.
    """
    spark = docs.sparkSession
    use_small_batches(spark)
    labels = labels.select("doc_id", "label").dropna()
    label_counts = labels.groupBy("label").count().limit(_MAX_CLASSES + 1).toArrow()
    if len(label_counts) > _MAX_CLASSES:
        raise InputError(f"The labels have more than {_MAX_CLASSES} classes.")
    if not len(label_counts):
        return Sample(pa.array([], pa.string()), np.empty(0), Counter())
    approx_rank_in_class = (xxhash64("doc_id") / 2.0**64 + 0.5) * col("count")
    sort_cols = ["place", "doc_id", "label"]
    sampled_labels = (
        labels.join(broadcast(spark.createDataFrame(label_counts)), "label")
        .select("doc_id", "label", approx_rank_in_class.alias("place"))
        .filter(col("place") <= 2 * limits.rows)
        .distinct()
        .orderBy(sort_cols)
        .limit(limits.rows)
    )
    sample = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy(sort_cols)
        .agg(F.max(to_valid_utf8("text")).alias("text"))
        .filter(octet_length("text") <= limits.text_bytes // 4)
        .withColumn(
            "bytes_so_far", F.sum(octet_length("text")).over(Window.orderBy(sort_cols))
        )
        .filter(col("bytes_so_far") <= limits.text_bytes)
        .toArrow()
    )
    class_sizes = Counter(
        {row["label"]: row["count"] for row in label_counts.to_pylist()}
    )
    return Sample(
        sample["text"].combine_chunks(), sample["label"].to_numpy(), class_sizes
    )


def sample_binary_labelled_docs(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> Sample:
    """Run ``sample_labelled_docs`` on labels 0 and 1, treating any other label as missing."""
    labels = labels.select("doc_id", col("label").try_cast("int").alias("label"))
    return sample_labelled_docs(docs, labels.filter("label IN (0, 1)"), limits)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def random_weights(rng: np.random.Generator, *shape: int, inputs: int) -> np.ndarray:
    """Draw initial weights, scaled to preserve variance for a fan-in of ``inputs``."""
    return (rng.standard_normal(shape) / np.sqrt(inputs)).astype(np.float32)


class Adam:
    """Adam (Kingma and Ba, 2015) with gradient clipping and linear learning rate decay to zero."""

    def __init__(
        self, weights: dict[str, np.ndarray], rate: float, steps: int, clip: float = 5.0
    ):
        self._weights = weights
        self._rate = rate
        self._steps = steps
        self._clip = clip
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }
        self._done = 0

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        rate = self._rate * (1 - self._done / self._steps)
        self._done += 1
        rate *= (1 - 0.99**self._done) ** 0.5 / (1 - 0.9**self._done)
        norm = (
            sum(float(np.square(gradient).sum()) for gradient in gradients.values())
            ** 0.5
        )
        for name, gradient in gradients.items():
            gradient = gradient * (self._clip / max(norm, self._clip))
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (np.square(gradient) - self._squares[name])
            self._weights[name] -= (
                rate * self._means[name] / (np.sqrt(self._squares[name]) + 1e-8)
            )
