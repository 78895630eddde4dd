"""Shared training utilities: bounded sampling of labelled texts, distributed vector sums, and an optimiser."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewash.frames import col, union_all
from tablewash.llm.tasks import select_keyed_texts

Weights = dict[str, np.ndarray]

VECTOR_CHUNK_SCHEMA = "start long, numbers binary"
_CHUNK_LENGTH = 1_024


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    docs_per_label: int,
    bytes_per_label: int,
) -> tuple[pa.Array, np.ndarray]:
    """Sample whole texts and their binary labels, in an order that does not depend on partitioning.

    ``labels`` needs ``doc_id`` and the column named by ``label``; values other than 0 and 1 are ignored.
    For each label, documents are taken in id hash order until either limit is reached. Any single text
    that exceeds ``bytes_per_label`` is skipped.
    """
    doc_labels = labels.select(
        F.col("doc_id").cast("long"), col(label).cast("int").alias("label")
    ).distinct()
    doc_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sort_keys = (F.xxhash64("doc_id"), "doc_id")
    sampled_labels = union_all(
        doc_labels.filter(F.col("label") == value)
        .orderBy(*sort_keys)
        .limit(docs_per_label)
        for value in (0, 1)
    )

    n_bytes = F.octet_length("text") + 1
    texts = (
        select_keyed_texts(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .filter(n_bytes <= bytes_per_label)
    )
    window = (
        Window.partitionBy("label")
        .orderBy(*sort_keys, "text_hash")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    within_limits = (F.sum(n_bytes).over(window) <= bytes_per_label) & (
        F.count("*").over(window) <= docs_per_label
    )
    sample = texts.withColumn("fits", within_limits).filter("fits").toArrow()
    sample = sample.sort_by([(name, "ascending") for name in ("text_hash", "label")])
    return sample["text"].combine_chunks(), sample["label"].to_numpy()


def split_vector(vector: np.ndarray) -> pa.RecordBatch:
    """Split a task's vector into ``VECTOR_CHUNK_SCHEMA`` rows, omitting all-zero chunks."""
    starts = range(0, len(vector), _CHUNK_LENGTH)
    return _to_record_batch(
        {
            start: chunk
            for start in starts
            if (chunk := vector[start : start + _CHUNK_LENGTH]).any()
        }
    )


def _to_record_batch(chunks: dict[int, np.ndarray]) -> pa.RecordBatch:
    encoded = pa.array(
        [chunk.astype(np.float32).tobytes() for chunk in chunks.values()], pa.binary()
    )
    return pa.record_batch(
        {"start": pa.array(list(chunks), pa.int64()), "numbers": encoded}
    )


def sum_vectors(chunks: DataFrame, length: int) -> np.ndarray:
    """Sum the ``split_vector`` output of all tasks. Executors sum each chunk, so only one vector is collected."""

    def sum_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(float)
        for batch in batches:
            for start, encoded in zip(
                batch["start"].to_pylist(), batch["numbers"].to_pylist()
            ):
                sums[start] += np.frombuffer(encoded, np.float32).astype(np.float64)
        yield _to_record_batch(sums)

    total = np.zeros(length)
    for start, encoded in (
        chunks.repartition("start")
        .mapInArrow(sum_chunks, VECTOR_CHUNK_SCHEMA)
        .collect()
    ):
        total[start : start + _CHUNK_LENGTH] = np.frombuffer(encoded, np.float32)
    return total


def balanced_sample_weights(labels: np.ndarray) -> np.ndarray:
    """Return sample weights with a mean of 1 that give each observed label the same total weight."""
    counts = np.bincount(labels)
    return len(labels) / (np.count_nonzero(counts) * counts[labels])


def init_layer_weights(
    rng: np.random.Generator, n_inputs: int, *output_shape: int
) -> np.ndarray:
    """Return initial weights that preserve the input variance (LeCun normal initialisation)."""
    return rng.normal(0, n_inputs**-0.5, (n_inputs, *output_shape)).astype(np.float32)


class Adam:
    """The Adam optimiser; see Kingma and Ba, "Adam: a method for stochastic optimization" (2015)."""

    def __init__(self, weights: Weights, rate: float, decay: float = 0.0) -> None:
        self._weights = weights
        self._rate = rate
        self._decay = decay
        self._moments: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        self._steps = 0

    def step(self, gradients: Weights) -> None:
        """Apply one in-place update to the weights named in ``gradients``."""
        self._steps += 1
        step_size = (
            self._rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for name, gradient in gradients.items():
            mean, mean_sq = self._moments.get(name, (0.0, 0.0))
            mean, mean_sq = self._moments[name] = (
                0.9 * mean + 0.1 * gradient,
                0.999 * mean_sq + 0.001 * gradient**2,
            )
            self._weights[name] *= 1 - self._rate * self._decay
            self._weights[name] -= step_size * mean / (np.sqrt(mean_sq) + 1e-8)
