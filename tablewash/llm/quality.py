"""Document quality scoring with attention-based multiple-instance learning.

Each document is a bag of passages, labelled only at the bag level. Following Ilse, Tomczak and Welling,
"Attention-based deep multiple instance learning" (2018), the network encodes each passage, pools the
encodings with gated attention, and classifies the result. It therefore learns which passages matter
without passage-level labels. Scoring covers every passage of every text and requires no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablewash.llm.arrays import (
    lengths_to_offsets,
    lengths_to_run_ids,
    ranges,
    run_offsets,
    sigmoid,
)
from tablewash.llm.tasks import Scorer, slice_bounds
from tablewash.llm.training import (
    Adam,
    Weights,
    balanced_sample_weights,
    sample_labelled_texts,
    init_layer_weights,
)
from tablewash.llm.words import NOT_SPACE, Words, to_line_buffer, ngram_hashes

PASSAGE_WORDS = 64
SEED = 7

_WORD_LENGTHS = 16
_WORD_BUCKETS = 64
_SUMMARIES = 3
N_FEATURES = 256 + _WORD_LENGTHS + _WORD_BUCKETS + _SUMMARIES


@dataclass(frozen=True)
class QualitySettings:
    """Training settings for a ``QualityModel``.

    Attributes:
        docs_per_label: maximum number of training documents sampled per label.
        bytes_per_label: maximum total size in bytes of the documents sampled per label.
        width: dimension of the passage encoding; the attention layers use half of it.
        steps: number of gradient steps.
        batch_docs: number of documents per mini-batch.
    """

    docs_per_label: int = 2_000
    bytes_per_label: int = 8 << 20
    width: int = 32
    steps: int = 600
    batch_docs: int = 64


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the passage count of each text.

    Each text is split evenly into passages of at most ``PASSAGE_WORDS`` words; a text with no words yields
    one passage. The features are the square roots of the byte, word length and hashed word frequencies,
    the ratios of distinct words and distinct word trigrams, and the passage length.
    """
    data, text_offsets = to_line_buffer(texts)
    words = Words.split(data, text_offsets, NOT_SPACE)
    n_passages = np.maximum(1, -(-words.counts // PASSAGE_WORDS))
    text_ids = lengths_to_run_ids(n_passages)
    positions = ranges(0, n_passages)
    first_word = (
        words.offsets[text_ids]
        + positions * words.counts[text_ids] // n_passages[text_ids]
    )
    first_byte = np.where(
        positions == 0, text_offsets[text_ids], np.append(words.starts, 0)[first_word]
    )
    n_words = np.diff(first_word, append=len(words.starts))
    n_bytes = np.diff(first_byte, append=len(data))

    def sqrt_frequencies(
        values: np.ndarray, n_bins: int, counts: np.ndarray
    ) -> np.ndarray:
        histogram = np.bincount(
            np.repeat(np.arange(len(text_ids)) * n_bins, counts) + values,
            minlength=len(text_ids) * n_bins,
        )
        return np.sqrt(
            histogram.reshape(-1, n_bins) / np.maximum(counts, 1)[:, None],
            dtype=np.float32,
        )

    def distinct_ratio(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        keys = np.sort(
            lengths_to_run_ids(counts) << 32 | (hashes >> 32).astype(np.int64)
        )
        return (
            1 + np.bincount(keys[run_offsets(keys)[:-1]] >> 32, minlength=len(text_ids))
        ) / (1 + counts)

    hashes = words.hashes()
    columns = [
        sqrt_frequencies(np.frombuffer(data, np.uint8), 256, n_bytes),
        sqrt_frequencies(
            np.minimum(words.lengths, _WORD_LENGTHS) - 1, _WORD_LENGTHS, n_words
        ),
        sqrt_frequencies(
            (hashes % _WORD_BUCKETS).astype(np.int64), _WORD_BUCKETS, n_words
        ),
        distinct_ratio(hashes, n_words),
        distinct_ratio(*ngram_hashes(hashes, n_words, 3)),
        n_words / PASSAGE_WORDS,
    ]
    return (
        np.column_stack([column.astype(np.float32, copy=False) for column in columns]),
        n_passages,
    )


class Activations(NamedTuple):
    """Forward pass outputs. The first four arrays have one row per passage, the last two one per document."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def forward(
    weights: Weights, features: np.ndarray, n_passages: np.ndarray
) -> Activations:
    """Encode the passages, apply attention pooling within each document, and score the documents."""
    doc_starts = lengths_to_offsets(n_passages)[:-1]
    encoded = np.tanh(features @ weights["encoder"] + weights["encoder_bias"])
    content = np.tanh(encoded @ weights["content"])
    gate = sigmoid(encoded @ weights["gate"])
    attn_logits = (content * gate) @ weights["attention"]
    attention = np.exp(
        attn_logits
        - np.repeat(np.maximum.reduceat(attn_logits, doc_starts), n_passages)
    )
    attention /= np.repeat(np.add.reduceat(attention, doc_starts), n_passages)
    pooled = np.add.reduceat(attention[:, None] * encoded, doc_starts)
    scores = sigmoid(pooled @ weights["output"] + weights["output_bias"])
    return Activations(encoded, content, gate, attention, pooled, scores)


def gradients(
    weights: Weights, features: np.ndarray, n_passages: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean document cross-entropy loss with respect to the weights."""
    encoded, content, gate, attention, pooled, scores = forward(
        weights, features, n_passages
    )
    doc_ids = lengths_to_run_ids(n_passages)
    d_logits = (scores - labels.astype(scores.dtype)) / len(labels)
    d_pooled = np.outer(d_logits, weights["output"])[doc_ids]
    d_attn_logits = attention * ((encoded - pooled[doc_ids]) * d_pooled).sum(axis=1)
    d_product = np.outer(d_attn_logits, weights["attention"])
    d_content = d_product * gate * (1 - content**2)
    d_gate = d_product * content * gate * (1 - gate)
    d_encoded = (
        attention[:, None] * d_pooled
        + d_content @ weights["content"].T
        + d_gate @ weights["gate"].T
    )
    d_encoded *= 1 - encoded**2
    return {
        "encoder": features.T @ d_encoded,
        "encoder_bias": d_encoded.sum(axis=0),
        "content": encoded.T @ d_content,
        "gate": encoded.T @ d_gate,
        "attention": (content * gate).T @ d_attn_logits,
        "output": pooled.T @ d_logits,
        "output_bias": d_logits.sum(keepdims=True),
    }


@dataclass(frozen=True)
class QualityModel:
    """Network weights, plus the ``centre`` and ``scale`` that standardise the features. Apply with ``add_scores``.

    ``score`` ranges from 0 to 1. ``key_passage`` is the zero-based index of the passage with the highest
    attention weight, taking the first on ties. A null text or one with no words is a single empty passage.
    """

    weights: Weights
    centre: np.ndarray
    scale: np.ndarray

    fields = "score double, n_passages long, key_passage long"

    def scorer(self) -> Scorer:
        """Return a function that scores an Arrow array of texts."""

        def score(texts: pa.Array) -> dict[str, np.ndarray]:
            features, n_passages = passage_features(texts)
            outputs = forward(
                self.weights,
                (features - self.centre) / self.scale.astype(np.float64),
                n_passages,
            )
            doc_starts = lengths_to_offsets(n_passages)[:-1]
            key_passage = (
                np.lexsort(
                    (-outputs.attention.round(9), lengths_to_run_ids(n_passages))
                )[doc_starts]
                - doc_starts
            )
            return {
                "score": outputs.scores.round(9),
                "n_passages": n_passages,
                "key_passage": key_passage,
            }

        return score


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    settings: QualitySettings = QualitySettings(),
) -> QualityModel:
    """Fit a quality model on a bounded sample of the documents labelled 0 or 1 in ``labels``."""
    return fit_bags(
        *sample_labelled_texts(
            docs, labels, label_col, settings.docs_per_label, settings.bytes_per_label
        ),
        settings,
    )


def fit_bags(
    texts: pa.Array, labels: np.ndarray, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Fit on in-memory texts with class-balanced sampling. With no training texts, every score is 0.5."""
    rng = np.random.default_rng(SEED)
    width = settings.width
    weights = {
        "encoder": init_layer_weights(rng, N_FEATURES, width) / 4,
        "encoder_bias": np.zeros(width, np.float32),
        "content": init_layer_weights(rng, width, width // 2),
        "gate": init_layer_weights(rng, width, width // 2),
        "attention": init_layer_weights(rng, width // 2),
        "output": np.zeros(width, np.float32),
        "output_bias": np.zeros(1, np.float32),
    }
    if not len(texts):
        return QualityModel(
            weights, np.zeros(N_FEATURES, np.float32), np.ones(N_FEATURES, np.float32)
        )

    feature_batches = (
        passage_features(texts.slice(*bounds)) for bounds in slice_bounds(texts)
    )
    features, n_passages = map(np.concatenate, zip(*feature_batches))
    centre = features.mean(axis=0)
    features -= centre
    # The added constant prevents bytes that are rare in the sample from dominating after standardisation.
    scale = np.sqrt(np.einsum("ij,ij->j", features, features) / len(features)) + 0.05
    features /= scale

    optimiser = Adam(weights, rate=0.003, decay=0.5)
    doc_offsets = lengths_to_offsets(n_passages)
    sample_probs = balanced_sample_weights(labels) / len(labels)
    for batch in rng.choice(
        len(labels), (settings.steps, settings.batch_docs), p=sample_probs
    ):
        batch_features = features[ranges(doc_offsets[batch], n_passages[batch])]
        optimiser.step(
            gradients(weights, batch_features, n_passages[batch], labels[batch])
        )
    return QualityModel(weights, centre, scale)
