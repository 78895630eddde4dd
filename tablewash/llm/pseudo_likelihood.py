"""Score documents by masked pseudo-likelihood.

A small network predicts each word from its left and right context. A document's score is the sum of
these conditional log-probabilities, as in Salazar et al., "Masked language model scoring" (2020).

The model is trained on the full corpus with parameter averaging. Spark counts all words; then each task
trains a replica of the network on its own partition, and the replicas are averaged. This is repeated on
increasingly large fractions of the corpus, so that the replicas start each long round from shared weights.

A full softmax over the vocabulary would be too expensive, so the network uses a hierarchical softmax to
predict a word's class one digit at a time. Each digit's softmax combines a prior from the corpus counts
with logits from the context. Within a class, a word's probability is its relative frequency. The product
is a normalized distribution over the words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.llm.arrays import to_list_array, lengths_to_offsets, run_sums
from tablewash.llm.tasks import (
    Scorer,
    broadcast_factory,
    text_slices,
    select_keyed_texts,
)
from tablewash.llm.training import (
    VECTOR_CHUNK_SCHEMA,
    Adam,
    Weights,
    init_layer_weights,
    sum_vectors,
    split_vector,
)
from tablewash.llm.vocabulary import (
    BASE,
    BOUNDARY,
    CLASS_DIGITS,
    RARE,
    Vocabulary,
    build_vocabulary,
    count_words,
    token_stream,
)
from tablewash.llm.words import Words
from tablewash.operators.lookup import salted_join
from tablewash.sources.scratch import frees_scratch, materialize

# Points at which the replicas are averaged, in cumulative sixteenths of an epoch.
AVERAGING_SCHEDULE = (1, 4, 16)
SEED = 7

_SCORING_BATCH_SIZE = 4_096


@dataclass(frozen=True)
class NetworkSettings:
    """Architecture and training hyperparameters for a ``MaskedWordModel``.

    Attributes:
        digits: ``BASE ** digits`` tokens get their own embedding and class.
        radius: the number of context words on each side of the target word.
        embedding: the embedding dimension of a context word.
        hidden: the number of units in the hidden layer.
        epochs: the number of passes over the corpus.
        batch_tokens: the number of tokens per gradient step.
        rate: the Adam learning rate for the dense layers.
        embedding_rate: the SGD learning rate for the embeddings.
    """

    digits: int = 4
    radius: int = 2
    embedding: int = 8
    hidden: int = 16
    epochs: int = 1
    batch_tokens: int = 2_048
    rate: float = 0.01
    embedding_rate: float = 0.1


class Prediction:
    """A forward pass over a window of the token stream. Predicts all but the first and last ``radius`` tokens."""

    def __init__(
        self, weights: Weights, vocabulary: Vocabulary, radius: int, window: np.ndarray
    ) -> None:
        self._weights, self._window = weights, window
        n_targets = len(window) - 2 * radius
        self._neighbours = [
            slice(offset, offset + n_targets)
            for offset in range(2 * radius + 1)
            if offset != radius
        ]
        embeddings = weights["embedding"].take(window, axis=0)
        self._context = np.concatenate(
            [embeddings[neighbour] for neighbour in self._neighbours], axis=1
        )
        self._hidden = np.tanh(
            self._context @ weights["hidden"] + weights["hidden_bias"]
        )

        targets = window[radius : radius + n_targets]
        self._is_word = targets != BOUNDARY
        self._log_shares = vocabulary.log_shares.take(targets)
        branches = vocabulary.paths.take(targets, axis=0).ravel()
        self._chosen = np.arange(0, BASE * len(branches), BASE) + (branches & BASE - 1)
        logits = self._hidden @ weights["output"]
        self._odds = np.exp(logits.clip(-20, 20, out=logits), out=logits).reshape(
            -1, BASE
        )
        self._odds *= vocabulary.digit_priors.take(branches // BASE, axis=0)
        self._totals = self._odds @ np.ones(BASE, self._odds.dtype)

    def log_probabilities(self) -> np.ndarray:
        """Return the log-probability of each target token given its context, or 0 for boundary tokens."""
        digit_log_probs = np.log(self._odds.take(self._chosen) / self._totals).reshape(
            len(self._is_word), -1
        )
        return (
            digit_log_probs @ np.ones(CLASS_DIGITS, digit_log_probs.dtype)
            + self._log_shares
        ) * self._is_word

    def gradients(self) -> tuple[Weights, np.ndarray]:
        """Return gradients of the total negative log-likelihood for the layers and each window position's embedding."""
        logit_grads = self._odds / self._totals[:, None]
        logit_grads.ravel()[self._chosen] -= 1
        logit_grads = logit_grads.reshape(len(self._is_word), -1)
        logit_grads[~self._is_word] = 0
        hidden_grads = logit_grads @ self._weights["output"].T * (1 - self._hidden**2)
        embedding_grads = np.zeros(
            (len(self._window), self._weights["embedding"].shape[1]), logit_grads.dtype
        )
        for neighbour, weight_block in zip(
            self._neighbours, np.split(self._weights["hidden"], len(self._neighbours))
        ):
            embedding_grads[neighbour] += hidden_grads @ weight_block.T
        layer_grads = {
            "output": self._hidden.T @ logit_grads,
            "hidden": self._context.T @ hidden_grads,
        }
        return layer_grads | {"hidden_bias": hidden_grads.sum(axis=0)}, embedding_grads


def _windows(stream: np.ndarray, radius: int, size: int) -> list[np.ndarray]:
    return [
        stream[start : start + size + 2 * radius]
        for start in range(0, len(stream) - 2 * radius, size)
    ]


@dataclass(frozen=True)
class MaskedWordModel:
    """A context-window network and its vocabulary. Apply it with ``score_documents``.

    ``add_scores`` avoids a shuffle and supports streaming input, but treats all rare words as equally likely.

    Tokens are lowercased runs of letters and digits, and a lower perplexity means a more typical text.
    Texts that are null or have no tokens get a log-likelihood of 0 and a null perplexity.
    """

    settings: NetworkSettings
    vocabulary: Vocabulary
    weights: Weights

    fields = "n_tokens long, pseudo_log_likelihood double, pseudo_perplexity double"

    def descend(self, text_batches: Iterator[pa.Array]) -> tuple[Weights, int]:
        """Run one pass of gradient descent on a copy of the weights. Return the new weights and the word count."""
        settings = self.settings
        weights = {name: values.copy() for name, values in self.weights.items()}
        optimiser = Adam(weights, settings.rate)
        n_words = 0
        for texts in text_batches:
            stream, counts = self.vocabulary.tokens(texts, settings.radius)
            n_words += int(counts.sum())
            for window in _windows(stream, settings.radius, settings.batch_tokens):
                layer_grads, embedding_grads = Prediction(
                    weights, self.vocabulary, settings.radius, window
                ).gradients()
                optimiser.step(layer_grads)
                # Update only the embedding rows in use. A repeated word's step grows with the square root of its count.
                rates = np.float32(-settings.embedding_rate) / np.sqrt(
                    np.bincount(window)[window], dtype=np.float32
                )
                flat_indices = window[:, None] * settings.embedding + np.arange(
                    settings.embedding
                )
                np.add.at(
                    weights["embedding"].ravel(),
                    flat_indices.ravel(),
                    (rates[:, None] * embedding_grads).ravel(),
                )
        return weights, n_words

    def text_sums(
        self, stream: np.ndarray, counts: np.ndarray, rare_penalty: float
    ) -> np.ndarray:
        """Sum the token log-probabilities of each text, subtracting ``rare_penalty`` for each ``RARE`` token."""
        radius = self.settings.radius
        windows = _windows(stream, radius, _SCORING_BATCH_SIZE)
        padding = np.zeros(radius)
        predictions = (
            Prediction(self.weights, self.vocabulary, radius, window)
            for window in windows
        )
        token_log_probs = np.concatenate(
            [padding, *(pred.log_probabilities() for pred in predictions), padding]
        )
        return run_sums(
            token_log_probs - (stream == RARE) * rare_penalty,
            lengths_to_offsets(counts + radius),
        )

    def scorer(self) -> Scorer:
        """Return a function that scores an Arrow array of texts."""

        def score(texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
            stream, counts = self.vocabulary.tokens(texts, self.settings.radius)
            log_likelihoods = self.text_sums(
                stream, counts, math.log(self.vocabulary.n_rare)
            )
            perplexity = pa.array(
                np.exp(-log_likelihoods / np.maximum(counts, 1)), mask=counts == 0
            )
            return {
                "n_tokens": counts,
                "pseudo_log_likelihood": log_likelihoods,
                "pseudo_perplexity": perplexity,
            }

        return score


def score_documents(
    docs: DataFrame, model: MaskedWordModel, counts: DataFrame
) -> DataFrame:
    """Return ``doc_id`` and the model's output fields for each input row. Null and duplicate ids are allowed.

    ``counts`` is the ``count_words`` table used to fit the model. Joining against it weights each rare word
    by its own frequency, regardless of vocabulary size. Words missing from the table get a count of 1.
    """
    get_model = broadcast_factory(docs.sparkSession, lambda: model)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            local_model = get_model()
            words = Words.folded(rows["text"])
            hashes = words.hashes()
            vocabulary = local_model.vocabulary
            stream = token_stream(
                vocabulary.hashes, hashes, words.counts, local_model.settings.radius
            )
            rare_indices = np.flatnonzero(stream[stream != BOUNDARY] == RARE)
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "n_tokens": words.counts,
                    "if_seen_once": local_model.text_sums(
                        stream, words.counts, math.log(vocabulary.rare_uses)
                    ),
                    "rare_words": to_list_array(
                        hashes[rare_indices].view(np.int64),
                        rare_indices.searchsorted(words.offsets),
                    ),
                }
            )

    scored = select_keyed_texts(docs).mapInArrow(
        score_partition,
        "doc_id long, n_tokens long, if_seen_once double, rare_words array<long>",
    )
    scored = materialize(
        scored.withColumn("row", F.monotonically_increasing_id()), "scored"
    )
    rare_counts = salted_join(
        scored.select("row", F.explode("rare_words").alias("word")),
        counts.filter("n > 1"),
        ["word"],
    )
    corrections = rare_counts.groupBy("row").agg(F.sum(F.log("n")).alias("gain"))
    log_likelihood = F.col("if_seen_once") + F.zeroifnull("gain")
    return scored.join(corrections, "row", "left").select(
        "doc_id",
        "n_tokens",
        log_likelihood.alias("pseudo_log_likelihood"),
        F.exp(-F.try_divide(log_likelihood, F.col("n_tokens"))).alias(
            "pseudo_perplexity"
        ),
    )


@frees_scratch
def fit_masked_word_model(
    docs: DataFrame,
    settings: NetworkSettings = NetworkSettings(),
    counts: DataFrame | None = None,
) -> MaskedWordModel:
    """Fit the model on all words in the corpus. The weights vary slightly with the input partitioning.

    ``counts`` is an optional precomputed ``count_words`` table for ``docs``.
    """
    vocabulary = build_vocabulary(
        docs, count_words(docs) if counts is None else counts, BASE**settings.digits
    )
    rng = np.random.default_rng(SEED)
    weights = {
        "embedding": rng.normal(
            0, 0.1, (BASE**settings.digits, settings.embedding)
        ).astype(np.float32),
        "hidden": init_layer_weights(
            rng, 2 * settings.radius * settings.embedding, settings.hidden
        ),
        "hidden_bias": np.zeros(settings.hidden, np.float32),
        "output": np.zeros((settings.hidden, BASE * CLASS_DIGITS), np.float32),
    }
    model = MaskedWordModel(settings, vocabulary, weights)
    texts = select_keyed_texts(docs)
    for epoch in range(settings.epochs):
        bucket = F.pmod(
            F.xxhash64("doc_id", F.lit(epoch)), F.lit(AVERAGING_SCHEDULE[-1])
        )
        for start, end in pairwise((0, *AVERAGING_SCHEDULE)):
            model = _train_and_average(
                model, texts.filter(bucket.between(start, end - 1)).select("text")
            )
    return model


def _train_and_average(model: MaskedWordModel, texts: DataFrame) -> MaskedWordModel:
    """Train one replica per partition and average their parameters, weighted by word count."""
    get_model = broadcast_factory(texts.sparkSession, lambda: model)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        initial_model = get_model()
        weights, n_words = initial_model.descend(
            rows["text"] for rows in text_slices(batches)
        )
        weighted_deltas = [
            n_words * (weights[name] - initial).ravel()
            for name, initial in initial_model.weights.items()
        ]
        yield split_vector(np.concatenate([[n_words], *weighted_deltas]))

    offsets = 1 + lengths_to_offsets([values.size for values in model.weights.values()])
    [n_words], *weighted_deltas = np.split(
        sum_vectors(
            texts.mapInArrow(train_partition, VECTOR_CHUNK_SCHEMA), offsets[-1]
        ),
        offsets[:-1],
    )
    averaged_weights = {
        name: initial
        + (delta / max(n_words, 1)).astype(np.float32).reshape(initial.shape)
        for (name, initial), delta in zip(model.weights.items(), weighted_deltas)
    }
    return replace(model, weights=averaged_weights)
