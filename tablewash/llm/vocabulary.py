"""Corpus vocabulary: exact word counts, and word classes clustered by context.

A class id has two digits. The first clusters words by a wide context window, which captures language and
topic; the second by adjacent words, which capture syntactic role. Both kinds of context are summed over
the whole corpus using random indexing; see Sahlgren, "An introduction to random indexing" (2005).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.llm.arrays import lengths_to_offsets, ranges
from tablewash.llm.tasks import broadcast_factory, text_slices, select_keyed_texts
from tablewash.llm.training import VECTOR_CHUNK_SCHEMA, sum_vectors, split_vector
from tablewash.llm.words import Words
from tablewash.sources.scratch import materialize

# Number of possible values for each digit of a class id.
BASE = 16
CLASS_DIGITS = 2
# Special tokens: the document separator and the out-of-vocabulary token.
BOUNDARY, RARE = 0, 1
# Number of words on each side in the wide context window.
CONTEXT_WINDOW = 24
SEED = 7

_SIGNATURE_LENGTH = 8
_CLUSTERING_STEPS = 12
_SLICES_PER_COUNT_BATCH = 32


def token_stream(
    vocab_hashes: pd.Index, hashes: np.ndarray, counts: np.ndarray, radius: int
) -> np.ndarray:
    """Encode word hashes as one token stream, padding each text with ``radius`` boundary tokens on both sides."""
    starts = lengths_to_offsets(counts + radius) + radius
    stream = np.full(starts[-1], BOUNDARY)
    stream[ranges(starts[:-1], counts)] = vocab_hashes.get_indexer(hashes) + 2
    return stream


@dataclass(frozen=True)
class Vocabulary:
    """Maps the most frequent words to tokens. The other ``n_rare`` words (``rare_uses`` occurrences) map to ``RARE``.

    ``digit_priors`` is a tree with branching factor ``BASE``, stored in level order: each row holds the
    probabilities of the next digit. ``paths`` holds the branches that lead to each token's class, and
    ``log_shares`` holds the token's log probability within that class.
    """

    hashes: pd.Index
    digit_priors: np.ndarray
    paths: np.ndarray
    log_shares: np.ndarray
    n_rare: int
    rare_uses: int

    def tokens(self, texts: pa.Array, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``token_stream`` of the texts and the word count of each text."""
        words = Words.folded(texts)
        return (
            token_stream(self.hashes, words.hashes(), words.counts, radius),
            words.counts,
        )


def count_words(docs: DataFrame) -> DataFrame:
    """Materialize one row per distinct ``word`` in the corpus, as a 64-bit hash, with its count ``n``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slice_hashes = (
            Words.folded(batch["text"]).hashes().view(np.int64)
            for batch in text_slices(batches)
        )
        while buffer := list(islice(slice_hashes, _SLICES_PER_COUNT_BATCH)):
            yield pa.record_batch(
                list(np.unique(np.concatenate(buffer), return_counts=True)),
                ["word", "n"],
            )

    partial_counts = (
        select_keyed_texts(docs)
        .select("text")
        .mapInArrow(count_partition, "word long, n long")
    )
    return materialize(
        partial_counts.groupBy("word").agg(F.sum("n").alias("n")), "words"
    )


def build_vocabulary(docs: DataFrame, counts: DataFrame, n_tokens: int) -> Vocabulary:
    """Select the top words from ``count_words``, breaking ties by lowest hash, and cluster them by corpus context."""
    top_words = counts.orderBy(F.desc("n"), "word").limit(n_tokens - 2).toArrow()
    n_words, total_count = counts.agg(F.count("*"), F.zeroifnull(F.sum("n"))).first()
    hashes = pd.Index(top_words["word"].to_numpy().view(np.uint64))
    token_counts = np.zeros(n_tokens)
    token_counts[2 : 2 + len(top_words)] = top_words["n"].to_numpy()
    # Add a pseudocount of one for words that never occur in the corpus.
    token_counts[RARE] = total_count - token_counts.sum() + 1

    contexts = _context_sums(docs, hashes, n_tokens) / np.maximum(token_counts, 1)
    first_digits, second_digits = (
        _weighted_kmeans(means.T, token_counts) for means in contexts
    )
    classes = BASE * first_digits + second_digits
    class_counts = (
        np.bincount(classes, token_counts, BASE**CLASS_DIGITS).reshape(BASE, BASE)
        + 1e-9
    )
    branch_counts = np.vstack([class_counts.sum(axis=1), class_counts])
    return Vocabulary(
        hashes,
        digit_priors=(branch_counts / branch_counts.sum(axis=1, keepdims=True)).astype(
            np.float32
        ),
        paths=np.column_stack([first_digits, BASE + classes]),
        log_shares=np.log(
            np.maximum(token_counts, 1e-18) / class_counts.take(classes)
        ).astype(np.float32),
        n_rare=n_words - len(top_words) + 1,
        rare_uses=int(token_counts[RARE]),
    )


def _context_sums(docs: DataFrame, hashes: pd.Index, n_tokens: int) -> np.ndarray:
    """Sum the random signatures of each token's context words, indexed by (context type, signature dimension, token)."""
    signatures = np.random.default_rng(SEED).standard_normal(
        (_SIGNATURE_LENGTH, n_tokens), np.float32
    )
    signatures[:, [BOUNDARY, RARE]] = 0
    get_broadcast = broadcast_factory(docs.sparkSession, lambda: (hashes, signatures))
    shape = (CLASS_DIGITS, *signatures.shape)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (vocab_hashes, token_signatures), sums = get_broadcast(), np.zeros(shape)
        for batch in text_slices(batches):
            words = Words.folded(batch["text"])
            stream = token_stream(
                vocab_hashes, words.hashes(), words.counts, CONTEXT_WINDOW
            )
            centre_tokens = stream[CONTEXT_WINDOW:-CONTEXT_WINDOW]
            for dim, components in enumerate(token_signatures.take(stream, axis=1)):
                prefix_sums = components.cumsum()
                window_sums = (
                    prefix_sums[2 * CONTEXT_WINDOW :]
                    - (prefix_sums - components)[: len(centre_tokens)]
                )
                sums[0, dim] += np.bincount(
                    centre_tokens,
                    window_sums - components[CONTEXT_WINDOW:-CONTEXT_WINDOW],
                    n_tokens,
                )
                # Odd dimensions encode the next word; even dimensions encode the previous word.
                neighbours = components[CONTEXT_WINDOW + (1 if dim % 2 else -1) :][
                    : len(centre_tokens)
                ]
                sums[1, dim] += np.bincount(centre_tokens, neighbours, n_tokens)
        yield split_vector(sums.ravel())

    chunks = (
        select_keyed_texts(docs)
        .select("text")
        .mapInArrow(sum_partition, VECTOR_CHUNK_SCHEMA)
    )
    return sum_vectors(chunks, np.prod(shape)).reshape(shape)


def _weighted_kmeans(points: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Assign each point to one of ``BASE`` clusters using weighted k-means, seeded with the highest-weight points."""
    centroids = points[np.argsort(-weights, kind="stable")[:BASE]]
    for _ in range(_CLUSTERING_STEPS):
        assignments = ((centroids**2).sum(axis=1) - 2 * points @ centroids.T).argmin(
            axis=1
        )
        cluster_weights = np.bincount(assignments, weights, BASE)[:, None]
        sums = np.column_stack(
            [np.bincount(assignments, weights * column, BASE) for column in points.T]
        )
        np.divide(sums, cluster_weights, out=centroids, where=cluster_weights > 0)
    return assignments
