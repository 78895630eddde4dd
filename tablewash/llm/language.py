"""Language identification using unigram models over a fixed public vocabulary of subword pieces.

Each language has its own probability distribution over the pieces. The likelihood of a text is the sum
over all its segmentations, which the forward algorithm computes without enumerating them. Pieces never
cross word boundaries, so the likelihood factorizes over words and each distinct word is computed only once.

Training runs expectation-maximisation on the word counts of all labelled documents. Scoring processes
full texts and requires no shuffle.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.llm.arrays import (
    lengths_to_offsets,
    lengths_to_run_ids,
    ranges,
    run_offsets,
    run_sums,
)
from tablewash.llm.tasks import (
    Scorer,
    broadcast_factory,
    slice_bounds,
    text_scores,
    resolve_tokenizer_path,
)
from tablewash.llm.training import VECTOR_CHUNK_SCHEMA, sum_vectors, split_vector
from tablewash.llm.words import LETTERS, WordCache, Words, to_line_buffer, word_counts
from tablewash.sources.scratch import frees_scratch, materialize

UNDETERMINED = "und"
DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# Limits the size of the model, which stores one value per piece and language and is broadcast to every executor.
MAX_LANGUAGES = 500
# Smoothing weight of the distribution pooled across languages, so that unseen pieces favour no language.
POOLED_SHARE = 0.02

# Limits the input bytes per lattice, since a lattice has several edges per byte.
_LATTICE_BYTES = 1 << 17


class PieceVocabulary:
    """A trie of byte-string pieces. All single bytes are included, so any text can be segmented."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        self.pieces = list(
            dict.fromkeys(
                [*(bytes([byte]) for byte in range(256)), *filter(None, pieces)]
            )
        )
        children, terminal_nodes = {}, []
        for piece in self.pieces:
            node = 0
            for byte in piece:
                node = children.setdefault(node << 8 | byte, len(children) + 1)
            terminal_nodes.append(node)
        self._steps = pd.Index(list(children))
        self._piece_at = np.full(len(children) + 1, -1)
        self._piece_at[terminal_nodes] = np.arange(len(terminal_nodes))

    @classmethod
    def load(cls, path: str | None = None) -> PieceVocabulary:
        """Load a rank file with one base64 piece per line. Defaults to the multilingual file in TOKENIZER_DIR."""
        lines = (
            resolve_tokenizer_path(path, DEFAULT_VOCABULARY).read_bytes().splitlines()
        )
        return cls([base64.b64decode(line.split()[0]) for line in lines if line])

    def matches(
        self, data: np.ndarray, max_lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start, length and id of every piece in ``data`` that is no longer than ``max_lengths[start]``."""
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        matches_by_length = []
        while starts.size:
            length = len(matches_by_length) + 1
            nodes = self._steps.get_indexer(nodes << 8 | data[starts + length - 1]) + 1
            matched = np.flatnonzero(self._piece_at[nodes] >= 0)
            matches_by_length.append(
                (
                    starts[matched],
                    np.full(len(matched), length),
                    self._piece_at[nodes[matched]],
                )
            )
            active = np.flatnonzero((nodes > 0) & (max_lengths[starts] > length))
            starts, nodes = starts[active], nodes[active]
        return tuple(map(np.concatenate, zip(*matches_by_length)))


class Lattice:
    """A segmentation lattice for a batch of words, each prefixed with a space.

    States are byte boundaries and edges are pieces. Edge weights are log-probabilities, with one
    column per model.
    """

    def __init__(self, vocabulary: PieceVocabulary, words: pa.Array) -> None:
        lines, offsets = to_line_buffer(words)
        data = np.frombuffer(b" " + lines[:-1].replace(b"\n", b" "), np.uint8)
        word_lengths = np.diff(offsets)
        word_ids = lengths_to_run_ids(word_lengths)
        positions = ranges(0, word_lengths)
        remaining_bytes = word_lengths[word_ids] - positions
        starts, lengths, self.pieces = vocabulary.matches(data, remaining_bytes)
        self.words = word_ids[starts]
        self._sources, self._targets = (
            starts + self.words,
            starts + self.words + lengths,
        )
        self._from_start = positions[starts] + lengths
        self._from_end = remaining_bytes[starts]
        self._finals = lengths_to_offsets(word_lengths + 1)[1:] - 1

    def log_likelihoods(self, weights: np.ndarray) -> np.ndarray:
        """Return the log-likelihood of each word, marginalized over its segmentations."""
        return self._sweep(self._sources, self._targets, self._from_start, weights)[
            self._finals
        ]

    def edge_posteriors(self, weights: np.ndarray) -> np.ndarray:
        """Return the posterior probability of each edge given its word, using the forward-backward algorithm."""
        forward = self._sweep(self._sources, self._targets, self._from_start, weights)
        backward = self._sweep(self._targets, self._sources, self._from_end, weights)
        return np.exp(
            forward[self._sources]
            + weights
            + backward[self._targets]
            - forward[self._finals][self.words]
        )

    def _sweep(
        self,
        sources: np.ndarray,
        targets: np.ndarray,
        steps: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Compute the log-sum-exp of all path scores into each state, vectorizing each step across words."""
        state_scores = np.zeros((self._finals[-1] + 1, weights.shape[1]))
        order = np.argsort(steps * len(state_scores) + targets)
        for edges in np.split(order, run_offsets(steps[order])[1:-1]):
            run_starts = run_offsets(targets[edges])[:-1]
            path_scores = state_scores.take(sources[edges], axis=0) + weights.take(
                edges, axis=0
            )
            state_scores[targets[edges[run_starts]]] = np.logaddexp.reduceat(
                path_scores, run_starts
            )
        return state_scores


@dataclass(frozen=True)
class LanguageModel:
    """A unigram language identification model. Apply it with ``add_scores``.

    ``log_probabilities`` has one row per piece and one column per language.

    ``lang_pred`` is the most likely language, with ties broken by sort order, and ``score`` is its
    posterior probability. Texts that are null or have no letters get 'und' with a score of 0, as do all
    texts if the model has no languages.
    """

    vocabulary: PieceVocabulary
    languages: Sequence[str]
    log_probabilities: np.ndarray
    log_priors: np.ndarray

    fields = "lang_pred string, score double"

    def word_log_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return a word-by-language matrix of log-likelihoods, marginalized over all segmentations."""
        lattices = (
            Lattice(self.vocabulary, words.slice(*bounds))
            for bounds in slice_bounds(words, _LATTICE_BYTES)
        )
        scores = [
            lattice.log_likelihoods(self.log_probabilities.take(lattice.pieces, axis=0))
            for lattice in lattices
        ]
        return np.concatenate(scores)

    def scorer(self) -> Scorer:
        """Return a function that scores an Arrow array of texts."""
        if not self.languages:
            return lambda texts: {
                "lang_pred": pa.repeat(UNDETERMINED, len(texts)),
                "score": np.zeros(len(texts)),
            }
        cache = WordCache(self.word_log_likelihoods, len(self.languages))
        labels = pa.array(self.languages)

        def score(texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
            words = Words.folded(texts, LETTERS)
            log_joint = run_sums(cache.values(words), words.offsets) + self.log_priors
            posterior = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
            has_letter = pc.match_substring_regex(texts, r"\p{L}")
            return {
                "lang_pred": pc.if_else(
                    has_letter, labels.take(log_joint.argmax(axis=1)), UNDETERMINED
                ),
                "score": pc.if_else(has_letter, posterior, 0.0),
            }

        return score


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the unchanged rows whose language score exceeds ``min_score``. Undetermined texts are dropped."""
    return docs.where(text_scores(docs.sparkSession, model)["score"] > min_score)


@frees_scratch
def fit_language_model(
    docs: DataFrame,
    label: str = "lang",
    vocabulary: PieceVocabulary | None = None,
    iterations: int = 2,
) -> LanguageModel:
    """Fit the model on all words of the documents with a non-null ``label``."""
    vocabulary = vocabulary or PieceVocabulary.load()
    labelled = docs.select(F.col(label).cast("string").alias("lang"), "text").where(
        "lang IS NOT NULL"
    )
    counts = materialize(word_counts(labelled, ["lang"], LETTERS), "words")
    languages = sorted(
        row.lang for row in counts.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"{label} has over {MAX_LANGUAGES} values")

    shape = (len(vocabulary.pieces), len(languages))
    model = LanguageModel(
        vocabulary,
        languages,
        np.full(shape, -np.log(shape[0]), np.float32),
        np.zeros(shape[1]),
    )
    for _ in range(iterations if languages else 0):
        piece_counts = expected_piece_counts(counts, model)
        piece_probs = piece_counts / piece_counts.sum(axis=0)
        pooled_probs = (
            piece_probs.mean(axis=1, keepdims=True) + 1 / len(piece_probs)
        ) / 2
        log_probs = np.log(
            (1 - POOLED_SHARE) * piece_probs + POOLED_SHARE * pooled_probs,
            dtype=np.float32,
        )
        model = LanguageModel(
            vocabulary,
            languages,
            log_probs,
            np.log(piece_counts.sum(axis=0) / piece_counts.sum()),
        )
    return model


def expected_piece_counts(counts: DataFrame, model: LanguageModel) -> np.ndarray:
    """Compute the expected count of each piece per language over all segmentations of the words (the E-step)."""
    get_model = broadcast_factory(counts.sparkSession, lambda: model)
    shape = model.log_probabilities.shape

    def accumulate_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_model = get_model()
        piece_counts = np.zeros(shape[0] * shape[1])
        for batch in batches:
            for rows in (
                batch.slice(*bounds)
                for bounds in slice_bounds(batch["word"], _LATTICE_BYTES)
            ):
                lattice = Lattice(local_model.vocabulary, rows["word"])
                language_ids = pc.index_in(
                    rows["lang"], pa.array(local_model.languages)
                ).to_numpy()
                flat_indices = lattice.pieces * shape[1] + language_ids[lattice.words]
                posteriors = lattice.edge_posteriors(
                    local_model.log_probabilities.take(flat_indices)[:, None]
                )[:, 0]
                np.add.at(
                    piece_counts,
                    flat_indices,
                    posteriors * rows["n"].to_numpy()[lattice.words],
                )
        yield split_vector(piece_counts)

    return sum_vectors(
        counts.mapInArrow(accumulate_counts, VECTOR_CHUNK_SCHEMA), shape[0] * shape[1]
    ).reshape(shape)
