"""Toxicity classification using a support vector machine (SVM) with a subsequence string kernel.

The kernel between two sentences is the kernel from ``string_kernel`` summed over all pairs of their
words, so it tolerates gaps and inserted characters. The Nystroem method approximates it with a few
hundred landmark words, and a linear SVM is fitted to labelled sentences in that feature space.

A sentence's margin therefore reduces to a bias plus one term per word. Scoring evaluates the kernel once
per distinct word on each worker, covers every sentence of every text, and needs no shuffle.
"""

from __future__ import annotations

import string
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablewash.llm.arrays import lengths_to_run_ids, run_sums, sigmoid
from tablewash.llm.sentences import Sentences, split_sentences, label_toxic_sentences
from tablewash.llm.string_kernel import LandmarkKernel
from tablewash.llm.tasks import Scorer, release_memory, text_scores
from tablewash.llm.training import sample_labelled_texts
from tablewash.llm.words import WordCache

SEED = 7
_NEWTON_STEPS = 30
_SENTENCE_BATCH_SIZE = 500


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings for a ``ToxicityModel``.

    Attributes:
        docs_per_label: maximum number of texts sampled per label.
        bytes_per_label: maximum total size in bytes of the texts sampled per label.
        sentences: maximum training sentences of each kind: toxic, obfuscated, clean, and hard negative.
        landmarks: size of the Nystroem basis; up to half are toxic words, and the rest are similar clean words.
        degree: exponent of the word kernel. Higher values separate similar words better but tolerate less obfuscation.
        cost: SVM penalty (C) for a sentence that violates the margin.
    """

    docs_per_label: int = 1_500
    bytes_per_label: int = 6 << 20
    sentences: int = 4_000
    landmarks: int = 384
    degree: int = 2
    cost: float = 5.0


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence classifier with a logistic ``calibration`` that maps a text's sentence margins to a score.

    Apply it with ``add_scores``. The ``score`` ranges from 0 to 1, and is 0 for a text that is null or has
    no words. A model not trained on both toxic and clean sentences has no kernel and scores every text 0.
    """

    kernel: LandmarkKernel | None = None
    coefficients: np.ndarray = field(default_factory=lambda: np.zeros(0))
    bias: float = 0.0
    calibration: np.ndarray = field(default_factory=lambda: np.zeros(0))

    fields = "score double, n_toxic_sentences long"

    def scorer(self) -> Scorer:
        """Return a function that scores an Arrow array of texts."""
        if self.kernel is None:
            return lambda texts: {
                "score": np.zeros(len(texts)),
                "n_toxic_sentences": np.zeros(len(texts), np.int64),
            }
        cache = WordCache(
            lambda words: self.kernel.weighted_sums(words, self.coefficients)[:, None],
            width=1,
        )

        def score(texts: pa.Array) -> dict[str, np.ndarray]:
            words, offsets = split_sentences(texts)
            margins = self.bias + run_sums(cache.values(words)[:, 0], offsets)
            text_offsets = offsets.searchsorted(words.offsets)
            scores = np.where(
                words.counts > 0,
                sigmoid(
                    _calibration_features(margins, text_offsets) @ self.calibration
                ),
                0.0,
            )
            return {
                "score": scores,
                "n_toxic_sentences": run_sums(margins > 0, text_offsets).astype(
                    np.int64
                ),
            }

        return score


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged. Null and empty texts are kept."""
    return docs.filter(text_scores(docs.sparkSession, model)["score"] < threshold)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit a model on a bounded sample of the texts (sentences or whole documents) labelled 0 or 1 in ``labels``."""
    sample = sample_labelled_texts(
        docs, labels, label, settings.docs_per_label, settings.bytes_per_label
    )
    model = fit_texts(*sample, settings)
    release_memory()
    return model


def fit_texts(
    texts: pa.Array, labels: np.ndarray, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model on in-memory texts: label their sentences, train the SVM on them, and calibrate it."""
    if (
        not 0 < labels.sum() < len(labels)
        or not (sentences := Sentences.of(texts)).words.size
    ):
        return ToxicityModel()
    is_toxic = label_toxic_sentences(sentences, labels)
    is_clean = labels[sentences.texts] == 0
    if not is_toxic.any() or not is_clean.any():
        return ToxicityModel()
    toxic, clean = (
        sentences.take(np.flatnonzero(mask)) for mask in (is_toxic, is_clean)
    )
    release_memory()
    kernel, coefficients, bias = fit_sentence_svm(toxic, clean, settings)
    margins = bias + sentences.sums(
        kernel.weighted_sums(sentences.vocabulary, coefficients)
    )
    features = _calibration_features(
        margins, sentences.texts.searchsorted(np.arange(len(texts) + 1))
    )
    return ToxicityModel(kernel, coefficients, bias, _fit_logistic(features, labels))


def fit_sentence_svm(
    toxic: Sentences, clean: Sentences, settings: ToxicitySettings
) -> tuple[LandmarkKernel, np.ndarray, float]:
    """Fit an SVM on sentences that share a vocabulary. Return the kernel, a coefficient per landmark, and the bias."""
    vocabulary = toxic.vocabulary
    rng = np.random.default_rng(SEED)
    toxic_counts, clean_counts = (
        np.bincount(subset.words, minlength=len(vocabulary))
        for subset in (toxic, clean)
    )
    expected_counts = (clean_counts + 1) * len(toxic.words) / len(clean.words)
    word_toxicity = toxic_counts * np.log((toxic_counts + 1) / (expected_counts + 1))

    # Attribute each toxic sentence to a keyword: its word with the highest toxicity score.
    keyword_positions = np.lexsort(
        (-word_toxicity[toxic.words], lengths_to_run_ids(toxic.lengths))
    )[toxic.offsets[:-1]]
    keyword_counts = np.bincount(
        toxic.words[keyword_positions], minlength=len(vocabulary)
    )
    toxic_word_ids = _top_positive_indices(keyword_counts, settings.landmarks // 2)
    kernel_blocks = LandmarkKernel(
        vocabulary.take(toxic_word_ids), settings.degree
    ).blocks(vocabulary)
    similarity = np.concatenate([block.max(axis=1) for block in kernel_blocks])
    neighbour_ids = _top_positive_indices(
        np.where(keyword_counts > 0, 0, similarity * np.log1p(clean_counts)),
        settings.landmarks - len(toxic_word_ids),
    )
    landmarks = vocabulary.take(np.concatenate([toxic_word_ids, neighbour_ids]))
    kernel = LandmarkKernel(landmarks, settings.degree)

    positives = np.resize(rng.permutation(len(toxic.texts)), settings.sentences)
    keywords = vocabulary.take(toxic.words[keyword_positions[positives]])
    obfuscated = pa.array(
        [_insert_random_letter(word, rng) for word in keywords.to_pylist()]
    )
    hard_negatives = _top_positive_indices(
        clean.sums(similarity**2), settings.sentences
    )
    negatives = np.union1d(
        hard_negatives, rng.permutation(len(clean.texts))[: settings.sentences]
    )

    sizes = (len(positives), len(positives), len(negatives))
    features = np.ones((sum(sizes), len(landmarks) + 1), np.float32)
    toxic_features, obfuscated_features, clean_features = np.split(
        features[:, :-1], np.cumsum(sizes)[:-1]
    )
    whitening = _inverse_sqrt(kernel.matrix(landmarks))
    toxic_features[:] = _landmark_sums(kernel, toxic.take(positives)) @ whitening
    obfuscated_features[:] = (
        toxic_features
        + (kernel.matrix(obfuscated) - kernel.matrix(keywords)) @ whitening
    )
    clean_features[:] = _landmark_sums(kernel, clean.take(negatives)) @ whitening
    # A toxic sentence may be oversampled to get several obfuscations; downweight it so it still counts once.
    positive_weight = min(1.0, len(toxic.texts) / settings.sentences)
    signs, costs = np.repeat(
        np.float32([[1, 1, -1], [positive_weight, positive_weight, 1]]), sizes, axis=1
    )
    weights = _fit_linear_svm(features, signs, settings.cost * costs)
    return kernel, (whitening @ weights[:-1]).astype(np.float32), float(weights[-1])


def _top_positive_indices(values: np.ndarray, n: int) -> np.ndarray:
    """Return the indices of the ``n`` largest positive values."""
    return np.argsort(-values, kind="stable")[: min(n, np.count_nonzero(values > 0))]


def _insert_random_letter(word: str, rng: np.random.Generator) -> str:
    position = rng.integers(len(word))
    letter = (
        word[position]
        if rng.random() < 0.3
        else string.ascii_lowercase[rng.integers(26)]
    )
    return word[: position + 1] + letter + word[position + 1 :]


def _landmark_sums(kernel: LandmarkKernel, sentences: Sentences) -> np.ndarray:
    """Compute the kernel between each sentence and each landmark."""
    sums = []
    for start in range(0, len(sentences.texts), _SENTENCE_BATCH_SIZE):
        offsets = sentences.offsets[start : start + _SENTENCE_BATCH_SIZE + 1]
        word_ids, inverse = np.unique(
            sentences.words[offsets[0] : offsets[-1]], return_inverse=True
        )
        kernel_rows = kernel.matrix(sentences.vocabulary.take(word_ids))
        sums += [
            kernel_rows[indices].sum(axis=0)
            for indices in np.split(inverse, offsets[1:-1] - offsets[0])
        ]
    return np.stack(sums)


def _inverse_sqrt(gram: np.ndarray) -> np.ndarray:
    """Return the Nystroem projection from kernel values at the landmarks to coordinates in the space they span."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram.astype(np.float64))
    return (
        eigenvectors / np.sqrt(np.where(eigenvalues > 1e-4, eigenvalues, np.inf))
    ).astype(np.float32)


def _fit_linear_svm(
    features: np.ndarray, signs: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Minimise the squared hinge loss with Newton's method; see Chapelle, "Training a SVM in the primal" (2007)."""
    is_support = np.ones(len(signs), bool)
    for _ in range(_NEWTON_STEPS):
        hessian = np.eye(features.shape[1])
        for indices in np.array_split(
            np.flatnonzero(is_support), 1 + is_support.sum() // _SENTENCE_BATCH_SIZE
        ):
            support = features[indices] * np.sqrt(costs[indices, None])
            hessian += support.T @ support
        weights = np.linalg.solve(hessian, (is_support * costs * signs) @ features)
        is_support, was_support = (
            signs * (features @ weights.astype(np.float32)) < 1,
            is_support,
        )
        if np.array_equal(is_support, was_support):
            break
    return weights


def _calibration_features(margins: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build per-text features from the sum and smoothed mean of the positive sentence margins, plus an intercept."""
    total = run_sums(np.maximum(margins, 0), offsets)
    return np.column_stack(
        [np.log1p(total), np.sqrt(total / (10 + np.diff(offsets))), np.ones(len(total))]
    )


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, ridge: float = 0.01
) -> np.ndarray:
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        predicted = sigmoid(features @ weights)
        hessian = (
            features.T * predicted * (1 - predicted)
        ) @ features + ridge * np.eye(len(weights))
        weights -= np.linalg.solve(
            hessian, features.T @ (predicted - labels) + ridge * weights
        )
    return weights
