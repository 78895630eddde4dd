"""The gap-weighted subsequence kernel of Lodhi et al., "Text classification using string kernels" (2002).

Two words are similar if they share three-character subsequences, contiguous or not. Each occurrence is
weighted by ``DECAY`` raised to the number of skipped characters, so a word with inserted letters stays
close to the original. The start and end of a word count as characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tablewash.llm.arrays import lengths_to_run_ids, ranges, run_offsets, run_sums

DECAY = 0.7
# Occurrences that skip more characters have little weight, and dropping them makes the cost linear in word length.
MAX_SKIPPED = 3

# Each occurrence is bit-packed into one integer: word index, hash of the three characters, and skip count.
_WORD_BITS, _SKIP_BITS = 11, 2
_WORD_BATCH_SIZE = 512
_HASH_BITS = 63 - _WORD_BITS - _SKIP_BITS
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _subsequence_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalised feature vectors in sparse COO form: word indices, subsequence hashes and weights."""
    delimited = "".join(f"\x02{word}\x03" for word in words.to_pylist())
    code_points = np.frombuffer(delimited.encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    char_to_word = lengths_to_run_ids(pc.utf8_length(words).to_numpy() + 2)
    occurrences = []
    for middle, last in combinations(range(1, MAX_SKIPPED + 3), 2):
        starts = np.flatnonzero(char_to_word[:-last] == char_to_word[last:])
        triples = (
            code_points[starts] << 42
            | code_points[starts + middle] << 21
            | code_points[starts + last]
        )
        hashes = (triples * _ODD_MULTIPLIER >> 64 - _HASH_BITS).astype(np.int64)
        occurrences.append(
            (char_to_word[starts] << _HASH_BITS | hashes) << _SKIP_BITS | last - 2
        )
    keys, skips = np.divmod(np.sort(np.concatenate(occurrences)), 1 << _SKIP_BITS)
    offsets = run_offsets(keys)
    weights = run_sums((DECAY ** np.arange(MAX_SKIPPED + 1))[skips], offsets)
    word_ids, subsequences = np.divmod(keys[offsets[:-1]], 1 << _HASH_BITS)
    return (
        word_ids,
        subsequences,
        weights / np.sqrt(np.bincount(word_ids, weights**2))[word_ids],
    )


class LandmarkKernel:
    """The normalised kernel between input words and up to 2,048 fixed landmarks, raised to the power ``degree``."""

    def __init__(self, landmarks: pa.Array, degree: int) -> None:
        if not 0 < len(landmarks) <= 1 << _WORD_BITS:
            raise ValueError(
                f"from 1 to {1 << _WORD_BITS} landmarks are possible, not {len(landmarks)}"
            )
        self.n_landmarks = len(landmarks)
        self._degree = degree
        landmark_ids, subsequences, weights = _subsequence_features(landmarks)
        order = np.argsort(subsequences, kind="stable")
        self._offsets = run_offsets(subsequences[order])
        self._known = pd.Index(subsequences[order][self._offsets[:-1]])
        self._landmark = landmark_ids[order]
        self._weights = weights[order]

    def blocks(self, words: pa.Array) -> Iterator[np.ndarray]:
        """Yield the words-by-landmarks kernel matrix in row blocks of bounded size."""
        for offset in range(0, len(words), _WORD_BATCH_SIZE):
            batch = words.slice(offset, _WORD_BATCH_SIZE)
            word_ids, subsequences, weights = _subsequence_features(batch)
            subsequence_idx = self._known.get_indexer(subsequences)
            n_postings = np.where(
                subsequence_idx < 0, 0, np.diff(self._offsets)[subsequence_idx]
            )
            postings = ranges(self._offsets[subsequence_idx], n_postings)
            flat_idx = (
                np.repeat(word_ids * self.n_landmarks, n_postings)
                + self._landmark[postings]
            )
            products = np.repeat(weights, n_postings) * self._weights[postings]
            cosines = np.bincount(
                flat_idx, products, len(batch) * self.n_landmarks
            ).astype(np.float32)
            kernel_values = cosines.copy()
            for _ in range(1, self._degree):
                kernel_values *= cosines
            yield kernel_values.reshape(len(batch), self.n_landmarks)

    def matrix(self, words: pa.Array) -> np.ndarray:
        """Return the full words-by-landmarks kernel matrix."""
        return np.concatenate(list(self.blocks(words)))

    def weighted_sums(self, words: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Multiply the kernel matrix by a vector with one weight per landmark."""
        return np.concatenate([block @ weights for block in self.blocks(words)])
