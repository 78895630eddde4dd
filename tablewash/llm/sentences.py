"""Sentence splitting, de-obfuscation and weak labelling from document labels for the toxicity model."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tablewash.llm.arrays import (
    lengths_to_offsets,
    lengths_to_run_ids,
    ranges,
    run_offsets,
    run_sums,
    mix64,
)
from tablewash.llm.tasks import slice_bounds
from tablewash.llm.words import (
    LETTERS_AND_DIGITS,
    Words,
    to_normalized_line_buffer,
    byte_class,
)

# Maximum words per sentence. Longer runs without a sentence terminator are split.
SENTENCE_WORDS = 24

# A cue is either a whole word or a prefix of one of these lengths, which also matches its inflections.
STEM_LENGTHS = (4, 5, 6, 7, 8)
# Fraction of a cue's occurrences assumed to be non-toxic and distributed over all texts in proportion to length.
NON_TOXIC_OCCURRENCE_RATE = 0.25
# Cap on the inflections of a stem that count as evidence per text, since the text may just be in a rare language.
INFLECTIONS_PER_TEXT = 3
# Minimum log-likelihood ratio for a cue. Many thousands of candidates are tested, so lower values occur by chance.
CUE_EVIDENCE_THRESHOLD = 5.0
# Each cue found in a toxic text multiplies the evidence for the text's other words by this factor.
EVIDENCE_DECAY = 0.75

_PUNCTUATION = byte_class(string.punctuation.encode())


def split_sentences(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Split texts into sentences, returning each sentence's distinct lower-cased words and the sentence offsets.

    Punctuation inside a word is dropped and spaced-out letters are joined: 'f.o-o*l' and 'f o o l' become 'fool'.
    """
    data, text_offsets = to_normalized_line_buffer(texts)
    for terminator in (b". ", b"! ", b"? "):
        data = data.replace(terminator, b" \n")
    punctuation_positions = np.flatnonzero(
        np.frombuffer(data.translate(_PUNCTUATION), bool)
    )
    data = data.translate(None, string.punctuation.encode())
    text_offsets -= punctuation_positions.searchsorted(text_offsets)

    words = Words.split(data, text_offsets, LETTERS_AND_DIGITS)
    byte_values = np.frombuffer(data, np.uint8)
    single_char_starts = words.starts[words.lengths == 1]
    gaps = single_char_starts[:-1][np.diff(single_char_starts) == 2] + 1
    gaps = gaps[byte_values[gaps] != ord("\n")]
    if gaps.size:
        byte_values = np.delete(byte_values, gaps)
        words = Words.split(
            byte_values.tobytes(),
            text_offsets - gaps.searchsorted(text_offsets),
            LETTERS_AND_DIGITS,
        )

    line_offsets = np.concatenate(
        [[0], words.starts.searchsorted(np.flatnonzero(byte_values == ord("\n")))]
    )
    n_sentences = -(-np.diff(line_offsets) // SENTENCE_WORDS)
    offsets = np.append(
        np.repeat(line_offsets[:-1], n_sentences)
        + SENTENCE_WORDS * ranges(0, n_sentences),
        len(words.starts),
    )
    dedup_keys = words.hashes() + lengths_to_run_ids(np.diff(offsets)).astype(np.uint64)
    unique_idx = np.flatnonzero(~pd.Index(dedup_keys).duplicated())
    distinct_words = Words(
        words.data,
        words.starts[unique_idx],
        words.lengths[unique_idx],
        unique_idx.searchsorted(words.offsets),
    )
    return distinct_words, unique_idx.searchsorted(offsets)


@dataclass(frozen=True)
class Sentences:
    """Dictionary-encoded training sentences.

    ``words`` holds indices into ``vocabulary``, ``offsets`` marks the sentence boundaries in ``words``, and
    ``texts`` holds the index of each sentence's source text.
    """

    vocabulary: pa.Array
    words: np.ndarray
    offsets: np.ndarray
    texts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Sentences:
        """Build sentences from a non-empty array of texts."""
        word_chunks, lengths, sentence_counts = [], [], []
        for bounds in slice_bounds(texts):
            words, offsets = split_sentences(texts.slice(*bounds))
            word_chunks.append(words.spellings().dictionary_encode())
            lengths.append(np.diff(offsets))
            sentence_counts.append(np.diff(offsets.searchsorted(words.offsets)))
        encoded = pa.chunked_array(word_chunks).unify_dictionaries().combine_chunks()
        offsets = lengths_to_offsets(np.concatenate(lengths))
        text_ids = lengths_to_run_ids(np.concatenate(sentence_counts))
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets, text_ids)

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each sentence."""
        return np.diff(self.offsets)

    def take(self, indices: np.ndarray) -> Sentences:
        """Return the sentences at the given indices."""
        lengths = self.lengths[indices]
        word_ids = self.words[ranges(self.offsets[indices], lengths)]
        return Sentences(
            self.vocabulary, word_ids, lengths_to_offsets(lengths), self.texts[indices]
        )

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, which has one value per vocabulary entry, over the words of each sentence."""
        return run_sums(word_values[self.words], self.offsets)


def label_toxic_sentences(sentences: Sentences, text_labels: np.ndarray) -> np.ndarray:
    """Return a boolean mask of toxic sentences, inferred from text-level labels.

    A single-sentence text passes its label on directly. Most sentences in a longer toxic text are non-toxic,
    so only those containing a cue are flagged. A cue is a word or stem that is far more frequent in toxic texts.
    """
    is_only_sentence = np.bincount(sentences.texts)[sentences.texts] == 1
    has_cue = sentences.sums(_select_cue_words(sentences, text_labels)) > 0
    return (text_labels[sentences.texts] == 1) & (is_only_sentence | has_cue)


def _deduplicate_occurrences(
    sentences: Sentences, text_labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (word id, text id) pairs as two arrays.

    Occurrences with the same neighbouring words, as in duplicated texts, count once per label.
    """
    word_ids = sentences.words
    text_ids = np.repeat(sentences.texts.astype(np.int32), sentences.lengths)
    context_hashes = text_labels.astype(np.uint64)[text_ids]
    for shift in (-1, 0, 1):
        context_hashes = mix64(context_hashes) + np.roll(word_ids, shift).astype(
            np.uint32
        )
    order = np.argsort(context_hashes, kind="stable")
    first_idx = order[run_offsets(context_hashes[order])[:-1]]
    pairs = np.sort(word_ids[first_idx].astype(np.int64) << 32 | text_ids[first_idx])
    pairs = pairs[run_offsets(pairs)[:-1]]
    return (pairs >> 32).astype(np.int32), pairs.astype(np.int32)


def _log_likelihood_ratios(sentences: Sentences, text_labels: np.ndarray) -> np.ndarray:
    """Compute the log-likelihood ratio, cue versus ordinary word, of an occurrence in each text.

    Ordinary words occur in proportion to text length, and toxic words in proportion to the square root of a
    toxic text's length. A short toxic text therefore gives stronger evidence per word than a long one.
    """
    text_lengths = np.bincount(sentences.texts, sentences.lengths, len(text_labels)) + 1
    toxic_weights = text_labels * np.sqrt(text_lengths)
    return np.log(
        NON_TOXIC_OCCURRENCE_RATE
        + (1 - NON_TOXIC_OCCURRENCE_RATE)
        * (toxic_weights / toxic_weights.sum())
        / (text_lengths / text_lengths.sum())
    )


def _select_cue_words(sentences: Sentences, text_labels: np.ndarray) -> np.ndarray:
    """Greedily select cues by total log-likelihood ratio and return a boolean mask over the vocabulary.

    Each selected cue discounts the evidence for the other words in the texts that contain it.
    """
    (word_ids, text_ids), log_ratios = _deduplicate_occurrences(
        sentences, text_labels
    ), _log_likelihood_ratios(sentences, text_labels)
    is_toxic = (text_labels == 1)[text_ids]
    vocab_size = len(sentences.vocabulary)
    word_penalties = np.log(NON_TOXIC_OCCURRENCE_RATE) * np.bincount(
        word_ids[~is_toxic], minlength=vocab_size
    )
    word_ids = word_ids[is_toxic]
    text_ids = text_ids[is_toxic]
    max_evidence = word_penalties + np.bincount(
        word_ids, log_ratios.clip(0)[text_ids], vocab_size
    )

    candidates, occurrences, penalties = [], [], []
    for length in (*STEM_LENGTHS, None):
        word_to_stem = (
            pc.utf8_slice_codeunits(sentences.vocabulary, 0, length)
            .dictionary_encode()
            .indices.to_numpy()
        )
        candidate_stems = np.flatnonzero(
            np.bincount(word_to_stem, max_evidence) >= CUE_EVIDENCE_THRESHOLD
        )
        order = np.lexsort((text_ids, word_to_stem[word_ids]))
        n_inflections = np.diff(
            run_offsets(word_to_stem[word_ids[order]], text_ids[order])
        )
        order = order[ranges(0, n_inflections) < INFLECTIONS_PER_TEXT]
        stems = word_to_stem[word_ids[order]]
        candidates += [(word_to_stem, stem) for stem in candidate_stems]
        occurrences += [
            order[start:end].copy()
            for start, end in zip(
                stems.searchsorted(candidate_stems),
                stems.searchsorted(candidate_stems + 1),
            )
        ]
        penalties += list(np.bincount(word_to_stem, word_penalties)[candidate_stems])

    is_cue = np.zeros(vocab_size, bool)
    if candidates:
        indices = np.concatenate(occurrences)
        offsets = lengths_to_offsets(list(map(len, occurrences)))
        base_evidence = np.array(penalties)
        word_ids = word_ids[indices]
        text_ids = text_ids[indices]
        while (
            evidence := base_evidence
            + run_sums(log_ratios[text_ids] * ~is_cue[word_ids], offsets)
        ).max() >= CUE_EVIDENCE_THRESHOLD:
            best = evidence.argmax()
            word_to_stem, stem = candidates[best]
            is_cue |= word_to_stem == stem
            log_ratios[text_ids[offsets[best] : offsets[best + 1]]] *= EVIDENCE_DECAY
    return is_cue
