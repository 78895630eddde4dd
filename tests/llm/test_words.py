"""Tests for the vectorized word helpers against Python's built-in string functions."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tablewash.llm.bloom import build_bloom_filter
from tablewash.llm.tasks import slice_bounds
from tablewash.llm.words import (
    NOT_SPACE,
    WordCache,
    Words,
    to_line_buffer,
    ngram_hashes,
    word_counts,
)
from tests.helpers import assert_rows_equal, make_df
from tests.llm.prose import TextGenerator, make_documents

PARTS = st.sampled_from(["a", "B", "é", " ", "\n", "\0", ".", "abcdefgh", "x" * 63])
TEXTS = st.lists(st.lists(PARTS, max_size=12).map("".join), max_size=6)


def have_same_grouping(left, right) -> bool:
    return len(left) == len(right) and len(set(left)) == len(set(right)) == len(
        set(zip(left, right))
    )


@given(TEXTS)
def test_word_and_ngram_hashes_match_iff_values_are_equal(texts):
    words_per_text = [text.split() for text in texts]
    words = Words.split(
        *to_line_buffer(pa.array(["skipped", *texts]).slice(1)), NOT_SPACE
    )
    assert words.spellings().to_pylist() == sum(words_per_text, [])
    assert have_same_grouping(words.hashes(), sum(words_per_text, []))

    trigrams = [
        [tuple(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))]
        for tokens in words_per_text
    ]
    hashes, counts = ngram_hashes(words.hashes(), words.counts, 3)
    assert counts.tolist() == list(map(len, trigrams))
    assert have_same_grouping(hashes, sum(trigrams, []))


def test_folding_lowercases_and_strips_unicode_punctuation():
    words = Words.folded(pa.array(["«Élan»—it’s\N{NO-BREAK SPACE}ДА, 42!", "", "終。"]))
    assert words.spellings().to_pylist() == ["élan", "it", "s", "да", "42", "終"]
    assert words.counts.tolist() == [5, 0, 1]


def test_slice_bounds_cover_all_texts_without_splitting_any():
    assert list(slice_bounds(pa.array(["a" * 25, "b", "c", "d" * 9, ""]), 10)) == [
        (0, 1),
        (1, 2),
        (3, 1),
        (4, 1),
    ]


def test_undersized_word_cache_returns_correct_values():
    cache = WordCache(
        lambda words: np.array([[len(word)] for word in words.to_pylist()]),
        1,
        table_bytes=60,
    )
    for seed in range(3):
        words = Words.folded(pa.array([TextGenerator(seed).text(300)]))
        assert cache.values(words)[:, 0].tolist() == words.lengths.tolist()


def test_word_counts(spark):
    texts = [TextGenerator(seed).text(200) for seed in range(20)]
    expected = Counter(re.findall("[a-z]+", " ".join(texts).lower()))
    assert_rows_equal(
        word_counts(make_documents(spark, [*texts, None, ""])), expected.items()
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys, absent_keys = np.random.default_rng(1).integers(-(2**63), 2**63, (2, 5_000))
    might_contain = build_bloom_filter(
        make_df(spark, "key long", zip(keys.tolist())), len(keys)
    )
    assert might_contain(keys).all()
    assert might_contain(absent_keys).sum() < 5
