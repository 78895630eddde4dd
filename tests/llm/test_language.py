"""Tests for language identification: segmentation likelihoods against brute force, and held-out accuracy."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewash.llm.language import (
    LanguageModel,
    PieceVocabulary,
    expected_piece_counts,
    fit_language_model,
    filter_by_language_score,
)
from tablewash.llm.tasks import add_scores
from tests.helpers import make_df
from tests.llm.prose import EDGE_CASE_TEXTS, SYLLABLES, TextGenerator, make_documents

PIECES = PieceVocabulary(
    [piece.encode() for piece in (" a", "ab", "ba", "aba", "abab", " bé", "é")]
)
LOG_PROBABILITIES = np.log(
    np.random.default_rng(1).dirichlet(np.ones(len(PIECES.pieces)), 2)
).T
TOY_MODEL = LanguageModel(PIECES, ["x", "y"], LOG_PROBABILITIES, np.zeros(2))


def segmentations(data: bytes) -> Iterator[list[int]]:
    if not data:
        yield []
    for piece_id, piece in enumerate(PIECES.pieces):
        if data.startswith(piece):
            yield from ([piece_id, *rest] for rest in segmentations(data[len(piece) :]))


def segmentation_probabilities(
    word: str, language_index: int
) -> list[tuple[list[int], float]]:
    return [
        (piece_ids, math.exp(LOG_PROBABILITIES[piece_ids, language_index].sum()))
        for piece_ids in segmentations(f" {word}".encode())
    ]


@given(st.lists(st.text("abé", min_size=1, max_size=6), min_size=1, max_size=4))
def test_forward_algorithm_sums_over_all_segmentations(words):
    expected = np.log(
        [
            [
                sum(
                    prob for _, prob in segmentation_probabilities(word, language_index)
                )
                for language_index in (0, 1)
            ]
            for word in words
        ]
    )
    np.testing.assert_allclose(
        TOY_MODEL.word_log_likelihoods(pa.array(words)), expected
    )


def test_expected_piece_counts_weight_segmentations_by_probability(spark):
    counts = [("x", "ababa", 3), ("y", "béab", 2), ("y", "ababa", 1)]
    expected = np.zeros(LOG_PROBABILITIES.shape)
    for language, word, n in counts:
        candidates = segmentation_probabilities(
            word, language_index := TOY_MODEL.languages.index(language)
        )
        for piece_ids, prob in candidates:
            np.add.at(
                expected[:, language_index],
                piece_ids,
                n * prob / sum(p for _, p in candidates),
            )
    actual = expected_piece_counts(
        make_df(spark, "lang string, word string, n long", counts), TOY_MODEL
    )
    np.testing.assert_allclose(actual, expected, 1e-5)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (language, TextGenerator(seed, language).text(150))
        for language in SYLLABLES
        for seed in range(6)
    ]
    invalid_rows = [(None, TextGenerator(9).text(50)), ("dd", None), ("dd", "123")]
    return fit_language_model(
        make_df(spark, "lang string, text string", rows + invalid_rows)
    )


def test_identifies_short_held_out_texts_and_dominant_language_of_long_text(
    spark, model
):
    generators = {language: TextGenerator(20, language) for language in SYLLABLES}
    rows = [
        (language, generator.text(4).upper())
        for language, generator in generators.items()
        for _ in range(50)
    ]
    rows.append(("bb", generators["aa"].text(3_000) + generators["bb"].text(20_000)))
    scored = add_scores(
        make_df(spark, "truth string, text string", rows), model
    ).collect()
    assert all(row.lang_pred == row.truth and 0.9 < row.score <= 1 for row in scored)


def test_handles_edge_case_rows(spark, model):
    docs = make_documents(spark, [*EDGE_CASE_TEXTS, "€ 😀 ²"]).withColumn(
        "lang_pred", F.lit(5)
    )
    scored = add_scores(docs, model).orderBy("doc_id").collect()
    assert [
        row.doc_id for row in scored if (row.lang_pred, row.score) == ("und", 0)
    ] == [0, 1, 2, 3, 6, 10]
    assert (
        {row.lang_pred for row in scored if row.score}
        <= set(SYLLABLES)
        == set(model.languages)
    )
    filtered = filter_by_language_score(docs.union(docs), model, min_score=0).collect()
    assert sorted((row.doc_id, row.lang_pred) for row in filtered) == [
        (n, 5) for n in (4, 5, 7, 8, 9) for _ in range(2)
    ]


def test_ties_resolve_to_first_language():
    tied_model = LanguageModel(
        PIECES, ["x", "y"], LOG_PROBABILITIES[:, [0, 0]], np.zeros(2)
    )
    assert pa.table(tied_model.scorer()(pa.array(["abab"]))).to_pylist() == [
        {"lang_pred": "x", "score": 0.5}
    ]
