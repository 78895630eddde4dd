"""Tests for the masked word model: normalized probabilities, gradient checks and bidirectional context."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tablewash.llm.pseudo_likelihood import (
    NetworkSettings,
    Prediction,
    fit_masked_word_model,
    score_documents,
)
from tablewash.llm.tasks import add_scores
from tablewash.llm.vocabulary import BASE, BOUNDARY, RARE, count_words
from tests.helpers import make_df
from tests.llm.prose import EDGE_CASE_TEXTS, SYLLABLES, TextGenerator, make_documents

SETTINGS = NetworkSettings(digits=2, batch_tokens=256)


def make_paired_words(rng: random.Random, n_pairs: int) -> list[str]:
    """Generate independently sampled word pairs, e.g. 'open7' is always followed by 'close7'."""
    return [
        f"{prefix}{n}"
        for n in rng.choices(range(12), k=n_pairs)
        for prefix in ("open", "close")
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [" ".join([*make_paired_words(rng, 100), f"once{n}"]) for n in range(1_200)]
    return fit_masked_word_model(
        make_documents(spark, [*texts, None, ""]).repartition(3), SETTINGS
    )


def token_log_probabilities(model, text: str) -> np.ndarray:
    tokens, _ = model.vocabulary.tokens(pa.array([text]), SETTINGS.radius)
    return Prediction(
        model.weights, model.vocabulary, SETTINGS.radius, tokens
    ).log_probabilities()


def test_predicts_words_from_left_and_right_context(model):
    probabilities = np.exp(
        token_log_probabilities(
            model, " ".join(make_paired_words(random.Random(2), 200))
        )
    )
    assert probabilities[0::2].mean() > 0.6
    assert probabilities[1::2].mean() > 0.6


def test_token_probabilities_sum_to_one_for_fixed_context(model):
    windows = (
        np.array([5, 9, token, 3, BOUNDARY])
        for token in range(RARE, BASE**SETTINGS.digits)
    )
    predictions = (
        Prediction(model.weights, model.vocabulary, 2, window) for window in windows
    )
    total = sum(np.exp(prediction.log_probabilities()) for prediction in predictions)
    assert total == pytest.approx(1, abs=1e-4)


def test_gradients_match_finite_differences(model):
    weights = {
        name: values.astype(np.float64) / 2 for name, values in model.weights.items()
    }
    window = np.array([BOUNDARY, BOUNDARY, 4, 7, RARE, BOUNDARY, 11, 2, 3])
    layer_grads, embedding_grads = Prediction(
        weights, model.vocabulary, 2, window
    ).gradients()

    def loss(name: str, index: tuple, delta: float) -> float:
        perturbed = weights[name].copy()
        perturbed[index] += delta
        return (
            -Prediction(weights | {name: perturbed}, model.vocabulary, 2, window)
            .log_probabilities()
            .sum()
        )

    expected = {
        ("embedding", (7, 2)): embedding_grads[3, 2],
        ("hidden_bias", (3,)): layer_grads["hidden_bias"][3],
    }
    expected |= {
        (name, (5, 1)): layer_grads[name][5, 1] for name in ("hidden", "output")
    }
    for weight_key, gradient in expected.items():
        assert (
            loss(*weight_key, 1e-6) - loss(*weight_key, -1e-6)
        ) / 2e-6 == pytest.approx(gradient, rel=1e-4, abs=1e-7)


def test_document_score_sums_word_scores_and_penalizes_shuffled_text(spark, model):
    words = make_paired_words(random.Random(3), 3_000)
    texts = [
        " ".join(words),
        " ".join(random.Random(4).sample(words, len(words))),
        "open1 unheardof",
    ]
    fluent, shuffled, out_of_vocab = add_scores(
        make_documents(spark, texts).coalesce(1), model
    ).collect()
    assert fluent.n_tokens == len(words)
    assert fluent.pseudo_log_likelihood == pytest.approx(
        token_log_probabilities(model, texts[0]).sum(), rel=1e-4
    )
    assert fluent.pseudo_perplexity == pytest.approx(
        math.exp(-fluent.pseudo_log_likelihood / len(words))
    )
    assert 10 * fluent.pseudo_perplexity < shuffled.pseudo_perplexity
    rare_word_penalty = math.log(1_200 + 24 - 254 + 1)
    assert out_of_vocab.pseudo_log_likelihood == pytest.approx(
        token_log_probabilities(model, texts[2]).sum() - rare_word_penalty, rel=1e-4
    )


def test_handles_edge_case_texts(spark):
    docs = make_documents(spark, EDGE_CASE_TEXTS)
    scored = (
        add_scores(docs, fit_masked_word_model(docs, SETTINGS))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_tokens for row in scored] == [0, 0, 0, 1, 1, 2, 0, 5, 30_000, 1]
    for row in scored:
        assert -math.inf < row.pseudo_log_likelihood <= 1e-3
        assert (row.pseudo_perplexity is None) == (row.n_tokens == 0)


def test_scores_each_rare_word_by_its_frequency(spark):
    generator = TextGenerator(5)
    texts = [" ".join(generator.words(100)) for _ in range(150)]
    docs = make_documents(spark, texts)
    frequencies = Counter(" ".join(texts).split())
    model = fit_masked_word_model(docs, SETTINGS, counts := count_words(docs))

    def get_rare_words(words: list[str]) -> list[str]:
        tokens, _ = model.vocabulary.tokens(pa.array([" ".join(words)]), 0)
        return [word for word, token in zip(words, tokens) if token == RARE]

    rare_total = 1 + sum(
        frequencies[word] for word in get_rare_words(list(frequencies))
    )
    rows = [
        (1, texts[0]),
        (1, texts[0]),
        (None, texts[1]),
        (2, "unheardof"),
        (3, " ".join(texts)),
        (4, None),
        (5, ""),
    ]
    input_df = make_df(spark, "doc_id long, text string", rows).selectExpr(
        "*", "'clash' AS row", "0 AS word"
    )
    scored = score_documents(input_df, model, counts).collect()
    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scored:
        if text := dict(rows)[row.doc_id]:
            rare_log_prob = sum(
                math.log(max(frequencies[word], 1) / rare_total)
                for word in get_rare_words(text.split())
            )
            assert row.pseudo_log_likelihood == pytest.approx(
                token_log_probabilities(model, text).sum() + rare_log_prob, rel=1e-4
            )
            assert row.pseudo_perplexity == pytest.approx(
                math.exp(-row.pseudo_log_likelihood / len(text.split()))
            )
        else:
            assert row[1:] == (0, 0, None)


def test_context_captures_most_language_information_on_held_out_text(spark):
    generators = [TextGenerator(6, language) for language in SYLLABLES]
    texts = [
        " ".join(generator.words(200)) for _ in range(800) for generator in generators
    ]
    model = fit_masked_word_model(
        make_documents(spark, texts[60:]).coalesce(2), NetworkSettings(batch_tokens=512)
    )
    frequencies = Counter(" ".join(texts[60:]).split())
    held_out = [
        [word for word in text.split() if word in frequencies] for text in texts[:60]
    ]
    unigram_log_probs = np.log(
        [frequencies[word] for words in held_out for word in words]
    ) - math.log(frequencies.total())
    model_log_probs = np.concatenate(
        [token_log_probabilities(model, " ".join(words)) for words in held_out]
    )
    assert (model_log_probs - unigram_log_probs).mean() > 0.7 * math.log(
        len(generators)
    )
