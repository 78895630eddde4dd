"""Tests for the string kernel and the toxicity model. All insults are synthetic."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewash.llm.sentences import (
    SENTENCE_WORDS,
    Sentences,
    split_sentences,
    label_toxic_sentences,
)
from tablewash.llm.string_kernel import DECAY, MAX_SKIPPED, LandmarkKernel
from tablewash.llm.tasks import add_scores
from tablewash.llm.toxicity import ToxicitySettings, fit_texts, fit_toxicity_model
from tests.llm.prose import (
    INSULTS,
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_documents,
    sentences,
)

SETTINGS = ToxicitySettings(sentences=600, landmarks=64)
WORDS = st.lists(st.text("abé😀", min_size=1, max_size=9), min_size=1, max_size=4)


def reference_kernel(left: str, right: str) -> float:
    def compute_subsequence_weights(word: str) -> Counter:
        weights = Counter()
        for (first, a), (_, b), (last, c) in combinations(enumerate(f"^{word}$"), 3):
            if last - first - 2 <= MAX_SKIPPED:
                weights[a + b + c] += DECAY ** (last - first - 2)
        return weights

    x = compute_subsequence_weights(left)
    y = compute_subsequence_weights(right)
    return (
        sum(x[key] * y[key] for key in x)
        / math.hypot(*x.values())
        / math.hypot(*y.values())
    )


@given(WORDS, WORDS)
def test_kernel_matches_reference_implementation(words, landmarks):
    expected = [
        [reference_kernel(word, landmark) ** 2 for landmark in landmarks]
        for word in words
    ]
    np.testing.assert_allclose(
        LandmarkKernel(pa.array(landmarks), 2).matrix(pa.array(words)),
        expected,
        atol=1e-6,
    )


def test_split_sentences_normalizes_punctuation_and_spacing_obfuscation():
    long_sentence = [f"w{n}" for n in range(SENTENCE_WORDS + 1)]
    words, offsets = split_sentences(
        pa.array(
            [
                "You F.o-o*l, you! So s n a r k y\nend.",
                "",
                "...",
                " ".join(long_sentence),
            ]
        )
    )
    actual = [
        part.tolist()
        for part in np.split(np.array(words.spellings().to_pylist()), offsets[1:-1])
    ]
    assert actual == [
        ["you", "fool"],
        ["so", "snarky"],
        ["end"],
        long_sentence[:-1],
        long_sentence[-1:],
    ]
    assert words.counts.tolist() == [5, 0, 0, len(long_sentence)]


def make_toxic_text(generator: TextGenerator, n_words: int, insults: list[str]) -> str:
    words = generator.words(n_words)
    for insult in insults:
        words.insert(generator.rng.randrange(len(words)), insult)
    return sentences(words)


def test_generalizes_from_labelled_sentences_to_obfuscated_insults():
    generator = TextGenerator(1)
    labels = np.arange(600) % 4 == 0
    texts = [
        make_toxic_text(generator, 7, generator.rng.sample(INSULTS, int(label)))
        for label in labels
    ]
    scorer = fit_texts(pa.array(texts), labels.astype(int), SETTINGS).scorer()
    insult_variants = [
        "snarkle",
        "s n a r k l e",
        "b.l.o.r.f.w.i.t",
        "grub-nose",
        "dunderxpox",
        "bloorfwit",
        "GRUBBNOSE",
    ]
    assert (
        scorer(
            pa.array(
                [make_toxic_text(generator, 7, [word]) for word in insult_variants]
            )
        )["score"]
        >= 0.5
    ).all()
    assert (
        scorer(
            pa.array([generator.text(8) for _ in range(300)] + ["a sparkling nose"])
        )["score"]
        < 0.5
    ).all()


def test_learns_toxic_sentences_from_document_labels(spark):
    generator = TextGenerator(2)
    texts = [
        make_toxic_text(
            generator, 150, generator.rng.choices(INSULTS, k=0 if n % 8 else 3)
        )
        for n in range(600)
    ]
    text_with_toxic_suffix = (
        generator.text(20_000) + " " + make_toxic_text(generator, 60, list(INSULTS))
    )
    docs = make_documents(
        spark, [*texts, text_with_toxic_suffix, *EDGE_CASE_TEXTS]
    ).withColumn("score", F.lit("clash"))
    labels = docs.filter("doc_id < 400").selectExpr(
        "doc_id", "int(doc_id % 8 = 0) AS toxic"
    )
    scored = (
        add_scores(docs, fit_toxicity_model(docs, labels, settings=SETTINGS))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.doc_id for row in scored if row.score >= 0.5] == list(range(0, 601, 8))
    assert all(1 <= row.n_toxic_sentences <= 3 for row in scored[:600:8])
    assert [row.score for row in scored[601:604]] == [0, 0, 0]


@pytest.mark.parametrize(
    ("texts", "labels"),
    [([], []), (["a b"], [1]), (["", "..."], [0, 1]), (["", "snarkle"], [0, 1])],
)
def test_scores_zero_without_training_examples_of_both_classes(texts, labels):
    model = fit_texts(pa.array(texts, pa.string()), np.array(labels, int))
    assert model.scorer()(pa.array(["snarkle"]))["score"].tolist() == [0]


def get_flagged_text_indices(texts: list[str], n_toxic: int) -> list[int]:
    """Return the source text index of each flagged sentence, with the first `n_toxic` texts labelled toxic."""
    parsed = Sentences.of(pa.array(texts))
    return parsed.texts[
        label_toxic_sentences(parsed, (np.arange(len(texts)) < n_toxic).astype(int))
    ].tolist()


def test_learns_stem_from_inflections_in_two_texts():
    generator = TextGenerator(3)
    inflected_texts = [
        " ".join(
            sentences([*generator.words(8), f"grubnose{suffix}"]) for suffix in suffixes
        )
        for suffixes in (("d", "s", "ly"), ("r", "ing", "st"))
    ]
    common_insult_texts = [
        make_toxic_text(generator, 100, ["snarkle"]) for _ in range(18)
    ]
    texts = [
        *inflected_texts,
        *common_insult_texts,
        *(generator.text(100) for _ in range(180)),
    ]
    assert get_flagged_text_indices(texts, 20) == [0, 0, 0, 1, 1, 1, *range(2, 20)]


def test_does_not_flag_benign_words_in_duplicated_toxic_text():
    generator = TextGenerator(4)
    duplicated_text = make_toxic_text(TextGenerator(5, "bb"), 200, ["snarkle"])
    toxic_texts = [duplicated_text] * 100 + [
        make_toxic_text(generator, 60, ["snarkle"]) for _ in range(20)
    ]
    assert get_flagged_text_indices(
        [*toxic_texts, *(generator.text(200) for _ in range(180))], len(toxic_texts)
    ) == list(range(len(toxic_texts)))
