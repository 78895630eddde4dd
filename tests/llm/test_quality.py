"""Tests for the multiple-instance quality model."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablewash.llm import quality
from tablewash.llm.tasks import add_scores
from tablewash.llm.training import sample_labelled_texts
from tests.helpers import make_df
from tests.llm.prose import EDGE_CASE_TEXTS, TextGenerator, make_documents, sentences

N_PASSAGES = 8


def make_document(generator: TextGenerator, corrupted_index: int | None) -> str:
    """Build a document of clean passages, replacing the one at `corrupted_index`, if given, with noise."""
    passages = [
        sentences(generator.words(quality.PASSAGE_WORDS)) for _ in range(N_PASSAGES)
    ]
    if corrupted_index is not None:
        passages[corrupted_index] = " ".join(
            f"{word.upper()}$$" for word in generator.words(quality.PASSAGE_WORDS)
        )
    return "\n".join(passages)


@pytest.fixture(scope="module")
def model(spark):
    generator = TextGenerator(1)
    docs = make_documents(
        spark,
        [
            make_document(generator, None if n % 5 else n % N_PASSAGES)
            for n in range(200)
        ],
    )
    labels = docs.selectExpr("doc_id", "int(doc_id % 5 > 0) AS quality")
    return quality.fit_quality_model(
        docs, labels, settings=quality.QualitySettings(steps=200)
    )


def test_locates_corrupted_passage_using_only_document_labels(spark, model):
    generator = TextGenerator(2)
    corrupted_indices = [*range(N_PASSAGES), *[None] * N_PASSAGES]
    scored = (
        add_scores(
            make_documents(
                spark, [make_document(generator, index) for index in corrupted_indices]
            ),
            model,
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score >= 0.5 for row in scored] == [
        index is None for index in corrupted_indices
    ]
    assert [row.key_passage for row in scored[:N_PASSAGES]] == list(range(N_PASSAGES))


def test_gradients_match_finite_differences(model):
    rng = np.random.default_rng(3)
    n_passages = np.array([1, 4, 2])
    labels = np.array([1, 0, 1])
    weights = {
        name: rng.normal(0, 0.2, values.shape) for name, values in model.weights.items()
    }
    features = rng.normal(0, 0.2, (n_passages.sum(), quality.N_FEATURES))

    def loss(name: str, delta: np.ndarray) -> float:
        scores = quality.forward(
            weights | {name: weights[name] + delta}, features, n_passages
        ).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in quality.gradients(
        weights, features, n_passages, labels
    ).items():
        delta = rng.normal(0, 1e-6, gradient.shape)
        assert (loss(name, delta) - loss(name, -delta)) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4, abs=0
        )


def test_edge_case_scores_are_independent_of_batching(spark, model):
    docs = make_documents(spark, EDGE_CASE_TEXTS).withColumn("score", F.lit("clash"))
    scored = add_scores(docs.union(docs).coalesce(1), model).collect()
    unbatched_scores = [
        model.scorer()(pa.array([text or ""]))["score"][0] for text in EDGE_CASE_TEXTS
    ]
    assert [row.score for row in scored] == pytest.approx(unbatched_scores * 2)
    assert all(0 <= score <= 1 for score in unbatched_scores)
    assert max(row.n_passages for row in scored) == -(-30_000 // quality.PASSAGE_WORDS)


def test_sampling_respects_doc_and_byte_limits_regardless_of_partitioning(spark):
    docs = make_documents(
        spark,
        ["too long" * 100, *(f"{n:0{4 if n % 2 else 19}}" for n in range(1, 100))],
    )
    label_rows = [
        *((n, n % 2) for n in range(200)),
        (3, 1),
        (4, None),
        (5, 7),
        (None, 1),
    ]
    labels = make_df(spark, "doc_id long, mark int", label_rows)
    texts, sampled_labels = sample_labelled_texts(
        docs, labels, "mark", docs_per_label=10, bytes_per_label=100
    )
    assert np.bincount(sampled_labels).tolist() == [5, 10]
    assert [int(text) % 2 for text in texts.to_pylist()] == sampled_labels.tolist()
    assert (
        sample_labelled_texts(
            docs.repartition(3), labels.repartition(5), "mark", 10, 100
        )[0]
        == texts
    )
