"""Tests comparing seeded alignment with brute-force alignment of every document and benchmark item."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewash.llm.decontamination import (
    GAP,
    MATCH,
    MISMATCH,
    contamination_report,
    drop_contaminated,
    find_benchmark_copies,
    smith_waterman,
)
from tests.helpers import assert_rows_equal, make_df
from tests.llm.prose import EDGE_CASE_TEXTS, TextGenerator, make_documents, sentences

SEQUENCES = st.lists(st.integers(0, 3), max_size=14)


def reference_alignment_score(item: list, passage: list) -> int:
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, left in enumerate(item):
        for j, right in enumerate(passage):
            diagonal = scores[i, j] + (MATCH if left == right else -MISMATCH)
            scores[i + 1, j + 1] = max(
                0, diagonal, scores[i, j + 1] - GAP, scores[i + 1, j] - GAP
            )
    return scores.max()


def make_benchmark(spark, texts):
    return make_documents(spark, texts).withColumnRenamed("doc_id", "item_id")


@given(SEQUENCES, SEQUENCES)
def test_alignment_score_and_span_match_reference(item, passage):
    score, start, end = smith_waterman(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )


def test_seeded_alignment_matches_brute_force(spark, no_broadcast):
    generator = TextGenerator(1)
    preamble = generator.words(6)
    items = [preamble + generator.words(20 + 3 * n) for n in range(12)]

    def perturb(item: list[str]) -> list[str]:
        words = generator.edited(item, len(item) // 8)
        return words[:10] + generator.words(2) + words[10:17] + words[18:]

    # An edited copy of one benchmark item has leaked into a third of the corpus.
    injected = (
        [perturb(items[0])] * 40
        + items
        + list(map(perturb, items))
        + [item[:11] for item in items]
    )
    injected += (
        [generator.rng.sample(item, len(item)) for item in items]
        + [items[3] + items[4]]
        + [preamble] * 30
    )
    corpus = [
        generator.words(generator.rng.randrange(300)) + words + generator.words(n % 40)
        for n, words in enumerate(injected)
    ]

    def compute_similarity(item: list[str], words: list[str]) -> float:
        return smith_waterman(
            *(np.array(list(map(hash, tokens))) for tokens in (item, words))
        )[0] / (MATCH * len(item))

    pairs = [
        (d, i, compute_similarity(item, words))
        for d, words in enumerate(corpus)
        for i, item in enumerate(items)
    ]
    expected = [pair for pair in pairs if pair[2] >= 0.5]
    assert len(expected) == 40 + 2 * len(items) + 2
    matches_df = find_benchmark_copies(
        make_documents(spark, map(sentences, corpus)),
        make_benchmark(spark, map(" ".join, items)),
    )
    assert_rows_equal(matches_df.select("doc_id", "item_id", "similarity"), expected)


def test_contamination_report_handles_edge_cases(spark):
    item = TextGenerator(2).text(30)
    benchmark_df = make_benchmark(spark, [None, "", item, item, "One, two!"])
    docs_df = make_documents(
        spark, [*EDGE_CASE_TEXTS, "word " * 50_000 + item.upper()]
    ).withColumn("item_id", F.lit("clash"))
    contaminated = {5: (True, 1, 4, 1.0, 0, 2), 10: (True, 2, 2, 1.0, 50_000, 50_030)}
    expected = [
        (doc_id, *contaminated.get(doc_id, (False, 0, None, None, None, None)))
        for doc_id in range(11)
    ]
    assert_rows_equal(
        contamination_report(docs_df.union(docs_df), benchmark_df.union(benchmark_df)),
        expected * 2,
    )


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    item = TextGenerator(3).text(30)
    clean_text = TextGenerator(4).text(30)
    expected = [
        (1, clean_text, "a"),
        (None, clean_text, "b"),
        (2, None, None),
        (2, None, None),
    ]
    docs_df = make_df(
        spark,
        "doc_id long, text string, row string",
        [*expected, (1, item, "c"), (None, item, "d")],
    )
    assert_rows_equal(
        drop_contaminated(
            docs_df, make_df(spark, "item_id long, text string", [(None, item)])
        ),
        expected,
    )
