"""Tests comparing the Jaccard similarity join with a brute-force all-pairs reference."""

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tablewash.llm import jaccard, shingles
from tablewash.llm.shingles import SimilaritySettings
from tests import plain
from tests.helpers import assert_rows_equal, make_df
from tests.llm.prose import EDGE_CASE_TEXTS, TextGenerator, make_documents


def reference_shingle_sets(texts: list, n: int) -> list[frozenset]:
    tokenized = [(text or "").encode().lower().split() for text in texts]
    return [
        frozenset(
            tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
        )
        for words in tokenized
    ]


def reference_similar_pairs(sets: list[frozenset], percent: int) -> list[tuple]:
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(len(sets)), 2)
    )
    candidates = (
        (a, b, overlap, len(sets[a]) + len(sets[b]) - overlap)
        for a, b, overlap in overlaps
        if overlap
    )
    return [pair for pair in candidates if 100 * pair[2] >= percent * pair[3]]


def reference_clusters(
    texts: list, settings: SimilaritySettings = SimilaritySettings()
) -> list[tuple]:
    sets = reference_shingle_sets(texts, settings.n)
    components = plain.connected_components(
        [pair[:2] for pair in reference_similar_pairs(sets, settings.percent)]
    )
    cluster_ids = {
        doc_id: min(component) for component in components for doc_id in component
    }
    return [
        (doc_id, len(shingle_set), cluster_ids.get(doc_id, doc_id))
        for doc_id, shingle_set in enumerate(sets)
    ]


def make_mixed_corpus() -> list:
    generator = TextGenerator(1)
    base = generator.words(150)
    chain = generator.words(260)
    boilerplate = generator.words(60)
    unique_words = [f"w{n}" for n in range(45)]
    word_lists = [base] * 60 + [generator.edited(base, 1 + n % 6) for n in range(90)]
    word_lists += [chain[start : start + 100] for start in range(0, 160, 10)]
    word_lists += [boilerplate + generator.words(n) for n in range(0, 120, 3)]
    # Sets of 30, 40 and 41 shingles: the first two are exactly at the similarity threshold.
    word_lists += [
        unique_words[:34],
        unique_words[:44],
        unique_words[:45][::-1],
        unique_words[:34][::-1],
    ]
    return [
        *map(" ".join, word_lists),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE\ttwo\n",
        "É",
        "é",
        "word " * 7,
    ]


def test_clusters_duplicates_chains_shared_passages_and_edge_cases(spark, monkeypatch):
    monkeypatch.setattr(shingles, "FRAGMENT_NGRAMS", 500)
    monkeypatch.setattr(shingles, "MOST_COMMON", 100)
    docs_df = make_documents(spark, make_mixed_corpus()).withColumns(
        {"size": F.lit("clash"), "class": F.lit(None)}
    )
    assert_rows_equal(
        jaccard.near_duplicate_classes(docs_df), reference_clusters(make_mixed_corpus())
    )


def test_similar_pairs_and_overlap_counts_match_reference(spark):
    settings = SimilaritySettings(n=3, percent=60, fragments=7)
    texts = make_mixed_corpus()
    sets = reference_shingle_sets(texts, settings.n)
    canonical_ids = [
        sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(sets)
    ]
    pairs_df, membership_df = jaccard.similar_pairs(
        make_documents(spark, texts), settings
    )
    assert_rows_equal(membership_df, enumerate(canonical_ids))
    assert_rows_equal(
        pairs_df,
        [
            pair
            for pair in reference_similar_pairs(sets, 60)
            if pair[:2] == (canonical_ids[pair[0]], canonical_ids[pair[1]])
        ],
    )


def test_large_cluster_without_hub_avoids_all_pairs_comparison(spark, monkeypatch):
    generator = TextGenerator(2)
    candidate_counts = []
    original_verify = jaccard._verified
    base = generator.words(200)
    texts = [" ".join(generator.edited(base, 3)) for _ in range(600)]

    def count_and_verify(pairs, *args):
        candidate_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard, "_verified", count_and_verify)
    assert_rows_equal(
        jaccard.near_duplicate_classes(make_documents(spark, texts)),
        reference_clusters(texts),
    )
    assert sum(candidate_counts) < 15 * len(texts)


def test_keeps_one_unmodified_row_per_cluster(spark):
    generator = TextGenerator(3)
    words = generator.words(200)
    unrelated = generator.text(50)
    original = " ".join(words)
    edited = " ".join(generator.edited(words, 1))
    expected = [
        (-5, original, "a"),
        (7, unrelated, None),
        (8, None, "b"),
        (9, None, "c"),
        (None, original, "d"),
        (6, "x", "e"),
    ]
    rows = [
        *expected,
        (-5, original, "a"),
        (3, edited, "f"),
        (3, original, "g"),
        (4, original.upper(), "h"),
    ]
    docs_df = make_df(spark, "doc_id long, text string, text_hash string", rows)
    assert_rows_equal(jaccard.drop_near_duplicates(docs_df), expected)


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError):
        SimilaritySettings(percent=0)
