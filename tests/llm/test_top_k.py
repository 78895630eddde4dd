"""Tests for exact top-k search against a brute-force reference."""

import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from tablewash.llm import top_k
from tablewash.llm.top_k import (
    SortedListReader,
    find_top_k,
    quantize,
    top_inner_products,
)
from tests.helpers import assert_rows_equal, make_df

SCHEMA = "vec_id long, vector array<long>"


def make_reader(vectors: np.ndarray) -> SortedListReader:
    return SortedListReader(np.argsort(vectors, axis=0), np.sort(vectors, axis=0))


def brute_force_top_k(queries: dict, candidates: dict, k: int) -> list[tuple]:
    results = []
    for query_id, query in queries.items():
        others = {
            vec_id: vector
            for vec_id, vector in candidates.items()
            if vec_id != query_id
        }
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in others.items()
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], start=1)
        ]
    return results


@given(st.data(), st.integers(1, 40), st.integers(0, 5), st.integers(1, 6))
def test_returns_top_k_rows_breaking_ties_by_lowest_index(data, n_rows, n_dims, k):
    vectors, queries = (
        data.draw(arrays(np.float64, (n, n_dims), elements=st.integers(-3, 3)))
        for n in (n_rows, 4)
    )
    expected = np.argsort(-queries @ vectors.T, axis=1, kind="stable")[:, :k]
    assert np.array_equal(
        np.sort(find_top_k(make_reader(vectors), queries, min(k, n_rows))),
        np.sort(expected),
    )


def test_stops_early_when_no_other_row_can_enter_top_k():
    vectors = np.random.default_rng(1).integers(-5, 6, (1_000, 4)).astype(np.float64)
    vectors[[17, 400]] = [[90, -90, 90, 90], [80, -80, 80, 80]]
    reader = make_reader(vectors)
    assert find_top_k(reader, np.array([[1.0, -2, 1, 3]]), 2).tolist() == [[17, 400]]
    assert reader.n_unread == 500


def test_matches_brute_force_across_shards_and_blocks_with_duplicate_vectors(
    spark, monkeypatch
):
    monkeypatch.setattr(top_k, "SHARD_ROWS", 40)
    monkeypatch.setattr(top_k, "BLOCK_ROWS", 25)
    random_vectors = np.random.default_rng(2).integers(-40, 40, (600, 12)).tolist()
    vectors = {
        vec_id - 100: random_vectors[vec_id if vec_id % 3 else 0]
        for vec_id in range(600)
    }
    df = make_df(spark, SCHEMA, vectors.items()).withColumns(
        {"score": F.lit("clash"), "shard": F.lit(None)}
    )
    queries = {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 10 == 0}
    assert_rows_equal(
        top_inner_products(df.filter("vec_id % 10 = 0"), df, 5),
        brute_force_top_k(queries, vectors, 5),
    )


def test_handles_edge_case_vectors(spark):
    valid_vectors = {1: [1, 2], 2: [3], 3: [], 4: [2**31 + 1, 0, 5], 5: [2**30 + 1, 1]}
    df = make_df(
        spark,
        SCHEMA,
        [
            *valid_vectors.items(),
            (1, [1, 2]),
            (2, [9]),
            (None, [7]),
            (6, None),
            (7, [1, None]),
        ],
    )
    assert_rows_equal(
        top_inner_products(df, df, 9),
        brute_force_top_k(valid_vectors, valid_vectors, 9),
    )
    overflow_df = make_df(spark, SCHEMA, [(1, [2**62])])
    assert_rows_equal(
        top_inner_products(overflow_df, overflow_df, 1, skip_own=False),
        [(1, 1, 1, 2**63 - 1)],
    )
    with pytest.raises(ValueError):
        top_inner_products(df, df, 0)


def test_quantize(spark):
    vectors = make_df(
        spark,
        "v array<float>",
        zip([[0.5, -0.001], None, [1, None], [math.nan], [-math.inf], []]),
    )
    assert [row[0] for row in vectors.select(quantize(F.col("v"), 256)).collect()] == [
        [128, -1],
        *[None] * 4,
        [],
    ]
