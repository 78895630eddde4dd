"""Test the distributed replacements for single-task algorithms on adversarial inputs."""

import math
import random
import statistics

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablewash import CleaningSpec, distinct_values, sample_values, stage_samples
from tablewash.operators import components, donors, lookup, quantiles
from tablewash.operators.chained import impute_chained
from tablewash.operators.lookup import (
    lookup_join,
    materialize_lookup_table,
    split_by_candidate_keys,
)
from tablewash.operators.near_duplicates import near_duplicate_clusters
from tablewash.operators.outliers import fit_ranges, find_mahalanobis_outliers
from tablewash.operators.ranks import compute_average_ranks
from tablewash.profiling import overview
from tablewash.profiling.relations import compute_correlations
from tests import plain
from tests.helpers import assert_rows_equal, make_df, session_settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
PROBABILITIES = {"least": 0.0, "p10": 0.1, "p50": 0.5, "p75": 0.75, "greatest": 1.0}


def make_edge_case_columns() -> dict[str, list[float]]:
    rng = random.Random(3)
    return {
        "four": [1.0, 2.0, 3.0, 4.0],
        "single": [-7.5],
        "tied": [2.0] * 400 + [rng.uniform(1.9999, 2.0001) for _ in range(601)],
        "neighbours": [1.0 + step * 2.0**-52 for step in range(500)] + [1.0002],
        "around_zero": [
            rng.choice([-1, 0, 1]) * 10 ** rng.uniform(-320, 300) for _ in range(1_000)
        ],
        "timestamps": [-1.7e9 - rng.random() for _ in range(1_000)],
    }


def expected_quantiles(values: list[float]) -> list[float]:
    return np.quantile(values, list(PROBABILITIES.values())).tolist()


@pytest.mark.parametrize("bins", [quantiles.BINS, 64])
def test_column_quantiles_are_exact(spark, monkeypatch, bins):
    monkeypatch.setattr(quantiles, "BINS", bins)
    rows = [
        (name, value)
        for name, values in make_edge_case_columns().items()
        for value in (*values, None)
    ] + [("blank", None)]
    actual = quantiles.compute_column_quantiles(
        make_df(spark, "column_name string, value double", rows), PROBABILITIES.values()
    )
    assert actual.keys() == make_edge_case_columns().keys()
    for name, values in make_edge_case_columns().items():
        np.testing.assert_allclose(
            actual[name], expected_quantiles(values), rtol=4e-16, atol=0
        )


def test_merged_bucket_moments_match_direct_computation(spark):
    columns = make_edge_case_columns() | {
        "around_zero": [-3.0, 0.0, 0.0, 1e-9, 8.0],
        "constant": [0.1] * 77,
    }
    rows = [
        (name, value) for name, values in columns.items() for value in (*values, None)
    ] + [("blank", None)] * 2
    actual = quantiles.compute_column_summaries(
        make_df(spark, "column_name string, value double", rows), PROBABILITIES
    )
    assert actual.pop("blank") == {"n": 0, "n_null": 2} | dict.fromkeys(
        ("mean", "std", "min", "max")
    )
    assert actual["single"].pop("std") is None
    assert actual.keys() == columns.keys()
    for name, values in columns.items():
        expected = dict(
            n=len(values),
            n_null=1,
            min=min(values),
            max=max(values),
            mean=statistics.mean(values),
        )
        expected |= {"std": statistics.stdev(values)} if len(values) > 1 else {}
        expected |= zip(PROBABILITIES, expected_quantiles(values))
        assert actual[name] == pytest.approx(
            expected, rel=1e-6 if name == "timestamps" else 1e-9, abs=0
        )


def test_group_quantiles_are_exact_without_broadcast(spark, no_broadcast):
    groups = {
        None if name == "tied" else name: values
        for name, values in make_edge_case_columns().items()
    }
    rows = [(group, "x", value) for group, values in groups.items() for value in values]
    cells_df = make_df(spark, "g string, column_name string, value double", rows)
    actual = quantiles.compute_group_quantiles(cells_df, PROBABILITIES, ["g"])
    assert_rows_equal(
        actual,
        [(group, "x", *expected_quantiles(values)) for group, values in groups.items()],
        tolerance=4e-16,
    )


def test_tied_values_are_aggregated_before_join_to_avoid_skew(
    spark, no_broadcast, monkeypatch
):
    partition_sizes = []
    original_narrow = quantiles._narrow

    def narrow_spy(joined_df, keys):
        partition_sizes.append(
            [n for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect()]
        )
        return original_narrow(joined_df, keys)

    monkeypatch.setattr(quantiles, "_narrow", narrow_spy)
    groups = {group: [2 + step * 1e-9 for step in range(51)] for group in range(200)}
    groups[0] += [2 + 20e-9] * 10_000
    rows = [(group, "x", value) for group, values in groups.items() for value in values]
    with session_settings(spark, NO_COALESCE_CONF):
        cells_df = make_df(spark, "g int, column_name string, value double", rows)
        actual = quantiles.compute_group_quantiles(cells_df, {"p": 0.5}, ["g"])
    assert_rows_equal(
        actual,
        [(group, "x", float(np.median(values))) for group, values in groups.items()],
        tolerance=4e-16,
    )
    assert partition_sizes and all(
        max(sizes) <= 2 * sum(sizes) / 8 for sizes in partition_sizes
    )


def test_ranks_are_global_across_partitions(spark):
    columns = {
        name: values
        for name, values in make_edge_case_columns().items()
        if name != "around_zero"
    }
    cells_df = make_df(
        spark,
        "column_name string, value double",
        [(name, x) for name in columns for x in columns[name]],
    )
    expected = {
        (name, *pair)
        for name, values in columns.items()
        for pair in zip(values, pd.Series(values).rank())
    }
    with session_settings(spark, NO_COALESCE_CONF):
        assert_rows_equal(compute_average_ranks(cells_df), expected, tolerance=0)


def test_lookup_join_spreads_hot_key_across_partitions(spark, no_broadcast):
    df = spark.range(30_000).withColumn(
        "key", F.when(F.col("id") % 2 == 1, F.col("id") % 1_000)
    )
    lookup_df = make_df(
        spark, "key int, found int", [(None, -1), *((key, key) for key in range(900))]
    )
    with session_settings(spark, NO_COALESCE_CONF):
        joined = (
            lookup_join(df, lookup_df, ["key"])
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert sorted(row.id for row in joined) == list(range(30_000))
    assert all(
        row.found == (-1 if row.key is None else row.key if row.key < 900 else None)
        for row in joined
    )
    assert np.bincount([row.task for row in joined]).max() < 0.25 * len(joined)


def test_lookup_table_size_uses_row_bytes_not_file_size(spark):
    _, n_bytes = materialize_lookup_table(
        spark.range(1_000).withColumn("text", F.repeat(F.lit("a"), 10_000)), "texts"
    )
    assert n_bytes > 10_000_000


@pytest.mark.parametrize(
    ("sieve_words", "most_passed"), [(lookup.SIEVE_WORDS, 105), (2, 3_000)]
)
def test_key_prefilter_has_no_false_negatives_and_preserves_all_rows(
    spark, monkeypatch, sieve_words, most_passed
):
    monkeypatch.setattr(lookup, "SIEVE_WORDS", sieve_words)
    keys = [None, *range(1, 3_000, 30)]
    splits = split_by_candidate_keys(
        make_df(spark, "key long", zip([None, *range(3_000)])),
        make_df(spark, "key int", zip(keys)),
        ["key"],
    )
    candidates, unmatched = (
        [row.key for row in split_df.collect()] for split_df in splits
    )
    assert set(keys) <= set(candidates) and len(candidates) < most_passed
    assert_rows_equal(zip(candidates + unmatched), zip([None, *range(3_000)]))


@pytest.mark.parametrize(
    ("block_links", "last_level_links"),
    [(components.BLOCK_LINKS, 0), (200, 100), (20_000, 10_000)],
)
def test_connected_components_on_long_chains_and_star_graph(
    spark, monkeypatch, block_links, last_level_links
):
    monkeypatch.setattr(components, "BLOCK_LINKS", block_links)
    monkeypatch.setattr(components, "LAST_LEVEL_LINKS", last_level_links)
    shuffled = random.Random(5).sample(range(1_000), 1_000)
    edges = list(zip(shuffled, shuffled[1:]))
    edges += [(node, node + 100) for node in range(1_000, 3_000)]
    edges += [(-1, leaf) for leaf in range(5_000, 6_500)]
    edges_df = make_df(
        spark, "a long, b long, locality long", [(a, b, 0) for a, b in edges]
    )
    with session_settings(spark, NO_COALESCE_CONF):
        components_df = components.connected_components(edges_df)
        groups = (
            components_df.groupBy("component")
            .agg(F.sort_array(F.collect_list("node")))
            .collect()
        )
    assert sorted(nodes for _, nodes in groups) == sorted(
        map(sorted, plain.connected_components(edges))
    )


def test_shifted_null_counts_as_two_edits(spark, no_broadcast):
    rows = [
        (1, "x", None, None),
        (2, None, None, "x"),
        (3, "p", "q", None),
        (4, "p", "q", "r"),
        (5, "z", "q", "r"),
    ]
    df = make_df(spark, "id long, a string, b string, c string", rows)
    clusters_df = near_duplicate_clusters(df, "id", ["a", "b", "c"])
    assert_rows_equal(clusters_df, [(3, 3, 3), (4, 3, 3), (5, 3, 3)])


def test_nearest_donors_inside_and_outside_dense_cluster(spark):
    rng = random.Random(7)
    donor_points = [(rng.gauss(2, 1e-3), rng.gauss(2, 1e-3)) for _ in range(600)] + [
        (10.0, 10.0),
        (8.0, 6.0),
        (8.0, 4.0),
    ] * 2
    recipient_points = [(rng.gauss(2, 1e-3), rng.gauss(2, 1e-3)) for _ in range(40)] + [
        (8.0, 5.0),
        (10.0, 10.0),
        (0.0, 0.0),
    ]
    recipient_points += [(rng.uniform(0, 10), rng.uniform(0, 10)) for _ in range(40)]
    rows = [(i, *point, f"of {i}") for i, point in enumerate(donor_points)]
    rows += [(-1 - i, *point, None) for i, point in enumerate(recipient_points)]

    def find_nearest_donor(index: int, point: tuple) -> tuple:
        distances = [math.dist(point, donor) / 10 for donor in donor_points]
        donor_id = next(
            i
            for i, distance in enumerate(distances)
            if distance <= min(distances) + 1e-9
        )
        return -1 - index, min(distances), donor_id, f"of {donor_id}"

    df = make_df(spark, "id long, x double, y double, label string", rows)
    actual = donors.nearest_donors(df, "id", "label", {"x": (0, 10), "y": (0, 10)})
    assert_rows_equal(
        actual,
        [find_nearest_donor(*pair) for pair in enumerate(recipient_points)],
        tolerance=1e-12,
    )


def test_sampling_finds_values_beyond_initial_scan(spark):
    n_rows = overview.INITIAL_SCAN_ROWS + 500
    rows = [(i, str(i), None, f"junk {i}") for i in range(n_rows - 1)] + [
        (n_rows - 1, "last", "late", "5")
    ]
    df = make_df(spark, "id long, many string, few string, x string", reversed(rows))
    expected = [
        ("many", 0, "0"),
        ("many", 1, "1"),
        ("few", 0, None),
        ("few", 1, "late"),
    ]
    assert_rows_equal(sample_values(df, ["many", "few"], "id", 2), expected)
    typed_df = stage_samples(df, CleaningSpec(measures=["x"]), "id", 2).where(
        "stage = 'typed'"
    )
    assert_rows_equal(
        typed_df.select("first_seen", "value_number"), [(0, None), (n_rows - 1, 5.0)]
    )


def test_profiled_order_column_keeps_numeric_ordering(spark):
    df = make_df(spark, "id long, x string", [(2, "a"), (5, "b"), (10, "a")])
    expected = [
        ("id", 0, "2"),
        ("id", 1, "5"),
        ("id", 2, "10"),
        ("x", 0, "a"),
        ("x", 1, "b"),
    ]
    assert_rows_equal(sample_values(df, df.columns, "id"), expected)
    assert_rows_equal(
        distinct_values(df, df.columns, "id").where("value = 'a'"), [("x", "a", 2, 2)]
    )


def test_fit_ranges_handles_values_whose_squares_overflow(spark):
    values = [1.0, 3.0] * 50 + [1e300, -1e200, 1e3, math.inf]
    df = make_df(spark, "x double, blank double", [(value, None) for value in values])
    expected = [
        ("x", 3, 100, 3, 1.0, 3.0, 2.0, math.sqrt(100 / 99)),
        ("blank", 0, 0, 0, None, None, None, None),
    ]
    assert_rows_equal(fit_ranges(df, ["x", "blank"]), expected)


def test_outlier_detection_and_imputation_handle_collinear_columns(spark):
    rows = [
        (i, i / 7, 3 * i / 7 + 0.1, None if i == 0 else float(i % 5), 0.1, None)
        for i in range(40)
    ]
    df = make_df(
        spark,
        "id long, a double, b double, c double, constant double, blank double",
        rows,
    )
    assert find_mahalanobis_outliers(df, ["a", "c"], "id", 0).count() == 39
    assert find_mahalanobis_outliers(df, ["a", "b", "c"], "id", 0).isEmpty()
    assert find_mahalanobis_outliers(df, ["a", "constant"], "id", 0).isEmpty()

    for predictors in (["a", "b"], ["a", "constant"]):
        imputed_df = impute_chained(
            df, CleaningSpec(measures=[*predictors, "c", "blank"]), "id", iterations=1
        )
        assert_rows_equal(
            imputed_df, [(0, "c", 2.0), *((i, "blank", None) for i in range(40))]
        )


def test_correlations_are_null_for_constant_or_all_null_columns(spark):
    df = make_df(
        spark,
        "id long, x double, constant double, blank double",
        [(i, i / 3, 0.1, None) for i in range(30)],
    )
    expected = [
        ("x", "constant", 30, None, None),
        ("x", "blank", 0, None, None),
        ("constant", "blank", 0, None, None),
    ]
    assert_rows_equal(
        compute_correlations(df, ["x", "constant", "blank"], "id"), expected
    )
    with pytest.raises(ValueError, match="gaps"):
        compute_correlations(
            df.withColumn("x", F.nullif("x", F.lit(1.0))), ["x", "constant"], "id"
        )
