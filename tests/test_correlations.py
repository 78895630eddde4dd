"""Tests for rank correlations: results on edge-case rows and the number of rows read."""

import pandas as pd
import pytest

from tablewash.operators import lookup
from tablewash.operators.ranks import replace_with_ranks
from tablewash.profiling.relations import compute_correlations
from tablewash.sources.scratch import materialize
from tests.helpers import assert_rows_equal, make_df, count_rows_read


@pytest.fixture(params=[lookup.BROADCAST_BYTES, 20_000], ids=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    """Set the broadcast threshold. The lower one fits a table with a row per slice, but not thousands of ranks."""
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", request.param)


def test_no_extra_scan_to_determine_table_size(spark, either_join):
    rows = [(n, float(n), float(n * n % 997)) for n in range(2_000)]
    df = materialize(make_df(spark, "id long, x double, y double", rows), "numbers")
    actual = []
    n_read = count_rows_read(
        spark,
        lambda: actual.extend(compute_correlations(df, ["x", "y"], "id").collect()),
    )

    pdf = pd.DataFrame(rows, columns=["id", "x", "y"])
    assert_rows_equal(
        actual,
        [
            (
                "x",
                "y",
                len(rows),
                *(float(pdf.corr(method).x.y) for method in ("pearson", "spearman")),
            )
        ],
    )
    n_distinct = pdf.x.nunique() + pdf.y.nunique()
    assert len(rows) < n_read < 6 * len(rows) + 2 * n_distinct


@pytest.mark.parametrize("broadcast_bytes", [lookup.BROADCAST_BYTES, -1])
def test_ranks_handle_missing_values_and_null_or_duplicate_ids(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    rows = [(1, 5.0), (1, 5.0), (None, -0.0), (2, 0.0), (3, None), (4, float("nan"))]
    ranks_df = replace_with_ranks(
        make_df(spark, "id long, x double", rows), ["x"], "id"
    )
    assert_rows_equal(
        ranks_df, [(1, 3.5), (None, 1.5), (2, 1.5), (3, None), (4, None)], tolerance=0
    )


def test_empty_input_returns_no_ranks_and_null_correlations(spark):
    empty_df = make_df(spark, "id long, x double, y double", [])
    assert_rows_equal(replace_with_ranks(empty_df, ["x", "y"], "id"), [])
    assert_rows_equal(
        compute_correlations(empty_df, ["x", "y"], "id"), [("x", "y", 0, None, None)]
    )
