"""Approximate statistics with known error, from single-pass mergeable sketches. Only the sketches are shuffled."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.frames import aggregate_columns, cols, unpivot_as_string

TAILS_AND_QUARTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
# The relative rank error of an approximate quantile is at most about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
# HyperLogLog with 2**14 registers has a standard error of 0.8% and takes 8 KB.
DISTINCT_PRECISION = 14
# Top-k sketches are partially aggregated into this many groups per column before the final merge.
MERGE_GROUPS = 256


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    probabilities: Mapping[str, float] = TAILS_AND_QUARTILES,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Return the exact count ``n`` and approximate quantiles for each group and numeric column that has values."""
    probability_array = F.lit([float(q) for q in probabilities.values()])
    quantiles_df = aggregate_columns(
        df,
        columns,
        by,
        n=F.count,
        estimates=lambda column: F.percentile_approx(
            column.cast("double"), probability_array, accuracy
        ),
    )
    estimates = (
        F.col("estimates")[i].alias(name) for i, name in enumerate(probabilities)
    )
    return quantiles_df.filter(F.col("n") > 0).select(
        *cols(by), "column_name", "n", *estimates
    )


def build_distinct_sketches(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return the non-null count ``n`` and a storable HyperLogLog ``sketch`` for each group and column."""

    def build_sketch(column):
        # Hash first to support every data type and to count empty strings, which the sketch would skip.
        return F.hll_sketch_agg(
            F.when(column.isNotNull(), F.xxhash64(column)), DISTINCT_PRECISION
        )

    return aggregate_columns(df, columns, by, n=F.count, sketch=build_sketch)


def estimate_distinct(sketches_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Roll up ``build_distinct_sketches`` to any coarser grouping, returning ``n`` and the estimated ``n_distinct``."""
    estimate = F.least(F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.sum("n"))
    return sketches_df.groupBy(*cols(by), "column_name").agg(
        F.sum("n").alias("n"), estimate.alias("n_distinct")
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Return each column's frequent values as strings, with ``n_estimate`` and its non-null count ``n_column``.

    Every value with a share of at least ``min_share`` is reported, and none with less than half of that.
    """
    # The sketch's error is at most 3.5 / max_items_tracked of the total count, under a quarter of min_share.
    max_items_tracked = math.ceil(15 / min_share)
    top_k = math.ceil(2 / min_share)
    non_null_df = unpivot_as_string(df, columns).filter(F.col("value").isNotNull())
    sketches_df = (
        non_null_df.withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("column_name", "merge_group")
        .agg(
            F.count("*").alias("n"),
            F.expr(f"approx_top_k_accumulate(value, {max_items_tracked})").alias(
                "summary"
            ),
        )
    )
    merged_df = sketches_df.groupBy("column_name").agg(
        F.sum("n").alias("n_column"),
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(summary, {max_items_tracked}), {top_k})"
        ).alias("top"),
    )
    candidates_df = merged_df.select(
        "column_name", "n_column", F.inline("top").alias("value", "n_estimate")
    )
    frequent_df = candidates_df.filter(
        F.col("n_estimate") >= F.col("n_column") * (0.75 * min_share)
    )
    return frequent_df.select("column_name", "value", "n_column", "n_estimate")
