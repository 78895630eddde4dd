"""Column histograms and distribution drift between periods."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.frames import (
    aggregate_columns,
    col,
    unpivot_as_double,
    build_ranges_df,
    unpivot_as_string,
    union_all,
)
from tablewash.operators.frequencies import value_counts, with_marginal_totals
from tablewash.operators.lookup import null_safe_join
from tablewash.operators.ranks import add_cumulative_counts, build_partitioned_counts
from tablewash.parallel import run_concurrently
from tablewash.spec import CleaningSpec

HISTOGRAM_BINS = 20
# Prevents floating-point rounding from putting a value on a bin edge into the lower bin.
EDGE_TOLERANCE = 1e-9


def compute_histograms(
    tables: Mapping[str, DataFrame],
    ranges: Mapping[str, tuple[float, float]],
    n_bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Count values in equal-width bins over each column's range.

    Returns ``bin``, ``bin_low``, ``bin_high`` and one count column per table, named after its key in
    ``tables``. Empty bins are included, a value on an interior edge goes to the upper bin, and
    out-of-range values are excluded.
    """
    ranges_df = build_ranges_df(next(iter(tables.values())).sparkSession, ranges)
    value = F.col("value")
    low = F.col("low")
    range_width = F.col("high") - F.col("low")

    values_df = union_all(
        unpivot_as_double(df, list(ranges)).withColumn("table", F.lit(table_name))
        for table_name, df in tables.items()
    )
    in_range_df = values_df.join(F.broadcast(ranges_df), "column_name").filter(
        value.between(low, F.col("high"))
    )
    bin_index = F.least(
        F.floor(F.try_divide(n_bins * (value - low), range_width) + EDGE_TOLERANCE),
        F.lit(n_bins - 1),
    )
    counts_df = in_range_df.groupBy("column_name", bin_index.alias("bin")).agg(
        *(
            F.count_if(F.col("table") == table_name).alias(table_name)
            for table_name in tables
        )
    )

    bins_df = ranges_df.withColumn(
        "bin", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_bins - 1)))
    )
    return bins_df.join(F.broadcast(counts_df), ["column_name", "bin"], "left").select(
        "column_name",
        "bin",
        (low + range_width * F.col("bin") / n_bins).alias("bin_low"),
        (low + range_width * (F.col("bin") + 1) / n_bins).alias("bin_high"),
        *(F.zeroifnull(col(table_name)).alias(table_name) for table_name in tables),
    )


def compute_drift(df: DataFrame, spec: CleaningSpec, period_column: str) -> DataFrame:
    """Compute ``n``, ``missing_share`` and an exact ``distance`` per period and spec column of a typed table.

    The distance, from 0 to 1, compares the period's distribution with that of all periods combined: the
    Kolmogorov-Smirnov statistic for measures, and the total variation distance for flags and categories.
    """
    stats_df = aggregate_columns(
        df,
        spec.columns,
        [period_column],
        n=F.count,
        missing_share=lambda column: F.count_if(column.isNull()) / F.count("*"),
    )
    distance_dfs = run_concurrently(
        df.sparkSession,
        lambda: _ks_distance(df, spec.measures, period_column),
        lambda: _total_variation_distance(df, spec.labels, period_column),
    )
    return null_safe_join(
        stats_df, union_all(distance_dfs), [period_column, "column_name"], "left"
    )


def _ks_distance(
    df: DataFrame, columns: Sequence[str], period_column: str
) -> DataFrame:
    # A period's empirical CDF is constant between its own values, so the difference peaks at or just before one of them.
    cumulative_df = add_cumulative_counts(
        build_partitioned_counts(
            unpivot_as_double(df, columns, [period_column]), [period_column]
        ),
        overall=[],
        own=[period_column],
    )
    cdf_diffs = (
        F.abs(
            F.col(f"own.{count_field}") / F.col("own.total")
            - F.col(f"overall.{count_field}") / F.col("overall.total")
        )
        for count_field in ("below", "up_to")
    )
    return cumulative_df.groupBy(col(period_column), "column_name").agg(
        F.max(F.greatest(*cdf_diffs)).alias("distance")
    )


def _total_variation_distance(
    df: DataFrame, columns: Sequence[str], period_column: str
) -> DataFrame:
    counts_df = value_counts(
        unpivot_as_string(df, columns, [period_column]).filter(
            F.col("value").isNotNull()
        ),
        [period_column],
    )
    contingency_df = with_marginal_totals(
        counts_df, ["column_name"], row=period_column, column="value"
    )
    # Positive and negative differences balance, so sum only the positive ones, which occur only for values in the period.
    positive_diff = F.greatest(
        F.col("n") / F.col("n_row") - F.col("n_column") / F.col("n_table"), F.lit(0.0)
    )
    return contingency_df.groupBy(col(period_column), "column_name").agg(
        F.sum(positive_diff).alias("distance")
    )
