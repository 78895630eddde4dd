"""Correlations, crosstabs and associations between the columns of a cleaned table."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.frames import (
    aggregate_columns,
    col,
    cols,
    create_local_df,
    require_columns,
    unpivot_as_string,
)
from tablewash.operators.columns import as_categorical
from tablewash.operators.covariance import Moments
from tablewash.operators.frequencies import value_counts, with_marginal_totals
from tablewash.operators.ranks import replace_with_ranks
from tablewash.parallel import run_concurrently


def compute_correlations(
    df: DataFrame, columns: Sequence[str], id_column: str
) -> DataFrame:
    """Compute ``n``, ``pearson`` and ``spearman`` (exact ranks, ties averaged) for each pair of numeric columns.

    Each column is ranked once, so it must be either fully populated or entirely null, as after imputation.
    """
    summaries = aggregate_columns(
        df, columns, n=F.count, n_rows=lambda _: F.count("*"), mean=F.avg
    ).collect()
    if partly_missing := [
        summary.column_name for summary in summaries if 0 < summary.n < summary.n_rows
    ]:
        raise ValueError(f"fill or drop the gaps in {partly_missing} before ranking")
    means = {summary.column_name: summary.mean for summary in summaries if summary.n}
    n_rows = summaries[0].n_rows
    mean_ranks = dict.fromkeys(means, (n_rows + 1) / 2)
    value_moments, rank_moments = run_concurrently(
        df.sparkSession,
        lambda: Moments.of(df, means),
        lambda: Moments.of(
            replace_with_ranks(df, list(means), id_column, n_rows), mean_ranks
        ),
    )

    def correlate(a: str, b: str) -> tuple:
        if a not in means or b not in means:
            return a, b, 0, None, None
        i, j = map(list(means).index, (a, b))
        return (
            a,
            b,
            value_moments.n,
            value_moments.correlation(i, j),
            rank_moments.correlation(i, j),
        )

    schema = "column_a string, column_b string, n long, pearson double, spearman double"
    return create_local_df(
        df.sparkSession, [correlate(a, b) for a, b in combinations(columns, 2)], schema
    )


def compute_crosstabs(df: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """Cross-tabulate each column against ``target``, returning ``n``, ``share`` and ``lift`` per value and class.

    Lift is the class's share of the rows with that value, divided by its share of all rows.
    """
    non_null_df = unpivot_as_string(df, columns, [target]).filter(
        F.col("value").isNotNull() & col(target).isNotNull()
    )
    counts_df = with_marginal_totals(
        value_counts(non_null_df, [target]), ["column_name"], "value", target
    )
    share = F.col("n") / F.col("n_row")
    lift = share / (F.col("n_column") / F.col("n_table"))
    return counts_df.select(
        "column_name",
        "value",
        col(target),
        "n",
        share.alias("share"),
        lift.alias("lift"),
    )


def compute_associations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n``, ``dof``, Pearson's ``chi_square`` and ``cramers_v`` for each pair of categorical columns.

    Both statistics are uncorrected. Unobserved combinations are not materialized: together they contribute
    their expected count, which is ``n`` minus the expected counts of the observed combinations.
    """
    require_columns(df, columns)
    index_pairs = list(combinations(range(len(columns)), 2))
    column_pairs = [(a, b, columns[a], columns[b]) for a, b in index_pairs]
    column_pairs = create_local_df(
        df.sparkSession, column_pairs, "a int, b int, column_a string, column_b string"
    )
    # Labels repeat often, so pre-aggregate identical rows before exploding them into one row per column pair.
    aggregated_df = as_categorical(
        df.groupBy(*cols(columns)).agg(F.count("*").alias("_n")), columns
    )
    explode_pairs_expr = f"inline(array({', '.join(f'struct({a} AS a, {b} AS b)' for a, b in index_pairs)}))"
    exploded_df = aggregated_df.select(
        "_n", F.array(*cols(columns)).alias("labels")
    ).selectExpr("*", explode_pairs_expr)
    non_null_df = exploded_df.selectExpr(
        "a", "b", "labels[a] AS x", "labels[b] AS y", "_n"
    ).dropna()
    counts_df = non_null_df.groupBy("a", "b", "x", "y").agg(F.sum("_n").alias("n"))

    expected = F.col("n_row") / F.col("n_table") * F.col("n_column")
    unobserved_term = F.when(
        F.count("*") < F.col("n_rows") * F.col("n_columns"),
        F.col("n_table") - F.sum(expected),
    )
    chi_square_df = (
        with_marginal_totals(counts_df, ["a", "b"], "x", "y")
        .groupBy("a", "b", "n_table", "n_rows", "n_columns")
        .agg(
            (
                F.sum(F.pow(F.col("n") - expected, 2) / expected)
                + F.zeroifnull(unobserved_term)
            ).alias("chi_square")
        )
    )
    min_dimension = F.least("n_rows", "n_columns")
    statistics = {
        "dof": (F.col("n_rows") - 1) * (F.col("n_columns") - 1),
        "chi_square": F.col("chi_square"),
        "cramers_v": F.sqrt(
            F.col("chi_square") / F.col("n_table") / (min_dimension - 1)
        ),
    }
    return column_pairs.join(F.broadcast(chi_square_df), ["a", "b"], "left").select(
        "column_a",
        "column_b",
        F.zeroifnull("n_table").alias("n"),
        *(
            F.when(min_dimension >= 2, value).alias(name)
            for name, value in statistics.items()
        ),
    )
