"""Median and mode imputation of missing values.

Fill values are fitted eagerly and applied as literals, so later actions on the result never
recompute them. An all-null column has no fill value and stays null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.frames import (
    aggregate_columns,
    col,
    cols,
    create_local_df,
    unpivot_as_double,
    col_nan_as_null,
    require_columns,
    union_all,
)
from tablewash.functions.rowwise import count_true
from tablewash.operators.columns import parse_numbers
from tablewash.operators.frequencies import unpivot_by_type, summarize_labels
from tablewash.operators.lookup import lookup_join, materialize_lookup_table
from tablewash.operators.quantiles import MEDIAN, fit_medians, compute_group_quantiles
from tablewash.parallel import run_concurrently
from tablewash.spec import CATEGORY, MEASURE, CleaningSpec

# The relative rank error of an approximate median is at most 1 / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 5_000


def fill_missing(
    df: DataFrame, values: Mapping[str, Any], count_as: str | None = None
) -> DataFrame:
    """Replace null and NaN with each column's fill value. ``count_as`` adds a per-row count of filled values."""
    require_columns(df, values)
    source_exprs = {
        name: col_nan_as_null(df, name)
        for name, value in values.items()
        if value is not None
    }
    fill_exprs = {
        name: F.coalesce(expr, F.lit(values[name]))
        for name, expr in source_exprs.items()
    }
    if count_as:
        fill_exprs[count_as] = count_true(
            expr.isNull() for expr in source_exprs.values()
        )
    return df.withColumns(fill_exprs)


def fit_approx_medians(
    df: DataFrame, columns: Sequence[str], accuracy: int = MEDIAN_ACCURACY
) -> dict[str, float | None]:
    """Estimate each numeric column's median with a single-pass quantile sketch."""
    medians_df = (
        unpivot_as_double(df, columns)
        .groupBy("column_name")
        .agg(F.percentile_approx("value", 0.5, accuracy))
    )
    return dict.fromkeys(columns) | dict(medians_df.collect())


def _most_frequent_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    summaries = (
        summarize_labels(long_df, by) for long_df in unpivot_by_type(df, columns, by)
    )
    return union_all(summaries).select(*cols(by), "column_name", "top")


def fit_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str | None]:
    """Return each column's mode as a string. Ties are broken by the smallest value in the column's original type."""
    return dict.fromkeys(columns) | dict(_most_frequent_values(df, columns).collect())


def fit_fill_values(
    masked_df: DataFrame, spec: CleaningSpec
) -> dict[str, float | int | str | None]:
    """Compute the fill value (median or mode) for every column in ``spec`` from a masked table."""
    medians, modes = run_concurrently(
        masked_df.sparkSession,
        lambda: fit_medians(masked_df, spec.measures),
        lambda: fit_modes(masked_df, spec.labels),
    )
    flag_modes = {
        name: int(modes[name]) for name in spec.flags if modes[name] is not None
    }
    return medians | modes | flag_modes


def impute_median(
    df: DataFrame, columns: Sequence[str], count_as: str | None = None
) -> DataFrame:
    """Impute numeric columns with their exact medians. Columns become doubles because a median may be fractional."""
    return fill_missing(parse_numbers(df, columns), fit_medians(df, columns), count_as)


def impute_mode(
    df: DataFrame, columns: Sequence[str], count_as: str | None = None
) -> DataFrame:
    """Impute columns with their modes, preserving their data types."""
    modes = {
        name: F.lit(mode).cast(df.schema[name].dataType)
        for name, mode in fit_modes(df, columns).items()
        if mode is not None
    }
    return fill_missing(df, modes, count_as)


def impute_binary(
    df: DataFrame, columns: Sequence[str], count_as: str | None = None
) -> DataFrame:
    """Impute 0/1 flags with the majority value, or 0 on a tie. Needs only two counts per column."""
    counts = aggregate_columns(
        df, columns, n=F.count, ones=lambda flag: F.count_if(flag == 1)
    ).collect()
    return fill_missing(
        df, {name: int(2 * n_ones > n) for name, n, n_ones in counts if n}, count_as
    )


def build_fill_values_df(
    spark: SparkSession, spec: CleaningSpec, fill_values: Mapping[str, Any]
) -> DataFrame:
    """Return one row per column in ``spec`` with its ``strategy``, ``fill_number`` and ``fill_text``."""

    def build_row(name: str, role: str) -> tuple:
        value = fill_values[name]
        if role == CATEGORY:
            return name, "mode", None, value
        return (
            name,
            "median" if role == MEASURE else "mode",
            None if value is None else float(value),
            None,
        )

    rows = [build_row(name, role) for name, role in spec.roles.items()]
    return create_local_df(
        spark,
        rows,
        "column_name string, strategy string, fill_number double, fill_text string",
    )


def imputation_report(masked_df: DataFrame, spec: CleaningSpec) -> DataFrame:
    """Report a masked table's fill value and null count (``n_missing``) for each column in ``spec``."""
    null_counts_df = aggregate_columns(
        masked_df, spec.columns, n_missing=lambda c: F.count_if(c.isNull())
    )
    fill_values_df = build_fill_values_df(
        masked_df.sparkSession, spec, fit_fill_values(masked_df, spec)
    )
    return null_counts_df.join(F.broadcast(fill_values_df), "column_name").select(
        *fill_values_df.columns, "n_missing"
    )


def impute_by_group(masked_df: DataFrame, spec: CleaningSpec, by: str) -> DataFrame:
    """Impute missing values with the median or mode of each row's group.

    Falls back to the global fill value when ``by`` is null or the group has no values in a column.
    """
    keyed_df = masked_df.filter(col(by).isNotNull())

    def build_fill_expr(name: str, role: str) -> Column:
        statistic = F.col("median" if role == MEASURE else "top")
        return F.max(F.when(F.col("column_name") == name, statistic)).cast(
            masked_df.schema[name].dataType
        )

    def fit_groups() -> tuple[DataFrame, int]:
        medians_df = compute_group_quantiles(
            unpivot_as_double(keyed_df, spec.measures, [by]), MEDIAN, [by]
        )
        stats_df = union_all(
            [medians_df, _most_frequent_values(keyed_df, spec.labels, [by])]
        )
        fill_exprs = (
            build_fill_expr(name, role).alias(f"_fill_{name}")
            for name, role in spec.roles.items()
        )
        return materialize_lookup_table(
            stats_df.groupBy(col(by)).agg(*fill_exprs), "group-fills"
        )

    (group_fills_df, n_bytes), global_fills = run_concurrently(
        masked_df.sparkSession, fit_groups, lambda: fit_fill_values(masked_df, spec)
    )
    joined_df = lookup_join(masked_df, group_fills_df, [by], table_bytes=n_bytes)
    filled_df = joined_df.withColumns(
        {name: F.coalesce(col(name), col(f"_fill_{name}")) for name in spec.columns}
    )
    return fill_missing(filled_df.select(*cols(masked_df.columns)), global_fills)
