"""Summary statistics per column. Quartiles, distinct counts and top values are all exact.

Infinite values are treated as missing, as they would make the mean and standard deviation meaningless.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.frames import (
    cols,
    create_local_df,
    unpivot_as_double,
    unpivot_as_string,
    union_all,
    add_missing_column_rows,
)
from tablewash.functions.scalar import finite_or_null
from tablewash.operators.columns import as_categorical
from tablewash.operators.frequencies import unpivot_by_type, summarize_labels
from tablewash.operators.lookup import null_safe_join
from tablewash.operators.quantiles import (
    QUARTILES,
    compute_column_summaries,
    compute_group_quantiles,
)
from tablewash.operators.stages import get_masked_cells
from tablewash.parallel import run_concurrently
from tablewash.sources.scratch import materialize
from tablewash.spec import CATEGORY, FLAG, MEASURE, CleaningSpec

_NUMBER_STATISTICS = ("mean", "std", "min", *QUARTILES, "max")
_SUMMARY_TYPES = {
    "column_name": "string",
    "role": "string",
    "n": "long",
    "n_null": "long",
    **dict.fromkeys(_NUMBER_STATISTICS, "double"),
    "n_unique": "long",
    "top": "string",
    "freq": "long",
}


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each numeric column's count ``n``, mean, sample standard deviation, min, max and quartiles."""
    summary_df = _describe_cells(
        unpivot_as_double(df, columns), None, dict.fromkeys(columns, MEASURE)
    )
    return summary_df.select("column_name", "n", *_NUMBER_STATISTICS)


def describe_groups(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute ``describe_numeric`` per group. Supports any group size and cardinality; null keys form a group."""
    values_df = _nullify_non_finite(unpivot_as_double(df, columns, by))
    summary_df = null_safe_join(
        _moments(values_df, by),
        compute_group_quantiles(values_df, QUARTILES, by),
        [*by, "column_name"],
        "left",
    )
    return summary_df.select(*cols(by), "column_name", "n", *_NUMBER_STATISTICS)


def describe_categorical(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's count ``n``, distinct count ``n_unique``, most frequent value ``top`` and its ``freq``."""
    summary_df = union_all(map(summarize_labels, unpivot_by_type(df, columns)))
    return add_missing_column_rows(
        summary_df.drop("n_null"), columns, zero=["n", "n_unique"]
    )


def describe_binary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Describe 0/1 flags as categorical columns, since their mean and quartiles are not very informative."""
    return describe_categorical(as_categorical(df, columns), columns)


def describe_table(df: DataFrame, spec: CleaningSpec) -> DataFrame:
    """Summarize a typed table: one row per column in the spec, with its ``role`` and the statistics for that role."""
    return _describe_cells(
        unpivot_as_double(df, spec.measures),
        unpivot_as_string(df, spec.labels),
        spec.roles,
    )


def profile_raw_table(raw: DataFrame, spec: CleaningSpec) -> DataFrame:
    """Compute ``describe_table`` for the masked table, with a query plan that stays small for hundreds of columns."""
    spec.check(raw)
    numeric_df = materialize(get_masked_cells(raw, spec, MEASURE), "measure-cells")
    categorical_df = get_masked_cells(raw, spec, FLAG).unionByName(
        get_masked_cells(raw, spec, CATEGORY)
    )
    return _describe_cells(numeric_df, categorical_df, spec.roles)


def _nullify_non_finite(values_df: DataFrame) -> DataFrame:
    return values_df.withColumn("value", finite_or_null(F.col("value")))


def _moments(values_df: DataFrame, by: Sequence[str]) -> DataFrame:
    return values_df.groupBy(*cols(by), "column_name").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


def _describe_cells(
    numeric_df: DataFrame, categorical_df: DataFrame | None, roles: Mapping[str, str]
) -> DataFrame:
    """Summarize numeric and categorical values concurrently, and combine the results into one row per column."""
    numeric_stats, categorical_stats = run_concurrently(
        numeric_df.sparkSession,
        lambda: compute_column_summaries(_nullify_non_finite(numeric_df), QUARTILES),
        lambda: (
            [] if categorical_df is None else summarize_labels(categorical_df).collect()
        ),
    )
    summaries = {
        name: {
            "column_name": name,
            "role": role,
            "n": 0,
            "n_null": 0,
            "n_unique": None if role == MEASURE else 0,
        }
        for name, role in roles.items()
    }
    for row in categorical_stats:
        summaries[row.column_name] |= row.asDict()
    for name, statistics in numeric_stats.items():
        summaries[name] |= statistics
    rows = [
        [summary.get(field) for field in _SUMMARY_TYPES]
        for summary in summaries.values()
    ]
    return create_local_df(
        numeric_df.sparkSession, rows, ", ".join(map(" ".join, _SUMMARY_TYPES.items()))
    )
