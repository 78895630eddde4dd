"""Exact value counts and modes.

Spark's ``mode`` collects every distinct value of a group in a single task. This module counts values
with a grouped aggregation instead, and each task emits only its top candidate per column.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.frames import (
    unpivot_columns,
    col,
    cols,
    first_per_group,
    col_nan_as_null,
    require_columns,
    union_all,
    add_missing_column_rows,
)
from tablewash.functions.scalar import to_text
from tablewash.operators.lookup import lookup_join, materialize_lookup_table
from tablewash.parallel import run_concurrently
from tablewash.sources.scratch import materialize


def unpivot_by_type(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Yield one unpivoted DataFrame per data type, so values keep their native sort order (9 before 10)."""
    require_columns(df, columns)
    columns_by_type = defaultdict(list)
    for name in columns:
        columns_by_type[df.schema[name].dataType].append(name)
    for names in columns_by_type.values() or [[]]:
        long_df = unpivot_columns(df, names, keep)
        yield long_df.withColumn("value", col_nan_as_null(long_df, "value"))


def value_counts(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the count ``n`` per ``by``, ``column_name`` and ``value``. Nulls are grouped as one value."""
    return cells.groupBy(*cols(by), "column_name", "value").agg(F.count("*").alias("n"))


def summarize_labels(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n``, ``n_null``, ``n_unique``, ``top`` and its ``freq`` per ``by`` and ``column_name``.

    ``top`` is the most frequent value as a string. Ties are broken by the smallest value.
    """
    mode_expr = "min(struct(-n AS rarity, value)) FILTER (WHERE value IS NOT NULL)"
    return (
        value_counts(cells, by)
        .groupBy(*cols(by), "column_name")
        .agg(
            F.expr("sum(if(value IS NULL, 0, n)) AS n"),
            F.expr("sum(if(value IS NULL, n, 0)) AS n_null"),
            F.expr("count(value) AS n_unique"),
            F.expr(f"string({mode_expr}.value) AS top"),
            F.expr(f"-{mode_expr}.rarity AS freq"),
        )
    )


def modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's ``mode`` as a string, its ``freq``, and the number of tied values (``n_tied``).

    Missing values are ignored. Ties are broken by the smallest value in the column's original type.
    """

    def group_by_frequency(cells: DataFrame) -> DataFrame:
        counts_df = value_counts(cells.filter(F.col("value").isNotNull()))
        return counts_df.groupBy("column_name", F.col("n").alias("freq")).agg(
            to_text(F.min("value")).alias("mode"), F.count("*").alias("n_tied")
        )

    frequencies_df = union_all(map(group_by_frequency, unpivot_by_type(df, columns)))
    modes_df = first_per_group(frequencies_df, ["column_name"], [F.desc("freq")])
    return add_missing_column_rows(modes_df, columns, zero=["n_tied"]).select(
        "column_name", "mode", "freq", "n_tied"
    )


def with_marginal_totals(
    counts_df: DataFrame, table_keys: Sequence[str], row: str, column: str
) -> DataFrame:
    """Add the totals ``n_row``, ``n_column`` and ``n_table`` to each count ``n`` in a set of contingency tables.

    Also adds the table dimensions, ``n_rows`` and ``n_columns``. Each table may have any number of rows and
    columns, but ``table_keys`` must have low cardinality, such as one table per pair of columns.
    """
    counts_df = materialize(counts_df, "contingency-counts")

    def sum_by(key: str, alias: str) -> tuple[DataFrame, int]:
        return materialize_lookup_table(
            counts_df.groupBy(*table_keys, col(key)).agg(F.sum("n").alias(alias)),
            "margins",
        )

    (row_totals_df, row_bytes), (column_totals_df, column_bytes) = run_concurrently(
        counts_df.sparkSession,
        lambda: sum_by(row, "n_row"),
        lambda: sum_by(column, "n_column"),
    )
    row_stats_df = row_totals_df.groupBy(*table_keys).agg(
        F.sum("n_row").alias("n_table"), F.count("*").alias("n_rows")
    )
    column_stats_df = column_totals_df.groupBy(*table_keys).agg(
        F.count("*").alias("n_columns")
    )
    joined_df = lookup_join(
        counts_df, row_totals_df, [*table_keys, row], table_bytes=row_bytes
    )
    joined_df = lookup_join(
        joined_df, column_totals_df, [*table_keys, column], table_bytes=column_bytes
    )
    return joined_df.join(F.broadcast(row_stats_df), list(table_keys)).join(
        F.broadcast(column_stats_df), list(table_keys)
    )
