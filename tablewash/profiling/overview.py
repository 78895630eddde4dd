"""Basic table profiling: shape, data types, null counts, first rows and sample values.

DataFrames are unordered, so "first" is defined by a unique, non-null ``order_by`` column.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.frames import (
    aggregate_columns,
    col,
    cols,
    create_local_df,
    require_columns,
    unpivot_as_string,
    top_n_per_group,
)
from tablewash.operators.lookup import null_safe_join

HEAD_ROWS = 5
SAMPLE_VALUES = 20
# Columns with enough distinct values in this many leading rows skip the full scan.
INITIAL_SCAN_ROWS = 2_000


def shape(df: DataFrame) -> DataFrame:
    """Return a single row with ``n_rows`` and ``n_cols``."""
    return df.agg(
        F.count("*").alias("n_rows"),
        F.lit(len(df.columns)).cast("long").alias("n_cols"),
    )


def head(df: DataFrame, order_by: str, n: int = HEAD_ROWS) -> DataFrame:
    """Return the first ``n`` rows. Each task keeps its own top ``n``, which avoids a global sort."""
    require_columns(df, [order_by])
    return df.orderBy(col(order_by)).limit(n)


def _filter_head_rows(df: DataFrame, order_by: str, n: int) -> DataFrame:
    """Select the same rows as ``head`` with a filter on ``order_by``, which allows Parquet predicate pushdown."""
    cutoff_df = head(df.select(col(order_by)), order_by, n).agg(F.max(col(order_by)))
    return df.filter(col(order_by) <= cutoff_df.scalar())


def column_info(df: DataFrame) -> DataFrame:
    """Return each column's 0-based ``position``, ``dtype``, ``n_rows``, ``n_non_null`` and ``n_null``."""
    counts_df = aggregate_columns(
        df, df.columns, n_rows=lambda _: F.count("*"), n_non_null=F.count
    )
    schema_info = [
        (name, position, dtype) for position, (name, dtype) in enumerate(df.dtypes)
    ]
    schema_info = create_local_df(
        df.sparkSession, schema_info, "column_name string, position long, dtype string"
    )
    n_null = (F.col("n_rows") - F.col("n_non_null")).alias("n_null")
    return counts_df.join(F.broadcast(schema_info), "column_name").select(
        *schema_info.columns, "n_rows", "n_non_null", n_null
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Return one row per column with ``n_null``, its count of null and NaN values."""
    return aggregate_columns(
        df, df.columns, n_null=lambda column: F.count_if(column.isNull())
    )


def distinct_values(df: DataFrame, columns: Sequence[str], order_by: str) -> DataFrame:
    """Return each distinct ``value`` per column as a string, including null, with ``first_seen`` and count ``n``."""
    by_value = unpivot_as_string(df, columns, [order_by]).groupBy(
        "column_name", "value"
    )
    return by_value.agg(
        F.min(col(order_by)).alias("first_seen"), F.count("*").alias("n")
    )


def find_earliest_values(
    df: DataFrame,
    columns: Sequence[str],
    order_by: str,
    n: int,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return distinct values with ``first_seen``, guaranteed to include each column's first ``n``.

    If the leading rows contain ``n`` distinct values of a column, later rows cannot change its first ``n``.
    The other columns need a full scan, but their low cardinality keeps the shuffle small.
    If ``transform`` merges values, as casting does, the result covers the first ``n`` merged values.
    """
    head_df = _filter_head_rows(df, order_by, INITIAL_SCAN_ROWS)
    distinct_counts_df = (
        distinct_values(transform(head_df), columns, order_by)
        .groupBy("column_name")
        .count()
    )
    head_only_columns = [
        name for name, n_distinct in distinct_counts_df.collect() if n_distinct >= n
    ]
    full_scan_columns = [name for name in columns if name not in head_only_columns]
    return (
        distinct_values(head_df, head_only_columns, order_by)
        .unionByName(distinct_values(df, full_scan_columns, order_by))
        .drop("n")
    )


def rank_first_seen_values(values: DataFrame, by: Sequence[str], n: int) -> DataFrame:
    """Return the ``n`` values with the earliest ``first_seen`` per group, with a 0-based ``position``."""
    return top_n_per_group(values, by, ["first_seen"], n, "position").withColumn(
        "position", F.col("position") - 1
    )


def sample_values(
    df: DataFrame, columns: Sequence[str], order_by: str, n: int = SAMPLE_VALUES
) -> DataFrame:
    """Return each column's first ``n`` distinct values as strings, including null, with a 0-based ``position``."""
    ranked_df = rank_first_seen_values(
        find_earliest_values(df, columns, order_by, n), ["column_name"], n
    )
    return ranked_df.select("column_name", "position", "value")


def inspect_table(df: DataFrame, order_by: str) -> DataFrame:
    """Profile each column except ``order_by``: position, type, counts, ``first_cells`` and distinct ``samples``."""
    columns = [name for name in df.columns if name != order_by]

    def collect_ordered_values(
        values: DataFrame, sort_key: Column, name: str
    ) -> DataFrame:
        ordered_values = F.array_sort(
            F.collect_list(F.struct(sort_key.alias("order"), "value"))
        )["value"]
        return F.broadcast(
            values.groupBy("column_name").agg(ordered_values.alias(name))
        )

    head_df = _filter_head_rows(df, order_by, HEAD_ROWS)
    first_cells_df = collect_ordered_values(
        unpivot_as_string(head_df, columns, [order_by]), col(order_by), "first_cells"
    )
    samples_df = collect_ordered_values(
        sample_values(df, columns, order_by), F.col("position"), "samples"
    )
    report_df = column_info(df.select(*cols(columns))).join(
        first_cells_df, "column_name", "left"
    )
    return report_df.join(samples_df, "column_name", "left").select(
        "column_name",
        "position",
        "dtype",
        "n_rows",
        F.lit(len(columns)).cast("long").alias("n_cols"),
        "n_non_null",
        *(
            F.coalesce(name, F.array().cast("array<string>")).alias(name)
            for name in ("first_cells", "samples")
        ),
    )


def stratified_sample(df: DataFrame, id_column: str, by: str, n: int) -> DataFrame:
    """Return a deterministic random sample of ``n`` rows per group, with a 1-based ``place`` and ``group_rows``.

    Rows are ranked by the MD5 hash of their id, so the sample is independent of row order and file layout.
    """
    require_columns(df, [id_column, by])
    hashed_df = df.withColumn("_ticket", F.md5(col(id_column).cast("string")))
    sampled_df = top_n_per_group(
        hashed_df, [by], ["_ticket", col(id_column)], n, "place"
    ).drop("_ticket")
    return null_safe_join(
        sampled_df, df.groupBy(col(by)).agg(F.count("*").alias("group_rows")), [by]
    )
