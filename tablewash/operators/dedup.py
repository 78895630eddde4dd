"""Exact row deduplication. Nulls compare equal, and "first" means the lowest value of an ordering column.

These operators use grouped aggregations rather than windows, so each task deduplicates its own rows
before the shuffle and even a heavily duplicated row causes no skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.frames import col, cols, col_nan_as_null, require_columns
from tablewash.operators.lookup import lookup_join


def _comparison_columns(df: DataFrame, order_by: str | None = None) -> list[Column]:
    require_columns(df, [order_by] if order_by else [])
    return [
        col_nan_as_null(df, name).alias(name) for name in df.columns if name != order_by
    ]


def drop_duplicates(
    df: DataFrame, order_by: str | None = None, count_as: str | None = None
) -> DataFrame:
    """Deduplicate on all columns except ``order_by``, keeping the row with the lowest ``order_by`` value.

    ``count_as`` adds a column with the number of input rows in each group.
    """
    min_order_exprs = [F.min(col(order_by)).alias(order_by)] if order_by else []
    # Fall back to a constant key, since a global aggregation would return one row for empty input.
    keys = _comparison_columns(df, order_by) or [F.lit("").alias("_all")]
    grouped_df = df.groupBy(*keys).agg(*min_order_exprs, F.count("*").alias("_copies"))
    return grouped_df.select(
        *cols(df.columns), *([F.col("_copies").alias(count_as)] if count_as else [])
    )


def flag_duplicates(df: DataFrame, order_by: str) -> DataFrame:
    """Add ``is_duplicate``, which is true when an earlier row matches on all columns except ``order_by``.

    ``order_by`` must be unique and non-null. It is the join key for the flags, so the join has no skew.
    """
    first_rows_df = drop_duplicates(df, order_by).select(col(order_by).alias("_first"))
    joined_df = df.join(first_rows_df, col(order_by) == F.col("_first"), "left")
    return joined_df.withColumn("is_duplicate", F.col("_first").isNull()).drop("_first")


def dedup_report(df: DataFrame) -> DataFrame:
    """Return one row with ``rows_before``, ``n_duplicates``, ``rows_after`` and ``n_cols``, using a single shuffle."""
    deduped_df = drop_duplicates(df, count_as="_n")
    counts_df = deduped_df.agg(
        F.zeroifnull(F.sum("_n")).alias("rows_before"), F.count("*").alias("rows_after")
    )
    return counts_df.select(
        "rows_before",
        (F.col("rows_before") - F.col("rows_after")).alias("n_duplicates"),
        "rows_after",
        F.lit(len(df.columns)).cast("long").alias("n_cols"),
    )


def duplicate_count(df: DataFrame) -> DataFrame:
    """Return one row with ``n_duplicates``, excluding first occurrences: three identical rows count as two."""
    return dedup_report(df).select("n_duplicates")


def find_duplicate_candidates(df: DataFrame, hash_column: str) -> DataFrame:
    """Return the rows whose ``hash_column`` value occurs more than once.

    This is a cheap prefilter for an exact comparison: it keeps every true duplicate, and hash collisions
    only add a few false positives. The input is scanned more than once.
    """
    duplicate_hashes_df = (
        df.groupBy(col(hash_column))
        .count()
        .filter(F.col("count") > 1)
        .select(col(hash_column))
    )
    return lookup_join(df, duplicate_hashes_df, [hash_column], "left_semi")
