"""Helpers for referencing columns and for reshaping and combining DataFrames.

Most statistics in this library operate on *long format*: an unpivoted table with one row per cell and the
columns ``column_name`` and ``value``. This keeps the query plan small regardless of table width.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import lru_cache, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructType

from tablewash.functions.scalar import nan_to_null, to_text

# Building a Column takes dozens of JVM calls. Columns are immutable, so common ones are cached.
CACHED_EXPRESSIONS = 4096


def quoted(name: str) -> str:
    """Quote a column name so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@lru_cache(maxsize=CACHED_EXPRESSIONS)
def col(name: str) -> Column:
    """Return a column reference, treating the name literally."""
    return F.col(quoted(name))


def cols(names: Iterable[str]) -> list[Column]:
    """Return column references, treating the names literally."""
    return [col(name) for name in names]


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` if any column is missing. Unlike in Spark, matching is case-sensitive."""
    existing_columns = set(df.columns)
    if missing_columns := [name for name in names if name not in existing_columns]:
        raise ValueError(
            f"columns not found: {missing_columns}; the table has {df.columns}"
        )


def string_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def col_nan_as_null(df: DataFrame, name: str) -> Column:
    """Return a column with NaN replaced by null, preserving its data type."""
    dtype = df.schema[name].dataType
    return (
        _typed_nan_to_null(name, dtype.simpleString())
        if isinstance(dtype, (FloatType, DoubleType))
        else col(name)
    )


@lru_cache(maxsize=CACHED_EXPRESSIONS)
def _typed_nan_to_null(name: str, kind: str) -> Column:
    return nan_to_null(col(name)).cast(kind)


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which Spark reads without starting a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_table = pa.table(
        {name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)}
    )
    return spark.createDataFrame(arrow_table, struct_type)


def build_ranges_df(
    spark: SparkSession, ranges: Mapping[str, tuple[float, float]]
) -> DataFrame:
    """Build a lookup table of valid ranges (``column_name``, ``low``, ``high``) to join with long-format data."""
    rows = [(name, float(low), float(high)) for name, (low, high) in ranges.items()]
    return create_local_df(spark, rows, "column_name string, low double, high double")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot columns of the same type to long format: ``id_cols``, ``column_name`` and ``value``."""
    require_columns(df, (*columns, *id_cols))
    if not columns:
        null_string = F.lit(None).cast("string")
        return df.select(
            *cols(id_cols), null_string.alias("column_name"), null_string.alias("value")
        ).filter(F.lit(False))
    # Unlike ``unpivot``, this keeps the generated code small and works with any downstream expression.
    values = F.expr(
        f"posexplode(array({', '.join(map(quoted, columns))})) AS (_position, value)"
    )
    names = F.expr(
        f"array({', '.join(map(_sql_string_literal, columns))})[_position] AS column_name"
    )
    return df.select(*cols(id_cols), values).select(*cols(id_cols), names, "value")


def unpivot_as_double(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns, casting values to double and replacing NaN with null."""
    return unpivot_columns(df, columns, id_cols).withColumn(
        "value", _typed_nan_to_null("value", "double")
    )


def unpivot_as_string(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot columns of any type, casting values to string and replacing NaN with null."""
    require_columns(df, columns)
    string_cols = set(string_columns(df))
    casts = {
        name: to_text(col_nan_as_null(df, name))
        for name in columns
        if name not in string_cols
    }
    # An ID column that is also unpivoted gets a temporary alias to preserve its data type.
    aliases = {name: f"_kept_{i}" for i, name in enumerate(id_cols) if name in casts}
    casts |= {alias: col(name) for name, alias in aliases.items()}
    long_df = unpivot_columns(
        df.withColumns(casts) if casts else df,
        columns,
        [aliases.get(name, name) for name in id_cols],
    )
    return long_df.toDF(*id_cols, "column_name", "value") if aliases else long_df


def aggregate_columns(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    **aggregates: Callable[[Column], Column],
) -> DataFrame:
    """Apply the same aggregates to each column in one pass, returning one row per group and ``column_name``."""
    require_columns(df, (*columns, *by))

    def build_summary(name: str) -> Column:
        column = col_nan_as_null(df, name)
        agg_exprs = (
            agg_fn(column).alias(alias) for alias, agg_fn in aggregates.items()
        )
        return F.struct(F.lit(name).alias("column_name"), *agg_exprs)

    summaries_df = df.groupBy(*cols(by)).agg(
        F.array(*map(build_summary, columns)).alias("_summaries")
    )
    return summaries_df.select(*cols(by), F.inline_outer("_summaries"))


def add_missing_column_rows(
    report_df: DataFrame, columns: Sequence[str], zero: Sequence[str] = ()
) -> DataFrame:
    """Add a row for each column missing from a report that has at most one row per ``column_name``.

    In the added rows, the count columns listed in ``zero`` are 0 and all other fields are null.
    """
    names_df = create_local_df(
        report_df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    joined_df = names_df.join(F.broadcast(report_df), "column_name", "left")
    return joined_df.fillna(0, list(zero)) if zero else joined_df


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows per group, with a 1-based row number in ``rank_col``.

    For ``n`` under 1,000, Spark applies the group limit in each task before the shuffle, so large groups are safe.
    """
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*cols(by)).orderBy(*order))
    )
    return ranked_df.filter(col(rank_col) <= n).withColumn(
        rank_col, col(rank_col).cast("long")
    )


def first_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, by, order, 1, "_place").drop("_place")
