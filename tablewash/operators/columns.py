"""Column-level cleaning transforms. Each is a single projection that neither shuffles nor drops rows."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import NumericType

from tablewash.frames import col, cols, col_nan_as_null, require_columns, string_columns
from tablewash.functions.rowwise import count_true
from tablewash.functions.scalar import (
    isolate_codegen,
    keep_in_range,
    map_values,
    nan_to_null,
    normalized,
    null_tokens,
    to_nullable_int,
    to_numeric,
    to_text,
)
from tablewash.functions.tokens import FLAG_VALUES, READER_NA_TOKENS, SENTINELS
from tablewash.spec import CleaningSpec


def drop_columns(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Drop columns. Unlike ``DataFrame.drop``, raise an error if a column does not exist."""
    require_columns(df, columns)
    return df.select(*cols(name for name in df.columns if name not in columns))


def select_role(
    df: DataFrame, spec: CleaningSpec, role: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns, followed by the columns with the given role (measure, flag or category)."""
    names = (*keep, *spec.columns_of(role))
    require_columns(df, names)
    return df.select(*cols(names))


def transform_columns(
    df: DataFrame, columns: Collection[str], transform: Callable[[Column], Column]
) -> DataFrame:
    """Apply ``transform`` to each listed column, preserving its name and position."""
    require_columns(df, columns)
    return df.withColumns({name: transform(col(name)) for name in columns})


def null_na_tokens(
    df: DataFrame,
    tokens: Collection[str] = READER_NA_TOKENS,
    columns: Collection[str] | None = None,
) -> DataFrame:
    """Replace values that exactly match a CSV NA token with null. Defaults to all string columns."""
    require_columns(df, columns or ())
    names = [name for name in string_columns(df) if columns is None or name in columns]
    return transform_columns(df, names, lambda c: null_tokens(c, tokens))


def null_sentinels(
    df: DataFrame,
    tokens: Collection[str] = SENTINELS,
    columns: Collection[str] | None = None,
) -> DataFrame:
    """Replace values that exactly match a sentinel with null. Defaults to all string columns."""
    return null_na_tokens(df, tokens, columns)


def parse_numbers(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Convert string or numeric columns to doubles. Unparseable values and NaN become null."""
    require_columns(df, columns)
    numeric_columns = {
        name for name in columns if isinstance(df.schema[name].dataType, NumericType)
    }

    def parse(name: str) -> Column:
        return (
            nan_to_null(col(name))
            if name in numeric_columns
            else isolate_codegen(to_numeric(to_text(col(name))))
        )

    return df.withColumns({name: parse(name) for name in columns})


def encode_binary(
    df: DataFrame, columns: Collection[str], mapping: Mapping[str, int] = FLAG_VALUES
) -> DataFrame:
    """Encode yes/no strings as integers, ignoring case and surrounding whitespace. Unmapped values become null."""
    return transform_columns(
        df,
        columns,
        lambda c: to_nullable_int(map_values(normalized(to_text(c)), mapping)),
    )


def normalize_text(
    df: DataFrame, columns: Collection[str], sentinels: Collection[str] = SENTINELS
) -> DataFrame:
    """Trim and lowercase categorical values, then replace sentinels with null."""
    return transform_columns(
        df, columns, lambda c: null_tokens(normalized(to_text(c)), sentinels)
    )


def mask_out_of_range(
    df: DataFrame, ranges: Mapping[str, tuple[float, float]]
) -> DataFrame:
    """Replace values outside their column's inclusive range with null, without dropping rows."""
    require_columns(df, ranges)
    return df.withColumns(
        {
            name: keep_in_range(col(name), low, high)
            for name, (low, high) in ranges.items()
        }
    )


def as_categorical(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Cast codes to strings so that they are profiled as categorical rather than numeric."""
    require_columns(df, columns)
    return df.withColumns(
        {name: to_text(col_nan_as_null(df, name)) for name in columns}
    )


def missing_mask(
    df: DataFrame, columns: Sequence[str] | None = None, count_as: str | None = None
) -> DataFrame:
    """Replace each value with a flag that is true for null or NaN. ``count_as`` adds a per-row missing count."""
    columns = df.columns if columns is None else columns
    require_columns(df, columns)
    mask_df = df.withColumns(
        {name: col_nan_as_null(df, name).isNull() for name in columns}
    )
    return (
        mask_df.withColumn(count_as, count_true(cols(columns))) if count_as else mask_df
    )
