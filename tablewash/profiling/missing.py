"""Report which cells of a raw table are null after masking, and why."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.frames import (
    col,
    cols,
    col_nan_as_null,
    build_ranges_df,
    require_columns,
    top_n_per_group,
    add_missing_column_rows,
)
from tablewash.functions.rowwise import count_true
from tablewash.functions.scalar import (
    is_out_of_range,
    is_token,
    normalized,
    null_tokens,
    to_numeric,
)
from tablewash.operators.stages import get_cell_states, cast_columns
from tablewash.spec import CleaningSpec

MISSING_REASONS = ("absent", "sentinel", "out_of_range", "unreadable")
JUNK_TOKENS_PER_COLUMN = 20


def classify_missing_reason(spec: CleaningSpec) -> Column:
    """Classify a row of ``get_cell_states`` as one of ``MISSING_REASONS``, or null for a valid cell."""
    raw_value = F.col("raw_value")
    return (
        F.when(F.col("is_valid"), None)
        .when(null_tokens(raw_value, spec.reader_tokens).isNull(), "absent")
        .when(is_token(normalized(raw_value), spec.sentinels), "sentinel")
        .when(F.col("is_readable"), "out_of_range")
        .otherwise("unreadable")
    )


def find_missing_cells(
    raw: DataFrame, spec: CleaningSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Return ``keep``, ``column_name``, ``raw_value`` and ``reason`` for each cell that is null after masking."""
    missing_df = get_cell_states(raw, spec, keep).filter(~F.col("is_valid"))
    return missing_df.select(
        *cols(keep),
        "column_name",
        "raw_value",
        classify_missing_reason(spec).alias("reason"),
    )


def missing_reasons(raw: DataFrame, spec: CleaningSpec) -> DataFrame:
    """Count the valid cells and the missing cells for each of ``MISSING_REASONS``, per column in the spec."""
    reason = F.coalesce(classify_missing_reason(spec), F.lit("valid")).alias("reason")
    counts_df = get_cell_states(raw, spec).groupBy("column_name", reason).count()
    totals = {
        f"n_{name}": F.sum(F.when(F.col("reason") == name, F.col("count")))
        for name in ("valid", *MISSING_REASONS)
    }
    report_df = counts_df.groupBy("column_name").agg(
        *(total.alias(name) for name, total in totals.items())
    )
    return add_missing_column_rows(report_df, spec.columns, zero=list(totals))


def find_out_of_range_cells(
    raw: DataFrame, spec: CleaningSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per out-of-range value, with the ``side`` it falls on and the ``bound`` it violates."""
    ranges_df = build_ranges_df(raw.sparkSession, spec.ranges)
    out_of_range_df = get_cell_states(raw, spec.only(spec.measures), keep).filter(
        "is_readable and not is_valid"
    )
    is_below = to_numeric(F.col("raw_value")) < F.col("low")
    return out_of_range_df.join(F.broadcast(ranges_df), "column_name").select(
        *cols(keep),
        "column_name",
        "raw_value",
        F.when(is_below, "below").otherwise("above").alias("side"),
        F.when(is_below, F.col("low")).otherwise(F.col("high")).alias("bound"),
    )


def find_junk_tokens(
    raw: DataFrame, spec: CleaningSpec, n: int = JUNK_TOKENS_PER_COLUMN
) -> DataFrame:
    """Return the ``n`` most frequent unparseable tokens, trimmed and lower-cased, per measure and flag column."""
    raw_value = F.col("raw_value")
    states_df = get_cell_states(raw, spec.only((*spec.measures, *spec.flags)))
    unparseable_df = states_df.filter(
        ~F.col("is_readable") & null_tokens(raw_value, spec.reader_tokens).isNotNull()
    )
    counts_df = unparseable_df.groupBy(
        "column_name", normalized(raw_value).alias("token")
    ).agg(F.count("*").alias("n"))
    ranked_df = top_n_per_group(
        counts_df, ["column_name"], [F.desc("n"), "token"], n, "place"
    )
    is_sentinel = is_token(F.col("token"), spec.sentinels)
    return ranked_df.select(
        "column_name", "place", "token", "n", is_sentinel.alias("is_sentinel")
    )


def find_missing_patterns(
    df: DataFrame, columns: Sequence[str], order_by: str
) -> DataFrame:
    """Return one row per observed missingness ``pattern``, with '1' for each missing column and '0' otherwise."""
    require_columns(df, (*columns, order_by))
    null_indicators = (
        F.when(col_nan_as_null(df, name).isNull(), "1").otherwise("0")
        for name in columns
    )
    by_pattern = df.select(
        F.concat(*null_indicators).alias("pattern"), col(order_by)
    ).groupBy("pattern")
    counts_df = by_pattern.agg(
        F.count("*").alias("n_rows"), F.min(col(order_by)).alias("first_seen")
    )
    return counts_df.select(
        "pattern",
        F.regexp_count("pattern", F.lit("1")).cast("long").alias("n_missing"),
        "n_rows",
        (F.col("n_rows") / df.agg(F.count("*")).scalar()).alias("share"),
        "first_seen",
    )


def count_row_defects(
    raw: DataFrame, spec: CleaningSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Return ``keep``, ``n_missing`` (nulls after masking) and its subset ``n_out_of_range`` for each row."""
    n_out_of_range = count_true(
        is_out_of_range(col(name), *bounds) for name, bounds in spec.ranges.items()
    )
    n_missing = (
        count_true(column.isNull() for column in cols(spec.columns)) + n_out_of_range
    )
    return cast_columns(raw, spec).select(
        *cols(keep),
        n_missing.alias("n_missing"),
        n_out_of_range.alias("n_out_of_range"),
    )
