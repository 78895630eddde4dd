"""Detect and correct measures that a group of rows reports in the wrong unit, such as heights in centimetres.

Masking discards these values as out of range, but they are *recoverable* if scaling by a power of ten
brings them into their valid range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.frames import col, cols, unpivot_as_double, build_ranges_df
from tablewash.functions.rowwise import count_true
from tablewash.operators.lookup import lookup_join
from tablewash.spec import CleaningSpec

# Base-10 exponents for converting between metric units, in the order they are tried.
SCALE_EXPONENTS = (-1, -2, -3, 1, 2, 3)


def _rescale_into_range(
    value: Column, power: Column, low: Column | float, high: Column | float
) -> Column:
    """Return ``value * 10**power`` if that brings an out-of-range value into range, otherwise null.

    Scaling is done on the string representation, so 163.7 becomes exactly the double that '1.637' parses to.
    """
    # Spark evaluates common subexpressions for every row, so null out values that need no rescaling up front.
    text = F.when(power.isNotNull() & ~value.between(low, high), value.cast("string"))
    # A failed cast incurs the cost of an exception, so only cast the exponent when one is present.
    exponent = (
        F.when(
            text.contains("E"), F.substring_index(text, "E", -1).cast("int")
        ).otherwise(0)
        + power
    )
    scaled = F.concat(
        F.substring_index(text, "E", 1), F.lit("E"), exponent.cast("string")
    ).try_cast("double")
    return F.when(scaled.between(low, high), scaled)


def detect_unit_errors(
    typed_df: DataFrame,
    spec: CleaningSpec,
    by: Sequence[str],
    one_in: int = 5,
    min_distinct: int = 5,
) -> DataFrame:
    """Return one row per group and measure with a unit error, using the first of ``SCALE_EXPONENTS`` that qualifies.

    An exponent qualifies if it recovers at least ``1 / one_in`` of the group's ``n_numbers`` and ``min_distinct``
    distinct values, so duplicates of a single bad record are never enough. The result includes ``power``, its
    ``factor``, ``n_rescued`` and ``n_distinct``. Rows with a null in ``by`` are excluded.
    """
    value, low, high, n = map(F.col, ("value", "low", "high", "count"))
    values = unpivot_as_double(
        typed_df.dropna(subset=list(by)), list(spec.ranges), by
    ).filter(value.isNotNull())
    with_ranges = values.join(
        F.broadcast(build_ranges_df(typed_df.sparkSession, spec.ranges)), "column_name"
    )
    # Map in-range values to null so they are counted as a single group.
    out_of_range = F.when(~value.between(low, high), value).alias("value")
    counts = with_ranges.groupBy(
        *cols(by), "column_name", low, high, out_of_range
    ).count()

    def evaluate_exponent(power: int) -> Column:
        is_recoverable = _rescale_into_range(value, F.lit(power), low, high).isNotNull()
        n_recoverable = F.sum(F.when(is_recoverable, n))
        n_distinct = F.count_if(is_recoverable)
        metrics = {
            "power": F.lit(power),
            "factor": F.lit(10.0**power),
            "n_rescued": n_recoverable,
            "n_distinct": n_distinct,
        }
        meets_thresholds = (one_in * n_recoverable >= F.sum(n)) & (
            n_distinct >= min_distinct
        )
        return F.when(
            meets_thresholds,
            F.struct(*(metric.alias(name) for name, metric in metrics.items())),
        )

    first_match = F.coalesce(*map(evaluate_exponent, SCALE_EXPONENTS)).alias("error")
    groups = counts.groupBy(*cols(by), "column_name").agg(
        F.sum(n).alias("n_numbers"), first_match
    )
    return groups.filter("error IS NOT NULL").select(
        *cols(by), "column_name", "n_numbers", "error.*"
    )


def rescale(
    typed_df: DataFrame,
    errors: DataFrame,
    spec: CleaningSpec,
    by: Sequence[str],
    count_column: str,
) -> DataFrame:
    """Rescale only the values recoverable by their group's ``detect_unit_errors`` result, and count them per row."""
    powers = errors.groupBy(*cols(by)).agg(
        *(
            F.max(F.when(F.col("column_name") == name, F.col("power"))).alias(
                f"_power_{name}"
            )
            for name in spec.ranges
        )
    )
    corrections = {
        f"_power_{name}": _rescale_into_range(
            col(name), col(f"_power_{name}"), *spec.ranges[name]
        )
        for name in spec.ranges
    }
    converted = {
        name: F.coalesce(col(correction), col(name))
        for name, correction in zip(spec.ranges, corrections)
    }
    converted[count_column] = count_true(
        correction.isNotNull() for correction in cols(corrections)
    )
    joined = lookup_join(typed_df, powers, by).withColumns(corrections)
    return joined.withColumns(converted).select(
        *cols((*typed_df.columns, count_column))
    )
