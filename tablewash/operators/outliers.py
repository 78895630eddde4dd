"""Statistical outlier detection for values that no declared range excludes."""

from __future__ import annotations

import sys
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tablewash.frames import (
    aggregate_columns,
    col,
    cols,
    create_local_df,
    unpivot_as_double,
    quoted,
)
from tablewash.functions.formulas import double, weighted_sum
from tablewash.operators.covariance import Moments, centre_columns
from tablewash.operators.lookup import lookup_join
from tablewash.operators.quantiles import compute_group_quantiles

# Tukey fences lie this many interquartile ranges beyond the quartiles.
IQR_MULTIPLIER = 1.5
# A value must exceed a fence by more than this, to allow for floating-point error.
IQR_TOLERANCE = 1e-9
# Trimming removes values farther than this many standard deviations from the mean.
TRIM_DEVIATIONS = 4.0

# Scaling by this power of two is exact, and lets the square of any double be summed without overflow.
_DOWNSCALE_FACTOR = 2.0**-560


def find_iqr_outliers(
    df: DataFrame,
    columns: Sequence[str],
    id_column: str,
    by: Sequence[str] = (),
    multiplier: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Return cells outside their group's IQR fences: id, ``column_name``, ``value``, ``side``, ``p25`` and ``p75``."""
    values = unpivot_as_double(df, columns, [id_column, *by]).filter(
        F.col("value").isNotNull()
    )
    quartiles = compute_group_quantiles(values, {"p25": 0.25, "p75": 0.75}, by)
    value = F.col("value")
    p25 = F.col("p25")
    p75 = F.col("p75")
    margin = (p75 - p25) * multiplier
    side = F.when(p25 - margin - value > IQR_TOLERANCE, "below").when(
        value - (p75 + margin) > IQR_TOLERANCE, "above"
    )
    outliers = lookup_join(values, quartiles, [*by, "column_name"], "inner").filter(
        side.isNotNull()
    )
    return outliers.select(
        col(id_column), "column_name", "value", side.alias("side"), "p25", "p75"
    )


def find_mahalanobis_outliers(
    df: DataFrame, columns: Sequence[str], id_column: str, threshold: float
) -> DataFrame:
    """Return complete rows whose squared Mahalanobis distance (``squared_distance``) exceeds ``threshold``.

    Uses the sample covariance matrix, and returns no rows if it is singular.
    """
    complete = df.select(*cols((id_column, *columns))).dropna(
        subset=[quoted(name) for name in columns]
    )
    means = {
        name: mean or 0.0
        for name, mean in aggregate_columns(complete, columns, mean=F.avg).collect()
    }
    moments = Moments.of(complete, means)
    if (inverse := moments.inverse(range(len(columns)))) is None:
        distance = "double(NULL)"
    else:
        whitening = np.linalg.cholesky(inverse * (moments.n - 1) / moments.n).T
        distance = " + ".join(
            f"pow({weighted_sum(centre_columns(means), axis)}, 2)" for axis in whitening
        )
    scored = complete.selectExpr(quoted(id_column), f"{distance} AS squared_distance")
    return scored.filter(F.col("squared_distance") > threshold)


def fit_ranges(
    df: DataFrame, columns: Sequence[str], deviations: float = TRIM_DEVIATIONS
) -> DataFrame:
    """Estimate a plausible range for each numeric column by sigma clipping until convergence.

    Returns ``rounds`` (iterations that removed values), ``n_kept``, ``n_removed``, and the ``low``,
    ``high``, ``mean`` and ``std`` of the retained values. Infinities are ignored. The retained values always
    form an interval, so each iteration is one aggregation over the columns that have not converged.
    """
    stats = _interval_moments(
        df, dict.fromkeys(columns, (-sys.float_info.max, sys.float_info.max))
    )
    n_finite = {name: moments.n for name, moments in stats.items()}
    rounds = dict.fromkeys(columns, 0)
    while intervals := {
        name: bounds
        for name, moments in stats.items()
        if (bounds := _next_trim_interval(moments, deviations))
    }:
        stats |= _interval_moments(df, intervals)
        rounds |= {name: rounds[name] + 1 for name in intervals}

    rows = [
        (name, rounds[name], m.n, n_finite[name] - m.n, m.low, m.high, m.mean, m.std)
        for name, m in stats.items()
    ]
    counts_schema = "column_name string, rounds long, n_kept long, n_removed long"
    return create_local_df(
        df.sparkSession,
        rows,
        f"{counts_schema}, low double, high double, mean double, std double",
    )


def _next_trim_interval(moments: Row, deviations: float) -> tuple[float, float] | None:
    """Return the bounds for the next trimming iteration, or None if it would remove nothing."""
    if moments.n < 2 or moments.low == moments.high:
        return None
    margin = deviations * moments.std
    interval = max(moments.low, moments.mean - margin), min(
        moments.high, moments.mean + margin
    )
    return None if interval == (moments.low, moments.high) else interval


def _interval_moments(
    df: DataFrame, intervals: Mapping[str, tuple[float, float]]
) -> dict[str, Row]:
    """Compute the count, min, max, mean and standard deviation of each column's values within its interval."""
    in_range_exprs = (
        "if({0} >= {1} AND {0} <= {2}, {0}, NULL) AS {0}".format(
            quoted(name), double(low), double(high)
        )
        for name, (low, high) in intervals.items()
    )

    def build_overflow_safe_agg(statistic: str) -> str:
        scaled_agg = f"{statistic}(value * {double(_DOWNSCALE_FACTOR)}) / {double(_DOWNSCALE_FACTOR)}"
        return f"if(greatest(-min(value), max(value)) > {double(_DOWNSCALE_FACTOR**-0.5)}, {scaled_agg}, {statistic}(value))"

    moments = F.expr(
        "struct(count(value) AS n, min(value) AS low, max(value) AS high, "
        f"{build_overflow_safe_agg('avg')} AS mean, {build_overflow_safe_agg('stddev_samp')} AS std)"
    )
    stats = (
        unpivot_as_double(df.selectExpr(*in_range_exprs), list(intervals))
        .groupBy("column_name")
        .agg(moments)
    )
    return dict.fromkeys(
        intervals, Row(n=0, low=None, high=None, mean=None, std=None)
    ) | dict(stats.collect())
