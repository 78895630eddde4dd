"""Exact quantiles without sorting or shuffling the values.

Spark's ``percentile`` collects every distinct value of a group in one task. This module locates each
target rank by iterative histogram refinement instead. The first pass counts values in logarithmic buckets
and keeps the bucket containing the rank; each later pass splits only that bucket into equal-width bins.
A search ends when its bin has a single distinct value, or the rank is the bin's first or last. Only
bucket counts are shuffled, and two passes are usually enough.

Quantile q is at zero-based position q(n-1) of the sorted non-null values, interpolated linearly.
The input is evaluated eagerly and scanned more than once, so it must not change between scans.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewash.frames import cols, create_local_df, unpivot_as_double, quoted, union_all
from tablewash.functions.formulas import double
from tablewash.operators.lookup import lookup_join, split_by_candidate_keys
from tablewash.sources.scratch import materialize_with_metrics

MEDIAN = {"median": 0.5}
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Buckets per factor of e in the first pass. The full range of doubles spans three million buckets.
LOG_BUCKETS = 1024
# Number of bins a bucket is split into on each later pass.
BINS = 65_536

# Search state columns that stay constant across passes.
_SEARCH_COLUMNS = ("_total", "_rank", "_first_bucket")


def compute_column_quantiles(
    cells: DataFrame, probabilities: Collection[float]
) -> dict[str, list[float]]:
    """Compute exact quantiles of the doubles in ``value`` for each ``column_name`` with non-null values."""
    keys = ["column_name"]
    values = cells.select(*keys, "value", F.lit(1).alias("_copies")).filter(
        "value IS NOT NULL"
    )
    initial_df = _start_searches(
        _histogram(values, keys, _log_bucket()), keys, probabilities
    )
    return _finish_searches(
        values, initial_df.collect(), initial_df.schema, probabilities
    )


def compute_column_summaries(
    cells: DataFrame, probabilities: Mapping[str, float]
) -> dict[str, dict[str, float | None]]:
    """Compute ``n``, ``n_null``, ``mean``, sample ``std``, ``min``, ``max`` and named quantiles per ``column_name``.

    Moments are merged from the first pass's per-bucket aggregates, so they need no extra scan. An
    all-null column has no quantiles.
    """
    keys = ["column_name"]
    column_window = "OVER (PARTITION BY column_name)"
    values = cells.selectExpr(*keys, "value", "int(value IS NOT NULL) AS _copies")
    bucket_aggs = (
        "count(*) AS _cells",
        "sum(value) AS _sum",
        "var_pop(value) AS _variance",
    )
    histogram = _histogram(values, keys, _log_bucket(), bucket_aggs)
    squared_deviations = "_n * (_variance + pow(try_divide(_sum, _n) - _mean, 2))"
    moments = f"""struct(
        _all AS n, sum(_cells) {column_window} - _all AS n_null, min(_low) {column_window} AS min, max(_high) {column_window} AS max,
        _mean AS mean, sqrt(try_divide(sum({squared_deviations}) {column_window}, _all - 1)) AS std
    ) AS moments"""
    histogram = histogram.selectExpr(
        "*", f"try_divide(sum(_sum) {column_window}, _all) AS _mean"
    ).selectExpr("*", moments)

    initial_df = _start_searches(histogram, [*keys, "moments"], probabilities.values())
    schema = initial_df.drop("moments").schema
    initial_rows = initial_df.select(F.struct(*schema.names), "moments").collect()
    summaries = {search.column_name: stats.asDict() for search, stats in initial_rows}
    searches = [search for search, stats in initial_rows if stats.n]
    for name, quantiles in _finish_searches(
        values, searches, schema, probabilities.values()
    ).items():
        summaries[name] |= zip(probabilities, quantiles)
    return summaries


def _finish_searches(
    values: DataFrame,
    initial_searches: Sequence[Row],
    schema: StructType,
    probabilities: Collection[float],
) -> dict[str, list[float]]:
    """Resolve searches to quantiles. State stays on the driver, as there are at most two per column and quantile."""
    keys = ["column_name"]
    searches = {
        (search.column_name, search["_rank"]): search for search in initial_searches
    }
    while pending := [
        search for search in searches.values() if search["_found"] is None
    ]:
        # Filtering by bucket is much cheaper than probing the join, and prunes nearly every row.
        buckets = sorted({search["_first_bucket"] for search in pending})
        candidates = values.filter(
            f"{_log_bucket()} IN ({', '.join(map(str, buckets))})"
        )
        joined = candidates.join(
            F.broadcast(create_local_df(values.sparkSession, pending, schema)), keys
        )
        searches |= {
            (search.column_name, search["_rank"]): search
            for search in _narrow(joined, keys).collect()
        }

    def interpolate(name: str, position: float) -> float:
        lower, upper = (
            searches[name, round_fn(position)]["_found"]
            for round_fn in (math.floor, math.ceil)
        )
        return (
            lower
            if lower == upper
            else lower * (1 - position % 1) + upper * (position % 1)
        )

    totals = {search.column_name: search["_total"] for search in searches.values()}
    return {
        name: [interpolate(name, (n - 1) * q) for q in probabilities]
        for name, n in totals.items()
    }


def compute_group_quantiles(
    cells: DataFrame, probabilities: Mapping[str, float], by: Sequence[str]
) -> DataFrame:
    """Compute exact quantiles of the doubles in ``value`` per ``by`` and ``column_name``, for any number of groups.

    The result has one column per entry of ``probabilities``. Groups with no non-null values are omitted.
    """
    keys = [*by, "column_name"]
    values = cells.select(*cols(keys), "value", F.lit(1).alias("_copies")).filter(
        "value IS NOT NULL"
    )
    next_pass = _start_searches(
        _histogram(values, keys, _log_bucket()), keys, probabilities.values()
    )
    passes = []
    while next_pass is not None:
        searches, metrics = materialize_with_metrics(
            next_pass, "quantile-searches", n_found=F.count("_found")
        )
        passes.append(searches)
        has_pending = metrics["n_found"] < metrics["n_rows"]
        next_pass = (
            _narrow(
                _get_candidate_values(values, searches.filter("_found IS NULL"), keys),
                keys,
            )
            if has_pending
            else None
        )
    results = union_all(passes)

    def interpolate(q: float) -> Column:
        position = _quantile_position(q)
        lower, upper = (
            f"max(_found) FILTER (WHERE _rank = {round_fn}({position}))"
            for round_fn in ("floor", "ceil")
        )
        fraction = f"max({position} % 1)"
        return F.expr(
            f"if({lower} = {upper}, {lower}, {lower} * (1 - {fraction}) + {upper} * {fraction})"
        )

    return results.groupBy(*cols(keys)).agg(
        *(interpolate(q).alias(name) for name, q in probabilities.items())
    )


def fit_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return each numeric column's exact median, ignoring null and NaN, or None if it has no values."""
    quantiles = compute_column_quantiles(unpivot_as_double(df, columns), [0.5])
    return {name: quantiles[name][0] if name in quantiles else None for name in columns}


def medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the result of ``fit_medians`` as a DataFrame with ``column_name`` and ``median`` columns."""
    return create_local_df(
        df.sparkSession,
        list(fit_medians(df, columns).items()),
        "column_name string, median double",
    )


def _quantile_position(q: float) -> str:
    if not 0 <= q <= 1:
        raise ValueError(f"a probability must lie between 0 and 1, not {q}")
    return f"((_total - 1) * {double(q)})"


def _histogram(
    values: DataFrame,
    keys: Sequence[str],
    bucket_expr: str,
    aggregates: Sequence[str] = (),
) -> DataFrame:
    """Compute each bucket's count, min and max, plus the count in preceding buckets and the group total."""
    counts = values.groupBy(*cols(keys), F.expr(f"{bucket_expr} AS _bucket")).agg(
        *map(
            F.expr,
            (
                "sum(_copies) AS _n",
                "min(value) AS _low",
                "max(value) AS _high",
                *aggregates,
            ),
        )
    )
    window_prefix = f"PARTITION BY {', '.join(map(quoted, keys))} ORDER BY _bucket ROWS BETWEEN UNBOUNDED PRECEDING"
    return counts.selectExpr(
        "*",
        f"sum(_n) OVER ({window_prefix} AND CURRENT ROW) - _n AS _before",
        f"sum(_n) OVER ({window_prefix} AND UNBOUNDED FOLLOWING) AS _all",
    )


def _select_target_bucket(
    histogram: DataFrame, keys: Sequence[str], target: str
) -> DataFrame:
    """Select the bucket containing position ``target``, with the offset into it and the value, if known."""
    offset = f"({target} - _before)"
    # When the histogram includes nulls, an all-null group keeps its only bucket.
    return histogram.filter(
        f"({offset} >= 0 AND {offset} < _n) OR _total = 0"
    ).selectExpr(
        *map(quoted, (*keys, *_SEARCH_COLUMNS, "_low", "_high")),
        f"{offset} AS _offset",
        f"CASE WHEN {offset} = 0 OR _low = _high THEN _low WHEN {offset} = _n - 1 THEN _high END AS _found",
    )


def _log_bucket() -> str:
    # The logarithm of a positive double exceeds -746, so buckets preserve value order on both sides of zero.
    return f"coalesce(floor(signum(value) * (ln(abs(value)) + 746) * {LOG_BUCKETS}), 0)"


def _start_searches(
    histogram: DataFrame, keys: Sequence[str], probabilities: Collection[float]
) -> DataFrame:
    histogram = histogram.withColumnsRenamed(
        {"_all": "_total", "_bucket": "_first_bucket"}
    )
    ranks = ", ".join(
        f"floor({position}), ceil({position})"
        for position in map(_quantile_position, probabilities)
    )
    return _select_target_bucket(
        histogram.selectExpr("*", f"explode(array_distinct(array({ranks}))) AS _rank"),
        keys,
        "_rank",
    )


def _get_candidate_values(
    values: DataFrame, pending: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each search to its first bucket's distinct values. Ties are pre-aggregated, as salting cannot split them."""
    join_keys = [*keys, "_first_bucket"]
    candidates, _ = split_by_candidate_keys(
        values.withColumn("_first_bucket", F.expr(_log_bucket())), pending, join_keys
    )
    return lookup_join(
        candidates.groupBy(*cols(join_keys), "value").agg(
            F.count("*").alias("_copies")
        ),
        pending,
        join_keys,
        "inner",
    )


def _narrow(joined: DataFrame, keys: Sequence[str]) -> DataFrame:
    in_range = joined.filter("value >= _low AND value <= _high")
    bins = _histogram(
        in_range,
        [*keys, *_SEARCH_COLUMNS, "_offset"],
        f"floor((value - _low) / (_high - _low) * {BINS})",
    )
    return _select_target_bucket(bins, keys, "_offset")
