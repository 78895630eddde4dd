"""Chained regression imputation of missing measures from a row's other measures.

Each iteration is one aggregation: Spark sums the cross products for all the regressions, and only the
resulting small matrices are solved on the driver. Complete rows never change, so they are aggregated once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from math import comb

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.frames import unpivot_columns, cols, quoted
from tablewash.functions.formulas import double, weighted_sum
from tablewash.operators.covariance import Moments, centre_columns, cross_product_sums
from tablewash.operators.impute import fill_missing
from tablewash.operators.quantiles import fit_medians
from tablewash.parallel import run_concurrently
from tablewash.sources.scratch import materialize
from tablewash.spec import CleaningSpec

ITERATIONS = 5


def impute_chained(
    masked_df: DataFrame,
    spec: CleaningSpec,
    id_column: str,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Return one row per missing measure value in a masked table: its id, ``column_name`` and imputed ``value``.

    Missing values are initialized to the median. Each iteration regresses every measure on the others,
    using the rows where it was observed, and replaces its missing values with predictions clipped to its
    valid range. All regressions in an iteration read the previous iteration's output, so column order does
    not matter. All-null measures are skipped, and a measure whose regression has no unique solution keeps
    its current values.
    """
    medians = {
        name: median
        for name, median in fit_medians(masked_df, spec.measures).items()
        if median is not None
    }
    null_flags = {name: f"_gap_{i}" for i, name in enumerate(spec.measures)}
    flag_exprs = (
        f"{quoted(name)} IS NULL AS {flag}" for name, flag in null_flags.items()
    )
    filled_df = fill_missing(
        masked_df.selectExpr(*map(quoted, (id_column, *spec.measures)), *flag_exprs),
        medians,
    )
    has_missing = " OR ".join(null_flags.values())

    centred = centre_columns(medians)
    sum_observed = partial(
        _observed_cross_products,
        values=centred,
        gaps=[null_flags[name] for name in medians],
    )
    complete_sums = sum_observed(filled_df.filter(f"NOT ({has_missing})"))
    imputed_df = filled_df.filter(has_missing)
    for _ in range(iterations):
        imputed_sums, imputed_df = run_concurrently(
            masked_df.sparkSession,
            partial(sum_observed, imputed_df),
            partial(materialize, imputed_df, "rows-with-gaps"),
        )
        updates = {}
        for target, (name, sums) in enumerate(
            zip(medians, complete_sums + imputed_sums)
        ):
            if (
                fit := _least_squares(Moments.from_sums(sums, len(centred)), target)
            ) is not None:
                intercept, weights = fit
                low, high = map(double, spec.range_of(name))
                clipped = f"least(greatest({weighted_sum(centred, weights, intercept + medians[name])}, {low}), {high})"
                updates[name] = F.expr(
                    f"if({null_flags[name]}, {clipped}, {quoted(name)})"
                )
        imputed_df = imputed_df.withColumns(updates)

    results = {
        name: F.expr(f"if({flag}, struct({quoted(name)} AS imputed), NULL)")
        for name, flag in null_flags.items()
    }
    long_df = unpivot_columns(
        imputed_df.withColumns(results), spec.measures, [id_column]
    ).filter("value IS NOT NULL")
    return long_df.withColumn("value", F.col("value.imputed"))


def _observed_cross_products(
    rows: DataFrame, values: Sequence[str], gaps: Sequence[str]
) -> np.ndarray:
    """For each measure, compute ``cross_product_sums`` of all measures over the rows where it was observed.

    Rows are aggregated once by missingness pattern, then the pattern totals are summed per measure.
    """
    totals = np.zeros((len(values), comb(len(values) + 2, 2)))
    if values:
        patterns_df = rows.groupBy(*cols(gaps)).agg(
            F.expr(f"{cross_product_sums(values)} AS sums")
        )
        targets_df = patterns_df.selectExpr(
            "sums", f"posexplode(array({', '.join(gaps)})) AS (target, is_gap)"
        )
        partial_sums_df = targets_df.filter("NOT is_gap").selectExpr(
            "target", "posexplode(sums) AS (pair, part)"
        )
        for target, pair, total in (
            partial_sums_df.groupBy("target", "pair").sum("part").collect()
        ):
            totals[target, pair] = total
    return totals


def _least_squares(moments: Moments, target: int) -> tuple[float, np.ndarray] | None:
    """Regress ``target`` on the other variables. Return the intercept and weights, or None if they are not unique."""
    predictors = [i for i in range(len(moments.means)) if i != target]
    if (inverse := moments.inverse(predictors)) is None:
        return None
    weights = np.insert(inverse @ moments.covariance[predictors, target], target, 0.0)
    return float(moments.means[target] - weights @ moments.means), weights
