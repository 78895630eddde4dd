"""Ordinary least squares with classical standard errors, computed from a single cross-product matrix."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.frames import (
    col,
    cols,
    create_local_df,
    unpivot_as_string,
    top_n_per_group,
)
from tablewash.operators.frequencies import value_counts
from tablewash.sources.scratch import frees_scratch, materialize_with_metrics

# A categorical value gets its own indicator if it occurs in at least one in this many rows.
INDICATOR_FREQUENCY_DIVISOR = 100
# Terms are treated as collinear if their correlation matrix has an eigenvalue below this threshold.
MIN_EIGENVALUE = 1e-10

_SCHEMA = (
    "column_name string, value string, n long, coefficient double, std_error double"
)


class Term(NamedTuple):
    """A column of the design matrix, with its mean."""

    column_name: str
    value: str | None
    cell: Column
    mean: float


@frees_scratch
def linear_effects(
    df: DataFrame, target: str, numbers: Sequence[str], categories: Sequence[str]
) -> DataFrame:
    """Fit a linear model of ``target`` and return one row per term with ``n``, ``coefficient`` and ``std_error``.

    The input must have no missing values. The terms are an intercept, the non-constant ``numbers``, and
    indicators for ``categories``. Each categorical column uses its mode as the baseline. Every other frequent
    ``value`` gets its own indicator, and infrequent values share one. The result is empty unless the
    solution is unique and there are more rows than terms.
    """
    stat_exprs = {
        f"of {name}": F.array(
            *(
                statistic(col(name).cast("double"))
                for statistic in (F.min, F.max, F.avg)
            )
        )
        for name in (*numbers, target)
    }
    training_df, metrics = materialize_with_metrics(
        df.select(*cols((*numbers, *categories, target))), "fitted-rows", **stat_exprs
    )
    n = metrics["n_rows"]
    non_constant_columns = [
        name for name in numbers if metrics[f"of {name}"][0] != metrics[f"of {name}"][1]
    ]
    *terms, response = (
        Term(name, None, col(name), metrics[f"of {name}"][2])
        for name in (*non_constant_columns, target)
    )
    terms += _indicator_terms(training_df, categories, n)
    estimates = (
        _solve_least_squares(
            _cross_products(training_df, [*terms, response]), [*terms, response], n
        )
        if n > len(terms) + 1
        else []
    )
    labels = [("intercept", None), *(term[:2] for term in terms)]
    return create_local_df(
        df.sparkSession,
        [(*label, n, *estimate) for label, estimate in zip(labels, estimates)],
        _SCHEMA,
    )


def _indicator_terms(
    df: DataFrame, categories: Sequence[str], n: int
) -> Iterator[Term]:
    counts_df = value_counts(
        unpivot_as_string(df, categories).filter(F.col("value").isNotNull())
    )
    # At most INDICATOR_FREQUENCY_DIVISOR values per column can meet the frequency threshold.
    top_values_df = top_n_per_group(
        counts_df,
        ["column_name"],
        [F.desc("n"), "value"],
        INDICATOR_FREQUENCY_DIVISOR,
        "place",
    )
    frequent_levels = top_values_df.filter(
        (F.col("place") == 1) | (INDICATOR_FREQUENCY_DIVISOR * F.col("n") >= n)
    ).collect()
    for name in categories:
        levels = [row for row in frequent_levels if row.column_name == name]
        yield from (
            Term(name, row.value, col(name) == row.value, row.n / n)
            for row in levels
            if row.place > 1
        )
        if levels and (n_other := n - sum(row.n for row in levels)):
            yield Term(
                name, None, ~col(name).isin([row.value for row in levels]), n_other / n
            )


def _cross_products(df: DataFrame, terms: Sequence[Term]) -> np.ndarray:
    """Compute the cross-product matrix of the centred terms by summing per-partition matrices."""
    n_terms = len(terms)

    def compute_partial_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_terms, n_terms))
        for batch in batches:
            design = np.column_stack(batch.columns)
            sums += design.T @ design
        yield pa.record_batch({"cell": np.arange(sums.size), "product": sums.ravel()})

    centred_df = df.select(
        *(
            (term.cell.cast("double") - term.mean).alias(f"x{i}")
            for i, term in enumerate(terms)
        )
    )
    sums_df = (
        centred_df.mapInArrow(compute_partial_products, "cell long, product double")
        .groupBy("cell")
        .sum("product")
    )
    return np.reshape(
        [product for _, product in sorted(sums_df.collect())], (n_terms, n_terms)
    )


def _solve_least_squares(
    products: np.ndarray, terms: Sequence[Term], n: int
) -> list[tuple[float, float]]:
    """Return (coefficient, standard error) for the intercept and each predictor. The last term is the target."""
    norms = np.sqrt(np.diag(products)[:-1])
    means = np.array([term.mean for term in terms])
    correlations = products[:-1, :-1] / np.outer(norms, norms)
    if np.linalg.eigvalsh(correlations).min(initial=1) < MIN_EIGENVALUE:
        return []
    inverse = np.linalg.inv(correlations) / np.outer(norms, norms)
    slopes = inverse @ products[:-1, -1]
    residual_variance = max(products[-1, -1] - slopes @ products[:-1, -1], 0) / (
        n - len(terms)
    )
    std_errors = np.sqrt(
        residual_variance
        * np.append(1 / n + means[:-1] @ inverse @ means[:-1], np.diag(inverse))
    )
    return list(
        zip(
            np.append(means[-1] - slopes @ means[:-1], slopes).tolist(),
            std_errors.tolist(),
        )
    )
