"""Covariance matrices computed from a single aggregation of cross products.

Columns are shifted by values near their means to limit precision loss when the products are centred.
Spark sums the products; only the resulting matrix, one entry per column pair, is processed on the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tablewash.frames import quoted
from tablewash.functions.formulas import double

# A variance below this fraction of its scale is treated as rounding error.
SINGULARITY_THRESHOLD = 1e-11


def centre_columns(centres: Mapping[str, float]) -> list[str]:
    """Return SQL expressions that subtract each column's centre from its values."""
    return [f"({quoted(name)} - {double(centre)})" for name, centre in centres.items()]


def cross_product_sums(values: Sequence[str]) -> str:
    """Build the SQL aggregate that sums the expressions' cross products, for use with ``Moments.from_sums``."""
    terms = ["1D", *values]
    return f"array({', '.join(f'sum({terms[i]} * {terms[j]})' for i, j in zip(*np.triu_indices(len(terms))))})"


@dataclass(frozen=True)
class Moments:
    """Count, means and population covariance of a set of variables. A constant's variance is exactly 0."""

    n: int
    means: np.ndarray
    covariance: np.ndarray

    @classmethod
    def from_sums(cls, sums: Sequence[float | None], n_variables: int) -> Moments:
        """Build the moments from the result of ``cross_product_sums``."""
        products = np.zeros((n_variables + 1, n_variables + 1))
        upper_indices = np.triu_indices(n_variables + 1)
        products[upper_indices] = products.T[upper_indices] = [
            total or 0.0 for total in sums
        ]
        n = round(products[0, 0])
        means = products[0, 1:] / max(n, 1)
        second_moments = products[1:, 1:] / max(n, 1)
        covariance = second_moments - np.outer(means, means)
        has_variance = np.diag(covariance) > SINGULARITY_THRESHOLD * np.diag(
            second_moments
        )
        return cls(
            n, means, np.where(np.outer(has_variance, has_variance), covariance, 0.0)
        )

    @classmethod
    def of(cls, df: DataFrame, centres: Mapping[str, float]) -> Moments:
        """Compute the moments of columns relative to their centres. The columns must have no missing values."""
        return cls.from_sums(
            df.selectExpr(cross_product_sums(centre_columns(centres))).first()[0],
            len(centres),
        )

    def correlation(self, i: int, j: int) -> float | None:
        """Return the Pearson correlation of two variables, or None if either is constant."""
        scale = np.sqrt(self.covariance[i, i]) * np.sqrt(self.covariance[j, j])
        return float(np.clip(self.covariance[i, j] / scale, -1, 1)) if scale else None

    def inverse(self, indices: Sequence[int]) -> np.ndarray | None:
        """Return the inverse covariance matrix of the selected variables, or None if any are constant or collinear.

        The singularity check uses the correlation matrix, so it is scale-invariant.
        """
        covariance = self.covariance[np.ix_(indices, indices)]
        stddevs = np.sqrt(np.diag(covariance))
        if self.n <= len(indices) or not stddevs.all():
            return None
        scales = np.outer(stddevs, stddevs)
        if (np.linalg.eigvalsh(covariance / scales) < SINGULARITY_THRESHOLD).any():
            return None
        return np.linalg.inv(covariance / scales) / scales
