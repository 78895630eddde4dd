"""Build Spark SQL expression strings from fitted model parameters.

Each Column API operator makes several JVM calls, so an expression with hundreds of terms
takes seconds to build that way. A SQL string needs only one call.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence


def double(number: float) -> str:
    """Format a number as a Spark SQL double literal without losing precision."""
    number = float(number)
    return f"({number!r}D)" if math.isfinite(number) else f"double('{number}')"


def weighted_sum(
    terms: Sequence[str], weights: Iterable[float], intercept: float = 0.0
) -> str:
    """Return SQL for an intercept plus the dot product of terms and weights, omitting zero-weight terms."""
    products = (
        f"{double(weight)} * {term}"
        for term, weight in zip(terms, weights, strict=True)
        if weight
    )
    return f"({' + '.join([double(intercept), *products])})"


def squared_distance(terms: Sequence[str], point: Iterable[float]) -> str:
    """Return SQL for the squared Euclidean distance between the terms and a fixed point."""
    diffs = (
        f"({term} - {double(coordinate)})"
        for term, coordinate in zip(terms, point, strict=True)
    )
    return f"({' + '.join(f'{diff} * {diff}' for diff in diffs)})"
