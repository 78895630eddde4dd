"""Row-wise expressions that combine multiple columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(terms: Iterable[Column]) -> Column:
    """Sum the terms as a balanced expression tree to avoid deep nesting when there are many."""
    terms = list(terms)
    if not terms:
        return F.lit(0)
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return total(terms[:middle]) + total(terms[middle:])


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true. Conditions must not be null."""
    return total(condition.cast("int") for condition in conditions).cast("long")


def serialize_row(columns: Iterable[Column]) -> Column:
    """Serialize column values into a single unambiguous, length-prefixed string.

    Null is encoded as ``N`` and any other value as ``<byte length>:<string value>``.
    """
    strings = (column.cast("string") for column in columns)
    fields = (
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in strings
    )
    return F.concat(*(F.coalesce(field, F.lit("N")) for field in fields))
