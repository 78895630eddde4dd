"""Scalar cleaning rules as ``Column -> Column`` functions.

None of them raises on invalid input, even in ANSI mode: unparseable values become null.
"""

from __future__ import annotations

import sys
from collections.abc import Collection, Mapping
from functools import lru_cache
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewash.functions.tokens import WHITESPACE

# Matches a decimal number or infinity. Spark's cast would also accept 'NaN', '1d', '1f' and '0x1p3'.
NUMBER_PATTERN = (
    r"(?i)[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:e[+-]?[0-9]+)?|inf(?:inity)?)"
)
_PLAIN_NUMBER = r"^[0-9]++\.?+[0-9]*+\z"


def to_text(cell: Column) -> Column:
    """Cast to string, preserving nulls."""
    return cell.cast("string")


def strip(cell: Column) -> Column:
    """Strip all leading and trailing whitespace; Spark's ``trim`` removes plain spaces only.

    Trimming by a character set is slow, so it is skipped for strings that start and end with printable ASCII.
    """
    is_trimmed = cell.between("!", "~") & F.substring(cell, -1, 1).between("!", "~")
    return F.when(is_trimmed, cell).otherwise(F.btrim(cell, F.lit(WHITESPACE)))


def lower(cell: Column) -> Column:
    """Convert to lowercase using Unicode rules."""
    return F.lower(cell)


def normalized(cell: Column) -> Column:
    """Strip and lowercase to the canonical form used to compare flags, categories and sentinels."""
    return lower(strip(cell))


def to_numeric(cell: Column) -> Column:
    """Trim and parse a decimal string as a double. Invalid input becomes null, never NaN, and -0.0 becomes 0.0.

    Most values are plain numbers, which take a fast path that casts without trimming.
    """
    numeric_text = F.regexp_substr(
        F.btrim(cell, F.lit(WHITESPACE)), F.lit(rf"^{NUMBER_PATTERN}\z")
    )
    return (
        F.when(cell.rlike(_PLAIN_NUMBER), cell).otherwise(numeric_text).cast("double")
        + 0.0
    )


def nan_to_null(number: Column) -> Column:
    """Cast a numeric column to double, normalizing NaN to null and -0.0 to 0.0."""
    return F.nanvl(number.cast("double"), F.lit(None)) + 0.0


def to_nullable_int(cell: Column) -> Column:
    """Cast to a 64-bit integer, returning null if the cast fails."""
    return cell.try_cast("long")


def is_token(cell: Column, tokens: Collection[str]) -> Column:
    """Return whether the value exactly matches one of the tokens."""
    return cell.isin(*_literals(*tokens)) if tokens else F.lit(False)


@lru_cache
def _literals(*values: str) -> list[Column]:
    return [F.lit(value) for value in values]


def null_unless(cell: Column, condition: Column) -> Column:
    """Return the value if it satisfies the condition, otherwise null."""
    # Spark's subexpression elimination applies only if ``cell`` occurs twice in the condition itself.
    return F.when(cell.isNotNull() & condition, cell)


def null_tokens(cell: Column, tokens: Collection[str]) -> Column:
    """Replace the value with null if it exactly matches one of the tokens."""
    return null_unless(cell, ~is_token(cell, tokens)) if tokens else cell


def null_token(cell: Column, token: str) -> Column:
    """Replace the value with null if it exactly matches the token."""
    return null_tokens(cell, [token])


def map_values(cell: Column, mapping: Mapping[Any, Any]) -> Column:
    """Recode values using a small mapping. Unmapped values become null."""
    if not mapping:
        return F.lit(None)
    entries = [F.lit(part) for entry in mapping.items() for part in entry]
    return F.try_element_at(F.create_map(*entries), cell)


def is_out_of_range(number: Column, low: float, high: float) -> Column:
    """Return whether the number is outside the inclusive range. Null and NaN return false."""
    return F.coalesce(~nan_to_null(number).between(low, high), F.lit(False))


def keep_in_range(number: Column, low: float, high: float) -> Column:
    """Return the number if it is within the inclusive range, otherwise null. Values are not clipped."""
    return F.when(number.between(low, high), number)


def finite_or_null(number: Column) -> Column:
    """Replace infinite and NaN values with null."""
    return keep_in_range(number, -sys.float_info.max, sys.float_info.max)


def isolate_codegen(cell: Column) -> Column:
    """Repeat an expression so that Spark generates a separate method for it. The value is unchanged.

    With all rules inlined, a wide projection becomes one huge method that the JVM JIT-compiles late or never.
    """
    return F.greatest(cell, cell)
