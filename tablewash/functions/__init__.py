"""Scalar column expressions for data cleaning, implemented with built-in Spark functions only."""

from tablewash.functions.scalar import (
    is_out_of_range,
    keep_in_range,
    lower,
    map_values,
    nan_to_null,
    normalized,
    null_token,
    null_tokens,
    strip,
    to_nullable_int,
    to_numeric,
    to_text,
)

__all__ = [
    "is_out_of_range",
    "keep_in_range",
    "lower",
    "map_values",
    "nan_to_null",
    "normalized",
    "null_token",
    "null_tokens",
    "strip",
    "to_nullable_int",
    "to_numeric",
    "to_text",
]
