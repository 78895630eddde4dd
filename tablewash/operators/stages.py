"""Row-level cleaning stages, compiled from a ``CleaningSpec``.

* *loaded*: reader tokens are replaced with null.
* *typed*: measures are cast to doubles, flags to integers and categories to trimmed lowercase strings;
  sentinels and unparseable values become null.
* *masked*: measures outside their valid range also become null.

Each stage takes the raw DataFrame, batch or streaming, and applies a single projection.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tablewash.frames import (
    CACHED_EXPRESSIONS,
    unpivot_columns,
    col,
    cols,
    quoted,
    require_columns,
    string_columns,
    union_all,
)
from tablewash.functions.formulas import double
from tablewash.functions.scalar import (
    NUMBER_PATTERN,
    isolate_codegen,
    is_token,
    null_unless,
    keep_in_range,
    map_values,
    nan_to_null,
    normalized,
    null_tokens,
    to_nullable_int,
    to_numeric,
    to_text,
)
from tablewash.spec import CATEGORY, FLAG, MEASURE, CleaningSpec

LOADED = "loaded"
TYPED = "typed"
MASKED = "masked"


def _filter_numeric_tokens(tokens: Iterable[str]) -> list[str]:
    return [token for token in tokens if re.fullmatch(NUMBER_PATTERN, token.strip())]


def cast_cell(text: Column, role: str, spec: CleaningSpec) -> Column:
    """Cast a raw string to the type for its role.

    Values are only checked against tokens that would otherwise parse successfully for the role, such
    as '-99' for a measure. All other tokens become null anyway.
    """
    if role == MEASURE:
        tokens = _filter_numeric_tokens(spec.reader_tokens)
        sentinels = _filter_numeric_tokens(spec.sentinels)
        if tokens or sentinels:
            return F.when(
                ~is_token(text, tokens) & ~is_token(normalized(text), sentinels),
                to_numeric(text),
            )
        return to_numeric(text)
    if role == FLAG:
        flag_mapping = {
            label: code
            for label, code in spec.flag_values.items()
            if label not in spec.sentinels
        }
        tokens = [
            token
            for token in spec.reader_tokens
            if token.strip().lower() in flag_mapping
        ]
        return to_nullable_int(
            map_values(normalized(null_tokens(text, tokens)), flag_mapping)
        )
    label = normalized(text)
    tokens = [
        token
        for token in spec.reader_tokens
        if token.strip().lower() not in spec.sentinels
    ]
    return null_unless(
        label, ~is_token(label, spec.sentinels) & ~is_token(text, tokens)
    )


def _staged_cell(
    cell: Column, is_numeric: bool, name: str, spec: CleaningSpec, stage: str
) -> Column:
    if stage == LOADED:
        return null_tokens(cell, spec.reader_tokens)
    role = spec.roles[name]
    value = (
        nan_to_null(cell)
        if is_numeric and role == MEASURE
        else cast_cell(to_text(cell), role, spec)
    )
    if stage == MASKED and name in spec.ranges:
        return keep_in_range(value, *spec.ranges[name])
    # Range and category rules already repeat their expensive subexpression, so they don't need isolate_codegen.
    return value if role == CATEGORY else isolate_codegen(value)


@lru_cache(maxsize=CACHED_EXPRESSIONS)
def _staged_column(
    is_numeric: bool, name: str, spec: CleaningSpec, stage: str
) -> Column:
    return _staged_cell(col(name), is_numeric, name, spec, stage)


def _is_numeric(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, NumericType)


def build_stage_columns(
    raw_df: DataFrame, spec: CleaningSpec, stage: str
) -> dict[str, Column]:
    """Build the expression for each declared column at the given stage."""
    require_columns(raw_df, spec.columns)
    target_columns = set(string_columns(raw_df) if stage == LOADED else spec.columns)
    return {
        name: (
            _staged_column(_is_numeric(raw_df, name), name, spec, stage)
            if name in target_columns
            else col(name)
        )
        for name in spec.columns
    }


def nullify_reader_tokens(raw_df: DataFrame, spec: CleaningSpec) -> DataFrame:
    """Replace reader tokens with null in the declared columns."""
    return raw_df.withColumns(build_stage_columns(raw_df, spec, LOADED))


def cast_columns(raw_df: DataFrame, spec: CleaningSpec) -> DataFrame:
    """Cast the declared columns to their target types."""
    return raw_df.withColumns(build_stage_columns(raw_df, spec, TYPED))


def masked(raw_df: DataFrame, spec: CleaningSpec) -> DataFrame:
    """Cast the declared columns and set out-of-range values to null. This is the last stage before imputation."""
    return raw_df.withColumns(build_stage_columns(raw_df, spec, MASKED))


def get_masked_cells(raw_df: DataFrame, spec: CleaningSpec, role: str) -> DataFrame:
    """Return the masked cells of one role's columns, as doubles for measures and as strings otherwise.

    The table is unpivoted first, so the rules are compiled once for all columns that share a type
    and a range. This keeps the query plan small for tables with hundreds of columns.
    """
    column_groups = defaultdict(list)
    for name in spec.columns_of(role):
        column_groups[raw_df.schema[name].dataType, spec.range_of(name)].append(name)

    def unpivot_and_mask(names: Sequence[str]) -> DataFrame:
        value = _staged_cell(
            F.col("value"), _is_numeric(raw_df, names[0]), names[0], spec, MASKED
        )
        return unpivot_columns(raw_df, names).withColumn("value", value)

    cells = (
        union_all(map(unpivot_and_mask, column_groups.values()))
        if column_groups
        else unpivot_columns(raw_df, [])
    )
    return cells.withColumn(
        "value", F.col("value").cast("double" if role == MEASURE else "string")
    )


def get_cell_states(
    raw_df: DataFrame, spec: CleaningSpec, id_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per declared cell, with ``id_columns``, ``column_name``, ``raw_value`` and validation flags.

    ``is_readable`` is true if the value is non-null after casting, and ``is_valid`` if it is non-null after masking.
    """
    require_columns(raw_df, spec.columns)
    raw_values = F.array(*map(to_text, cols(spec.columns)))
    typed_with_raw = cast_columns(
        raw_df.select(*cols((*id_columns, *spec.columns)), raw_values.alias("_raw")),
        spec,
    )

    def build_state(position: int, name: str) -> Column:
        value = quoted(name)
        is_valid = is_readable = f"{value} IS NOT NULL"
        if name in spec.ranges:
            low, high = map(double, spec.ranges[name])
            is_valid = f"{is_readable} AND {value} >= {low} AND {value} <= {high}"
        return F.expr(
            f"struct(_raw[{position}] AS raw_value, {is_readable} AS is_readable, {is_valid} AS is_valid)"
        )

    states = typed_with_raw.withColumns(
        {
            name: build_state(position, name)
            for position, name in enumerate(spec.columns)
        }
    )
    return unpivot_columns(states, spec.columns, id_columns).select(
        *cols(id_columns), "column_name", "value.*"
    )
