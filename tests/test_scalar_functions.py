"""Tests for scalar functions on inputs where they differ from the Spark built-ins."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewash import functions
from tablewash.functions.tokens import WHITESPACE
from tests import plain
from tests.helpers import make_df


def apply(spark, function, values, dtype="string") -> list:
    df = make_df(spark, f"cell {dtype}", [(value,) for value in values])
    return [row[0] for row in df.select(function(F.col("cell"))).collect()]


def test_to_numeric_parses_padded_signed_and_infinite_values(spark):
    cases = {
        " 3.0 ": 3.0,
        "1e2": 100.0,
        "+.5": 0.5,
        "5.": 5.0,
        "\xa07\x1f": 7.0,
        "-inf": -math.inf,
        "1E999": math.inf,
    }
    assert apply(spark, functions.to_numeric, cases) == list(cases.values())


def test_to_numeric_returns_null_for_invalid_and_java_only_formats(spark):
    invalid_values = [
        None,
        "",
        ".",
        " NAN ",
        "1d",
        "1f",
        "0x1p3",
        "1_000",
        "1,5",
        "1e",
        "- 2",
        "1\x01",
        "２",
    ]
    assert apply(spark, functions.to_numeric, invalid_values) == [None] * len(
        invalid_values
    )


def test_to_numeric_normalizes_negative_zero(spark):
    assert [
        repr(zero) for zero in apply(spark, functions.to_numeric, ["-0", "-1e-999"])
    ] == ["0.0", "0.0"]


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.text("0123456789.+-eEinfINFdx_ \t\xa0", max_size=6), min_size=40, max_size=80
    )
)
def test_numeric_parsing_matches_python(spark, texts):
    assert apply(spark, functions.to_numeric, texts) == [
        plain.parse_number(text) for text in texts
    ]


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.text(WHITESPACE + "aZ!~\x7fÉİΣ\N{ZERO WIDTH SPACE}\N{SHRUG}", max_size=6),
        min_size=40,
        max_size=80,
    )
)
def test_text_normalization_matches_python(spark, texts):
    assert apply(spark, functions.normalized, texts) == [
        text.strip().lower() for text in texts
    ]


def test_null_token_requires_exact_match(spark):
    actual = apply(
        spark,
        lambda col: functions.null_token(col, "nan"),
        ["nan", "NaN", " nan", "nanny", None],
    )
    assert actual == [None, "NaN", " nan", "nanny", None]


def test_unmapped_values_become_null(spark):
    def recode(col):
        return functions.to_nullable_int(functions.map_values(col, {"yes": 1, "no": 0}))

    assert apply(spark, recode, ["yes", "no", "1", "true", None]) == [
        1,
        0,
        None,
        None,
        None,
    ]


def test_bounds_are_inclusive_and_missing_values_are_not_out_of_range(spark):
    ages = [4.99, 5.0, 120.0, 120.01, math.inf, math.nan, None]
    masked_ages = apply(
        spark, lambda age: functions.keep_in_range(age, 5, 120), ages, "double"
    )
    out_of_range_flags = apply(
        spark, lambda age: functions.is_out_of_range(age, 5, 120), ages, "double"
    )
    assert masked_ages == [None, 5.0, 120.0, None, None, None, None]
    assert out_of_range_flags == [True, False, False, True, True, False, False]
