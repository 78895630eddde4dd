"""Tests for rescaling values that are out of range because of a unit error."""

import math
import re

from tablewash import CleaningSpec
from tablewash.operators.units import rescale
from tests.helpers import assert_rows_equal, make_df


def test_rescale_shifts_decimal_point_exactly_without_per_cell_cast_failures(
    spark, capsys
):
    heights = [
        (1, 163.7),
        (1, 1.7),
        (1, math.inf),
        (1, None),
        (1, 1.637e7),
        (2, 1.637e-4),
        (3, 1.637e7),
        (4, 163.7),
    ]
    typed_df = make_df(spark, "site long, height double", heights)
    powers = [(1, "height", -2), (2, "height", 4), (3, "height", -7)]
    unit_errors_df = make_df(spark, "site long, column_name string, power int", powers)
    rescaled_df = rescale(
        typed_df,
        unit_errors_df,
        CleaningSpec(["height"], ranges={"height": (1.3, 2.2)}),
        ["site"],
        "n",
    )
    unchanged_rows = [
        (1, 1.7, 0),
        (1, math.inf, 0),
        (1, None, 0),
        (1, 1.637e7, 0),
        (4, 163.7, 0),
    ]
    assert_rows_equal(
        rescaled_df,
        [(1, 1.637, 1), (2, 1.637, 1), (3, 1.637, 1), *unchanged_rows],
        tolerance=0,
    )
    rescaled_df.explain()
    assert set(re.findall(r"try_cast\((\w+)", capsys.readouterr().out)) == {"concat"}
