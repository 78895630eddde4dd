"""Tests for suggesting a cleaning spec and comparing the output of two specs."""

from itertools import product

from tablewash import CleaningSpec, suggest_spec
from tablewash.plans.audit import compare_specs
from tests.helpers import assert_rows_equal, make_df


def test_suggest_spec_does_not_limit_sentinel_count(spark):
    sentinels = [
        "skipped " + "".join(letters)
        for letters in product("abcdefghij", "klmnopqrstuv")
    ]
    rows = (
        [(str(n), str(2 * n)) for n in range(2, 3_000)]
        + list(zip(sentinels, sentinels))
        + [("one column only", "4")]
    )
    spec = suggest_spec(make_df(spark, "a string, b string", rows), ["a", "b"])
    assert spec.measures == ("a", "b")
    assert set(spec.sentinels) == {*CleaningSpec().sentinels, *sentinels}


def test_compare_specs_reports_cell_level_differences(spark, tmp_path):
    rows = [
        (1, "1", "y", "unknown", "p"),
        (2, "2", "no", "a", "q"),
        (3, "90", "no", "a", "r"),
        (4, "2", "no", "a", ""),
    ]
    raw_df = make_df(
        spark, "id long, x string, flag string, c string, extra string", rows
    )
    manual_spec = CleaningSpec(["x"], ["flag"], ["c", "extra"])
    suggested_spec = CleaningSpec(
        ["x"], ["flag"], ["c"], ["extra"], {"x": (0, 9)}, sentinels=["unknown"]
    )
    actual = compare_specs(raw_df, manual_spec, suggested_spec, "id", str(tmp_path))
    assert_rows_equal(
        actual, [("x", 1, 4, 2), ("flag", 0, 4, 2), ("c", 1, 4, 2), ("extra", 4, 4, 2)]
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path)), [(1, 1.0, 0, "a"), (2, 2.0, 0, "a")]
    )


def test_compare_specs_does_not_broadcast_either_side(
    spark, tmp_path, monkeypatch, capsys
):
    raw_df = spark.range(50).selectExpr("id", "string(id % 7) AS x")
    original_collect = type(raw_df).collect

    def collect_and_explain(df):
        rows = original_collect(df)
        df.explain()
        return rows

    monkeypatch.setattr(type(raw_df), "collect", collect_and_explain)
    actual = compare_specs(
        raw_df, CleaningSpec(["x"]), CleaningSpec(["x"]), "id", str(tmp_path)
    )
    [comparison_plan] = [
        plan
        for plan in capsys.readouterr().out.split("== Physical Plan ==")
        if "zip_with" in plan
    ]
    assert "Broadcast" not in comparison_plan
    assert_rows_equal(actual, [("x", 0, 7, 7)])
