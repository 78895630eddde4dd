"""Tests for the individual cleaning steps and the end-to-end pipeline."""

import csv
import math

import pytest

import tablewash as tw
from tablewash import CleaningModel, CleaningSpec, functions
from tablewash.jobs.inputs import FORM_COLUMNS, SURVEY_SPEC
from tablewash.operators import stages
from tests.helpers import assert_rows_equal, make_df

# Synthetic forms. Form 2 duplicates 1 after normalization; 3 and 4 hold boundary values; 5 is out of
# range; 6 has only missing values, so its output equals the fill values; 8 duplicates 6 after imputation.
RAW_FORMS = """\
1,21,1.62,64,2, 3.0 ,2,0,1,yes,no,no,no,Female,Sometimes,no,Walking,Class_A,7
2,21.0,1.620,64,2,3,2,0,1, YES ,No,no,no, FEMALE ,sometimes,NO,walking,class_a,abc
3,5,1.3,30,1,1,1,0,0,no,yes,yes,no,Male,Always,Sometimes,Bike,Class_C,
4,120,2.2,200,3,3,3,5,3,yes,yes,no,yes,Male,no,Often,Car,Class_B,1.5
5,121,1.29,201,0,4,3.01,-1,inf,1,true,y,maybe,other,Sometimes,no,Bike,Class_B,x
6,invalid, NAN ,?,error,n/a,null,,NA, NAN ,?,,null, NAN ,?,ERROR, N/A , Invalid ,?
7,30,1.8,80,2.5,2,1.5,1,0.5,yes,no,no,no,female,Sometimes,no,Walking,Class_A,0
8,,,,,,,,,,,no,,,,,,,z
9,40,1.7,90,3,1,2.5,2,2,no,yes,no,no,MALE,Often,Sometimes,Bike,Class_B,9
"""
CLEAN_FORMS = [
    (
        1,
        21.0,
        1.62,
        64.0,
        2.0,
        3.0,
        2.0,
        0.0,
        1.0,
        1,
        0,
        0,
        0,
        "female",
        "sometimes",
        "no",
        "walking",
        "class_a",
    ),
    (
        3,
        5.0,
        1.3,
        30.0,
        1.0,
        1.0,
        1.0,
        0.0,
        0.0,
        0,
        1,
        1,
        0,
        "male",
        "always",
        "sometimes",
        "bike",
        "class_c",
    ),
    (
        4,
        120.0,
        2.2,
        200.0,
        3.0,
        3.0,
        3.0,
        5.0,
        3.0,
        1,
        1,
        0,
        1,
        "male",
        "no",
        "often",
        "car",
        "class_b",
    ),
    (
        5,
        25.5,
        1.66,
        72.0,
        2.25,
        2.5,
        2.0,
        0.5,
        1.0,
        1,
        0,
        0,
        0,
        "other",
        "sometimes",
        "no",
        "bike",
        "class_b",
    ),
    (
        6,
        25.5,
        1.66,
        72.0,
        2.25,
        2.5,
        2.0,
        0.5,
        1.0,
        1,
        0,
        0,
        0,
        "female",
        "sometimes",
        "no",
        "bike",
        "class_a",
    ),
    (
        7,
        30.0,
        1.8,
        80.0,
        2.5,
        2.0,
        1.5,
        1.0,
        0.5,
        1,
        0,
        0,
        0,
        "female",
        "sometimes",
        "no",
        "walking",
        "class_a",
    ),
    (
        9,
        40.0,
        1.7,
        90.0,
        3.0,
        1.0,
        2.5,
        2.0,
        2.0,
        0,
        1,
        0,
        0,
        "male",
        "often",
        "sometimes",
        "bike",
        "class_b",
    ),
]


@pytest.fixture
def raw_forms(spark):
    schema = ", ".join(["row_id long", *(f"{name} string" for name in FORM_COLUMNS)])
    return make_df(
        spark,
        schema,
        [
            (int(row_id), *cells)
            for row_id, *cells in csv.reader(RAW_FORMS.splitlines())
        ],
    )


def test_clean_to_csv_produces_expected_rows_and_report(raw_forms, tmp_path):
    cleaned_df, report = tw.clean_to_csv(
        raw_forms, SURVEY_SPEC, str(tmp_path), "row_id"
    )
    assert_rows_equal(cleaned_df, CLEAN_FORMS)
    assert_rows_equal([report.pop("fill_values").values()], [CLEAN_FORMS[4][1:]])
    assert report == {
        "rows_before": 9,
        "duplicates_before": 2,
        "rows_after": 7,
        "duplicates_after": 0,
        "n_cols": 17,
    }

    part_files = [
        list(csv.reader(part.read_text().splitlines()))
        for part in tmp_path.glob("part-*")
    ]
    assert all(header == list(SURVEY_SPEC.columns) for header, *_ in part_files)
    assert sum(len(lines) - 1 for lines in part_files) == 7


def test_result_is_independent_of_partitioning_and_order_column(raw_forms):
    assert_rows_equal(
        tw.clean(raw_forms.repartition(5).drop("row_id"), SURVEY_SPEC),
        [form[1:] for form in CLEAN_FORMS],
    )


def test_csv_with_capitalized_header_is_cleaned_in_file_order(spark, tmp_path):
    header = [name.capitalize() for name in FORM_COLUMNS]
    lines = [
        ",".join(header),
        *(line.split(",", 1)[1] for line in RAW_FORMS.splitlines()),
    ]
    (tmp_path / "forms.csv").write_text("\n".join(lines))
    raw_df = tw.read_csv(spark, str(tmp_path), order_as="place")
    cleaned_df = (
        tw.clean(raw_df, SURVEY_SPEC.spelled_like(raw_df.columns), "place")
        .orderBy("place")
        .drop("place")
    )
    assert cleaned_df.columns == header[:-1]
    indexed_rows = [
        (position, *row) for position, row in enumerate(cleaned_df.collect())
    ]
    assert_rows_equal(
        indexed_rows,
        [(position, *form[1:]) for position, form in enumerate(CLEAN_FORMS)],
    )


@pytest.mark.parametrize("absent", ["mixed_type_col", "age", "row_id"])
def test_missing_column_raises_before_any_spark_job(spark, raw_forms, absent):
    renamed_df = raw_forms.withColumnRenamed(absent, absent.upper())
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    last_job_id = max(get_job_ids(), default=None)
    with pytest.raises(ValueError, match=absent):
        tw.clean(renamed_df, SURVEY_SPEC, "row_id")
    assert max(get_job_ids(), default=None) == last_job_id


def test_undeclared_columns_pass_through_except_exact_null_tokens(spark):
    df = make_df(
        spark,
        "`a.b` string, `it's` string, n int",
        [("1", "error", 1), ("1", " Error", 1), (None, "NA", 1)],
    )
    assert_rows_equal(
        tw.clean(df, CleaningSpec(measures=["a.b"])),
        [(1.0, None, 1), (1.0, " Error", 1)],
    )


def test_supports_arbitrary_column_names(spark):
    df = make_df(
        spark,
        "value string, `a.b``c` string, `it's \\` string",
        [("1", "yes", "X"), (None, None, None)],
    )
    spec = CleaningSpec(measures=["value"], flags=["a.b`c"], categories=["it's \\"])
    assert_rows_equal(tw.clean(df, spec), [(1.0, 1, "x")])


def test_reader_tokens_match_before_stripping_and_sentinels_after(spark):
    cases = {
        "NA": None,
        "None": None,
        "": None,
        " N/A ": None,
        " NA ": "na",
        " ": "",
        "Errors": "errors",
    }
    df = make_df(spark, "text string, c string", [(text, text) for text in cases])
    assert_rows_equal(
        stages.cast_columns(df, CleaningSpec(categories=["c"])), cases.items()
    )


def test_supports_numeric_and_flag_like_null_tokens(spark):
    spec = CleaningSpec(
        measures=["x"], flags=["f"], reader_tokens=["-99", "No"], sentinels=["9999"]
    )
    df = make_df(
        spark, "x string, f string", [("-99", "No"), (" -99", "no"), (" 9999 ", "yes")]
    )
    assert_rows_equal(
        stages.cast_columns(df, spec), [(None, None), (-99.0, 0), (None, 1)]
    )


def test_individual_steps_can_be_chained(spark):
    df = make_df(
        spark,
        "x string, f string, c string, junk int",
        [(" 7", " YES ", " Red", 1), ("70", "1", " N/A", 2)],
    )
    transformed_df = (
        df.transform(tw.drop_columns, ["junk"])
        .transform(tw.parse_numbers, ["x"])
        .transform(tw.mask_out_of_range, {"x": (0, 10)})
        .transform(tw.encode_binary, ["f"])
        .transform(tw.normalize_text, ["c"])
    )
    assert_rows_equal(transformed_df, [(7.0, 1, "red"), (None, None, None)])
    assert_rows_equal(
        tw.as_categorical(transformed_df, ["f"]).select("f"), [("1",), (None,)]
    )
    assert_rows_equal(
        tw.transform_columns(df, ["c"], functions.lower).select("c"),
        [(" red",), (" n/a",)],
    )
    assert tw.select_role(
        df, CleaningSpec(["x"], ["f"], ["c"]), "flag", ["junk"]
    ).columns == ["junk", "f"]
    with pytest.raises(ValueError, match="JUNK"):
        tw.drop_columns(df, ["JUNK"])


def test_impute_median_interpolates_and_treats_nan_as_missing(spark):
    rows = [(0, 1.0, None), (1, 2.0, math.nan), (None, math.nan, None)]
    df = make_df(spark, "whole int, real double, blank double", rows)
    imputed_df = tw.impute_median(df, df.columns, "n_filled")
    assert_rows_equal(
        imputed_df, [(0.0, 1.0, None, 0), (1.0, 2.0, None, 0), (0.5, 1.5, None, 2)]
    )


def test_mode_tie_breaks_to_smallest_value_in_native_type(spark):
    df = make_df(
        spark,
        "n int, c string, f long",
        [(10, "b", 1), (9, "a", 0), (None, None, None)],
    )
    assert_rows_equal(
        tw.impute_mode(df, ["n", "c"]).drop("f"), [(10, "b"), (9, "a"), (9, "a")]
    )
    assert_rows_equal(tw.impute_binary(df, ["f"]).select("f"), [(1,), (0,), (0,)])


def test_nulls_are_equal_when_counting_duplicates(spark):
    df = make_df(
        spark,
        "c string, x double",
        [("a", None), ("a", None), ("a", math.nan), (None, 0.0), (None, -0.0)],
    )
    assert_rows_equal(tw.dedup_report(df), [(5, 3, 2, 2)])
    assert_rows_equal(tw.duplicate_count(df.limit(0)), [(0,)])


def test_summaries_include_all_null_columns(spark):
    df = make_df(spark, "f long, blank long", [(1, None), (0, None), (None, None)])
    assert_rows_equal(
        tw.describe_binary(df, ["f", "blank"]),
        [("f", 2, 2, "0", 1), ("blank", 0, 0, None, None)],
    )
    assert_rows_equal(tw.modes(df, ["blank"]), [("blank", None, None, 0)])


def test_model_save_load_round_trip(spark, raw_forms, tmp_path):
    model = CleaningModel.fit(raw_forms, SURVEY_SPEC)
    model.save(spark, str(tmp_path / "model.json"))
    assert CleaningModel.load(spark, str(tmp_path / "model.json")) == model


@pytest.mark.parametrize(
    "fields",
    [
        {"measures": ["a"], "drop": ["a"]},
        {"flags": ["a"], "ranges": {"a": (0, 1)}},
        {"measures": ["a"], "ranges": {"a": (2, 1)}},
        {"categories": ["a"], "sentinels": ["N/A"]},
    ],
)
def test_inconsistent_spec_is_rejected(fields):
    with pytest.raises(ValueError):
        CleaningSpec(**fields)
