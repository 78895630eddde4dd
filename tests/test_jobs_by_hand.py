"""Reports on tiny tables, against figures worked out by hand. Each has a planted fault and a case that is none."""

import hashlib
import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from tablewash.jobs import analysis, cleaning, files, imputation, profiles, quality
from tablewash.jobs.inputs import VALID_RANGES, SURVEY_SPEC
from tests.helpers import assert_rows_equal
from tests.odd_tables import write_tables

JANUARY = datetime(2024, 1, 9)
FEBRUARY = datetime(2024, 2, 9)
VALID_FORM = (
    {name: str(low) for name, (low, _) in VALID_RANGES.items()}
    | dict.fromkeys(SURVEY_SPEC.flags, "no")
    | dict.fromkeys(SURVEY_SPEC.categories, "a")
    | {"site_id": 1, "answered_at": JANUARY, "received_at": FEBRUARY}
)


def make_forms(**columns: list) -> list[dict]:
    """Tidy forms, numbered from 0, that differ in the given columns."""
    rows = enumerate(zip(*columns.values(), strict=True))
    return [
        VALID_FORM | {"row_id": row_id} | dict(zip(columns, cells))
        for row_id, cells in rows
    ]


def unit_errors(run):
    centimetres = ["163", "170.5", "181", "158", "190", "1.7"]
    one_form_ten_times = ["828.47"] * 10
    raw = make_forms(
        site_id=[1] * 6 + [2] * 10,
        height=centimetres + ["1.7"] * 10,
        age=["20"] * 6 + one_form_ten_times,
    )
    assert_rows_equal(
        run(quality.unit_errors, survey_raw=raw),
        [(1, date(2024, 1, 1), "height", 6, -2, 0.01, 5, 5)],
    )


def repair_unit_errors(run):
    heights = ["163.7", "170", "181", "158", "220", "1.637", "9", "175", "175"]
    raw = make_forms(
        height=heights,
        site_id=[1] * 8 + [None],
        answered_at=[JANUARY] * 7 + [FEBRUARY, JANUARY],
    )
    repaired = run(cleaning.repair_unit_errors, survey_raw=raw).select(
        "row_id", "height", "n_rescaled"
    )
    assert_rows_equal(
        repaired,
        [
            (0, 1.637, 1),
            (1, 1.7, 1),
            (2, 1.81, 1),
            (3, 1.58, 1),
            (4, 2.2, 1),
            (6, 1.6685, 0),
        ],
    )


def unasked_questions(run):
    raw = make_forms(
        site_id=[1] * 200 + [2] * 20 + [3] * 20,
        height=["1.7"] * 200 + ["170"] * 20 + [None, " ? "] * 10,
    )
    found = run(quality.unasked_questions, survey_raw=raw)
    assert_rows_equal(found.drop("chance"), [(3, "height", 20, 0, 220.5 / 221)])


def _make_two_by_two_forms() -> list[dict]:
    """Smokers are 3 of class a and 1 of class b, the others 1 and 3. The last form is a copy."""
    return make_forms(
        age=[*map(str, range(20, 28)), "27"],
        smoke=["yes"] * 4 + ["no"] * 5,
        nobeyesdad=list("aaababbbb"),
    )


def category_associations(run):
    found = run(
        analysis.category_associations, survey_raw=_make_two_by_two_forms()
    ).filter("dof IS NOT NULL")
    assert_rows_equal(found, [("smoke", "nobeyesdad", 8, 1, 2.0, 0.5)])


def class_crosstabs(run):
    found = run(analysis.class_crosstabs, survey_raw=_make_two_by_two_forms()).filter(
        "value = '1' OR column_name = 'gender'"
    )
    lifted = [("smoke", "1", "a", 3, 0.75, 1.5), ("smoke", "1", "b", 1, 0.25, 0.5)]
    assert_rows_equal(
        found,
        [*lifted, ("gender", "a", "a", 4, 0.5, 1.0), ("gender", "a", "b", 4, 0.5, 1.0)],
    )


def monthly_drift(run):
    raw = make_forms(
        answered_at=[JANUARY] * 3 + [FEBRUARY] * 2 + [None],
        age=["20", "21", "22", "70", "?", "99"],
    )
    found = run(analysis.monthly_drift, survey_raw=raw).filter(
        "column_name IN ('age', 'gender')"
    )
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    drifting = [(january, "age", 3, 0.0, 0.25), (february, "age", 1, 0.5, 0.75)]
    assert_rows_equal(
        found,
        [
            *drifting,
            (january, "gender", 3, 0.0, 0.0),
            (february, "gender", 2, 0.0, 0.0),
        ],
    )


def measure_histograms(run):
    raw = make_forms(faf=["0.25", "0.25", "1", "5", "6", None], gender=list("aabcde"))
    found = run(analysis.measure_histograms, survey_raw=raw).filter(
        "column_name = 'faf' AND n_clean > 0"
    )
    expected = [
        (1, 0.25, 0.5, 2, 1),
        (2, 0.5, 0.75, 0, 2),
        (4, 1.0, 1.25, 1, 1),
        (19, 4.75, 5.0, 1, 1),
    ]
    assert_rows_equal(found.drop("column_name"), expected)


def fence_outliers(run):
    raw = make_forms(
        age=list(map(str, [14, 20, 22, 24, 31, 29, 30, 31, 32, 33])),
        nobeyesdad=list("aaaaabbbbb"),
    )
    assert_rows_equal(
        run(quality.fence_outliers, survey_raw=raw),
        [(4, "age", 31.0, "above", 20.0, 24.0)],
    )


def compare_with_target(run):
    interviews = [
        {"row_id": row_id, "age": age}
        for row_id, age in [(0, 20), (1, 44), (2, 37), (2, math.nan), (9, 50)]
    ]
    found = run(
        imputation.compare_with_target,
        survey_raw=make_forms(age=["20", "40", "?"]),
        survey_target=interviews,
    )
    assert_rows_equal(
        found.filter("n > 0"), [("age", "kept", 2, 2.0), ("age", "filled", 1, 7.0)]
    )


def site_quality(run):
    raw = make_forms(site_id=[1, 2, 2], age=["20", "999", "?"])
    found = run(
        quality.site_quality,
        survey_raw=raw,
        survey_sites=[{"site_id": 1, "district": "north"}],
    )
    careful = (1, 1, 0, 0, 0.0)
    careless = (2, 0, 2, 1, 2 / 34)
    sites = [("site", "north", 1, *careful), ("site", "unknown", 2, *careless)]
    districts = [
        ("district", "north", None, *careful),
        ("district", "unknown", None, *careless),
    ]
    assert_rows_equal(
        found, [*sites, *districts, ("all", None, None, 3, 1, 2, 1, 2 / 51)]
    )


def impute_by_site(run):
    raw = make_forms(
        site_id=[1, 1, 1, 2, 3, None], age=["20", "30", "?", "80", None, None]
    )
    found = run(imputation.impute_by_site, survey_raw=raw).select("row_id", "age")
    assert_rows_equal(found, enumerate([20.0, 30.0, 25.0, 80.0, 30.0, 30.0]))


def verify_version_pointers(run):
    texts = enumerate([("same", "x"), ("edited", "y"), ("new", "x")])
    delivered = [
        {"file_id": n, "file_path": path, "csv_text": text, "delivered_at": JANUARY}
        for n, (path, text) in texts
    ]
    outs = [
        {"path": path, "md5": hashlib.md5(b"x").hexdigest().upper(), "size": 1}
        for path in ("same", "edited", "gone")
    ]
    pointers = [{"pointer_id": 7, "committed_at": JANUARY, "outs": outs}]
    found = run(
        files.verify_version_pointers, survey_files=delivered, version_pointers=pointers
    )
    faults = [
        ("edited", 1, 7, "changed"),
        ("new", 2, None, "untracked"),
        ("gone", None, 7, "missing"),
    ]
    assert_rows_equal(found, [("same", 0, 7, "ok"), *faults])


def clean_events(run):
    rows = enumerate(
        [(1, " Error", 10), (1, "error", 10), (2, "?", 301), (3, "NA", 300)]
    )
    events = [
        {"event_id": n, "user_id": user, "event_type": kind, "value": value}
        for n, (user, kind, value) in rows
    ]
    found = run(cleaning.clean_events, events=events).drop("ts")
    assert_rows_equal(
        found, [(0, 1, "error", 10.0), (2, 2, "error", 10.0), (3, 3, "na", 300.0)]
    )


def junk_tokens(run):
    found = run(
        quality.junk_tokens,
        survey_raw=make_forms(age=["70 KG", " 70 kg", "?", "999", "NA", "20"]),
    )
    assert_rows_equal(found, [("age", 1, "70 kg", 2, False), ("age", 2, "?", 1, True)])


def infer_column_roles(run):
    raw = make_forms(
        age=["1"] * 8 + ["x", "y", "?"],
        gender=["2"] * 9 + ["x", None],
        weight=[" YES"] * 11,
    )
    found = run(profiles.infer_column_roles, survey_raw=raw).filter(
        "column_name IN ('age', 'gender', 'weight', 'caec')"
    )
    misnamed = [
        ("age", 10, 8, 0, "mixed"),
        ("gender", 10, 9, 0, "measure"),
        ("weight", 11, 0, 11, "flag"),
    ]
    assert_rows_equal(found, [*misnamed, ("caec", 11, 0, 0, "category")])


def missing_reasons(run):
    raw = make_forms(age=["120", None, "NA", " N/A ", "121", "inf", "-1", "1,5"])
    found = run(quality.missing_reasons, survey_raw=raw).filter(
        "column_name IN ('age', 'tue')"
    )
    assert_rows_equal(found, [("age", 1, 2, 1, 3, 1), ("tue", 8, 0, 0, 0, 0)])


def spelling_variants(run):
    raw = make_forms(mtrans=["Bus", "Bus", "BUS\t", "buss", " ? "])
    found = (
        run(quality.spelling_variants, survey_raw=raw)
        .filter("column_name = 'mtrans'")
        .drop("column_name")
    )
    assert_rows_equal(found, [("bus", 3, 2, "Bus"), ("buss", 1, 1, "buss")])


CASES = (
    unit_errors,
    repair_unit_errors,
    unasked_questions,
    category_associations,
    class_crosstabs,
    monthly_drift,
    measure_histograms,
    fence_outliers,
    compare_with_target,
    site_quality,
    impute_by_site,
    verify_version_pointers,
    clean_events,
    junk_tokens,
    infer_column_roles,
    missing_reasons,
    spelling_variants,
)


@pytest.fixture(scope="module")
def finished_cases(spark, small_data, tmp_path_factory):
    """The cases side by side: on tiny tables a job's time goes into planning on one core."""
    folder = tmp_path_factory.mktemp("by-hand")

    def check(case) -> None:
        case(
            lambda job, **tables: job(
                spark, write_tables(folder / case.__name__, tables, like=small_data)
            )
        )

    with ThreadPoolExecutor(6) as pool:
        return {case: pool.submit(check, case) for case in CASES}


@pytest.mark.parametrize("case", CASES)
def test_job_gives_the_figures_worked_out_by_hand(finished_cases, case):
    finished_cases[case].result()
