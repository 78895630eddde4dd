"""Test the side outputs that jobs write in addition to their returned result."""

import json

import pyarrow.parquet as pq

from tablewash.jobs import cleaning, imputation, versions
from tablewash.plans.revising import RevisedTable
from tests import plain
from tests.helpers import assert_rows_equal, read_records


def test_clean_survey_reports_fill_values_and_row_counts(spark, odd_data, tmp_path):
    forms = read_records(odd_data, "survey_raw")
    cleaning.clean_survey(spark, odd_data, str(tmp_path))
    report = json.loads((tmp_path / "report.json").read_text())
    assert report["fill_values"] == plain.fills([plain.masked(form) for form in forms])

    parts = (
        plain.parse_csv_records(part.read_bytes().decode())
        for part in tmp_path.glob("clean/part-*")
    )
    written = [tuple(fields) for _, *records in parts for fields in records]
    assert (
        report["rows_before"] - report["duplicates_before"]
        == report["rows_after"]
        == len(plain.clean(forms))
    )
    assert (len(written), len(written) - len(set(written))) == (
        report["rows_after"],
        report["duplicates_after"],
    )


def test_bad_forms_are_quarantined_unchanged_and_valid_forms_cleaned(
    spark, odd_data, tmp_path
):
    forms = read_records(odd_data, "survey_raw")
    bad_forms = [
        form for form in forms if plain.get_answers(plain.masked(form)).count(None) >= 9
    ]
    cleaned_forms = plain.clean(form for form in forms if form not in bad_forms)
    cleaning.quarantine_bad_forms(spark, odd_data, str(tmp_path))

    def read_output(name: str) -> list:
        return [row.values() for row in pq.read_table(tmp_path / name).to_pylist()]

    assert bad_forms
    assert_rows_equal(read_output("quarantine"), [form.values() for form in bad_forms])
    assert_rows_equal(
        read_output("clean"),
        [(form["row_id"], *plain.get_answers(form)) for form in cleaned_forms],
        tolerance=0,
    )


def test_repair_log_has_one_row_per_missing_value(spark, odd_data, tmp_path):
    imputation.cell_repair_log(spark, odd_data, str(tmp_path))
    n_missing = sum(
        plain.get_answers(plain.masked(form)).count(None)
        for form in read_records(odd_data, "survey_raw")
    )
    assert pq.read_table(tmp_path / "repair_log").num_rows == n_missing


def test_every_invalid_revision_is_quarantined_once(spark, odd_data, tmp_path):
    versions.merge_revisions(spark, odd_data, str(tmp_path))
    invalid_ids = {
        (row["revision_id"],)
        for row in read_records(odd_data, "survey_revisions")
        if not plain.is_valid(row)
    }
    assert_rows_equal(
        RevisedTable(spark, str(tmp_path / "survey"), "row_id")
        .quarantine()
        .select("revision_id"),
        invalid_ids,
    )
