"""Tests for ``clean_file``: output on edge-case records and the number of rows read."""

import json

import pytest

from tablewash import CleaningSpec, clean_file
from tests.helpers import assert_rows_equal, count_rows_read

SPEC = CleaningSpec(measures=["x"], categories=["c"])


def read_report_counts(output_dir) -> list[int]:
    report = json.loads((output_dir / "report.json").read_text())
    return [
        report[name]
        for name in ("rows_before", "duplicates_before", "rows_after", "n_cols")
    ]


def test_cleaned_rows_are_not_materialized_before_write(spark, tmp_path):
    n_records = 1_001
    source = tmp_path / "in.csv"
    target = tmp_path / "out"
    source.write_text("X,C\n" + "".join(f"{-n},a\n" for n in range(n_records)))
    assert (
        count_rows_read(
            spark, lambda: clean_file(spark, str(source), str(target), SPEC)
        )
        < 8 * n_records
    )
    assert read_report_counts(target) == [n_records, 0, n_records, 2]


def test_blank_short_and_duplicate_records_keep_first_occurrence_order(spark, tmp_path):
    # Synthetic records, intentionally dirty.
    (tmp_path / "in.csv").write_text('X,C\n9,b\n,\n2\n1, \n9,B\n2,a\nNA,a\n1,"A\n"\n')
    cleaned_df = clean_file(
        spark, str(tmp_path / "in.csv"), str(tmp_path / "out"), SPEC
    )
    assert_rows_equal(
        cleaned_df, [(1, 9.0, "b"), (2, 2.0, "a"), (3, 1.0, ""), (4, 1.0, "a")]
    )
    assert read_report_counts(tmp_path / "out") == [8, 4, 4, 2]


def test_header_only_file_returns_no_rows(spark, tmp_path):
    (tmp_path / "in.csv").write_text("X,C\n")
    assert_rows_equal(
        clean_file(spark, str(tmp_path / "in.csv"), str(tmp_path / "out"), SPEC), []
    )
    assert read_report_counts(tmp_path / "out") == [0, 0, 0, 2]


@pytest.mark.parametrize("source", ["in", "in/*.csv"])
def test_multiple_input_files_are_ordered_by_name(spark, tmp_path, source):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/1.csv").write_text("X,C\n3,a\n2,a\n1,a\n")
    (tmp_path / "in/2.csv").write_text("X,C\n1,a\n4,a\n")
    cleaned_df = clean_file(spark, str(tmp_path / source), str(tmp_path / "out"), SPEC)
    assert_rows_equal(cleaned_df.drop("C"), [(1, 3.0), (2, 2.0), (3, 1.0), (4, 4.0)])
