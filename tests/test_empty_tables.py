"""Test jobs on empty tables and on tables whose answer columns are all null."""

from datetime import datetime

from tablewash.jobs.catalog import all_jobs
from tablewash.parallel import run_concurrently
from tests.odd_tables import write_tables

# Reports with a fixed set of rows. All other jobs return no rows for empty input.
FIXED_ROW_COUNTS = {
    "approx_distinct_counts": 18,
    "category_associations": 36,
    "clean_with_suggested_spec": 120,
    "column_info": 18,
    "compare_with_target": 34,
    "dedup_report": 5,
    "describe_binary": 4,
    "describe_categorical": 10,
    "describe_numeric": 4,
    "duplicate_count": 1,
    "evaluate_class_model": 7,
    "exact_modes": 6,
    "explain_class_model": 16,
    "imputation_report": 17,
    "imputation_shift": 24,
    "infer_column_roles": 18,
    "inspect_raw_survey": 18,
    "learn_valid_ranges": 8,
    "measure_correlations": 28,
    "measure_histograms": 160,
    "medians": 8,
    "missing_reasons": 17,
    "null_counts": 18,
    "profile_wide_survey": 120,
    "publish_clean_version": 3,
    "shape": 1,
    "site_quality": 1,
    "stage_column_info": 68,
    "suggest_cleaning_spec": 138,
    "summarize_clean_survey": 17,
    "table_fingerprint": 1,
    "tune_class_model": 12,
}


def run_all(spark, data_dir: str, job_names) -> dict[str, list]:
    def make_task(name: str):
        def collect():
            try:
                return all_jobs()[name](spark, data_dir).collect()
            except Exception as error:
                error.add_note(f"in the job {name}")
                raise

        return collect

    return dict(zip(job_names, run_concurrently(spark, *map(make_task, job_names))))


def test_every_job_runs_on_empty_tables(spark, small_data, tmp_path):
    results = run_all(spark, write_tables(tmp_path, {}, like=small_data), all_jobs())
    assert {
        name: len(rows) for name, rows in results.items() if rows
    } == FIXED_ROW_COUNTS
    assert results["table_fingerprint"] == [(0, "0")]
    assert results["site_quality"] == [("all", None, None, 0, 0, 0, 0, None)]
    assert [row.is_new for row in sorted(results["publish_clean_version"])] == [
        True,
        False,
        False,
    ]
    assert all(
        row.first_cells == row.samples == [] for row in results["inspect_raw_survey"]
    )


def test_all_null_columns_stay_null(spark, small_data, tmp_path):
    day = datetime(2025, 3, 1)
    forms = [
        {"row_id": row_id, "received_at": day, "answered_at": day} for row_id in (3, 4)
    ]
    null_answers = (None,) * 17
    expected = {
        "clean_survey": [(3, *null_answers)],
        "impute_by_site": [(3, None, *null_answers), (4, None, *null_answers)],
        "stream_clean_forms": [(3, *null_answers, 0), (4, *null_answers, 0)],
        "impute_nearest_donor": [(3, None, None, None), (4, None, None, None)],
        "trace_removed_rows": [(4, 3, 2, "loaded")],
        "near_duplicate_clusters": [(3, 3, 2), (4, 3, 2)],
        "train_class_model": [(3, None, None)],
        "habit_segments": [(3, 1, 0.0)],
    }
    other_jobs = [
        "impute_chained",
        "class_profiles",
        "monthly_drift",
        "approx_distinct_counts",
    ]
    results = run_all(
        spark,
        write_tables(tmp_path, {"survey_raw": forms}, like=small_data),
        [*expected, *other_jobs],
    )
    assert {name: sorted(results[name]) for name in expected} == expected
    assert [row.value for row in results["impute_chained"]] == [None] * 16
    assert [(row.nobeyesdad, row.n, row.p50) for row in results["class_profiles"]] == [
        (None, 0, None)
    ] * 8
    assert [row[2:] for row in results["monthly_drift"]] == [(0, 1.0, None)] * 17
    assert [row[2:] for row in results["approx_distinct_counts"]] == [(0, 0)] * 36
