"""Tests for table fingerprints, version publishing, and merging revisions into stored tables."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tablewash import CleaningSpec, VersionStore, file_manifest, table_fingerprint
from tablewash.jobs import versions
from tablewash.jobs.inputs import ANSWER_COLUMNS
from tablewash.plans.revising import CleanStore, RevisedTable, RowHistory
from tablewash.sources.commits import CommitLog
from tablewash.sources.incremental import IncrementalTable
from tablewash.sources.scratch import materialize
from tablewash.sources.versions import PublishResult
from tests import plain
from tests.helpers import (
    SimulatedCrash,
    assert_rows_equal,
    make_df,
    read_records,
    count_rows_read,
    session_settings,
    stopping_before_commit,
)

REVISION_SCHEMA = (
    "revision_id long, id long, change_kind string, revised_at timestamp_ntz, x string"
)


def day(day_of_month: int) -> datetime:
    return datetime(2024, 1, day_of_month)


def test_fingerprint_depends_on_content_but_not_row_order(spark):
    def compute_fingerprint(*rows: tuple) -> str:
        return (
            table_fingerprint(make_df(spark, "a string, b string", rows))
            .first()
            .fingerprint
        )

    assert compute_fingerprint() == "0"
    assert compute_fingerprint(("a", None), ("b", "c")) == compute_fingerprint(
        ("b", "c"), ("a", None)
    )
    tables = [
        [("a", None)],
        [(None, "a")],
        [("a", "N")],
        [("a", "")],
        [("", "a")],
        [("a", None)] * 3,
    ]
    assert len({compute_fingerprint(*rows) for rows in tables}) == len(tables)


def test_publish_clean_version(spark, odd_data):
    forms = read_records(odd_data, "survey_raw")
    n_history = len(
        plain.clean(form for form in forms if form["received_at"].year < 2025)
    )
    n_all = len(plain.clean(forms))
    first, second, third = runs = sorted(
        versions.publish_clean_version(spark, odd_data).collect()
    )
    assert [run[:4] for run in runs] == [
        (1, 1, True, n_history),
        (2, 2, True, n_all),
        (3, 2, False, n_all),
    ]
    assert first.fingerprint != second.fingerprint == third.fingerprint


def test_interrupted_publish_is_not_visible_and_can_be_retried(spark, tmp_path):
    store = VersionStore(spark, str(tmp_path))
    old_rows = [(0.1 + 0.2, ""), (None, None)]
    new_rows = [(1e-7, "a\nb")]
    store.publish(make_df(spark, "x double, c string", old_rows))
    with stopping_before_commit(2), pytest.raises(SimulatedCrash):
        store.publish(make_df(spark, "x double, c string", new_rows))
    assert store.versions() == [1]

    assert store.publish(make_df(spark, "x double, c string", new_rows)).version == 2
    assert store.publish(make_df(spark, "x double, renamed string", new_rows)).is_new
    assert_rows_equal(store.read(1), old_rows, tolerance=0)
    assert_rows_equal(store.read(2), new_rows, tolerance=0)
    assert_rows_equal(
        store.manifest(1), file_manifest(spark, store.folder(1)).collect()
    )


def test_fingerprint_is_computed_during_write_without_extra_scan(spark, tmp_path):
    store = VersionStore(spark, str(tmp_path))
    n_rows = 1_000
    old_df, new_df = (
        materialize(spark.range(start, start + n_rows), "numbers") for start in (0, 1)
    )
    assert count_rows_read(spark, lambda: store.publish(old_df)) // n_rows == 1
    assert (
        count_rows_read(spark, lambda: store.publish(new_df, read_once=True)) // n_rows
        == 2
    )
    assert (
        count_rows_read(spark, lambda: store.publish(new_df, read_once=True)) // n_rows
        == 1
    )
    assert store.versions() == [1, 2]


def test_fingerprint_is_consistent_for_nulls_duplicates_and_empty_tables(
    spark, tmp_path
):
    store = VersionStore(spark, str(tmp_path))
    edge_case_rows = [
        (None, None),
        (None, None),
        (0.1 + 0.2, ""),
        (1e-7, "a\nb"),
        (1e-7, "a\nb"),
    ]
    for version, rows in enumerate([edge_case_rows, [], edge_case_rows[1:]], start=1):
        df = make_df(spark, "x double, c string", rows)
        fingerprint = table_fingerprint(df).first().fingerprint
        assert store.publish(df, read_once=True) == PublishResult(
            version, True, fingerprint
        )
        assert store.publish(df) == PublishResult(version, False, fingerprint)
        assert_rows_equal(store.read(version), rows, tolerance=0)


def test_commit_log_rejects_duplicate_commit_number(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    log.publish(1, {"by": "first"})
    with pytest.raises(FileExistsError):
        log.publish(1, {"by": "second"})
    assert (log.numbers(), log.read(1)) == ([1], {"by": "first"})


def test_incremental_table_applies_each_batch_once_across_compactions(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("k").agg(F.sum("n").alias("n"))

    table = IncrementalTable(spark, str(tmp_path), sum_by_key, max_parts=2)
    for batch_id in (0, 1, 1, 3, 0, 4):
        table.add(
            make_df(spark, "k string, n long", [("all", 1), (str(batch_id % 2), 10)]),
            batch_id,
        )
    assert_rows_equal(table.read(), [("all", 4), ("0", 20), ("1", 20)])
    with pytest.raises(ValueError, match="cannot follow"):
        table.add(table.read(), 2)


def test_stale_upsert_does_not_restore_deleted_row(spark, tmp_path):
    table = RevisedTable(spark, str(tmp_path), "id")
    table.create(make_df(spark, "id long, x string", [(1, "a"), (2, "b")]))
    first_df = make_df(
        spark,
        REVISION_SCHEMA,
        [(10, 1, "delete", day(5), None), (11, 3, "upsert", day(1), "c")],
    )
    late_df = make_df(
        spark,
        REVISION_SCHEMA,
        [(12, 1, "upsert", day(4), "z"), (13, 2, "upsert", None, "z")],
    )
    for batch_df in (first_df, late_df, late_df):
        table.merge(batch_df)
    assert_rows_equal(table.read(), [(2, "b", None), (3, "c", 11)])
    assert_rows_equal(
        table.quarantine().select("revision_id", "reason"), [(13, "no_revision_time")]
    )


def test_refresh_atomically_updates_fill_values_and_restores_former_duplicates(
    spark, tmp_path
):
    store = CleanStore(spark, str(tmp_path), CleaningSpec(measures=["x"]), "id")
    store.build(
        make_df(spark, "id long, x string", [(1, "1"), (2, " 1.0"), (3, "?"), (4, "8")])
    )
    initial_rows = [(1, 1.0), (4, 8.0)]
    revisions_df = make_df(spark, REVISION_SCHEMA, [(10, 1, "delete", day(1), None)])

    with stopping_before_commit(1, "clean"), pytest.raises(SimulatedCrash):
        store.refresh(revisions_df)
    assert_rows_equal(store.read(), initial_rows)

    assert store.refresh(revisions_df) == {"x": {"old": 1.0, "new": 4.5}}
    assert store.refresh(revisions_df) == {"x": {"old": 4.5, "new": 4.5}}
    assert_rows_equal(store.read(), [(2, 1.0), (3, 4.5), (4, 8.0)])


def test_refresh_clean_survey(spark, odd_data):
    revised_forms = plain.merge_revisions(
        read_records(odd_data, "survey_raw"), read_records(odd_data, "survey_revisions")
    )
    expected = [
        (form["row_id"], *plain.get_answers(form))
        for form in plain.clean(revised_forms)
    ]
    assert_rows_equal(
        versions.refresh_clean_survey(spark, odd_data), expected, tolerance=0
    )


def test_diff_versions(spark, odd_data):
    old_forms = {form["row_id"]: form for form in read_records(odd_data, "survey_raw")}
    new_forms = {
        form["row_id"]: form
        for form in plain.merge_revisions(
            old_forms.values(), read_records(odd_data, "survey_revisions")
        )
    }
    expected = [
        (row_id, "added", None, None) for row_id in new_forms.keys() - old_forms.keys()
    ]
    expected += [
        (row_id, "removed", None, None)
        for row_id in old_forms.keys() - new_forms.keys()
    ]
    for row_id in old_forms.keys() & new_forms.keys():
        if changed_columns := [
            name
            for name in ANSWER_COLUMNS
            if old_forms[row_id][name] != new_forms[row_id][name]
        ]:
            is_cosmetic = plain.get_answers(
                plain.masked(old_forms[row_id])
            ) == plain.get_answers(plain.masked(new_forms[row_id]))
            expected.append((row_id, "changed", changed_columns, is_cosmetic))
    assert {row[3] for row in expected} == {None, True, False}
    assert_rows_equal(versions.diff_versions(spark, odd_data), expected)


def test_compaction_preserves_tombstones_and_revision_timestamps(spark, tmp_path):
    table = RevisedTable(spark, str(tmp_path), "id", compact_every=2)
    table.create(
        make_df(
            spark,
            "id long, x string",
            [(1, "one"), (2, "two"), (3, "three"), (4, "four")],
        )
    )
    table.merge(make_df(spark, REVISION_SCHEMA, [(10, 1, "delete", day(5), None)]))
    table.merge(make_df(spark, REVISION_SCHEMA, [(11, 2, "upsert", day(5), "newer")]))
    assert IncrementalTable(spark, str(tmp_path / "revisions")).read().isEmpty()

    table.merge(
        make_df(
            spark,
            REVISION_SCHEMA,
            [(20 + key, key, "upsert", day(4), "late") for key in (1, 2, 3)],
        )
    )
    expected = [(2, "newer", 11), (3, "late", 23), (4, "four", None)]
    assert_rows_equal(table.read(), expected)
    table.compact()
    assert_rows_equal(table.read(), expected)


def test_form_history_matches_applying_revisions_in_order(spark, odd_data):
    def get_tracked_values(row: dict) -> tuple:
        return row["site_id"], *plain.get_answers(row)

    forms = read_records(odd_data, "survey_raw")
    current_versions = {
        form["row_id"]: [form["row_id"], 1, None, None, None, *get_tracked_values(form)]
        for form in forms
    }
    expected = list(current_versions.values())
    valid_revisions = filter(plain.is_valid, read_records(odd_data, "survey_revisions"))
    for revision in sorted(
        valid_revisions,
        key=lambda revision: (revision["revised_at"], revision["revision_id"]),
    ):
        key, is_upsert = revision["row_id"], revision["change_kind"] == "upsert"
        if (
            is_upsert
            and key in current_versions
            and tuple(current_versions[key][5:]) == get_tracked_values(revision)
        ):
            continue
        if key in current_versions:
            current_versions.pop(key)[4] = revision["revised_at"]
        if is_upsert:
            version_number = 1 + sum(version[0] == key for version in expected)
            current_versions[key] = [
                key,
                version_number,
                revision["revision_id"],
                revision["revised_at"],
                None,
                *get_tracked_values(revision),
            ]
            expected.append(current_versions[key])
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_rows_equal(versions.form_history(spark, odd_data), expected)


def test_retrying_interrupted_history_batch_is_idempotent(spark, tmp_path):
    history = RowHistory(spark, str(tmp_path), "id")
    history.create(make_df(spark, "id long, x string", [(1, "a"), (2, "b")]))
    batch_df = make_df(
        spark,
        REVISION_SCHEMA,
        [(10, 1, "upsert", day(2), "A"), (11, 3, "delete", day(2), None)],
    )
    with stopping_before_commit(0, "versions"), pytest.raises(SimulatedCrash):
        history.add(batch_df)
    for _ in range(2):
        history.add(batch_df)
    expected = [
        (1, 1, None, None, day(2), "a"),
        (1, 2, 10, day(2), None, "A"),
        (2, 1, None, None, None, "b"),
    ]
    assert_rows_equal(history.read(), expected)
