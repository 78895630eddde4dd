"""Test helpers for comparing results and reading tables without Spark."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tablewash.frames import create_local_df
from tablewash.sources.commits import CommitLog


def make_df(spark, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return create_local_df(spark, list(rows), schema)


def read_records(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        # Parquet statistics exclude NaN, so DuckDB would wrongly infer that a column has no NaNs.
        connection.execute("SET disabled_optimizers = 'statistics_propagation'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        (index, float(f"{value:.9g}"))
        for index, value in enumerate(row)
        if isinstance(value, float)
    ]


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right and type(left) is type(right)


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that rows match in any order, including duplicates. Only floats may differ, within ``tolerance``."""
    actual = sorted(
        map(tuple, actual.collect() if isinstance(actual, DataFrame) else actual),
        key=_sort_key,
    )
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        is_equal = len(actual_row) == len(expected_row) and all(
            _values_match(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        )
        assert is_equal, f"got {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def count_rows_read(spark, action: Callable[[], object]) -> int:
    """Run ``action`` and count the rows its Spark jobs read from files, including scratch tables."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    # In a long session, skipped stages are the first to be evicted from the status store.
    return sum(
        store.lastStageAttempt(stage).inputRecords()
        for stage in stages
        if tracker.getStageInfo(stage)
    )


class SimulatedCrash(Exception):
    """Raised to simulate a crash."""


@contextmanager
def stopping_before_commit(number: int, store: str = "") -> Iterator[None]:
    """Simulate a crash after a store writes its data but before it publishes the commit record."""
    original_publish = CommitLog.publish

    def crash_before_publish(log: CommitLog, commit_number: int, record: dict) -> None:
        if commit_number == number and log.folder.endswith(store):
            raise SimulatedCrash
        original_publish(log, commit_number, record)

    with mock.patch.object(CommitLog, "publish", crash_before_publish):
        yield


@contextmanager
def stopping_after_commit(number: int, store: str) -> Iterator[None]:
    """Simulate a crash after a store publishes the commit record but before it returns to the caller."""
    original_publish = CommitLog.publish

    def crash_after_publish(log: CommitLog, commit_number: int, record: dict) -> None:
        original_publish(log, commit_number, record)
        if commit_number == number and log.folder.endswith(store):
            raise SimulatedCrash

    with mock.patch.object(CommitLog, "publish", crash_after_publish):
        yield


@contextmanager
def session_settings(spark, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
