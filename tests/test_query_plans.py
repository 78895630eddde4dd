"""Tests for physical plan properties that affect performance at scale."""

import re
from unittest import mock

import pytest

from tablewash import CleaningSpec, clean, flag_duplicates
from tablewash.jobs import profiles
from tablewash.jobs.inputs import ANSWER_COLUMNS, SURVEY_SPEC, read_forms
from tablewash.operators import stages
from tablewash.parallel import run_concurrently
from tablewash.sources import scratch
from tablewash.sources.filesystem import exists
from tablewash.sources.tables import write_table
from tests.helpers import make_df

# The JVM does not JIT-compile methods above this bytecode size, which doubles type conversion time.
HUGE_METHOD_LIMIT = 8_000


@pytest.fixture
def explain(capsys):
    def get_plan(df, mode="simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan


def test_casting_and_masking_compile_to_single_projection(spark, small_data, explain):
    masked_df = stages.masked(
        read_forms(spark, small_data, *ANSWER_COLUMNS), SURVEY_SPEC
    )
    assert re.findall(r"Project|Exchange|Python", explain(masked_df)) == ["Project"]
    [max_method_size] = re.findall(
        r"maxMethodCodeSize:(\d+)", explain(masked_df, "codegen")
    )
    assert int(max_method_size) < HUGE_METHOD_LIMIT


def test_projections_and_filters_are_pushed_down(spark, small_data, explain):
    plan = explain(
        stages.masked(read_forms(spark, small_data), SURVEY_SPEC)
        .filter("site_id = 7")
        .select("age"),
        "formatted",
    )
    assert "EqualTo(site_id,7)" in plan
    assert "ReadSchema: struct<site_id:bigint,age:string>" in plan


def test_duplicates_are_partially_aggregated_before_shuffle(spark, small_data, explain):
    plan = explain(
        flag_duplicates(
            read_forms(spark, small_data, "row_id", *ANSWER_COLUMNS), "row_id"
        )
    )
    assert "partial_min" in plan
    assert "Window" not in plan


def test_window_group_limit_is_applied_before_shuffle(spark, small_data, explain):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        explain(profiles.review_sample(spark, small_data)),
    )


def test_job_count_does_not_grow_with_column_count(spark):
    def count_cleaning_jobs(width: int) -> int:
        spec = CleaningSpec(
            [f"m{i}" for i in range(width)], categories=[f"c{i}" for i in range(width)]
        )
        df = make_df(
            spark,
            ", ".join(f"{name} string" for name in spec.columns),
            [["1"] * 2 * width],
        )
        job_group = f"width {width}"
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
        clean(df, spec).collect()
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    assert 0 < count_cleaning_jobs(12) <= count_cleaning_jobs(2)


def test_cluster_requires_shared_checkpoint_dir():
    session = mock.Mock()
    session.sparkContext.master = "yarn"
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(session)
    session.conf.get.return_value = "hdfs:///shared/"
    assert scratch.get_checkpoint_dir(session) == "hdfs:///shared"


def test_release_scratch_removes_only_scratch_tables(spark):
    [scratch_file] = scratch.materialize(
        spark.range(3, numPartitions=1), "numbers"
    ).inputFiles()
    result_df = write_table(
        spark.range(3), scratch.new_persistent_path(spark, "result")
    )
    scratch.release_scratch()
    assert not exists(spark, scratch_file)
    assert result_df.count() == scratch.materialize(result_df, "numbers").count() == 3


def test_scratch_scope_retains_only_tables_referenced_by_result(spark):
    files = {}

    def create_scratch_table(label: str):
        df = scratch.materialize(spark.range(3, numPartitions=1), label)
        [files[label]] = df.inputFiles()
        return df

    @scratch.frees_scratch
    def inner():
        return (
            run_concurrently(
                spark,
                lambda: create_scratch_table("returned"),
                lambda: create_scratch_table("passing"),
            )[0],
            "a report",
        )

    @scratch.frees_scratch
    def outer():
        df, _ = inner()
        assert {label for label, file in files.items() if exists(spark, file)} == {
            "earlier",
            "returned",
        }
        return df.count()

    create_scratch_table("earlier")
    assert outer() == 3
    assert {label for label, file in files.items() if exists(spark, file)} == {
        "earlier"
    }
