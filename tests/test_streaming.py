"""Tests that restarted streams produce the same output as an uninterrupted run."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tablewash import CleaningModel, CleaningSpec
from tablewash.jobs import streams
from tablewash.sources.incremental import IncrementalTable
from tablewash.streaming.cleaning import clean_stream, deduplicate_stream
from tablewash.streaming.runner import replay_table, run_available_now
from tests import plain
from tests.helpers import (
    assert_rows_equal,
    make_df,
    read_records,
    stopping_after_commit,
    stopping_before_commit,
)

SPEC = CleaningSpec(measures=["x"], categories=["c"])


def stop_and_resume(spark, job, data_dir: str, output_dir: Path, table_name: str):
    with stopping_before_commit(1, table_name), pytest.raises(StreamingQueryException):
        job(spark, data_dir, str(output_dir))
    with stopping_after_commit(1, table_name), pytest.raises(StreamingQueryException):
        job(spark, data_dir, str(output_dir))
    result_df = job(spark, data_dir, str(output_dir))
    assert len(list(output_dir.glob("checkpoint/commits/[0-9]*"))) >= 3
    return result_df


def test_resumed_delivery_stream_keeps_latest_valid_file_per_path(
    spark, odd_data, tmp_path
):
    files = sorted(
        read_records(odd_data, "survey_files"),
        key=lambda file: (file["delivered_at"], file["file_id"]),
    )
    latest_by_path = {
        file["file_path"]: file
        for file in files
        if plain.file_status(file["csv_text"]) == "ok"
    }
    expected = [
        (
            path,
            form["record_no"],
            form["file_id"],
            *plain.get_answers(plain.masked(form)),
        )
        for path, file in latest_by_path.items()
        for form in plain.accepted(file)
    ]
    assert_rows_equal(
        stop_and_resume(
            spark, streams.stream_csv_deliveries, odd_data, tmp_path, "records"
        ),
        expected,
    )

    rejected_files_df = (
        IncrementalTable(spark, str(tmp_path / "quarantine"))
        .read()
        .filter("record_no = 0")
    )
    statuses = [
        (file["file_id"], plain.file_status(file["csv_text"])) for file in files
    ]
    assert_rows_equal(
        rejected_files_df.select("file_id", "reason"),
        [row for row in statuses if row[1] != "ok"],
    )


def write_and_read_stream(spark, input_dir: Path, *rows: tuple):
    make_df(spark, "x string, c string", rows).write.mode("append").parquet(
        str(input_dir)
    )
    return spark.readStream.schema("x string, c string").parquet(str(input_dir))


def test_duplicates_are_dropped_across_restarts(spark, tmp_path):
    deduplicate_stream(
        write_and_read_stream(
            spark, tmp_path / "in", ("1", "A"), (None, None), ("1", "A")
        ),
        SPEC,
        str(tmp_path / "out"),
    )
    resumed_stream = write_and_read_stream(
        spark, tmp_path / "in", (" 1.0", "a "), ("?", "NA"), ("2", "b"), ("2", "b")
    )
    assert_rows_equal(
        deduplicate_stream(resumed_stream, SPEC, str(tmp_path / "out")),
        [(1.0, "a"), (None, None), (2.0, "b")],
    )


def test_restarted_cleaning_stream_processes_only_new_rows(spark, tmp_path):
    model = CleaningModel(SPEC, {"x": 7.5, "c": None})
    clean_stream(
        write_and_read_stream(spark, tmp_path / "in", ("1", "A")),
        model,
        str(tmp_path / "out"),
    )
    resumed_stream = write_and_read_stream(
        spark, tmp_path / "in", ("1", "A"), ("junk", "?")
    )
    assert_rows_equal(
        clean_stream(resumed_stream, model, str(tmp_path / "out")),
        [(1.0, "a", 0), (1.0, "a", 0), (7.5, None, 1)],
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_multi_file_table_is_streamed_in_place(spark, tmp_path):
    spark.range(6, numPartitions=6).write.parquet(str(tmp_path / "table"))
    stream = replay_table(
        spark, str(tmp_path / "table"), "id long", str(tmp_path / "landing")
    )
    batch_sizes = []
    run_available_now(
        spark,
        stream.writeStream.foreachBatch(
            lambda batch_df, _: batch_sizes.append(batch_df.count())
        ),
        str(tmp_path),
    )
    assert batch_sizes == [2, 2, 2]
    assert not (tmp_path / "landing").exists()


def test_new_partitions_are_streamed_in_place_regardless_of_file_age(
    spark, small_data, tmp_path
):
    forms = pq.read_table(f"{small_data}/survey_raw.parquet").slice(0, 400)
    totals = []
    for n in range(3):
        (partition_dir := tmp_path / "survey_raw.parquet" / f"load={n}").mkdir(
            parents=True
        )
        pq.write_table(forms, partition_dir / "forms.parquet")
        os.utime(partition_dir / "forms.parquet", (1e9 - n * 1e8,) * 2)
        daily_metrics = streams.stream_daily_quality(
            spark, tmp_path, tmp_path / "out"
        ).collect()
        totals.append(sum(row.n_forms for row in daily_metrics))
    assert totals == [400, 800, 1_200]
    assert not (tmp_path / "out" / "landing").exists()


def test_replay_table_rejects_replaced_source_file(spark, small_data, tmp_path):
    forms = pq.read_table(f"{small_data}/survey_raw.parquet", columns=["row_id"])
    path = str(tmp_path / "ids.parquet")
    pq.write_table(forms.slice(0, 10), path)
    replay_table(spark, path, "row_id long", str(tmp_path / "landing"))
    pq.write_table(forms, path)
    with pytest.raises(ValueError, match="replaced"):
        replay_table(spark, path, "row_id long", str(tmp_path / "landing"))
