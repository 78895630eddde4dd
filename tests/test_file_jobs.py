"""Test reading, validating, cleaning and restoring delivered files against Python's built-in CSV reader."""

import gzip
import hashlib
import json
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablewash import CleaningSpec, clean_file, clean_folder, file_manifest
from tablewash.jobs import files
from tablewash.jobs.inputs import FORM_COLUMNS
from tablewash.plans import folders
from tablewash.sources.deliveries import get_accepted_records, read_deliveries
from tablewash.sources.files import WHOLE_FILE_BYTES
from tests import plain
from tests.helpers import assert_rows_equal, read_records, session_settings


def read_accepted_forms(data_dir: str) -> list[dict]:
    return [
        form
        for file in read_records(data_dir, "survey_files")
        for form in plain.accepted(file)
    ]


def build_expected_manifest(folder: Path, pattern: str) -> list[tuple]:
    contents = {
        str(path.relative_to(folder)): path.read_bytes()
        for path in folder.rglob(pattern)
    }
    return [
        (path, len(content), hashlib.md5(content).hexdigest(), "md5")
        for path, content in contents.items()
    ]


@pytest.fixture(params=["whole files", "files cut into blocks"])
def file_size_limit(request, spark, monkeypatch):
    """In block mode, treat all but the smallest files as large and force block boundaries inside quoted fields."""
    if request.param == "whole files":
        yield
    else:
        monkeypatch.setattr("tablewash.sources.files.WHOLE_FILE_BYTES", 2)
        small_block_conf = {
            "spark.sql.files.maxPartitionBytes": "97",
            "spark.sql.files.maxPartitionNum": "8",
        }
        with session_settings(spark, small_block_conf):
            yield


def test_read_survey_csv(spark, odd_data, tmp_path, file_size_limit):
    expected = [
        [form[name] for name in ("file_id", "record_no", *FORM_COLUMNS)]
        for form in read_accepted_forms(odd_data)
    ]
    assert_rows_equal(files.read_survey_csv(spark, odd_data, str(tmp_path)), expected)

    rejected = []
    for file in read_records(odd_data, "survey_files"):
        status = plain.file_status(file["csv_text"])
        records = plain.parse_csv_records(file["csv_text"])
        for record_no, fields in enumerate(records or [[]]):
            if status != "ok" or len(fields) > len(records[0]):
                rejected.append(
                    (
                        file["file_id"],
                        record_no,
                        "too_many_fields" if status == "ok" else status,
                    )
                )
    assert {reason for *_, reason in rejected} == {
        "empty",
        "bad_header",
        "too_many_fields",
    }
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "quarantine")).drop("record"), rejected
    )


def test_validate_csv_files(spark, odd_data):
    def build_expected_row(file: dict) -> tuple:
        header, *rows = plain.parse_csv_records(file["csv_text"]) or [[]]
        n_short = sum(len(row) < len(header) for row in rows)
        n_long = sum(len(row) > len(header) for row in rows)
        status = plain.file_status(file["csv_text"])
        return (
            file["file_id"],
            status,
            len(rows),
            n_short,
            n_long,
            len(plain.accepted(file)),
        )

    assert_rows_equal(
        files.validate_csv_files(spark, odd_data),
        map(build_expected_row, read_records(odd_data, "survey_files")),
    )


def test_clean_with_stored_fills(spark, odd_data):
    fill_values = plain.fills(
        [plain.masked(form) for form in read_records(odd_data, "survey_raw")]
    )
    expected = [
        (
            form["file_id"],
            form["record_no"],
            *plain.get_answers(plain.filled(plain.masked(form), fill_values)),
        )
        for form in read_accepted_forms(odd_data)
    ]
    assert_rows_equal(
        files.clean_with_stored_fills(spark, odd_data), expected, tolerance=0
    )


def test_clean_csv_folder(spark, odd_data, tmp_path):
    forms = read_accepted_forms(odd_data)
    expected = [plain.get_answers(form) for form in plain.clean(forms)]
    assert_rows_equal(
        files.clean_csv_folder(spark, odd_data, str(tmp_path)), expected, tolerance=0
    )
    report = json.loads((tmp_path / "report.json").read_text())
    assert (report["rows_before"], report["rows_after"]) == (len(forms), len(expected))
    assert report["fill_values"] == plain.fills([plain.masked(form) for form in forms])


def test_interrupted_clean_folder_recovers_on_rerun(
    spark, tmp_path, monkeypatch, file_size_limit
):
    spec = CleaningSpec(measures=["size"], categories=["path"])
    source = tmp_path / "in [1] 100%"
    target = tmp_path / "out {a}"
    (source / "sub folder").mkdir(parents=True)
    (source / "é+1.csv").write_text("size,path\n1,A\n3, \n1,a,surplus\n")
    (source / "sub folder" / "b.csv").write_text("path,size\r\na,1.0\r\nb,?")
    (source / "sub folder" / "empty.csv").write_text("")

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(folders, "file_manifest", raise_interrupt)
        clean_folder(spark, str(source), str(target), spec)
    assert json.loads((target / "report.json").read_text()) == {"is_complete": False}

    assert_rows_equal(
        clean_folder(spark, str(source), str(target), spec),
        [(1.0, "a"), (3.0, ""), (1.0, "b")],
    )
    assert json.loads((target / "report.json").read_text())["is_complete"]
    assert all(
        part.read_text().startswith("size,path\n")
        for part in target.glob("clean/part-*")
    )

    def read_output(name: str) -> list[tuple]:
        return [tuple(row.values()) for row in pq.read_table(target / name).to_pylist()]

    assert_rows_equal(
        read_output("input_files"), build_expected_manifest(source, "*.csv")
    )
    assert_rows_equal(
        read_output("output_files"), build_expected_manifest(target / "clean", "part-*")
    )
    assert_rows_equal(
        read_output("quarantine"),
        [
            ("é+1.csv", 3, "too_many_fields", "1,a,surplus"),
            ("sub folder/empty.csv", 0, "empty", None),
        ],
    )


def test_clean_folder_rejects_overlapping_source_and_target(spark, tmp_path):
    spec = CleaningSpec(measures=["x"])
    with pytest.raises(ValueError, match="outside"):
        clean_folder(spark, str(tmp_path), str(tmp_path / "out"), spec)
    with pytest.raises(ValueError, match="replace"):
        clean_folder(spark, str(tmp_path / "clean"), str(tmp_path), spec)


def test_restore_preserves_bytes_and_prevents_path_traversal(spark, odd_data, tmp_path):
    output = tmp_path / "deep" / "output"
    files.restore_pinned_files(spark, odd_data, str(output))
    contents = {
        file["file_id"]: file["csv_text"].encode()
        for file in read_records(odd_data, "survey_files")
    }
    index = [
        row
        for row in spark.read.parquet(str(output / "index")).collect()
        if row.file_id is not None
    ]
    restored_paths = (
        path
        for path in tmp_path.rglob("*")
        if path.is_file() and path.parent.name != "index"
    )
    written = {path: path.read_bytes() for path in restored_paths}
    assert written == {
        output / "files" / row.stored_as: contents[row.file_id] for row in index
    }

    destinations = {row.path: row.stored_as for row in index}
    assert destinations["x/y/z.csv"] == "x/y/z.csv"
    for path in ("../escaped.csv", "/absolute.csv", ".", "", "x/y"):
        assert destinations[path].startswith("relocated-files/")
    with pytest.raises(FileExistsError):
        files.restore_pinned_files(spark, odd_data, str(output))


def test_stray_quotes_do_not_merge_records(spark, tmp_path, file_size_limit):
    rng = random.Random(2)
    fields = [
        '5"',
        'q"r',
        '"a\n\n""\nb"',
        '"\n"',
        '""',
        '",\r\n,"',
        "",
        "plain " * 30,
        '"' + "long\n" * 60 + '"',
    ]
    text = "a,b\n" + "".join(
        f"{rng.choice(fields)},{rng.choice(fields)}\r\n" for _ in range(300)
    )
    (tmp_path / "file.csv").write_bytes(text.encode())
    expected = [
        (record_no, *cells)
        for record_no, cells in enumerate(plain.parse_csv_records(text))
        if record_no
    ]
    parsed_df = read_deliveries(spark, str(tmp_path), ["a", "b"], tokens=[])
    assert_rows_equal(get_accepted_records(parsed_df, ["record_no"]), expected)


def test_header_can_follow_blank_lines_and_span_blocks(
    spark, tmp_path, file_size_limit
):
    long_name = "part of a name\n" * 20
    (tmp_path / "late.csv").write_text(
        "\n" * 300 + f'a,"{long_name}",b\n' + "".join(f"{n},x,y\n" for n in range(60))
    )
    parsed_df = read_deliveries(spark, str(tmp_path), ["a", "b"])
    assert_rows_equal(
        get_accepted_records(parsed_df, ["record_no"]),
        [(n + 1, str(n), "y") for n in range(60)],
    )


def test_unclosed_quotes_trailing_cr_and_gzip_parse_consistently(
    spark, tmp_path, file_size_limit
):
    # Synthetic test files, intentionally malformed.
    trailing_records = "".join(f'{n},""\n\n' for n in range(60))
    (tmp_path / "unclosed.csv").write_text(
        f'a,b\n"two\nlines","never closed\n{trailing_records}'
    )
    (tmp_path / "return.csv").write_bytes(b"a,b\r\n1,2\r")
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b'a,b\n3,"4\n"\n'))
    expected = [
        ("unclosed.csv", 1, "two\nlines", '"never closed'),
        ("return.csv", 1, "1", "2"),
    ]
    expected += [
        ("packed.csv.gz", 1, "3", "4\n"),
        *(("unclosed.csv", n + 2, str(n), "") for n in range(60)),
    ]
    parsed_df = read_deliveries(spark, str(tmp_path), ["a", "b"], tokens=[])
    assert_rows_equal(get_accepted_records(parsed_df, ["path", "record_no"]), expected)


def test_whole_file_and_block_parsing_match_on_random_input(
    spark, tmp_path, monkeypatch
):
    # Synthetic test files, intentionally malformed.
    rng = random.Random(4)
    fragments = [
        '"',
        '""',
        ",",
        ",",
        "\n",
        "\n",
        "\r",
        "\r\n",
        " ",
        "x",
        "some more text",
    ]
    for n in range(30):
        body = "".join(
            rng.choices(fragments, k=rng.randrange(60))
            + rng.choices(fragments[1:], k=rng.randrange(90))
        )
        (tmp_path / f"{n}.csv").write_bytes(f"a,b\n{body}".encode())
    whole_file_rows = read_deliveries(spark, str(tmp_path), ["a", "b"]).collect()
    monkeypatch.setattr("tablewash.sources.files.WHOLE_FILE_BYTES", 2)
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "41",
            "spark.sql.files.maxPartitionNum": "8",
        },
    ):
        assert_rows_equal(
            read_deliveries(spark, str(tmp_path), ["a", "b"]), whole_file_rows
        )


def test_unclosed_quote_in_large_file_drops_no_records(spark, tmp_path):
    n_records = WHOLE_FILE_BYTES // 1_000 + 1
    (tmp_path / "large.csv").write_text(
        'a,b\n1,"stray\n' + f"2,{'x' * 997}\n" * n_records
    )
    length_counts_df = (
        get_accepted_records(read_deliveries(spark, str(tmp_path), ["a", "b"]))
        .groupBy("a", F.length("b"))
        .count()
    )
    assert_rows_equal(length_counts_df, [("1", 6, 1), ("2", 997, n_records)])


def test_manifest_hashes_all_nested_data_files_in_parallel(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tablewash.sources.files.ENTRIES_PER_TASK", 1)
    (nested_dir := tmp_path / "one" / "two").mkdir(parents=True)
    for name in (
        *(f"{n}.csv" for n in range(8)),
        "_late.csv",
        "_SUCCESS",
        ".0.csv.crc",
    ):
        (nested_dir / name).write_text(f"a\n{name}")
    manifest = (
        file_manifest(spark, str(tmp_path))
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert_rows_equal(
        [row[:4] for row in manifest], build_expected_manifest(tmp_path, "*.csv")
    )
    assert len({row.task for row in manifest}) == min(
        9, spark.sparkContext.defaultParallelism
    )
    rejected_df = read_deliveries(spark, str(tmp_path), ["a"]).filter(
        "reason IS NOT NULL"
    )
    assert_rows_equal(
        rejected_df.select("path", "reason"), [("one/two/_late.csv", "hidden_name")]
    )


def test_clean_file_preserves_row_order_across_part_files(spark, tmp_path):
    numbers = random.Random(6).choices(range(400), k=600)
    (tmp_path / "in.csv").write_text(
        "X,Note\n" + "".join(f'{n},"a\nb"\n' if n % 2 else f"{n}\n" for n in numbers)
    )
    source = str(tmp_path / "in.csv")
    target = tmp_path / "out"
    with pytest.raises(ValueError, match="absent"):
        clean_file(spark, source, str(target), CleaningSpec(measures=["x", "absent"]))
    assert not target.exists()

    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        cleaned_df = clean_file(
            spark, source, str(target), CleaningSpec(measures=["x"], drop=["note"])
        )
    expected = list(dict.fromkeys(map(float, numbers)))
    assert_rows_equal(cleaned_df, enumerate(expected, start=1))
    written = [part.read_text().split() for part in sorted(target.glob("clean/part-*"))]
    assert len(written) > 1 and {lines[0] for lines in written} == {"X"}
    assert [float(line) for lines in written for line in lines[1:]] == expected
