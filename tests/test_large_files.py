"""Tests for splitting large CSV files into records within their input partitions."""

import re

from tablewash.sources.files import list_files, read_lines
from tablewash.sources.large_files import split_records
from tests.helpers import assert_rows_equal, count_rows_read, session_settings


def test_only_multiline_records_are_shuffled(spark, tmp_path, monkeypatch, capsys):
    # Synthetic CSV file that is intentionally malformed.
    expected = [
        "a,b",
        *(f'{n},"x\n\n""y\nz"' if n % 3 else f"{n},x" for n in range(60)),
        '1,"stray',
        *["2,x"] * 70,
    ]
    (tmp_path / "a.csv").write_text("\n\n".join(expected))
    monkeypatch.setattr("tablewash.sources.files.WHOLE_FILE_BYTES", 2)
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "200",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with session_settings(
        spark, small_partition_conf | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        headers, records = split_records(
            read_lines(list_files(spark, str(tmp_path / "a.csv")))
        )
        records.explain()
    assert re.findall(
        r"Exchange hashpartitioning\(path#\d+, (\w+)", capsys.readouterr().out
    ) == ["record_no"]
    assert_rows_equal(headers, [("a.csv", 0, "a,b")])
    assert_rows_equal(records.drop("path"), enumerate(expected))


def test_header_is_read_without_scanning_entire_block(spark, tmp_path, monkeypatch):
    (tmp_path / "a.csv").write_text('\n"a\n\nz",b\n' + '1,"x"\n' * 5_000)
    monkeypatch.setattr("tablewash.sources.files.WHOLE_FILE_BYTES", 2)
    with session_settings(spark, {"parquet.page.row.count.limit": "200"}):
        headers, _ = split_records(
            read_lines(list_files(spark, str(tmp_path / "a.csv")))
        )
    assert (
        count_rows_read(
            spark, lambda: assert_rows_equal(headers, [("a.csv", 0, '"a\n\nz",b')])
        )
        < 5_000
    )
