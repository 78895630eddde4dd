"""Tests for Spark's CSV reader and writer as configured by this library. The edge-case strings are synthetic."""

from itertools import product

import pytest

from tablewash import read_csv, write_csv
from tablewash.sources import deliveries
from tablewash.sources.csv import read_written_csv
from tests.helpers import assert_rows_equal, make_df, count_rows_read, session_settings

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
EDGE_CASE_STRINGS = [
    "",
    " ",
    "NA",
    "null",
    "\\",
    '"',
    ",",
    "\n",
    "\r",
    "\r\n",
    "\t",
    "#",
    "\0",
    "é",
    BYTE_ORDER_MARK,
]


def test_edge_case_strings_round_trip_after_overwrite(spark, tmp_path):
    values = [
        None,
        "long " * 50_000,
        *dict.fromkeys(map("".join, product(EDGE_CASE_STRINGS, repeat=3))),
    ]
    rows = [(None, None), *zip(values, reversed(values))]
    df = make_df(spark, "a string, b string", rows)
    write_csv(df, str(tmp_path))
    write_csv(df, str(tmp_path))
    assert_rows_equal(read_written_csv(spark, str(tmp_path), df.schema), rows)


@pytest.mark.parametrize(
    ("dtype", "written", "read"),
    [
        ("string", ["a", None, "", " ", None], ["a", "", "", " ", ""]),
        ("double", [None, 1.5, None], [None, 1.5, None]),
    ],
)
def test_single_column_round_trip_preserves_blank_rows(
    spark, tmp_path, dtype, written, read
):
    df = make_df(spark, f"only {dtype}", zip(written)).coalesce(1)
    write_csv(df, str(tmp_path))
    assert_rows_equal(read_written_csv(spark, str(tmp_path), df.schema), zip(read))


def test_write_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "precious.csv").write_text("keep me")
    for target in (tmp_path, tmp_path / "precious.csv"):
        with pytest.raises(FileExistsError):
            write_csv(make_df(spark, "a string", [("x",)]), str(target))
    assert (tmp_path / "precious.csv").read_text() == "keep me"


@pytest.mark.parametrize("options", [{}, {"sep": ","}])
def test_read_preserves_whitespace_and_parses_na_tokens_as_null(
    spark, tmp_path, options
):
    (tmp_path / "a.csv").write_text(
        'a,b\n" x ","q""r"\n\nNA, NA \n"two\nlines",c:\\\n1,"x\ny,z"'
    )
    expected = [(" x ", 'q"r'), (None, " NA "), ("two\nlines", "c:\\"), ("1", "x\ny,z")]
    assert_rows_equal(read_csv(spark, str(tmp_path), **options), expected)


@pytest.mark.parametrize(
    ("options", "message"),
    [({}, "too_many_fields.*record 2 of a.csv"), ({"sep": ","}, "MALFORMED")],
)
def test_extra_field_raises_despite_column_pruning(spark, tmp_path, options, message):
    (tmp_path / "a.csv").write_text("a,b\n1,2\n1,2,3\n")
    with pytest.raises(Exception, match=message):
        read_csv(spark, str(tmp_path), **options).select("a").collect()


def test_short_records_are_padded_unless_pad_short_is_false(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{BYTE_ORDER_MARK},a.b,c\n1,2\n3,4,5\n")
    df = read_csv(spark, str(tmp_path / "a.csv"))
    assert df.columns == ["", "a.b", "c"]
    assert_rows_equal(df, [("1", "2", None), ("3", "4", "5")])
    with pytest.raises(ValueError, match="too_few_fields"):
        read_csv(spark, str(tmp_path), pad_short=False)


def test_header_mismatch_between_files_raises(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a,b\n1,2\n")
    (tmp_path / "b.csv").write_text("a,b,c\n1,2,3\n")
    with pytest.raises(ValueError, match="bad_header"):
        read_csv(spark, str(tmp_path))


def test_malformed_record_check_does_not_rescan_valid_records(spark, tmp_path):
    valid_records = "1,2\n3\n,\n" * 1_000
    (tmp_path / "a.csv").write_text(f"a,b\n{valid_records}")
    assert count_rows_read(spark, lambda: read_csv(spark, str(tmp_path))) < 100
    (tmp_path / "b.csv").write_text(f"a,b\n{valid_records}1,2,3\n{valid_records}")
    with pytest.raises(
        ValueError, match="too_many_fields in 1 records.*record 3001 of b.csv"
    ):
        read_csv(spark, str(tmp_path))


def test_order_column_sorts_by_file_then_line(spark, tmp_path):
    (tmp_path / "1.csv").write_text("n\n" + "".join(f"{n}\n" for n in range(10)))
    (tmp_path / "2.csv").write_text("n\n" + "".join(f"{n}\n" for n in range(10, 3_000)))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1024"}):
        rows = (
            read_csv(spark, str(tmp_path), order_as="place").orderBy("place").collect()
        )
    assert [int(row.n) for row in rows] == list(range(3_000))


def test_read_skips_checksum_for_large_files(spark, tmp_path, monkeypatch):
    (tmp_path / "a.csv").write_text("a,b\n1,2\n")
    digests = []
    original_read_files = deliveries.read_files

    def read_files_spy(*args):
        files_df = original_read_files(*args)
        digests.extend(file.md5 for file in files_df.collect())
        return files_df

    monkeypatch.setattr(deliveries, "read_files", read_files_spy)
    monkeypatch.setattr("tablewash.sources.files.WHOLE_FILE_BYTES", 2)
    assert_rows_equal(read_csv(spark, str(tmp_path / "a.csv")), [("1", "2")])
    assert digests == [None]
