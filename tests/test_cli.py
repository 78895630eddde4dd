"""Tests for the command-line interface."""

import json

import pyarrow.parquet as pq
import pytest

from tablewash import cli
from tablewash.jobs.catalog import all_jobs


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_list_prints_every_job_with_description(capsys):
    cli.main(["list"])
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert listed_jobs.keys() == all_jobs().keys()


def test_run_writes_job_output(small_data, tmp_path):
    cli.main(["run", "head", small_data, "--output", str(tmp_path)])
    assert pq.read_table(tmp_path / "result").num_rows == 5


def test_clean_applies_json_spec_to_directory(tmp_path, capsys):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "a.csv").write_text("x,ok\n1,yes\n99,YES\n")
    (tmp_path / "spec.json").write_text(
        json.dumps({"measures": ["x"], "flags": ["ok"], "ranges": {"x": [0, 5]}})
    )
    cli.main(
        [
            "clean",
            str(tmp_path / "raw"),
            str(tmp_path / "out"),
            "--spec",
            str(tmp_path / "spec.json"),
        ]
    )
    report = json.loads(capsys.readouterr().out)
    assert (report["fill_values"], report["rows_before"], report["rows_after"]) == (
        {"x": 1.0, "ok": 1},
        2,
        1,
    )


def test_header_case_mismatch_fails_unless_case_insensitive(tmp_path, capsys):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "a.csv").write_text("AGE\n2\n1\n")
    (tmp_path / "spec.json").write_text(json.dumps({"measures": ["age"]}))
    common_args = [str(tmp_path / "out"), "--spec", str(tmp_path / "spec.json")]
    with pytest.raises(SystemExit, match="every file was rejected"):
        cli.main(["clean", str(tmp_path / "raw"), *common_args])
    for command in (
        ["clean", "--any-case", str(tmp_path / "raw")],
        ["clean-file", str(tmp_path / "raw" / "a.csv")],
    ):
        capsys.readouterr()
        cli.main([*command, *common_args])
        assert json.loads(capsys.readouterr().out)["rows_after"] == 2
