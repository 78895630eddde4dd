"""Command-line interface to list jobs, run a job, or clean CSV files using a cleaning spec."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from functools import partial

from tablewash.jobs.catalog import all_jobs
from tablewash.jobs.inputs import SURVEY_SPEC
from tablewash.plans.folders import clean_file, clean_folder
from tablewash.session import build_session
from tablewash.sources.filesystem import read_json
from tablewash.sources.tables import write_table
from tablewash.spec import CleaningSpec


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in all_jobs().items():
        print(f"{name:<26}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(arguments: argparse.Namespace) -> None:
    job = all_jobs()[arguments.job]
    job_kwargs = (
        {"output_dir": arguments.output}
        if "output_dir" in inspect.signature(job).parameters
        else {}
    )
    result_df = job(build_session(arguments.master), arguments.data_dir, **job_kwargs)
    if arguments.output:
        result_df = write_table(result_df, f"{arguments.output}/result")
    result_df.show(truncate=40)


def _clean(arguments: argparse.Namespace, job: Callable) -> dict:
    spark = build_session(arguments.master)
    spec = (
        CleaningSpec(**read_json(spark, arguments.spec))
        if arguments.spec
        else SURVEY_SPEC
    )
    try:
        job(spark, arguments.input, arguments.output_folder, spec)
    except ValueError as exc:
        raise SystemExit(f"tablewash: {exc}") from exc
    report = read_json(spark, f"{arguments.output_folder}/report.json")
    print(json.dumps(report, indent=2, ensure_ascii=False))
    return report


def _clean_folder(arguments: argparse.Namespace) -> None:
    report = _clean(arguments, partial(clean_folder, any_case=arguments.any_case))
    if 0 < report["files"] == report["files_rejected"]:
        hint = (
            "" if arguments.any_case else "; --any-case accepts headers in another case"
        )
        raise SystemExit(
            f"tablewash: every file was rejected, see {arguments.output_folder}/quarantine{hint}"
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(
        prog="tablewash", description="Clean and profile dirty tables with Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    run_parser = subparsers.add_parser(
        "run", help="run a job and show the start of its result"
    )
    run_parser.add_argument("job", choices=all_jobs(), metavar="job")
    run_parser.add_argument("data_dir", help="folder of the input tables")
    run_parser.add_argument(
        "--output",
        help="folder for the job's outputs and for its whole result, as 'result'",
    )
    run_parser.set_defaults(command=_run_job)

    folder_parser = subparsers.add_parser("clean", help="clean a folder of CSV files")
    folder_parser.add_argument(
        "--any-case",
        action="store_true",
        help="match the names in headers whatever their case",
    )
    folder_parser.set_defaults(command=_clean_folder)
    file_parser = subparsers.add_parser(
        "clean-file",
        help="clean one CSV file, keeping its order and its header's spelling",
    )
    file_parser.set_defaults(command=partial(_clean, job=clean_file))
    for subparser in (folder_parser, file_parser):
        subparser.add_argument("input")
        subparser.add_argument("output_folder")
        subparser.add_argument(
            "--spec",
            help="JSON file with the fields of a CleaningSpec; by default the diet survey's",
        )

    arguments = parser.parse_args(argv)
    arguments.command(arguments)
