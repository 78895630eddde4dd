"""Cleaning pipelines that read and write CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.parallel import run_concurrently
from tablewash.plans.cleaning import clean_to_csv
from tablewash.sources.csv import read_csv, read_written_csv, read_written_in_order
from tablewash.sources.deliveries import (
    get_accepted_records,
    read_deliveries,
    get_rejected_records,
)
from tablewash.sources.files import file_manifest
from tablewash.sources.filesystem import exists, is_folder, qualify_path, write_json
from tablewash.sources.scratch import frees_scratch
from tablewash.sources.tables import write_table
from tablewash.spec import CleaningSpec


def _check_no_path_overlap(
    spark: SparkSession, source: str, output_folder: str
) -> None:
    if f"{qualify_path(spark, output_folder)}/".startswith(
        f"{qualify_path(spark, source)}/"
    ):
        raise ValueError("the output folder must lie outside the input folder")
    if f"{qualify_path(spark, source)}/".startswith(
        f"{qualify_path(spark, output_folder)}/clean/"
    ):
        raise ValueError("the output would replace the input")


@frees_scratch
def clean_file(
    spark: SparkSession, input_file: str, output_folder: str, spec: CleaningSpec
) -> DataFrame:
    """Clean one standard CSV file of any size, preserving its record order and header spelling.

    The header must contain every column in the spec (case-insensitive); otherwise nothing is written. Writes
    the ``clean`` CSV and ``report.json`` to the output folder, overwriting those of a previous run. Returns
    the records read back from the output, each with its ``position``.
    """
    _check_no_path_overlap(spark, input_file, output_folder)
    raw = read_csv(spark, input_file, spec.reader_tokens, order_as="_order")
    if exists(spark, input_file) and not is_folder(spark, input_file):
        # The record number is enough to order a single file. Taking the min of a struct would make Spark sort whole rows.
        raw = raw.withColumn("_order", F.col("_order.record_no"))
    resolved_spec = spec.spelled_like(raw.columns)
    clean_df, report = clean_to_csv(
        raw,
        resolved_spec,
        f"{output_folder}/clean",
        "_order",
        keep_order=True,
        store=False,
    )
    write_json(spark, f"{output_folder}/report.json", report)
    return read_written_in_order(
        spark, f"{output_folder}/clean", clean_df.drop("_order").schema, "position"
    )


@frees_scratch
def clean_folder(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    spec: CleaningSpec,
    any_case: bool = False,
) -> DataFrame:
    """Clean all CSV files under a folder as one table, and return the result read back from the output.

    Each file's header must contain every column in the spec, in any order. ``any_case`` makes the match
    case-insensitive. Writes the following to the output folder:

    * ``clean``: the clean rows as CSV;
    * ``quarantine``: the rejected files and records, with their reasons;
    * ``input_files`` and ``output_files``: manifests with the path, size and MD5 of each file read and written;
    * ``report.json``: fill values and row and file counts, marked complete only after all other output is written.

    Each output overwrites that of a previous run, so an interrupted run can be recovered by rerunning it.
    """
    _check_no_path_overlap(spark, input_folder, output_folder)
    report_path = f"{output_folder}/report.json"
    clean_path = f"{output_folder}/clean"
    parsed_df = read_deliveries(
        spark, input_folder, (*spec.columns, *spec.drop), spec.reader_tokens, any_case
    )
    write_json(spark, report_path, {"is_complete": False})

    is_file = F.col("record_no") == 0
    is_rejected = F.col("reason").isNotNull()
    input_manifest_df = parsed_df.filter(is_file).select(
        "path", "size", "md5", F.lit("md5").alias("hash")
    )
    counts_df = parsed_df.agg(
        F.count_if(is_file).alias("files"),
        F.count_if(is_file & is_rejected).alias("files_rejected"),
        F.count_if(~is_file & is_rejected).alias("records_rejected"),
    )
    (clean_df, report), counts, *_ = run_concurrently(
        spark,
        lambda: clean_to_csv(get_accepted_records(parsed_df), spec, clean_path),
        counts_df.first,
        lambda: write_table(
            get_rejected_records(parsed_df, ["path"]), f"{output_folder}/quarantine"
        ),
        lambda: write_table(input_manifest_df, f"{output_folder}/input_files"),
    )
    write_table(file_manifest(spark, clean_path), f"{output_folder}/output_files")
    write_json(spark, report_path, {"is_complete": True, **counts.asDict(), **report})
    return read_written_csv(spark, clean_path, clean_df.schema)
