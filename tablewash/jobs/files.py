"""Jobs that read, validate, clean, checksum and restore delivered CSV files.

The ``survey_files`` table stores each file's content. Jobs that need a directory write the files out first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.jobs.inputs import (
    ANSWER_COLUMNS,
    FORM_COLUMNS,
    ROW_ID,
    SURVEY_SPEC,
    is_before,
    output_folder,
    read_forms,
)
from tablewash.operators.lookup import lookup_join
from tablewash.parallel import repartition_small_scan
from tablewash.plans.cleaning import CleaningModel
from tablewash.plans.folders import clean_folder
from tablewash.sources import deliveries, files, pointers
from tablewash.sources.csv import read_written_csv, write_csv
from tablewash.sources.scratch import frees_scratch, materialize, new_scratch_path
from tablewash.sources.tables import read_table, write_table

# Results are reproduced from the version pointers committed before this date.
SNAPSHOT_CUTOFF_DATE = "2025-07-01"
# Approximate number of staged files per subdirectory. Subdirectories are listed in parallel.
FILES_PER_FOLDER = 5_000


def rename_delivery_columns(survey_files: DataFrame) -> DataFrame:
    """Rename the columns of a batch or streaming DataFrame of delivered files to the names the library expects."""
    return survey_files.selectExpr(
        "file_id", "file_path AS path", "delivered_at", "csv_text AS content"
    )


def _read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return rename_delivery_columns(read_table(spark, data_dir, "survey_files"))


def _parse_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    deliveries_df = repartition_small_scan(_read_deliveries(spark, data_dir), "file_id")
    return deliveries.parse_deliveries(
        deliveries_df.select("file_id", "content"), FORM_COLUMNS
    )


def _write_delivery_files(spark: SparkSession, data_dir: str) -> str:
    """Stage the delivered files in a scratch directory. Paths are not unique, so files are named by ID."""
    deliveries_df = _read_deliveries(spark, data_dir)
    bucket = F.pmod(
        F.xxhash64("file_id"), F.lit(deliveries_df.count() // FILES_PER_FOLDER + 1)
    )
    files_df = repartition_small_scan(deliveries_df, "file_id").withColumn(
        "path", F.format_string("%d/%d.csv", bucket, "file_id")
    )
    staging_dir = new_scratch_path(spark, "deliveries")
    files.write_files(files_df, staging_dir)
    return staging_dir


def _replace_path_with_file_id(staged_df: DataFrame) -> DataFrame:
    file_id = F.regexp_extract("path", r"(-?\d+)\.csv$", 1).cast("long")
    return staged_df.withColumn("path", file_id).withColumnRenamed("path", "file_id")


@frees_scratch
def read_survey_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read a directory of delivered files as string columns, and write rejected records to ``quarantine``."""
    parsed_df = _replace_path_with_file_id(
        deliveries.read_deliveries(
            spark, _write_delivery_files(spark, data_dir), FORM_COLUMNS
        )
    )
    output_path = output_folder(spark, output_dir, "read_survey_csv")
    write_table(
        deliveries.get_rejected_records(parsed_df, ["file_id"]),
        f"{output_path}/quarantine",
    )
    return deliveries.get_accepted_records(parsed_df, ["file_id", "record_no"])


@frees_scratch
def validate_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered file's header and field counts, and report how many records can be loaded."""
    return deliveries.build_validation_report(
        _parse_deliveries(spark, data_dir), ["file_id"]
    )


@frees_scratch
def write_survey_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the raw survey losslessly as CSV to ``survey``, then read it back and return it."""
    forms_df = read_forms(spark, data_dir, ROW_ID, *FORM_COLUMNS)
    csv_dir = f"{output_folder(spark, output_dir, 'write_survey_csv')}/survey"
    write_csv(forms_df, csv_dir)
    return read_written_csv(spark, csv_dir, forms_df.schema)


@frees_scratch
def clean_csv_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean a directory of delivered files, writing CSV output, quarantined records, file metadata and a report."""
    return clean_folder(
        spark,
        _write_delivery_files(spark, data_dir),
        output_folder(spark, output_dir, "clean_csv_folder"),
        SURVEY_SPEC,
    )


@frees_scratch
def clean_with_stored_fills(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit fill values on the survey, save them to ``cleaning.json``, and apply the saved model to the deliveries."""
    model_path = (
        f"{output_folder(spark, output_dir, 'clean_with_stored_fills')}/cleaning.json"
    )
    CleaningModel.fit(read_forms(spark, data_dir, *ANSWER_COLUMNS), SURVEY_SPEC).save(
        spark, model_path
    )
    accepted_df = deliveries.get_accepted_records(
        _parse_deliveries(spark, data_dir), ["file_id", "record_no"]
    )
    return CleaningModel.load(spark, model_path).apply(
        accepted_df.drop(*SURVEY_SPEC.drop)
    )


@frees_scratch
def file_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each delivered file's on-disk size and checksum, identify duplicates, and write ``manifest``."""
    file_stats_df = _replace_path_with_file_id(
        files.file_manifest(spark, _write_delivery_files(spark, data_dir))
    )
    # MD5 has known collisions, so use SHA-256 to detect duplicates.
    hashes_df = _read_deliveries(spark, data_dir).select(
        "file_id", "path", F.sha2("content", 256).alias("sha256")
    )
    hashes_df = materialize(hashes_df, "file-contents")
    first_ids_df = hashes_df.groupBy("sha256").agg(
        F.min("file_id").alias("first_file_id")
    )
    manifest_df = lookup_join(hashes_df, first_ids_df, ["sha256"]).join(
        file_stats_df, "file_id", "left"
    )
    manifest_df = manifest_df.select(
        "file_id", "path", "size", "md5", "hash", "first_file_id"
    )
    return write_table(
        manifest_df, f"{output_folder(spark, output_dir, 'file_manifest')}/manifest"
    )


@frees_scratch
def verify_version_pointers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify the current files against their version pointers to detect changed, missing and untracked files."""
    return pointers.verify_pointers(
        read_table(spark, data_dir, "version_pointers"),
        _read_deliveries(spark, data_dir),
    )


@frees_scratch
def restore_pinned_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore the input snapshot as of the cutoff date to ``files``, recording each file's location in ``index``."""
    pinned_df = read_table(spark, data_dir, "version_pointers").filter(
        is_before("committed_at", SNAPSHOT_CUTOFF_DATE)
    )
    output_path = output_folder(spark, output_dir, "restore_pinned_files")
    restored_df = pointers.restore_files(
        pinned_df, _read_deliveries(spark, data_dir), f"{output_path}/files"
    )
    return write_table(restored_df, f"{output_path}/index").drop("stored_as")
