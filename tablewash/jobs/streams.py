"""Streaming jobs that replay the survey tables. Rerunning with the same ``output_dir`` resumes from the checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewash.jobs.files import rename_delivery_columns
from tablewash.jobs.inputs import (
    ANSWER_COLUMNS,
    HISTORY_END_DATE,
    SURVEY_SPEC,
    is_before,
    output_folder,
    read_forms,
)
from tablewash.plans.cleaning import CleaningModel
from tablewash.sources.filesystem import exists
from tablewash.sources.scratch import frees_scratch
from tablewash.sources.tables import table_path
from tablewash.streaming import monitors
from tablewash.streaming.cleaning import clean_stream, deduplicate_stream
from tablewash.streaming.deliveries import load_deliveries
from tablewash.streaming.runner import replay_table

DELIVERY_SCHEMA = (
    "file_id long, file_path string, delivered_at timestamp_ntz, csv_text string"
)


def _stream_forms(
    spark: SparkSession, data_dir: str, folder: str, *fields: str
) -> DataFrame:
    """Read the raw forms as a stream whose schema is ``fields`` followed by the answer columns."""
    schema = ", ".join([*fields, *(f"{name} string" for name in ANSWER_COLUMNS)])
    return replay_table(
        spark, table_path(data_dir, "survey_raw"), schema, f"{folder}/landing"
    )


@frees_scratch
def stream_clean_forms(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean incoming forms using fill values fitted once on historical data and saved to ``cleaning.json``."""
    folder = output_folder(spark, output_dir, "stream_clean_forms")
    model_path = f"{folder}/cleaning.json"
    if not exists(spark, f"{folder}/checkpoint"):
        historical_forms = read_forms(spark, data_dir).filter(
            is_before("received_at", HISTORY_END_DATE)
        )
        CleaningModel.fit(historical_forms, SURVEY_SPEC).save(spark, model_path)
    return clean_stream(
        _stream_forms(spark, data_dir, folder, "row_id long"),
        CleaningModel.load(spark, model_path),
        folder,
    )


@frees_scratch
def stream_drop_duplicates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the stream of forms, regardless of how late duplicates arrive."""
    folder = output_folder(spark, output_dir, "stream_drop_duplicates")
    return deduplicate_stream(
        _stream_forms(spark, data_dir, folder), SURVEY_SPEC, folder
    )


@frees_scratch
def stream_daily_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor volume, late arrivals, missing values and out-of-range values per site and day."""
    folder = output_folder(spark, output_dir, "stream_daily_quality")
    fields = ("site_id long", "answered_at timestamp_ntz", "received_at timestamp_ntz")
    return monitors.monitor_daily_quality(
        _stream_forms(spark, data_dir, folder, *fields), SURVEY_SPEC, folder
    )


@frees_scratch
def stream_column_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a running profile of each answer column as forms arrive."""
    folder = output_folder(spark, output_dir, "stream_column_profile")
    return monitors.monitor_column_profile(
        _stream_forms(spark, data_dir, folder), SURVEY_SPEC, folder
    )


@frees_scratch
def stream_csv_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest CSV files as they arrive, replacing a file's records when it is redelivered."""
    folder = output_folder(spark, output_dir, "stream_csv_deliveries")
    deliveries = replay_table(
        spark,
        table_path(data_dir, "survey_files"),
        DELIVERY_SCHEMA,
        f"{folder}/landing",
    )
    return load_deliveries(
        rename_delivery_columns(deliveries), SURVEY_SPEC, folder
    ).withColumnRenamed("path", "file_path")
