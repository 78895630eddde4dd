"""Jobs for the end-to-end cleaning pipeline and its individual stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewash.frames import string_columns
from tablewash.jobs.inputs import (
    CATEGORIES_SPEC,
    FORM_COLUMNS,
    QUESTIONNAIRE_SPEC,
    ROW_ID,
    SURVEY_SPEC,
    read_masked_forms,
    month_start,
    output_folder,
    read_forms,
)
from tablewash.operators import columns, stages
from tablewash.plans.audit import compare_specs
from tablewash.plans.cleaning import (
    clean,
    clean_to_csv,
    clean_with_quarantine,
    clean_with_unit_repair,
)
from tablewash.profiling.inference import describe_spec, suggest_spec
from tablewash.sources.filesystem import write_json
from tablewash.sources.scratch import frees_scratch
from tablewash.sources.tables import read_table
from tablewash.spec import CleaningSpec

# 'error' is a valid event type, not a sentinel. Reader tokens do not apply because the source is not CSV.
EVENTS_SPEC = CleaningSpec(
    measures=["value"],
    categories=["event_type"],
    drop=["props"],
    ranges={"value": (0, 300)},
    reader_tokens=[],
    sentinels=["", "nan", "?", "invalid", "n/a", "null"],
)


@frees_scratch
def clean_survey(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the raw survey: cast columns, nullify invalid and out-of-range values, impute and deduplicate.

    Writes the answers as CSV to ``clean``, and the fill values and row counts to ``report.json``.
    """
    output_path = output_folder(spark, output_dir, "clean_survey")
    forms_df = read_forms(spark, data_dir, ROW_ID, *FORM_COLUMNS)
    cleaned_df, report = clean_to_csv(
        forms_df, SURVEY_SPEC, f"{output_path}/clean", ROW_ID
    )
    write_json(spark, f"{output_path}/report.json", report)
    return cleaned_df


@frees_scratch
def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the event log with its own spec; timestamp and user pass through and are part of the dedup key."""
    return clean(read_table(spark, data_dir, "events"), EVENTS_SPEC, "event_id")


@frees_scratch
def repair_unit_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rescale measures reported in the wrong unit, per site and month, then clean the survey."""
    forms_df = read_forms(spark, data_dir).withColumn(
        "month_start", month_start("answered_at")
    )
    output_path = output_folder(spark, output_dir, "repair_unit_errors")
    return clean_with_unit_repair(
        forms_df, SURVEY_SPEC, ROW_ID, ["site_id", "month_start"], output_path
    )


@frees_scratch
def clean_with_suggested_spec(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the questionnaire into ``clean`` with an inferred spec, and compare it with the handwritten spec."""
    df = read_table(spark, data_dir, "survey_wide")
    inferred_spec = suggest_spec(df, string_columns(df))
    output_path = output_folder(spark, output_dir, "clean_with_suggested_spec")
    diff_df = compare_specs(
        df, QUESTIONNAIRE_SPEC, inferred_spec, ROW_ID, f"{output_path}/clean"
    )
    return describe_spec(spark, inferred_spec).join(diff_df, "column_name")


@frees_scratch
def quarantine_bad_forms(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine mostly empty forms so that imputation does not fabricate responses, and clean the rest."""
    output_path = output_folder(spark, output_dir, "quarantine_bad_forms")
    return clean_with_quarantine(
        read_forms(spark, data_dir), SURVEY_SPEC, ROW_ID, output_path
    )


@frees_scratch
def null_reader_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the unused column and replace CSV missing-value tokens with null."""
    forms_df = read_forms(spark, data_dir, ROW_ID, *FORM_COLUMNS)
    return stages.nullify_reader_tokens(
        columns.drop_columns(forms_df, SURVEY_SPEC.drop), SURVEY_SPEC
    )


@frees_scratch
def parse_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw measure strings as numbers. Unparseable values become null."""
    return columns.parse_numbers(
        read_forms(spark, data_dir, ROW_ID, *SURVEY_SPEC.measures), SURVEY_SPEC.measures
    )


@frees_scratch
def encode_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the yes/no answers as 1, 0 or null."""
    return columns.encode_binary(
        read_forms(spark, data_dir, ROW_ID, *SURVEY_SPEC.flags), SURVEY_SPEC.flags
    )


@frees_scratch
def normalize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize categorical values and replace sentinels with null."""
    return stages.cast_columns(
        read_forms(spark, data_dir, ROW_ID, *SURVEY_SPEC.categories), CATEGORIES_SPEC
    )


@frees_scratch
def mask_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast all answer columns and replace out-of-range measures with null, without dropping rows."""
    return read_masked_forms(spark, data_dir, SURVEY_SPEC, ROW_ID)
