"""Single-operator jobs for quick data exploration and basic cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewash import functions
from tablewash.frames import col
from tablewash.jobs.inputs import (
    ANSWER_COLUMNS,
    FLAGS_SPEC,
    FORM_COLUMNS,
    ROW_ID,
    SURVEY_SPEC,
    read_forms,
)
from tablewash.operators import columns, dedup, impute, quantiles, stages
from tablewash.profiling import describe, overview
from tablewash.sources.scratch import frees_scratch
from tablewash.sources.tables import read_table
from tablewash.spec import CATEGORY, FLAG, MEASURE

UNANSWERED = "unanswered"


def _read_interviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "survey_target")


def _read_typed_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages.cast_columns(
        columns.select_role(read_forms(spark, data_dir), SURVEY_SPEC, FLAG, [ROW_ID]),
        FLAGS_SPEC,
    )


@frees_scratch
def shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw survey's rows and form columns."""
    return overview.shape(read_forms(spark, data_dir, *FORM_COLUMNS))


@frees_scratch
def head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the first five raw forms."""
    return overview.head(read_forms(spark, data_dir), ROW_ID)


@frees_scratch
def sample_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the first twenty distinct raw values of each answer column."""
    return overview.sample_values(read_forms(spark, data_dir), ANSWER_COLUMNS, ROW_ID)


@frees_scratch
def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw forms that are exact duplicates on the answer columns."""
    return dedup.duplicate_count(read_forms(spark, data_dir, *ANSWER_COLUMNS))


@frees_scratch
def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the follow-up interview columns with their data types and non-null counts."""
    return overview.column_info(_read_interviews(spark, data_dir))


@frees_scratch
def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null and NaN values in each column of the follow-up interviews."""
    return overview.null_counts(_read_interviews(spark, data_dir))


@frees_scratch
def medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median of each measure in the follow-up interviews."""
    return quantiles.medians(_read_interviews(spark, data_dir), SURVEY_SPEC.measures)


@frees_scratch
def is_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag out-of-range measures in the follow-up interviews."""
    measures_df = columns.select_role(
        _read_interviews(spark, data_dir), SURVEY_SPEC, MEASURE, [ROW_ID]
    )
    flags = {
        name: functions.is_out_of_range(col(name), low, high)
        for name, (low, high) in SURVEY_SPEC.ranges.items()
    }
    return measures_df.withColumns(flags)


@frees_scratch
def null_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace raw values that exactly match a sentinel with null, leaving all others unchanged."""
    return columns.null_sentinels(read_forms(spark, data_dir, ROW_ID, *FORM_COLUMNS))


@frees_scratch
def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing categories with 'unanswered', for analyses where imputed values would be misleading."""
    categories_df = columns.select_role(
        stages.cast_columns(read_forms(spark, data_dir), SURVEY_SPEC),
        SURVEY_SPEC,
        CATEGORY,
        [ROW_ID],
    )
    return impute.fill_missing(
        categories_df, dict.fromkeys(SURVEY_SPEC.categories, UNANSWERED)
    )


@frees_scratch
def impute_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing flags with the column mode (0 or 1)."""
    return impute.impute_binary(_read_typed_flags(spark, data_dir), SURVEY_SPEC.flags)


@frees_scratch
def describe_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, distinct count and mode of each encoded flag."""
    return describe.describe_binary(
        _read_typed_flags(spark, data_dir), SURVEY_SPEC.flags
    )
