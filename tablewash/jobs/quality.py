"""Jobs that detect data quality issues in the raw forms and trace them to their source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewash.jobs.inputs import (
    ANSWER_COLUMNS,
    CATEGORIES_SPEC,
    MEASURES_SPEC,
    ROW_ID,
    SURVEY_SPEC,
    WEIGHT_CLASS,
    read_masked_forms,
    month_start,
    read_forms,
    materialize_masked_forms,
)
from tablewash.operators import columns, outliers, stages, units
from tablewash.profiling import missing, sites, spelling
from tablewash.sources.scratch import frees_scratch, materialize
from tablewash.sources.tables import read_table

# Squared Mahalanobis distance exceeded by 0.1% of rows, assuming eight normally distributed measures.
OUTLIER_DISTANCE_THRESHOLD = 26.12


@frees_scratch
def missing_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag missing values (null or NaN) in the follow-up interviews."""
    interviews = read_table(spark, data_dir, "survey_target").select(
        ROW_ID, *ANSWER_COLUMNS
    )
    return columns.missing_mask(interviews, ANSWER_COLUMNS, "n_missing")


@frees_scratch
def missing_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each answer column's missing values by reason: skipped, placeholder, out of range or unparseable."""
    return missing.missing_reasons(
        read_forms(spark, data_dir, *ANSWER_COLUMNS), SURVEY_SPEC
    )


@frees_scratch
def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missingness patterns across answer columns to help choose an imputation strategy."""
    return missing.find_missing_patterns(
        read_masked_forms(spark, data_dir, SURVEY_SPEC, ROW_ID), ANSWER_COLUMNS, ROW_ID
    )


@frees_scratch
def out_of_range_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every out-of-range value with its site and the bound it violates, for review at the source."""
    violations = missing.find_out_of_range_cells(
        read_forms(spark, data_dir), MEASURES_SPEC, [ROW_ID, "site_id"]
    )
    return violations.select(
        ROW_ID, "column_name", "site_id", "raw_value", "side", "bound"
    )


@frees_scratch
def junk_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the strings that fail numeric or boolean parsing, so that the token lists can be extended."""
    return missing.find_junk_tokens(read_forms(spark, data_dir), SURVEY_SPEC)


@frees_scratch
def site_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute form completeness per site, per district and overall."""
    return sites.site_quality(
        read_forms(spark, data_dir),
        read_table(spark, data_dir, "survey_sites"),
        SURVEY_SPEC,
    )


@frees_scratch
def unasked_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find questions that a site never asks, to distinguish structurally missing values from skipped answers."""
    return sites.find_unasked_questions(
        read_forms(spark, data_dir), SURVEY_SPEC, "site_id"
    )


@frees_scratch
def unit_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect measures submitted in the wrong unit per site and month, and report the conversion factor."""
    forms = read_forms(spark, data_dir).withColumn(
        "month_start", month_start("answered_at")
    )
    return units.detect_unit_errors(
        stages.cast_columns(forms, MEASURES_SPEC),
        MEASURES_SPEC,
        ["site_id", "month_start"],
    )


@frees_scratch
def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the raw spelling variants that normalise to each category value."""
    return spelling.count_spelling_variants(read_forms(spark, data_dir), SURVEY_SPEC)


@frees_scratch
def suggest_category_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories still misspelled after normalisation and suggest a frequent value as the likely correction."""
    return spelling.suggest_fixes(
        stages.cast_columns(read_forms(spark, data_dir), CATEGORIES_SPEC),
        SURVEY_SPEC.categories,
    )


@frees_scratch
def fence_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List values that are within the valid range but are IQR outliers for their weight class."""
    forms = materialize_masked_forms(
        spark, data_dir, SURVEY_SPEC.only((*SURVEY_SPEC.measures, WEIGHT_CLASS)), ROW_ID
    )
    return outliers.find_iqr_outliers(
        forms, SURVEY_SPEC.measures, ROW_ID, by=[WEIGHT_CLASS]
    )


@frees_scratch
def multivariate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use Mahalanobis distance to find forms whose measures are individually valid but jointly implausible."""
    forms = materialize_masked_forms(spark, data_dir, MEASURES_SPEC, ROW_ID)
    return outliers.find_mahalanobis_outliers(
        forms, SURVEY_SPEC.measures, ROW_ID, OUTLIER_DISTANCE_THRESHOLD
    )


@frees_scratch
def learn_valid_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a plausible range for each measure from the data, for comparison with the configured ranges."""
    typed_measures = stages.cast_columns(
        read_forms(spark, data_dir, *SURVEY_SPEC.measures), MEASURES_SPEC
    )
    return outliers.fit_ranges(
        materialize(typed_measures, "typed-measures"), SURVEY_SPEC.measures
    )
