"""Jobs that analyze distributions, correlations and drift in the survey."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.jobs.inputs import (
    ROW_ID,
    SURVEY_SPEC,
    WEIGHT_CLASS,
    read_masked_forms,
    month_start,
    materialize_clean_forms,
    build_survey_cleaning,
)
from tablewash.profiling import describe, distributions, relations
from tablewash.sources.scratch import frees_scratch, materialize


@frees_scratch
def measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's histogram before and after cleaning, showing the spike caused by imputation."""
    cleaning = build_survey_cleaning(spark, data_dir)
    return distributions.compute_histograms(
        {"n_masked": cleaning.masked, "n_clean": cleaning.clean()}, SURVEY_SPEC.ranges
    )


@frees_scratch
def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute linear and rank correlations between the cleaned measures."""
    forms_df = materialize_clean_forms(spark, data_dir, ROW_ID, *SURVEY_SPEC.measures)
    return relations.compute_correlations(forms_df, SURVEY_SPEC.measures, ROW_ID)


@frees_scratch
def class_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each cleaned measure, grouped by weight class."""
    forms_df = materialize_clean_forms(
        spark, data_dir, WEIGHT_CLASS, *SURVEY_SPEC.measures
    )
    return describe.describe_groups(forms_df, SURVEY_SPEC.measures, by=[WEIGHT_CLASS])


@frees_scratch
def class_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate each flag and category against weight class to find over-represented answers."""
    feature_cols = [name for name in SURVEY_SPEC.labels if name != WEIGHT_CLASS]
    return relations.compute_crosstabs(
        build_survey_cleaning(spark, data_dir).clean(), feature_cols, WEIGHT_CLASS
    )


@frees_scratch
def category_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise association strength between the cleaned flag and categorical columns."""
    return relations.compute_associations(
        build_survey_cleaning(spark, data_dir).clean(), SURVEY_SPEC.labels
    )


@frees_scratch
def monthly_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly drift in answer distributions and missing rates relative to the full survey."""
    dated_df = read_masked_forms(spark, data_dir, SURVEY_SPEC, "answered_at").filter(
        F.col("answered_at").isNotNull()
    )
    monthly_df = dated_df.withColumn("month_start", month_start("answered_at")).drop(
        "answered_at"
    )
    return distributions.compute_drift(
        materialize(monthly_df, "forms-by-month"), SURVEY_SPEC, "month_start"
    )
