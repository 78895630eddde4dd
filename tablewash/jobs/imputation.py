"""Jobs that impute missing survey values and report on the effects of imputation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewash.jobs.inputs import (
    ANSWER_COLUMNS,
    LABELS_SPEC,
    MEASURES_SPEC,
    VALID_RANGES,
    ROW_ID,
    SURVEY_SPEC,
    WEIGHT_CLASS,
    read_masked_forms,
    output_folder,
    read_forms,
    materialize_masked_forms,
)
from tablewash.operators import chained, donors, impute
from tablewash.plans import audit
from tablewash.plans.cleaning import CleaningModel
from tablewash.sources.filesystem import write_json
from tablewash.sources.scratch import frees_scratch
from tablewash.sources.tables import read_table, write_table

# Measures used to compute the distance between respondents in nearest-neighbour imputation.
BODY_MEASURES = ("age", "height", "weight")


@frees_scratch
def impute_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing measures with each column's exact median."""
    return impute.impute_median(
        materialize_masked_forms(spark, data_dir, MEASURES_SPEC, ROW_ID),
        SURVEY_SPEC.measures,
        "n_filled",
    )


@frees_scratch
def impute_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing flags and categories with each column's mode."""
    return impute.impute_mode(
        read_masked_forms(spark, data_dir, LABELS_SPEC, ROW_ID),
        SURVEY_SPEC.labels,
        "n_filled",
    )


@frees_scratch
def impute_approx_medians(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fill missing measures with medians estimated in one pass, and write those to ``fill_values.json``."""
    forms = read_masked_forms(spark, data_dir, MEASURES_SPEC, ROW_ID)
    fill_values = impute.fit_approx_medians(forms, SURVEY_SPEC.measures)
    write_json(
        spark,
        f"{output_folder(spark, output_dir, 'impute_approx_medians')}/fill_values.json",
        fill_values,
    )
    return impute.fill_missing(forms, fill_values, "n_filled")


@frees_scratch
def impute_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values per site, falling back to global fill values when a site has no observed values."""
    return impute.impute_by_group(
        materialize_masked_forms(spark, data_dir, SURVEY_SPEC, ROW_ID, "site_id"),
        SURVEY_SPEC,
        "site_id",
    )


@frees_scratch
def impute_chained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each missing measure from the form's other measures, preserving the relationships between them."""
    return chained.impute_chained(
        materialize_masked_forms(spark, data_dir, MEASURES_SPEC, ROW_ID),
        MEASURES_SPEC,
        ROW_ID,
    )


@frees_scratch
def impute_nearest_donor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each missing weight class from the nearest neighbour by age, height and weight."""
    forms = materialize_masked_forms(
        spark, data_dir, SURVEY_SPEC.only((*BODY_MEASURES, WEIGHT_CLASS)), ROW_ID
    )
    donor_matches = donors.nearest_donors(
        forms,
        ROW_ID,
        WEIGHT_CLASS,
        {name: VALID_RANGES[name] for name in BODY_MEASURES},
    )
    return donor_matches.withColumnRenamed("donor_id", "donor_row_id")


@frees_scratch
def imputation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fill value and missing count for each answer column."""
    return impute.imputation_report(
        materialize_masked_forms(spark, data_dir, SURVEY_SPEC), SURVEY_SPEC
    )


@frees_scratch
def imputation_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how imputation and deduplication change each measure's central tendency and spread."""
    return audit.imputation_shift(read_forms(spark, data_dir), SURVEY_SPEC, ROW_ID)


@frees_scratch
def cell_repair_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an audit trail of every replaced cell to the ``repair_log`` table and return it."""
    forms = read_forms(spark, data_dir, ROW_ID, *ANSWER_COLUMNS)
    log = audit.repair_log(forms, CleaningModel.fit(forms, SURVEY_SPEC), ROW_ID)
    return write_table(
        log, f"{output_folder(spark, output_dir, 'cell_repair_log')}/repair_log"
    )


@frees_scratch
def compare_with_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate observed and imputed answers against the ground truth from follow-up interviews."""
    ground_truth = read_table(spark, data_dir, "survey_target")
    return audit.compare_with_ground_truth(
        read_forms(spark, data_dir), ground_truth, SURVEY_SPEC, ROW_ID
    )
