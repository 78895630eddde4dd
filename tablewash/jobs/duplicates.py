"""Jobs that detect, count and remove duplicate forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewash.jobs.inputs import (
    ANSWER_COLUMNS,
    ROW_ID,
    SURVEY_SPEC,
    read_masked_forms,
    read_forms,
    materialize_masked_forms,
)
from tablewash.operators import dedup, near_duplicates
from tablewash.plans import audit
from tablewash.sources.scratch import frees_scratch


@frees_scratch
def flag_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag raw forms whose answers exactly duplicate an earlier form's, without dropping rows."""
    return dedup.flag_duplicates(
        read_forms(spark, data_dir, ROW_ID, *ANSWER_COLUMNS), ROW_ID
    )


@frees_scratch
def drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate forms after casting and masking, keeping the first occurrence. No values are imputed."""
    return dedup.drop_duplicates(
        read_masked_forms(spark, data_dir, SURVEY_SPEC, ROW_ID), ROW_ID, "n_copies"
    )


@frees_scratch
def dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates after each cleaning stage to show which stage introduces them."""
    return audit.count_duplicates_by_stage(
        read_forms(spark, data_dir), SURVEY_SPEC, ROW_ID
    )


@frees_scratch
def trace_removed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each dropped form to the retained form and the cleaning stage at which they became duplicates."""
    lineage_df = audit.trace_removed_rows(
        read_forms(spark, data_dir), SURVEY_SPEC, ROW_ID
    )
    return lineage_df.withColumnRenamed("kept_id", "kept_row_id")


@frees_scratch
def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate forms within each site, including all transitive matches."""
    forms_df = materialize_masked_forms(spark, data_dir, SURVEY_SPEC, ROW_ID, "site_id")
    return near_duplicates.near_duplicate_clusters(
        forms_df, ROW_ID, ANSWER_COLUMNS, by=["site_id"]
    )
