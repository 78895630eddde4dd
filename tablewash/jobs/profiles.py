"""Jobs that profile tables before, during and after cleaning."""

from __future__ import annotations

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.frames import string_columns, union_all, add_missing_column_rows
from tablewash.jobs.inputs import (
    ANSWER_COLUMNS,
    FORM_COLUMNS,
    MEASURES_SPEC,
    QUESTIONNAIRE_SPEC,
    ROW_ID,
    SURVEY_SPEC,
    read_masked_forms,
    month_start,
    output_folder,
    read_forms,
    materialize_clean_forms,
)
from tablewash.operators import frequencies
from tablewash.operators.columns import null_na_tokens
from tablewash.parallel import run_concurrently
from tablewash.plans import audit
from tablewash.profiling import describe, inference, overview, sketches
from tablewash.sources.filesystem import write_json
from tablewash.sources.scratch import frees_scratch
from tablewash.sources.tables import read_table, write_table

LINE_ITEM_AMOUNTS = ("l_quantity", "l_extendedprice", "l_discount", "l_tax")
LINE_ITEM_CODES = (
    "l_orderkey",
    "l_partkey",
    "l_suppkey",
    "l_linenumber",
    "l_returnflag",
    "l_linestatus",
)

REVIEWED_FORMS_PER_SITE = 20


def _read_forms_na_as_null(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return null_na_tokens(read_forms(spark, data_dir, *columns))


@frees_scratch
def inspect_raw_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an overview of the raw survey: size, types, counts, first rows and first distinct values."""
    return overview.inspect_table(
        _read_forms_na_as_null(spark, data_dir, ROW_ID, *FORM_COLUMNS), ROW_ID
    )


@frees_scratch
def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every distinct raw value per answer column, with its count and first occurrence."""
    return overview.distinct_values(
        _read_forms_na_as_null(spark, data_dir, ROW_ID, *ANSWER_COLUMNS),
        ANSWER_COLUMNS,
        ROW_ID,
    )


@frees_scratch
def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of raw forms, stratified by site, for manual review."""
    forms = read_forms(spark, data_dir, ROW_ID, "site_id", *ANSWER_COLUMNS)
    sample = overview.stratified_sample(
        forms, ROW_ID, "site_id", REVIEWED_FORMS_PER_SITE
    )
    return sample.select(
        ROW_ID,
        "site_id",
        "place",
        F.col("group_rows").alias("site_forms"),
        *ANSWER_COLUMNS,
    )


@frees_scratch
def stage_column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the survey's size, column types and missing counts at each cleaning stage."""
    return audit.stage_column_info(read_forms(spark, data_dir), SURVEY_SPEC, ROW_ID)


@frees_scratch
def stage_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each answer column's first distinct values after loading, casting and masking, for manual review."""
    return audit.stage_samples(
        read_forms(spark, data_dir, ROW_ID, *ANSWER_COLUMNS), SURVEY_SPEC, ROW_ID
    )


@frees_scratch
def summarize_clean_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the survey, then compute summary statistics and remaining missing counts per answer column."""
    return describe.describe_table(
        materialize_clean_forms(spark, data_dir, *ANSWER_COLUMNS), SURVEY_SPEC
    )


@frees_scratch
def profile_wide_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all 120 food questionnaire columns after casting and masking, without imputation."""
    return describe.profile_raw_table(
        read_table(spark, data_dir, "survey_wide"), QUESTIONNAIRE_SPEC
    )


@frees_scratch
def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics with exact quartiles for both high- and low-cardinality line item amounts."""
    return describe.describe_numeric(
        read_table(spark, data_dir, "lineitem"), LINE_ITEM_AMOUNTS
    )


@frees_scratch
def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, distinct count and mode of the raw flag, category and mixed-type columns."""
    columns = (*SURVEY_SPEC.labels, *SURVEY_SPEC.drop)
    return describe.describe_categorical(
        _read_forms_na_as_null(spark, data_dir, *columns), columns
    )


@frees_scratch
def exact_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact mode and the number of tied values for each line item key and code column."""
    return frequencies.modes(read_table(spark, data_dir, "lineitem"), LINE_ITEM_CODES)


@frees_scratch
def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, quartiles and tail quantiles of every measure per site in a single pass."""
    return sketches.approx_quantiles(
        read_masked_forms(spark, data_dir, MEASURES_SPEC, "site_id"),
        SURVEY_SPEC.measures,
        ["site_id"],
    )


@frees_scratch
def approx_distinct_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``monthly_sketches`` and use them to estimate each raw column's monthly and overall distinct counts."""
    forms = _read_forms_na_as_null(spark, data_dir, "received_at", *FORM_COLUMNS)
    forms = forms.withColumn("month", month_start("received_at"))
    folder = output_folder(spark, output_dir, "approx_distinct_counts")
    monthly_sketches = write_table(
        sketches.build_distinct_sketches(forms, FORM_COLUMNS, ["month"]),
        f"{folder}/monthly_sketches",
    )
    monthly_counts = sketches.estimate_distinct(
        monthly_sketches.withColumn("period", F.date_format("month", "yyyy-MM")),
        ["period"],
    )
    overall_counts = add_missing_column_rows(
        sketches.estimate_distinct(monthly_sketches),
        FORM_COLUMNS,
        zero=["n", "n_distinct"],
    )
    return monthly_counts.unionByName(overall_counts.withColumn("period", F.lit("all")))


@frees_scratch
def frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-frequency values in each raw column, such as defaults and placeholder codes."""
    return sketches.find_frequent_values(
        _read_forms_na_as_null(spark, data_dir, *FORM_COLUMNS), FORM_COLUMNS
    )


@frees_scratch
def infer_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer from its values whether each raw column is numeric, boolean, categorical or mixed."""
    return inference.infer_column_roles(
        read_forms(spark, data_dir, *FORM_COLUMNS), FORM_COLUMNS
    )


@frees_scratch
def suggest_cleaning_spec(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer cleaning specs for the survey and the questionnaire, ignoring their predefined specs.

    Returns one row per table and string column, and writes each spec to ``<table>.json``.
    """
    folder = output_folder(spark, output_dir, "suggest_cleaning_spec")

    def suggest_table_spec(table_name: str) -> DataFrame:
        table = read_table(spark, data_dir, table_name)
        spec = inference.suggest_spec(table, string_columns(table))
        write_json(spark, f"{folder}/{table_name}.json", asdict(spec))
        return inference.describe_spec(spark, spec).select(
            F.lit(table_name).alias("table_name"), "*"
        )

    return union_all(
        run_concurrently(
            spark,
            partial(suggest_table_spec, "survey_raw"),
            partial(suggest_table_spec, "survey_wide"),
        )
    )
