"""Cleaning specs and shared job inputs for the diet and activity survey."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.frames import cols, require_columns
from tablewash.operators import stages
from tablewash.plans.cleaning import Cleaning
from tablewash.sources.scratch import materialize, new_persistent_path
from tablewash.sources.tables import read_table
from tablewash.spec import CleaningSpec

ROW_ID = "row_id"

# Inclusive valid range for each measure.
VALID_RANGES = {
    "age": (5, 120),  # years
    "height": (1.3, 2.2),  # metres
    "weight": (30, 200),  # kilograms
    "fcvc": (1, 3),  # vegetable score
    "ncp": (1, 3),  # meals per day
    "ch2o": (1, 3),  # litres of water per day
    "faf": (0, 5),  # physical activity
    "tue": (0, 3),  # screen time
}

# Survey columns grouped by role.
SURVEY_SPEC = CleaningSpec(
    measures=list(VALID_RANGES),
    flags=["family_history_with_overweight", "favc", "smoke", "scc"],
    categories=["gender", "caec", "calc", "mtrans", "nobeyesdad"],
    drop=["mixed_type_col"],
    ranges=VALID_RANGES,
)
MEASURES_SPEC = SURVEY_SPEC.only(SURVEY_SPEC.measures)
FLAGS_SPEC = SURVEY_SPEC.only(SURVEY_SPEC.flags)
CATEGORIES_SPEC = SURVEY_SPEC.only(SURVEY_SPEC.categories)
LABELS_SPEC = SURVEY_SPEC.only(SURVEY_SPEC.labels)

WEIGHT_CLASS = "nobeyesdad"
ANSWER_COLUMNS = SURVEY_SPEC.columns
FORM_COLUMNS = (*ANSWER_COLUMNS, *SURVEY_SPEC.drop)

_AMOUNT_COLUMNS = [f"amount_{i:02d}" for i in range(1, 61)]

# Spec for the wide food questionnaire table: weekly servings, foods eaten and cooking methods.
QUESTIONNAIRE_SPEC = CleaningSpec(
    measures=_AMOUNT_COLUMNS,
    flags=[f"eats_{i:02d}" for i in range(1, 31)],
    categories=[f"style_{i:02d}" for i in range(1, 31)],
    ranges=dict.fromkeys(_AMOUNT_COLUMNS, (0, 50)),
)

# Forms received before this date are the historical baseline for later processing.
HISTORY_END_DATE = "2025-01-01"


def is_before(column: str, cutoff: str) -> Column:
    """Return a predicate that is true when a ``timestamp_ntz`` column is earlier than ``cutoff``."""
    return F.col(column) < F.lit(cutoff).cast("timestamp_ntz")


def month_start(column: str) -> Column:
    """Truncate a ``timestamp_ntz`` column to the first day of the month."""
    return F.trunc(F.col(column).cast("date"), "month")


def read_forms(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the raw forms, selecting ``columns`` if given. Fail fast if a requested column is missing."""
    forms = read_table(spark, data_dir, "survey_raw")
    require_columns(forms, columns)
    return forms.select(*cols(columns)) if columns else forms


def read_masked_forms(
    spark: SparkSession, data_dir: str, spec: CleaningSpec, *passthrough_columns: str
) -> DataFrame:
    """Read ``passthrough_columns`` and the spec's columns, casting the latter and masking their invalid values."""
    return stages.masked(
        read_forms(spark, data_dir, *passthrough_columns, *spec.columns), spec
    )


def materialize_masked_forms(
    spark: SparkSession, data_dir: str, spec: CleaningSpec, *passthrough_columns: str
) -> DataFrame:
    """Materialize the result of ``read_masked_forms`` so that multi-pass jobs parse the forms only once."""
    return materialize(
        read_masked_forms(spark, data_dir, spec, *passthrough_columns), "masked-forms"
    )


def build_survey_cleaning(spark: SparkSession, data_dir: str) -> Cleaning:
    """Build the cleaning pipeline over the survey's row IDs and answer columns."""
    return Cleaning(
        materialize_masked_forms(spark, data_dir, SURVEY_SPEC, ROW_ID),
        SURVEY_SPEC,
        ROW_ID,
    )


def materialize_clean_forms(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Materialize the given columns of the cleaned survey for multi-pass jobs."""
    return materialize(
        build_survey_cleaning(spark, data_dir).clean().select(*columns), "clean-forms"
    )


def output_folder(spark: SparkSession, output_dir: str | None, job: str) -> str:
    """Return ``output_dir`` if given, otherwise a new path for the job in the cluster's shared directory."""
    return (
        str(output_dir).rstrip("/") if output_dir else new_persistent_path(spark, job)
    )
