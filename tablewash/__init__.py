"""Clean and profile dirty tables with Spark.

Declare a table's columns in a ``CleaningSpec`` and call ``clean``, or compose the individual operators and
reports exported here. More specialised ones are available in the subpackages.
"""

from tablewash.operators.columns import (
    as_categorical,
    drop_columns,
    encode_binary,
    mask_out_of_range,
    missing_mask,
    normalize_text,
    null_na_tokens,
    null_sentinels,
    parse_numbers,
    select_role,
    transform_columns,
)
from tablewash.operators.dedup import (
    dedup_report,
    drop_duplicates,
    duplicate_count,
    flag_duplicates,
)
from tablewash.operators.frequencies import modes
from tablewash.operators.impute import (
    fill_missing,
    imputation_report,
    impute_binary,
    impute_median,
    impute_mode,
)
from tablewash.operators.quantiles import medians
from tablewash.plans.audit import stage_samples
from tablewash.plans.cleaning import Cleaning, CleaningModel, clean, clean_to_csv
from tablewash.plans.folders import clean_file, clean_folder
from tablewash.profiling.describe import (
    describe_binary,
    describe_categorical,
    describe_numeric,
    describe_table,
)
from tablewash.profiling.inference import suggest_spec
from tablewash.profiling.overview import (
    column_info,
    distinct_values,
    head,
    null_counts,
    sample_values,
    shape,
)
from tablewash.sources.csv import read_csv, write_csv
from tablewash.sources.deliveries import read_deliveries
from tablewash.sources.files import file_manifest
from tablewash.sources.scratch import frees_scratch, release_scratch
from tablewash.sources.versions import VersionStore, table_fingerprint
from tablewash.spec import CleaningSpec

__all__ = [
    "Cleaning",
    "CleaningModel",
    "CleaningSpec",
    "VersionStore",
    "as_categorical",
    "clean",
    "clean_file",
    "clean_folder",
    "clean_to_csv",
    "column_info",
    "dedup_report",
    "describe_binary",
    "describe_categorical",
    "describe_numeric",
    "describe_table",
    "distinct_values",
    "drop_columns",
    "drop_duplicates",
    "duplicate_count",
    "encode_binary",
    "file_manifest",
    "fill_missing",
    "flag_duplicates",
    "frees_scratch",
    "head",
    "imputation_report",
    "impute_binary",
    "impute_median",
    "impute_mode",
    "mask_out_of_range",
    "medians",
    "missing_mask",
    "modes",
    "normalize_text",
    "null_counts",
    "null_na_tokens",
    "null_sentinels",
    "parse_numbers",
    "read_csv",
    "read_deliveries",
    "release_scratch",
    "sample_values",
    "select_role",
    "shape",
    "stage_samples",
    "suggest_spec",
    "table_fingerprint",
    "transform_columns",
    "write_csv",
]
