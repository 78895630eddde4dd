"""Read and write CSV tables whose files all share one schema.

Every column is read as a string; a ``CleaningSpec`` assigns the types. For directories in which
headers vary between files, see ``tablewash.sources.deliveries``.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tablewash.frames import cols
from tablewash.functions.scalar import to_text
from tablewash.functions.tokens import READER_NA_TOKENS
from tablewash.operators.columns import null_na_tokens, transform_columns
from tablewash.operators.lookup import lookup_join
from tablewash.sources import deliveries
from tablewash.sources.files import FileListing, is_hidden, list_files
from tablewash.sources.filesystem import exists, literal_glob
from tablewash.sources.scratch import frees_scratch, materialize
from tablewash.sources.tables import check_replaceable

logger = logging.getLogger(__name__)

# Multiline CSV files are not splittable on read, so cap each output file at a size one task can handle.
ROWS_PER_FILE = 2_000_000

# Escape quotes by doubling them rather than with a backslash, and preserve surrounding whitespace.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# This option defaults to the NUL character, which the reader would then drop next to a quote.
_READ_DIALECT = _DIALECT | {"charToEscapeQuoteEscaping": '"'}


@frees_scratch
def read_csv(
    spark: SparkSession,
    path: str,
    tokens: Collection[str] = READER_NA_TOKENS,
    order_as: str | None = None,
    pad_short: bool = True,
    **options: str | bool,
) -> DataFrame:
    """Read a CSV file or directory as string columns named by its header, converting ``tokens`` to null.

    Multiline fields are supported, and large files are still split across tasks. Records with too few fields
    are padded with nulls, unless ``pad_short`` is false. Extra fields or a mismatched header fail the read.
    ``order_as`` adds a unique sort key column that orders rows by file name and record position.

    Falls back to Spark's built-in reader if dialect ``options`` are given or ``path`` is a glob pattern.
    That reader uses one task per file and also fails on records with too few fields.
    """
    if options or not exists(spark, path):
        return null_na_tokens(
            _read_with_dialect(spark, path, order_as, options), tokens
        )
    listing = list_files(spark, path)
    columns = _read_first_header(listing)
    parsed_df = deliveries.parse_files(listing, columns, tokens, hash_all=False)

    has_width_mismatch = F.col("width") != len(columns)
    has_too_few_fields = F.lit(not pad_short) & (F.col("surplus_fields") < 0)
    reason = (
        F.when(has_width_mismatch, deliveries.BAD_HEADER)
        .when(has_too_few_fields, "too_few_fields")
        .otherwise(F.col("reason"))
    )
    # Simple predicates are checked against Parquet statistics, so row groups with only valid records are skipped.
    is_suspect = has_width_mismatch | has_too_few_fields | F.col("reason").isNotNull()
    errors_by_reason = parsed_df.filter(
        is_suspect & (reason != deliveries.EMPTY)
    ).groupBy(reason)
    for error_reason, n_records, first_record in errors_by_reason.agg(
        F.count("*"), F.min(F.struct("path", "record_no"))
    ).collect():
        if error_reason != deliveries.HIDDEN_NAME:
            raise ValueError(
                f"{error_reason} in {n_records} records of {path}, first in record {first_record.record_no} of {first_record.path}"
            )
        logger.warning(
            "skipped %d files with hidden names in %s, such as %s",
            n_records,
            path,
            first_record.path,
        )
    order_columns = [F.struct("path", "record_no").alias(order_as)] if order_as else []
    return parsed_df.filter("record_no > 0").select("cells.*", *order_columns)


def _read_first_header(listing: FileListing) -> list[str]:
    """Return the column names from the header of the first non-empty, non-hidden file."""
    reader = listing.files.sparkSession.read.options(
        **_READ_DIALECT | {"header": False, "multiLine": True}
    )
    [first_path] = (
        listing.files.filter(~is_hidden() & (F.col("size") > 0))
        .agg(F.min("path"))
        .first()
    )
    if not first_path or not (
        header := reader.csv(literal_glob(f"{listing.root}/{first_path}")).first()
    ):
        raise ValueError(f"no CSV header was found in {listing.root}")
    return [field or "" for field in header]


def _read_with_dialect(
    spark: SparkSession, path: str, order_as: str | None, options: dict[str, str | bool]
) -> DataFrame:
    strict_options = {
        "mode": "FAILFAST",
        "enforceSchema": False,
        "columnPruning": False,
        "multiLine": True,
    }
    df = spark.read.options(**(_READ_DIALECT | strict_options | options)).csv(path)
    sort_key = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("row"),
    )
    return df.withColumn(order_as, sort_key) if order_as else df


def write_csv(df: DataFrame, folder: str) -> None:
    """Write a directory of UTF-8 CSV files, each with a header, overwriting any previous CSV output.

    Nulls are written as empty fields and empty strings as ``""``, so values round-trip via ``read_written_csv``.
    The exception is a single-column table, whose nulls are also written as ``""`` because blank lines are skipped.
    """
    check_replaceable(df.sparkSession, folder, "csv")
    if len(df.columns) == 1:
        df = transform_columns(
            df, df.columns, lambda column: F.coalesce(to_text(column), F.lit(""))
        )
    df.write.mode("overwrite").options(
        **_DIALECT, lineSep="\n", maxRecordsPerFile=ROWS_PER_FILE
    ).csv(folder)


def read_written_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_csv`` losslessly, without converting any NA tokens to null."""
    read_options = {"multiLine": True, "lineSep": "\n", "mode": "FAILFAST"}
    if any(isinstance(field.dataType, StringType) for field in schema):
        # Spark replaces empty fields with nullValue, then converts every match to null. The default
        # would turn empty strings into nulls, so use a random token that cannot collide with the data.
        read_options["nullValue"] = uuid.uuid4().hex
    return (
        spark.read.schema(schema)
        .options(**_READ_DIALECT, **read_options)
        .csv(literal_glob(folder))
    )


def read_written_in_order(
    spark: SparkSession, folder: str, schema: StructType, position_column: str
) -> DataFrame:
    """Read like ``read_written_csv``, adding a 1-based row number that continues across files in name order."""
    # Each file is read in full by a single task, so its record ids are consecutive.
    source_columns = {
        "_file": F.col("_metadata.file_name"),
        "_id": F.monotonically_increasing_id(),
    }
    records_df = materialize(
        read_written_csv(spark, folder, schema).withColumns(source_columns),
        "written-records",
    )
    file_stats_df = records_df.groupBy("_file").agg(
        F.max("_id").alias("_last"), F.count("*").alias("_n")
    )
    offsets_df = file_stats_df.select(
        "_file",
        (F.sum("_n").over(Window.orderBy("_file")) - F.col("_last")).alias("_shift"),
    )
    return lookup_join(records_df, offsets_df, ["_file"]).select(
        F.expr("_id + _shift").alias(position_column), *cols(schema.names)
    )
