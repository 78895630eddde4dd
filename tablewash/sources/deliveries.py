"""Parse and validate incoming CSV files, which have individual headers and may be malformed.

Spark's CSV reader applies one header to a whole directory and cannot distinguish records with too few
fields from those with too many. This module loads files as rows and splits them into records and fields
with built-in expressions, so every record keeps its source metadata and gets a validation result.

CSV dialect: UTF-8 with an optional byte order mark; comma delimiter; LF or CRLF; blank lines skipped;
quoted fields may contain commas, line breaks and doubled quotes. An unclosed quote is treated as literal
text, a CR at the end of a file terminates the line, and compressed files are decompressed. The same rules
apply regardless of file size.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.frames import cols
from tablewash.functions.scalar import null_tokens
from tablewash.functions.tokens import READER_NA_TOKENS
from tablewash.operators.lookup import lookup_join, materialize_lookup_table
from tablewash.sources.files import (
    FileListing,
    is_hidden,
    is_read_by_lines,
    list_files,
    read_files,
    read_lines,
)
from tablewash.sources.large_files import split_records
from tablewash.sources.scratch import frees_scratch, materialize

OK = "ok"
EMPTY = "empty"
BAD_HEADER = "bad_header"
HIDDEN_NAME = "hidden_name"
TOO_MANY_FIELDS = "too_many_fields"

# Possessive quantifiers keep matching time linear and stack usage constant, regardless of field length.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?![ \t]*+(?:\r?\n|\z)){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def _extract_records(text: Column) -> Column:
    body = F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)
    return F.regexp_extract_all(F.concat(body, F.lit("\n")), F.lit(_RECORD_PATTERN), 0)


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unquoted).otherwise(field)


def _fields(record: Column) -> Column:
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def parse_deliveries(
    files: DataFrame,
    columns: Sequence[str],
    tokens: Collection[str] = READER_NA_TOKENS,
    any_case: bool = False,
) -> DataFrame:
    """Parse each file's ``content`` into records and select the expected ``columns`` by name.

    Header matching is case-sensitive unless ``any_case`` is set. Other input columns pass through. Each file
    produces a header row with ``record_no`` 0, even if it has no header, plus one row per data record, with:

    * ``status``: the file status; 'empty', 'bad_header' if an expected column is missing or duplicated, or 'ok';
    * ``width`` and ``surplus_fields``: the header's field count, and the record's field count minus that;
    * ``reason`` and ``record``: the rejection reason and raw text; both null for accepted rows;
    * ``cells``: a struct of the expected columns as strings; ``tokens`` and missing fields become null.
    """
    metadata_cols = [name for name in files.columns if name != "content"]
    split_df = files.select(
        *cols(metadata_cols),
        _extract_records(F.col("content").cast("string")).alias("records"),
    )
    layout_df = split_df.withColumn("header", _fields(F.get("records", 0))).withColumns(
        _parse_header_layout(columns, any_case)
    )
    layout_df = layout_df.drop("header")
    records = layout_df.select(
        "*", F.posexplode_outer("records").alias("record_no", "record")
    ).drop("records")
    return _validate_records(records, metadata_cols, columns, tokens)


@frees_scratch
def read_deliveries(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    tokens: Collection[str] = READER_NA_TOKENS,
    any_case: bool = False,
) -> DataFrame:
    """Read a CSV file, or all files under a directory, with ``parse_files``."""
    return parse_files(list_files(spark, path), columns, tokens, any_case)


@frees_scratch
def parse_files(
    listing: FileListing,
    columns: Sequence[str],
    tokens: Collection[str],
    any_case: bool = False,
    hash_all: bool = True,
) -> DataFrame:
    """Parse the listed files as in ``parse_deliveries`` and materialize them with ``path``, ``size`` and ``md5``.

    Small files are parsed by the task that reads them; large files are split across tasks. Hidden files
    are rejected as 'hidden_name' without being parsed. Computing an MD5 requires a single task to scan the
    whole file, so disabling ``hash_all`` skips it for hidden files and files read line by line.
    """
    files = read_files(listing, ~is_hidden() & ~is_read_by_lines(), hash_all)
    whole_files_df = parse_deliveries(files, columns, tokens, any_case)
    hidden_overrides = {
        name: F.when(is_hidden(), HIDDEN_NAME).otherwise(F.col(name))
        for name in ("status", "reason")
    }
    parsed_df = materialize(
        whole_files_df.withColumns(hidden_overrides), "parsed-files"
    )
    if (lines := read_lines(listing)) is None:
        return parsed_df

    # Each file read line by line has an 'empty' placeholder row, which is kept only if no header is found.
    metadata_cols = ["path", "size", "md5"]
    placeholders = parsed_df.filter(is_read_by_lines())
    headers, records = split_records(lines)
    headers = headers.select("path", _fields(F.col("record")).alias("header"))
    layouts = (
        placeholders.select(*metadata_cols)
        .join(headers, "path")
        .withColumns(_parse_header_layout(columns, any_case))
        .drop("header")
    )
    layouts, layout_bytes = materialize_lookup_table(layouts, "layouts")
    validated_df = _validate_records(
        lookup_join(records, layouts, ["path"], "inner", layout_bytes),
        metadata_cols,
        columns,
        tokens,
    )
    large_files_df = materialize(
        validated_df.unionByName(placeholders.join(layouts, "path", "left_anti")),
        "parsed-large-files",
    )
    return parsed_df.filter(~is_read_by_lines()).unionByName(large_files_df)


def _parse_header_layout(columns: Sequence[str], any_case: bool) -> dict[str, Column]:
    """Build expressions that derive the file status, field count and expected column positions from ``header``."""
    header, expected = F.col("header"), F.lit(list(columns))
    if any_case:
        header, expected = (
            F.transform(names, lambda name: F.lower(name))
            for names in (header, expected)
        )
    is_valid_header = F.forall(
        expected,
        lambda name: F.size(F.filter(header, lambda field: field == name)) == 1,
    )
    return {
        "status": F.when(header.isNull(), EMPTY)
        .when(is_valid_header, OK)
        .otherwise(BAD_HEADER),
        "width": F.array_size(header),
        "positions": F.transform(
            expected, lambda name: (F.array_position(header, name) - 1).cast("int")
        ),
    }


def _validate_records(
    records: DataFrame,
    metadata_cols: Sequence[str],
    columns: Sequence[str],
    tokens: Collection[str],
) -> DataFrame:
    """Validate each ``record`` against its file's header layout and extract the expected columns."""
    record_no = F.col("record_no")
    status = F.col("status")
    surplus_fields = F.array_size("fields") - F.col("width")
    reason = F.when(status != OK, status).when(surplus_fields > 0, TOO_MANY_FIELDS)
    selected_fields = F.transform(
        "positions", lambda position: F.get("fields", position)
    )
    validated_df = records.withColumn("fields", _fields(F.col("record"))).select(
        *cols(metadata_cols),
        F.zeroifnull(record_no).cast("long").alias("record_no"),
        status,
        "width",
        surplus_fields.alias("surplus_fields"),
        reason.alias("reason"),
        F.when(reason.isNotNull(), F.col("record")).alias("record"),
        F.when(
            reason.isNull() & (record_no > 0),
            F.transform(selected_fields, lambda c: null_tokens(c, tokens)),
        ).alias("cells"),
    )
    return validated_df.withColumn(
        "cells",
        F.struct(*(F.col("cells")[i].alias(name) for i, name in enumerate(columns))),
    )


def get_accepted_records(
    parsed_df: DataFrame,
    passthrough_cols: Sequence[str] = (),
    with_headers: bool = False,
) -> DataFrame:
    """Return the valid records, with ``passthrough_cols`` followed by the expected columns.

    ``with_headers`` also keeps row 0 of each valid file, so header-only files still appear in the result.
    """
    accepted_df = parsed_df.filter(
        "reason IS NULL" if with_headers else "reason IS NULL AND record_no > 0"
    )
    return accepted_df.select(*cols(passthrough_cols), "cells.*")


def get_rejected_records(
    parsed_df: DataFrame, metadata_cols: Sequence[str]
) -> DataFrame:
    """Return rejected records with their ``reason`` and raw text. Rejected files are included in full, from row 0."""
    return parsed_df.filter(F.col("reason").isNotNull()).select(
        *cols(metadata_cols), "record_no", "reason", "record"
    )


def build_validation_report(
    parsed_df: DataFrame, metadata_cols: Sequence[str]
) -> DataFrame:
    """Return one row per file with its ``status`` and counts of total, short, long and accepted records."""
    is_record = F.col("record_no") > 0
    surplus_fields = F.col("surplus_fields")
    return parsed_df.groupBy(*cols(metadata_cols), "status").agg(
        F.count_if(is_record).alias("n_records"),
        F.count_if(is_record & (surplus_fields < 0)).alias("n_short"),
        F.count_if(is_record & (surplus_fields > 0)).alias("n_long"),
        F.count_if(is_record & F.col("reason").isNull()).alias("n_accepted"),
    )
