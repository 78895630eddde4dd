"""Audit reports that show the effect of each cleaning stage on a raw table.

``id_column`` must be unique and non-null. Only that column and the columns named in the spec are used.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.frames import (
    unpivot_columns,
    col,
    cols,
    create_local_df,
    build_ranges_df,
    union_all,
)
from tablewash.functions.scalar import finite_or_null, null_tokens, to_text
from tablewash.operators import stages
from tablewash.operators.columns import mask_out_of_range
from tablewash.operators.impute import fill_missing, build_fill_values_df
from tablewash.operators.lookup import lookup_join
from tablewash.parallel import run_concurrently
from tablewash.plans.cleaning import Cleaning, CleaningModel
from tablewash.profiling.describe import describe_numeric
from tablewash.profiling.missing import find_missing_cells
from tablewash.profiling.overview import (
    SAMPLE_VALUES,
    column_info,
    find_earliest_values,
    rank_first_seen_values,
)
from tablewash.sources.scratch import materialize
from tablewash.sources.tables import write_table
from tablewash.spec import CATEGORY, FLAG, MEASURE, CleaningSpec


def _start(raw: DataFrame, spec: CleaningSpec, id_column: str) -> Cleaning:
    spec.check(raw)
    return Cleaning.start(
        raw.select(*cols((id_column, *spec.columns, *spec.drop))), spec, id_column
    )


def _union_stage_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        report.select(F.lit(stage).alias("stage"), "*")
        for stage, report in reports.items()
    )


def stage_column_info(raw: DataFrame, spec: CleaningSpec, id_column: str) -> DataFrame:
    """Return ``column_info`` for the spec's columns at each ``stage``: 'loaded', 'typed', 'masked' and 'clean'."""
    spec.check(raw)
    typed_df = materialize(
        stages.cast_columns(raw.select(*cols((id_column, *spec.columns))), spec),
        "typed",
    )
    pipeline = Cleaning(mask_out_of_range(typed_df, spec.ranges), spec, id_column)
    stage_dfs = {
        "loaded": stages.nullify_reader_tokens(raw, spec),
        "typed": typed_df,
        "masked": pipeline.masked,
        "clean": pipeline.clean(),
    }
    return _union_stage_reports(
        {
            stage: column_info(df.select(*cols(spec.columns)))
            for stage, df in stage_dfs.items()
        }
    )


def stage_samples(
    raw: DataFrame, spec: CleaningSpec, id_column: str, n: int = SAMPLE_VALUES
) -> DataFrame:
    """Return each string column's first ``n`` distinct values at 'loaded', 'typed' and, for measures, 'masked'.

    Each value is in ``value_number`` or ``value_text``, depending on its type. The table is scanned only
    for the loaded values; the later stages are derived by casting them.
    """
    samples_df = find_earliest_values(
        stages.nullify_reader_tokens(raw, spec),
        spec.columns,
        id_column,
        n,
        lambda df: stages.masked(df, spec),
    )
    samples_df = materialize(samples_df, "earliest-values")
    column_name = F.col("column_name")
    raw_value = F.col("value")

    def cast_for_role(role: str) -> Column:
        return F.when(
            column_name.isin(*spec.columns_of(role)),
            stages.cast_cell(raw_value, role, spec),
        )

    numeric_value = F.coalesce(cast_for_role(MEASURE), cast_for_role(FLAG))
    typed_df = samples_df.select(
        column_name,
        "first_seen",
        numeric_value.alias("value_number"),
        cast_for_role(CATEGORY).alias("value_text"),
    )
    ranges_df = build_ranges_df(
        raw.sparkSession, {measure: spec.range_of(measure) for measure in spec.measures}
    )
    masked_value = F.when(
        F.col("value_number").between(F.col("low"), F.col("high")),
        F.col("value_number"),
    )
    masked_df = typed_df.join(F.broadcast(ranges_df), "column_name").withColumn(
        "value_number", masked_value
    )

    all_stages_df = _union_stage_reports(
        {
            "loaded": samples_df.withColumnRenamed("value", "value_text"),
            "typed": typed_df,
            "masked": masked_df,
        }
    )
    distinct_df = all_stages_df.groupBy(
        "stage", column_name, "value_number", "value_text"
    ).agg(F.min("first_seen").alias("first_seen"))
    ranked_df = rank_first_seen_values(distinct_df, ["stage", "column_name"], n)
    return ranked_df.select(
        "stage", column_name, "position", "first_seen", "value_number", "value_text"
    )


def _find_duplicate_groups(
    raw: DataFrame, spec: CleaningSpec, id_column: str
) -> DataFrame:
    """Return rows that have a duplicate after imputation: id, ``kept_id``, ``group_size`` and values per stage.

    Rows that are equal at one stage stay equal at later ones, so this covers the duplicates of every stage.
    """
    pipeline = _start(raw, spec, id_column)
    groups_df = (
        pipeline.clean(count_as="group_size")
        .filter(F.col("group_size") > 1)
        .withColumnRenamed(id_column, "kept_id")
    )
    members_df = lookup_join(pipeline.filled, groups_df, spec.columns, "inner")
    membership_cols = cols((id_column, "kept_id", "group_size"))
    duplicates_df = raw.select(*cols((id_column, *spec.columns, *spec.drop))).join(
        members_df.select(*membership_cols), id_column
    )

    def to_string_array(names: Sequence[str]) -> Column:
        return F.array(*map(to_text, cols(names))).cast("array<string>")

    def nullify_array_tokens(name: str) -> Column:
        return F.transform(name, lambda text: null_tokens(text, spec.reader_tokens))

    duplicates_df = duplicates_df.withColumns(
        {"_raw": to_string_array(spec.columns), "_junk": to_string_array(spec.drop)}
    ).drop(*spec.drop)
    typed_df = materialize(stages.cast_columns(duplicates_df, spec), "duplicate-rows")
    row_struct = F.struct(*cols(spec.columns))
    return mask_out_of_range(
        typed_df.withColumn("_typed", row_struct), spec.ranges
    ).select(
        *membership_cols,
        nullify_array_tokens("_junk").alias("junk"),
        nullify_array_tokens("_raw").alias("loaded"),
        F.col("_typed").alias("typed"),
        row_struct.alias("masked"),
    )


def count_duplicates_by_stage(
    raw: DataFrame, spec: CleaningSpec, id_column: str
) -> DataFrame:
    """Count the rows deduplication would remove at 'with_junk', 'loaded', 'typed', 'masked' and 'filled'."""
    duplicates_df = _find_duplicate_groups(raw, spec, id_column)
    dedup_keys_by_stage = {
        "with_junk": ["loaded", "junk"],
        "loaded": ["loaded"],
        "typed": ["typed"],
        "masked": ["masked"],
        "filled": ["kept_id"],
    }
    n_duplicates = F.zeroifnull(F.sum(F.col("count") - 1)).alias("n_duplicates")
    counts_df = _union_stage_reports(
        {
            stage: duplicates_df.groupBy(*cols(keys)).count().agg(n_duplicates)
            for stage, keys in dedup_keys_by_stage.items()
        }
    )
    n_cols = len(spec.columns) + F.when(
        F.col("stage") == "with_junk", len(spec.drop)
    ).otherwise(0)
    rows_before = F.lit(raw.count()).cast("long")
    return counts_df.select(
        "stage",
        n_cols.cast("long").alias("n_cols"),
        rows_before.alias("rows_before"),
        "n_duplicates",
        (rows_before - F.col("n_duplicates")).alias("rows_after"),
    )


def trace_removed_rows(raw: DataFrame, spec: CleaningSpec, id_column: str) -> DataFrame:
    """Return the id, ``kept_id`` and ``group_size`` of each row removed by deduplication.

    ``equal_from`` is the first stage at which the row equals the retained row.
    """
    duplicates_df = _find_duplicate_groups(raw, spec, id_column)
    is_retained = col(id_column) == F.col("kept_id")
    pre_fill_stages = ("loaded", "typed", "masked")
    retained_df = duplicates_df.filter(is_retained).select(
        "kept_id", *(F.col(stage).alias(f"kept_{stage}") for stage in pre_fill_stages)
    )
    equal_stages = (
        F.when(F.col(stage) == F.col(f"kept_{stage}"), stage)
        for stage in pre_fill_stages
    )
    equal_from = F.coalesce(*equal_stages, F.lit("filled"))
    joined_df = lookup_join(
        duplicates_df.filter(~is_retained), retained_df, ["kept_id"], "inner"
    )
    return joined_df.select(
        col(id_column), "kept_id", "group_size", equal_from.alias("equal_from")
    )


def repair_log(raw: DataFrame, model: CleaningModel, id_column: str) -> DataFrame:
    """Return one row per imputed cell, with its raw value, the ``reason`` it is missing and its fill value."""
    fill_values_df = build_fill_values_df(raw.sparkSession, model.spec, model.fills)
    log_df = find_missing_cells(raw, model.spec, [id_column]).join(
        F.broadcast(fill_values_df), "column_name"
    )
    return log_df.select(
        col(id_column), "column_name", "raw_value", "reason", "fill_number", "fill_text"
    )


def imputation_shift(raw: DataFrame, spec: CleaningSpec, id_column: str) -> DataFrame:
    """Compute each measure's ``n``, ``mean``, ``std`` and exact ``median`` at 'masked', 'filled' and 'clean'."""
    pipeline = _start(raw, spec, id_column)
    filled_df = pipeline.filled

    def summarize_measures(df: DataFrame) -> DataFrame:
        return describe_numeric(df, spec.measures).selectExpr(
            "column_name", "n", "mean", "std", "p50 AS median"
        )

    summaries = run_concurrently(
        raw.sparkSession,
        lambda: summarize_measures(pipeline.masked),
        lambda: summarize_measures(filled_df),
        lambda: summarize_measures(
            materialize(pipeline.clean().select(*cols(spec.measures)), "clean-measures")
        ),
    )
    return _union_stage_reports(dict(zip(("masked", "filled", "clean"), summaries)))


def compare_with_ground_truth(
    raw: DataFrame, ground_truth: DataFrame, spec: CleaningSpec, id_column: str
) -> DataFrame:
    """Score cleaned values against the ground truth, per column and ``origin`` ('kept' or 'filled').

    ``n`` counts the pairs where both values are present. ``error`` is the mean absolute error for a
    measure and the mismatch rate otherwise. The ground truth is cast but not masked, and all of its
    rows count, including those with duplicate ids.
    """
    selected_cols = cols((id_column, *spec.columns))
    matched_df = raw.select(*selected_cols).join(
        ground_truth.select(col(id_column)).distinct(), id_column, "left_semi"
    )
    model, masked_df, typed_truth_df = run_concurrently(
        raw.sparkSession,
        lambda: CleaningModel.fit(raw, spec),
        lambda: materialize(stages.masked(matched_df, spec), "followed-up"),
        lambda: materialize(
            stages.cast_columns(ground_truth.select(*selected_cols), spec), "truths"
        ),
    )
    row_struct = F.struct(*cols(spec.columns))
    filled_df = fill_missing(masked_df.withColumn("_masked", row_struct), model.fills)
    joined_df = lookup_join(
        typed_truth_df.select(col(id_column), row_struct.alias("_truth")),
        filled_df,
        [id_column],
        "inner",
    )

    def score_column(name: str, role: str) -> Column:
        actual = col(name)
        expected = F.col("_truth")[name]
        error = (
            F.abs(actual - finite_or_null(expected))
            if role == MEASURE
            else actual != expected
        )
        return F.struct(
            F.col("_masked")[name].isNull().alias("is_filled"),
            error.cast("double").alias("error"),
        )

    scores_df = unpivot_columns(
        joined_df.withColumns(
            {name: score_column(name, role) for name, role in spec.roles.items()}
        ),
        spec.columns,
    )
    origin = (
        F.when(F.col("value.is_filled"), "filled").otherwise("kept").alias("origin")
    )
    errors_df = scores_df.groupBy("column_name", origin).agg(
        F.count("value.error").alias("n"), F.avg("value.error").alias("error")
    )
    report_keys = [
        (name, origin) for name in spec.columns for origin in ("kept", "filled")
    ]
    report_keys = create_local_df(
        raw.sparkSession, report_keys, "column_name string, origin string"
    )
    return report_keys.join(
        F.broadcast(errors_df), ["column_name", "origin"], "left"
    ).fillna(0, ["n"])


def compare_specs(
    raw: DataFrame,
    manual_spec: CleaningSpec,
    suggested_spec: CleaningSpec,
    id_column: str,
    folder: str,
) -> DataFrame:
    """Clean a table with both specs, compare the results and write the ``suggested_spec`` output to ``folder``.

    For each column in ``manual_spec``, ``n_differ`` counts the rows whose values differ after imputation,
    or all rows if the column's role differs. ``rows_written`` and ``rows_suggested`` are the row counts
    after cleaning with ``manual_spec`` and ``suggested_spec``, respectively.
    """
    spark = raw.sparkSession
    same_role_cols = [
        name
        for name, role in manual_spec.roles.items()
        if suggested_spec.roles.get(name) == role
    ]
    string_cols = [name for name in same_role_cols if name in manual_spec.categories]
    numeric_cols = [name for name in same_role_cols if name not in string_cols]

    def clean_with_spec(spec: CleaningSpec, side: str) -> tuple[DataFrame, int]:
        pipeline = Cleaning.start(raw, spec, id_column)
        n_clean = (
            write_table(pipeline.clean(), folder)
            if side == "suggested"
            else pipeline.clean()
        ).count()
        value_arrays = F.array(*cols(numeric_cols)).cast("array<double>"), F.array(
            *cols(string_cols)
        ).cast("array<string>")
        return (
            pipeline.filled.select(col(id_column), *value_arrays).toDF(
                id_column, f"{side}_numbers", f"{side}_texts"
            ),
            n_clean,
        )

    (manual_df, n_manual_rows), (suggested_df, n_suggested_rows), n_rows = (
        run_concurrently(
            spark,
            lambda: clean_with_spec(manual_spec, "written"),
            lambda: clean_with_spec(suggested_spec, "suggested"),
            raw.count,
        )
    )
    match_flags = F.concat(
        F.zip_with(
            "written_numbers",
            "suggested_numbers",
            lambda a, b: a.eqNullSafe(b) | (F.abs(a - b) <= 1e-9),
        ),
        F.zip_with("written_texts", "suggested_texts", lambda a, b: a.eqNullSafe(b)),
    )
    # Force a sort-merge join: Spark estimates an array's size as one element, so it would broadcast a whole wide table.
    joined_df = manual_df.join(suggested_df.hint("merge"), id_column)
    match_counts_df = (
        joined_df.select(F.posexplode(match_flags)).filter("col").groupBy("pos").count()
    )
    matches_by_column = {
        (*numeric_cols, *string_cols)[position]: n
        for position, n in match_counts_df.collect()
    }
    rows = [
        (name, n_rows - matches_by_column.get(name, 0), n_manual_rows, n_suggested_rows)
        for name in manual_spec.columns
    ]
    return create_local_df(
        spark,
        rows,
        "column_name string, n_differ long, rows_written long, rows_suggested long",
    )
