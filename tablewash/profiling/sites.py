"""Completeness and systematic data quality issues by collection site."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.frames import col, cols, create_local_df, unpivot_as_string, union_all
from tablewash.functions.scalar import normalized, null_tokens
from tablewash.profiling.missing import count_row_defects
from tablewash.sources.scratch import materialize
from tablewash.spec import CleaningSpec

UNKNOWN_DISTRICT = "unknown"

_COUNT_COLUMNS = ("n_forms", "n_complete", "n_missing", "n_out_of_range")


def site_quality(raw: DataFrame, sites_df: DataFrame, spec: CleaningSpec) -> DataFrame:
    """Roll up form and missing-value counts to the 'site', 'district' and 'all' levels.

    ``sites_df`` maps each ``site_id`` to its ``district``. Forms are aggregated to one row per site before
    the join, so large sites do not skew it.
    """
    site_counts_df = (
        count_row_defects(raw, spec, ["site_id"])
        .groupBy("site_id")
        .agg(
            F.count("*").alias("n_forms"),
            F.count_if(F.col("n_missing") == 0).alias("n_complete"),
            F.sum("n_missing").alias("n_missing"),
            F.sum("n_out_of_range").alias("n_out_of_range"),
        )
    )
    with_district_df = site_counts_df.join(
        sites_df.select("site_id", "district"), "site_id", "left"
    )
    level = F.col("level")
    exploded_df = with_district_df.withColumn(
        "level", F.explode(F.lit(["site", "district", "all"]))
    ).withColumns(
        {
            "district": F.when(
                level != "all", F.coalesce("district", F.lit(UNKNOWN_DISTRICT))
            ),
            "site_id": F.when(level == "site", F.col("site_id")),
        }
    )
    # Emit the grand total row even when the input is empty.
    grand_total_df = create_local_df(raw.sparkSession, [("all",)], "level string")
    totals_df = (
        union_all([exploded_df, grand_total_df])
        .groupBy("level", "district", "site_id")
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS))
    )
    return totals_df.withColumn(
        "missing_share", F.try_divide("n_missing", F.col("n_forms") * len(spec.columns))
    )


def find_unasked_questions(
    raw: DataFrame,
    spec: CleaningSpec,
    by: str,
    max_response_rate: float = 0.05,
    max_p_value: float = 1e-6,
) -> DataFrame:
    """Find the spec columns that a group almost never answers although other groups do.

    These values are systematically missing, so imputing them would fabricate a whole group's responses.
    A (group, column) pair is reported if its response rate is at most ``max_response_rate`` and ``chance``
    is below ``max_p_value``. ``chance`` is the Chernoff upper bound on the binomial probability of so few
    responses, given the response rate of all other groups.
    Any value that is neither absent nor a sentinel counts as a response, even if out of range or unparseable.
    """
    response = null_tokens(
        normalized(null_tokens(F.col("value"), spec.reader_tokens)), spec.sentinels
    )
    grouped = unpivot_as_string(raw, spec.columns, [by]).groupBy(col(by), "column_name")
    counts_df = grouped.agg(
        F.count("*").alias("n_forms"), F.count(response).alias("n_answered")
    )
    counts_df = materialize(counts_df, "answer-counts")
    totals_df = counts_df.groupBy("column_name").agg(
        F.sum("n_forms").alias("forms"), F.sum("n_answered").alias("answered")
    )

    group_rate = F.col("n_answered") / F.col("n_forms")
    # Additive smoothing (0.5 per outcome) keeps the other groups' rate strictly between 0 and 1.
    baseline_rate = F.expr("(answered - n_answered + 0.5D) / (forms - n_forms + 1)")
    kl_divergence = F.zeroifnull(group_rate * F.log(group_rate / baseline_rate)) + (
        1 - group_rate
    ) * F.log((1 - group_rate) / (1 - baseline_rate))
    p_value_bound = F.exp(-F.col("n_forms") * kl_divergence)
    low_response_df = counts_df.join(F.broadcast(totals_df), "column_name").filter(
        (group_rate <= max_response_rate) & (group_rate < baseline_rate)
    )
    return low_response_df.filter(p_value_bound < max_p_value).select(
        *cols(counts_df.columns),
        baseline_rate.alias("share_elsewhere"),
        p_value_bound.alias("chance"),
    )
