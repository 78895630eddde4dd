"""Profile category spellings: the variants that normalisation merges and the likely typos that remain."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.frames import first_per_group, unpivot_as_string
from tablewash.operators.frequencies import value_counts
from tablewash.operators.stages import cast_cell
from tablewash.sources.scratch import materialize
from tablewash.spec import CATEGORY, CleaningSpec

# A value is common if it accounts for at least one in this many of its column's non-null cells.
COMMON_ONE_IN = 100
MAX_EDIT_DISTANCE = 2


def count_spelling_variants(raw: DataFrame, spec: CleaningSpec) -> DataFrame:
    """Return the count ``n``, ``n_spellings`` and ``top_spelling`` per category column and normalised ``value``.

    Raw spellings are counted first, so each is normalised once rather than once per cell.
    """
    spellings_df = value_counts(
        unpivot_as_string(raw, spec.categories)
    ).withColumnRenamed("value", "spelling")
    variants_df = spellings_df.groupBy(
        "column_name", cast_cell(F.col("spelling"), CATEGORY, spec).alias("value")
    ).agg(
        F.sum("n").alias("n"),
        F.count("*").alias("n_spellings"),
        F.min(F.struct(-F.col("n"), "spelling"))["spelling"].alias("top_spelling"),
    )
    return variants_df.filter(F.col("value").isNotNull())


def suggest_fixes(
    df: DataFrame,
    columns: Sequence[str],
    common_one_in: int = COMMON_ONE_IN,
    max_edits: int = MAX_EDIT_DISTANCE,
) -> DataFrame:
    """Fuzzy-match rare values to common ones within ``max_edits``, returning the ``suggestion`` and ``distance``.

    Candidates are ranked by Levenshtein distance, then by descending frequency, then lexicographically.
    """
    counts_df = materialize(
        value_counts(unpivot_as_string(df, columns).filter(F.col("value").isNotNull())),
        "value-counts",
    )
    totals_df = counts_df.groupBy("column_name").agg(F.sum("n").alias("n_column"))
    counts_df = counts_df.join(F.broadcast(totals_df), "column_name")
    is_common = F.col("n") * common_one_in >= F.col("n_column")
    # A column has at most ``common_one_in`` common values, which bounds the broadcast size and comparison count.
    common_df = counts_df.filter(is_common).select(
        "column_name", F.col("value").alias("suggestion"), F.col("n").alias("uses")
    )
    candidates_df = counts_df.filter(~is_common).join(
        F.broadcast(common_df), "column_name"
    )
    distance = F.levenshtein("value", "suggestion", max_edits).cast("long")
    matches_df = candidates_df.withColumn("distance", distance).filter(
        F.col("distance") > 0
    )
    best_matches_df = first_per_group(
        matches_df, ["column_name", "value"], ["distance", F.desc("uses"), "suggestion"]
    )
    return best_matches_df.select("column_name", "value", "n", "suggestion", "distance")
