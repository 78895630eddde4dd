"""Near-duplicate detection for records resubmitted with small edits.

Two rows match if they differ in at most one column, and clusters are the connected components of the matches.
Pairwise comparison is avoided: rows that differ in one column become equal when that column is set to null,
so a group-by finds them and each is linked to its group's first row. The edge count is therefore linear in the
row count, not quadratic. These leave-one-out rows are prefiltered by hash, so only candidates are materialized.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.frames import col, cols, quoted, require_columns, union_all
from tablewash.operators.components import connected_components
from tablewash.operators.dedup import drop_duplicates, find_duplicate_candidates
from tablewash.operators.lookup import lookup_join
from tablewash.parallel import estimate_num_tasks
from tablewash.sources.scratch import frees_scratch, materialize


def near_duplicate_clusters(
    df: DataFrame, id_column: str, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the id, ``cluster_id`` and ``cluster_size`` of each row in a cluster of two or more.

    Rows only match within the same ``by`` group, using null-safe equality. ``id_column`` must be a unique
    integer, and ``cluster_id`` is the minimum id in the cluster. The input is scanned more than once.
    """
    require_columns(df, (id_column, *columns, *by))
    members = connected_components(_find_duplicate_pairs(df, id_column, columns, by))
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    labeled = lookup_join(members, clusters, ["component"], "inner")
    return labeled.select(F.col("node").alias(id_column), "cluster_id", "cluster_size")


def _find_candidate_rows(
    df: DataFrame, id_column: str, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return rows that may have a match, with ``_half`` indicating which half of the columns may differ.

    Matching rows agree on all even or all odd columns, so two hashes per row serve as blocking keys that prune
    most rows. Only ids and hashes are filtered; the candidates' remaining columns are joined back afterwards.
    """
    digests = [
        F.xxhash64(F.lit(half), *cols(by), *cols(columns[1 - half :: 2]))
        for half in (0, 1)[: len(columns)]
    ]
    blocking_keys = df.select(
        col(id_column), F.posexplode(F.array(*digests)).alias("_half", "_digest")
    )
    candidate_ids = find_duplicate_candidates(blocking_keys, "_digest").drop("_digest")
    rows = df.select(*cols((id_column, *by, *columns)))
    return materialize(
        lookup_join(rows, candidate_ids, [id_column], "inner"), "suspects"
    )


def _repartition_for_grouping(df: DataFrame, id_column: str) -> DataFrame:
    """Repartition a materialized table so each task can aggregate in memory, regardless of file compression."""
    return df.repartition(estimate_num_tasks(df, df.count()), col(id_column))


@frees_scratch
def _build_leave_one_out_rows(
    distinct: DataFrame, id_column: str, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Null each column of a row's half in turn, indexed by ``_blank``, and keep the variants that may be duplicates."""
    positions = f"explode(sequence(_half, {len(columns) - 1}, 2)) AS _blank"
    exploded = _repartition_for_grouping(distinct, id_column).selectExpr("*", positions)
    variants = exploded.selectExpr(
        *map(quoted, (id_column, *by, "_blank")),
        *(
            f"if(_blank = {i}, NULL, {quoted(name)}) AS {quoted(name)}"
            for i, name in enumerate(columns)
        ),
    )
    hashed = variants.withColumn(
        "_digest", F.xxhash64(*cols(("_blank", *by, *columns)))
    )
    return materialize(
        find_duplicate_candidates(hashed, "_digest").drop("_digest"), "blanked-suspects"
    )


@frees_scratch
def _find_duplicate_pairs(
    df: DataFrame, id_column: str, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    def join_first_id(rows: DataFrame, groups: DataFrame) -> DataFrame:
        first_ids = groups.withColumnRenamed(id_column, "_first").drop("_n")
        return lookup_join(
            rows,
            first_ids,
            [name for name in rows.columns if name != id_column],
            "inner",
        )

    # Deduplicate exact matches first, so only one row per group is expanded into leave-one-out variants.
    candidates = _find_candidate_rows(df, id_column, columns, by)
    distinct = materialize(
        drop_duplicates(
            _repartition_for_grouping(candidates, id_column), id_column, "_n"
        ),
        "distinct-suspects",
    )
    exact_matches = join_first_id(
        candidates.filter("_half = 0"), distinct.filter("_half = 0 AND _n > 1")
    )

    variants = _build_leave_one_out_rows(distinct, id_column, columns, by)
    variant_groups = drop_duplicates(
        _repartition_for_grouping(variants, id_column), id_column, "_n"
    ).filter("_n > 1")
    near_matches = join_first_id(variants, variant_groups)

    edges = union_all([exact_matches, near_matches]).select(
        F.xxhash64(F.lit(0), *cols(by)).alias("locality"),
        col(id_column).cast("long").alias("a"),
        F.col("_first").cast("long").alias("b"),
    )
    return materialize(edges.filter("a <> b"), "links")
