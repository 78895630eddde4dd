"""Apply a change feed to a table, and diff two versions of a table.

A revision has the table's key, a ``revision_id``, a ``revised_at``, a ``change_kind`` of 'upsert' or
'delete' and, for an upsert, the full new row. Only the latest revision per key is applied, so the result
does not depend on arrival order, batching or duplicate delivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.frames import col, cols, first_per_group, require_columns
from tablewash.operators.stages import masked
from tablewash.spec import CleaningSpec

UPSERT = "upsert"
DELETE = "delete"


def rejection_reason(key: str) -> Column:
    """Return the reason a revision is rejected, or null if it is valid."""
    return (
        F.when(col(key).isNull(), "no_key")
        .when(F.col("revised_at").isNull(), "no_revision_time")
        .when(F.col("change_kind").isin(UPSERT, DELETE), None)
        .otherwise("unknown_change_kind")
    )


def get_latest_revisions(revisions: DataFrame, key: str) -> DataFrame:
    """Return the latest valid revision for each key, breaking ties by highest ``revision_id``.

    Deletes are kept as tombstones, so an older, late-arriving upsert cannot restore the row.
    """
    valid = revisions.filter(rejection_reason(key).isNull())
    return first_per_group(valid, [key], [F.desc("revised_at"), F.desc("revision_id")])


def apply_revisions(df: DataFrame, latest_revisions: DataFrame, key: str) -> DataFrame:
    """Merge the output of ``get_latest_revisions`` into a table, adding ``revision_id`` (null for unchanged rows)."""
    require_columns(latest_revisions, df.columns)
    unchanged = df.join(latest_revisions.select(col(key)), key, "left_anti")
    upserts = latest_revisions.filter(F.col("change_kind") == UPSERT).select(
        *cols(df.columns), "revision_id"
    )
    return unchanged.unionByName(upserts, allowMissingColumns=True)


def diff_tables(
    old: DataFrame, new: DataFrame, key: str, spec: CleaningSpec
) -> DataFrame:
    """Return the rows that differ between two raw versions of a table, joined on a unique key.

    ``change_kind`` is 'added', 'removed' or 'changed'. For changed rows, ``changed_columns`` lists the declared
    columns that differ, and ``is_cosmetic`` is true if both versions are equal after casting and masking.
    """

    def build_row_structs(df: DataFrame, name: str) -> DataFrame:
        row = F.struct(*cols(spec.columns))
        masked_with_raw = masked(df.withColumn(name, row), spec)
        return masked_with_raw.select(col(key), name, row.alias(f"{name}_masked"))

    before, after = F.col("_old"), F.col("_new")
    changes = (
        build_row_structs(old, "_old")
        .join(build_row_structs(new, "_new"), key, "full")
        .filter(~before.eqNullSafe(after))
    )
    changed_columns = F.array(
        *(F.when(~before[name].eqNullSafe(after[name]), name) for name in spec.columns)
    )
    return changes.select(
        col(key),
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
        .alias("change_kind"),
        F.when(
            before.isNotNull() & after.isNotNull(), F.array_compact(changed_columns)
        ).alias("changed_columns"),
        (F.col("_old_masked") == F.col("_new_masked")).alias("is_cosmetic"),
    )
