"""Row version history with validity intervals (SCD Type 2).

A key's revisions must be processed in order, and one hot key may account for a third of all revisions.
To handle this skew, revisions are range-partitioned evenly, windows run per key within each partition,
and state that crosses partition boundaries is derived from per-partition summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewash.frames import col, cols, union_all
from tablewash.operators.revisions import UPSERT, rejection_reason
from tablewash.sources.scratch import frees_scratch, materialize

_ORDER_COLUMNS = ("revised_at", "revision_id")
_ABSENT_STATE = ""


@frees_scratch
def row_versions(table: DataFrame, revisions: DataFrame, key: str) -> DataFrame:
    """Return one row per version: ``key``, ``version``, ``revision_id``, ``valid_from``, ``valid_to`` and the payload.

    Versions are numbered from 1. A key's row in ``table``, if any, is its initial version and has a null
    ``revision_id`` and ``valid_from``. A valid revision that changes the payload closes the current version
    and, unless it is a delete, opens the next. Upserting an unchanged payload or deleting an absent row is a no-op.
    """
    payload = cols(name for name in table.columns if name != key)
    valid_df = revisions.filter(rejection_reason(key).isNull()).select(
        *cols(table.columns), *_ORDER_COLUMNS, "change_kind"
    )
    events_df = union_all([table.withColumn("change_kind", F.lit(UPSERT)), valid_df])
    is_upsert = F.col("change_kind") == UPSERT
    state_hash = F.when(
        is_upsert, F.sha2(F.to_json(F.struct(*payload)), 256)
    ).otherwise(_ABSENT_STATE)
    partitioned_df = events_df.repartitionByRange(col(key), *_ORDER_COLUMNS)
    partitioned_df = partitioned_df.withColumns(
        {"_slice": F.spark_partition_id(), "_state": state_hash}
    )
    changes_df = materialize(
        _filter_state_changes(materialize(partitioned_df, "events"), key), "changes"
    )

    key_window = Window.partitionBy(col(key)).orderBy("_slice")
    partition_window = Window.partitionBy(col(key), "_slice").orderBy(*_ORDER_COLUMNS)
    stats_df = changes_df.groupBy(col(key), "_slice").agg(
        F.count_if(is_upsert).alias("_n"), F.min("revised_at").alias("_at")
    )
    boundary_exprs = {
        "_before": F.sum("_n").over(key_window) - F.col("_n"),
        "_next": F.lead("_at").over(key_window),
    }
    # Only keys that cross a partition boundary remain, so there are at most two rows per partition.
    boundaries_df = stats_df.withColumns(boundary_exprs).filter(
        "_before > 0 OR _next IS NOT NULL"
    )
    versions_df = changes_df.join(
        F.broadcast(boundaries_df), [key, "_slice"], "left"
    ).withColumns(
        {
            "version": F.zeroifnull("_before")
            + F.count_if(is_upsert).over(partition_window),
            "valid_from": F.col("revised_at"),
            "valid_to": F.coalesce(
                F.lead("revised_at").over(partition_window), "_next"
            ),
        }
    )
    return versions_df.filter(is_upsert).select(
        col(key), "version", "revision_id", "valid_from", "valid_to", *payload
    )


def _filter_state_changes(events_df: DataFrame, key: str) -> DataFrame:
    """Return the events whose ``_state`` differs from the previous state of the same key."""
    closing_df = events_df.groupBy(col(key), "_slice").agg(
        F.max_by("_state", F.struct(*_ORDER_COLUMNS)).alias("_closing")
    )
    opening_state = F.lag("_closing").over(
        Window.partitionBy(col(key)).orderBy("_slice")
    )
    # At most one key per partition continues from the previous partition.
    opening_df = closing_df.withColumn("_opening", opening_state).filter(
        "_opening IS NOT NULL"
    )
    previous_state = F.lag("_state").over(
        Window.partitionBy(col(key), "_slice").orderBy(*_ORDER_COLUMNS)
    )
    joined_df = events_df.join(F.broadcast(opening_df), [key, "_slice"], "left")
    joined_df = joined_df.withColumn(
        "_earlier", F.coalesce(previous_state, "_opening", F.lit(_ABSENT_STATE))
    )
    return (
        joined_df.filter("_state <> _earlier")
        .select(*cols(events_df.columns))
        .drop("_state")
    )
