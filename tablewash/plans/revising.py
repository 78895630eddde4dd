"""Persisted tables that are updated incrementally from batches of revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.frames import col, cols
from tablewash.operators import stages
from tablewash.operators.history import row_versions
from tablewash.operators.lookup import lookup_join, materialize_lookup_table
from tablewash.operators.revisions import (
    UPSERT,
    apply_revisions,
    get_latest_revisions,
    rejection_reason,
)
from tablewash.parallel import run_concurrently
from tablewash.plans.cleaning import Cleaning
from tablewash.sources.incremental import IncrementalTable
from tablewash.sources.scratch import frees_scratch
from tablewash.spec import CleaningSpec


class RevisedTable:
    """A merge-on-read table: a base table with a unique ``key``, plus the revisions merged into it.

    A merge writes only the revisions, so its cost scales with the batch size rather than the table size.
    Reads apply each key's latest revision to the base table. Every ``compact_every`` merges, the
    revisions are compacted into the base so that read performance does not keep degrading.
    """

    def __init__(
        self, spark: SparkSession, folder: str, key: str, compact_every: int = 32
    ) -> None:
        self._key = key
        self._compact_every = compact_every
        self._base = IncrementalTable(spark, f"{folder}/start")
        self._winners = IncrementalTable(
            spark, f"{folder}/revisions", lambda df: get_latest_revisions(df, key)
        )
        self._rejected = IncrementalTable(
            spark, f"{folder}/quarantine", DataFrame.distinct
        )

    def create(self, df: DataFrame) -> None:
        """Write the initial snapshot."""
        self._base.replace(df, notes={"columns": df.columns, "compacted_at": 0})

    def merge(self, revisions: DataFrame) -> None:
        """Merge a batch and quarantine its invalid revisions. This operation is idempotent."""
        invalid_df = revisions.withColumn("reason", rejection_reason(self._key)).filter(
            F.col("reason").isNotNull()
        )
        run_concurrently(
            revisions.sparkSession,
            lambda: self._rejected.add(invalid_df),
            lambda: self._winners.add(get_latest_revisions(revisions, self._key)),
        )
        if (
            self._winners.n_changes() - self._base.notes()["compacted_at"]
            >= self._compact_every
        ):
            self.compact()

    def read(self) -> DataFrame:
        """Return the current rows, each with the ``revision_id`` that produced it, or null if never revised."""
        metadata = self._base.notes()
        if metadata["compacted_at"]:
            return (
                self._folded()
                .filter(F.col("change_kind") == UPSERT)
                .select(*cols(metadata["columns"]), "revision_id")
            )
        if self._winners.exists():
            return apply_revisions(self._base.read(), self._winners.read(), self._key)
        return self._base.read().withColumn("revision_id", F.lit(None).cast("long"))

    def compact(self) -> None:
        """Compact the revisions into the base table.

        Timestamps and delete tombstones are retained, so a late-arriving older revision is still ignored.
        """
        if self._winners.exists():
            self._base.replace(
                self._folded(),
                self._base.notes() | {"compacted_at": self._winners.n_changes() + 1},
            )
            self._winners.replace(self._winners.read().limit(0))

    def _folded(self) -> DataFrame:
        """Return each key's latest state as a revision. Initial snapshot rows are upserts with a null timestamp."""
        base_df = self._base.read()
        pending_df = self._winners.read()
        if "change_kind" not in base_df.columns:
            revision_defaults = {
                "revision_id": F.lit(None),
                "revised_at": F.lit(None),
                "change_kind": F.lit(UPSERT),
            }
            base_df = base_df.withColumns(
                {
                    name: default.cast(pending_df.schema[name].dataType)
                    for name, default in revision_defaults.items()
                }
            )
        pending_keys_df = pending_df.select(col(self._key))
        existing_revisions_df = base_df.filter(F.col("revised_at").isNotNull()).join(
            pending_keys_df, self._key, "left_semi"
        )
        latest_df = get_latest_revisions(
            existing_revisions_df.unionByName(
                pending_df.select(*cols(base_df.columns))
            ),
            self._key,
        )
        return base_df.join(pending_keys_df, self._key, "left_anti").unionByName(
            latest_df
        )

    def quarantine(self) -> DataFrame:
        """Return the distinct rejected revisions, each with its ``reason``."""
        return self._rejected.read()


class RowHistory:
    """Persisted ``row_versions`` history for an initial snapshot and all subsequent revisions.

    Revisions can arrive out of order, so each batch recomputes all versions of the keys it contains and
    appends them as a new version set. Reads use the most recent set for each key.
    """

    def __init__(self, spark: SparkSession, folder: str, key: str) -> None:
        self._key = key
        self._start = IncrementalTable(spark, f"{folder}/start")
        self._revisions = IncrementalTable(spark, f"{folder}/revisions")
        self._versions = IncrementalTable(
            spark, f"{folder}/versions", self._most_recent
        )

    def create(self, df: DataFrame) -> None:
        """Write the initial snapshot."""
        self._start.replace(df)

    @frees_scratch
    def add(self, revisions: DataFrame) -> None:
        """Add a batch, skipping invalid revisions. This is idempotent, so retry the batch if interrupted."""
        valid_df = revisions.filter(rejection_reason(self._key).isNull())
        self._revisions.add(valid_df)
        revised_keys_df, n_bytes = materialize_lookup_table(
            valid_df.select(col(self._key)).distinct(), "revised-keys"
        )
        affected_dfs = (
            lookup_join(
                table.read(), revised_keys_df, [self._key], "left_semi", n_bytes
            )
            for table in (self._start, self._revisions)
        )
        self._versions.add(
            row_versions(*affected_dfs, self._key).withColumn(
                "_set", F.lit(self._versions.n_changes())
            )
        )

    def read(self) -> DataFrame:
        """Return all versions of every row. Requires at least one added batch; unrevised rows have only version 1."""
        revised_df = self._versions.read().drop("_set")
        revised_keys_df = revised_df.filter("version = 1").select(col(self._key))
        unrevised_df = (
            self._start.read()
            .join(revised_keys_df, self._key, "left_anti")
            .withColumn("version", F.lit(1))
        )
        return revised_df.unionByName(unrevised_df, allowMissingColumns=True)

    def _most_recent(self, versions: DataFrame) -> DataFrame:
        latest_sets_df = (
            versions.filter("version = 1")
            .groupBy(col(self._key))
            .agg(F.max("_set").alias("_set"))
        )
        return lookup_join(versions, latest_sets_df, [self._key, "_set"], "left_semi")


class CleanStore:
    """A persisted clean table that matches a full recompute after any sequence of revisions.

    Rows are stored already cast and masked, so a refresh parses only the revisions. Fill values and
    deduplication are recomputed, because one revision can shift a median or make a duplicate row unique.
    """

    def __init__(
        self, spark: SparkSession, folder: str, spec: CleaningSpec, key: str
    ) -> None:
        self._spec = spec
        self._key = key
        self._masked = RevisedTable(spark, f"{folder}/masked", key)
        self._clean = IncrementalTable(spark, f"{folder}/clean")

    def build(self, raw: DataFrame) -> None:
        """Clean a raw table and store its key and the spec's columns."""
        self._masked.create(
            stages.masked(raw, self._spec).select(
                *cols((self._key, *self._spec.columns))
            )
        )
        self._publish()

    def refresh(self, revisions: DataFrame) -> dict[str, dict]:
        """Apply raw revisions, and return each column's 'old' and 'new' fill value.

        Readers see the previous clean table until the new one is fully written. If interrupted, retry the refresh.
        """
        old_fills = self.fills()
        self._masked.merge(stages.masked(revisions, self._spec))
        self._publish()
        return {
            name: {"old": old_fills[name], "new": new_fill}
            for name, new_fill in self.fills().items()
        }

    def read(self) -> DataFrame:
        """Return the clean table."""
        return self._clean.read()

    def fills(self) -> dict[str, float | int | str | None]:
        """Return the fill values used in the current clean table."""
        return self._clean.notes()

    def _publish(self) -> None:
        pipeline = Cleaning(
            self._masked.read().drop("revision_id"), self._spec, self._key
        )
        self._clean.replace(pipeline.clean(), notes=pipeline.model.fills)
