"""A Parquet table with atomic commits and exactly-once ingestion of numbered batches."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewash.sources.commits import CommitLog
from tablewash.sources.tables import parquet_writer, read_parquet


class IncrementalTable:
    """A table of all batches appended so far, reduced by the ``fold`` function.

    An append writes only the new batch. When the table would exceed ``max_parts`` parts, they are
    compacted into one to keep reads cheap. ``fold`` must therefore return the same result whether or
    not part of its input was already reduced, as sums and keep-latest deduplication do. Without
    ``fold``, the table is append-only and is never compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        fold: Callable[[DataFrame], DataFrame] | None = None,
        max_parts: int = 16,
    ) -> None:
        self._log = CommitLog(spark, folder)
        self._fold = fold
        self._max_parts = max_parts

    def exists(self) -> bool:
        """Check whether the table has any commits."""
        return bool(self._log.numbers())

    def n_changes(self) -> int:
        """Return the number of commits, counting both appends and overwrites."""
        return len(self._log.numbers())

    def add(self, df: DataFrame, batch_id: int | None = None) -> bool:
        """Append rows and return True, or return False if ``batch_id`` is already committed. IDs must increase."""
        committed_ids = self._log.numbers()
        if batch_id in committed_ids:
            return False
        next_id = max(committed_ids, default=-1) + 1
        if batch_id is not None and batch_id < next_id:
            raise ValueError(
                f"batch {batch_id} cannot follow batch {committed_ids[-1]}"
            )

        commit = self._log.read(committed_ids[-1]) if committed_ids else {"parts": []}
        should_compact = (
            self._fold is not None and len(commit["parts"]) >= self._max_parts
        )
        if should_compact:
            df = self._fold(self._read_parts(commit).unionByName(df))
        self._commit(
            next_id if batch_id is None else batch_id,
            df,
            [] if should_compact else commit["parts"],
            should_compact,
        )
        return True

    def replace(self, df: DataFrame, notes: Any = None) -> None:
        """Overwrite the table with ``df``, storing ``notes`` (any JSON value) in the same commit."""
        self._commit(max(self._log.numbers(), default=-1) + 1, df, [], True, notes)

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later commits do not affect the returned DataFrame."""
        commit = self._log.latest()
        df = self._read_parts(commit)
        return df if commit["is_folded"] or self._fold is None else self._fold(df)

    def notes(self) -> Any:
        """Return the notes stored with the latest commit."""
        return self._log.latest()["notes"]

    def _commit(
        self,
        commit_id: int,
        df: DataFrame,
        retained_parts: list[str],
        is_compacted: bool,
        notes: Any = None,
    ) -> None:
        location = self._log.new_location(commit_id)
        parquet_writer(df).save(self._log.resolve(location))
        commit = {
            "parts": [*retained_parts, location],
            "is_folded": is_compacted,
            "notes": notes,
        }
        self._log.publish(commit_id, commit | {"schema": df.schema.jsonValue()})

    def _read_parts(self, commit: dict[str, Any]) -> DataFrame:
        schema = StructType.fromJson(commit["schema"])
        return read_parquet(
            self._log.spark, schema, *map(self._log.resolve, commit["parts"])
        )
