"""Atomic commits through an append-only commit log.

Data is written to a uniquely named directory, then a small versioned commit record pointing to it is published.
Readers only follow commit records, so an interrupted run exposes no partial writes and is safe to retry.
Nothing is ever overwritten or deleted. Only one writer at a time is supported.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from tablewash.sources.filesystem import list_names, write_json_atomic, read_json


@dataclass(frozen=True)
class CommitLog:
    """The versioned commit records of the store at ``folder``."""

    spark: SparkSession
    folder: str

    def numbers(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        file_names = list_names(self.spark, f"{self.folder}/records")
        return sorted(
            int(name.removesuffix(".json")) for name in file_names if name[0].isdigit()
        )

    def read(self, version: int) -> dict[str, Any]:
        """Read the commit record for ``version``."""
        return read_json(self.spark, self._record_path(version))

    def latest(self) -> dict[str, Any]:
        """Read the commit record with the highest version."""
        if not (versions := self.numbers()):
            raise FileNotFoundError(f"nothing has been stored in {self.folder}")
        return self.read(versions[-1])

    def publish(self, version: int, record: dict[str, Any]) -> None:
        """Atomically publish a commit record. Fails if ``version`` already exists."""
        write_json_atomic(self.spark, self._record_path(version), record)

    def new_location(self, version: int) -> str:
        """Return a unique data path for ``version``, relative to the store root so the store can be moved."""
        return f"data/{version:06d}-{uuid.uuid4().hex[:12]}"

    def resolve(self, relative_path: str) -> str:
        """Resolve ``relative_path`` against the store root."""
        return f"{self.folder}/{relative_path}"

    def _record_path(self, version: int) -> str:
        return f"{self.folder}/records/{version:06d}.json"
