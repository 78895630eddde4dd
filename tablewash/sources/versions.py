"""Table fingerprinting and versioned publishing."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewash.frames import cols, create_local_df, require_columns
from tablewash.functions.rowwise import serialize_row
from tablewash.sources.commits import CommitLog
from tablewash.sources.csv import read_written_csv, write_csv
from tablewash.sources.files import file_manifest
from tablewash.sources.filesystem import literal_glob
from tablewash.sources.scratch import frees_scratch, materialize

_MANIFEST_SCHEMA = "path string, size long, md5 string, hash string"
_ROW_HASH = "_fingerprint_term"


def _row_hash(columns: Sequence[str]) -> Column:
    return F.conv(F.substring(F.md5(serialize_row(cols(columns))), 1, 15), 16, 10).cast(
        "long"
    )


def table_fingerprint(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    writer: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Return one row with ``n_rows`` and a ``fingerprint`` independent of row order and file layout.

    The fingerprint is the exact sum of 60-bit row hashes. Summing accounts for duplicate rows, which
    would cancel out under XOR. It detects changes but does not protect against deliberate tampering.

    If given, ``writer`` is called immediately and must write every row unmodified. The fingerprint is
    then computed during that write, avoiding a second scan.
    """
    columns = df.columns if columns is None else columns
    require_columns(df, columns)
    # Each task sends the observed expression back with its total, so project the large hash expression first.
    hashed_df = df.select("*", _row_hash(columns).alias(_ROW_HASH))
    fingerprint = F.zeroifnull(F.sum(F.col(_ROW_HASH).cast("decimal(38,0)"))).cast(
        "string"
    )
    agg_exprs = F.count("*").alias("n_rows"), fingerprint.alias("fingerprint")
    if writer is None:
        return hashed_df.agg(*agg_exprs)
    observation = Observation()
    writer(hashed_df.observe(observation, *agg_exprs).drop(_ROW_HASH))
    metrics = observation.get
    return create_local_df(
        df.sparkSession,
        [(metrics["n_rows"], metrics["fingerprint"])],
        "n_rows long, fingerprint string",
    )


@dataclass(frozen=True)
class PublishResult:
    """Result of a publish: the version containing the data and whether it was newly created."""

    version: int
    is_new: bool
    fingerprint: str


class VersionStore:
    """Store of numbered, immutable CSV versions of a table, each with a file manifest."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._log = CommitLog(spark, folder)

    def versions(self) -> list[int]:
        """Return the published version numbers, starting at 1."""
        return self._log.numbers()

    @frees_scratch
    def publish(self, df: DataFrame, read_once: bool = False) -> PublishResult:
        """Publish ``df`` as the next version, unless the latest version has the same schema and rows.

        The first version is fingerprinted during the write. Later versions scan the input twice, so it must not
        change between scans. If it is expensive to compute, set ``read_once`` to materialize a scratch copy instead.
        """
        latest_version = max(self.versions(), default=0)
        version = latest_version + 1
        location = self._log.new_location(version)
        paths = {"rows": f"{location}/rows", "manifest": f"{location}/manifest"}
        source_df = df

        def write_version(version_df: DataFrame) -> None:
            write_csv(version_df, self._log.resolve(paths["rows"]))

        def materialize_source(version_df: DataFrame) -> None:
            nonlocal source_df
            source_df = materialize(version_df, "next-version")

        writer = (
            write_version
            if not latest_version
            else materialize_source if read_once else None
        )
        n_rows, fingerprint = table_fingerprint(df, writer=writer).first()
        signature = {
            "n_rows": n_rows,
            "fingerprint": fingerprint,
            "columns": df.schema.simpleString(),
        }
        if latest_version:
            if signature.items() <= self._log.read(latest_version).items():
                return PublishResult(latest_version, False, fingerprint)
            write_version(source_df)

        file_manifest(self._spark, self._log.resolve(paths["rows"])).write.json(
            self._log.resolve(paths["manifest"])
        )
        self._log.publish(
            version, signature | paths | {"schema": df.schema.jsonValue()}
        )
        return PublishResult(version, True, fingerprint)

    def folder(self, version: int) -> str:
        """Return the folder containing a version's CSV files."""
        return self._log.resolve(self._log.read(version)["rows"])

    def read(self, version: int) -> DataFrame:
        """Read a version using the schema it was published with."""
        schema = StructType.fromJson(self._log.read(version)["schema"])
        return read_written_csv(self._spark, self.folder(version), schema)

    def manifest(self, version: int) -> DataFrame:
        """Return the recorded ``path``, ``size``, ``md5`` and ``hash`` of each file in a version."""
        path = self._log.resolve(self._log.read(version)["manifest"])
        return self._spark.read.schema(_MANIFEST_SCHEMA).json(literal_glob(path))
