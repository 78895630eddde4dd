"""Helpers for replaying stored tables as streams and running available-now streaming queries."""

from __future__ import annotations

import math
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tablewash.frames import cols, create_local_df
from tablewash.session import CODEGEN_SETTINGS, default_settings
from tablewash.sources.commits import CommitLog
from tablewash.sources.filesystem import file_status, is_folder, literal_glob
from tablewash.sources.incremental import IncrementalTable
from tablewash.sources.tables import parquet_writer, read_parquet

TARGET_BATCHES = 3
# Very large tables use more batches, limiting reprocessing after a crash to about a terabyte.
MAX_FILES_PER_BATCH = 8_000
# Avoid splitting a table into files much smaller than this just to increase parallelism.
MIN_ROWS_PER_FILE = 5_000
# By default, Spark ignores files more than a week older than the newest file.
_MAX_FILE_AGE = "100000d"

# Default streaming settings, applied unless the session overrides them.
_STATE_STORE = "spark.sql.streaming.stateStore"
_STREAM_DEFAULTS = {
    # State grows with the data, so keep it on executor disk rather than on the heap.
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    **CODEGEN_SETTINGS,
}
_query_start_lock = threading.Lock()


def replay_table(
    spark: SparkSession, path: str, schema: str, landing_dir: str
) -> DataFrame:
    """Replay a Parquet table as a stream of about ``TARGET_BATCHES`` micro-batches with the given ``schema``.

    A directory, partitioned or not, is read in place, and a resumed stream picks up new files regardless
    of their modification time. A single-file table cannot grow: it is split once into files under
    ``landing_dir``, and resuming raises an error if the source file has been replaced.
    """
    log = CommitLog(spark, landing_dir)
    table = read_parquet(spark, schema, path)
    if log.numbers() or not is_folder(spark, path):
        path = _write_landing_files(table, file_status(spark, path), log)
        table = read_parquet(spark, schema, path)
    files_per_batch = min(
        max(1, round(len(table.inputFiles()) / TARGET_BATCHES)), MAX_FILES_PER_BATCH
    )
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    return reader.parquet(literal_glob(path)).select(
        *cols(StructType.fromDDL(schema).names)
    )


def _write_landing_files(
    table: DataFrame, source_status: dict[str, int], log: CommitLog
) -> str:
    if not log.numbers():
        rows_per_batch = max(1, math.ceil(table.count() / TARGET_BATCHES))
        parallelism = table.sparkSession.sparkContext.defaultParallelism
        files_per_batch = min(
            parallelism, math.ceil(rows_per_batch / MIN_ROWS_PER_FILE)
        )
        rows_per_file = math.ceil(rows_per_batch / files_per_batch)
        location = log.new_location(0)
        parquet_writer(table).option("maxRecordsPerFile", rows_per_file).save(
            log.resolve(location)
        )
        log.publish(0, {"files": location, "source": source_status})
    if (commit := log.read(0))["source"] != source_status:
        raise ValueError(
            "the streamed file has been replaced; keep a table that grows in a folder, or start afresh"
        )
    return log.resolve(commit["files"])


def add_batch(table: IncrementalTable, rows: DataFrame, number: int) -> None:
    """Add a stateful query's micro-batch to a table. Already committed batches still execute to update state."""
    if not table.add(rows, number):
        rows.write.format("noop").mode("append").save()


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, folder: str
) -> None:
    """Process all available data, checkpointing under ``folder``, then stop.

    Uses the RocksDB state store unless the session configures another provider.
    """
    defaults = dict(_STREAM_DEFAULTS)
    if spark.sparkContext.master.startswith("local"):
        # Each partition opens a state store, and Spark's default of 200 overwhelms one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    # A query copies the session's settings when it starts.
    with _query_start_lock, default_settings(spark, defaults):
        query = (
            writer.option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def create_empty_batch(stream_df: DataFrame) -> DataFrame:
    """Create an empty batch DataFrame with the stream's schema."""
    return create_local_df(stream_df.sparkSession, [], stream_df.schema.toDDL())
