"""Distributed file listing, reading, checksumming and writing, with files represented as rows.

Spark's readers silently skip empty and hidden files and cannot load a 2 GiB file as one value, and Spark
has no sink for writing raw bytes to a given filename. Tasks therefore use Arrow's file systems (local,
HDFS, S3, GCS, Azure), and Spark reads only the files that need splitting or decompression. The task
functions are closures, so executors do not need this package installed.
"""

from __future__ import annotations

import hashlib
import math
import re
import uuid
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.frames import create_local_df, union_all
from tablewash.sources.filesystem import (
    file_status,
    is_folder,
    literal_glob,
    make_folder,
    qualify_path,
)
from tablewash.sources.scratch import materialize_with_metrics

# Maximum size of a file that a task loads fully into memory.
WHOLE_FILE_BYTES = 32 * 1024 * 1024
# Target bytes per task, and the estimated cost in bytes of opening a file.
TASK_BYTES = 128 * 1024 * 1024
OPENING_BYTES = 128 * 1024
# After listing this many entries, a task defers the subdirectories it found to other tasks.
ENTRIES_PER_TASK = 50_000
# Length limits, in bytes, supported by both local file systems and object stores.
MAX_NAME_BYTES = 255
MAX_PATH_BYTES = 768

# Metadata that writers create alongside data files: commit markers, checksums and temporary output.
_METADATA_FILE_PATTERN = (
    r"_SUCCESS|_temporary|_(?:started|committed)_\d+|\..+\.crc|\.draft-[0-9a-f]{32}"
)
# Extensions of files that Spark's text reader decompresses automatically.
_COMPRESSED_FILE_PATTERN = r"\.(?:gz|bz2|deflate|lz4|snappy|zst)$"
_LISTING_SCHEMA = "path string, size long"


@dataclass(frozen=True)
class FileListing:
    """The ``files`` under ``root`` (relative ``path`` and ``size``) and the number of tasks to read them with."""

    root: str
    files: DataFrame
    n_tasks: int


def is_hidden() -> Column:
    """Check whether any ``path`` component starts with a dot or underscore, which Spark treats as hidden."""
    return F.col("path").rlike(r"(?:^|/)[._]")


def is_read_by_lines() -> Column:
    """Check whether a non-hidden file is too large to load into memory, or may be once decompressed."""
    size = F.col("size")
    return ~is_hidden() & (
        (size > WHOLE_FILE_BYTES)
        | (size > 0) & F.col("path").rlike(_COMPRESSED_FILE_PATTERN)
    )


def _arrow_uri(spark: SparkSession, folder: str) -> str:
    scheme, location = qualify_path(spark, folder).split(":", 1)
    prefix = {"file": "file://", "s3a": "s3:"}.get(scheme, f"{scheme}:")
    return prefix + quote(location, safe="/:@")


def list_files(spark: SparkSession, path: str) -> FileListing:
    """Recursively list the files in a directory, excluding writer metadata, or list the single file at ``path``.

    Each directory is listed once, by a single task.
    """
    root = qualify_path(spark, path)
    parallelism = spark.sparkContext.defaultParallelism
    if not is_folder(spark, path):
        root, _, name = root.rpartition("/")
        return FileListing(
            root,
            create_local_df(
                spark, [(name, file_status(spark, path)["size"])], _LISTING_SCHEMA
            ),
            1,
        )
    uri = _arrow_uri(spark, root)
    max_entries = ENTRIES_PER_TASK
    metadata_regex = re.compile(_METADATA_FILE_PATTERN)

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """List the input directories, then recurse up to the entry limit. Emit unvisited ones with a null size."""
        fs, base_path = arrow_fs.FileSystem.from_uri(uri)
        queue = deque(
            folder for batch in batches for folder in batch["path"].to_pylist()
        )
        n_inputs_left, n_listed = len(queue), 0
        while n_inputs_left > 0 or (queue and n_listed < max_entries):
            entries = fs.get_file_info(
                arrow_fs.FileSelector(f"{base_path}/{queue.popleft()}")
            )
            n_inputs_left = n_inputs_left - 1
            n_listed = n_listed + len(entries)
            entries_by_path = {
                e.path[len(base_path) :].lstrip("/"): e
                for e in entries
                if not metadata_regex.fullmatch(e.base_name)
            }
            queue.extend(
                name
                for name, entry in entries_by_path.items()
                if entry.type == arrow_fs.FileType.Directory
            )
            if sizes := {
                name: entry.size
                for name, entry in entries_by_path.items()
                if entry.is_file
            }:
                yield pa.record_batch(
                    {"path": list(sizes), "size": list(sizes.values())}
                )
        if queue:
            yield pa.record_batch(
                {"path": list(queue), "size": pa.nulls(len(queue), pa.int64())}
            )

    listings = []
    cost_bytes = 0
    pending_df = create_local_df(spark, [("",)], "path string")
    aggregates = {
        "n_files": F.count("size"),
        "work": F.zeroifnull(F.sum(F.col("size") + OPENING_BYTES)),
    }
    while pending_df is not None:
        entries_df, metrics = materialize_with_metrics(
            pending_df.mapInArrow(list_partition, _LISTING_SCHEMA),
            "listing",
            **aggregates,
        )
        listings.append(entries_df.filter("size IS NOT NULL"))
        cost_bytes += metrics["work"]
        pending_df = (
            entries_df.filter("size IS NULL").repartition(parallelism)
            if metrics["n_rows"] > metrics["n_files"]
            else None
        )
    return FileListing(
        root, union_all(listings), max(parallelism, math.ceil(cost_bytes / TASK_BYTES))
    )


def read_files(
    listing: FileListing, is_wanted: Column, hash_all: bool = True
) -> DataFrame:
    """Return each listed file's ``path``, ``size`` and ``md5``, plus its ``content`` if it matches ``is_wanted``.

    Files are distributed round-robin across tasks. Files that do not match are hashed as a stream; if
    ``hash_all`` is false, they are not opened and their ``md5`` is null.
    """
    uri = _arrow_uri(listing.files.sparkSession, listing.root)
    batch_bytes = TASK_BYTES // 8
    schema = pa.schema(
        {
            "path": pa.string(),
            "size": pa.int64(),
            "md5": pa.string(),
            "content": pa.binary(),
        }
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = arrow_fs.FileSystem.from_uri(uri)
        buffer, n_bytes = [], 0
        for file in (file for batch in batches for file in batch.to_pylist()):
            if not (file["is_wanted"] or hash_all):
                buffer.append(file)
                continue
            with fs.open_input_stream(
                f"{root}/{file['path']}", compression=None
            ) as stream:
                content = stream.read() if file["is_wanted"] else None
                digest = (
                    hashlib.file_digest(stream, "md5")
                    if content is None
                    else hashlib.md5(content)
                )
            buffer.append(file | {"md5": digest.hexdigest(), "content": content})
            if (n_bytes := n_bytes + len(content or b"")) >= batch_bytes:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    repartitioned_df = listing.files.withColumn("is_wanted", is_wanted).repartition(
        listing.n_tasks
    )
    return repartitioned_df.mapInArrow(
        read_partition, "path string, size long, md5 string, content binary"
    )


def read_lines(listing: FileListing) -> DataFrame | None:
    """Read large or compressed files as one row per ``line``, without the LF. Return None if there are no such files.

    Line order is defined by ``path``, ``block`` and ``line_no``.
    """
    paths = [
        literal_glob(f"{listing.root}/{file.path}")
        for file in listing.files.filter(is_read_by_lines()).collect()
    ]
    if not paths:
        return None
    file_path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    return listing.files.sparkSession.read.text(paths, lineSep="\n").select(
        F.substr(file_path, F.lit(len(listing.root) + 2)).alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"),
    )


def content_digest(content: Column) -> list[Column]:
    """Return expressions for the content's ``size`` in bytes and its ``md5`` as lowercase hex."""
    return [
        F.octet_length(content).cast("long").alias("size"),
        F.md5(content).alias("md5"),
    ]


def file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``path``, ``size``, ``md5`` and ``hash`` algorithm for each file under a directory, even large or hidden."""
    return (
        read_files(list_files(spark, folder), F.lit(False))
        .drop("content")
        .withColumn("hash", F.lit("md5"))
    )


def is_safe_path(path: Column) -> Column:
    """Check whether a relative path can be written as is and cannot escape its base directory."""
    components = F.split(path, "/")
    has_valid_components = F.forall(
        components,
        lambda name: ~name.isin("", ".", "..")
        & (F.octet_length(name) <= MAX_NAME_BYTES),
    )
    return (
        has_valid_components
        & (F.octet_length(path) <= MAX_PATH_BYTES)
        & ~path.rlike(r"[\\:\p{Cntrl}]")
    )


def write_files(files: DataFrame, folder: str) -> None:
    """Write each row's ``content`` to its relative ``path`` under ``folder``. An unsafe path fails the job.

    Each file is written to a hidden temporary path and then renamed, so failed or retried tasks never
    expose partially written files.
    """
    make_folder(files.sparkSession, folder)
    uri = _arrow_uri(files.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = arrow_fs.FileSystem.from_uri(uri)
        for batch in batches:
            targets = [f"{root}/{path}" for path in batch["path"].to_pylist()]
            for parent in {target.rpartition("/")[0] for target in targets}:
                fs.create_dir(parent)
            for target, content in zip(targets, batch["content"]):
                temp_path = f"{target.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path, compression=None) as stream:
                    stream.write(content.as_py())
                fs.move(temp_path, target)
            yield batch.select(["path"])

    path = F.col("path")
    validated_path = F.when(is_safe_path(path), path).otherwise(
        F.raise_error(F.concat_ws(" ", F.lit("unsafe path"), path))
    )
    output_df = files.select(
        validated_path.alias("path"), F.col("content").cast("binary")
    )
    output_df.mapInArrow(write_partition, "path string").write.format("noop").mode(
        "append"
    ).save()
