"""Verify and restore data files using their committed version metadata.

A *pointer* has a ``pointer_id``, a ``committed_at`` and a list of entries, ``outs``, each with a
file's ``md5``, ``size`` and ``path``. A *delivery* has a ``file_id``, a ``path``, a
``delivered_at`` and the file's ``content``. Pointer entries may be incomplete or incorrect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.frames import first_per_group
from tablewash.operators.lookup import lookup_join
from tablewash.sources.files import content_digest, is_safe_path, write_files
from tablewash.sources.filesystem import count_entries
from tablewash.sources.scratch import materialize

# Fallback directory for restored files whose original path cannot be used.
RELOCATED_FOLDER = "relocated-files"


def get_latest_pointer_entries(pointers: DataFrame) -> DataFrame:
    """Return the latest entry per ``path``, with ``pointer_id``, lowercase ``claimed_md5`` and ``claimed_size``.

    Ties are broken by the highest ``pointer_id``, then by the last position in ``outs``.
    """
    exploded_df = pointers.select(
        "pointer_id", "committed_at", F.posexplode("outs").alias("entry_no", "entry")
    )
    entries = exploded_df.select("*", "entry.*").filter(F.col("path").isNotNull())
    latest_df = first_per_group(
        entries,
        ["path"],
        [F.desc("committed_at"), F.desc("pointer_id"), F.desc("entry_no")],
    )
    return latest_df.select(
        "path",
        "pointer_id",
        F.lower("md5").alias("claimed_md5"),
        F.col("size").alias("claimed_size"),
    )


def verify_pointers(pointers: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compare each path's latest delivery with its latest pointer entry.

    ``status`` is 'untracked' if there is no entry, 'missing' if there is no file, 'unverifiable' if the
    entry has no digest, 'changed' if the digest or size differs, and 'ok' otherwise.
    """
    digests = deliveries.select(
        "path", "file_id", "delivered_at", *content_digest(F.col("content"))
    )
    latest_files = first_per_group(
        digests, ["path"], [F.desc("delivered_at"), F.desc("file_id")]
    )
    status = (
        F.when(F.col("pointer_id").isNull(), "untracked")
        .when(F.col("file_id").isNull(), "missing")
        .when(F.col("claimed_md5").isNull(), "unverifiable")
        .when(
            (F.col("claimed_md5") != F.col("md5"))
            | (F.col("claimed_size") != F.col("size")),
            "changed",
        )
        .otherwise("ok")
    )
    joined_df = latest_files.join(get_latest_pointer_entries(pointers), "path", "full")
    return joined_df.select("path", "file_id", "pointer_id", status.alias("status"))


def restore_files(pointers: DataFrame, deliveries: DataFrame, folder: str) -> DataFrame:
    """Restore the files referenced by the pointers to a new or empty directory, matching content by digest only.

    Returns one row per tracked ``path`` with its ``pointer_id`` and the matched file's ``file_id``, actual ``size``
    and storage path (``stored_as``), which are null if unmatched. Files are never written outside ``folder``.
    """
    spark = pointers.sparkSession
    if count_entries(spark, folder, "*"):
        raise FileExistsError(f"{folder} is not empty")

    digests = deliveries.select("file_id", *content_digest(F.col("content")))
    files_by_digest = digests.groupBy(F.col("md5").alias("claimed_md5")).agg(
        F.min("file_id").alias("file_id"), F.min_by("size", "file_id").alias("size")
    )
    entries = materialize(get_latest_pointer_entries(pointers), "claims")
    matched_df = lookup_join(entries, files_by_digest, ["claimed_md5"]).select(
        "path", "pointer_id", "file_id", "size"
    )
    restore_plan = materialize(_with_storage_path(matched_df), "restore-plan")

    targets = restore_plan.filter(F.col("file_id").isNotNull()).select(
        "file_id", F.col("stored_as").alias("path")
    )
    contents = lookup_join(
        deliveries.select("file_id", "content"),
        targets.select("file_id"),
        ["file_id"],
        "left_semi",
    )
    write_files(lookup_join(targets, contents, ["file_id"], "inner"), folder)
    return restore_plan


def _with_storage_path(matched_df: DataFrame) -> DataFrame:
    """Add ``stored_as``: the original path, or a hashed fallback if it is unsafe or collides with a directory."""
    path = F.col("path")
    is_matched = F.col("file_id").isNotNull()
    is_valid_path = is_safe_path(path) & (
        F.substring_index(path, "/", 1) != RELOCATED_FOLDER
    )
    parents = F.expr(
        "transform(split(path, '/'), (name, depth) -> substring_index(path, '/', depth))"
    )
    folders = (
        matched_df.filter(is_matched & is_valid_path)
        .select(F.explode(parents).alias("_folder"))
        .distinct()
    )
    fallback_path = F.concat(F.lit(f"{RELOCATED_FOLDER}/"), F.sha2(path, 256))
    storage_path = F.when(is_valid_path & F.col("_folder").isNull(), path).otherwise(
        fallback_path
    )
    joined_df = matched_df.join(folders, path == F.col("_folder"), "left")
    return joined_df.select(
        *matched_df.columns, F.when(is_matched, storage_path).alias("stored_as")
    )
