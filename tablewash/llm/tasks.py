"""Utilities for batching texts and broadcasting models to Python workers with bounded memory use."""

from __future__ import annotations

import ctypes
import gc
import os
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import Protocol, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewash.frames import cols

# Intermediate arrays use tens of bytes per byte of text; this keeps them small enough for the CPU cache.
SLICE_BYTES = 1 << 19
# The JVM and the Python worker each buffer several Arrow batches, which can reach 64 MB by default.
ARROW_BATCH_BYTES = 3 << 20
# The text hash distinguishes rows with duplicate or null ids.
ROW_KEY = ("doc_id", "text_hash")

Tool = TypeVar("Tool")
Scorer = Callable[[pa.Array], dict[str, np.ndarray | pa.Array]]


class TextModel(Protocol):
    """A bounded-size model that computes fields per text. It is sent to executors, so it must not hold a DataFrame."""

    fields: str

    def scorer(self) -> Scorer:
        """Return a function that computes the ``fields`` for an Arrow array of texts."""


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the Arrow batch size for the rest of the session, unless a limit is already configured."""
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, ARROW_BATCH_BYTES)


def release_memory() -> None:
    """Release freed memory to the OS. Python workers outlive their stages and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def _row_key() -> list[Column]:
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(F.col("text").cast("string")).alias("text_hash"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``ROW_KEY`` columns and the text as cleaned by ``sanitize_text``."""
    limit_arrow_batches(docs.sparkSession)
    return docs.select(*_row_key(), sanitize_text().alias("text"))


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the ``ROW_KEY`` columns, and nest all input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(*_row_key(), F.struct("*").alias("row"))


def resolve_tokenizer_path(path: str | None, default_name: str) -> Path:
    """Return ``path`` if given, otherwise ``default_name`` under TOKENIZER_DIR. Only the driver needs access."""
    return Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)


def slice_bounds(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Return (offset, length) pairs that group whole texts into slices of about ``target_bytes`` bytes."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    _, offsets, lengths = np.unique(
        (np.cumsum(sizes) - sizes) // target_bytes,
        return_index=True,
        return_counts=True,
    )
    return zip(offsets.tolist(), lengths.tolist())


def text_slices(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``target_bytes`` bytes of ``text`` each. Individual texts are never split."""
    release_memory()
    for batch in batches:
        for offset, length in slice_bounds(batch["text"], target_bytes):
            yield batch.slice(offset, length)
    release_memory()


def broadcast_factory(
    spark: SparkSession, factory: Callable[[], Tool]
) -> Callable[[], Tool]:
    """Broadcast a bounded-size factory and return a getter that lazily builds one resource per Python worker.

    A replacement worker rebuilds the resource, so it may hold caches but must not accumulate results.
    """
    broadcast = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get_resource() -> Tool:
        cache = broadcast.value
        if "tool" not in cache:
            # Free resources from earlier stages before building a new one.
            gc.collect()
            release_memory()
            cache["tool"] = pickle.loads(cache["recipe"])()
        return cache["tool"]

    return get_resource


def text_scores(spark: SparkSession, model: TextModel) -> Column:
    """Return a struct column of the model's fields for each row's full ``text``. Only the text leaves the JVM."""
    limit_arrow_batches(spark)
    get_scorer = broadcast_factory(spark, model.scorer)

    def score(texts: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(get_scorer()(texts.slice(*bounds)))
            for bounds in slice_bounds(texts)
        ]
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    return F.arrow_udf(score, model.fields)(sanitize_text())


def add_scores(docs: DataFrame, model: TextModel) -> DataFrame:
    """Add the model's fields to every row without a shuffle, replacing columns of the same name (case-insensitive).

    A null text is scored as the empty string, and identical texts get identical scores.
    """
    score_cols = {name.lower() for name in StructType.fromDDL(model.fields).names}
    passthrough_cols = [name for name in docs.columns if name.lower() not in score_cols]
    return docs.select(
        *cols(passthrough_cols),
        F.inline(F.array(text_scores(docs.sparkSession, model))),
    )
