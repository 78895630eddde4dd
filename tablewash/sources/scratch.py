"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Materializing a table truncates its lineage, allows column pruning, and protects it from executor loss.
"""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from typing import Any, ParamSpec, TypeVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablewash.sources.filesystem import TemporaryFolder
from tablewash.sources.tables import parquet_writer, read_parquet

Parameters = ParamSpec("Parameters")
Result = TypeVar("Result")

_owned_folders: set[TemporaryFolder] = set()
_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("made_in_scope")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablewash-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_persistent_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the checkpoint directory for results that outlive the application."""
    return f"{get_checkpoint_dir(spark)}/tablewash/{label}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a path in a new scratch directory, which is deleted when its scope ends or the application exits."""
    folder = TemporaryFolder(
        spark, f"{get_checkpoint_dir(spark)}/tablewash", "scratch-"
    )
    _owned_folders.add(folder)
    _scoped_folders.get([]).append(folder)
    return f"{folder.path}/{label}"


def frees_scratch(
    function: Callable[Parameters, Result],
) -> Callable[Parameters, Result]:
    """Decorate a function to delete the scratch tables it created on exit, except those its result reads.

    The result may be a DataFrame, a tuple containing DataFrames, or any value that contains none.
    Ownership of the retained tables passes to the caller's scope.
    """

    @functools.wraps(function)
    def wrapper(*args: Parameters.args, **kwargs: Parameters.kwargs) -> Result:
        created_folders, result = [], None
        token = _scoped_folders.set(created_folders)
        try:
            result = function(*args, **kwargs)
            return result
        finally:
            _scoped_folders.reset(token)
            input_folders = _get_input_folders(result) if created_folders else set()
            for folder in created_folders:
                if folder.name in input_folders:
                    _scoped_folders.get([]).append(folder)
                else:
                    _owned_folders.discard(folder)
                    folder.remove()

    return wrapper


def _get_input_folders(result: Any) -> set[str]:
    dfs = (
        item
        for item in (result if isinstance(result, tuple) else [result])
        if isinstance(item, DataFrame)
    )
    return {
        name for df in dfs for file in df.inputFiles() for name in file.split("/")[:-1]
    }


def release_scratch() -> None:
    """Delete this application's scratch tables immediately. DataFrames that depend on them become unreadable."""
    while _owned_folders:
        _owned_folders.pop().remove()


def materialize(df: DataFrame, label: str, **options: str) -> DataFrame:
    """Write a DataFrame to scratch storage with the given Parquet writer ``options`` and read it back."""
    path = new_scratch_path(df.sparkSession, label)
    parquet_writer(df).options(**options).save(path)
    return read_parquet(df.sparkSession, df.schema, path)


def materialize_with_metrics(
    df: DataFrame, label: str, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and return it with ``n_rows`` and any other aggregates observed during the write."""
    observation = Observation()
    metric_exprs = (
        aggregate.alias(name)
        for name, aggregate in ({"n_rows": F.count("*")} | aggregates).items()
    )
    return materialize(df.observe(observation, *metric_exprs), label), observation.get
