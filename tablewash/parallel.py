"""Parallelism helpers for running independent jobs concurrently and repartitioning small scans."""

from __future__ import annotations

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MAX_CONCURRENT_JOBS = 8
# Target number of fields per task for in-memory sorts and aggregations.
TASK_FIELDS = 6_000_000
# Spark's per-row memory overhead, as an equivalent number of fields.
_ROW_OVERHEAD = 3


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    The actions inherit the caller's scratch scope, job group and tags, so cancelling the caller cancels them.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_tasks(df: DataFrame, n_rows: int) -> int:
    """Estimate the tasks needed to use every core and fit each partition in memory, for ``n_rows`` rows of ``df``.

    Spark sizes tasks by compressed bytes, and caps their number at the session's shuffle partition count.
    """
    n_fields = n_rows * (len(df.columns) + _ROW_OVERHEAD)
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_fields / TASK_FIELDS),
    )


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a file scan by a unique key if it would leave most cores idle during expensive work.

    Large tables already have more input splits than cores, and are returned unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores, key) if 2 * df.rdd.getNumPartitions() < n_cores else df
    )
