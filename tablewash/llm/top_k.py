"""Exact top-k inner product search using the No Random Access (NRA) algorithm.

See Fagin, Lotem and Naor, "Optimal aggregation algorithms for middleware" (2003).
Each dimension has a list of the candidates sorted by that component. The lists are scanned sequentially,
and the entries read so far give a lower and an upper bound on every score. A query stops once no candidate
outside its top k has an upper bound that reaches the k-th best lower bound. Exact scores are then computed
for the top k only.

Candidates are hash-partitioned into shards and queries into blocks, both of bounded size. Each task
searches one shard for one block of queries, and Spark merges the per-shard results.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.frames import top_n_per_group
from tablewash.llm.arrays import lengths_to_run_ids, ranges
from tablewash.parallel import run_concurrently
from tablewash.sources.scratch import materialize_with_metrics

SHARD_ROWS = 4_096
BLOCK_ROWS = 8_192

# Maximum number of queries whose score bounds are held in memory at once.
_QUERY_BATCH_SIZE = 128
_LONG = np.iinfo(np.int64)


def quantize(vector: Column, scale: float) -> Column:
    """Map each component x to floor(scale * x). Return null if the vector is null or has a null or non-finite component."""
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x.cast("double")) < math.inf, F.lit(False))
    )
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


class SortedListReader:
    """Scans sorted lists from both ends inwards, since a query component can be positive or negative."""

    def __init__(self, rows: np.ndarray, values: np.ndarray) -> None:
        self._rows, self._values = rows, values
        self.depth = 0
        self._seen = np.zeros_like(values)
        self._is_unseen = np.ones_like(values)

    @property
    def n_unread(self) -> int:
        """The number of unread entries in each list."""
        return max(0, len(self._rows) - 2 * self.depth)

    def advance(self) -> None:
        """Read half of the remaining entries."""
        n_rows, n_lists = self._rows.shape
        depths = np.arange(self.depth, self.depth + math.ceil(self.n_unread / 4))
        for positions in (depths, n_rows - 1 - depths):
            self._seen[self._rows[positions], np.arange(n_lists)] = self._values[
                positions
            ]
            self._is_unseen[self._rows[positions], np.arange(n_lists)] = 0
        self.depth += len(depths)

    def bounds(
        self, queries: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper score bounds. An unseen component lies between the last values read from each end."""
        extremes = (
            queries * self._values[self.depth - 1],
            queries * self._values[-self.depth],
        )
        partial_scores = queries @ self._seen[candidates].T
        is_unseen = self._is_unseen[candidates].T
        return (
            partial_scores + np.minimum(*extremes) @ is_unseen,
            partial_scores + np.maximum(*extremes) @ is_unseen,
        )


def find_top_k(reader: SortedListReader, queries: np.ndarray, k: int) -> np.ndarray:
    """Return the row indices of each query's top ``k`` candidates, breaking ties by lowest index."""
    top_indices = np.empty((len(queries), k), np.int64)
    pending = np.arange(len(queries))
    candidates = np.arange(reader.n_unread)
    while pending.size:
        reader.advance()
        lower, upper = reader.bounds(queries[pending], candidates)
        can_qualify = upper >= np.partition(lower, -k, axis=1)[:, [-k]]
        is_done = (can_qualify.sum(axis=1) == k) | (reader.n_unread == 0)
        top_indices[pending[is_done]] = candidates[
            np.argsort(-lower[is_done], axis=1, kind="stable")[:, :k]
        ]
        pending = pending[~is_done]
        candidates = candidates[can_qualify[~is_done].any(axis=0)]
    return top_indices


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lists = vectors.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[lengths_to_run_ids(lengths), ranges(0, lengths)] = lists.flatten().to_numpy()
    return matrix


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    if not len(block) or not len(shard):
        return pa.table(
            dict.fromkeys(("query_id", "vec_id", "score"), np.zeros(0, np.int64))
        )
    shard, k = shard.sort_by("vec_id"), min(k, len(shard))
    queries, vectors = _to_matrix(block["vector"]), _to_matrix(shard["vector"])
    n_dims = min(queries.shape[1], vectors.shape[1])
    # float64 is fast and exact below 2**53; fall back to Python integers beyond that.
    score_bound = n_dims * math.prod(
        np.abs(matrix.astype(np.float64)).max(initial=1)
        for matrix in (queries, vectors)
    )
    dtype = np.float64 if score_bound < 2**53 else object
    queries, vectors = queries[:, :n_dims].astype(dtype), vectors[:, :n_dims].astype(
        dtype
    )

    rows = np.argsort(vectors, axis=0)
    values = np.take_along_axis(vectors, rows, axis=0)
    query_batches = np.array_split(queries, math.ceil(len(queries) / _QUERY_BATCH_SIZE))
    top_indices = np.concatenate(
        [
            find_top_k(SortedListReader(rows, values), batch, k)
            for batch in query_batches
        ]
    )
    scores = np.column_stack(
        [(queries * vectors[indices]).sum(axis=1) for indices in top_indices.T]
    )
    return pa.table(
        {
            "query_id": np.repeat(block["vec_id"].to_numpy(), k),
            "vec_id": shard["vec_id"].to_numpy()[top_indices.ravel()],
            "score": scores.ravel().clip(_LONG.min, _LONG.max).astype(np.int64),
        }
    )


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, skip_own: bool = True
) -> DataFrame:
    """Return up to ``k`` top candidates per query, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer array ``vector``; other columns are ignored. Ranks start
    at 1, and ties are broken by lowest id. ``skip_own`` excludes the candidate with the query's own id.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the
    minimum vector. Shorter vectors are zero-padded, and scores that would overflow a long are
    clamped to its range.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    spark = candidates.sparkSession

    def prepare(df: DataFrame) -> tuple[DataFrame, dict]:
        valid = df.selectExpr(
            "CAST(vec_id AS long) AS vec_id", "CAST(vector AS array<long>) AS vector"
        )
        valid = valid.filter(
            "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
        )
        return materialize_with_metrics(
            valid.groupBy("vec_id").agg(F.min("vector").alias("vector")), "vectors"
        )

    (queries, query_metrics), (candidates, candidate_metrics) = run_concurrently(
        spark, lambda: prepare(queries), lambda: prepare(candidates)
    )
    n_partitions = {
        "block": max(1, math.ceil(query_metrics["n_rows"] / BLOCK_ROWS)),
        "shard": max(
            spark.sparkContext.defaultParallelism,
            math.ceil(candidate_metrics["n_rows"] / SHARD_ROWS),
        ),
    }

    def partition_and_replicate(df: DataFrame, hash_col: str, replica_col: str):
        partitioned = df.withColumn(
            hash_col,
            F.pmod(F.xxhash64("vec_id"), F.lit(n_partitions[hash_col])).cast("int"),
        )
        replicated = partitioned.withColumn(
            replica_col,
            F.explode(F.sequence(F.lit(0), F.lit(n_partitions[replica_col] - 1))),
        )
        return replicated.groupBy("block", "shard")

    cogrouped = partition_and_replicate(queries, "block", "shard").cogroup(
        partition_and_replicate(candidates, "shard", "block")
    )
    schema = "query_id long, vec_id long, score long"
    matches = cogrouped.applyInArrow(
        lambda block, shard: _search_shard(block, shard, k + skip_own), schema
    )
    matches = matches.filter("query_id <> vec_id") if skip_own else matches
    top_matches = top_n_per_group(
        matches, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return top_matches.select("query_id", F.col("rank").cast("int"), "vec_id", "score")
