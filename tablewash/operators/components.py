"""Connected components by recursive graph contraction.

Edges are split into blocks of bounded size, and each block is contracted to its local components
within a task. Nodes that appear in multiple blocks connect those components; these few edges form the
next, smaller graph. Each component is labelled with a pseudo-random member, as in Bögeholz, Brand and
Todor, "In-database connected component analysis" (2020), so the number of levels is logarithmic in
path length regardless of node id order. Graphs with any locality need only one or two levels.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewash.operators.lookup import lookup_join
from tablewash.sources.scratch import (
    frees_scratch,
    materialize,
    materialize_with_metrics,
)

# Maximum number of edges that a task holds in memory at once.
BLOCK_LINKS = 2_000_000
# A level with at most this many edges runs as a single block; splitting it would only add levels.
LAST_LEVEL_LINKS = 20_000


@frees_scratch
def connected_components(links: DataFrame) -> DataFrame:
    """Return a materialized table that maps each ``node`` in the edge list to its connected ``component``.

    ``links`` must have the non-null long columns ``a``, ``b`` and ``locality``. Edges with the same
    locality are co-located where possible; this only improves performance and never changes the result.
    The input is scanned more than once.
    """
    return materialize(_components(links, links.count(), level=0), "components")


def _components(links: DataFrame, n_links: int, level: int) -> DataFrame:
    a, b = F.col("a"), F.col("b")
    symmetric_df = links.select(
        "locality", F.stack(F.lit(2), a, b, b, a).alias("a", "b")
    )
    is_last_level = n_links <= min(LAST_LEVEL_LINKS, BLOCK_LINKS // 2)
    blocks_df = (
        symmetric_df.repartition(1)
        if is_last_level
        else symmetric_df.repartitionByRange("locality", "a", "b")
    )
    # A total ordering ensures that a retried task produces identical blocks.
    blocks_df = blocks_df.sortWithinPartitions("locality", "a", "b")
    ranked_df = blocks_df.withColumns(
        {"a_rank": F.xxhash64(a, F.lit(level)), "b_rank": F.xxhash64(b, F.lit(level))}
    )
    contracted_df = ranked_df.mapInArrow(
        _block_contraction(BLOCK_LINKS), "locality long, node long, root long"
    )
    if is_last_level:
        return contracted_df.select("node", F.col("root").alias("component"))

    # A node has one row per block it appears in, so the window partitions stay small.
    contracted_df = contracted_df.withColumn(
        "component", F.min("root").over(Window.partitionBy("node"))
    )
    is_bridge = F.col("root") != F.col("component")
    contracted_df, metrics = materialize_with_metrics(
        contracted_df, "components", n_bridges=F.count_if(is_bridge)
    )
    members_df = contracted_df.select("node", "component").distinct()
    if not metrics["n_bridges"]:
        return members_df

    edges_df = contracted_df.filter(is_bridge).select(
        "locality", F.col("root").alias("a"), F.col("component").alias("b")
    )
    merged_df = _components(edges_df.distinct(), metrics["n_bridges"], level + 1).toDF(
        "component", "_merged"
    )
    joined_df = lookup_join(members_df, merged_df, ["component"])
    return joined_df.select(
        "node", F.coalesce("_merged", "component").alias("component")
    )


def _block_contraction(
    block_size: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the ``mapInArrow`` function as a closure, so executors do not need this package installed."""

    def find_roots(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
        """Find the smallest node reachable from each of the nodes 0 to n-1, using hooking and pointer jumping."""
        root = np.arange(n_nodes)
        while a.size:
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(next_root := root[root], root):
                root = next_root
            is_unmerged = root[a] != root[b]
            a, b = root[a[is_unmerged]], root[b[is_unmerged]]
        return root

    def contract_block(block: pa.Table) -> pa.RecordBatch:
        def concat_columns(first: str, second: str) -> np.ndarray:
            return np.concatenate([block[first].to_numpy(), block[second].to_numpy()])

        nodes, first_indices, endpoints = np.unique(
            concat_columns("a", "b"), return_index=True, return_inverse=True
        )
        rank_order = np.argsort(
            concat_columns("a_rank", "b_rank")[first_indices], kind="stable"
        )
        a, b = np.split(np.argsort(rank_order)[endpoints], 2)
        nodes = nodes[rank_order]
        locality = concat_columns("locality", "locality")[first_indices[rank_order]]
        return pa.record_batch(
            {
                "locality": locality,
                "node": nodes,
                "root": nodes[find_roots(a, b, nodes.size)],
            }
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = None
        for batch in batches:
            buffer = (
                pa.table(batch)
                if buffer is None
                else pa.concat_tables([buffer, pa.table(batch)])
            )
            while buffer.num_rows >= block_size:
                yield contract_block(buffer.slice(0, block_size))
                buffer = buffer.slice(block_size)
        if buffer is not None and buffer.num_rows:
            yield contract_block(buffer)

    return contract_partition
