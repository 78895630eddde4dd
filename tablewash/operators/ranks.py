"""Running totals and ranks over groups of any size.

A window over a group sorts the whole group in one task. This module range-partitions the rows into
partitions of bounded size, computes running totals within each, and offsets them by the sum of the
preceding partitions. The partition count scales with the row count, with one task per partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewash.frames import col, cols, unpivot_as_double
from tablewash.operators.lookup import lookup_join, materialize_lookup_table
from tablewash.parallel import estimate_num_tasks


@dataclass(frozen=True)
class RangePartitionedCounts:
    """Materialized value ``counts``, with their partition count and estimated in-memory size."""

    counts: DataFrame
    n_slices: int
    n_bytes: int


def build_partitioned_counts(
    cells: DataFrame, by: Sequence[str] = (), n_cells: int | None = None
) -> RangePartitionedCounts:
    """Materialize the counts of non-null values, range-partitioned (``_slice``) by column and value.

    ``n_cells`` is only used to size tasks. If omitted, the values are counted in an extra pass.
    """
    keys = cols((*by, "column_name", "value"))
    values = cells.filter(F.col("value").isNotNull()).select(*keys)
    n_tasks = estimate_num_tasks(values, values.count() if n_cells is None else n_cells)
    # Map-side aggregation would hold all distinct values of an input split in memory. Instead, salt the hash
    # with the input partition id, which spreads a skewed value across tasks.
    task_id = F.pmod(F.hash(*keys, F.spark_partition_id()), F.lit(n_tasks))
    partial_counts = (
        values.withColumn("_task", task_id)
        .repartitionById(n_tasks, "_task")
        .groupBy("_task", *keys)
        .count()
    )
    partitioned = partial_counts.repartitionByRange(
        n_tasks, "column_name", "value"
    ).withColumn("_slice", F.spark_partition_id())
    merged_counts = partitioned.groupBy("_slice", *keys).agg(F.sum("count").alias("n"))
    # Range boundaries are sampled, so without materialization two reads could partition the data differently.
    counts, n_bytes = materialize_lookup_table(merged_counts, "sliced-counts")
    return RangePartitionedCounts(counts, n_tasks, n_bytes)


def add_cumulative_counts(
    partitioned: RangePartitionedCounts, **groupings: Sequence[str]
) -> DataFrame:
    """Add one struct column per grouping, named after it, to the output of ``build_partitioned_counts``.

    Its fields count the cells in the row's column and group that are ``below`` the row's value, those
    ``up_to`` and including it, and the ``total``.
    """
    cumulative = partitioned.counts.repartitionById(partitioned.n_slices, "_slice")
    for name, by in groupings.items():
        value_window = Window.partitionBy("_slice", "column_name", *cols(by)).orderBy(
            "value"
        )
        running_count = F.sum("n").over(value_window)
        tie_count = F.sum("n").over(
            value_window.rangeBetween(Window.currentRow, Window.currentRow)
        )
        cumulative = cumulative.withColumn(
            name,
            F.struct(
                (running_count - tie_count).alias("below"), running_count.alias("up_to")
            ),
        )

    for name, by in groupings.items():
        keys = ["column_name", *by]
        group_window = Window.partitionBy(*cols(keys))
        partition_totals = partitioned.counts.groupBy("_slice", *cols(keys)).agg(
            F.sum("n").alias("n")
        )
        offset = F.sum("n").over(group_window.orderBy("_slice")) - F.col("n")
        offsets = partition_totals.select(
            "_slice",
            *cols(keys),
            offset.alias("_start"),
            F.sum("n").over(group_window).alias("_total"),
        )
        global_counts = (
            (F.col("_start") + F.col(f"{name}.{field}")).alias(field)
            for field in ("below", "up_to")
        )
        counts = F.struct(*global_counts, F.col("_total").alias("total"))
        cumulative = lookup_join(
            cumulative, offsets, ["_slice", *keys], "inner"
        ).withColumn(name, counts)
        cumulative = cumulative.drop("_start", "_total")
    return cumulative.drop("_slice")


def compute_average_ranks(
    cells: DataFrame, partitioned: RangePartitionedCounts | None = None
) -> DataFrame:
    """Compute the 1-based ``rank`` of each distinct value in its column. Ties get their average rank.

    Pass the output of ``build_partitioned_counts`` to reuse counts that are already materialized.
    """
    cumulative = add_cumulative_counts(
        partitioned or build_partitioned_counts(cells), overall=[]
    )
    return cumulative.selectExpr(
        "column_name", "value", "(overall.below + overall.up_to + 1) / 2 AS rank"
    )


def replace_with_ranks(
    df: DataFrame, columns: Sequence[str], id_column: str, n_rows: int | None = None
) -> DataFrame:
    """Return the unique ``id_column`` and the numeric columns, with each value replaced by its average rank.

    Passing the table's ``n_rows`` avoids an extra scan.
    """
    if not columns:
        return df.select(col(id_column))
    values = unpivot_as_double(df, columns, [id_column])
    partitioned = build_partitioned_counts(
        values, n_cells=None if n_rows is None else n_rows * len(columns)
    )
    # Each count row yields one narrower rank row, so the ranks need not be materialized to estimate their size.
    ranked = lookup_join(
        values,
        compute_average_ranks(values, partitioned),
        ["column_name", "value"],
        table_bytes=partitioned.n_bytes,
    )
    rank_columns = (
        F.max(F.when(F.col("column_name") == name, F.col("rank"))).alias(name)
        for name in columns
    )
    return ranked.groupBy(col(id_column)).agg(*rank_columns)
