"""Hot-deck imputation from the most similar complete row (the donor), using exact nearest-neighbour search.

The space of valid values is partitioned into a hierarchical grid. At each level, a row keeps only the
cells whose bounding box could still contain its nearest donor. Cells with few donors are searched
directly, and the rest are subdivided. Dense regions therefore get fine cells, empty regions cost nothing,
and each row is compared with a bounded number of boxes or donors per cell.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewash.frames import col, require_columns, union_all
from tablewash.functions.scalar import keep_in_range
from tablewash.operators.lookup import lookup_join
from tablewash.sources.scratch import materialize

# Donors within this tolerance of the minimum distance are considered tied.
TIE_TOLERANCE = 1e-9
# A cell with more distinct donors than this is subdivided.
MAX_DONORS_PER_CELL = 128
# Bisections per level, split evenly across the axes. Grid pruning is ineffective with more axes than this.
BISECTIONS = 6
# Bisecting an axis this many times reaches the limit of double precision.
MAX_BISECTION_DEPTH = 52


class _Grid:
    """Distance and cell coordinate expressions for a hierarchical grid over the unit cube."""

    def __init__(self, n_axes: int) -> None:
        self.axes = [f"x{i}" for i in range(n_axes)]
        self.cell = [f"cell_{axis}" for axis in self.axes]
        self.halvings = BISECTIONS // n_axes
        self.to_box = self._length(
            f"greatest(low_{axis} - {axis}, {axis} - high_{axis}, 0D)"
            for axis in self.axes
        )
        self.to_donor = self._length(f"({axis} - donor_{axis})" for axis in self.axes)

    def cell_at(self, level: int | str, prefix: str = "cell") -> list[Column]:
        """Return the coordinates of a point's cell at ``level``, given as an integer or a column name."""
        size = f"shiftleft(1L, {self.halvings} * {level})"
        return [
            F.expr(f"least(floor({axis} * {size}), {size} - 1) AS {prefix}_{axis}")
            for axis in self.axes
        ]

    @staticmethod
    def _length(gaps: Iterable[str]) -> Column:
        return F.expr(f"sqrt({' + '.join(f'{delta} * {delta}' for delta in gaps)})")


def nearest_donors(
    df: DataFrame,
    id_column: str,
    target: str,
    ranges: Mapping[str, tuple[float, float]],
) -> DataFrame:
    """For each row with a null ``target``, return its id, ``distance``, ``donor_id`` and the donor's ``target``.

    Distance is Euclidean over the columns in ``ranges``, each divided by the width of its range. Ties are
    broken by the lowest donor id. A row with a missing or invalid value in any of these columns gets null
    results and cannot be a donor. ``id_column`` must be unique. The input is scanned more than once.
    """
    require_columns(df, (id_column, target, *ranges))
    if not 0 < len(ranges) <= BISECTIONS:
        raise ValueError(f"the distance needs between 1 and {BISECTIONS} columns")
    grid = _Grid(len(ranges))
    scaled_columns = [
        ((keep_in_range(col(name), low, high) - low) / (high - low)).alias(axis)
        for axis, (name, (low, high)) in zip(grid.axes, ranges.items())
    ]
    scaled_df = df.select(
        col(id_column).alias("id"), col(target).alias("target"), *scaled_columns
    )
    recipients_df = scaled_df.filter("target IS NULL").drop("target")
    complete_df = scaled_df.dropna()

    # Deduplicate by coordinates: identical points need only one search, and only the lowest donor id can be chosen.
    donors_df = materialize(
        complete_df.groupBy(*grid.axes).agg(F.min("id").alias("id")), "donors"
    )
    leaves = _candidate_leaves(
        recipients_df.select(*grid.axes).dropna().distinct(), donors_df, grid
    )
    nearest_df = _nearest_in_leaves(
        leaves, donors_df, complete_df.select("id", "target"), grid
    )
    joined_df = lookup_join(recipients_df, nearest_df, grid.axes)
    return joined_df.select(
        F.col("id").alias(id_column),
        "distance",
        "donor_id",
        F.col("target").alias(target),
    )


def _within_bound(distance: Column) -> Column:
    # Double the tolerance to allow for rounding error in the bounds.
    return distance <= F.col("bound") + 2 * TIE_TOLERANCE


def _candidate_leaves(
    points_df: DataFrame, donors_df: DataFrame, grid: _Grid
) -> list[DataFrame]:
    """Return the leaf cells that may contain each point's nearest donor, as one DataFrame per level from 1."""
    frontier_df = points_df.select(
        *grid.axes, *grid.cell_at(0), F.lit(float("inf")).alias("bound")
    )
    leaves = []
    for level in count(1):
        boxes_df = donors_df.groupBy(
            *grid.cell_at(level - 1), *grid.cell_at(level, "part")
        ).agg(
            F.count("*").alias("n_donors"),
            *(F.min(axis).alias(f"low_{axis}") for axis in grid.axes),
            *(F.max(axis).alias(f"high_{axis}") for axis in grid.axes),
            *(F.min_by(axis, "id").alias(f"donor_{axis}") for axis in grid.axes),
        )
        joined_df = lookup_join(frontier_df, boxes_df, grid.cell, "inner")
        # Each box's representative donor gives an upper bound on the distance to the nearest donor.
        bound = F.least(
            "bound", F.min(grid.to_donor).over(Window.partitionBy(*grid.axes))
        )
        pruned_df = (
            joined_df.filter(_within_bound(grid.to_box))
            .withColumn("bound", bound)
            .filter(_within_bound(grid.to_box))
        )
        cell_exprs = (f"part_{axis} AS cell_{axis}" for axis in grid.axes)
        is_leaf = f"n_donors <= {MAX_DONORS_PER_CELL} OR {level * grid.halvings} >= {MAX_BISECTION_DEPTH} AS is_leaf"
        candidates_df = materialize(
            pruned_df.selectExpr(*grid.axes, *cell_exprs, "bound", is_leaf),
            "candidate-cells",
        )

        leaves.append(candidates_df.filter("is_leaf").withColumn("level", F.lit(level)))
        frontier_df = candidates_df.filter("NOT is_leaf").drop("is_leaf")
        if frontier_df.isEmpty():
            return leaves


def _nearest_in_leaves(
    leaves: list[DataFrame], donors_df: DataFrame, targets_df: DataFrame, grid: _Grid
) -> DataFrame:
    """Return ``distance``, ``donor_id`` and ``target`` for the nearest donor in each point's candidate cells."""
    candidates_df = union_all(leaves)
    leaf_keys = ["level", *grid.cell]
    donor_levels_df = donors_df.selectExpr(
        "*", f"explode(sequence(1, {len(leaves)})) AS level"
    )
    indexed_df = donor_levels_df.select("*", *grid.cell_at("level"))
    lookup_df = indexed_df.join(
        candidates_df.select(*leaf_keys).distinct(), leaf_keys, "left_semi"
    ).join(targets_df, "id")
    lookup_df = lookup_df.withColumnsRenamed(
        {name: f"donor_{name}" for name in ("id", *grid.axes)}
    )

    pairs_df = lookup_join(candidates_df, lookup_df, leaf_keys, "inner")
    pruned_df = pairs_df.filter(_within_bound(grid.to_donor)).select(
        *grid.axes, "donor_id", "target", grid.to_donor.alias("gap")
    )
    distances_df = pruned_df.withColumn(
        "distance", F.min("gap").over(Window.partitionBy(*grid.axes))
    )
    return (
        distances_df.filter(F.col("gap") <= F.col("distance") + TIE_TOLERANCE)
        .groupBy(*grid.axes, "distance")
        .agg(
            F.min("donor_id").alias("donor_id"),
            F.min_by("target", "donor_id").alias("target"),
        )
    )
