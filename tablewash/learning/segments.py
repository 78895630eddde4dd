"""K-means clustering of rows by their numeric columns.

The k-means iterations and restarts run on rows pre-aggregated into the cells of a fine grid, since the
number of cells levels off as the table grows. The best centroids are then refined on the full table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tablewash.frames import aggregate_columns, col, cols, create_local_df, quoted
from tablewash.functions.formulas import double, squared_distance
from tablewash.parallel import run_concurrently
from tablewash.sources.scratch import materialize

# Grid cell width, in standard deviations.
GRID_STEP = 0.25
# k-means converges to a local optimum, so run it with several seeds and keep the lowest-cost result.
RESTARTS = 6
MAX_ITERATIONS = 20
# A run has converged when no centroid moves by more than this many standard deviations.
TOLERANCE = 0.02
# Refinement stops when at most this fraction of rows is closer to another segment's mean.
MISASSIGNED_FRACTION = 0.015

Point = Sequence[float]


def find_segments(
    df: DataFrame, columns: Sequence[str], id_column: str, k: int
) -> tuple[DataFrame, DataFrame]:
    """Cluster rows into ``k`` non-empty segments, or one per distinct point if there are fewer.

    Columns are standardised first, with nulls and constant columns mapped to 0. Segments are numbered from
    1 in order of their minimum id. Returns two DataFrames: each row's id, ``segment`` and
    ``squared_distance`` to the segment mean; and each segment's ``n_rows`` and column means in the
    original units. The input is scanned multiple times.
    """
    column_stats = aggregate_columns(
        df,
        columns,
        mean=F.avg,
        std=lambda column: F.when(F.min(column) < F.max(column), F.stddev_samp(column)),
    ).collect()
    features = [f"_axis_{i}" for i in range(len(columns))]
    z_score_exprs = (
        (
            f"coalesce(({quoted(name)} - {double(mean)}) / {double(std)}, 0D) AS {feature}"
            if std
            else f"0D AS {feature}"
        )
        for feature, (name, mean, std) in zip(features, column_stats)
    )
    points_df = df.selectExpr(*map(quoted, (id_column, *columns)), *z_score_exprs)

    def summarize_segments(centroids: Sequence[Point]) -> list[Row]:
        grouped = points_df.groupBy(
            F.expr(f"{_nearest_centroid(features, centroids)} AS centre")
        )
        return grouped.agg(
            F.count("*").alias("n"),
            F.min(col(id_column)).alias("first"),
            F.array(*map(F.avg, features)).alias("centroid"),
            F.array(*map(F.avg, cols(columns))).alias("means"),
        ).collect()

    centroids = (
        _initial_centroids(points_df, features, k)
        if any(stats.std for stats in column_stats)
        else [[0.0] * len(features)]
    )
    while True:
        segments = sorted(summarize_segments(centroids))
        centroids = [centroids[segment.centre] for segment in segments] or centroids
        means = [segment.centroid for segment in segments] or centroids
        if 0 < len(segments) < k and (
            farthest := _farthest_point(points_df, features, centroids)
        ):
            centroids.append(farthest)
        elif (
            len(segments) > 1
            and _misassigned_fraction(points_df, features, centroids, means)
            > MISASSIGNED_FRACTION
        ):
            centroids = means
        else:
            break

    min_ids = sorted(segment.first for segment in segments)
    segment_ids = [min_ids.index(segment.first) + 1 for segment in segments]
    centroid_index = F.expr(_nearest_centroid(features, centroids))
    assignments_df = points_df.select(
        col(id_column),
        F.get(F.lit(segment_ids).cast("array<long>"), centroid_index).alias("segment"),
        F.expr(_squared_distances(features, means))[centroid_index].alias(
            "squared_distance"
        ),
    )
    summary_rows = sorted(
        (segment_id, segment.n, *segment.means)
        for segment_id, segment in zip(segment_ids, segments)
    )
    schema = ", ".join(
        ["segment long", "n_rows long", *(f"{quoted(name)} double" for name in columns)]
    )
    return assignments_df, create_local_df(df.sparkSession, summary_rows, schema)


def _initial_centroids(
    points_df: DataFrame, features: Sequence[str], k: int
) -> list[Point]:
    cells = points_df.groupBy(
        *(F.expr(f"floor({feature} / {double(GRID_STEP)})") for feature in features)
    )
    grid_df = cells.agg(
        F.array(*map(F.avg, features)).alias("features"), F.count("*").alias("weight")
    )
    grid_df = materialize(grid_df.select("features", "weight"), "grid-cells")
    grid_df = grid_df.withColumn("features", array_to_vector(F.col("features")))

    def fit_kmeans(seed: int) -> tuple[float, list[Point]]:
        # The default solver fails when there are fewer distinct points than segments.
        kmeans = KMeans(
            k=k,
            weightCol="weight",
            solver="row",
            maxIter=MAX_ITERATIONS,
            tol=TOLERANCE,
            seed=seed,
        )
        model = kmeans.fit(grid_df)
        return model.summary.trainingCost, [
            centroid.tolist() for centroid in model.clusterCenters()
        ]

    return min(
        run_concurrently(
            points_df.sparkSession,
            *(partial(fit_kmeans, seed) for seed in range(RESTARTS)),
        )
    )[1]


def _squared_distances(features: Sequence[str], centroids: Sequence[Point]) -> str:
    return f"array({', '.join(squared_distance(features, centroid) for centroid in centroids)})"


def _nearest_centroid(features: Sequence[str], centroids: Sequence[Point]) -> str:
    distances = _squared_distances(features, centroids)
    return f"int(array_position({distances}, array_min({distances})) - 1)"


def _misassigned_fraction(
    points_df: DataFrame,
    features: Sequence[str],
    centroids: Sequence[Point],
    means: Sequence[Point],
) -> float:
    distances = _squared_distances(features, means)
    return points_df.selectExpr(
        f"avg(int(array_min({distances}) < {distances}[{_nearest_centroid(features, centroids)}]))"
    ).first()[0]


def _farthest_point(
    points_df: DataFrame, features: Sequence[str], centroids: Sequence[Point]
) -> Point | None:
    """Return the point farthest from its nearest centroid, or None if every point is a centroid."""
    min_distance_expr = f"array_min({_squared_distances(features, centroids)})"
    distance, *point = points_df.selectExpr(
        f"max(struct({min_distance_expr}, {', '.join(features)}))"
    ).first()[0]
    return point if distance > 0 else None
