"""K-means clustering of pickup demand."""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, avg, count, expr

from tripscope.functions.columns import double
from tripscope.operators.density import CITY, Box, filter_bbox, grid_cell
from tripscope.operators.sampling import SEED
from tripscope.scaling.lineage import checkpoint_with_count
from tripscope.scaling.tasks import run_concurrently
from tripscope.sources.tables import create_small_dataframe

Point = tuple[float, float]

_CELLS_PER_DEGREE = 1024
_MAX_REFINEMENTS = 100
# k-means only finds a local optimum, so run it with several seeds.
_N_RESTARTS = 4
_COLUMNS = {
    "cluster_id": "INT",
    "centre_x": "DOUBLE",
    "centre_y": "DOUBLE",
    "n_trips": "BIGINT",
    "squared_error": "DOUBLE",
}


def pickup_clusters(
    trips: DataFrame,
    k: int = 8,
    bbox: Box = CITY,
    tolerance: float = 5e-4,
    seed: int = SEED,
) -> DataFrame:
    """Group the pickups in ``bbox`` into ``k`` clusters, capped at the number of distinct points.

    Most k-means iterations run on the weighted cell means of a fine grid, whose size does not grow
    with the trip count. The centroids are then refined on all points until each is within
    ``tolerance`` degrees of its cluster's mean, which is usually true on the first pass.
    """
    points = filter_bbox(trips, "pickup_x", "pickup_y", bbox).selectExpr(
        "pickup_x AS x", "pickup_y AS y"
    )
    centroids, reseeded = _fit_grid_centroids(points, k, seed), False
    for _ in range(_MAX_REFINEMENTS):
        centroids = sorted(set(centroids))
        clusters = _compute_cluster_stats(points, centroids) if centroids else []
        means = [(cluster.mean_x, cluster.mean_y) for cluster in clusters]
        splittable = [cluster for cluster in clusters if cluster.has_extent]
        exceeds_tolerance = any(
            shift > tolerance for shift in map(math.dist, means, centroids)
        )
        if len(clusters) < k and splittable:
            worst_cluster = max(splittable, key=lambda cluster: cluster.squared_error)
            centroids, reseeded = [
                *means,
                (worst_cluster.far_x, worst_cluster.far_y),
            ], True
        elif exceeds_tolerance or reseeded or len(means) < len(centroids):
            centroids, reseeded = means, False
        else:
            rows = [
                (c.id, *centroids[c.id], c.n_trips, c.squared_error) for c in clusters
            ]
            return create_small_dataframe(trips.sparkSession, rows, _COLUMNS)
    raise RuntimeError(f"the centres still move after {_MAX_REFINEMENTS} refinements")


def _fit_grid_centroids(points: DataFrame, k: int, seed: int) -> list[Point]:
    aggregates = [avg("x").alias("x"), avg("y").alias("y"), count("*").alias("weight")]
    cells, n_cells = checkpoint_with_count(
        points.groupBy(*grid_cell("x", "y", _CELLS_PER_DEGREE)).agg(*aggregates)
    )
    if min(k, n_cells) < 2:
        return [(cell.x, cell.y) for cell in cells.take(1)]
    vectors = cells.select(array_to_vector(array("x", "y")).alias("features"), "weight")
    fit_tasks = [
        partial(
            KMeans(k=k, seed=seed + restart, weightCol="weight", maxIter=100).fit,
            vectors,
        )
        for restart in range(_N_RESTARTS)
    ]
    models = run_concurrently(points.sparkSession, fit_tasks)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [tuple(centroid.tolist()) for centroid in best_model.clusterCenters()]


def _compute_cluster_stats(points: DataFrame, centroids: Sequence[Point]) -> list[Row]:
    """Return stats per non-empty cluster. Points go to the nearest centroid, the first on ties."""
    squared_distances = [
        f"pow(x - {double(x)}, 2) + pow(y - {double(y)}, 2)" for x, y in centroids
    ]
    clusters = (
        points.selectExpr("x", "y", f"array({', '.join(squared_distances)}) AS squares")
        .selectExpr(
            "x",
            "y",
            "array_min(squares) AS square",
            "array_position(squares, square) - 1 AS id",
        )
        .groupBy("id")
        .agg(
            expr("count(*) AS n_trips"),
            expr("sum(square) AS squared_error"),
            expr("avg(x) AS mean_x"),
            expr("avg(y) AS mean_y"),
            expr("max_by(x, square) AS far_x"),
            expr("max_by(y, square) AS far_y"),
            expr("min(x) < max(x) OR min(y) < max(y) AS has_extent"),
        )
    )
    return sorted(clusters.collect())
