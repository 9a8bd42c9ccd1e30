"""K-means clustering of intake trajectories over the first two days of a stay."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, expr, struct

from driptide.functions.clock import DAY, HOUR, to_minute_index
from driptide.functions.columns import sum_columns, apply_expr_template
from driptide.functions.numeric import log_volume
from driptide.operators.measures import zero_fill
from driptide.operators.periods import clip, split_periods
from driptide.plans.records import get_arrivals, align_doses_to_origin, delivered_volume
from driptide.workspace import checkpoint

_SPAN_MINUTES = 2 * DAY
_BLOCK_MINUTES = 4 * HOUR
BLOCK_COLUMNS = [f"block_{i}" for i in range(_SPAN_MINUTES // _BLOCK_MINUTES)]

# Clustering has converged once at most this fraction of stays is closer to another centroid.
_MAX_MISASSIGNED_FRACTION = 0.005

Centroids = list[list[float]]


def build_trajectories(events: DataFrame, stays: DataFrame) -> DataFrame:
    """Compute ``total_ml`` and ln(1 + ml) per four-hour block from arrival.

    Only stays of at least two days are included.
    """
    cohort = get_arrivals(stays).filter(
        to_minute_index("outtime") >= col("arrival") + _SPAN_MINUTES
    )
    volumes = (
        split_periods(
            clip(align_doses_to_origin(events, cohort), 0, _SPAN_MINUTES),
            _BLOCK_MINUTES,
            "block",
        )
        .withColumn("ml", delivered_volume())
        .groupBy("stay_id")
        .agg(
            *(
                expr(f"sum(ml) FILTER (WHERE block = {i}) AS {c}")
                for i, c in enumerate(BLOCK_COLUMNS)
            )
        )
    )
    return zero_fill(cohort.join(volumes, "stay_id", "left"), BLOCK_COLUMNS).select(
        "stay_id",
        sum_columns(BLOCK_COLUMNS).alias("total_ml"),
        *(log_volume(c).alias(c) for c in BLOCK_COLUMNS),
    )


def intake_trajectory_clusters(
    events: DataFrame, stays: DataFrame, n_clusters: int = 4, seed: int = 42
) -> DataFrame:
    """Return each trajectory's cluster and its distance to the cluster centroid."""
    points = checkpoint(build_trajectories(events, stays))
    if points.isEmpty():
        assigned = _assign_clusters(points, [[0.0] * len(BLOCK_COLUMNS)])
    else:
        vectors = points.select(
            array_to_vector(array(*BLOCK_COLUMNS)).alias("features")
        )
        fitted_centroids = (
            KMeans(k=n_clusters, seed=seed, maxIter=40, tol=0.01)
            .fit(vectors)
            .clusterCenters()
        )
        centroids = sorted(
            (centroid.tolist() for centroid in fitted_centroids), key=sum
        )
        assigned = _refine_clusters(points, centroids, n_clusters)
    return assigned.select("stay_id", "total_ml", "cluster_id", "distance")


def _refine_clusters(
    points: DataFrame, centroids: Centroids, n_clusters: int
) -> DataFrame:
    """Assign points to clusters and compute their distances to the actual cluster means.

    MLlib may stop before converging or leave a cluster empty. In that case, keep iterating and
    reseed each empty cluster at the point farthest from its centroid.
    """
    while True:
        assigned = _assign_clusters(points, centroids)
        means = (
            assigned.groupBy("cluster_id")
            .agg(*apply_expr_template("avg({0})", BLOCK_COLUMNS))
            .collect()
        )
        means = [list(row[1:]) for row in sorted(means)]
        if len(means) == len(centroids):
            with_distances = assigned.withColumn(
                "distances", _centroid_distances(means)
            ).withColumn("distance", expr("distances[cluster_id]"))
            misassigned_fraction, (max_distance, *farthest_point) = with_distances.agg(
                expr("avg(int(array_min(distances) < distance))"),
                F.max(struct("distance", *BLOCK_COLUMNS)),
            ).first()
            if len(means) < n_clusters and max_distance > 1e-9:
                means.append(farthest_point)
            elif misassigned_fraction <= _MAX_MISASSIGNED_FRACTION:
                return with_distances
        centroids = means


def _assign_clusters(points: DataFrame, centroids: Centroids) -> DataFrame:
    return (
        points.withColumn("distances", _centroid_distances(centroids))
        .withColumn("distance", array_min("distances"))
        .withColumn("cluster_id", expr("int(array_position(distances, distance) - 1)"))
    )


def _centroid_distances(centroids: Centroids) -> Column:
    squared_distances = (
        " + ".join(f"pow({c} - {x!r}D, 2)" for c, x in zip(BLOCK_COLUMNS, centroid))
        for centroid in centroids
    )
    return array(*(expr(f"sqrt({squared})") for squared in squared_distances))
