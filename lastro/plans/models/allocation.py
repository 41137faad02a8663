"""Client segmentation by asset allocation, using k-means."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastro.feeds import ASSET_CLASSES
from lastro.functions.amounts import sum_amounts
from lastro.operators.relational import get_latest_per_key
from lastro.runtime import map_concurrently, materialize, create_small_dataframe
from lastro.schema import CLIENT

NUM_CLUSTERS = 5

# About one in three initializations converges to a clearly worse local optimum.
_NUM_INITIALIZATIONS = 8
_CONVERGENCE_FRACTION = 0.995
_SQUARED_DISTANCE_TOLERANCE = 1e-24

Point = list[float]


class _Cluster(NamedTuple):
    centre: Point
    mean: Point
    size: int


def allocation_clusters(
    positions: DataFrame, k: int = NUM_CLUSTERS
) -> tuple[DataFrame, DataFrame]:
    """Cluster clients by the asset class weights of their latest position.

    Return each client's cluster and distance to the cluster mean, and each cluster's size and mean
    weights. Clusters are numbered by descending size. There are fewer than ``k`` clusters only if
    there are fewer than ``k`` distinct allocations.
    """
    points = materialize(_build_allocation_features(positions))
    clusters = (
        []
        if points.isEmpty()
        else _refine_clusters(points, _initialize_centroids(points, k), k)
    )

    label = _nearest_centroid_index([cluster.centre for cluster in clusters])
    distance = F.sqrt(
        F.get(_squared_distances([cluster.mean for cluster in clusters]), "cluster")
    )
    assignments = points.withColumn("cluster", label).withColumn("distance", distance)
    profiles = create_small_dataframe(
        positions.sparkSession,
        [
            (cluster_id, cluster.size, *cluster.mean)
            for cluster_id, cluster in enumerate(clusters)
        ],
        {
            "cluster": "int",
            "clients": "bigint",
            **dict.fromkeys(ASSET_CLASSES, "double"),
        },
    )
    return assignments.select(CLIENT, "position_id", "cluster", "distance"), profiles


def _build_allocation_features(positions: DataFrame) -> DataFrame:
    """Return each client's weights, one column per asset class. Negative amounts count as zero."""
    valid_positions = positions.filter(
        F.isnotnull(CLIENT) & F.isnotnull("data_posicao")
    )
    latest = get_latest_per_key(
        valid_positions, [CLIENT], ["data_posicao", "id"], ASSET_CLASSES
    )
    # Scaled to integers, the amounts are exact as doubles, so equal allocations give equal points.
    scaled = {
        name: (F.greatest(name, F.lit(0)) * 10_000).cast("double")
        for name in ASSET_CLASSES
    }
    weights = ((F.col(name) / F.col("whole")).alias(name) for name in ASSET_CLASSES)
    return (
        latest.withColumns(scaled)
        .withColumn("whole", sum_amounts(ASSET_CLASSES))
        .filter(F.col("whole") > 0)
        .select(CLIENT, F.col("id").alias("position_id"), *weights)
    )


def _initialize_centroids(points: DataFrame, k: int) -> list[Point]:
    """Return the centroids of the best of several fits, since k-means finds only a local optimum."""
    vectors = points.select(array_to_vector(F.array(*ASSET_CLASSES)).alias("features"))

    def fit(seed: int) -> KMeansModel:
        # The default solver fails when initialization finds fewer than k distinct points.
        return KMeans(k=k, seed=seed, maxIter=50, tol=1e-3, solver="row").fit(vectors)

    models = map_concurrently(points.sparkSession, fit, range(_NUM_INITIALIZATIONS))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _refine_clusters(
    points: DataFrame, centroids: list[Point], k: int
) -> list[_Cluster]:
    """Iterate k-means, reseeding empty clusters, until nearly all assignments are stable."""
    while True:
        clusters = _compute_clusters(points, centroids)
        means = [cluster.mean for cluster in clusters]
        is_stable = _nearest_centroid_index(
            [cluster.centre for cluster in clusters]
        ) == _nearest_centroid_index(means)
        candidate = F.struct(
            F.array_min(_squared_distances(means)), F.array(*ASSET_CLASSES)
        )
        stable_fraction, (max_sq_dist, farthest) = points.agg(
            F.avg(is_stable.cast("int")), F.max(candidate)
        ).first()
        if len(clusters) < k and max_sq_dist > _SQUARED_DISTANCE_TOLERANCE:
            means.append(farthest)
        elif stable_fraction >= _CONVERGENCE_FRACTION:
            return clusters
        centroids = means


def _compute_clusters(points: DataFrame, centroids: list[Point]) -> list[_Cluster]:
    """Return the non-empty clusters by descending size, breaking ties by lowest client id."""
    cluster_stats = points.groupBy(
        _nearest_centroid_index(centroids).alias("label")
    ).agg(
        F.array(*map(F.avg, ASSET_CLASSES)).alias("mean"),
        F.count("*").alias("size"),
        F.min(CLIENT).alias("least"),
    )
    sorted_rows = sorted(
        cluster_stats.collect(), key=lambda row: (-row.size, row.least)
    )
    return [_Cluster(centroids[row.label], row.mean, row.size) for row in sorted_rows]


def _squared_distances(centroids: list[Point]) -> Column:
    def build_distance_sql(centroid: Point) -> str:
        diffs = (
            f"({name} - {x!r}D)"
            for name, x in zip(ASSET_CLASSES, centroid, strict=True)
        )
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    return F.expr(
        f"CAST(array({', '.join(map(build_distance_sql, centroids))}) AS array<double>)"
    )


def _nearest_centroid_index(centroids: list[Point]) -> Column:
    """Return the nearest centroid's index. Ties are broken by lowest coordinates, not input order."""
    indexes = sorted(range(len(centroids)), key=centroids.__getitem__)
    distances = _squared_distances([centroids[index] for index in indexes])
    min_position = F.array_position(distances, F.array_min(distances)).cast("int")
    return F.get(F.lit(indexes).cast("array<int>"), min_position - 1)
