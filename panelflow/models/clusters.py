"""K-means clustering of seasonal profiles per energy type, fitting all types in the same iterations."""

import json
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from panelflow.conventions import SERIES_KEY
from panelflow.functions.numbers import array_sum
from panelflow.session import materialize

_NUM_CLUSTERS = 4


def _squared_distance(centroid: Column) -> Column:
    return array_sum(
        F.zip_with(
            "profile", centroid, lambda share, mean: (share - mean) * (share - mean)
        )
    )


def _nearest_centroid(centroids: dict[str, list]) -> Column:
    """Return the index of the nearest centroid for a point's energy type. None marks an empty cluster."""
    lookup = F.from_json(
        F.lit(json.dumps(centroids)), "MAP<STRING, ARRAY<ARRAY<DOUBLE>>>"
    )

    def score_centroid(centroid: Column, index: Column) -> Column:
        cost = F.coalesce(_squared_distance(centroid), F.lit(float("inf")))
        return F.struct(cost.alias("cost"), index.alias("cluster"))

    return F.array_min(F.transform(lookup[F.col("energy_type")], score_centroid))[
        "cluster"
    ]


def _update_centroids(clusters: list[Row]) -> list:
    """Return the centroids for one energy type, reseeding one empty cluster by splitting the largest."""
    centroids = [None] * _NUM_CLUSTERS
    for cluster in clusters:
        centroids[cluster.cluster] = cluster.mean_profile
    splittable = [cluster for cluster in clusters if cluster.lowest != cluster.highest]
    if None in centroids and splittable:
        largest = max(splittable, key=lambda cluster: (cluster.size, cluster.cluster))
        extents = zip(
            largest.mean_profile, largest.lowest, largest.highest, strict=True
        )
        centroids[centroids.index(None)] = [
            mean + (high - low) / 1000 for mean, low, high in extents
        ]
    return centroids


def _cluster_aggregates() -> list[Column]:
    mean_profile = F.array(*[F.avg(F.col("profile")[month]) for month in range(12)])
    return [F.count("*").alias("size"), mean_profile.alias("mean_profile")]


def _fit_centroids(
    points: DataFrame, tolerance: float, max_iterations: int
) -> dict[str, list]:
    """Run Lloyd's algorithm. Each iteration is one aggregation, collecting up to four rows per energy type."""
    aggregates = [
        *_cluster_aggregates(),
        F.count_if(~F.col("before").eqNullSafe(F.col("cluster"))).alias("moved"),
        F.min("profile").alias("lowest"),
        F.max("profile").alias("highest"),
    ]

    def collect_cluster_stats(
        old_cluster: Column, new_cluster: Column
    ) -> dict[str, list[Row]]:
        grouped = points.withColumns(
            {"before": old_cluster, "cluster": new_cluster}
        ).groupBy("energy_type", "cluster")
        stats_by_energy = defaultdict(list)
        for cluster in grouped.agg(*aggregates).collect():
            stats_by_energy[cluster.energy_type].append(cluster)
        return stats_by_energy

    initial_stats = collect_cluster_stats(F.lit(None), F.col("peak_quarter") - 1)
    centroids = {}
    next_centroids = {
        energy_type: _update_centroids(clusters)
        for energy_type, clusters in initial_stats.items()
    }
    for _ in range(max_iterations):
        unconverged = {
            energy_type: clusters
            for energy_type, clusters in collect_cluster_stats(
                _nearest_centroid(centroids), _nearest_centroid(next_centroids)
            ).items()
            if sum(cluster.moved - tolerance * cluster.size for cluster in clusters) > 0
        }
        if not unconverged:
            return centroids
        for energy_type, clusters in unconverged.items():
            centroids[energy_type], next_centroids[energy_type] = next_centroids[
                energy_type
            ], _update_centroids(clusters)
    raise RuntimeError(f"The clusters have not settled after {max_iterations} passes")


def cluster_profiles(
    points: DataFrame, tolerance: float = 0.015, max_iterations: int = 200
) -> tuple[DataFrame, DataFrame]:
    """Cluster the output of ``build_profile_vectors`` into at most four clusters per energy type.

    Returns the cluster assignments and cluster summaries. Clusters are initialized by ``peak_quarter``,
    and the fit can only improve from there. The algorithm converges when the fraction of points that
    would be reassigned is at most ``tolerance`` for every energy type, and raises ``RuntimeError`` if
    that takes more than ``max_iterations``.
    """
    shares = F.transform("profile", lambda share: F.round(share, 9))
    peak_quarter = F.ceil(F.array_position(shares, F.array_max(shares)) / 3).cast("int")
    points = materialize(points.withColumn("peak_quarter", peak_quarter))
    assignments = points.withColumn(
        "cluster", _nearest_centroid(_fit_centroids(points, tolerance, max_iterations))
    )

    clusters = materialize(
        assignments.groupBy("energy_type", "cluster")
        .agg(*_cluster_aggregates(), F.min("reg_code").alias("first_code"))
        .withColumn(
            "cluster_id",
            F.rank().over(Window.partitionBy("energy_type").orderBy("first_code")) - 1,
        )
    )
    distance = F.sqrt(_squared_distance(F.col("mean_profile")))
    with_centroids = assignments.join(F.broadcast(clusters), ["energy_type", "cluster"])
    return (
        with_centroids.select(
            *SERIES_KEY, "cluster_id", distance.alias("distance"), "peak_quarter"
        ),
        clusters.select("energy_type", "cluster_id", "size", "mean_profile"),
    )
