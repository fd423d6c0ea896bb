"""Cluster VMs by the mean, standard deviation and maximum of their CPU utilisation."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    lit,
    sqrt,
    stddev_pop,
    struct,
)

from fleetgauge.models.fitted import FitResult
from fleetgauge.operators.meters import finite_cpu_samples
from fleetgauge.workspace import checkpoint

_FEATURES = ("cpu_avg", "cpu_stddev", "cpu_max")


def cluster_usage(
    samples: DataFrame, num_clusters: int = 5, seed: int = 1
) -> FitResult:
    """Assign each resource to its nearest k-means centroid, numbered by ascending mean CPU.

    If there are at most `num_clusters` distinct points, each becomes a centroid. The report lists
    the centroids.
    """
    points = checkpoint(
        finite_cpu_samples(samples)
        .groupBy("resource_id")
        .agg(
            avg("cpu_util").alias("cpu_avg"),
            stddev_pop("cpu_util").alias("cpu_stddev"),
            F.max("cpu_util").alias("cpu_max"),
        )
    ).rows

    model = None
    centroids = points.select(*_FEATURES).distinct().take(num_clusters + 1)
    if len(centroids) > num_clusters:
        estimator = KMeans(k=num_clusters, seed=seed, tol=0.01)
        model = estimator.fit(
            points.select(array_to_vector(array(*_FEATURES)).alias("features"))
        )
        centroids = model.clusterCenters()
    centroids = [
        dict(zip(_FEATURES, map(float, centroid)))
        for centroid in sorted(map(tuple, centroids))
    ]

    distances = [
        struct(
            sqrt(sum((col(name) - centroid[name]) ** 2 for name in _FEATURES)),
            lit(cluster_id),
        )
        for cluster_id, centroid in enumerate(centroids)
    ]
    nearest = array_min(
        array(*distances).cast("array<struct<distance: double, number: int>>")
    )
    assignments = points.withColumns(
        {"cluster_id": nearest["number"], "centre_distance": nearest["distance"]}
    )
    return FitResult(assignments, model, {"centres": centroids})
