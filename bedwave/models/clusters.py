"""K-means clustering on level and pulse size to find the line types that share the pressure label."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedwave.domain import PRESSURE_CHANNEL_KEYS
from bedwave.models.features import clip_value, extract_pressure_features

Centroid = tuple[float, float]

_FEATURE_COLUMNS = ("mean_level", "pulse_size")
_MAX_ITERATIONS = 100
_CONVERGENCE_TOLERANCE = 0.005


def compute_channel_features(messages: DataFrame) -> DataFrame:
    """Compute each pressure channel's mean level and pulse size."""
    channels = extract_pressure_features(messages).groupBy(*PRESSURE_CHANNEL_KEYS)
    return channels.agg(
        F.avg("message_mean").alias("mean_level"),
        F.avg("pulse_size").alias("pulse_size"),
    )


def _nearest_centroid(centroids: list[Centroid]) -> Column:
    """Return a struct with the ``distance`` and index (``number``) of the nearest centroid."""
    candidates = [
        f"struct(hypot(mean_level - double('{level}'), pulse_size - double('{pulse}')) AS distance,"
        f" {index} AS number)"
        for index, (level, pulse) in enumerate(centroids)
    ]
    return F.expr(f"array_min(array({', '.join(candidates)}))")


def _init_centroids(points: DataFrame, k: int) -> list[Centroid]:
    distinct_points = points.select(*_FEATURE_COLUMNS).distinct().limit(k + 1).collect()
    if len(distinct_points) <= k:
        return [tuple(point) for point in distinct_points]
    vector = array_to_vector(
        F.array(*(clip_value(F.col(name), 1e100) for name in _FEATURE_COLUMNS))
    )
    model = KMeans(k=k, seed=7, maxIter=30, tol=0.01).fit(
        points.select(vector.alias("features"))
    )
    centroids = [tuple(centroid.tolist()) for centroid in model.clusterCenters()]
    return (centroids + [tuple(point) for point in distinct_points])[:k]


def _refine_centroids(
    points: DataFrame, centroids: list[Centroid]
) -> tuple[list[Centroid], list[Centroid]]:
    """Refine the centroids until no cluster is empty and assignments converge within tolerance.

    Returns the centroids used to assign the points and the means of the resulting clusters.
    """
    for _ in range(_MAX_ITERATIONS):
        nearest = _nearest_centroid(centroids)
        clusters = (
            points.groupBy(nearest["number"])
            .agg(*map(F.avg, _FEATURE_COLUMNS))
            .collect()
        )
        means = [(level, pulse) for _, level, pulse in sorted(clusters)]
        if len(means) < len(centroids):
            outliers = (
                points.select(*_FEATURE_COLUMNS)
                .distinct()
                .orderBy(nearest["distance"].desc(), *_FEATURE_COLUMNS)
            )
            means += [
                tuple(point) for point in outliers.take(len(centroids) - len(means))
            ]
        else:
            is_reassigned = (
                nearest["number"] != _nearest_centroid(means)["number"]
            ).cast("int")
            if points.agg(F.avg(is_reassigned)).first()[0] <= _CONVERGENCE_TOLERANCE:
                return centroids, means
        centroids = means
    raise RuntimeError(f"the clusters did not settle in {_MAX_ITERATIONS} passes")


def cluster_channels(points: DataFrame, k: int = 5) -> DataFrame:
    """Assign points to ``k`` non-empty clusters, or one per distinct point if there are fewer.

    ``points`` must be materialized. Clusters are numbered from 0 in ascending order of their mean.
    """
    centroids = _init_centroids(points, k)
    centroids, means = (
        _refine_centroids(points, centroids)
        if centroids
        else ([(0.0, 0.0)], [(0.0, 0.0)])
    )
    sorted_indices = sorted(range(len(means)), key=means.__getitem__)
    cluster_index = _nearest_centroid(centroids)["number"]
    return points.withColumns(
        {
            "cluster_no": (
                F.array_position(F.lit(sorted_indices), cluster_index) - 1
            ).cast("int"),
            "centre_level": F.lit([level for level, _ in means])[cluster_index],
            "centre_pulse": F.lit([pulse for _, pulse in means])[cluster_index],
        }
    )
