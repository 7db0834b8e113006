"""Choose taxi stand locations by clustering pickup positions."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestitch.runtime import persisted

_RESTARTS = 2

Position = tuple[float, float]


def assign_to_stands(pickups: DataFrame, n_stands: int = 12) -> DataFrame:
    """Fit `n_stands` centroids with k-means and assign each pickup to the nearest one.

    Positions are projected onto a plane by scaling longitude by the cosine of the mean latitude.
    Centroids are numbered in (latitude, longitude) order. Scans `pickups` three times.
    """
    mean_latitude = pickups.agg(F.avg("latitude")).first()[0] or 0.0
    scale = math.cos(math.radians(mean_latitude))
    centroids = sorted(_fit_centroids(pickups, n_stands, scale)) or [(0.0, 0.0)]
    pickup_lat = F.col("latitude")
    pickup_lon = F.col("longitude")
    candidates = [
        F.struct(
            F.hypot(pickup_lat - latitude, (pickup_lon - longitude) * scale).alias(
                "away"
            ),
            F.lit(cluster_id).alias("cluster_id"),
            F.lit(latitude).alias("centre_latitude"),
            F.lit(longitude).alias("centre_longitude"),
        )
        for cluster_id, (latitude, longitude) in enumerate(centroids)
    ]
    nearest = pickups.withColumn("nearest", F.array_min(F.array(*candidates)))
    return nearest.select(*pickups.columns, "nearest.*").drop("away")


def _fit_centroids(pickups: DataFrame, n_stands: int, scale: float) -> list[Position]:
    with persisted(pickups.groupBy("latitude", "longitude").count()) as position_counts:
        busiest = position_counts.orderBy(
            F.desc("count"), "latitude", "longitude"
        ).take(n_stands + 1)
        fallback_centroids = [(row.latitude, row.longitude) for row in busiest]
        if len(fallback_centroids) <= n_stands:
            return fallback_centroids
        features = array_to_vector(F.array("latitude", F.col("longitude") * scale))
        examples = position_counts.withColumn("features", features)
        estimator = KMeans(k=n_stands, weightCol="count")
        models = [estimator.setSeed(seed).fit(examples) for seed in range(_RESTARTS)]
        best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [
        (float(lat), float(scaled_lon) / scale)
        for lat, scaled_lon in best_model.clusterCenters()
    ]
    # With few distinct positions k-means may return too few centroids; pad with the busiest positions.
    return list(dict.fromkeys(centroids + fallback_centroids))[:n_stands]
