"""Segment clients by session frequency, depth and duration."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.measures import mean_seconds
from footfall.runtime import checkpoint

PROFILE_FEATURES = ("sessions", "avg_hits", "avg_duration_s", "avg_once_only_urls")

# A standard deviation this small is floating-point error on a constant feature.
_CONSTANT_FEATURE_TOLERANCE = 1e-12


def build_client_profiles(sessions: DataFrame) -> DataFrame:
    """Compute the ``PROFILE_FEATURES`` of each client from sessions with URL counts."""
    return sessions.groupBy("client").agg(
        F.count("*").alias("sessions"),
        F.avg("hit_count").alias("avg_hits"),
        mean_seconds(F.sum("duration_us"), F.count("*")).alias("avg_duration_s"),
        F.avg("once_only_urls").alias("avg_once_only_urls"),
    )


def segment_clients(
    sessions: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return client profiles with a k-means ``segment``, numbered by ascending visit frequency.

    Features are heavy-tailed, so they are transformed with ln(1 + x) and then standardized.
    """
    profiles = checkpoint(build_client_profiles(sessions))
    log_features = [F.log1p(name) for name in PROFILE_FEATURES]
    client_count, means, stddevs = profiles.agg(
        F.count("*"),
        F.array(*map(F.avg, log_features)),
        F.array(*map(F.stddev_pop, log_features)),
    ).first()
    if not client_count:
        return profiles.withColumn("segment", F.lit(0))
    scaled_features = [
        (
            (feature - mean) / stddev
            if stddev > _CONSTANT_FEATURE_TOLERANCE
            else F.lit(0.0)
        )
        for feature, mean, stddev in zip(log_features, means, stddevs)
    ]
    features_df = profiles.select(
        array_to_vector(F.array(*scaled_features)).alias("features")
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=60, tol=0.01).fit(features_df)
    distances = F.array(
        *(
            sum(
                (value - float(coord)) ** 2
                for value, coord in zip(scaled_features, centroid)
            )
            for centroid in sorted(model.clusterCenters(), key=tuple)
        )
    )
    nearest_cluster = F.array_position(distances, F.array_min(distances)) - 1
    return profiles.withColumn("segment", nearest_cluster.cast("int"))
