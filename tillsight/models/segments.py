"""Merchant segmentation by hourly sales profile."""

import json
from typing import NamedTuple

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    col,
    desc,
    from_json,
    lit,
    posexplode,
    sqrt,
    struct,
    transform,
    zip_with,
)

from tillsight.concurrency import run_together
from tillsight.convergence import warn_unconverged
from tillsight.functions.columns import all_not_null
from tillsight.operators.trends import counts_by_hour
from tillsight.sources.scratch import materialize

MAX_ITERATIONS = 100

# Profiles closer than this differ only by floating-point error.
DISTANCE_TOLERANCE = 1e-12

Centroid = list[float]


class Segmentation(NamedTuple):
    """Each merchant's ``segment`` and ``distance`` to its centroid, and each segment's mean ``share`` per hour."""

    merchants: DataFrame
    profiles: DataFrame


def hour_profiles(purchases: DataFrame, *, min_transactions: int = 20) -> DataFrame:
    """Build a ``profile`` of 24 hourly purchase shares for each merchant with enough dated purchases."""
    counts = counts_by_hour(
        purchases.filter(all_not_null("merchant_id")), "merchant_id"
    )
    profile = transform("by_hour", lambda count: count / col("transactions")).alias(
        "profile"
    )
    return counts.filter(col("transactions") >= min_transactions).select(
        "merchant_id", "transactions", profile
    )


def segment_by_hours(
    profiles: DataFrame,
    *,
    segments: int = 5,
    restarts: int = 4,
    max_iterations: int = MAX_ITERATIONS
) -> Segmentation:
    """Cluster hourly profiles with k-means, keeping the lowest-cost model across restarts.

    No segment is empty, and fewer than requested are returned only if there are too few distinct profiles.
    Warns if the best run reached ``max_iterations``.
    """
    profiles = materialize(profiles, "hour-profiles")
    centroids = (
        []
        if profiles.isEmpty()
        else _best_centres(profiles, segments, restarts, max_iterations)
    )
    means = _update_centroids(profiles, centroids)
    can_add_cluster = True
    while can_add_cluster and 0 < len(means) < segments:
        # k-means can end with an empty cluster. Reseed it with the profile farthest from its nearest centroid.
        new_centroids = _find_farthest_profile(profiles, means)
        centroids = means + new_centroids
        can_add_cluster = bool(new_centroids)
        means = _update_centroids(profiles, centroids)

    assigned = profiles.withColumn("segment", _nearest_centroid_index(centroids))
    centroid_distance = _centroid_distances(means)[col("segment")]
    mean_profiles = assigned.groupBy("segment").agg(
        F.count("*").alias("merchants"), _mean_profile().alias("mean")
    )
    return Segmentation(
        merchants=assigned.select(
            "merchant_id",
            "transactions",
            "segment",
            centroid_distance.alias("distance"),
        ),
        profiles=mean_profiles.select(
            "segment", "merchants", posexplode("mean").alias("hour", "share")
        ),
    )


def _best_centres(
    profiles: DataFrame, segments: int, restarts: int, max_iterations: int
) -> list[Centroid]:
    # Random initialization samples rows by position, so a fixed order makes it reproducible.
    sorted_profiles = profiles.repartition("merchant_id").sortWithinPartitions(
        "merchant_id"
    )
    features = sorted_profiles.select(array_to_vector("profile").alias("features"))

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=segments, seed=seed, maxIter=max_iterations).fit(features)

    models = run_together(profiles.sparkSession, fit, range(restarts))
    best = min(models, key=lambda model: model.summary.trainingCost)
    if best.summary.numIter >= max_iterations:
        warn_unconverged("k-means", max_iterations)
    # Number segments by peak hour so that the numbering does not depend on the seed.
    return sorted(
        (centroid.tolist() for centroid in best.clusterCenters()),
        key=lambda c: (c.index(max(c)), c),
    )


def _update_centroids(profiles: DataFrame, centroids: list[Centroid]) -> list[Centroid]:
    """Assign profiles to their nearest centroid and return each non-empty cluster's mean, in centroid order."""
    return [
        mean
        for _, mean in sorted(
            profiles.groupBy(_nearest_centroid_index(centroids))
            .agg(_mean_profile())
            .collect()
        )
    ]


def _find_farthest_profile(
    profiles: DataFrame, centroids: list[Centroid]
) -> list[Centroid]:
    """Return a list of the one profile farthest from its nearest centroid, empty if every profile is a centroid."""
    candidates = profiles.withColumn(
        "distance", array_min(_centroid_distances(centroids))
    ).filter(col("distance") > DISTANCE_TOLERANCE)
    return [
        row.profile for row in candidates.orderBy(desc("distance"), "profile").take(1)
    ]


def _mean_profile() -> Column:
    return vector_to_array(Summarizer.mean(array_to_vector("profile")))


def _nearest_centroid_index(centroids: list[Centroid]) -> Column:
    indexed = transform(
        _centroid_distances(centroids),
        lambda distance, index: struct(distance, index.alias("index")),
    )
    return array_min(indexed)["index"]


def _centroid_distances(centroids: list[Centroid]) -> Column:
    def euclidean_distance(centroid: Column) -> Column:
        squared_diffs = zip_with(
            "profile", centroid, lambda share, mean: (share - mean) * (share - mean)
        )
        return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))

    return transform(
        from_json(lit(json.dumps(centroids)), "array<array<double>>"),
        euclidean_distance,
    )
