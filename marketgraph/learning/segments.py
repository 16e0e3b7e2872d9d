"""Segment users by their like, intent and purchase counts."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgraph.functions.checks import action_counts
from marketgraph.sources.scratch import ScratchSpace

_COUNT_COLUMNS = ("nb_likes", "nb_intents", "nb_purchases")
_MAX_FIT_ATTEMPTS = 10


def behaviour_segments(events_df: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    """Return each user's action counts and ``segment``, numbered from 0 for the least active.

    K-means runs on log-transformed counts. Many users have identical counts, so the points are
    deduplicated and weighted by their number of users.
    """
    scratch = ScratchSpace(events_df.sparkSession, "segments")
    users_df = scratch.save(
        events_df.dropna(subset=["user_id"]).groupBy("user_id").agg(*action_counts())
    )
    points_df, nb_points = scratch.save_counting(
        users_df.groupBy(*_COUNT_COLUMNS).count().orderBy(*_COUNT_COLUMNS)
    )
    centroids = (
        _fit_kmeans(points_df, k, seed)
        if nb_points > k
        else _collect_feature_vectors(points_df)
    )
    return users_df.withColumn("segment", _nearest_centroid(sorted(centroids, key=sum)))


def _fit_kmeans(points_df: DataFrame, k: int, seed: int) -> list[list[float]]:
    """Fit k-means and return ``k`` centroids, retrying with a new seed if a cluster is empty."""
    train_df = points_df.select(
        array_to_vector(_feature_vector()).alias("features"), "count"
    )
    for attempt in range(_MAX_FIT_ATTEMPTS):
        kmeans = KMeans(
            k=k, weightCol="count", maxIter=100, tol=1e-3, seed=seed + attempt
        )
        centroids = [
            centroid.tolist() for centroid in kmeans.fit(train_df).clusterCenters()
        ]
        if points_df.select(_nearest_centroid(centroids)).distinct().count() == k:
            break
    return centroids


def _collect_feature_vectors(points_df: DataFrame) -> list[list[float]]:
    return [vector for (vector,) in points_df.select(_feature_vector()).collect()]


def _feature_vector() -> Column:
    return F.array(*map(F.log1p, _COUNT_COLUMNS))


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    distances = F.array(
        *(
            sum(
                (F.log1p(name) - coordinate) ** 2
                for name, coordinate in zip(_COUNT_COLUMNS, centroid)
            )
            for centroid in centroids
        )
    ).cast("array<double>")
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
