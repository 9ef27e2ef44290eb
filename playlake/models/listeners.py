"""Listener similarity by songs played, and listener segmentation by time of day."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions import epoch
from playlake.operators.set_similarity import find_similar_sets
from playlake.plans.plays import (
    TRACK_KEY,
    has_listener,
    has_track,
    filter_listener_plays,
    plays,
)
from playlake.storage.workspace import materialize

# Four six-hour buckets of the UTC day, starting at midnight.
DAY_PARTS = ("night", "morning", "afternoon", "evening")


def find_similar_accounts(
    log: DataFrame, threshold: float = 0.7, min_songs: int = 10
) -> DataFrame:
    """Find pairs of accounts whose sets of played tracks have a Jaccard similarity of at least ``threshold``."""
    valid_plays = plays(log).where(has_listener() & has_track())
    user_tracks = valid_plays.select(
        F.col("userid").alias("owner"), F.struct(*TRACK_KEY).alias("element")
    )
    return find_similar_sets(user_tracks, threshold, min_songs).toDF(
        "user_a", "user_b", "shared_songs", "jaccard"
    )


def compute_day_part_shares(log: DataFrame) -> DataFrame:
    """Compute the share of each user's distinct play timestamps that falls in each day part."""
    day_part = F.floor(epoch.hour("ts") / 6)
    play_times = (
        filter_listener_plays(log)
        .select(F.col("userid").alias("user_id"), "ts")
        .distinct()
    )
    shares = (
        (F.count_if(day_part == index) / F.count("*")).alias(name)
        for index, name in enumerate(DAY_PARTS)
    )
    return play_times.groupBy("user_id").agg(*shares)


def segment_by_time_of_day(
    log: DataFrame, num_segments: int = 4, num_runs: int = 3
) -> DataFrame:
    """Return each user's day-part shares and ``segment``, using the best of ``num_runs`` k-means runs.

    Segments are numbered by their centroid's dominant day part, from night to evening, so that
    segment ids keep their meaning across runs.
    """
    shares = materialize(compute_day_part_shares(log))
    if shares.isEmpty():
        return shares.withColumn("segment", F.lit(0))
    user_features = shares.withColumn("features", array_to_vector(F.array(*DAY_PARTS)))
    # The default block solver fails when there are fewer users than segments.
    models = (
        KMeans(k=num_segments, seed=seed, maxIter=100, tol=1e-3, solver="row").fit(
            user_features
        )
        for seed in range(num_runs)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    sort_keys = [
        (centroid.argmax(), -centroid.max(), label)
        for label, centroid in enumerate(best_model.clusterCenters())
    ]
    segment_ids = [sorted(sort_keys).index(sort_key) for sort_key in sort_keys]
    return best_model.transform(user_features).select(
        *shares.columns, F.lit(segment_ids)[F.col("prediction")].alias("segment")
    )
