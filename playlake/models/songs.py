"""Song embeddings learned from play sequences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.operators.embedding import embed
from playlake.operators.graphs import to_undirected
from playlake.operators.joins import lookup
from playlake.plans.matching import with_catalog_id
from playlake.plans.plays import TRACK_KEY, deduplicate_track_plays, plays
from playlake.plans.sessions import get_session_items, transitions
from playlake.storage.workspace import materialize


def compute_song_embeddings(
    log: DataFrame, catalog: DataFrame, dimensions: int = 32, window_size: int = 3
) -> DataFrame:
    """Compute a unit ``vector`` per played song; songs with similar contexts have a high dot product.

    A song's context is the next ``window_size`` plays in its session, and ``plays`` is the play count
    supporting each vector. Each song is also linked to its artist name with the weight of one
    co-occurrence, so songs that were only ever played alone still get an embedding.
    """

    def node_id(node_type: str, column: str) -> Column:
        return F.xxhash64(F.lit(node_type), column)

    track_counts = (
        deduplicate_track_plays(plays(log))
        .groupBy(*TRACK_KEY)
        .count()
        .withColumn("credit", F.col("artist"))
    )
    matched_tracks = materialize(with_catalog_id(track_counts, catalog, "song_id"))
    context_pairs = transitions(
        get_session_items(log, catalog, "song_id").distinct(), "song_id", window_size
    )
    edges = context_pairs.select(
        node_id("song", "src"), node_id("song", "dst"), "weight"
    ).union(
        matched_tracks.select(
            node_id("song", "song_id"), node_id("artist", "credit"), F.lit(1)
        )
    )
    embeddings = embed(to_undirected(edges.toDF("src", "dst", "weight")), dimensions)
    songs = matched_tracks.groupBy("song_id").agg(F.sum("count").alias("plays"))
    return lookup(
        songs.withColumn("node", node_id("song", "song_id")), embeddings, ["node"]
    ).drop("node")
