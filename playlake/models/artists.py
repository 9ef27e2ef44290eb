"""Artist relationships derived from shared names and listening sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions.text import is_non_empty
from playlake.operators.communities import communities
from playlake.operators.components import connected_components
from playlake.operators.cooccurrence import find_top_cooccurrences
from playlake.operators.graphs import to_undirected
from playlake.operators.joins import lookup
from playlake.operators.pagerank import pagerank
from playlake.plans.plays import SESSION_KEY
from playlake.plans.sessions import get_session_items, transitions
from playlake.storage.workspace import materialize


def cluster_artist_ids(catalog: DataFrame) -> DataFrame:
    """Cluster artist ids that are transitively linked by shared names, as merge candidates.

    Each id is linked only to the minimum id for each of its names, so a generic artist credit adds
    one edge per id rather than one per pair.
    """
    rows_with_id = catalog.where(F.col("artist_id").isNotNull())
    credits = rows_with_id.where(is_non_empty("artist_name")).select(
        F.col("artist_id").alias("src"), "artist_name"
    )
    edges = lookup(
        credits,
        credits.groupBy("artist_name").agg(F.min("src").alias("dst")),
        ["artist_name"],
    )
    nodes = rows_with_id.select(F.col("artist_id").alias("node")).distinct()
    return connected_components(nodes, edges).toDF(
        "artist_id", "cluster_id", "cluster_size"
    )


def find_cooccurring_artists(
    log: DataFrame, catalog: DataFrame, top_k: int = 10, min_sessions: int = 3
) -> DataFrame:
    """Return each artist's ``top_k`` neighbours by session overlap, among those sharing at least ``min_sessions``."""
    session_artists = get_session_items(log, catalog, "artist_id")
    memberships = session_artists.select(
        F.col("artist_id").alias("node"), F.struct(*SESSION_KEY).alias("basket")
    )
    top_pairs = find_top_cooccurrences(memberships, top_k, min_sessions).select(
        "src", "place", "dst", "shared", "jaccard"
    )
    return top_pairs.toDF(
        "artist_id", "place", "other_artist_id", "shared_sessions", "jaccard"
    )


def compute_artist_pagerank(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute PageRank for every played artist over artist-to-artist transitions within sessions."""
    artists, edges = _build_transition_graph(log, catalog)
    return pagerank(artists, edges).withColumnRenamed("node", "artist_id")


def detect_artist_communities(
    log: DataFrame, catalog: DataFrame, resolution: float = 1.0
) -> DataFrame:
    """Detect communities of artists with more session transitions between them than popularity would predict.

    Every played artist belongs to one community, identified by the id of its most played member. An
    artist with no transitions to or from another artist forms a singleton community.
    """
    artists, edges = _build_transition_graph(log, catalog)
    assignments = lookup(
        artists, communities(to_undirected(edges), resolution), ["node"], "left"
    )
    members = materialize(
        assignments.withColumn("community", F.coalesce("community", "node"))
    )
    summaries = members.groupBy("community").agg(
        F.min_by("node", F.struct(-F.col("plays"), "node")).alias("community_id"),
        F.count("*").alias("community_size"),
    )
    return lookup(members, summaries, ["community"]).select(
        F.col("node").alias("artist_id"), "community_id", "community_size", "plays"
    )


def _build_transition_graph(
    log: DataFrame, catalog: DataFrame
) -> tuple[DataFrame, DataFrame]:
    session_artists = materialize(
        get_session_items(log, catalog, "artist_id").distinct()
    )
    artists = session_artists.groupBy(F.col("artist_id").alias("node")).agg(
        F.count("*").alias("plays")
    )
    return artists, transitions(session_artists, "artist_id")
