"""Artist recommendations from an item-to-item neighbour model."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions.columns import zero_if_null
from playlake.operators.frames import union_all
from playlake.operators.graphs import (
    join_node_attributes,
    compute_degrees,
    to_undirected,
)
from playlake.operators.joins import lookup
from playlake.operators.numbering import number_rows
from playlake.operators.ranking import MAX_TOP_N, top_per_group
from playlake.plans.matching import with_catalog_id
from playlake.plans.plays import PLAY_KEY, TRACK_KEY, has_listener, plays
from playlake.plans.sessions import transitions
from playlake.storage.workspace import materialize, materialized

# Probabilities are stored as integer millionths, so sums are order-independent and results are deterministic.
_PROBABILITY_SCALE = 1_000_000

_RANKS_PER_ROW = 1000

# These only affect the number of passes: the shortlist size as a multiple of the recommendation count,
# and the factor by which the edge probability threshold drops after each pass.
_SHORTLIST_FACTOR = 3
_DEEPENING_FACTOR = 16

# Approximate number of edges that one task traverses, in total and for any single user.
_EDGES_PER_BUCKET = 8_000_000
_LINKS_PER_PIECE = 1_000_000


@materialized
def recommend_artists(
    log: DataFrame,
    catalog: DataFrame,
    cutoff_ms: int,
    places: int = 10,
    first_neighbours: int = 256,
) -> DataFrame:
    """Return each user's top ``places`` unheard artists, trained only on plays before ``cutoff_ms``.

    The model links each artist to every artist played immediately before or after it. ``score`` is the
    one-step transition probability to an artist from a random play of the user. Ties, including all
    zero scores, are broken by higher listener count, so a user gets fewer recommendations only if
    they have heard nearly every artist.

    Traversing every edge of every heard artist would be quadratic in the popular artists. The first
    pass traverses only high-probability edges, at most ``first_neighbours`` per artist, and bounds the
    contribution of the rest. Users whose ranking could still change are reprocessed with a lower
    threshold, so the results match those of the full model.
    """
    training_plays = (
        plays(log)
        .where(has_listener() & (F.col("ts") < cutoff_ms))
        .select(*PLAY_KEY, *TRACK_KEY)
    )
    artist_plays = materialize(
        with_catalog_id(training_plays, catalog, "artist_id").distinct()
    )
    heard = materialize(
        artist_plays.groupBy("userid", "artist_id").agg(F.count("*").alias("plays"))
    )
    popularity = number_rows(
        heard.groupBy("artist_id").count(), [F.desc("count"), "artist_id"], "rank"
    ).drop("count")

    # From here on, artists are keyed by popularity rank, a compact join key that is also the tiebreaker.
    model = materialize(_build_neighbour_model(artist_plays, popularity))
    artist_count = popularity.count()
    pending = lookup(heard, popularity, ["artist_id"]).select(
        "userid", F.col("rank").alias("src"), "plays"
    )
    results = []
    min_probability = _PROBABILITY_SCALE // first_neighbours
    while True:
        recommendations = _compute_top_recommendations(
            pending, model, min_probability, places, artist_count
        )
        unresolved_users = (
            recommendations.groupBy("userid")
            .agg(F.bool_or("certain").alias("certain"))
            .where(~F.col("certain"))
        )
        results.append(recommendations.join(unresolved_users, "userid", "left_anti"))
        if unresolved_users.isEmpty():
            break
        pending = lookup(pending, unresolved_users, ["userid"], "left_semi")
        min_probability = min_probability // _DEEPENING_FACTOR
    with_artist_ids = lookup(union_all(results), popularity, ["rank"])
    return with_artist_ids.select(
        F.col("userid").alias("user_id"), "place", "artist_id", "score"
    )


@materialized
def _compute_top_recommendations(
    heard: DataFrame, model: DataFrame, least_chance: int, places: int, artists: int
) -> DataFrame:
    """Shortlist candidates using edges with probability >= ``least_chance``, then rescore with all edges.

    An artist's ``evidence`` (unnormalized score) is at most its ``lead`` plus the user's ``slack``, the
    play-weighted sum of each heard artist's highest weak-edge probability. A user's ranking is exact
    if any of its rows is ``certain``.
    """
    is_strong = F.col("chance") >= least_chance
    strong_edges = model.where(is_strong)
    weak_edges = model.where(~is_strong)
    edge_stats = model.groupBy("src").agg(
        F.max(F.when(~is_strong, F.col("chance"))).alias("ceiling"),
        F.count_if(is_strong).alias("links"),
    )
    user_artists = materialize(
        lookup(heard, edge_stats, ["src"], "left").fillna({"ceiling": 0, "links": 0})
    )
    edge_score = F.col("plays") * F.col("chance")
    max_weak_score = F.col("plays") * F.col("ceiling")
    user_stats = user_artists.groupBy("userid").agg(
        F.sum("plays").alias("all_plays"),
        F.count("*").alias("artists"),
        F.sum(max_weak_score).alias("slack"),
    )
    shortlist_size = max(places, min(_SHORTLIST_FACTOR * places, MAX_TOP_N))
    candidate_dfs = [
        _generate_candidate_artists(user_artists, strong_edges, shortlist_size),
        _generate_popularity_candidates(user_stats, places).where(
            F.col("rank") < artists
        ),
        user_artists.select(
            "userid", F.col("src").alias("rank"), F.lit(True).alias("heard")
        ),
    ]
    unheard = (
        union_all(candidate_dfs)
        .groupBy("userid", "rank")
        .agg(
            *(zero_if_null(F.sum(name)).alias(name) for name in ("evidence", "lead")),
            F.count("heard").alias("heard"),
        )
        .where(F.col("heard") == 0)
    )
    shortlists = materialize(
        top_per_group(unheard, ["userid"], [F.desc("lead"), "rank"], shortlist_size)
    )
    candidate_edges = lookup(
        user_artists.where(F.col("ceiling") > 0),
        shortlists.select("userid", "rank"),
        ["userid"],
    )
    weak_scores = lookup(candidate_edges, weak_edges, ["src", "rank"]).withColumn(
        "evidence", edge_score
    )
    scored = (
        union_all([shortlists, weak_scores])
        .groupBy("userid", "rank")
        .agg(F.sum("evidence").alias("evidence"))
    )
    bounds = user_stats.join(
        shortlists.where(F.col("place") == shortlist_size).select("userid", "lead"),
        "userid",
        "left",
    )
    exceeds_bound = (F.col("place") == places) & (
        F.col("evidence") > zero_if_null("lead") + F.col("slack")
    )
    return lookup(
        top_per_group(scored, ["userid"], [F.desc("evidence"), "rank"], places),
        bounds,
        ["userid"],
    ).select(
        "userid",
        "place",
        "rank",
        (F.col("evidence") / F.col("all_plays") / _PROBABILITY_SCALE).alias("score"),
        ((F.col("slack") == 0) | exceeds_bound).alias("certain"),
    )


def _generate_candidate_artists(
    user_artists: DataFrame, strong_edges: DataFrame, length: int
) -> DataFrame:
    """Compute ``evidence`` and ``lead`` from strong edges for each user's top ``length`` unheard artists.

    Users are hash-partitioned into buckets, so an artist's adjacency list is shuffled once per bucket
    rather than once per user. Skewed users are split into shards, each of which emits all its candidates.
    """
    edge_counts = materialize(
        user_artists.groupBy("userid").agg(F.sum("links").alias("load"))
    )
    total_edges = edge_counts.agg(zero_if_null(F.sum("load"))).first()[0]
    num_buckets = max(
        user_artists.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_edges / _EDGES_PER_BUCKET),
    )
    num_shards = F.ceil(F.col("load") / _LINKS_PER_PIECE)
    bucket = F.pmod(F.xxhash64("userid", F.col("src") % num_shards), num_buckets).cast(
        "int"
    )
    bucketed = materialize(
        lookup(user_artists, edge_counts.where(F.col("load") > 0), ["userid"]).select(
            bucket.alias("bucket"),
            "userid",
            "src",
            "plays",
            "ceiling",
            (num_shards == 1).alias("whole"),
        )
    )
    radix = _PROBABILITY_SCALE + 1
    adjacency = strong_edges.groupBy("src").agg(
        F.collect_list(F.col("rank") * radix + F.col("chance")).alias("links")
    )
    bucket_adjacency = lookup(
        bucketed.select("bucket", "src").distinct(), adjacency, ["src"]
    ).toDF("wanted_by", "artist", "links")

    def score_bucket(heard: pa.Table, model: pa.Table) -> pa.Table:
        heard, model = heard.sort_by("userid"), model.sort_by("artist")
        src, play_counts, max_weak_probability, is_unsharded = (
            heard[name].to_numpy() for name in ("src", "plays", "ceiling", "whole")
        )
        edge_lists = model["links"].combine_chunks()
        packed_edges = edge_lists.flatten().to_numpy()
        offsets = np.append(0, edge_lists.value_lengths().to_numpy().cumsum())
        starts, ends = (
            offsets[np.searchsorted(model["artist"].to_numpy(), src, side)]
            for side in ("left", "right")
        )
        user_codes = (
            heard["userid"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        results = []
        for user_rows in np.split(
            np.arange(len(user_codes)), np.flatnonzero(np.diff(user_codes)) + 1
        ):
            degrees = ends[user_rows] - starts[user_rows]
            src_rows = np.repeat(user_rows, degrees)
            dst_ranks, probability = np.divmod(
                packed_edges[
                    np.repeat(ends[user_rows] - degrees.cumsum(), degrees)
                    + np.arange(len(src_rows))
                ],
                radix,
            )
            ranks, rank_indices = np.unique(dst_ranks, return_inverse=True)
            scores, margins = np.zeros((2, len(ranks)), "int64")
            np.add.at(scores, rank_indices, play_counts[src_rows] * probability)
            np.add.at(
                margins,
                rank_indices,
                play_counts[src_rows] * (probability - max_weak_probability[src_rows]),
            )
            candidates = np.flatnonzero(~np.isin(ranks, src[user_rows]))
            if is_unsharded[user_rows[0]]:
                candidates = candidates[
                    np.argsort(-margins[candidates], kind="stable")[:length]
                ]
            results.append(
                np.stack(
                    [
                        np.full(len(candidates), user_rows[0]),
                        ranks[candidates],
                        scores[candidates],
                        margins[candidates],
                    ]
                )
            )
        row_indices, *value_columns = np.concatenate(results, axis=1)
        return pa.table(
            [heard["userid"].take(row_indices), *value_columns],
            ["userid", "rank", "evidence", "lead"],
        )

    by_bucket = bucketed.repartitionById(num_buckets, "bucket").groupBy("bucket")
    cogrouped = by_bucket.cogroup(
        bucket_adjacency.repartitionById(num_buckets, "wanted_by").groupBy("wanted_by")
    )
    return cogrouped.applyInArrow(
        score_bucket, "userid string, rank bigint, evidence bigint, lead bigint"
    )


def _build_neighbour_model(artist_plays: DataFrame, popularity: DataFrame) -> DataFrame:
    """Compute the transition probability (``chance``) from the artist ranked ``src`` to the one ranked ``rank``."""
    edges = to_undirected(
        transitions(artist_plays.where(F.col("sessionid").isNotNull()), "artist_id")
    )
    ranks = popularity.withColumnRenamed("artist_id", "node")
    enriched_edges = join_node_attributes(
        join_node_attributes(edges, compute_degrees(edges), "src"), ranks, "src", "dst"
    )
    probability = F.ceil(F.col("weight") / F.col("src_degree") * _PROBABILITY_SCALE)
    return enriched_edges.select("src_rank", "dst_rank", probability).toDF(
        "src", "rank", "chance"
    )


def _generate_popularity_candidates(users: DataFrame, places: int) -> DataFrame:
    """Generate enough popularity ranks per user, starting at 0, to guarantee ``places`` unheard artists."""
    max_rank = F.col("artists") + places - 1
    chunks = users.withColumn(
        "first",
        F.explode(F.sequence(F.lit(0).cast("long"), max_rank, F.lit(_RANKS_PER_ROW))),
    )
    ranks = F.sequence("first", F.least(F.col("first") + _RANKS_PER_ROW - 1, max_rank))
    return chunks.select("userid", F.explode(ranks).alias("rank"))
