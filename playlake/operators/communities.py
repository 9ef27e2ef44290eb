"""Modularity-based community detection using a parallel Louvain method (Blondel et al., 2008)."""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions.hashing import row_hash
from playlake.operators.frames import union_all
from playlake.operators.graphs import join_node_attributes, compute_degrees
from playlake.operators.joins import lookup
from playlake.storage.workspace import materialize, materialized, release

# Percentage of nodes that may move per iteration. Moving all at once would make neighbours oscillate.
# Each iteration without improvement advances to the next value, or halves it once past the last.
_ACTIVE_PERCENTS = (80, 50, 50, 50, 25, 25, 10)


class _MoveCandidates(NamedTuple):
    """Each node's current and best community, modularity score and potential gain, and the highest-gain node."""

    nodes: DataFrame
    quality: float
    possible_gain: float
    keenest: object


@materialized
def communities(
    edges: DataFrame, resolution: float = 1.0, tolerance: float = 0.001
) -> DataFrame:
    """Assign a ``community`` to each ``node`` of an undirected graph with edges in both directions.

    Nodes move to the neighbouring community with the highest modularity gain, then communities are
    collapsed into nodes. This repeats until the potential gain is below ``tolerance``. A higher
    ``resolution`` gives smaller communities. Labels are arbitrary but deterministic.
    """
    if tolerance <= 0:
        raise ValueError(f"tolerance must be positive, not {tolerance}")
    graph = materialize(edges)
    total_weight = graph.agg(F.sum("weight")).first()[0]
    assignment = compute_degrees(graph).select("node", F.col("node").alias("community"))
    while (
        total_weight
        and (
            level_assignment := _move_nodes(graph, total_weight, resolution, tolerance)
        )
        is not None
    ):
        relabelled = lookup(
            assignment, level_assignment.toDF("community", "merged"), ["community"]
        )
        assignment = relabelled.select("node", F.col("merged").alias("community"))
        community_edges = (
            join_node_attributes(graph, level_assignment, "src", "dst")
            .groupBy("src_community", "dst_community")
            .sum("weight")
        )
        graph = materialize(community_edges.toDF("src", "dst", "weight"))
    return assignment


def _move_nodes(
    graph: DataFrame, total_weight: float, resolution: float, tolerance: float
) -> DataFrame | None:
    """Run the local moving phase from singleton communities; return None if the gain is below ``tolerance``.

    Moves that each improve modularity can reduce it when applied together. Such an iteration is rolled
    back and retried with a different, smaller sample of nodes, so modularity never decreases. The best
    single move is always included and always gains on its own, so only the tolerance ends the search.
    """
    best = _score_moves(
        graph,
        compute_degrees(graph).withColumn("community", F.col("node")),
        total_weight,
        resolution,
    )
    if best.possible_gain < tolerance:
        return None
    seeds = count()
    backoff_level = 0
    last_index = len(_ACTIVE_PERCENTS) - 1
    while best.possible_gain >= tolerance:
        active_percent = _ACTIVE_PERCENTS[min(backoff_level, last_index)]
        is_active = (
            F.pmod(
                row_hash("node", seed=next(seeds)),
                100 * 2 ** max(backoff_level - last_index, 0),
            )
            < active_percent
        )
        new_community = F.when(
            is_active | (F.col("node") == best.keenest), F.col("best")
        ).otherwise(F.col("community"))
        trial = _score_moves(
            graph,
            best.nodes.select("node", "degree", new_community.alias("community")),
            total_weight,
            resolution,
        )
        if trial.quality > best.quality:
            release(best.nodes)
            best = trial
            backoff_level = backoff_level - (backoff_level > last_index)
        else:
            release(trial.nodes)
            backoff_level += 1
    return best.nodes.select("node", "community")


def _score_moves(
    graph: DataFrame, nodes: DataFrame, total_weight: float, resolution: float
) -> _MoveCandidates:
    """Score each node's current and neighbouring communities by observed minus expected edge weight."""
    neighbours = join_node_attributes(
        graph.where(F.col("src") != F.col("dst")), nodes.drop("degree"), "dst"
    )
    community_weights = (
        union_all(
            [
                neighbours.select(
                    F.col("src").alias("node"),
                    F.col("dst_community").alias("option"),
                    "weight",
                ),
                nodes.select(
                    "node", F.col("community").alias("option"), F.lit(0).alias("weight")
                ),
            ]
        )
        .groupBy("node", "option")
        .agg(F.sum("weight").alias("weight"))
    )
    volumes = nodes.groupBy(F.col("community").alias("option")).agg(
        F.sum("degree").alias("volume")
    )
    is_current = F.col("option") == F.col("community")
    volume_without_node = F.col("volume") - F.when(
        is_current, F.col("degree")
    ).otherwise(0)
    score = (
        F.col("weight")
        - resolution * F.col("degree") * volume_without_node / total_weight
    ) / total_weight
    best_moves = materialize(
        lookup(lookup(community_weights, volumes, ["option"]), nodes, ["node"])
        .groupBy("node", "degree", "community")
        .agg(
            F.max_by("option", F.struct(score, is_current, "option")).alias("best"),
            F.max(score).alias("best_surplus"),
            F.max(F.when(is_current, score)).alias("surplus"),
        )
    )
    # Sum as decimals so that the totals, and the decisions based on them, are independent of row order.
    sums = (
        F.sum(F.col(name).cast("decimal(28, 20)"))
        for name in ("surplus", "best_surplus")
    )
    gain = F.col("best_surplus") - F.col("surplus")
    quality, potential_quality, max_gain_node = best_moves.agg(
        *sums, F.max_by("node", F.struct(gain, "node"))
    ).first()
    return _MoveCandidates(
        best_moves,
        float(quality),
        2 * float(potential_quality - quality),
        max_gain_node,
    )
