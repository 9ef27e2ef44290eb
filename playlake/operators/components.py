"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.operators.graphs import join_node_attributes, add_reverse_edges
from playlake.operators.joins import lookup
from playlake.storage.workspace import materialize, materialized, release

# Number of leader pointers a node follows per pass. With a random node order, few chains are longer.
_POINTER_JUMPS = 2

SINGLE_TASK_MAX_EDGES = 500_000


@materialized
def connected_components(
    nodes: DataFrame, edges: DataFrame, last_pass_links: int = SINGLE_TASK_MAX_EDGES
) -> DataFrame:
    """Label each ``node`` with its ``component`` (the smallest reachable node) and the component's ``size``."""
    singletons = nodes.select("node", F.col("node").alias("leader"))
    roots = materialize(
        resolve_leaders(singletons, component_leaders(edges, last_pass_links))
    )
    component_stats = roots.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup(roots, component_stats, ["leader"]).drop("leader")


@materialized
def component_leaders(
    edges: DataFrame, last_pass_links: int = SINGLE_TASK_MAX_EDGES
) -> DataFrame:
    """Map each ``node`` that has an edge to a ``leader``, the arbitrary representative of its component.

    Each pass merges every node into the lowest-hashed node in its neighbourhood. The graph shrinks by a
    constant factor, so a chain of n nodes takes about log n passes rather than n. Once at most
    ``last_pass_links`` edges remain, a single task finishes, as overhead would dominate further passes.
    """
    contractions = []
    current_edges = materialize(edges.select("src", "dst"))
    while current_edges.count() > last_pass_links:
        contractions.append(
            _assign_leaders(add_reverse_edges(current_edges), seed=len(contractions))
        )
        contracted = join_node_attributes(
            current_edges, contractions[-1], "src", "dst"
        ).where(F.col("src_leader") != F.col("dst_leader"))
        endpoints = F.least("src_leader", "dst_leader").alias("src"), F.greatest(
            "src_leader", "dst_leader"
        ).alias("dst")
        previous_edges = current_edges
        current_edges = materialize(contracted.select(*endpoints).distinct())
        release(previous_edges)

    # Compose the mappings from the smallest graph to the largest, so each join is only as large as its pass.
    roots = _find_components_in_single_task(current_edges)
    for contraction in reversed(contractions):
        roots = resolve_leaders(contraction, roots)
    return roots


def resolve_leaders(leaders: DataFrame, next_leaders: DataFrame) -> DataFrame:
    """Replace each ``leader`` with its own leader in ``next_leaders``, if it has one."""
    joined = lookup(
        leaders, next_leaders.toDF("leader", "next_leader"), ["leader"], "left"
    )
    return joined.withColumn("leader", F.coalesce("next_leader", "leader")).drop(
        "next_leader"
    )


def _assign_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(endpoint: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("node"),
        )

    min_hash_node = F.min(F.least(sort_key("src"), sort_key("dst")))["node"]
    leaders = parents = edges.groupBy(F.col("src").alias("node")).agg(
        min_hash_node.alias("leader")
    )
    for _ in range(_POINTER_JUMPS):
        leaders = resolve_leaders(leaders, parents)
    return materialize(leaders)


def _find_components_in_single_task(edges: DataFrame) -> DataFrame:
    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            endpoints = pa.concat_arrays(
                [batch[column] for column in ("src", "dst") for batch in batches]
            ).dictionary_encode()
            pairs = endpoints.indices.to_numpy().reshape(2, -1)
            leaders = np.arange(len(endpoints.dictionary))
            while (pairs := pairs[:, pairs[0] != pairs[1]]).size:
                np.minimum.at(leaders, pairs.max(axis=0), pairs.min(axis=0))
                while (leaders != leaders[leaders]).any():
                    leaders = leaders[leaders]
                pairs = leaders[pairs]
            yield pa.record_batch(
                [endpoints.dictionary, endpoints.dictionary.take(leaders)],
                ["node", "leader"],
            )

    return edges.repartition(1).mapInArrow(
        union_find, edges.toDF("node", "leader").schema
    )
