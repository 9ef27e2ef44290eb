"""Helpers for graphs stored as edge DataFrames with the columns ``src``, ``dst`` and optionally ``weight``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.operators.joins import lookup


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge and its reverse, evaluating ``edges`` only once."""
    reverse_edge = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    attribute_cols = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.select(
        F.inline(F.array(F.struct("src", "dst"), reverse_edge)), *attribute_cols
    )


def to_undirected(edges: DataFrame) -> DataFrame:
    """Symmetrize the graph: return one edge per direction, each with the total weight between its two nodes."""
    return (
        add_reverse_edges(edges)
        .groupBy("src", "dst")
        .agg(F.sum("weight").alias("weight"))
    )


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Return the weighted out-degree of each ``node`` as ``degree``."""
    return edges.groupBy(F.col("src").alias("node")).agg(
        F.sum("weight").alias("degree")
    )


def join_node_attributes(
    edges: DataFrame, nodes: DataFrame, *endpoints: str, how: str = "inner"
) -> DataFrame:
    """Join ``nodes``, keyed by ``node``, to each given endpoint; column ``x`` becomes ``src_x`` or ``dst_x``."""
    for endpoint in endpoints:
        renamed = nodes.toDF(
            *(
                endpoint if name == "node" else f"{endpoint}_{name}"
                for name in nodes.columns
            )
        )
        edges = lookup(edges, renamed, [endpoint], how)
    return edges
