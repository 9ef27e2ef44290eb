"""Spectral embedding of a graph by subspace iteration (Halko, Martinsson and Tropp, 2011).

Spark's Word2Vec keeps the vectors of the whole vocabulary on one machine and broadcasts them. Here
they stay in a DataFrame throughout; only a ``dimensions x dimensions`` Gram matrix is collected.

Sending a vector along every edge would shuffle many times the graph's size per iteration. Instead,
nodes are partitioned into strips (single rows that hold their vectors as a matrix), and strips are
grouped into blocks of bounded size. The edges from a block to a strip are serialized once, as a
sparse tile. In each iteration, a task reads one block and one lane (a subset of that block's
tiles), and only the partial sums per strip are shuffled.
"""

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.operators.frames import union_all
from playlake.operators.graphs import join_node_attributes, compute_degrees
from playlake.operators.joins import lookup
from playlake.operators.numbering import number_rows
from playlake.session import configured
from playlake.storage.tables import Table
from playlake.storage.workspace import (
    materialize,
    materialized,
    release,
    new_scratch_path,
)

# Pickle by value: tasks call this module's helpers, and executors may not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Spark would otherwise run a union of single-partition DataFrames as a single task.
_DISABLE_UNION_PARTITIONING = {"spark.sql.unionOutputPartitioning": "false"}

# Approximate per-task limits: one block of vectors (twice the size in the first iteration) and one lane of its tiles.
_BLOCK_BYTES = 256 * 2**20
_LANE_LINKS = 8_000_000

# Approximate per-row size limits.
_STRIP_BYTES = 2 * 2**20
_EDGES_PER_TILE = 500_000

# Sized so that a chunk's vectors stay in the CPU cache while they are summed.
_EDGES_PER_CHUNK = 2048

_TILE_SCHEMA = "block int, lane int, strip int, targets binary, counts binary, sources binary, shares binary"
_STRIP_SCHEMA = "strip int, matrix binary, products array<double>"


@dataclass(frozen=True)
class _Grid:
    """Partition layout: node n maps to strip ``n % strips``, slot ``n // strips``; strip s to block ``s % blocks``."""

    dimensions: int
    blocks: int
    lanes: int
    strips: int
    slots: int

    @classmethod
    def fitting(
        cls, num_nodes: int, num_edges: int, dimensions: int, num_cores: int
    ) -> "_Grid":
        total_bytes = 4 * dimensions * num_nodes
        blocks = max(1, math.ceil(total_bytes / _BLOCK_BYTES))
        tiles = max(1, math.ceil(num_edges / _EDGES_PER_TILE))
        lanes = math.ceil(max(min(num_cores, tiles), num_edges / _LANE_LINKS) / blocks)
        strips = lanes * math.ceil(
            max(blocks, tiles / blocks, total_bytes / _STRIP_BYTES) / lanes
        )
        return cls(dimensions, blocks, lanes, strips, math.ceil(num_nodes / strips))

    def unpack(self, matrix: pa.Scalar, dtype: str = "float32") -> np.ndarray:
        return np.frombuffer(matrix.as_buffer(), dtype).reshape(
            self.slots, self.dimensions
        )


@materialized
def embed(
    edges: DataFrame, dimensions: int = 32, tolerance: float = 0.002
) -> DataFrame:
    """Return a unit ``vector`` per ``node`` of an undirected graph; similar neighbourhoods give similar vectors.

    Vectors are initialized from hashes, then repeatedly replaced by the weighted sum of their
    neighbours' and re-orthonormalized, converging to the graph's dominant eigenspace. Iteration
    stops once the relative increase in the Gram matrix's trace is at most ``tolerance``. Weights
    are normalized by degree so that hubs do not dominate, and degrees are regularized so that a
    few rare nodes that co-occur once do not either.
    """
    if tolerance <= 0:
        raise ValueError(f"tolerance must be positive, not {tolerance}")
    graph = materialize(edges)
    nodes = number_rows(compute_degrees(graph), ["node"], "number")
    num_nodes, mean_degree = nodes.agg(F.count("*"), F.avg("degree")).first()
    grid = _Grid.fitting(
        num_nodes,
        graph.count(),
        dimensions,
        edges.sparkSession.sparkContext.defaultParallelism,
    )
    regularizer = (mean_degree or 0.0) / 2
    norm_weight = F.col("weight") / F.sqrt(
        (F.col("src_degree") + regularizer) * (F.col("dst_degree") + regularizer)
    )
    tiles = _build_tiles(
        join_node_attributes(graph, nodes, "src", "dst").withColumn(
            "share", norm_weight
        ),
        grid,
    )

    vectors = _propagate_vectors(
        tiles, _init_vectors(nodes, grid), np.eye(dimensions), grid, "float64"
    )
    gram = _compute_gram_matrix(vectors, dimensions)
    prev_trace = 0.0
    while True:
        prev_vectors = vectors
        vectors = _propagate_vectors(
            tiles, vectors, _compute_whitening_matrix(gram), grid
        )
        release(prev_vectors)
        gram = _compute_gram_matrix(vectors, dimensions)
        if gram.trace() - prev_trace <= tolerance * gram.trace():
            embeddings = _project_and_normalize(
                vectors, _compute_whitening_matrix(gram), grid
            )
            return lookup(nodes, embeddings, ["number"]).select("node", "vector")
        prev_trace = gram.trace()


def _build_tiles(edges: DataFrame, grid: _Grid) -> DataFrame:
    """Write the edges as sparse tiles, partitioned by block and lane, and read them back.

    A tile stores its destination slots as ``targets``, sorted by their edge ``counts``. In the same
    order, ``sources`` holds each edge's row index in the block and ``shares`` its normalized weight.
    """

    def serialize_tile(tile: pa.Table) -> pa.Table:
        block, strip = divmod(tile["tile"][0].as_py(), grid.strips)
        slots, sources, weights = (
            tile[name].to_numpy() for name in ("slot", "source", "share")
        )
        counts = np.bincount(slots)
        targets = np.argsort(counts, kind="stable")
        order = np.argsort(np.argsort(targets)[slots] << 32 | sources)
        targets = targets[counts[targets] > 0]
        int_arrays = {
            "targets": targets,
            "counts": counts[targets],
            "sources": sources[order],
        }
        serialized = {
            name: values.astype("int32").tobytes()
            for name, values in int_arrays.items()
        }
        tile_key = {"block": block, "lane": strip % grid.lanes, "strip": strip}
        return _row(**tile_key, **serialized, shares=weights[order].tobytes())

    src_strip = F.col("src_number") % grid.strips
    src_slot = F.floor(F.col("src_number") / grid.strips)
    indexed_edges = edges.select(
        (src_strip % grid.blocks * grid.strips + F.col("dst_number") % grid.strips)
        .cast("int")
        .alias("tile"),
        F.floor(F.col("dst_number") / grid.strips).cast("int").alias("slot"),
        (F.floor(src_strip / grid.blocks) * grid.slots + src_slot)
        .cast("int")
        .alias("source"),
        "share",
    )
    table = Table(
        new_scratch_path(edges.sparkSession, "tiles"), _TILE_SCHEMA, ("block", "lane")
    )
    by_tile = indexed_edges.repartitionById(grid.blocks * grid.strips, "tile").groupBy(
        "tile"
    )
    table.write_new(by_tile.applyInArrow(serialize_tile, _TILE_SCHEMA), arranged=True)
    return table.read(edges.sparkSession)


def _init_vectors(nodes: DataFrame, grid: _Grid) -> DataFrame:
    """Return strips of double-precision initial vectors, derived deterministically by hashing each node."""

    def serialize_strip(strip: pa.Table) -> pa.Table:
        matrix = np.zeros((grid.slots, grid.dimensions))
        values = strip["vector"].combine_chunks().flatten().to_numpy()
        matrix[strip["number"].to_numpy() // grid.strips] = values.reshape(
            -1, grid.dimensions
        )
        return _build_strip_row(strip["strip"][0].as_py(), matrix)

    initial_vector = F.array(
        *(F.xxhash64("node", F.lit(dim)) / 2.0**63 for dim in range(grid.dimensions))
    )
    with_strip = nodes.select(
        "node", "number", (F.col("number") % grid.strips).cast("int").alias("strip")
    )
    by_strip = (
        with_strip.repartitionById(grid.strips, "strip")
        .withColumn("vector", initial_vector)
        .groupBy("strip")
    )
    return materialize(by_strip.applyInArrow(serialize_strip, _STRIP_SCHEMA))


def _propagate_vectors(
    tiles: DataFrame,
    vectors: DataFrame,
    projection: np.ndarray,
    grid: _Grid,
    dtype: str = "float32",
) -> DataFrame:
    """Apply ``projection`` to the vectors, then multiply by the normalized adjacency matrix."""

    def multiply_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = np.zeros(
            (math.ceil(grid.strips / grid.blocks), grid.slots, grid.dimensions), dtype
        )
        lane_tiles = []
        for row in (row for batch in batches for row in batch.to_struct_array()):
            if row["matrix"].is_valid:
                block[row["strip"].as_py() // grid.blocks] = (
                    grid.unpack(row["matrix"], dtype) @ projection
                )
            else:
                lane_tiles.append(row.as_py())
        for tile in lane_tiles:
            sums = _weighted_sums(tile, block.reshape(-1, grid.dimensions), grid.slots)
            yield from _build_strip_row(tile["strip"], sums).to_batches()

    def sum_partials(partials: pa.Table) -> pa.Table:
        matrix = sum(
            grid.unpack(partial).astype(float) for partial in partials["matrix"]
        ).astype("float32")
        return _build_strip_row(partials["strip"][0].as_py(), matrix)

    def compute_lane_sums(block: int, lane: int) -> DataFrame:
        lane_tiles = tiles.where(f"block = {block} AND lane = {lane}").drop(
            "block", "lane"
        )
        block_vectors = vectors.where(f"strip % {grid.blocks} = {block}").select(
            "strip", "matrix"
        )
        return (
            union_all([block_vectors, lane_tiles])
            .coalesce(1)
            .mapInArrow(multiply_tiles, _STRIP_SCHEMA)
        )

    sums = union_all(
        compute_lane_sums(block, lane)
        for block in range(grid.blocks)
        for lane in range(grid.lanes)
    )
    if grid.blocks > 1:
        sums = (
            sums.repartitionById(grid.blocks * grid.lanes, "strip")
            .groupBy("strip")
            .applyInArrow(sum_partials, _STRIP_SCHEMA)
        )
    with configured(sums.sparkSession, _DISABLE_UNION_PARTITIONING):
        return materialize(sums)


def _weighted_sums(tile: dict, block: np.ndarray, num_slots: int) -> np.ndarray:
    """Sum a tile's weighted source vectors per target slot, batching slots with the same edge count."""
    targets, counts, sources = (
        np.frombuffer(tile[name], "int32") for name in ("targets", "counts", "sources")
    )
    weights = np.frombuffer(tile["shares"])
    sums = np.zeros((num_slots, block.shape[1]), "float32")
    offset = 0
    degrees, group_starts = np.unique(counts, return_index=True)
    for degree, group_targets in zip(
        degrees.tolist(), np.split(targets, group_starts[1:]), strict=True
    ):
        chunk_size = max(1, _EDGES_PER_CHUNK // degree)
        for start in range(0, len(group_targets), chunk_size):
            chunk_targets = group_targets[start : start + chunk_size]
            edge_slice = slice(offset, offset := offset + len(chunk_targets) * degree)
            neighbours = block.take(sources[edge_slice].reshape(-1, degree), axis=0)
            sums[chunk_targets] = (
                weights[edge_slice].reshape(-1, 1, degree) @ neighbours
            )[:, 0]
    return sums


def _compute_gram_matrix(vectors: DataFrame, dimensions: int) -> np.ndarray:
    """Sum the per-strip Gram matrices into the Gram matrix over all nodes."""
    gram = np.zeros(dimensions**2)
    for index, total in (
        vectors.select(F.posexplode("products")).groupBy("pos").sum("col").collect()
    ):
        gram[index] = total
    return gram.reshape(dimensions, dimensions)


def _compute_whitening_matrix(gram: np.ndarray) -> np.ndarray:
    """Return the inverse square root of ``gram``, which keeps the leading component from dominating the rest."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    nonzero = eigenvalues > 1e-12 * eigenvalues.max()
    return (
        eigenvectors[:, nonzero]
        / np.sqrt(eigenvalues[nonzero])
        @ eigenvectors[:, nonzero].T
    )


def _project_and_normalize(
    vectors: DataFrame, projection: np.ndarray, grid: _Grid
) -> DataFrame:
    """Return one row per node ``number`` with its ``vector``, multiplied by ``projection`` and L2-normalized."""

    def explode_strips(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            projected = grid.unpack(row["matrix"]) @ projection
            norms = np.linalg.norm(projected, axis=1, keepdims=True)
            values = (
                (projected / np.where(norms > 0, norms, 1)).astype("float32").ravel()
            )
            unit_vectors = pa.ListArray.from_arrays(
                np.arange(grid.slots + 1) * grid.dimensions, values
            )
            node_numbers = np.arange(grid.slots) * grid.strips + row["strip"].as_py()
            yield pa.record_batch({"number": node_numbers, "vector": unit_vectors})

    return vectors.select("strip", "matrix").mapInArrow(
        explode_strips, "number bigint, vector array<float>"
    )


def _build_strip_row(strip_id: int, matrix: np.ndarray) -> pa.Table:
    """Build a row holding a strip's serialized matrix and its partial Gram matrix."""
    return _row(
        strip=strip_id,
        matrix=matrix.tobytes(),
        products=(matrix.T.astype(float) @ matrix).ravel(),
    )


def _row(**fields: int | bytes | np.ndarray) -> pa.Table:
    return pa.table(
        {
            name: [np.int32(value) if isinstance(value, int) else value]
            for name, value in fields.items()
        }
    )
