"""Near-duplicate document clustering using DartMinHash LSH and exact similarity verification.

Texts whose signatures match in a band share a bucket. Comparing all pairs in a bucket would be
quadratic in the number of near duplicates, so matches are found in two steps:

1. Compare each text with its neighbour in each bucket. This connects clusters of any size with a
   linear number of comparisons.
2. In buckets that still contain several clusters, compare texts outside the largest cluster with
   the rest. Large buckets, such as those caused by a shared template, use exact prefix filtering:
   similar texts must share a shingle in their rarest-first prefixes (Xiao et al., WWW 2008).

Candidates are never dropped because of bucket size, and every match is verified on the full texts.
"""

from __future__ import annotations

import functools
import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.llm.corpus import (
    join_annotations,
    content_key,
    valid_utf8_text,
    select_unique_by_key,
    row_key,
)
from playlake.llm.dart_minhash import (
    MAX_TEXTS,
    Shingles,
    compute_signatures,
    weighted_jaccard,
)
from playlake.llm.words import (
    matrix_to_list_array,
    iter_chunk_slices,
    splitmix64_finalize,
    make_text_udf,
)
from playlake.operators.components import component_leaders, resolve_leaders
from playlake.operators.graphs import join_node_attributes
from playlake.operators.joins import lookup, tiled_join
from playlake.operators.ranking import keep_first
from playlake.storage.workspace import materialize, materialized

# Summary columns used to filter candidates without reading the full text.
_SUMMARY_COLUMNS = ("node", "total", "sketch", "parities")

# Size of each text's shingle parity bitmap, in 64-bit words. Effective for texts of up to a few hundred words.
_PARITY_WORDS = 8

# Bits kept per signature coordinate in a sketch, stored as bit planes of 64 coordinates.
_SKETCH_BITS = 4

# The sketch filter rejects a pair only if it misses the threshold by this many standard deviations.
_SKETCH_DEVIATIONS = 4

# Large buckets are split into random blocks of about this many texts, which are chained independently.
_CHAIN_BLOCK_SIZE = 256

# Approximate number of shingles per partition in the prefix filter.
_PART_SHINGLES = 2**18


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Clusters texts whose weighted Jaccard similarity on lower-cased word shingle counts is at least ``threshold``.

    With the default 32 ``bands`` of 6 ``rows``, the LSH false negative rate is about 1 in 10,000 at
    a similarity of 0.8, and far lower for more similar pairs. ``crowd`` only selects the algorithm:
    buckets with more texts than this use the prefix filter.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    rows: int = 6
    crowd: int = 64

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.rows) < 1
        ):
            raise ValueError(
                "threshold must lie in (0, 1], and shingle_words, bands and rows must be positive"
            )

    def classify(self, docs: DataFrame) -> DataFrame:
        """Add ``class_id`` (the smallest ``doc_id`` in the row's connected component), ``class_size`` and ``kept``.

        The row with that id is kept. Null ids sort last, and ties on id are broken by hash. A text
        shorter than a shingle matches only texts with the same words, and all texts without words,
        including nulls, form one cluster. Duplicate rows are each counted and get the same result.
        Existing columns with the output names are overwritten.
        """
        return join_annotations(docs, row_key(), self._classes(docs))

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return exactly one unmodified copy of each cluster's kept row."""
        return select_unique_by_key(docs, self._classes(docs).where("kept"))

    @materialized
    def _classes(self, docs: DataFrame) -> DataFrame:
        """Compute the cluster of each row ``key``. Exact duplicates collapse into one ``node`` before bucketing."""
        keyed = docs.select(
            row_key().alias("key"), "doc_id", valid_utf8_text().alias("text")
        )
        signatures = keyed.withColumns(
            {"content": content_key(), "signature": self._signature()}
        )
        signatures = materialize(
            signatures.select("key", "doc_id", "content", "signature.*")
        )
        deduplicated = keep_first(signatures, ["content"], ["key"])
        nodes = materialize(
            deduplicated.withColumn("node", F.monotonically_increasing_id())
        )
        members = _find_bucket_collisions(nodes)
        texts = _get_node_texts(
            nodes.join(members.select("node").distinct(), "node"), keyed
        )
        initial_leaders = component_leaders(
            self._confirmed(self._neighbours(members), texts)
        )
        cross_edges = self._confirmed(
            self._across_classes(
                _add_cluster_representatives(members, initial_leaders), texts
            ),
            texts,
        )
        merged_leaders = component_leaders(
            cross_edges.select(
                F.col("leader").alias("src"), F.col("other_leader").alias("dst")
            )
        )

        clusters = resolve_leaders(
            _add_cluster_representatives(
                nodes.select("content", "node"), initial_leaders
            ),
            merged_leaders,
        )
        clustered = materialize(
            lookup(
                signatures.groupBy("key", "content", "doc_id").count(),
                clusters,
                ["content"],
            )
        )
        first_doc = F.min(F.struct(F.isnull("doc_id"), "doc_id", "key")).alias("first")
        cluster_stats = clustered.groupBy("leader").agg(
            first_doc, F.sum("count").alias("class_size")
        )
        return lookup(clustered, cluster_stats, ["leader"]).select(
            "key",
            F.col("first.doc_id").alias("class_id"),
            "class_size",
            (clustered.key == F.col("first.key")).alias("kept"),
        )

    def _neighbours(self, members: DataFrame) -> DataFrame:
        """Return candidate pairs of texts that are adjacent when a bucket is sorted by one sketch bit plane."""
        block = F.pmod(
            F.xxhash64("bucket", "node"),
            F.ceil(F.col("bucket_size") / _CHAIN_BLOCK_SIZE),
        )
        bit_plane = F.get("sketch", F.pmod("bucket", F.size("sketch")).cast("int"))
        block_window = Window.partitionBy("bucket", block).orderBy(bit_plane, "node")
        pairs = members.withColumns(
            {
                f"other_{name}": F.lag(name).over(block_window)
                for name in _SUMMARY_COLUMNS
            }
        )
        pairs = self._flattened(self._flattened(pairs), "other_")
        return self._screened(pairs, deviations=0).select("src", "dst").distinct()

    def _across_classes(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Return all candidate pairs of texts that share a bucket but have a different ``leader``."""
        candidates = _find_multi_cluster_buckets(
            members.drop("bucket_size")
        ).withColumn("rest", F.col("total"))
        is_large_bucket = F.col("members") > self.crowd
        if not candidates.where(is_large_bucket).isEmpty():
            large_bucket_docs = (
                candidates.where(is_large_bucket)
                .select(*_SUMMARY_COLUMNS, "leader")
                .distinct()
                .join(texts, "node")
            )
            candidates = candidates.where(~is_large_bucket).unionByName(
                _find_multi_cluster_buckets(self._by_rare_shingles(large_bucket_docs))
            )
        # Flatten first: array indexing in the join would run per pair, in a loop too large for the JVM to compile.
        candidates = self._flattened(candidates)
        others = candidates.select(
            "bucket",
            *(
                F.col(name).alias(f"other_{name}")
                for name in candidates.drop("bucket").columns
            ),
        )
        is_canonical_pair = ~F.col("other_stray") | (
            F.col("leader") < F.col("other_leader")
        )
        # The overlap is bounded by the smaller remaining weight (rest), starting at the rarest shared shingle.
        max_overlap = F.least("rest", "other_rest")
        can_meet_threshold = (
            max_overlap / (F.col("total") + F.col("other_total") - max_overlap)
            >= self.threshold
        )
        joined = tiled_join(candidates.where("stray"), others, ["bucket"])
        pairs = self._screened(
            joined.where(is_canonical_pair & can_meet_threshold), _SKETCH_DEVIATIONS
        )
        leaders = F.least("leader", "other_leader"), F.greatest(
            "leader", "other_leader"
        )
        return (
            pairs.select("src", "dst", *leaders)
            .toDF("src", "dst", "leader", "other_leader")
            .distinct()
        )

    @materialized
    def _by_rare_shingles(self, docs: DataFrame) -> DataFrame:
        """Assign each text a ``bucket`` per shingle, rarest first, while its remaining weight can meet the threshold.

        Shingle counts are pre-aggregated in bounded partitions and shuffled in batches, so a common
        shingle is sent once per partition. Only shingles that occur in multiple texts are joined back.
        """
        docs = materialize(docs)
        width = self.shingle_words
        threshold = self.threshold
        num_partitions = math.ceil(docs.agg(F.sum("total")).first()[0] / _PART_SHINGLES)

        def count_doc_frequencies(texts: pd.DataFrame) -> pd.DataFrame:
            counts = (
                _explode_shingles(texts, width)
                .groupby(["part", "bucket"], as_index=False)
                .size()
            )
            return (
                counts.assign(route=counts["bucket"] % num_partitions)
                .groupby(["part", "route"], as_index=False)
                .agg(list)
            )

        def find_shared_shingles(partial_counts: pd.DataFrame) -> pd.DataFrame:
            counts = partial_counts.explode(
                ["bucket", "size"], ignore_index=True
            ).astype("int64")
            counts["holders"] = counts.groupby("bucket")["size"].transform("sum")
            return counts.loc[counts["holders"] > 1, ["part", "bucket", "holders"]]

        def select_prefixes(
            texts: pd.DataFrame, shared_shingles: pd.DataFrame
        ) -> pd.DataFrame:
            ranked = (
                _explode_shingles(texts, width)
                .merge(shared_shingles)
                .sort_values(["holders", "bucket"], ascending=False)
            )
            ranked["rest"] = ranked.groupby("node")["weight"].cumsum()
            return ranked.loc[
                ranked["rest"] / ranked["total"] >= threshold,
                ["node", "bucket", "rest"],
            ]

        partition_id = F.pmod(F.xxhash64("node"), num_partitions).alias("part")
        by_partition = docs.select(partition_id, "node", "total", "text").groupBy(
            "part"
        )
        counts_schema = (
            "part bigint, route bigint, bucket array<bigint>, size array<bigint>"
        )
        by_route = by_partition.applyInPandas(
            count_doc_frequencies, counts_schema
        ).groupBy("route")
        shared_shingles = materialize(
            by_route.applyInPandas(
                find_shared_shingles, "part bigint, bucket bigint, holders bigint"
            )
        )
        cogrouped = by_partition.cogroup(shared_shingles.groupBy("part"))
        prefixes = cogrouped.applyInPandas(
            select_prefixes, "node bigint, bucket bigint, rest bigint"
        )
        return lookup(prefixes, docs.drop("text"), ["node"])

    def _flattened(self, df: DataFrame, prefix: str = "") -> DataFrame:
        """Flatten the ``sketch`` and ``parities`` arrays into one numbered column per element."""
        lengths = {
            f"{prefix}sketch": self._words * _SKETCH_BITS,
            f"{prefix}parities": _PARITY_WORDS,
        }
        columns = {
            f"{name}_{i}": F.col(name)[i]
            for name, length in lengths.items()
            for i in range(length)
        }
        return df.withColumns(columns).drop(*lengths)

    def _screened(self, pairs: DataFrame, deviations: float) -> DataFrame:
        """Keep pairs whose flattened summaries could meet the threshold, adding node ids as ``src`` and ``dst``."""

        def xor_columns(name: str, length: int) -> list[Column]:
            return [
                F.col(f"{name}_{i}").bitwiseXOR(F.col(f"other_{name}_{i}"))
                for i in range(length)
            ]

        plane_diffs = xor_columns("sketch", self._words * _SKETCH_BITS)
        mismatches = sum(
            F.bit_count(
                functools.reduce(
                    lambda a, b: a.bitwiseOR(b), plane_diffs[word :: self._words]
                )
            )
            for word in range(self._words)
        )
        mismatch_prob = (1 - self.threshold) * (1 - 2**-_SKETCH_BITS)
        mean = 64 * self._words * mismatch_prob
        # Each differing parity bit implies a shingle found in only one text (Sandes, Teodoro and Melo, 2020).
        min_unshared = sum(map(F.bit_count, xor_columns("parities", _PARITY_WORDS)))
        combined_total = F.col("total") + F.col("other_total")
        can_meet_threshold = (combined_total - min_unshared) / (
            combined_total + min_unshared
        ) >= self.threshold
        candidates = pairs.where(
            can_meet_threshold
            & (mismatches <= mean + deviations * math.sqrt(mean * (1 - mismatch_prob)))
        )
        return candidates.withColumns(
            {
                "src": F.least("node", "other_node"),
                "dst": F.greatest("node", "other_node"),
            }
        )

    def _confirmed(self, pairs: DataFrame, texts: DataFrame) -> DataFrame:
        width = self.shingle_words

        def compute_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
            return pa.array(
                weighted_jaccard(Shingles.of(left, width), Shingles.of(right, width))
            )

        similarity = make_text_udf(compute_similarity, "double", MAX_TEXTS)(
            "src_text", "dst_text"
        )
        return join_node_attributes(pairs, texts, "src", "dst").where(
            similarity >= self.threshold
        )

    @property
    def _words(self) -> int:
        """The signature's length in units of 64 coordinates."""
        return math.ceil(self.bands * self.rows / 64)

    def _signature(self) -> Column:
        """Build a struct from ``text``: shingle ``total``, ``buckets`` (one per band), ``sketch`` and ``parities``."""
        width = self.shingle_words
        bands = self.bands
        rows = self.rows
        num_coordinates = 64 * self._words

        def build_signature_structs(texts: pa.Array) -> pa.Array:
            shingles = Shingles.of(texts, width)
            signatures = compute_signatures(shingles, num_coordinates)
            salted_hashes = splitmix64_finalize(
                signatures + np.arange(num_coordinates, dtype=np.uint64)
            )
            buckets = (
                salted_hashes[:, : bands * rows].reshape(-1, bands, rows).sum(axis=2)
            )
            bit_planes = np.packbits(
                np.hstack([signatures >> bit & 1 == 1 for bit in range(_SKETCH_BITS)]),
                axis=1,
            )
            parities = np.packbits(shingles.parities(64 * _PARITY_WORDS), axis=1)
            list_arrays = (
                matrix_to_list_array(matrix.view(np.int64))
                for matrix in (buckets, bit_planes, parities)
            )
            return pa.StructArray.from_arrays(
                [shingles.totals, *list_arrays],
                ["total", "buckets", "sketch", "parities"],
            )

        return_schema = "total bigint, buckets array<bigint>, sketch array<bigint>, parities array<bigint>"
        return make_text_udf(build_signature_structs, return_schema, MAX_TEXTS)("text")


@materialized
def _find_bucket_collisions(nodes: DataFrame) -> DataFrame:
    """Return one row per ``bucket`` and ``node`` for the few buckets that contain multiple nodes."""
    entries = nodes.select(F.explode("buckets").alias("bucket"), "node")
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(F.count("*").alias("bucket_size"))
        .where(F.col("bucket_size") > 1)
    )
    return lookup(
        lookup(entries, shared_buckets, ["bucket"]),
        nodes.select(*_SUMMARY_COLUMNS),
        ["node"],
    )


@materialized
def _get_node_texts(nodes: DataFrame, keyed: DataFrame) -> DataFrame:
    return keep_first(
        lookup(keyed, nodes.select("key", "node"), ["key"]).select("node", "text"),
        ["node"],
    )


def _explode_shingles(texts: pd.DataFrame, width: int) -> pd.DataFrame:
    """Explode ``text`` into one row per distinct shingle, with its hash as ``bucket`` and count as ``weight``."""
    text_array = pa.array(texts["text"], pa.large_string())
    metadata = texts.drop(columns="text")
    chunks = []
    for chunk_slice in iter_chunk_slices(text_array, max_rows=MAX_TEXTS):
        shingles = Shingles.of(text_array[chunk_slice], width)
        chunks.append(
            metadata.iloc[chunk_slice.start + shingles.texts].assign(
                bucket=shingles.hashes.view("i8"), weight=shingles.counts
            )
        )
    return pd.concat(chunks, ignore_index=True)


def _add_cluster_representatives(df: DataFrame, leaders: DataFrame) -> DataFrame:
    """Add each node's cluster representative as ``leader``. An isolated node represents itself."""
    return resolve_leaders(df.withColumn("leader", F.col("node")), leaders)


@materialized
def _find_multi_cluster_buckets(members: DataFrame) -> DataFrame:
    """Return members of multi-cluster buckets, flagging those outside the bucket's largest cluster as ``stray``."""
    cluster_counts = members.groupBy("bucket", "leader").count()
    bucket_stats = cluster_counts.groupBy("bucket").agg(
        F.max(F.struct("count", "leader"))["leader"].alias("largest"),
        F.sum("count").alias("members"),
        F.count("*").alias("classes"),
    )
    joined = lookup(members, bucket_stats.where(F.col("classes") > 1), ["bucket"])
    return joined.withColumn("stray", F.col("leader") != F.col("largest")).drop(
        "largest", "classes"
    )
