"""Build training shards from raw documents: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``.

The data directory contains the ``documents``, ``labels`` and ``benchmark`` Parquet tables. Each stage
is materialized to Parquet and read back by the next, so losing an executor only recomputes part of one stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from playlake.llm import mixing, sharding
from playlake.llm.corpus import read_table
from playlake.llm.decontamination import Decontaminator
from playlake.llm.near_duplicates import NearDuplicateDetector
from playlake.llm.queries import (
    MAX_EPOCHS,
    MIX_BUDGET,
    SHARDS,
    SOURCE_WEIGHTS,
    training_labels,
)
from playlake.llm.toxicity import ToxicityModel
from playlake.session import build_session
from playlake.storage.workspace import materialized, release


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a lexicon trained on the labels."""
    return ToxicityModel.train(
        docs, training_labels(spark, sf_dir, "toxic")
    ).drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of exact and near duplicates."""
    return NearDuplicateDetector().deduplicate(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated with benchmark data."""
    return Decontaminator().drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the word budget."""
    return mixing.mix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET, MAX_EPOCHS
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle documents into shards of roughly equal byte size, adding ``size``, ``shard`` and ``slot``."""
    return sharding.assign_shards(docs, SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, releasing each intermediate table once the next is materialized.

    Extra columns pass through. Null and empty texts contribute no words and are dropped during mixing;
    duplicate rows are dropped during deduplication. Empty input produces an empty result.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result = materialized(stage)(spark, docs, sf_dir)
        release(docs)
        docs = result
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output_dir", help="new folder for the shards")
    args = parser.parse_args()
    sharding.write_shards(run_pipeline(build_session(), args.data_dir), args.output_dir)


if __name__ == "__main__":
    main()
