"""Queries that run the corpus operators with production settings, given a SparkSession and a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.llm import mixing, sharding, url_rules
from playlake.llm.corpus import read_table, text_or_empty
from playlake.llm.decontamination import Decontaminator
from playlake.llm.digest_index import DigestIndex, digests
from playlake.llm.near_duplicates import NearDuplicateDetector
from playlake.llm.quality import CompressionClassifier
from playlake.llm.repeats import remove_repeated_passages
from playlake.llm.toxicity import REJECTION_THRESHOLD, ToxicityModel
from playlake.operators.frames import create_literal_df, get_shuffle_partitions
from playlake.storage.workspace import new_scratch_path

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
SHARDS = 24
REPEAT_WINDOW = 35

LISTED_URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a weighted mix of sources."""
    docs = read_table(spark, data_dir, "documents")
    plan = mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET, MAX_EPOCHS
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps the document."""
    classified = NearDuplicateDetector().classify(
        read_table(spark, data_dir, "documents")
    )
    return classified.select("doc_id", "class_id", "class_size", "kept")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to shards of roughly equal byte size, then read back each document's shard and slot."""
    assigned = sharding.assign_shards(
        read_table(spark, data_dir, "documents"), SHARDS, sharding.content_sort_key()
    )
    return sharding.write_shards(assigned, new_scratch_path(spark, "shards")).select(
        "doc_id",
        "size",
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the listed rules, falling back to rules mined from weakly labelled URLs."""
    pages = read_table(spark, data_dir, "pages")
    listed_rules = create_literal_df(
        spark, LISTED_URL_RULES, "host string, path string, verdict string"
    )
    classified = url_rules.classify_urls(
        pages,
        listed_rules,
        url_rules.mine_rules(url_rules.label_by_host_keywords(pages)),
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "mined_rule", "confidence"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a digest index and map each document to the canonical document with the same text.

    The corpus is indexed in two batches, newer half first, so the largest id is kept for each text.
    """
    digest_df = digests(read_table(spark, data_dir, "documents"))
    index = DigestIndex(
        new_scratch_path(spark, "digests"), get_shuffle_partitions(digest_df)
    )
    median_id = digest_df.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    is_newer = F.coalesce(F.col("doc_id") > F.lit(median_id), F.lit(False))
    index.append(digest_df.where(is_newer))
    index.append(digest_df.where(~is_newer))
    text_sha256 = F.lower(F.hex("digest")).alias("text_sha256")
    return index.resolve(digest_df).select(
        "doc_id", "keep_id", "group_size", "kept", text_sha256
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different numbers, names or units."""
    flagged = Decontaminator().flag(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return flagged.select(
        "doc_id",
        "contaminated",
        "leaked_items",
        "item_id",
        "coverage",
        "reparameterized",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality using a compression classifier."""
    docs = read_table(spark, data_dir, "documents")
    return _build_predictions(
        CompressionClassifier.train(
            docs, training_labels(spark, data_dir, "quality")
        ).score(docs),
        0.5,
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages and return each document's word counts and a digest of the remaining words."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), REPEAT_WINDOW
    )
    normalized_text = F.trim(
        F.regexp_replace("kept_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic using a learned lexicon."""
    docs = read_table(spark, data_dir, "documents")
    return _build_predictions(
        ToxicityModel.train(docs, training_labels(spark, data_dir, "toxic")).score(
            docs
        ),
        REJECTION_THRESHOLD,
    )


def training_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read ``label_col`` from the ``labels`` table as ``label``, excluding the held-out third of the documents."""
    return (
        read_table(spark, data_dir, "labels")
        .where(~_is_held_out())
        .select("doc_id", F.col(label_col).alias("label"))
    )


def _is_held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def _build_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)
