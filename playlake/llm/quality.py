"""Compression-based quality classifier that scores a text by which label's dictionary compresses it best."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.llm.corpus import (
    alias_columns_by_position,
    restore_columns,
    text_or_empty,
)
from playlake.llm.supervision import Calibration, labelled_sample
from playlake.llm.words import make_text_udf
from playlake.storage.workspace import scratch_scope

_COMPRESSION_LEVEL = 3

# Smoothing term added to the text length when normalizing, so small savings on short texts carry little weight.
_PRIOR_BYTES = 256

_COMPRESSED_SIZES_TYPE = pa.struct(
    [("plain", pa.int64()), ("as_good", pa.int64()), ("as_bad", pa.int64())]
)


@dataclass(frozen=True)
class CompressionClassifier:
    """Converts the difference in compressed size between two zstandard dictionaries into a calibrated probability."""

    good_dictionary: bytes
    bad_dictionary: bytes
    calibration: Calibration

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_rows: int = 20_000,
        example_bytes: int = 8 * 2**20,
        dictionary_bytes: int = 110 * 2**10,
    ) -> CompressionClassifier:
        """Train on at most ``sample_rows`` of ``labels`` (``doc_id``, ``label``; 1 is good, null is ignored).

        The dictionaries are trained on full texts from half of the sample, collecting at most
        ``example_bytes`` per label. The other half is used for calibration, and identical texts always
        fall in the same split. With no labels every score is 0.5; with one class, scores are biased to it.
        """
        with scratch_scope():
            sample = labelled_sample(docs, labels, sample_rows).withColumn(
                "draw", F.xxhash64("text")
            )
            is_train = F.pmod("draw", 2) == 0
            good_dictionary, bad_dictionary = (
                _train_dictionary(
                    _select_training_examples(
                        sample.where(is_train & (sample.label == label)), example_bytes
                    ),
                    dictionary_bytes,
                )
                for label in (1, 0)
            )
            calibration_df = sample.where(~is_train).withColumn(
                "sizes", _compressed_sizes(good_dictionary, bad_dictionary)
            )
            return cls(
                good_dictionary,
                bad_dictionary,
                Calibration.fit(calibration_df, _compression_features()),
            )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``gain`` (bytes saved by the good dictionary over the bad one, per input byte) and ``score``.

        The score is the probability that a text is good. It depends only on the text, so duplicates
        score the same. Empty and null texts have zero gain and score like very short texts. All rows
        are preserved without a shuffle. Existing columns with the output names are overwritten.
        """
        with_sizes = alias_columns_by_position(
            docs, sizes=_compressed_sizes(self.good_dictionary, self.bad_dictionary)
        )
        scored = with_sizes.withColumns(
            {
                "gain": _compression_features()[0],
                "score": self.calibration.probability(_compression_features()),
            }
        )
        return restore_columns(scored, docs, ["gain", "score"])


def _compression_features() -> list[Column]:
    """Return the normalized size difference, plus features that control for length and compressibility.

    A dictionary has little effect on very short or highly repetitive texts.
    """
    raw_size, good_size, bad_size = (
        F.col("sizes")[name] for name in _COMPRESSED_SIZES_TYPE.names
    )
    return [
        size / (raw_size + _PRIOR_BYTES)
        for size in (bad_size - good_size, raw_size, good_size)
    ]


def _compressed_sizes(*dictionaries: bytes) -> Column:
    def compute_sizes(texts: pa.Array) -> pa.Array:
        compressors = [_build_compressor(dictionary) for dictionary in dictionaries]
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [
                (
                    len(text),
                    *(len(compressor.compress(text)) for compressor in compressors),
                )
                for text in encoded
            ],
            _COMPRESSED_SIZES_TYPE,
        )

    return make_text_udf(compute_sizes, "plain bigint, as_good bigint, as_bad bigint")(
        text_or_empty()
    )


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    zstd_dict.precompute_compress(level=_COMPRESSION_LEVEL)
    return zstandard.ZstdCompressor(_COMPRESSION_LEVEL, zstd_dict, write_dict_id=False)


def _select_training_examples(candidates: DataFrame, byte_budget: int) -> list[bytes]:
    """Collect distinct full texts in hash (``draw``) order until the next would exceed the byte budget."""
    with_sizes = candidates.select(
        "draw", "text", F.octet_length("text").alias("size")
    ).where(F.col("size").between(1, byte_budget))
    cutoff_hash = None
    for text_hash, size in sorted(set(with_sizes.select("draw", "size").collect())):
        if size > byte_budget:
            break
        cutoff_hash = text_hash
        byte_budget = byte_budget - size
    selected = (
        with_sizes.where(F.col("draw") <= F.lit(cutoff_hash)).distinct().collect()
    )
    return [row.text.encode() for row in sorted(selected)]


def _train_dictionary(examples: list[bytes], size: int) -> bytes:
    """Train a dictionary, falling back to the concatenated examples if there are too few to train on."""
    try:
        return zstandard.train_dictionary(
            size, examples, k=200, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(examples)[-size:]
