"""Repeated passage removal using fixed-block anchors.

Each text is split into blocks of half a window, so every window contains a complete block, called
its anchor. A window can only repeat if its anchor does. The algorithm has three steps:

1. Index the anchors and probe them with the rolling hash at every word position in the corpus.
2. Extend each matched anchor in both directions into all the windows it anchors, and compare
   these with the extensions of all other matches.
3. Merge overlapping repeated windows into maximal spans and remove them.

Occurrences are counted rather than paired, so a passage in a third of all documents costs no more
than any other. Each probe shuffles four bytes; a false positive only causes an extra extension.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions.columns import zero_if_null
from playlake.llm.corpus import (
    alias_columns_by_position,
    restore_columns,
    row_key,
    text_or_empty,
)
from playlake.llm.words import HASH_BASES, Words, iter_chunk_slices, span_hashes
from playlake.operators.frames import get_shuffle_partitions
from playlake.operators.joins import lookup
from playlake.storage.workspace import materialized

_RESULT_SCHEMA = "n_words bigint, n_removed bigint, repeats array<struct<start: bigint, end: bigint>>, kept_text string"

# Bytes of text a task hashes at a time. Spans that repeat within a chunk are resolved locally and shuffled once.
_CHUNK_BYTES = 2**21

# A large corpus has millions of buckets, exceeding the shuffle partition limit, so each task processes several.
_MAX_TASKS = 2**15


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, bucket_bytes: int = 2**23
) -> DataFrame:
    """Add ``n_words``, ``n_removed``, ``repeats`` (maximal repeated word ranges) and ``kept_text``.

    A word is removed if it is in a span of ``window`` words that also occurs at another position in
    any input document. All occurrences are removed. Words are split on ASCII whitespace and
    compared exactly, using fingerprints of more than 64 bits. ``kept_text`` is the text without the
    repeated spans and their trailing whitespace. Each task matches the hashes of about
    ``bucket_bytes`` of text at a time.

    Texts shorter than a window are unchanged, and null texts are treated as empty. Duplicate rows count as
    separate occurrences. Ids may be null or non-unique. Existing columns with the output names are overwritten.
    """
    if window < 1:
        raise ValueError(f"window must be positive, not {window}")

    @F.arrow_udf(_RESULT_SCHEMA)
    def strip_repeats(
        texts: pa.Array, unique_anchors: pa.Array, unique_windows: pa.Array
    ) -> pa.Array:
        return pa.concat_arrays(
            [
                _strip_repeated_spans(
                    texts[chunk], unique_anchors[chunk], unique_windows[chunk], window
                )
                for chunk in iter_chunk_slices(texts)
            ]
        )

    keyed = alias_columns_by_position(docs, key=row_key(), text=text_or_empty())
    with_unique_spans = lookup(
        keyed,
        _find_unique_anchors_and_extensions(
            keyed.select("key", "text"), window, bucket_bytes
        ),
        ["key"],
        "left",
    )
    results = with_unique_spans.withColumn(
        "result", strip_repeats("text", "lone_anchors", "lone_windows")
    )
    return restore_columns(
        results.select("*", "result.*"), docs, results.select("result.*").columns
    )


@materialized
def _find_unique_anchors_and_extensions(
    texts: DataFrame, window: int, bucket_bytes: int
) -> DataFrame:
    """Return, per ``key``, the start positions of anchors and extended windows that have no match elsewhere."""
    total_bytes = texts.agg(zero_if_null(F.sum(F.octet_length("text")))).first()[0]
    buckets = max(get_shuffle_partitions(texts), math.ceil(total_bytes / bucket_bytes))
    anchor_width = _anchor_width(window)

    def fingerprint_probes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, words in _tokenize_batches(batches):
            text_idx, positions = words.windows(anchor_width)
            yield _pack_fingerprints_by_bucket(
                batch["key"],
                words,
                text_idx,
                positions,
                anchor_width,
                positions % anchor_width == 0,
                np.uint32,
                buckets,
            )

    def fingerprint_extensions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, words in _tokenize_batches(batches):
            text_idx, positions = _find_candidate_windows(
                words, batch["lone_anchors"], window
            )
            yield _pack_fingerprints_by_bucket(
                batch["key"],
                words,
                text_idx,
                positions,
                window,
                np.ones(len(text_idx), bool),
                np.uint64,
                buckets,
            )

    packet_schema = "bucket int, asked binary, others binary"
    unique_anchors = _find_unique_spans(
        texts.mapInArrow(fingerprint_probes, packet_schema), np.uint32, buckets
    ).toDF("key", "lone_anchors")
    extensions = lookup(texts, unique_anchors, ["key"], "left").mapInArrow(
        fingerprint_extensions, packet_schema
    )
    return unique_anchors.join(
        _find_unique_spans(extensions, np.uint64, buckets).toDF("key", "lone_windows"),
        "key",
        "full",
    )


@materialized
def _find_unique_spans(packets: DataFrame, print_type: type, buckets: int) -> DataFrame:
    """Return, per ``key``, the positions of query spans whose fingerprint occurs exactly once."""

    def find_unique_in_bucket(bucket: pa.Table) -> pa.Table:
        queries = np.frombuffer(
            b"".join(bucket["asked"].to_pylist()), _fingerprint_record_dtype(print_type)
        )
        other_fingerprints = np.frombuffer(
            b"".join(bucket["others"].to_pylist()), print_type
        )
        fingerprints = np.sort(np.concatenate([queries["print"], other_fingerprints]))
        queries = queries[np.argsort(queries["print"])]
        unique_spans = queries[
            np.searchsorted(fingerprints, queries["print"], "right")
            - np.searchsorted(fingerprints, queries["print"])
            == 1
        ]
        return pa.table(
            {
                name: unique_spans[name].astype(np.int64)
                for name in ("hash", "crc", "position")
            }
        )

    num_partitions = max(get_shuffle_partitions(packets), min(buckets, _MAX_TASKS))
    grouped = packets.repartitionById(num_partitions, "bucket").groupBy("bucket")
    unique_spans = grouped.applyInArrow(
        find_unique_in_bucket, "hash bigint, crc bigint, position bigint"
    )
    positions_by_key = unique_spans.groupBy("hash", "crc").agg(
        F.collect_list(F.col("position").cast("int")).alias("positions")
    )
    return positions_by_key.select(F.struct("hash", "crc").alias("key"), "positions")


def _anchor_width(window: int) -> int:
    return (window + 1) // 2


def _fingerprint_record_dtype(print_type: type) -> np.dtype:
    return np.dtype(
        [
            ("print", print_type),
            ("hash", np.int64),
            ("crc", np.uint32),
            ("position", np.int32),
        ]
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Words]]:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"], max_bytes=_CHUNK_BYTES):
            yield batch[chunk], Words(batch["text"][chunk])


def _pack_fingerprints_by_bucket(
    keys: pa.StructArray,
    words: Words,
    text_idx: np.ndarray,
    positions: np.ndarray,
    width: int,
    is_query: np.ndarray,
    print_type: type,
    buckets: int,
) -> pa.RecordBatch:
    """Pack word spans into one row per bucket, using one hash for bucketing and another as the fingerprint.

    Query spans that are unique within the chunk include their row key and position. All other spans
    are deduplicated and emitted as fingerprints only.
    """
    hashes = words.hashes()
    starts = words.bounds[text_idx] + positions
    bucket_hashes, fingerprints = (
        span_hashes(hashes, starts, width, base) for base in HASH_BASES
    )
    order = np.argsort(bucket_hashes)
    is_boundary = np.ones(len(order) + 1, bool)
    is_boundary[1:-1] = np.diff(bucket_hashes[order]) != 0
    is_unresolved = is_boundary[:-1] & is_boundary[1:] & is_query[order]
    query_idx, other_idx = (
        order[is_unresolved],
        order[is_boundary[:-1] & ~is_unresolved],
    )
    bucket_ids = ((bucket_hashes >> 32) * buckets >> 32).view(np.int64)
    # Sort by text within each bucket so that the keys compress well.
    query_idx = np.sort(bucket_ids[query_idx] << 32 | query_idx) & 0xFFFFFFFF
    key_fields = [
        keys.field(name).to_numpy()[text_idx[query_idx]] for name in ("hash", "crc")
    ]
    query_records = np.rec.fromarrays(
        [fingerprints[query_idx], *key_fields, positions[query_idx]],
        _fingerprint_record_dtype(print_type),
    )
    used_buckets = np.unique(bucket_ids)

    def pack_by_bucket(span_idx: np.ndarray, values: np.ndarray) -> pa.Array:
        offsets = (
            np.append(
                np.searchsorted(bucket_ids[span_idx], used_buckets), len(span_idx)
            )
            * values.itemsize
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]
        return pa.Array.from_buffers(
            pa.large_binary(), len(used_buckets), buffers
        ).cast(pa.binary())

    columns = [
        used_buckets.astype(np.int32),
        pack_by_bucket(query_idx, query_records),
        pack_by_bucket(other_idx, fingerprints[other_idx].astype(print_type)),
    ]
    return pa.record_batch(columns, ["bucket", "asked", "others"])


def _build_word_mask(words: Words, positions: pa.ListArray) -> np.ndarray:
    """Return a boolean mask over all words that is true at the positions listed for each text."""
    mask = np.zeros(len(words.starts), bool)
    text_starts = np.repeat(
        words.bounds[:-1], pc.list_value_length(positions).fill_null(0)
    )
    mask[text_starts + positions.flatten().to_numpy()] = True
    return mask


def _find_candidate_windows(
    words: Words, unique_anchors: pa.ListArray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text indices and start positions of windows whose anchor has a match elsewhere."""
    text_idx, positions = words.windows(window)
    anchor_positions = positions + -positions % _anchor_width(window)
    has_match = ~_build_word_mask(words, unique_anchors)[
        words.bounds[text_idx] + anchor_positions
    ]
    return text_idx[has_match], positions[has_match]


def _strip_repeated_spans(
    texts: pa.Array,
    unique_anchors: pa.ListArray,
    unique_windows: pa.ListArray,
    window: int,
) -> pa.StructArray:
    words = Words(texts)
    text_idx, positions = _find_candidate_windows(words, unique_anchors, window)
    is_repeated = ~_build_word_mask(words, unique_windows)[
        words.bounds[text_idx] + positions
    ]
    text_idx = text_idx[is_repeated]
    positions = positions[is_repeated]
    is_boundary = np.ones(len(text_idx) + 1, bool)
    is_boundary[1:-1] = (np.diff(text_idx) != 0) | (np.diff(positions) > window)
    text_idx = text_idx[is_boundary[:-1]]
    start = positions[is_boundary[:-1]]
    end = positions[is_boundary[1:]] + window
    offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1)).astype(np.int32)
    repeats = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays([start, end], ["start", "end"])
    )
    removed_counts = np.bincount(text_idx, end - start, len(texts)).astype(np.int64)
    fields = [
        words.counts,
        removed_counts,
        repeats,
        _remove_word_ranges(words, text_idx, start, end),
    ]
    return pa.StructArray.from_arrays(
        fields, ["n_words", "n_removed", "repeats", "kept_text"]
    )


def _remove_word_ranges(
    words: Words, text_idx: np.ndarray, start: np.ndarray, end: np.ndarray
) -> pa.Array:
    """Return the texts with the given word ranges removed."""
    word_starts = np.append(words.starts, len(words.data))
    start_byte = word_starts[words.bounds[text_idx] + start]
    end_byte = np.minimum(
        word_starts[words.bounds[text_idx] + end], words.offsets[text_idx + 1]
    )
    lengths = np.diff(
        np.column_stack([start_byte, end_byte]).ravel(),
        prepend=0,
        append=len(words.data),
    )
    kept_bytes = words.data[np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)]
    cumulative_removed = np.cumsum(
        np.bincount(text_idx + 1, end_byte - start_byte, len(words.offsets))
    ).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(words.offsets - cumulative_removed),
        pa.py_buffer(kept_bytes),
    ]
    return pa.Array.from_buffers(pa.large_string(), len(words.counts), buffers).cast(
        pa.string()
    )
