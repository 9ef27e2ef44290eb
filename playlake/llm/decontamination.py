"""Detect benchmark items in documents, including copies with changed numbers, names or units.

Token windows are hashed both verbatim and as templates, then joined to the benchmark's windows. Matches
at the same relative offset form an alignment, whose template matches count only if its slots are
substituted consistently. A Bloom filter of the benchmark drops non-matching windows before the shuffle.

The windows that a document shares with the benchmark form its excerpt, and each distinct excerpt is scored once.
Items containing a common phrase are therefore joined to each distinct excerpt with it, not to each document.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.llm.corpus import (
    KEY_TYPE,
    join_annotations,
    content_key,
    valid_utf8_text,
    alias_columns_by_position,
    restore_columns,
    row_key,
)
from playlake.llm.templates import LITERAL, NAME, NUMBER, UNIT, Tokens
from playlake.llm.words import matrix_to_list_array, iter_chunk_slices, make_text_udf
from playlake.operators.joins import lookup, tiled_join
from playlake.storage.workspace import materialize, materialized

# Maximum Bloom filter size in 64-bit words (32 MB). A larger benchmark only raises the false positive rate.
_MAX_FILTER_WORDS = 2**22

# Offsets of the six-bit fields in a window's hash that select which bits to set in a filter word.
_BLOOM_FILTER_SHIFTS = (40, 46, 52, 58)


@dataclass(frozen=True)
class Decontaminator:
    """Flag or drop documents that contain leaked benchmark items.

    An item has leaked if matching windows cover ``min_tokens`` of it, or all of a shorter item.
    Items shorter than ``window`` are matched whole. Items with fewer than ``min_item_tokens``
    tokens or with null text cannot be identified and never match.
    """

    window: int = 8
    min_tokens: int = 13
    min_item_tokens: int = 5

    def __post_init__(self) -> None:
        if not 1 <= self.min_item_tokens <= self.window:
            raise ValueError("min_item_tokens must lie between 1 and the window")

    def flag(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Add a ``contaminated`` flag and a ``leaked_items`` count against ``benchmark`` (``item_id``, ``text``).

        Also adds ``item_id``, ``coverage`` and ``reparameterized`` for the item with the highest coverage,
        breaking ties by lowest id; these are null in clean rows. Null and empty texts are clean, as are
        all rows if the benchmark is empty. Ids may be null or non-unique, and duplicate rows get the
        same result. Input columns with the same names as the output columns are replaced.
        """
        flagged = join_annotations(docs, row_key(), self._leaks(docs, benchmark))
        return flagged.withColumns(
            {
                "contaminated": F.isnotnull("contaminated"),
                "leaked_items": F.coalesce("leaked_items", F.lit(0)),
            }
        )

    def drop_contaminated(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the rows that contain no leaked benchmark item, unchanged."""
        contaminated_keys = self._leaks(docs, benchmark).select("key")
        return restore_columns(
            lookup(
                alias_columns_by_position(docs, key=row_key()),
                contaminated_keys,
                ["key"],
                "left_anti",
            ),
            docs,
        )

    @materialized
    def _leaks(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        items = self._items(benchmark)
        widths = sorted(
            row[0]
            for row in items.select(F.least("tokens", F.lit(self.window)))
            .distinct()
            .collect()
        )
        benchmark_windows = materialize(
            _extract_windows(items, widths)
            .toDF("item", "hash", "item_position", "item_values", "kinds")
            .join(items.select(F.col("key").alias("item"), "tokens"), "item")
            .where(F.size("item_values") == F.least("tokens", F.lit(self.window)))
        )
        texts = docs.select(row_key().alias("key"), valid_utf8_text().alias("text"))
        excerpts = _build_excerpts(
            _extract_windows(
                texts, widths, _build_bloom_filter(benchmark_windows)
            ).drop("kinds"),
            benchmark_windows,
        )
        matches = tiled_join(
            excerpts.drop("key").distinct(), benchmark_windows, ["hash"]
        )
        leaks = _coverage(matches).where(
            F.col("covered") >= F.least("tokens", F.lit(self.min_tokens))
        )
        leaks_with_ids = lookup(
            leaks,
            items.select(F.col("key").alias("item"), "item_id", "items"),
            ["item"],
        )
        sort_key = F.struct(
            (-F.col("covered") / F.col("tokens")).alias("rest"),
            "item_id",
            "reparameterized",
        )
        excerpt_results = (
            leaks_with_ids.groupBy("excerpt")
            .agg(
                F.lit(True).alias("contaminated"),
                F.sum("items").alias("leaked_items"),
                F.min(sort_key).alias("best"),
            )
            .select(
                "*",
                "best.item_id",
                (-F.col("best.rest")).alias("coverage"),
                "best.reparameterized",
            )
            .drop("best")
        )
        return lookup(
            excerpts.select("key", "excerpt").distinct(), excerpt_results, ["excerpt"]
        ).drop("excerpt")

    def _items(self, benchmark: DataFrame) -> DataFrame:
        """Return one row per distinct text, with its token count (``tokens``) and item count (``items``)."""
        count_tokens = make_text_udf(
            lambda texts: pa.array(Tokens(texts).words.counts), "bigint"
        )
        distinct_items = benchmark.select(
            "item_id", valid_utf8_text().alias("text")
        ).distinct()
        texts = distinct_items.groupBy("text").agg(
            F.min("item_id").alias("item_id"), F.count("*").alias("items")
        )
        with_token_counts = materialize(
            texts.withColumns({"key": content_key(), "tokens": count_tokens("text")})
        )
        return with_token_counts.where(F.col("tokens") >= self.min_item_tokens)


def _build_excerpts(windows: DataFrame, benchmark_windows: DataFrame) -> DataFrame:
    """Keep the windows found in the benchmark and add a 128-bit per-document fingerprint of them as ``excerpt``.

    Positions are relative to each document's first matching window.
    """
    by_document = Window.partitionBy("key")
    matched = lookup(
        windows, benchmark_windows.select("hash").distinct(), ["hash"], "left_semi"
    ).distinct()
    rebased = matched.withColumn(
        "position", F.col("position") - F.min("position").over(by_document)
    )
    hash_halves = (
        F.bit_xor(F.xxhash64(F.lit(seed), "hash", "position", "values")).over(
            by_document
        )
        for seed in range(2)
    )
    return materialize(rebased.withColumn("excerpt", F.struct(*hash_halves)))


def _coverage(met: DataFrame) -> DataFrame:
    """Count the ``covered`` item tokens per excerpt and item, and flag whether any match only as a template.

    Slots are consistent if names map one-to-one and each unit always maps to the same unit.
    Numbers are unconstrained, because equal numbers in a question are often unrelated quantities.

    Any sequence of numbers or names matches any other, so an alignment must also be anchored by at least
    half a window of unchanged words (literals, names or units). Fewer suffice if it spans the whole
    item and either changes only numbers, or contains a literal and is longer than a window.
    """
    kind = F.col("token.kinds")
    item_value = F.col("token.item_values")
    doc_value = F.col("token.values")
    token_position = F.col("item_position") + F.col("offset")
    is_verbatim = F.col("values") == F.col("item_values")
    token_match = F.struct(token_position.alias("at"), is_verbatim.alias("as_written"))

    def count_distinct(value: Column, *kinds: int) -> Column:
        return F.size(F.collect_set(F.when(kind.isin(*kinds), value)))

    is_consistent = (
        count_distinct(F.struct(item_value, doc_value), NAME, UNIT)
        == count_distinct(item_value, NAME, UNIT)
    ) & (count_distinct(doc_value, NAME) == count_distinct(item_value, NAME))
    anchor_count = F.size(
        F.collect_set(
            F.when((kind != NUMBER) & (item_value == doc_value), token_position)
        )
    )
    width = F.max(F.size("kinds"))
    spans_item = F.size(F.collect_set(token_position)) == F.col("tokens")
    words_unchanged = (anchor_count > 0) & F.bool_and(
        (kind == NUMBER) | (item_value == doc_value)
    )
    is_long_template = F.bool_or(kind == LITERAL) & (F.col("tokens") > width)
    is_anchored = (2 * anchor_count >= width) | (
        spans_item & (words_unchanged | is_long_template)
    )
    token_matches = F.when(
        is_consistent & is_anchored, F.collect_set(token_match)
    ).otherwise(F.collect_set(F.when(is_verbatim, token_match)))
    covered_count = F.size(F.collect_set("at"))
    verbatim_count = F.size(F.collect_set(F.when(F.col("as_written"), F.col("at"))))
    return (
        met.select(
            "*",
            F.posexplode(F.arrays_zip("kinds", "item_values", "values")).alias(
                "offset", "token"
            ),
        )
        .groupBy(
            "excerpt", "item", "tokens", F.col("position") - F.col("item_position")
        )
        .agg(token_matches.alias("places"))
        .select("excerpt", "item", "tokens", F.inline("places"))
        .groupBy("excerpt", "item", "tokens")
        .agg(
            covered_count.alias("covered"),
            (verbatim_count < covered_count).alias("reparameterized"),
        )
    )


def _extract_windows(
    texts: DataFrame, widths: Sequence[int], bloom_filter: Broadcast | None = None
) -> DataFrame:
    """Return one row per verbatim or template window of each ``text``, prefiltered by ``bloom_filter`` if given."""
    column_names = ["key", "hash", "position", "values", "kinds"]

    def iter_window_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[chunk_slice]
            for batch in batches
            for chunk_slice in iter_chunk_slices(batch["text"])
        ):
            tokens = Tokens(chunk["text"])
            for width in widths:
                for windows in tokens.windows(width):
                    candidates = (
                        windows.where(
                            _probe_bloom_filter(bloom_filter.value, windows.hash)
                        )
                        if bloom_filter
                        else windows
                    )
                    token_indices = candidates.start[:, None] + np.arange(width)
                    window_columns = [
                        chunk["key"].take(candidates.text),
                        candidates.hash.view(np.int64),
                        candidates.position,
                    ]
                    token_columns = [
                        matrix_to_list_array(tokens.values[token_indices]),
                        matrix_to_list_array(tokens.kinds[token_indices]),
                    ]
                    yield pa.record_batch(window_columns + token_columns, column_names)

    schema = f"key {KEY_TYPE}, hash bigint, position bigint, values array<bigint>, kinds array<tinyint>"
    return texts.select("key", "text").mapInArrow(iter_window_batches, schema)


def _build_bloom_filter(windows: DataFrame) -> Broadcast:
    num_words = min(_MAX_FILTER_WORDS, 2 ** (2 * windows.count()).bit_length())
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
            for shift in _BLOOM_FILTER_SHIFTS
        )
    )
    nonzero_words = (
        windows.groupBy(F.pmod("hash", num_words).alias("word"))
        .agg(F.bit_or(bitmask).alias("bits"))
        .toArrow()
    )
    words = np.zeros(num_words, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return windows.sparkSession.sparkContext.broadcast(words)


def _probe_bloom_filter(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes whose bits are all set in the Bloom filter."""
    hashes = hashes.view(np.int64)
    probed_words = words[hashes & len(words) - 1]
    indices = np.arange(len(hashes))
    for shift in _BLOOM_FILTER_SHIFTS:
        hits = np.flatnonzero(probed_words >> (hashes >> shift & 63) & 1)
        probed_words = probed_words[hits]
        hashes = hashes[hits]
        indices = indices[hits]
    return indices
