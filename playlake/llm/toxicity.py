"""Toxicity scoring with a weighted lexicon, using Aho-Corasick matching on de-obfuscated text."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.llm.corpus import (
    valid_utf8_text,
    alias_columns_by_position,
    restore_columns,
)
from playlake.llm.folding import make_word_normalizer
from playlake.llm.supervision import Calibration, labelled_sample
from playlake.llm.words import Words, iter_chunk_slices, make_text_udf
from playlake.storage.workspace import materialize, materialized, scratch_scope

REJECTION_THRESHOLD = 0.7

# Common phrases in which an otherwise insulting word is harmless.
EXCEPTION_PHRASES = (
    "clown fish",
    "dumb waiter",
    "garbage collect*",
    "idiot proof",
    "jerk chicken",
    "keep it simple stupid",
    "pathetic fallacy",
    "soap scum",
    "trash bag*",
    "trash can",
    "trash cans",
)

# Smoothing added to the word count, so that a single match does not give a very short text an extreme score.
_PRIOR_WORDS = 50

_SHORTEST_STEM, _LONGEST_STEM = 3, 12

_MATCH_STATS_TYPE = pa.struct(
    [("words", pa.int64()), ("hits", pa.int64()), ("weight", pa.float64())]
)


@dataclass(frozen=True)
class Lexicon:
    """Weighted words or phrases, plus exception phrases. A trailing ``*`` matches any suffix.

    Entries match whole words. A match contained in a longer match is ignored, which is also how
    a zero-weight exception phrase suppresses the terms inside it.
    """

    terms: Mapping[str, float]
    exceptions: Sequence[str] = EXCEPTION_PHRASES

    def matches(self, text: Column) -> Column:
        """Return a struct of the word count (``words``), match count (``hits``) and total match ``weight``."""
        normalize = make_word_normalizer()
        patterns = {
            " " + " ".join(words) + ("" if entry.endswith("*") else " "): weight
            for entry, weight in [
                *self.terms.items(),
                *((phrase, 0.0) for phrase in self.exceptions),
            ]
            if (words := normalize(entry))
        }
        automaton = ahocorasick.Automaton()
        for pattern, weight in patterns.items():
            automaton.add_word(pattern, (len(pattern), weight))
        automaton.make_automaton()

        def match_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                [
                    _match_lexicon(automaton, normalize(text))
                    for text in texts.to_pylist()
                ],
                _MATCH_STATS_TYPE,
            )

        return make_text_udf(match_batch, "words bigint, hits bigint, weight double")(
            text
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the calibration that maps its length-normalized match weight to a probability."""

    lexicon: Lexicon
    calibration: Calibration

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        seed_lexicon: Lexicon | None = None,
        sample_rows: int = 30_000,
        max_terms: int = 20_000,
        min_ratio: float = 20.0,
    ) -> ToxicityModel:
        """Train on at most ``sample_rows`` of ``labels`` (``doc_id``, ``label``; 1 is toxic, null is ignored).

        ``seed_lexicon`` is extended with up to ``max_terms`` statistically significant words and stems
        that are at least ``min_ratio`` times as frequent in toxic texts. With no labels every score is
        0.5, and with a single class all scores are biased towards that class.
        """
        seed_lexicon = seed_lexicon or Lexicon({})
        with scratch_scope():
            sample = labelled_sample(docs, labels, sample_rows)
            learned_terms = (
                _find_discriminative_terms(sample, min_ratio)
                .orderBy(F.desc("evidence"), "term")
                .limit(max_terms)
            )
            lexicon = Lexicon(
                {
                    **dict(learned_terms.select("term", "weight").collect()),
                    **seed_lexicon.terms,
                },
                seed_lexicon.exceptions,
            )
            matched = sample.withColumn("matches", lexicon.matches(F.col("text")))
            return cls(
                lexicon, Calibration.fit(matched, [F.sqrt(_length_normalized_weight())])
            )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``hits`` (match count), ``intensity`` (length-normalized match weight) and ``score``.

        The score is the probability that the text is toxic. It depends only on the text, so duplicates
        get the same score. Empty and null texts score like any text with no matches. No shuffle is needed.
        All rows are preserved, and input columns with the same names as the outputs are overwritten.
        """
        return restore_columns(self._scored(docs), docs, ["hits", "intensity", "score"])

    def drop_toxic(
        self, docs: DataFrame, threshold: float = REJECTION_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        return restore_columns(
            self._scored(docs).where(F.col("score") < threshold), docs
        )

    def _scored(self, docs: DataFrame) -> DataFrame:
        score = self.calibration.probability([F.sqrt(_length_normalized_weight())])
        matched = alias_columns_by_position(
            docs, matches=self.lexicon.matches(valid_utf8_text())
        )
        return matched.withColumns(
            {
                "hits": F.col("matches.hits"),
                "intensity": _length_normalized_weight(),
                "score": score,
            }
        )


def _length_normalized_weight() -> Column:
    """Divide the weight by sqrt(length), so a long text dilutes isolated matches but not an abusive passage."""
    return F.greatest(F.col("matches.weight"), F.lit(0.0)) / F.sqrt(
        F.col("matches.words") + _PRIOR_WORDS
    )


def _match_lexicon(
    automaton: ahocorasick.Automaton, words: list[str]
) -> tuple[int, int, float]:
    matches = automaton.iter(f" {' '.join(words)} ") if len(automaton) else ()
    hits, total_weight, max_end = 0, 0.0, -1
    for _, _, end, weight in sorted(
        (end - size, -size, end, weight) for end, (size, weight) in matches
    ):
        if end > max_end:
            hits = hits + (weight != 0)
            total_weight = total_weight + weight
            max_end = end
    return len(words), hits, total_weight


@materialized
def _find_discriminative_terms(sample: DataFrame, min_ratio: float) -> DataFrame:
    """Return each toxic ``term`` with its log rate ratio (``weight``) and log-likelihood ratio (``evidence``)."""
    word_counts = materialize(_count_word_contexts(sample))
    vocabulary_size, total_toxic, total_clean = word_counts.agg(
        F.count("*"), F.sum("toxic"), F.sum("clean")
    ).first()
    base_rate = ((total_toxic or 0) + 1) / ((total_toxic or 0) + (total_clean or 0) + 2)
    toxic = F.col("toxic")
    clean = F.col("clean") + 0.5
    term_total = toxic + clean
    terms = word_counts.unionByName(_count_stem_contexts(word_counts)).select(
        "term",
        F.log(toxic / base_rate / (clean / (1 - base_rate))).alias("weight"),
        (
            toxic * F.log(toxic / term_total / base_rate)
            + clean * F.log(clean / term_total / (1 - base_rate))
        ).alias("evidence"),
    )
    # By the Chernoff bound, about one term in the whole vocabulary reaches this evidence threshold by chance.
    return terms.where(
        (terms.weight >= math.log(min_ratio))
        & (terms.evidence >= math.log(vocabulary_size + 1))
    )


def _count_stem_contexts(word_counts: DataFrame) -> DataFrame:
    """Sum context counts per stem, excluding the toxic count of its most toxic next letter.

    A stem therefore counts as toxic only if several different continuations are. Otherwise a single
    insult, or family of insults, would flag every word that shares its prefix.
    """
    lengths = F.sequence(
        F.lit(_SHORTEST_STEM), F.least(F.length("term"), F.lit(_LONGEST_STEM))
    )
    next_letter = F.substring("term", F.col("length") + 1, 1)
    return (
        word_counts.where(F.length("term") >= _SHORTEST_STEM)
        .withColumn("length", F.explode(lengths))
        .groupBy(
            F.concat(F.left("term", "length"), F.lit("*")).alias("stem"), next_letter
        )
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .groupBy(F.col("stem").alias("term"))
        .agg(
            (F.sum("toxic") - F.max("toxic")).alias("toxic"),
            F.sum("clean").alias("clean"),
        )
    )


def _count_word_contexts(sample: DataFrame) -> DataFrame:
    """Count each word's distinct contexts in ``toxic`` and in ``clean`` texts.

    A context is the preceding word, so duplicates of a toxic text do not inflate the counts of its rare words.
    """
    normalize = make_word_normalizer()

    def extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[chunk_slice]
            for batch in batches
            for chunk_slice in iter_chunk_slices(batch["text"])
        ):
            texts = pa.array(
                [" ".join(normalize(text)) for text in chunk["text"].to_pylist()],
                pa.string(),
            )
            words = Words(texts)
            text_index, position = words.windows(1)
            previous_hashes = np.where(
                position > 0, np.roll(words.hashes(), 1), 0
            ).astype(np.int32)
            terms = pc.split_pattern(texts.filter(words.counts > 0), " ").flatten()
            yield pa.record_batch(
                [terms, chunk["label"].take(text_index), previous_hashes],
                ["term", "label", "before"],
            )

    return (
        sample.mapInArrow(extract_contexts, "term string, label int, before int")
        .distinct()
        .groupBy("term")
        .agg(
            F.count_if(F.col("label") == 1).alias("toxic"),
            F.count_if(F.col("label") == 0).alias("clean"),
        )
    )
