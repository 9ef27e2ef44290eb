"""Detect licences by TF-IDF cosine similarity to templates, falling back to the nearest ancestor licence file."""

from __future__ import annotations

import itertools
import math
import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.llm.corpus import join_annotations, content_key, valid_utf8_text
from playlake.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from playlake.llm.words import make_text_udf
from playlake.operators.joins import lookup
from playlake.operators.ranking import keep_first
from playlake.storage.workspace import materialize, materialized

UNRECOGNIZED = "NOASSERTION"

_LICENSE_FILE_PATTERN = r"(?i)(^|/)(licen[cs]e|copying|unlicense)([-_][^/.]*(\.\d+)*)?(\.(txt|md|rst|html|lesser))?$"

_PUNCTUATION_TO_SPACES = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_NON_WORD_LINE_PATTERN = re.compile(r"\n[^\w\n]*\n")
_HEADER_COMMENT_PATTERN = re.compile(
    r'(?:\s*(?:/\*.*?\*/|<!--.*?-->|""".*?"""|(?:#|//|--|;|%)[^\n]*))*', re.DOTALL
)
_SENTENCE_END_PATTERN = re.compile(
    r"""[.!?;]["')]*\s|\s[-|–—·•]+\s|/\*|\*/|<!--|-->|(?<=\S)[ \t]+(?://|#)"""
)
_COPYRIGHT_PATTERN = re.compile(r"copyright(?:\s*\(c\))?|\(c\)|©", re.IGNORECASE)

_Term = bytes | tuple[bytes, bytes]

_MATCH_TYPE = pa.struct([("declared", pa.string()), ("similarity", pa.float64())])


class LicenseMatcher:
    """Match text against (licence, text) ``templates`` using an inverted index of sparse TF-IDF vectors.

    Terms are unigrams plus the bigrams found in the templates. Terms used by more licences get a lower IDF.
    Out-of-vocabulary words get the maximum IDF, so that prose which merely mentions a licence stays below
    the cosine similarity ``threshold``.
    """

    def __init__(
        self, templates: Sequence[tuple[str, str]] = TEMPLATES, threshold: float = 0.7
    ) -> None:
        if not 0 < threshold <= 1:
            raise ValueError(f"threshold must lie in (0, 1], not {threshold}")
        self._threshold = threshold
        self._licenses = [name for name, _ in templates]
        license_terms = {
            (name, term)
            for name, text in templates
            for term in _extract_terms(_words(text))
        }
        self._top_idf = 1 + math.log(1 + len(set(self._licenses)))
        self._idf = {
            term: self._top_idf - math.log(1 + n)
            for term, n in Counter(term for _, term in license_terms).items()
        }
        self._postings: dict[_Term, list[tuple[int, float]]] = {}
        for template_id, (_, text) in enumerate(templates):
            for term, weight in self.vector(text).items():
                self._postings.setdefault(term, []).append((template_id, weight))
        self._vocabulary = {term for term in self._idf if isinstance(term, bytes)}
        self._followers: dict[bytes, set[bytes]] = {
            word: set() for word in self._vocabulary
        }
        for first, second in self._idf.keys() - self._vocabulary:
            self._followers[first].add(second)
        self._squares = {
            term: np.array(entries) ** (1, 2)
            for term, entries in self._postings.items()
        }
        self._openings = {tuple(_words(text)[:2]) for _, text in templates}

    def vector(self, passage: str) -> dict[_Term, float]:
        """Return the L2-normalized TF-IDF vector of a passage, using log-scaled term frequencies."""
        counts = Counter(
            term
            for term in _extract_terms(_words(passage))
            if isinstance(term, bytes) or term in self._idf
        )
        weights = {
            term: (1 + math.log(n)) * self._idf.get(term, self._top_idf)
            for term, n in counts.items()
        }
        norm = math.hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}

    def best_match(self, text: str) -> tuple[str | None, float | None]:
        """Return the licence and cosine similarity of the best-matching template.

        Scores the whole text, its header, and each paragraph, line and sentence. A licence grant takes
        precedence over "all rights reserved", and ties are broken by lowest identifier.
        """
        if not self._could_match(text):
            return None, None
        passages = {
            text,
            _HEADER_COMMENT_PATTERN.match(text)[0],
            *_NON_WORD_LINE_PATTERN.split(text),
            *text.splitlines(),
        }
        candidates = set(filter(self._could_match, passages))
        parts = {part for passage in candidates for part in self._parts(passage)}
        candidates.update(filter(self._could_match, parts - passages))
        matches = [match for passage in candidates for match in self._matches(passage)]
        return min(
            matches,
            key=lambda match: (match[0] == ALL_RIGHTS_RESERVED, -match[1], match[0]),
            default=(None, None),
        )

    def _parts(self, passage: str) -> Iterator[str]:
        """Yield each sentence with and without its copyright holder, then each run of template-like sentences."""
        sentences = _SENTENCE_END_PATTERN.split(passage)
        notices = [self._without_holder(sentence) for sentence in sentences]
        yield from sentences + notices
        yield from (
            " ".join(group)
            for is_template_like, group in itertools.groupby(notices, self._familiar)
            if is_template_like
        )

    def _without_holder(self, sentence: str) -> str:
        """Strip the copyright holder clause, which runs from a copyright mark to the first bigram of a template."""
        copyright_match = _COPYRIGHT_PATTERN.search(sentence)
        words = _words(sentence[copyright_match.end() :]) if copyright_match else []
        for start, bigram in enumerate(itertools.pairwise(words)):
            if bigram in self._openings:
                return b" ".join(words[start:]).decode()
        return sentence

    def _familiar(self, sentence: str) -> bool:
        """Return whether at least half of the sentence's bigrams occur in the templates."""
        in_templates = [
            bigram in self._idf for bigram in itertools.pairwise(_words(sentence))
        ]
        return 2 * sum(in_templates) >= len(in_templates)

    def _matches(self, passage: str) -> list[tuple[str, float]]:
        similarities: dict[int, float] = defaultdict(float)
        for term, weight in self.vector(passage).items():
            for template_id, template_weight in self._postings.get(term, ()):
                similarities[template_id] += weight * template_weight
        scored = (
            (self._licenses[template_id], round(similarity, 9))
            for template_id, similarity in similarities.items()
        )
        return [
            (name, similarity)
            for name, similarity in scored
            if similarity >= self._threshold
        ]

    def _could_match(self, text: str) -> bool:
        """Check whether a cheap upper bound on similarity reaches the threshold, with no false negatives.

        Cosine similarity cannot exceed the norm of a template's vector restricted to the words in the text.
        """
        words = self._vocabulary.intersection(_words(text))
        terms = [
            *words,
            *(
                (first, second)
                for first in words
                for second in self._followers[first] & words
            ),
        ]
        template_ids, squared_weights = np.concatenate(
            [np.zeros((1, 2)), *(self._squares[term] for term in terms)]
        ).T
        return (
            np.bincount(template_ids.astype(int), squared_weights).max()
            >= self._threshold**2 - 1e-9
        )


def scan_licenses(files: DataFrame, matcher: LicenseMatcher | None = None) -> DataFrame:
    """Annotate files (``path``, ``text``) with their ``license``, its ``origin`` and the declaring ``license_path``.

    ``declared`` and ``similarity`` describe the match for the file's own text. A file that declares no licence
    inherits from the nearest enclosing directory with a licence file, such as LICENSE or COPYING.
    A licence file that matches no template still overrides those further up, as ``NOASSERTION``. If a
    directory has several, the highest similarity is used, then the first path in sort order. ``origin`` is
    ``declared``, ``inherited`` or ``none``; with ``none`` the other output columns are null.

    Null and empty texts declare nothing, and a null path inherits nothing. Duplicate rows get the
    same result. Input columns with the same names as the output columns are replaced.
    """
    return join_annotations(
        files,
        content_key("path"),
        _resolve_licenses(files, matcher or LicenseMatcher()),
    )


@materialized
def _resolve_licenses(files: DataFrame, matcher: LicenseMatcher) -> DataFrame:
    def match_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [matcher.best_match(text) for text in texts.to_pylist()], _MATCH_TYPE
        )

    license_match = make_text_udf(match_batch, "declared string, similarity double")(
        valid_utf8_text()
    )
    matched = files.select(
        content_key("path").alias("key"),
        "path",
        _folder().alias("folder"),
        license_match.alias("found"),
    )
    scanned = materialize(matched.select("key", "path", "folder", "found.*").distinct())
    is_declared = F.col("declared").isNotNull()
    origin = (
        F.when(is_declared, "declared")
        .when(F.col("inherited").isNotNull(), "inherited")
        .otherwise("none")
    )
    return lookup(
        scanned, _find_directory_licenses(scanned), ["folder"], "left"
    ).select(
        "key",
        F.coalesce("declared", "inherited").alias("license"),
        origin.alias("origin"),
        F.when(is_declared, F.col("path"))
        .otherwise(F.col("license_path"))
        .alias("license_path"),
        "declared",
        "similarity",
    )


def _find_directory_licenses(scanned: DataFrame) -> DataFrame:
    """Find the nearest licence file for each ``folder``. Ancestors are expanded once per directory, not per file."""
    license_files = scanned.where(F.col("path").rlike(_LICENSE_FILE_PATTERN))
    ancestor_licenses = keep_first(
        license_files, ["folder"], [F.desc_nulls_last("similarity"), "path", "declared"]
    ).select(
        F.col("folder").alias("ancestor"),
        F.coalesce("declared", F.lit(UNRECOGNIZED)).alias("inherited"),
        F.col("path").alias("license_path"),
    )
    ancestors = F.transform(
        F.sequence(F.lit(0), F.size("folder")),
        lambda depth: F.slice("folder", 1, depth),
    )
    directories = (
        scanned.select("folder")
        .dropna()
        .distinct()
        .withColumn("ancestor", F.explode(ancestors))
    )
    return keep_first(
        lookup(directories, ancestor_licenses, ["ancestor"]),
        ["folder"],
        [F.size("ancestor").desc()],
    )


def _folder() -> Column:
    """Return the directory components of ``path``, excluding empty and ``.`` components."""
    return F.filter(
        F.split(F.regexp_extract("path", "(?s)^(.*)/", 1), "/"),
        lambda name: ~name.isin("", "."),
    )


def _words(text: str) -> list[bytes]:
    return text.lower().encode().translate(_PUNCTUATION_TO_SPACES).split()


def _extract_terms(words: list[bytes]) -> Iterator[_Term]:
    return itertools.chain(words, itertools.pairwise(words))
