"""Normalize obfuscated words: case, homoglyphs, invisible characters and leetspeak."""

from __future__ import annotations

import functools
import re
import unicodedata
from collections.abc import Callable

import numpy as np

# Cyrillic and Greek homoglyphs and their Latin equivalents, paired by position.
_HOMOGLYPHS = "авекмнорстухіјѕԁԛԝһαβεικνορτυχ"
_LATIN_EQUIVALENTS = "abekmhopctyxijsdqwhabeikvoptux"

# Leetspeak digits and symbols and the letters they represent, paired by position.
_LEET_CHARS = "01345789@$"
_LEET_REPLACEMENTS = "oieastbgas"

_LEET_RUN_PATTERN = re.compile("[0-9@$][0-9@$]*")
_LEET_TO_LETTERS = str.maketrans(_LEET_CHARS, _LEET_REPLACEMENTS)
_SYMBOLS_TO_SPACES = str.maketrans("@$", "  ")

# Covers the first two Unicode planes; the rest contain only ideographs, tags and private-use characters.
_TABLE_SIZE = 0x20000


def make_word_normalizer() -> Callable[[str], list[str]]:
    """Return a function that splits text into normalized lowercase words.

    ``l`` is mapped to ``i`` because ``1`` can represent either.
    """
    table = _build_character_table()

    def normalize(text: str) -> list[str]:
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        code_points = np.where(
            code_points < _TABLE_SIZE, table.take(code_points, mode="clip"), code_points
        )
        return _LEET_RUN_PATTERN.sub(
            _decode_leetspeak,
            code_points.tobytes().decode("utf-32-le").replace("\0", ""),
        ).split()

    return normalize


def _decode_leetspeak(run: re.Match) -> str:
    """Decode a run's digits only if it is adjacent to a letter, and its symbols only if it precedes one."""
    if run.string[run.end() : run.end() + 1].isalpha():
        is_mention = (
            run[0] == "@" and not run.string[run.start() - 1 : run.start()].isalpha()
        )
        return " " if is_mention else run[0].translate(_LEET_TO_LETTERS)
    digits = run[0].translate(_SYMBOLS_TO_SPACES)
    return (
        digits.translate(_LEET_TO_LETTERS)
        if run.string[run.start() - 1 : run.start()].isalpha()
        else digits
    )


@functools.cache
def _build_character_table() -> np.ndarray:
    homoglyph_map = dict(zip(_HOMOGLYPHS, _LATIN_EQUIVALENTS, strict=True)) | {"l": "i"}

    def normalize_character(character: str) -> str:
        category = unicodedata.category(character)
        if category == "Cf":
            return "\0"
        normalized = unicodedata.normalize("NFKC", character)
        normalized = (normalized if len(normalized) == 1 else character).lower()[0]
        return (
            homoglyph_map.get(normalized, normalized)
            if normalized.isalnum() or normalized in _LEET_CHARS or category[0] == "M"
            else " "
        )

    return np.array(
        [
            ord(normalize_character(chr(code_point)))
            for code_point in range(_TABLE_SIZE)
        ],
        "<u4",
    )
