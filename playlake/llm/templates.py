"""Convert texts to templates by replacing numbers, names and units with typed placeholders."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playlake.llm.words import WHITE_SPACE, Words, span_hashes

LITERAL, NUMBER, NAME, UNIT = range(4)

# Spelled-out numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
"""

# Units of length, mass, volume, time, speed, money and proportion.
UNIT_WORDS = """
    mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer kilometers
    kilometre kilometres inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms ton tons oz ounce ounces lb lbs pound pounds
    ml l liter liters litre litres cup cups pint pints gallon gallons
    ms sec second seconds min minute minutes h hr hour hours day days week weeks month months year years
    mph kph knots
    $ € £ ¥ cent cents dollar dollars euro euros yen rupee rupees
    % ° percent degree degrees
"""

_SEPARATORS = WHITE_SPACE + string.punctuation.encode().translate(None, b"$%_")

# Applied in order: join digit groups, split numbers from units, tokenize symbols, and strip non-ASCII punctuation.
_REWRITE_RULES = (
    (r"([0-9])[.,:/]([0-9])", r"\1_\2"),
    (r"([0-9])(\pL)", r"\1 \2"),
    (r"[$€£¥%°]+", r" \0 "),
    (r"[^\x00-\x7F\pL\pM\pN€£¥°]+", " "),
)


class Windows(NamedTuple):
    """Token windows as parallel arrays of text index, position in the text, first token index and hash."""

    text: np.ndarray
    position: np.ndarray
    start: np.ndarray
    hash: np.ndarray

    def where(self, selection: np.ndarray) -> Windows:
        return Windows(*(values[selection] for values in self))


class Tokens:
    """Lowercased tokens of a batch of texts, without punctuation, stored as hashed ``values`` and their ``kinds``.

    Any capitalized word is treated as a name. This includes sentence-initial words, which is
    harmless: a true duplicate fills those slots consistently too.
    """

    def __init__(self, texts: pa.Array) -> None:
        for pattern, replacement in _REWRITE_RULES:
            texts = pc.replace_substring_regex(texts, pattern, replacement)
        self.words = Words(pc.utf8_lower(texts), _SEPARATORS)
        self.values = self.words.hashes()
        self.kinds = np.where(
            self.values == Words(texts, _SEPARATORS).hashes(),
            np.int8(LITERAL),
            np.int8(NAME),
        )
        self.kinds[self._among(UNIT_WORDS)] = UNIT
        self.kinds[
            self._among(NUMBER_WORDS)
            | (self.words.data[self.words.starts] - ord("0") < 10)
        ] = NUMBER

    def windows(self, width: int) -> tuple[Windows, Windows]:
        """Return all literal windows, and the template form of those that contain placeholder slots."""
        text_index, position = self.words.windows(width)
        start = self.words.bounds[text_index] + position
        literal_windows = Windows(
            text_index, position, start, span_hashes(self.values, start, width)
        )
        cumulative_slots = np.concatenate([[0], np.cumsum(self.kinds != LITERAL)])
        slot_counts = cumulative_slots[start + width] - cumulative_slots[start]
        template_windows = literal_windows.where(np.flatnonzero(slot_counts))
        canonical = np.where(
            self.kinds == LITERAL, self.values, self.kinds.astype(np.uint64)
        )
        return literal_windows, template_windows._replace(
            hash=span_hashes(canonical, template_windows.start, width)
        )

    def _among(self, vocabulary: str) -> np.ndarray:
        vocabulary_hashes = pa.array(Words(pa.array([vocabulary])).hashes())
        return pc.is_in(self.values, vocabulary_hashes).to_numpy(zero_copy_only=False)
