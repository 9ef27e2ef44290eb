import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from playlake.llm.corpus import WORD_PATTERN
from playlake.llm.words import Words, iter_chunk_slices, span_hashes

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "b", "abcdefgh", "q" * 31, "é", "\x00", "\u00a0", "\x1c", " ", "\n", "\x0b"]
)
TEXTS = st.lists(
    st.none() | st.lists(TEXT_FRAGMENTS, max_size=12).map("".join),
    min_size=1,
    max_size=8,
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_tokenization_matches_regex_and_only_equal_words_share_a_hash(texts):
    words = Words(pa.array(["not part of the slice", *texts], pa.string())[1:])
    expected = [re.findall(WORD_PATTERN, text or "") for text in texts]
    actual = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends, strict=True)
    ]
    assert actual == sum(expected, [])
    assert words.counts.tolist() == [len(tokens) for tokens in expected]
    assert (
        len(set(actual))
        == len(set(words.hashes()))
        == len(set(zip(actual, words.hashes(), strict=True)))
    )


def test_span_hashes_are_position_independent_and_order_sensitive():
    word_hashes = Words(pa.array(["a b c x a b c b a c"])).hashes()
    first_hash, repeated_hash, reordered_hash = span_hashes(
        word_hashes, np.array([0, 4, 7]), 3
    )
    assert first_hash == repeated_hash != reordered_hash


def test_chunks_cover_all_rows_without_splitting_any():
    texts = pa.array(["aaaa", None, "bb", "c" * 50, "d", "e", "f"])
    chunk_bounds = [
        (chunk.start, chunk.stop)
        for chunk in iter_chunk_slices(texts, max_bytes=6, max_rows=2)
    ]
    assert chunk_bounds == [(0, 2), (2, 3), (3, 4), (4, 6), (6, 7)]
