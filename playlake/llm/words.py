"""Vectorized tokenization and n-gram hashing over Arrow batches, without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = b" \t\n\x0b\x0c\r"

# Odd multipliers for two independent rolling hashes.
HASH_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)

_LOW_BYTE_MASKS = np.array([256**size - 1 for size in range(9)], np.uint64)

# Words up to this many bytes are hashed in vectorized 8-byte steps; the rare longer ones are hashed individually.
_COMMON_WORD_BYTES = 64


class Words:
    """Words indexed consecutively across a batch: text ``i`` has words ``bounds[i]`` up to ``bounds[i + 1]``.

    ``starts`` and ``ends`` locate each word, and ``offsets`` each text, in the UTF-8 buffer ``data``.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE) -> None:
        texts = pa.concat_arrays([texts.fill_null("")]).cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        self.offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
        self.data = np.frombuffer(data or b"", np.uint8, self.offsets[-1])
        is_word_byte = np.frombuffer(
            self.data.tobytes().translate(
                bytes(b not in separators for b in range(256))
            ),
            bool,
        )
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[self.offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data) + 1, "<u8", padded, strides=1)
        sizes = self.ends - self.starts
        hashes = splitmix64_finalize(
            sizes.view(np.uint64) * HASH_BASES[0]
            ^ blocks[self.starts] & _LOW_BYTE_MASKS[sizes.clip(max=8)]
        )
        remaining = np.flatnonzero(sizes > 8)
        for offset in range(8, _COMMON_WORD_BYTES, 8):
            block = (
                blocks[self.starts[remaining] + offset]
                & _LOW_BYTE_MASKS[(sizes[remaining] - offset).clip(max=8)]
            )
            hashes[remaining] = splitmix64_finalize(hashes[remaining] ^ block)
            remaining = remaining[sizes[remaining] > offset + 8]
        for word_index in remaining:
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_index] : self.ends[word_index]]
            )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and position within the text of every sliding window of ``width`` words."""
        return expand_counts((self.counts - width + 1).clip(min=0))


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every input bit affects every output bit."""
    values = values ^ values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def span_hashes(
    values: np.ndarray,
    starts: np.ndarray,
    widths: np.ndarray | int,
    base: int = HASH_BASES[0],
) -> np.ndarray:
    """Compute rolling hashes over spans of ``values``, at a cost independent of span width."""
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(
        values * np.cumprod(np.full(len(values), base, np.uint64)), out=prefix_sums[1:]
    )
    inverse_powers = np.cumprod(
        np.full(len(prefix_sums), pow(base, -1, 2**64), np.uint64)
    )
    return splitmix64_finalize(
        (prefix_sums[starts + widths] - prefix_sums[starts]) * inverse_powers[starts]
    )


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's group index and position within the group, where group ``i`` has ``counts[i]`` items."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - (np.cumsum(counts) - counts)[group_indices],
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert each row of an integer matrix to an Arrow list, reinterpreting the bits as signed for Spark."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel().view(f"i{matrix.itemsize}"))


def iter_chunk_slices(
    *texts: pa.Array, max_bytes: int = 2**20, max_rows: int = 2**16
) -> Iterator[slice]:
    """Yield slices that split a batch into chunks of whole rows, so working memory scales with chunk size."""
    row_bytes = sum(
        pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
        for column in texts
    )
    byte_offsets = np.concatenate([[0], np.cumsum(row_bytes)])
    start = 0
    while start < len(row_bytes):
        byte_limit_end = (
            int(np.searchsorted(byte_offsets, byte_offsets[start] + max_bytes, "right"))
            - 1
        )
        end = min(max(byte_limit_end, start + 1), start + max_rows)
        yield slice(start, end)
        start = end


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, max_rows: int = 2**16
) -> Callable[..., Column]:
    """Wrap a function over Arrow text arrays as a UDF that processes each batch in chunks."""

    def apply_in_chunks(*texts: pa.Array) -> pa.Array:
        chunk_slices = iter_chunk_slices(*texts, max_rows=max_rows)
        return pa.concat_arrays(
            [
                func(*(column[chunk_slice] for column in texts))
                for chunk_slice in chunk_slices
            ]
        )

    return F.arrow_udf(apply_in_chunks, return_type)
