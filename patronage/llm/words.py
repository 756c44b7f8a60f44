"""Convert texts to arrays of word hashes and shingle hashes.

A word is a run of letters, marks and digits in any script, compared case-insensitively. Words and shingles are
represented by 64-bit hashes.
"""

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from patronage.llm.arrays import (
    iter_bounded_slices,
    sizes_to_offsets,
    concat_ranges,
    mix64,
)

SHINGLE_WORDS = 5

# Texts are processed in chunks of about this size to limit memory usage.
CHUNK_BYTES = 1 << 20
# An odd multiplier for polynomial hashes, and its inverse modulo 2^64.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_HASH_BASE_INVERSE = np.uint64(pow(int(HASH_BASE), -1, 1 << 64))


def byte_sizes(texts: pa.Array) -> np.ndarray:
    """Return each text's size within a chunk: its byte length plus one for the separator."""
    return pc.binary_length(texts).fill_null(0).to_numpy() + 1


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, list[str]]]:
    """Yield the row slice and decoded texts of each chunk. Texts are never split, and nulls become empty strings."""
    for row_slice in iter_bounded_slices(byte_sizes(texts), chunk_bytes):
        yield row_slice, decode_texts(texts[row_slice])


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode texts, mapping nulls to empty strings and invalid UTF-8 (which Spark allows) to replacement characters."""
    return [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


@cache
def _build_case_folding_table() -> np.ndarray:
    """Build a lookup table from each code point to its lowercase form, or to 0 for non-word characters."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    table = np.where(np.char.isalnum(code_points.view("U1")), code_points, np.uint32(0))
    # Cased letters and combining marks are in the first two Unicode planes.
    for code_point in range(0x20000):
        category = unicodedata.category(chr(code_point))
        if category in ("Lu", "Lt") or category[0] == "M":
            table[code_point] = ord(chr(code_point).lower()[0])
    return table


def _compute_hash_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    return np.cumprod(np.full(count, HASH_BASE)), np.cumprod(
        np.full(count, _HASH_BASE_INVERSE)
    )


@cache
def _get_chunk_hash_powers() -> tuple[np.ndarray, np.ndarray]:
    return _compute_hash_powers(CHUNK_BYTES + 1)


def hash_ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a position-independent polynomial hash of each ``values[start:end]``."""
    powers, inverse_powers = (
        _get_chunk_hash_powers()
        if len(values) <= CHUNK_BYTES
        else _compute_hash_powers(len(values) + 1)
    )
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.multiply(values, powers[: len(values)], out=prefix_sums[1:])
    np.cumsum(prefix_sums, out=prefix_sums)
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])


@dataclass(frozen=True)
class Words:
    """Word hashes and positions for a batch of texts, in order.

    ``characters`` holds the lowercased code points of all texts, with 0 between words. Text ``i`` starts at
    ``origins[i]``, and its words are the slice ``offsets[i]:offsets[i + 1]`` of ``hashes``, ``starts`` and ``ends``.
    """

    characters: np.ndarray
    origins: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "Words":
        code_points = np.frombuffer(
            " ".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        )
        characters = _build_case_folding_table().take(code_points)
        is_word_char = characters != 0
        boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        text_starts = (
            sizes_to_offsets(np.array([len(text) + 1 for text in texts], np.int64)) + 1
        )
        hashes = hash_ranges(characters, starts, ends)
        return cls(
            characters,
            text_starts,
            np.searchsorted(starts, text_starts),
            hashes,
            starts,
            ends,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def span(
        self,
        text_indices: np.ndarray,
        first_word: np.ndarray,
        num_words: np.ndarray | int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end code point offsets of ``num_words`` words from index ``first_word`` in each text."""
        first_word = self.offsets[text_indices] + first_word
        text_starts = self.origins[text_indices]
        return (
            self.starts[first_word] - text_starts,
            self.ends[first_word + num_words - 1] - text_starts,
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles and their per-text offsets.

        A text shorter than ``width`` words produces a single shingle, and a text with no words produces none.
        """
        word_counts = self.counts
        shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
        starts = concat_ranges(self.offsets[:-1], shingle_counts)
        ends = starts + np.repeat(np.minimum(word_counts, width), shingle_counts)
        return hash_ranges(self.hashes, starts, ends), sizes_to_offsets(shingle_counts)
