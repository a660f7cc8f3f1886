"""Tokenization of text batches into words and word shingles, represented as 64-bit hashes."""

from string import ascii_letters, digits, whitespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from spindlecast.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from spindlecast.numerics.arrays import splitmix64

_SPACE = ord(" ")
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15

# Byte translation tables that lowercase A-Z and map word delimiters to a space.
NON_WHITESPACE = bytes(
    _SPACE if chr(b) in whitespace else b for b in range(256)
).lower()
ALPHANUMERIC = bytes(
    b if b > 127 or chr(b) in ascii_letters + digits else _SPACE for b in range(256)
).lower()

# Masks that keep the first 0 to 8 bytes of a little-endian integer.
PREFIX_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """All words in a batch. The words of text ``i`` span ``offsets[i]`` to ``offsets[i + 1]``."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray  # byte offsets relative to the start of the word's text
    stops: np.ndarray
    heads: np.ndarray  # first eight bytes of each word


def split_words(texts: pa.Array, translation_table: bytes = NON_WHITESPACE) -> Words:
    """Split texts into words and hash them, without truncation. A null text has no words."""
    data, byte_offsets = from_binary(texts)
    normalized = data.tobytes().translate(translation_table) + b" " * 8
    in_word = np.frombuffer(normalized, np.uint8, len(data) + 1) != _SPACE
    continues_word = in_word & np.roll(in_word, 1)
    continues_word[byte_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word)
    stops = np.flatnonzero(in_word[:-1] & ~continues_word[1:]) + 1
    lengths = stops - starts

    uint64_windows = np.ndarray(len(data) + 1, "<u8", normalized, strides=(1,))
    heads = uint64_windows[starts] & PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = splitmix64(heads) + lengths.view(np.uint64) * _HASH_MULTIPLIER
    long_words = np.flatnonzero(lengths > 8)
    chunk_counts = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, chunk_counts)
    chunk_offsets = 8 * concat_ranges(1, chunk_counts)
    tail_chunks = uint64_windows[starts[word_idx] + chunk_offsets]
    tail_chunks &= PREFIX_BYTE_MASKS[np.minimum(lengths[word_idx] - chunk_offsets, 8)]
    np.add.at(
        hashes,
        word_idx,
        splitmix64(splitmix64(tail_chunks) + chunk_offsets.view(np.uint64)),
    )

    offsets = np.searchsorted(starts, byte_offsets)
    text_starts = np.repeat(byte_offsets[:-1], np.diff(offsets))
    return Words(hashes, offsets, starts - text_starts, stops - text_starts, heads)


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``width``-word shingles in order, and per-text offsets into them.

    A text with at least one but fewer than ``width`` words produces one shingle of all its words.
    """
    word_counts = np.diff(words.offsets)
    padded_starts = words.offsets[:-1] + width * np.arange(len(word_counts))
    padded_length = len(words.hashes) + width * len(word_counts)
    padded = np.zeros(padded_length + width, np.uint64)
    padded[
        np.arange(len(words.hashes)) + width * offsets_to_row_indices(words.offsets)
    ] = words.hashes
    rolling_hashes = padded[:padded_length].copy()
    for step in range(1, width):
        rolling_hashes *= _HASH_MULTIPLIER
        rolling_hashes += padded[step : padded_length + step]
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    return splitmix64(
        rolling_hashes[concat_ranges(padded_starts, shingle_counts)]
    ), lengths_to_offsets(shingle_counts)
