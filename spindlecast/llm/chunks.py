"""Chunk-level text encoding with a cache, so that repeated words are tokenized only once.

Tokenizers that split text into letters, digits, symbols and whitespace never merge across

- the boundary before a space that is followed by a non-whitespace character,
- the boundary between a Latin letter and a period, comma or newline, or
- the boundary after a single newline that follows a period or comma.

Texts are split at these boundaries, so the concatenated token ids of the chunks equal those of the
full text.
"""

from collections.abc import Callable
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spindlecast.llm.arrays import from_binary, concat_binary_rows, to_binary

# ASCII and Latin-1 letters. In UTF-8, the latter all have the lead byte 0xC3.
_ACCENTED = "".join(filter(str.isalpha, map(chr, range(0xC0, 0x100))))
LETTERS = ascii_letters + _ACCENTED

# UTF-8 lead bytes of non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

_VISIBLE, _LETTER, _ACCENTED_END, _MARK = (
    bytes(byte in members for byte in range(256))
    for members in (
        set(range(ord("!"), 256)).difference(_WHITESPACE_LEAD_BYTES),
        ascii_letters.encode(),
        _ACCENTED.encode()[1::2],
        b".,",
    )
)


def split_chunks(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split a batch of texts into a flat array of chunks and each text's offset into that array."""
    data, text_offsets = from_binary(texts)
    raw_bytes = data.tobytes()
    is_newline = data == ord("\n")
    is_visible, is_letter, is_accented_end, is_punct = (
        np.frombuffer(raw_bytes.translate(table), bool)
        for table in (_VISIBLE, _LETTER, _ACCENTED_END, _MARK)
    )
    is_letter = is_letter | (is_accented_end & np.roll(data == 0xC3, 1))
    boundaries = np.zeros(len(data) + 1, bool)
    boundaries[:-2] = (data[:-1] == ord(" ")) & is_visible[1:]
    boundaries[text_offsets - 1] = (
        False  # The lookahead must not cross into the next text.
    )
    boundaries[1:-1] |= is_letter[:-1] & (is_punct | is_newline)[1:]
    boundaries[2:-1] |= is_punct[:-2] & is_newline[1:-1] & is_visible[2:]
    boundaries[text_offsets] = True
    boundaries = np.flatnonzero(boundaries)
    return to_binary(data, boundaries), np.searchsorted(boundaries, text_offsets)


class ChunkCache:
    """Cache of packed token ids by chunk. Evicts its newest half when it exceeds ``most_bytes``.

    Frequent chunks are seen early, so they stay cached. Evicted chunks are re-encoded on demand.
    """

    def __init__(self, known: pa.Table | None = None, most_bytes: int = 24 * 2**20):
        empty = pa.array([], pa.binary())
        self._chunks = empty if known is None else known["chunk"].combine_chunks()
        self._ids = empty if known is None else known["ids"].combine_chunks()
        self._most_bytes = most_bytes

    def encode(
        self, texts: pa.Array, encode_fn: Callable[[pa.Array], pa.Array]
    ) -> pa.BinaryArray:
        """Return each text's packed token ids, calling ``encode_fn`` on distinct cache misses."""
        while (
            len(self._chunks) > 1
            and self._chunks.nbytes + self._ids.nbytes > self._most_bytes
        ):
            self._chunks, self._ids = (
                x[: len(x) // 2] for x in (self._chunks, self._ids)
            )
        chunks, offsets = split_chunks(texts)
        chunks = chunks.dictionary_encode()
        # Build the hash table on the batch, which has far fewer distinct chunks than the cache.
        batch_indices = pc.index_in(self._chunks, chunks.dictionary)
        cache_indices = np.full(len(chunks.dictionary), -1)
        cache_indices[batch_indices.drop_null()] = np.flatnonzero(
            batch_indices.is_valid()
        )
        misses = chunks.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(len(misses))
        ids = pa.concat_arrays([self._ids, encode_fn(misses)])
        self._chunks, self._ids = pa.concat_arrays([self._chunks, misses]), ids
        return concat_binary_rows(ids.take(cache_indices).take(chunks.indices), offsets)
