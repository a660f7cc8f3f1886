"""Load a Hugging Face ``tokenizers`` file and run the tokenizer inside Spark tasks."""

import os
import re
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from spindlecast.llm.arrays import lengths_to_offsets, to_binary
from spindlecast.llm.chunks import LETTERS, ChunkCache
from spindlecast.workspace import broadcast_value

_PLAIN_WORD_PATTERN = re.compile(f" ?[{LETTERS}]+")

# Covers every letter and chunk boundary type, in contexts where tokenizers often merge across one.
_PROBE_TEXT = f"It's a  b.c,d\n\ne.\n f ,g \t é. 12 of the U.S.'s  x\n  y ...z.\nmixedCase {LETTERS}  "


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to TOKENIZER_DIR."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


class DocumentTokenizer:
    """Encodes full texts as token ids, appending ``end_id`` to each as the only special token.

    Ids are packed as ``dtype``: little-endian uint16 if they all fit, otherwise uint32.
    The tokenizer file is read once, on the driver.

    Chunked encoding (``by_chunks``) is about ten times as fast as encoding whole texts, and is
    correct for tokenizers that split text into runs of letters, digits, symbols and whitespace. By
    default it is enabled if both modes produce the same ids for a probe text.
    """

    def __init__(self, path: str, end_id: int, by_chunks: bool | None = None):
        self._definition = Path(path).read_text(encoding="utf-8")
        encoder = _CachingEncoder(self._definition, end_id)
        self.end_id, self.dtype = end_id, encoder.dtype
        self.by_chunks = encoder.passes_probe() if by_chunks is None else by_chunks

    def for_tasks(self, spark: SparkSession) -> Callable[[pa.Array], pa.BinaryArray]:
        """Broadcast the tokenizer and return a function that encodes text batches as packed ids."""
        broadcast = broadcast_value(spark, {"definition": self._definition})
        end_id, by_chunks = self.end_id, self.by_chunks

        def encode(texts: pa.Array) -> pa.BinaryArray:
            # Workers reuse the broadcast value across tasks, so an encoder cached in it persists.
            worker_state = broadcast.value
            if "encoder" not in worker_state:
                worker_state["encoder"] = _CachingEncoder(
                    worker_state["definition"], end_id
                )
            return worker_state["encoder"].encode(texts, by_chunks)

        return encode


class _CachingEncoder:
    """A loaded tokenizer with a cache of previously encoded chunks."""

    def __init__(self, definition: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.dtype = (
            "<u2"
            if max(end_id, *self._tokenizer.get_vocab().values()) < 2**16
            else "<u4"
        )
        self._end = np.array(end_id, self.dtype).tobytes()
        self._memory, self._model = ChunkCache(), self._tokenizer.model
        self._spelling = {
            ord(letter): self._as_model_sees(letter) for letter in LETTERS
        }
        self._spelling[ord(" ")] = self._as_model_sees(" a").removesuffix("a")

    def passes_probe(self) -> bool:
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = pa.array([" a ".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT])])
        return self.encode(probe, by_chunks=True) == self.encode(probe, by_chunks=False)

    def encode(self, texts: pa.Array, by_chunks: bool) -> pa.BinaryArray:
        if by_chunks:
            ids = self._memory.encode(
                texts, lambda uncached: self._packed(self._chunk_ids, uncached)
            )
        else:
            ids = self._packed(self._text_ids, texts.cast(pa.binary()))
        return pc.binary_join_element_wise(ids, self._end, b"")

    def _packed(
        self, encode_fn: Callable[[str], list[int]], texts: pa.Array
    ) -> pa.BinaryArray:
        rows = [encode_fn(text.decode(errors="replace")) for text in texts.to_pylist()]
        ids = np.fromiter(chain.from_iterable(rows), self.dtype)
        return to_binary(ids, lengths_to_offsets([len(row) for row in rows]))

    def _text_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _chunk_ids(self, chunk: str) -> list[int]:
        """Encode a chunk. Plain words skip pre-tokenization, which accounts for most of the cost."""
        if not _PLAIN_WORD_PATTERN.fullmatch(chunk):
            return self._text_ids(chunk)
        return [
            token.id for token in self._model.tokenize(chunk.translate(self._spelling))
        ]

    def _as_model_sees(self, text: str) -> str:
        if normalizer := self._tokenizer.normalizer:
            text = normalizer.normalize_str(text)
        if pre_tokenizer := self._tokenizer.pre_tokenizer:
            text = "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(text))
        return text
