"""Byte-level BPE tokenization of a corpus using merge replay. Token ids match ``tiktoken``.

Spark counts the distinct words in the corpus, and the most frequent ones are encoded once into a
size-bounded lookup table that is broadcast. Each task encodes the remaining rare words in its own
partition, so every word is encoded without shuffling any document text.
"""

import base64
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindlecast.llm.arrays import (
    from_binary,
    concat_binary_rows,
    lengths_to_offsets,
    to_binary,
)
from spindlecast.llm.chunks import ChunkCache, split_chunks
from spindlecast.llm.frames import limit_arrow_batch_size, select_texts, workbench
from spindlecast.llm.merge_replay import build_merge_table, replay_merges
from spindlecast.workspace import broadcast_value, materialize

# Pre-tokenization pattern used to build the public rank files. Each match is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Longer words are excluded from the broadcast table to bound its size.
_MAX_SHARED_WORD_LENGTH = 32


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file, where each line holds a base64 token and its rank (token id)."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode_corpus(
    docs: DataFrame, ranks: Mapping[bytes, int], max_broadcast_words: int = 400_000
) -> DataFrame:
    """Tokenize each full text without special tokens into ``doc_id``, ``n_tokens`` and ``ids``.

    ``ids`` are packed as little-endian unsigned 32-bit integers. ``max_broadcast_words`` limits
    the size of the broadcast lookup table and does not affect the result.

    Returns one row per input row, including duplicates and rows with a null id. Null or empty text
    produces no token ids. Other columns are ignored, and empty input produces empty output.
    """
    spark = docs.sparkSession
    texts = select_texts(docs)
    vocabulary = broadcast_value(
        spark, {**build_merge_table(ranks), "tokens": _tokens_by_id(ranks)}
    )

    def encode_common_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if chunks := [batch["chunk"] for batch in batches]:
            chunks = pa.concat_arrays(chunks)
            yield pa.record_batch(
                {"chunk": chunks, "ids": _encode_chunks(vocabulary, chunks)}
            )

    with workbench(spark):
        common_chunks = _find_common_chunks(texts, max_broadcast_words)
        lookup = common_chunks.mapInArrow(
            encode_common_chunks, "chunk binary, ids binary"
        ).toArrow()
    broadcast_lookup = broadcast_value(spark, lookup.combine_chunks())

    def encode_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = ChunkCache(broadcast_lookup.value)
        for batch in batches:
            ids = cache.encode(batch["text"], partial(_encode_chunks, vocabulary))
            n_tokens = pc.binary_length(ids).to_numpy().astype(np.int64) // 4
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_tokens": n_tokens, "ids": ids}
            )

    return texts.mapInArrow(encode_texts, "doc_id long, n_tokens long, ids binary")


def decode_corpus(encoded: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode the packed ``ids`` to bytes, adding or replacing the ``decoded`` column.

    Null ids decode to empty bytes. An out-of-vocabulary id raises an error.
    """
    limit_arrow_batch_size(encoded.sparkSession)
    vocabulary = broadcast_value(encoded.sparkSession, _tokens_by_id(ranks))

    @F.arrow_udf("binary")
    def decode(packed_ids: pa.Array) -> pa.Array:
        ids, offsets = from_binary(packed_ids, "<u4")
        tokens = vocabulary.value.take(ids)
        if tokens.null_count:
            raise ValueError("an id is not in the vocabulary")
        return concat_binary_rows(tokens, offsets)

    return encoded.withColumn("decoded", decode("ids"))


def _tokens_by_id(ranks: Mapping[bytes, int]) -> pa.Array:
    tokens = {rank: token for token, rank in ranks.items()}
    return pa.array(map(tokens.get, range(max(tokens) + 1)), pa.binary())


def _find_common_chunks(texts: DataFrame, max_chunks: int) -> DataFrame:
    """Return up to ``max_chunks`` chunks that occur in the most batches, and in at least two."""

    def extract_distinct_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"chunk": split_chunks(batch["text"])[0].unique()})

    chunks = texts.select("text").mapInArrow(extract_distinct_chunks, "chunk binary")
    counts = (
        chunks.filter(F.length("chunk") <= _MAX_SHARED_WORD_LENGTH)
        .groupBy("chunk")
        .count()
    )
    tier = F.floor(8 * F.log2("count")).alias("tier")
    chunk_tiers = materialize(counts.filter("count > 1").select("chunk", tier))
    sizes = dict(sorted(chunk_tiers.groupBy("tier").count().collect(), reverse=True))
    top_tiers = [
        tier
        for tier, total in zip(sizes, accumulate(sizes.values()))
        if total <= max_chunks
    ]
    n_partitions = texts.sparkSession.sparkContext.defaultParallelism
    return (
        chunk_tiers.filter(F.col("tier").isin(top_tiers))
        .select("chunk")
        .repartition(n_partitions)
    )


def _encode_chunks(vocabulary: Broadcast, chunks: pa.Array) -> pa.BinaryArray:
    pretokenize = regex.compile(SPLIT_PATTERN).findall
    matches = [
        pretokenize(chunk.decode(errors="surrogateescape"))
        for chunk in chunks.to_pylist()
    ]
    words = [
        word.encode(errors="surrogateescape") for word in chain.from_iterable(matches)
    ]
    words = pa.array(words, pa.binary()).dictionary_encode()
    merged_ids = replay_merges(words.dictionary, vocabulary.value)
    # A word in the vocabulary maps directly to its token, even if no merge sequence produces it.
    token_ids = pc.index_in(words.dictionary, vocabulary.value["tokens"])
    direct_ids = to_binary(
        token_ids.fill_null(0).to_numpy().astype("<u4"), np.arange(len(token_ids) + 1)
    )
    ids = pc.if_else(token_ids.is_valid(), direct_ids, merged_ids)
    return concat_binary_rows(
        ids.take(words.indices),
        lengths_to_offsets([len(chunk_words) for chunk_words in matches]),
    )
