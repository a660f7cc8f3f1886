"""Binary storage for token ids, with each document compressed separately using a shared dictionary.

Short documents compress poorly in isolation, so a shared zstandard dictionary is trained on
serialized id arrays. Any document can then be read without decompressing the others.

A store is a directory with three parts, all committed by Spark so retries leave no partial output:

``dictionary/``
    One Parquet row with the compression dictionary and the token id dtype.
``shards/``
    Binary files that cover ascending ranges of ``doc_id``. Each is a valid zstandard stream: one
    frame per document, then a skippable frame with the offset index, the SHA-256 of the dictionary
    and the number of documents, then an empty skippable frame.
``catalog/``
    One Parquet row per shard with its ``doc_id`` range and starting token offset. Written last.
"""

import hashlib
import struct
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlecast import files
from spindlecast.llm.arrays import lengths_to_offsets
from spindlecast.llm.frames import bounded_sample, select_texts, workbench
from spindlecast.llm.tokenizing import DocumentTokenizer
from spindlecast.operators.joins import lookup_join
from spindlecast.operators.ordering import add_bucketed_running_totals
from spindlecast.workspace import materialize

_INDEX_ENTRY_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("offset", "<u8"), ("n_bytes", "<u4"), ("n_tokens", "<u4")]
)
_TRAILER_FORMAT = "<32sQ"
_SKIPPABLE_MAGIC = 0x184D2A50

# Maximum document size in bytes for dictionary training; larger documents do not benefit from one.
_SHORT_DOCUMENT_LIMIT = 4096

_TEXT_BYTES_PER_TASK = 32 * 2**20

# A shard id is the partition id followed by a per-partition counter of this many bits.
_SHARD_BITS = 32


def _build_skippable_frame(payload: bytes) -> bytes:
    return struct.pack("<II", _SKIPPABLE_MAGIC, len(payload)) + payload


# Spark's text writer appends a separator to each value. An empty frame keeps the stream valid.
_END_FRAME = _build_skippable_frame(b"")
_TAIL_BYTES = struct.calcsize(_TRAILER_FORMAT) + len(_END_FRAME)


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer: DocumentTokenizer,
    dictionary_bytes: int = 112_640,
    max_training_docs: int = 4_000,
    shard_bytes: int = 8 * 2**20,
) -> "TokenStore":
    """Tokenize each text in full and write the ids to a new store at ``path`` in ``doc_id`` order.

    The dictionary is trained on at most ``max_training_docs`` short documents and only affects
    file size. If the sample is too small to train on, it is used as a raw-content dictionary.

    A null or empty text is stored as just the end token, and a long text still takes one frame.
    Rows with duplicate ids are all stored, ordered by text. Rows with a null id are dropped, other
    columns are ignored, and empty input produces a valid, empty store.
    """
    spark = docs.sparkSession
    if files.list_names(spark, path):
        raise FileExistsError(f"{path} is not empty")
    texts = select_texts(docs).filter("doc_id IS NOT NULL")
    with workbench(spark):
        encode = tokenizer.for_tasks(spark)
        dictionary = _train_dictionary(
            texts, encode, dictionary_bytes, max_training_docs
        )
        header = pa.table({"dictionary": [dictionary], "dtype": [tokenizer.dtype]})
        spark.createDataFrame(header).write.parquet(f"{path}/dictionary")

        text_bytes = texts.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
        n_partitions = max(
            spark.sparkContext.defaultParallelism, text_bytes // _TEXT_BYTES_PER_TASK
        )
        sorted_texts = texts.repartitionByRange(
            n_partitions, "doc_id"
        ).sortWithinPartitions("doc_id", "text")
        pack = partial(_pack_shards, encode, tokenizer.dtype, dictionary, shard_bytes)
        shards = sorted_texts.mapInArrow(pack, "shard long, content binary")
        shards.select("shard", F.col("content").cast("string")).write.partitionBy(
            "shard"
        ).text(f"{path}/shards", compression="none", lineSep=_END_FRAME.decode())

        summaries = _read_shard_files(spark, path).mapInArrow(
            _summarize_shards,
            "shard long, first_id long, last_id long, n_docs long, n_tokens long",
        )
        bucketed = materialize(summaries).withColumn(
            "lot", F.shiftright("shard", _SHARD_BITS + 10)
        )
        catalog = add_bucketed_running_totals(bucketed, [], ["shard"], ["n_tokens"])
        catalog.withColumnRenamed("n_tokens_before", "start").write.parquet(
            f"{path}/catalog"
        )
    return TokenStore(spark, path)


class TokenStore:
    """Reader for a completed token store. Reads fail if a shard's dictionary does not match."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self.catalog = spark.read.parquet(f"{path}/catalog")
        dictionary, self._dtype = spark.read.parquet(f"{path}/dictionary").first()
        self.dictionary = bytes(dictionary)

    def read(self) -> DataFrame:
        """Read all documents as ``doc_id``, ``start`` (token offset), ``n_tokens`` and ``ids``.

        ``ids`` are packed as little-endian unsigned 32-bit integers.
        """
        shards = _read_shard_files(self._spark, self._path)
        return lookup_join(
            shards, self.catalog.select("shard", "start"), ["shard"], "inner"
        ).mapInArrow(
            partial(_unpack_shards, self.dictionary, self._dtype),
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def fetch(self, doc_id: int) -> np.ndarray:
        """Return one document's token ids, reading only its shard's index and its own frame."""
        matching_shards = self.catalog.filter(
            F.lit(doc_id).between(F.col("first_id"), F.col("last_id"))
        )
        if (shard_id := matching_shards.agg(F.min("shard")).first()[0]) is None:
            raise KeyError(doc_id)
        shard_dir = f"{self._path}/shards/shard={shard_id}"
        (filename,) = (
            n for n in files.list_names(self._spark, shard_dir) if n.startswith("part-")
        )
        read_range = partial(files.read_bytes, self._spark, f"{shard_dir}/{filename}")
        _, n_docs = struct.unpack_from(
            _TRAILER_FORMAT, read_range(-_TAIL_BYTES, _TAIL_BYTES)
        )
        footer_bytes = n_docs * _INDEX_ENTRY_DTYPE.itemsize + _TAIL_BYTES
        index = _index(read_range(-footer_bytes, footer_bytes), self.dictionary)
        entry = index[np.searchsorted(index["doc_id"], doc_id)]
        if entry["doc_id"] != doc_id:
            raise KeyError(doc_id)
        frame = read_range(int(entry["offset"]), int(entry["n_bytes"]))
        return np.frombuffer(
            _create_decompressor(self.dictionary).decompress(frame), self._dtype
        )


def _train_dictionary(
    texts: DataFrame, encode: Callable, size: int, max_docs: int
) -> bytes:
    def train(sample: pa.Table) -> pa.Table:
        encoded_docs = sorted(encode(sample["text"].combine_chunks()).to_pylist())
        content = b"".join(encoded_docs)
        if len(content) > 2 * size and len(encoded_docs) > 100:
            content = zstandard.train_dictionary(
                size, encoded_docs, k=256, d=6
            ).as_bytes()
        return pa.table({"dictionary": [content[-size:]]})

    short_texts = texts.filter(F.octet_length("text") <= _SHORT_DOCUMENT_LIMIT)
    sample = materialize(bounded_sample(short_texts, max_docs, "doc_id"))
    dictionary_row = sample.groupBy().applyInArrow(train, "dictionary binary").first()
    return bytes(dictionary_row[0]) if dictionary_row else b""


def _pack_shards(
    encode: Callable,
    dtype: str,
    dictionary: bytes,
    limit: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    compressor = zstandard.ZstdCompressor(
        dict_data=zstd_dict, write_checksum=True, write_dict_id=False
    )
    bytes_per_token = np.dtype(dtype).itemsize
    digest = hashlib.sha256(dictionary).digest()
    shard_id, content, entries = (
        TaskContext.get().partitionId() << _SHARD_BITS,
        bytearray(),
        [],
    )

    def finalize_shard() -> pa.RecordBatch:
        footer = np.array(entries, _INDEX_ENTRY_DTYPE).tobytes() + struct.pack(
            _TRAILER_FORMAT, digest, len(entries)
        )
        return pa.record_batch(
            {
                "shard": [shard_id],
                "content": [bytes(content + _build_skippable_frame(footer))],
            }
        )

    for batch in batches:
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), encode(batch["text"]).to_pylist()
        ):
            frame = compressor.compress(ids)
            entries.append(
                (doc_id, len(content), len(frame), len(ids) // bytes_per_token)
            )
            content += frame
            if len(content) >= limit:
                yield finalize_shard()
                shard_id, content, entries = shard_id + 1, bytearray(), []
    if entries:
        yield finalize_shard()


def _read_shard_files(spark: SparkSession, path: str) -> DataFrame:
    shard_files = spark.read.load(
        f"{path}/shards", "binaryFile", recursiveFileLookup=True
    )
    shard_id = F.regexp_extract("path", r"/shard=(\d+)/[^/]*$", 1).cast("long")
    return shard_files.select(shard_id.alias("shard"), "content")


def _index(shard_tail: bytes, dictionary: bytes | None = None) -> np.ndarray:
    """Parse the offset index from a shard's footer, verifying the ``dictionary`` hash if given."""
    digest, n_docs = struct.unpack_from(
        _TRAILER_FORMAT, shard_tail, len(shard_tail) - _TAIL_BYTES
    )
    if dictionary is not None and digest != hashlib.sha256(dictionary).digest():
        raise ValueError("this shard was compressed with another dictionary")
    return np.frombuffer(
        shard_tail[-_TAIL_BYTES - n_docs * _INDEX_ENTRY_DTYPE.itemsize : -_TAIL_BYTES],
        _INDEX_ENTRY_DTYPE,
    )


def _create_decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    return zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary)
    )


def _summarize_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard_id, content in zip(batch["shard"].to_pylist(), batch["content"]):
            index = _index(content.as_py())
            yield pa.record_batch(
                {
                    "shard": [shard_id],
                    "first_id": [int(index["doc_id"][0])],
                    "last_id": [int(index["doc_id"][-1])],
                    "n_docs": [len(index)],
                    "n_tokens": [int(index["n_tokens"].sum())],
                }
            )


def _unpack_shards(
    dictionary: bytes, dtype: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    decompress = _create_decompressor(dictionary).decompress
    for batch in batches:
        for start, content in zip(
            batch["start"].to_pylist(), batch["content"].to_pylist()
        ):
            index = _index(content, dictionary)
            offsets_mib = index["offset"] >> 20
            for entries in np.split(index, np.flatnonzero(np.diff(offsets_mib)) + 1):
                frames = (
                    content[offset : offset + size]
                    for _, offset, size, _ in entries.tolist()
                )
                ids = [
                    np.frombuffer(decompress(frame), dtype).astype("<u4")
                    for frame in frames
                ]
                token_offsets = start + lengths_to_offsets([len(row) for row in ids])
                start = token_offsets[-1]
                yield pa.record_batch(
                    {
                        "doc_id": entries["doc_id"].copy(),
                        "start": token_offsets[:-1],
                        "n_tokens": np.diff(token_offsets),
                        "ids": [row.tobytes() for row in ids],
                    }
                )
