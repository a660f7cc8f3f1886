"""Pack documents into training sequences that each follow the target source mixture.

Each source is a queue of documents in seeded random order. Spark computes each document's offset in
its queue with a prefix sum, splitting large sources into many buckets. A task then needs only the
few totals in the :class:`~spindlecast.llm.mixture.MixtureSchedule` to split its documents into
pieces and assign their output positions.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindlecast.llm.arrays import from_binary, lengths_to_offsets, to_binary
from spindlecast.llm.frames import select_texts, workbench
from spindlecast.llm.memory import releasing_memory
from spindlecast.llm.mixture import MixtureSchedule
from spindlecast.llm.tokenizing import DocumentTokenizer
from spindlecast.operators.joins import lookup_join
from spindlecast.operators.ordering import add_bucketed_running_totals

_DOCUMENTS_PER_BUCKET = 1_000

_PIECES_SCHEMA = (
    "doc_id long, source string, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, ids binary"
)


def pack_mixture(
    docs: DataFrame,
    tokenizer: DocumentTokenizer,
    window: int = 4096,
    shares: Mapping[str, float] | None = None,
    most_queues: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Tokenize and pack all documents into ``window``-token sequences; only the last may be short.

    ``shares`` sets a source's fraction of every sequence until that source is exhausted. Unlisted
    sources split the remainder in proportion to their size, so by default each sequence matches the
    corpus distribution. The ``most_queues`` largest unlisted sources each get their own queue, and
    the rest share one.

    Returns one row per piece: ``doc_id``, ``source``, ``start`` (token offset in the document),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (in the sequence), and ``ids``, packed
    as little-endian unsigned 32-bit integers.

    A null or empty text is encoded as just the end token, and a long text spans as many sequences
    as needed. Every row is packed, including duplicates and rows with a null id. Null sources go to
    the shared queue, and ties in source size are broken by name. Other columns are ignored, and
    empty input yields empty output.
    """
    shares = dict(shares or {})
    if (
        window < 1
        or min(shares.values(), default=1) <= 0
        or sum(shares.values()) > 1 + 1e-9
    ):
        raise ValueError(
            "window and shares must be positive, and shares add up to at most 1"
        )
    spark = docs.sparkSession
    id_bytes = np.dtype(tokenizer.dtype).itemsize
    texts = select_texts(docs, F.col("source").cast("string"))
    with workbench(spark) as save_result:
        schema = "doc_id long, source string, doc_tokens long, ids binary"
        encoded = texts.mapInArrow(
            partial(_encode_batches, tokenizer.for_tasks(spark), id_bytes), schema
        )
        sort_key = F.xxhash64(F.lit(seed), "doc_id", "source", "ids")
        numbered = encoded.withColumns(
            {"row_id": F.monotonically_increasing_id(), "draw": sort_key}
        )
        encoded = save_result(numbered, bulky=True)

    n_docs, n_tokens = encoded.agg(F.count("*"), F.sum("doc_tokens")).first()
    queue, mixture = _assign_queues(encoded, n_tokens or 0, shares, most_queues, window)
    bucket = F.pmod("draw", F.lit(max(1, math.ceil(n_docs / _DOCUMENTS_PER_BUCKET))))
    queued = encoded.select(
        "row_id", "draw", "doc_tokens", queue.alias("queue"), bucket.alias("lot")
    )
    offsets = add_bucketed_running_totals(
        queued, ["queue"], ["draw", "row_id"], ["doc_tokens"]
    )
    with_offsets = lookup_join(
        encoded, offsets.select("row_id", "queue", "doc_tokens_before"), ["row_id"]
    )
    return with_offsets.mapInArrow(
        partial(_split_into_pieces, mixture, tokenizer.dtype), _PIECES_SCHEMA
    )


def assemble_sequences(pieces: DataFrame, pad_id: int, window: int = 4096) -> DataFrame:
    """Concatenate :func:`pack_mixture` pieces into ``sequence_id``, ``n_tokens`` and ``ids``.

    A short sequence is padded to ``window``, unless its length is a power of two. ``doc_ids`` and
    ``offsets`` list each sequence's pieces and can be used to build attention masks.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
            "pieces"
        ),
    )
    pad_length = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        window - F.col("n_tokens")
    )
    padding = F.unhex(
        F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), pad_length.cast("int"))
    )
    token_ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.concat(token_ids, padding).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


@releasing_memory
def _encode_batches(
    encode: Callable, id_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = encode(batch["text"])
        sizes = pc.binary_length(ids).to_numpy().astype(np.int64) // id_bytes
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "source": batch["source"],
                "doc_tokens": sizes,
                "ids": ids,
            }
        )


def _assign_queues(
    encoded: DataFrame,
    n_tokens: int,
    shares: dict[str, float],
    most_queues: int,
    window: int,
) -> tuple[Column, MixtureSchedule]:
    """Return the queue index column and the mixture schedule.

    The queue with the highest weight comes last and absorbs rounding error.
    """
    sources = encoded.groupBy("source").agg(F.sum("doc_tokens").alias("n")).dropna()
    by_priority = sources.orderBy(
        ~F.col("source").isin(list(shares)), F.desc("n"), "source"
    )
    totals = dict(by_priority.limit(len(shares) + most_queues).collect())
    totals[None] = n_tokens - sum(totals.values())
    unlisted_tokens = sum(
        total for source, total in totals.items() if source not in shares
    )
    remainder = max(1 - sum(shares.values()), 1e-18)
    weights = {
        s: shares.get(s) or Fraction(remainder) * n / max(unlisted_tokens, 1)
        for s, n in totals.items()
    }
    order = sorted(totals, key=weights.get)
    position = F.array_position(F.lit(order).cast("array<string>"), F.col("source"))
    queue = F.when(position > 0, position - 1).otherwise(order.index(None))
    return queue, MixtureSchedule(
        [totals[s] for s in order], [weights[s] for s in order], window
    )


@releasing_memory
def _split_into_pieces(
    mixture: MixtureSchedule, dtype: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        queued = zip(
            *batch.select(["queue", "doc_tokens_before", "doc_tokens"])
            .to_pydict()
            .values()
        )
        pieces = [
            (row, start - queue_offset, length, position)
            for row, (queue, queue_offset, size) in enumerate(queued)
            for start, length, position in mixture.place(
                queue, queue_offset, queue_offset + size
            )
        ]
        row, start, length, position = (
            np.array(pieces, np.int64).reshape(-1, 4).T.copy()
        )
        ids = from_binary(batch["ids"], dtype)[0].astype("<u4")
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row),
                "source": batch["source"].take(row),
                "start": start,
                "length": length,
                "doc_tokens": batch["doc_tokens"].take(row),
                "sequence_id": position // mixture.window,
                "offset": position % mixture.window,
                "ids": to_binary(ids, lengths_to_offsets(length)),
            }
        )
