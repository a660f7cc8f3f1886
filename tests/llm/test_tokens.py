import random
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from spindlecast.llm.bpe import SPLIT_PATTERN, decode_corpus, encode_corpus, read_ranks
from spindlecast.llm.chunks import ChunkCache, split_chunks
from spindlecast.llm.merge_replay import build_merge_table, replay_merges
from spindlecast.llm.mixture import MixtureSchedule
from spindlecast.llm.packing import assemble_sequences, pack_mixture
from spindlecast.llm.token_store import write_token_store
from spindlecast.llm.tokenizing import (
    DocumentTokenizer,
    _CachingEncoder,
    resolve_tokenizer_path,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose

BYTE_BPE_FILE = "byte_bpe_50k.json"
WORD_BPE_FILE = "word_bpe_49k.json"
TIKTOKEN_FILE = "byte_bpe_multi_50k.tiktoken"


@cache
def library(name: str):
    """Return a reference encoder that tokenizes a whole text with the tokenizer's own library."""
    if name.endswith(".json"):
        tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
        return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
    ranks = read_ranks(resolve_tokenizer_path(name))
    encoding = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@cache
def chunk_encoder(name: str) -> _CachingEncoder:
    return _CachingEncoder(Path(resolve_tokenizer_path(name)).read_text(), end_id=0)


def unpack(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def mixed_rows() -> list[tuple]:
    """Return document rows with varied text lengths, skewed source sizes and unsorted IDs."""
    rng = random.Random(7)
    texts = [
        *EDGE_CASE_TEXTS,
        prose(rng, 20_000),
        *(prose(rng, rng.randint(1, 120)) for _ in range(400)),
    ]
    sources = rng.choices(
        ["web", "books", "code", "tiny", None], [60, 25, 10, 1, 4], k=len(texts)
    )
    return list(zip(rng.sample(range(-500, 2**40, 2**28), len(texts)), texts, sources))


@settings(deadline=None, max_examples=1000)
@given(st.text("aBs't  \n\t.,!1éÉß×\u0301\u00a0\u2003\x1cΣ語", max_size=30))
def test_chunked_tokenization_matches_whole_text_tokenization(text):
    chunks = [chunk.decode() for chunk in split_chunks(pa.array([text]))[0].to_pylist()]
    for encode in map(library, (BYTE_BPE_FILE, WORD_BPE_FILE, TIKTOKEN_FILE)):
        assert sum(map(encode, chunks), []) == encode(text)
    for name in (BYTE_BPE_FILE, WORD_BPE_FILE):
        first, second = (
            chunk_encoder(name)
            .encode(pa.array([text, text]), by_chunks=True)
            .to_pylist()
        )
        assert first == second == np.array([*library(name)(text), 0], "<u2").tobytes()


def test_cache_eviction_does_not_change_results():
    rng = random.Random(8)
    chunk_cache = ChunkCache(most_bytes=500)
    for _ in range(5):
        texts = [prose(rng, 200), "", prose(rng, 50)]
        assert (
            chunk_cache.encode(pa.array(texts), lambda x: x).cast("string").to_pylist()
            == texts
        )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("abc", min_size=2, max_size=4), unique=True, max_size=25),
    st.lists(st.text("abc", min_size=5, max_size=30), max_size=5),
)
def test_merge_replay_matches_naive_bpe_for_any_rank_order(merges, words):
    tokens = [bytes([byte]) for byte in range(256)] + [
        merge.encode() for merge in merges
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}

    def encode_naive(word: str) -> list[int]:
        parts = [letter.encode() for letter in word]
        while pairs := [
            (ranks[a + b], i)
            for i, (a, b) in enumerate(zip(parts, parts[1:]))
            if a + b in ranks
        ]:
            rank, i = min(pairs)
            parts[i : i + 2] = [tokens[rank]]
        return [ranks[part] for part in parts]

    replayed = replay_merges(pa.array(words, pa.string()), build_merge_table(ranks))
    assert list(map(unpack, replayed.to_pylist())) == list(map(encode_naive, words))


@pytest.mark.parametrize("shared_words", [0, 400_000])
def test_bpe_matches_tiktoken_and_round_trips(spark, configure, shared_words):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 60)
    rows, ranks = mixed_rows(), read_ranks(resolve_tokenizer_path(TIKTOKEN_FILE))
    rows += [rows[-1], (None, "no id", "web")]
    actual = decode_corpus(
        encode_corpus(documents(spark, rows), ranks, shared_words), ranks
    ).collect()
    assert [(row.doc_id, unpack(row.ids), row.decoded.decode()) for row in actual] == [
        (doc_id, library(TIKTOKEN_FILE)(text), text or "") for doc_id, text, _ in rows
    ]
    assert all(4 * row.n_tokens == len(row.ids) for row in actual)


def test_bpe_handles_empty_input_and_null_ids_and_rejects_unknown_ids(spark):
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"ab": 300}
    assert (
        decode_corpus(encode_corpus(documents(spark, []), ranks), ranks).collect() == []
    )
    assert (
        decode_corpus(spark.sql("SELECT binary(NULL) AS ids"), ranks).first().decoded
        == b""
    )
    with pytest.raises(Exception, match="not in the vocabulary"):
        decode_corpus(spark.sql("SELECT x'01010000' AS ids"), ranks).collect()


def test_token_store_round_trips_documents_in_order(spark, tmp_path):
    rows = mixed_rows()
    rows += [rows[20], (rows[21][0], "zz the same id", None)]
    docs_df = documents(spark, [*rows, (None, "no id")])
    tokenizer = DocumentTokenizer(resolve_tokenizer_path(BYTE_BPE_FILE), end_id=0)
    assert tokenizer.by_chunks
    store = write_token_store(
        docs_df, str(tmp_path), tokenizer, 8192, 300, shard_bytes=5_000
    )

    expected, start = [], 0
    for doc_id, text in sorted((doc_id, text or "") for doc_id, text, _ in rows):
        ids = [*library(BYTE_BPE_FILE)(text), 0]
        expected.append((doc_id, start, len(ids), ids))
        start += len(ids)
    assert (
        sorted((*row[:3], unpack(row.ids)) for row in store.read().collect())
        == expected
    )
    for doc_id, text, _ in rows[:10:3]:
        assert store.fetch(doc_id).tolist() == [*library(BYTE_BPE_FILE)(text), 0]
    with pytest.raises(KeyError):
        store.fetch(expected[5][0] + 1)
    with pytest.raises(FileExistsError):
        write_token_store(docs_df, str(tmp_path), tokenizer)

    shards = sorted(
        tmp_path.glob("shards/*/part-*"), key=lambda path: int(path.parent.name[6:])
    )
    stream = b"".join(map(Path.read_bytes, shards))
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(store.dictionary)
    )
    decompressed = decompressor.stream_reader(stream, read_across_frames=True).read()
    assert np.frombuffer(decompressed, "<u2").tolist() == sum(
        (row[3] for row in expected), []
    )
    size_without_dict = sum(
        len(zstandard.compress(np.array(row[3], "<u2"))) for row in expected
    )
    assert len(shards) > 8 and len(stream) < size_without_dict

    store.dictionary = store.dictionary[:-1]
    with pytest.raises(ValueError, match="another dictionary"):
        store.fetch(rows[0][0])


@pytest.mark.parametrize("rows", [[], [(3, None)]])
def test_token_store_works_without_dictionary_training_data(spark, tmp_path, rows):
    tokenizer = DocumentTokenizer(resolve_tokenizer_path(BYTE_BPE_FILE), end_id=70_000)
    actual = (
        write_token_store(documents(spark, rows), str(tmp_path), tokenizer)
        .read()
        .collect()
    )
    assert [(row.doc_id, unpack(row.ids)) for row in actual] == [(3, [70_000])] * len(
        rows
    )


def test_context_dependent_tokenizer_encodes_whole_texts(spark, tmp_path):
    reference = Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE_FILE))
    reference.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    reference.save(str(tmp_path / "other.json"))
    tokenizer = DocumentTokenizer(str(tmp_path / "other.json"), end_id=0)
    (segment,) = pack_mixture(
        documents(spark, [(1, "One, two. Three")]), tokenizer
    ).collect()
    assert unpack(segment.ids) == [*reference.encode("One, two. Three").ids, 0]


@settings(deadline=None)
@given(st.lists(st.integers(0, 300), min_size=1, max_size=6), st.integers(1, 40))
def test_mixture_schedule_matches_serial_deficit_round_robin(totals, window):
    deficits, stream = [Fraction(0)] * len(totals), []
    while capacity := min(window, sum(totals) - len(stream)):
        for queue in np.flatnonzero(totals):
            deficits[queue] += Fraction(capacity * totals[queue], sum(totals[queue:]))
            n_tokens, deficits[queue] = divmod(deficits[queue], 1)
            stream += [queue] * n_tokens
            capacity -= n_tokens
    schedule = MixtureSchedule(totals, totals, window)
    for queue, total in enumerate(totals):
        segments = [
            *schedule.place(queue, 0, total // 3),
            *schedule.place(queue, total // 3, total),
        ]
        positions = [
            position + n for _, length, position in segments for n in range(length)
        ]
        assert positions == [
            position for position, source in enumerate(stream) if source == queue
        ]


@pytest.mark.parametrize("shares", [{}, {"code": 0.5, "books": 0.25}])
def test_packing_fills_windows_with_target_source_proportions(spark, request, shares):
    if shares:
        request.getfixturevalue("crowded")
    rows = mixed_rows() + [(n, "one of many", "web") for n in range(1, 2000)]
    tokenizer = DocumentTokenizer(resolve_tokenizer_path(WORD_BPE_FILE), end_id=2)
    assert tokenizer.by_chunks
    packed_df = pack_mixture(
        documents(spark, rows), tokenizer, 512, shares, most_queues=3
    )
    expected = {doc_id: [*library(WORD_BPE_FILE)(text), 2] for doc_id, text, _ in rows}

    segments = packed_df.collect()
    rebuilt = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment.start):
        assert (
            segment.start == len(rebuilt[segment.doc_id])
            and 4 * segment.length == len(segment.ids) > 0
        )
        assert segment.doc_tokens == len(expected[segment.doc_id])
        rebuilt[segment.doc_id] += unpack(segment.ids)
    assert rebuilt == expected

    sequences = defaultdict(list)
    source_counts = defaultdict(Counter)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == len(sequences[segment.sequence_id])
        sequences[segment.sequence_id] += unpack(segment.ids)
        source_counts[segment.sequence_id][segment.source] += segment.length
    totals = sum(source_counts.values(), Counter())
    n_full, remainder = divmod(totals.total(), 512)
    assert [len(sequences[i]) for i in range(len(sequences))] == [512] * n_full + [
        remainder
    ]
    targets = shares or {
        name: totals[name] / totals.total() for name in ("web", "books", "code")
    }
    n_on_target = (
        int(min(totals[name] / share for name, share in targets.items())) // 512
    )
    assert n_on_target > 20
    for name, share in targets.items():
        assert all(
            abs(source_counts[i][name] - 512 * share) < 3 for i in range(n_on_target)
        )
        assert (
            abs(
                sum(source_counts[i][name] for i in range(n_on_target))
                - 512 * share * n_on_target
            )
            < 3
        )

    assembled = assemble_sequences(packed_df, pad_id=9, window=512).collect()
    padded = {
        sequence_id: (ids + [9] * 512)[:512] for sequence_id, ids in sequences.items()
    }
    assert {row.sequence_id: unpack(row.ids) for row in assembled} == padded


def test_packing_handles_duplicates_null_ids_and_empty_input(spark):
    tokenizer = DocumentTokenizer(resolve_tokenizer_path(WORD_BPE_FILE), end_id=2)
    docs_df = documents(spark, [(1, "a b", None), (1, "a b", None), (None, "c", None)])
    (sequence,) = assemble_sequences(
        pack_mixture(docs_df, tokenizer), pad_id=9
    ).collect()
    assert Counter(sequence.doc_ids) == {1: 2, None: 1}
    assert sequence.n_tokens == len(unpack(sequence.ids)) == 8
    assert pack_mixture(docs_df.limit(0), tokenizer).collect() == []
