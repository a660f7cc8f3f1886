import random
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spindlecast.llm import passages
from spindlecast.llm.passages import (
    iter_cartesian_tree_levels,
    find_repeated_passages,
    remove_passages,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, split, random_words


def verbatim_repeats(
    texts: dict[int, str | None], length: int = 50
) -> set[tuple[int, int]]:
    """Return ``(doc_id, word index)`` for each word of an n-gram seen in an earlier document."""
    first_doc_by_ngram, repeated = {}, set()
    for doc_id, words in sorted(
        (doc_id, split(text)) for doc_id, text in texts.items()
    ):
        for start in range(len(words) - length + 1):
            if (
                first_doc_by_ngram.setdefault(
                    tuple(words[start : start + length]), doc_id
                )
                < doc_id
            ):
                repeated.update(
                    (doc_id, word_index) for word_index in range(start, start + length)
                )
    return repeated


def covered_words(texts: dict[int, str | None], spans: list) -> set[tuple[int, int]]:
    return {
        (span.doc_id, word_index)
        for span in spans
        for word_index, word in enumerate(
            re.finditer(rb"\S+", texts[span.doc_id].encode())
        )
        if span.start <= word.start() and word.end() <= span.stop
    }


def wrap_in_unique_words(rng: random.Random, passage: str) -> str:
    """Embed ``passage`` in random text, with a unique word on either side of it."""
    prefix, suffix = (prose(rng, rng.randint(0, 150)) for _ in range(2))
    return f"{prefix} {rng.random()} {passage} {rng.random()} {suffix}"


@pytest.mark.parametrize("limits", ["configure", "crowded"])
def test_verbatim_repeats_match_brute_force(spark, request, limits):
    request.getfixturevalue(limits)
    rng = random.Random(3)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    for _ in range(6):
        # Earlier texts contain every shingle of this passage, so its min-hashes occur there first.
        passage_words = random_words(rng, 55)
        texts += [
            wrap_in_unique_words(rng, " ".join(passage_words[i : i + 9]))
            for i in range(0, 51, 5)
        ]
        texts += [wrap_in_unique_words(rng, " ".join(passage_words)) for _ in range(2)]
    for length, num_copies in [(49, 3), (50, 3), (51, 2), (80, 60), (3000, 2)]:
        passage = prose(rng, length)
        texts += [wrap_in_unique_words(rng, passage) for _ in range(num_copies)]
    self_repeat = prose(rng, 70)
    texts += [
        f"{self_repeat} {self_repeat}",
        "la " * 400,
        wrap_in_unique_words(rng, "LA " * 60),
        *[prose(rng, 20_000)] * 2,
    ]
    texts = dict(enumerate(texts))
    docs = documents(
        spark, [*texts.items(), *list(texts.items())[::5], (None, self_repeat)]
    )
    spans = find_repeated_passages(docs).collect()
    assert covered_words(texts, spans) == verbatim_repeats(texts)
    assert all(
        span.source_doc_id < span.doc_id and span.similarity >= 0.8 for span in spans
    )


def test_finds_lightly_edited_but_not_heavily_edited_passages(spark):
    rng, rows = random.Random(4), []
    for doc_id in range(60):
        passage = random_words(rng, 130)
        edited = list(passage)
        for i in (85, 42) if doc_id < 40 else range(120, 0, -12):
            edited[i : i + 1] = rng.choice([[], ["changed"], ["added", edited[i]]])
        rows += [
            (doc_id, wrap_in_unique_words(rng, " ".join(passage))),
            (100 + doc_id, wrap_in_unique_words(rng, " ".join(edited))),
        ]
    spans = find_repeated_passages(documents(spark, rows)).collect()
    assert {(s.source_doc_id, s.doc_id) for s in spans} == {
        (n, 100 + n) for n in range(40)
    }
    assert all(0.8 <= span.similarity < 1 for span in spans)


def test_finds_edited_passages_when_earlier_documents_contain_all_source_shingles(
    spark,
):
    rng = random.Random(6)
    texts = []
    expected_sources = {}
    for _ in range(6):
        passage = random_words(rng, 90)
        texts += [
            wrap_in_unique_words(rng, " ".join(passage[i : i + 9]))
            for i in range(0, 86, 5)
        ]
        texts.append(wrap_in_unique_words(rng, " ".join(passage)))
        expected_sources[len(texts)] = len(texts) - 1
        texts.append(
            wrap_in_unique_words(
                rng, " ".join([*passage[:45], "changed", *passage[46:]])
            )
        )
    spans = find_repeated_passages(documents(spark, enumerate(texts))).collect()
    assert {span.doc_id: span.source_doc_id for span in spans} == expected_sources
    for span in spans:
        assert b"changed" in texts[span.doc_id].encode()[span.start : span.stop]
        assert 0.8 <= span.similarity < 1


def make_near_duplicates(count: int) -> list[str]:
    """Generate edited copies of one text, with many spans just below the similarity threshold."""
    rng = random.Random(7)
    original = random_words(rng, 160)
    original[110:125] = original[20:35]
    return [
        " ".join(
            f"edit{rng.random()}" if rng.random() < 0.03 else word for word in original
        )
        for _ in range(count)
    ]


def test_candidate_pruning_preserves_coverage_without_verifying_all_pairs(monkeypatch):
    texts = make_near_duplicates(150)
    rule = passages._Rule(50, 5, 0.8, 5)
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    windows = [[] for _ in texts]
    for window in pa.Table.from_batches(
        passages._compact_windows(rule, [batch])
    ).to_pylist():
        fields = ("minhash", "centre", "start", "until", "stop")
        windows[window["doc_id"]].append({name: window[name] for name in fields})
    tile = passages._Tile(pa.table({"bytes": texts, "windows": windows}), rule)
    verify, calls = passages._similar_stretches, []
    monkeypatch.setattr(
        passages, "_similar_stretches", lambda *a: calls.append(1) or verify(*a)
    )

    def measure_coverage(spans: list | None) -> tuple[set, int]:
        calls.clear()
        rows = range(len(texts))
        matches = {
            (row, *p[:2])
            for row in rows
            for p in tile.passages(row, np.arange(row), spans)
        }
        return {
            (row, i) for row, start, stop in matches for i in range(start, stop)
        }, len(calls)

    (full_coverage, full_calls), (pruned_coverage, pruned_calls) = measure_coverage(
        None
    ), measure_coverage([])
    assert full_coverage and pruned_coverage == full_coverage
    assert pruned_calls < full_calls / 5


def test_tiling_near_duplicates_preserves_all_spans(spark, monkeypatch):
    docs = documents(spark, enumerate(make_near_duplicates(60)))
    untiled = find_repeated_passages(docs).select("doc_id", "start", "stop").collect()
    monkeypatch.setattr(passages, "_LOT_BYTES", 8_000)
    tiled = find_repeated_passages(docs).select("doc_id", "start", "stop").collect()
    assert untiled and sorted(tiled) == sorted(untiled)


def test_final_search_keeps_only_one_copy_of_texts_on_disk(spark, monkeypatch):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    search = passages._search_tiles
    existing_files = set(checkpoint_dir.rglob("*.parquet"))
    table_columns = {}

    def spy_search(tiles_df, rule, by_token):
        if by_token:
            new_files = set(checkpoint_dir.rglob("*.parquet")) - existing_files
            table_columns.update(
                {file.parent: pq.read_schema(file).names for file in new_files}
            )
        return search(tiles_df, rule, by_token)

    monkeypatch.setattr(passages, "_search_tiles", spy_search)
    assert find_repeated_passages(
        documents(spark, enumerate(make_near_duplicates(30)))
    ).count()
    large_columns = {"bytes", "excerpt", "token", "tokens"}
    assert [
        name
        for names in table_columns.values()
        for name in names
        if name in large_columns
    ] == ["bytes"]


def test_remove_passages_keeps_first_occurrence_and_remaining_text(spark):
    rng = random.Random(5)
    passage_a = prose(rng, 60)
    passage_b = prose(rng, 90)
    rows = [
        (1, f"{passage_a} mid {passage_b}"),
        (2, f"né {passage_b} ü {passage_a} ß"),
        (3, f" {passage_a}\n"),
        (4, None),
    ]
    rows += [(5, ""), (None, passage_a), (6, f"x {passage_a}"), (6, f"é é {passage_b}")]
    docs = documents(spark, rows)
    cleaned_df = remove_passages(docs, find_repeated_passages(docs))
    assert cleaned_df.schema.simpleString() == docs.schema.simpleString()
    expected = [rows[0], (2, "né  ü  ß"), *rows[3:]]
    assert sorted(
        ((r.doc_id, r.text) for r in cleaned_df.collect()), key=str
    ) == sorted(expected, key=str)


def test_passage_deduplication_handles_empty_input(spark):
    docs = documents(spark, [])
    assert remove_passages(docs, find_repeated_passages(docs)).collect() == []


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 9), max_size=30), max_size=4), st.integers(1, 8)
)
def test_each_long_subsequence_maps_to_one_window_with_its_min_hash(texts, min_length):
    hashes = np.array(sum(texts, []), np.uint64) << 32
    offsets = np.cumsum([0, *map(len, texts)])
    nodes = [
        node
        for level in iter_cartesian_tree_levels(hashes, offsets, min_length)
        for node in zip(*level)
    ]
    for doc_start, doc_end in zip(offsets, offsets[1:]):
        for start in range(doc_start, doc_end):
            for stop in range(start + min_length, doc_end + 1):
                (centre,) = (
                    c for left, c, right in nodes if left <= start <= c < stop <= right
                )
                assert hashes[centre] == hashes[start:stop].min()


def test_extracts_region_excerpts_without_a_shuffle(spark, capsys):
    windows = [(20, 24), (2, 9), (3, 5), (9, 12), (13, 15), (2, 4), (20, 24)]
    doc_windows_df = spark.createDataFrame(
        [(1, b"abcdefghijklmnopqrstuvwxyz", windows), (2, b"xyz", [(0, 3)])],
        "doc_id long, bytes binary, windows array<struct<start: int, stop: int>>",
    )
    excerpts = passages._extract_region_excerpts(doc_windows_df)
    assert sorted(excerpts.collect()) == [
        (1, 2, 12, b"cdefghijkl"),
        (1, 13, 15, b"no"),
        (1, 20, 24, b"uvwx"),
        (2, 0, 3, b"xyz"),
    ]
    excerpts.explain()
    assert "Exchange" not in capsys.readouterr().out
