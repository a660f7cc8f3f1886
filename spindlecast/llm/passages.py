"""Near-duplicate passage detection across documents using compact windows.

Each text is tokenized into word shingles. For a given hash function, the Cartesian tree of the
tokens has the minimum hash at its root and the tokens on either side in its subtrees. Every
subsequence that contains a node and stays within its subtree has that node's hash as its MinHash,
so one *compact window* represents all of them. Subtrees shorter than the minimum passage length
are pruned, leaving about one window per 23 words (Peng et al., "Near-Duplicate Sequence Search at
Scale", 2023).

1. Group windows by MinHash and match each to the earliest in its group. The number of matches is
   therefore linear, not quadratic, in the number of documents that contain a passage.
2. Use an interval join to find ranges where enough hash functions match the same earlier document.
3. Extract both ranges from their texts, align them, and verify their Jaccard similarity.
4. The earliest document in a group may contain only part of a passage, masking the true source.
   Where every hash function matches but nothing was verified, compare all windows with that
   MinHash by fingerprint. This guarantees that no exact duplicate is missed.
5. Near-duplicates can be masked too. Wherever enough hash functions match outside a verified
   passage, match the windows against the other documents with that MinHash and repeat steps 2 and
   3. Documents are compared in tiles of bounded size, so document pairs are never shuffled. A
   source is pruned only if its tokens prove that it cannot add a duplicated token.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from spindlecast.llm.arrays import (
    find,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    rank_in_run,
)
from spindlecast.llm.frames import select_texts, with_key_aggregates, workbench
from spindlecast.llm.memory import release_memory, releasing_memory
from spindlecast.llm.words import shingles, split_words
from spindlecast.numerics.arrays import splitmix64
from spindlecast.operators.joins import LookupTable, lookup_join
from spindlecast.operators.metrics import sum_where
from spindlecast.operators.partitioning import repartition_and_group
from spindlecast.workspace import materialize, scratch_path, scratch_scope

# Target probability that a passage exactly at the threshold matches on enough hash functions.
_RECALL = 0.99

# Matches are grouped while their offsets from the source differ by at most this many words.
_MAX_DRIFT = 10

# Approximate bytes of text on each side of a tile (query documents and source documents).
_LOT_BYTES = 4 * 2**20

# Up to this many sources are verified directly. Above that, those that add nothing are pruned first.
_SMALL_SOURCE_COUNT = 16

# Approximate batch size, in tokens, for pruning sources.
_SCREENED_TOKENS = 2**16

# Multiplying by this odd constant permutes 32-bit positions; its modular inverse restores them.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 2**32)
_LOW_32_BITS_MASK = 2**32 - 1

# A window's subsequences begin in the byte range [``start``, ``until``); the last ends at ``stop``.
_WINDOWS_SCHEMA = "minhash long, function byte, doc_id long, centre int, start int, until int, stop int"
_PASSAGES_SCHEMA = (
    "doc_id long, start long, until long, stop long, source_id long, similarity double"
)
_SPANS_SCHEMA = "doc_id long, start long, stop long, source_id long, similarity double"
_TOKENS_SCHEMA = (
    "token long, doc_id long, region int, wording long, place int, start int, stop int"
)
_PROBES_SCHEMA = "doc_id long, token long, holders long, source_id long"


@dataclass(frozen=True)
class _Rule:
    min_words: int
    width: int
    threshold: float
    functions: int

    @property
    def min_tokens(self) -> int:
        return self.min_words - self.width + 1

    @property
    def quorum(self) -> int:
        """The largest number of hash matches that can be required while meeting the recall target."""
        n, p = self.functions, self.threshold
        pmf = [
            math.comb(n, hits) * p**hits * (1 - p) ** (n - hits)
            for hits in range(n + 1)
        ]
        return max(
            (hits for hits in range(1, n + 1) if sum(pmf[hits:]) >= _RECALL), default=1
        )


def find_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    width: int = 5,
    threshold: float = 0.8,
    functions: int = 5,
) -> DataFrame:
    """Find the spans in each document that duplicate a passage from a document with a smaller id.

    A passage has at least ``min_words`` words, and its ``width``-word shingles have a Jaccard
    similarity of at least ``threshold`` with the earlier passage. Exact duplicates are always
    found. Near-duplicates are found with high probability; more hash ``functions`` improve recall.

    Returns ``doc_id``, ``start`` and ``stop`` (UTF-8 byte offsets), ``source_doc_id`` and
    ``similarity``. Overlapping passages are merged into one span with their earliest source and
    lowest similarity. First occurrences and repeats within a single document are not reported.

    Words are split on ASCII whitespace with A-Z lowercased, and texts are never truncated. Null,
    empty and short texts have no passages. Duplicate rows count once. Rows with a null id and ids
    with conflicting texts are skipped. Other columns are ignored, and empty input gives an empty
    result.
    """
    if not (1 <= width < min_words and 0 < threshold <= 1 and 1 <= functions <= 127):
        raise ValueError(
            "need 1 <= width < min_words, 0 < threshold <= 1 and 1 to 127 functions"
        )
    rule = _Rule(min_words, width, threshold, functions)
    texts = select_texts(docs).filter("doc_id IS NOT NULL")
    with workbench(docs.sparkSession) as persist:
        spans, unresolved_docs = _find_initial_spans(texts, rule)
        spans = _add_missed_passages(spans, unresolved_docs, rule)
        return persist(spans.withColumnRenamed("source_id", "source_doc_id"))


def remove_passages(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the spans found by :func:`find_repeated_passages` from ``text``, keeping other columns.

    Documents left with only whitespace after removal are dropped. Documents without spans,
    including those with null or empty text, pass through unchanged.
    """
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.expr("sort_array(collect_list((start, stop))) AS cuts")
    )
    df = lookup_join(
        docs.select("doc_id", F.struct("*").alias("row")), spans_by_doc, ["doc_id"]
    )
    df = df.withColumn("bytes", F.col("row.text").cast("binary"))
    retained_segments = F.expr(
        """zip_with(array_prepend(cuts.stop, 0), array_append(cuts.start, bigint(length(bytes))),
                    (start, stop) -> string(substring(bytes, int(start) + 1, int(stop - start))))"""
    )
    df = df.withColumn("rest", F.array_join(retained_segments, ""))
    df = df.filter(F.col("cuts").isNull() | F.col("rest").rlike(r"\S"))
    cleaned = F.col("row").withField("text", F.coalesce("rest", "row.text"))
    return df.select(cleaned.alias("row")).select("row.*")


def iter_cartesian_tree_levels(
    hashes: np.ndarray, offsets: np.ndarray, min_tokens: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the nodes of each text's Cartesian tree whose subtree has at least ``min_tokens`` tokens.

    Yields one level of all trees at a time, as subtree starts, node positions and subtree ends.
    Hash ties are broken by permuted position, which keeps the trees of repetitive texts shallow.
    """
    keys = (
        np.arange(len(hashes) + 1, dtype=np.uint64) * _HASH_MULTIPLIER
        & _LOW_32_BITS_MASK
    )
    keys[:-1] |= hashes >> 32 << 32
    left, right = offsets[:-1], offsets[1:]
    while (long_enough := right - left >= min_tokens).any():
        left = left[long_enough]
        right = right[long_enough]
        min_keys = np.minimum.reduceat(
            keys[: right[-1] + 1], np.ravel([left, right], "F")
        )[::2]
        centre = (min_keys * _HASH_MULTIPLIER_INVERSE & _LOW_32_BITS_MASK).view(
            np.int64
        )
        yield left, centre, right
        left = np.ravel([left, centre + 1], "F")
        right = np.ravel([centre, right], "F")


@releasing_memory
def _compact_windows(
    rule: _Rule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = split_words(batch["text"])
        tokens, offsets = shingles(words, rule.width)
        for hash_idx in range(rule.functions):
            hashes = splitmix64(tokens + hash_idx)
            levels = list(iter_cartesian_tree_levels(hashes, offsets, rule.min_tokens))
            if not levels:
                break
            left, centre, right = map(np.concatenate, zip(*levels))
            row = np.searchsorted(offsets, centre, side="right") - 1
            word_shift = words.offsets[row] - offsets[row]
            first = np.maximum(left, centre - rule.min_tokens + 1) + word_shift
            last = np.minimum(centre, right - rule.min_tokens) + word_shift
            yield pa.record_batch(
                {
                    "minhash": hashes[centre].view(np.int64),
                    "function": np.full(len(centre), hash_idx, np.int8),
                    "doc_id": batch["doc_id"].take(row),
                    "centre": (centre - offsets[row]).astype(np.int32),
                    "start": words.starts[first].astype(np.int32),
                    "until": words.starts[last + 1].astype(np.int32),
                    "stop": words.stops[last + rule.min_words - 1].astype(np.int32),
                }
            )


def _find_initial_spans(texts: DataFrame, rule: _Rule) -> tuple[DataFrame, DataFrame]:
    """Return the spans from steps 1 to 4, and the text and windows of each unresolved document.

    All other intermediate data is deleted to free disk space for the search for masked sources.
    """
    spark = texts.sparkSession
    spans_path = scratch_path(spark)
    docs_path = scratch_path(spark)
    with scratch_scope(spark):
        verified, unresolved = _match_earliest_sources(texts, rule)
        unanimous = unresolved.filter("unanimous AND function = 0").select(
            "doc_id", "start", "stop"
        )
        paired = _filter_unresolved_windows(unresolved, verified, rule)
        table = _build_text_lookup(
            texts, unanimous.select("doc_id").union(paired.select("doc_id"))
        )
        with scratch_scope(spark):
            spans = _merge_passages(
                verified.drop("until").unionByName(
                    _find_exact_matches(table, unanimous, rule)
                )
            )
            spans = materialize(spans, spans_path)
        doc_windows = F.collect_list(
            F.struct("minhash", "centre", "start", "until", "stop")
        )
        unresolved_docs = (
            paired.groupBy("doc_id")
            .agg(doc_windows.alias("windows"))
            .join(table.rows, "doc_id")
        )
        unresolved_docs = unresolved_docs.withColumn("size", F.length("bytes"))
        return spans, materialize(unresolved_docs, docs_path, bulky=True)


def _match_earliest_sources(
    texts: DataFrame, rule: _Rule
) -> tuple[DataFrame, DataFrame]:
    """Match windows to their earliest source; return verified passages and unresolved windows."""
    spark = texts.sparkSession
    verified_path = scratch_path(spark)
    unresolved_path = scratch_path(spark)
    with scratch_scope(spark):
        windows = with_key_aggregates(
            texts,
            ["minhash"],
            lambda df: df.mapInArrow(partial(_compact_windows, rule), _WINDOWS_SCHEMA),
            source=F.min(F.struct("doc_id", "centre", "start", "stop")),
            last_id=F.max("doc_id"),
        )
        shared = materialize(windows.filter("source.doc_id < last_id").drop("last_id"))
        matches = shared.filter("source.doc_id < doc_id")
        candidates = materialize(_candidates(matches, rule))
        candidate_ids = candidates.selectExpr(
            "explode(array(doc_id, source_id)) AS doc_id"
        )
        table = _build_text_lookup(texts, candidate_ids)
        verified = materialize(
            _verify_candidates(table, candidates, rule), verified_path
        )
        unresolved = lookup_join(
            shared,
            _find_unresolved_minhashes(matches, verified, rule),
            ["minhash"],
            "inner",
        )
        return verified, materialize(unresolved.drop("source"), unresolved_path)


def _sweep_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join each key's intervals with a sweep line over their endpoints.

    Each interval produces two rows, with ``at`` set to its ``start`` and its ``until``. ``before``
    and ``after`` sum the ``votes`` of all intervals active just before and after that position.
    """
    endpoints = F.expr(
        "inline(array((start AS at, votes AS step), (until AS at, -votes AS step)))"
    )
    by_position = Window.partitionBy(*keys).orderBy("at")
    preceding = by_position.rangeBetween(Window.unboundedPreceding, -1)
    return intervals.select("*", endpoints).withColumns(
        {
            "before": F.nvl(F.sum("step").over(preceding), F.lit(0)),
            "after": F.sum("step").over(by_position),
        }
    )


def _candidates(matches: DataFrame, rule: _Rule) -> DataFrame:
    """Find ranges where a quorum of hash functions matches the same location in one source."""
    matches = matches.repartition("doc_id").withColumns(
        {
            "source_id": F.col("source.doc_id"),
            "shift": F.col("centre") - F.col("source.centre"),
            "votes": F.lit(1),
        }
    )
    by_shift = Window.partitionBy("doc_id", "source_id").orderBy("shift")
    exceeds_drift = F.col("shift") - F.lag("shift").over(by_shift) > _MAX_DRIFT
    matches = matches.withColumn("leap", exceeds_drift).withColumn(
        "lane", F.count_if("leap").over(by_shift)
    )

    alignment_keys = ["doc_id", "source_id", "lane"]
    range_start = F.max(F.when(F.col("before") == 0, F.col("at")))
    return (
        _sweep_intervals(matches, alignment_keys)
        .withColumn(
            "start", range_start.over(Window.partitionBy(*alignment_keys).orderBy("at"))
        )
        .groupBy(*alignment_keys, "start")
        .agg(
            F.max("stop").alias("stop"),
            F.min("source.start").alias("source_start"),
            F.max("source.stop").alias("source_stop"),
            F.max("after").alias("votes"),
        )
        .filter(F.col("votes") >= rule.quorum)
    )


def _build_text_lookup(texts: DataFrame, ids: DataFrame) -> LookupTable:
    """Build a lookup table of UTF-8 bytes for ``ids``, excluding ids with conflicting texts."""
    selected = (
        lookup_join(texts, ids.distinct(), ["doc_id"], "left_semi")
        .repartition("doc_id")
        .distinct()
    )
    selected = selected.withColumn(
        "versions", F.count("*").over(Window.partitionBy("doc_id"))
    )
    return LookupTable(
        selected.filter("versions = 1").selectExpr("doc_id", "binary(text) AS bytes"),
        ["doc_id"],
    )


def _with_excerpt(df: DataFrame, table: LookupTable) -> DataFrame:
    return _extract_excerpts(table.join(df, "inner"))


def _extract_excerpts(df: DataFrame) -> DataFrame:
    excerpt = F.expr("substring(bytes, start + 1, stop - start)")
    return df.withColumn("excerpt", excerpt).drop("bytes")


def _verify_candidates(
    table: LookupTable, candidates: DataFrame, rule: _Rule
) -> DataFrame:
    sources = candidates.selectExpr(
        "source_id AS doc_id",
        "source_start AS start",
        "source_stop AS stop",
        "(doc_id, start, stop) AS copy",
    )
    copies = _with_excerpt(sources, table).selectExpr(
        "copy.*", "doc_id AS source_id", "excerpt AS original"
    )
    return _with_excerpt(copies, table).mapInArrow(
        partial(_verify_batches, rule), _PASSAGES_SCHEMA
    )


@releasing_memory
def _verify_batches(
    rule: _Rule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = split_words(batch["excerpt"])
        copy_tokens, copy_offsets = shingles(words, rule.width)
        original_tokens, original_offsets = shingles(
            split_words(batch["original"]), rule.width
        )
        pairs = zip(
            np.split(copy_tokens, copy_offsets[1:-1]),
            np.split(original_tokens, original_offsets[1:-1]),
        )
        matches = [
            (row, words.offsets[row] + first, words.offsets[row] + end, similarity)
            for row, (copy, original) in enumerate(pairs)
            for first, end, similarity in _similar_stretches(copy, original, rule)
        ]
        if matches:
            row, first, end, similarity = map(np.array, zip(*matches))
            base = batch["start"].to_numpy()[row]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row),
                    "start": base + words.starts[first],
                    "until": base + words.starts[end - rule.min_tokens + 1],
                    "stop": base + words.stops[end + rule.width - 2],
                    "source_id": batch["source_id"].take(row),
                    "similarity": similarity,
                }
            )


def _similar_stretches(
    copy: np.ndarray, original: np.ndarray, rule: _Rule
) -> Iterator[tuple[int, int, float]]:
    """Yield the longest similar ranges of ``copy`` that start and end on shared tokens."""
    if len(copy) >= rule.min_tokens and np.array_equal(copy, original):
        yield 0, len(copy), 1.0
        return
    _, copy_idx, source_idx = np.intersect1d(
        _tag_by_occurrence(copy),
        _tag_by_occurrence(original),
        True,
        return_indices=True,
    )
    if len(copy_idx) < rule.threshold * rule.min_tokens:
        return
    order = np.argsort(copy_idx)
    copy_idx = copy_idx[order]
    source_idx = source_idx[order]
    runs = np.flatnonzero(
        (np.diff(copy_idx, prepend=-2) != 1) | (np.diff(source_idx, prepend=-2) != 1)
    )
    consumed = 0
    for run in runs[copy_idx[-1] - copy_idx[runs] + 1 >= rule.min_tokens]:
        if run < consumed:
            continue
        lows = np.minimum.accumulate(source_idx[run:])
        highs = np.maximum.accumulate(source_idx[run:]) + 1
        lengths = copy_idx[run:] - copy_idx[run] + 1
        overlap = np.arange(1, len(copy_idx) - run + 1)
        is_similar = overlap / (lengths + highs - lows - overlap) >= rule.threshold
        for last in np.flatnonzero(is_similar & (lengths >= rule.min_tokens))[-1:]:
            first = copy_idx[run]
            end = copy_idx[run + last] + 1
            copy_set = set(copy[first:end].tolist())
            source_set = set(original[lows[last] : highs[last]].tolist())
            if (
                similarity := len(copy_set & source_set) / len(copy_set | source_set)
            ) >= rule.threshold:
                consumed = run + last + 1
                yield first, end, similarity


def _tag_by_occurrence(tokens: np.ndarray) -> np.ndarray:
    """Make tokens unique by adding their occurrence index, so repeated tokens align in order."""
    sorted_tokens = np.sort(tokens)
    if not (sorted_tokens[1:] == sorted_tokens[:-1]).any():
        return tokens
    tagged = tokens.copy()
    tagged[np.argsort(tokens, kind="stable")] += rank_in_run(sorted_tokens).view(
        np.uint64
    )
    return tagged


def _find_unresolved_minhashes(
    matches: DataFrame, verified: DataFrame, rule: _Rule
) -> DataFrame:
    """Find the MinHashes where a quorum of hash functions matches outside a verified passage.

    A MinHash is flagged ``unanimous`` if all hash functions match at any such position.
    """
    interval_cols = "doc_id", "start", "until"
    votes = matches.selectExpr(*interval_cols, "1 AS votes", "minhash")
    exclusions = verified.selectExpr(
        *interval_cols, f"-{rule.functions} AS votes", "bigint(NULL) AS minhash"
    )
    preceding = (
        Window.partitionBy("doc_id")
        .orderBy("at")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    vote_flags = {
        name: F.max(F.when(F.col("after") >= min_votes, F.col("at"))).over(preceding)
        >= F.col("start")
        for name, min_votes in [("doubted", rule.quorum), ("unanimous", rule.functions)]
    }
    events = _sweep_intervals(votes.unionByName(exclusions), ["doc_id"]).withColumns(
        vote_flags
    )
    end_events = events.filter("votes = 1 AND step = -1 AND doubted")
    return end_events.groupBy("minhash").agg(F.bool_or("unanimous").alias("unanimous"))


def _find_exact_matches(
    table: LookupTable, windows: DataFrame, rule: _Rule
) -> DataFrame:
    """Find the subsequences of ``windows`` that appear verbatim in an earlier document."""
    excerpts = _with_excerpt(windows, table)
    schema = "fingerprint long, doc_id long, start long, stop long"
    fingerprints = with_key_aggregates(
        materialize(excerpts),
        ["fingerprint"],
        lambda df: df.mapInArrow(
            partial(_compute_fingerprints, rule.min_words), schema
        ),
        source_id=F.min("doc_id"),
    )
    return (
        fingerprints.filter("source_id < doc_id")
        .drop("fingerprint")
        .withColumn("similarity", F.lit(1.0))
    )


@releasing_memory
def _compute_fingerprints(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = split_words(batch["excerpt"])
        fingerprints, offsets = shingles(words, length)
        row = offsets_to_row_indices(offsets)
        first = concat_ranges(words.offsets[:-1], np.diff(offsets))
        base = batch["start"].to_numpy()[row]
        yield pa.record_batch(
            {
                "fingerprint": fingerprints.view(np.int64),
                "doc_id": batch["doc_id"].take(row),
                "start": base + words.starts[first],
                "stop": base + words.stops[first + length - 1],
            }
        )


def _filter_unresolved_windows(
    windows: DataFrame, verified: DataFrame, rule: _Rule
) -> DataFrame:
    """Keep windows in an overlapping pair that some document repeats outside a verified passage.

    Windows from the same hash function never overlap, so only each function's latest window can
    overlap the start of a new one. When the quorum is 1, a window also pairs with itself.
    """
    by_start = Window.partitionBy("doc_id").orderBy("start")
    latest = [
        F.max(F.when(F.col("function") == hash_idx, F.struct("until", "minhash"))).over(
            by_start
        )
        for hash_idx in range(rule.functions)
    ]
    verified_until = F.max(
        F.when(F.col("function").isNull(), F.col("until")).otherwise(0)
    ).over(by_start)
    overlaps = (
        windows.unionByName(
            verified.select("doc_id", "start", "until"), allowMissingColumns=True
        )
        .withColumns({"latest": F.array(*latest), "settled": verified_until})
        .filter("function IS NOT NULL")
        .withColumn("other", F.explode("latest"))
        .filter(
            f"other.until > start AND (other.minhash != minhash OR {rule.quorum} = 1)"
        )
        .selectExpr(
            "doc_id",
            "least(minhash, other.minhash) AS low",
            "greatest(minhash, other.minhash) AS high",
            "IF(least(until, other.until) > settled, doc_id, NULL) AS open_id",
        )
    )
    with workbench(windows.sparkSession) as persist:
        overlaps = materialize(overlaps)
        pairs = overlaps.groupBy("low", "high").agg(
            F.min("doc_id").alias("first_id"), F.max("open_id").alias("last_id")
        )
        unresolved = lookup_join(
            overlaps, pairs.filter("first_id < last_id"), ["low", "high"], "inner"
        )
        unresolved = unresolved.filter("doc_id <= last_id")
        unresolved = unresolved.selectExpr(
            "doc_id", "explode(array(low, high)) AS minhash"
        )
        return persist(
            windows.join(unresolved.hint("merge"), ["doc_id", "minhash"], "left_semi")
        )


def _add_missed_passages(
    spans: DataFrame, unresolved_docs: DataFrame, rule: _Rule
) -> DataFrame:
    """Extend ``spans`` with passages that each unresolved document shares with an earlier one.

    The earliest document containing each probe token is tried first, which resolves most of a large
    duplicate cluster in linear time. The remaining probes are then checked against all sources.
    """
    spark = spans.sparkSession
    spans_path = scratch_path(spark)
    with workbench(spark) as persist:
        tokens = _find_shared_tokens(unresolved_docs, rule)
        token_struct = F.struct(
            "place", "start", "stop", "token", "holders", "source_id"
        )
        regions = tokens.filter("source_id < doc_id").groupBy("doc_id", "region")
        regions = regions.agg(
            F.sort_array(F.collect_list(token_struct)).alias("tokens")
        )
        regions = regions.filter(
            F.size("tokens") >= int(rule.threshold * rule.min_tokens)
        )
        regions = materialize(regions)

        def find_unresolved_probes(known: DataFrame) -> DataFrame:
            df = _with_spans(regions, known)
            return materialize(
                df.mapInArrow(partial(_select_probes, rule), _PROBES_SCHEMA)
            )

        if (probes := find_unresolved_probes(spans)).isEmpty():
            return spans
        spans = _extend_spans(
            spans,
            _group_with_earliest_sources(probes),
            unresolved_docs,
            rule,
            by_token=False,
        )
        spans = materialize(spans, spans_path)
        if (probes := find_unresolved_probes(spans)).isEmpty():
            return spans
        groups = persist(_group_with_all_sources(probes, tokens))
    return _extend_spans(spans, groups, unresolved_docs, rule, by_token=True)


def _with_spans(df: DataFrame, spans: DataFrame) -> DataFrame:
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.expr("collect_list((start, stop)) AS spans")
    )
    return df.join(spans_by_doc, "doc_id", "left")


def _extend_spans(
    spans: DataFrame,
    groups: DataFrame,
    unresolved_docs: DataFrame,
    rule: _Rule,
    by_token: bool,
) -> DataFrame:
    """Merge ``spans`` with the passages shared by documents in the same candidate group."""
    assignments = _assign_tiles(
        lookup_join(groups, unresolved_docs.select("doc_id", "size"), ["doc_id"])
    )
    tiled_docs = _with_spans(
        assignments.join(unresolved_docs.hint("merge"), "doc_id"), spans
    )
    return _merge_passages(spans.unionByName(_search_tiles(tiled_docs, rule, by_token)))


def _find_shared_tokens(unresolved_docs: DataFrame, rule: _Rule) -> DataFrame:
    """Find tokens that recur in the windows, with their count (``holders``) and earliest source."""
    excerpts = _extract_region_excerpts(unresolved_docs)
    with workbench(unresolved_docs.sparkSession) as persist:
        tokens = with_key_aggregates(
            materialize(excerpts.withColumn("wording", F.xxhash64("excerpt"))),
            ["token"],
            lambda df: df.mapInArrow(
                partial(_tokenize_excerpts, rule.width), _TOKENS_SCHEMA
            ),
            source_id=F.min("doc_id"),
            holders=F.count("*"),
        )
        return persist(tokens.filter("holders > 1"))


def _extract_region_excerpts(unresolved_docs: DataFrame) -> DataFrame:
    """Extract the text covered by each run of overlapping windows, without a shuffle."""
    regions = F.expr("""aggregate(
               sort_array(arrays_zip(windows.start, windows.stop)),
               CAST(array() AS array<struct<start: int, stop: int>>),
               (runs, next) -> IF(
                   next.start <= get(runs, 0).stop,
                   array_prepend(
                       slice(runs, 2, size(runs)),
                       (runs[0].start AS start, greatest(runs[0].stop, next.stop) AS stop)),
                   array_prepend(runs, next)))""")
    return _extract_excerpts(
        unresolved_docs.select("doc_id", "bytes", F.inline(regions))
    )


@releasing_memory
def _tokenize_excerpts(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = split_words(batch["excerpt"])
        tokens, offsets = shingles(words, width)
        row = offsets_to_row_indices(offsets)
        position = concat_ranges(0, np.diff(offsets))
        base = batch["start"].to_numpy()[row]
        first = words.offsets[row] + position
        yield pa.record_batch(
            {
                "token": tokens.view(np.int64),
                "doc_id": batch["doc_id"].take(row),
                "region": base,
                "wording": batch["wording"].take(row),
                "place": position.astype(np.int32),
                "start": (base + words.starts[first]).astype(np.int32),
                "stop": (base + words.stops[first + width - 1]).astype(np.int32),
            }
        )


@releasing_memory
def _select_probes(
    rule: _Rule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Select probe tokens such that any source extending the known spans contains at least one.

    The rarest tokens are selected until the rest cannot form such a passage on their own. Common
    boilerplate that is shorter than a passage therefore generates no candidate pairs.
    """
    for batch in batches:
        tokens, selected = batch["tokens"].flatten(), []
        offsets = lengths_to_offsets(batch["tokens"].value_lengths().to_numpy())
        position, start, stop, frequency = (
            tokens.field(name).to_numpy()
            for name in ("place", "start", "stop", "holders")
        )
        for row, spans in enumerate(batch["spans"].to_pylist()):
            remaining = np.arange(offsets[row], offsets[row + 1])
            known = np.zeros(len(remaining), bool)
            for span in spans or ():
                known |= (span["start"] <= start[remaining]) & (
                    stop[remaining] <= span["stop"]
                )
            while (eligible := _in_dense_run(position[remaining], known, rule)).any():
                remaining = remaining[eligible]
                known = known[eligible]
                cost = 2 * np.log2(frequency[remaining]).astype(int) + known
                is_min_cost = cost == cost.min()
                selected.append(remaining[is_min_cost])
                remaining = remaining[~is_min_cost]
                known = known[~is_min_cost]
        if selected:
            selected = np.concatenate(selected)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(
                        offsets_to_row_indices(offsets)[selected]
                    )
                }
                | {
                    n: tokens.field(n).take(selected)
                    for n in ("token", "holders", "source_id")
                }
            )


def _in_dense_run(positions: np.ndarray, known: np.ndarray, rule: _Rule) -> np.ndarray:
    """Flag positions in a run that is long and dense enough for a passage and not fully ``known``."""
    count = len(positions)
    index = np.arange(count)
    next_unknown = np.minimum.accumulate(np.where(known, count, index)[::-1])[::-1]
    min_end = np.maximum(
        next_unknown, np.searchsorted(positions, positions + rule.min_tokens - 1)
    )
    score = index - rule.threshold * positions
    suffix_max = np.maximum.accumulate(score[::-1])
    max_end = count - 1 - np.searchsorted(suffix_max, score + rule.threshold - 1 - 1e-6)
    return np.maximum.accumulate(np.where(max_end >= min_end, max_end, -1)) >= index


def _group_with_earliest_sources(probes: DataFrame) -> DataFrame:
    """Build a group (``circle``) of each document and its probes' earliest sources (``wanted``)."""
    queries = probes.groupBy("doc_id").agg(F.collect_set("source_id").alias("wanted"))
    sources = probes.selectExpr("doc_id AS circle", "source_id AS doc_id").distinct()
    queries = queries.withColumn("circle", F.col("doc_id"))
    return sources.unionByName(queries, allowMissingColumns=True)


def _group_with_all_sources(probes: DataFrame, tokens: DataFrame) -> DataFrame:
    """Group documents with all sources that contain their probe tokens (``wanted``).

    Tokens with the same earliest source and similar frequency share a group (``circle``), since
    they mostly occur in the same documents. Identical excerpts are deduplicated to the earliest.
    """
    group_key = F.xxhash64("source_id", F.floor(F.log(8.0, "holders"))).alias("circle")
    queries = probes.groupBy(group_key, "doc_id").agg(
        F.collect_set("token").alias("wanted")
    )
    sources = (
        lookup_join(tokens, probes.select("token").distinct(), ["token"], "left_semi")
        .groupBy(group_key, "wording")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    return sources.drop("wording").unionByName(queries, allowMissingColumns=True)


def _assign_tiles(groups: DataFrame) -> DataFrame:
    """Assign documents to tiles so that every query-source pair in a group shares a ``tile``.

    Small groups are bucketed together. Large groups are split into query blocks and source blocks,
    with one tile per pair of blocks.
    """
    groups = materialize(groups)
    is_query = F.col("wanted").isNotNull()
    num_buckets = (groups.agg(F.sum("size")).first()[0] or 0) // _LOT_BYTES + 1
    block_counts = groups.groupBy("circle").agg(
        F.ceil(sum_where(is_query, "size") / _LOT_BYTES).alias("asking"),
        F.ceil(sum_where(~is_query, "size") / _LOT_BYTES).alias("holding"),
    )
    tiles = F.expr(
        f"""CASE WHEN asking IS NULL THEN array(pmod(xxhash64(circle), {num_buckets}))
                 WHEN wanted IS NULL THEN transform(sequence(0L, asking - 1),
                     lot -> xxhash64(circle, lot, pmod(xxhash64(doc_id), holding)))
                 ELSE transform(sequence(0L, holding - 1),
                     lot -> xxhash64(circle, pmod(xxhash64(doc_id), asking), lot)) END"""
    )
    return (
        lookup_join(groups, block_counts.filter("asking * holding > 1"), ["circle"])
        .withColumn("tile", F.explode(tiles))
        .repartition("doc_id")
        .groupBy("doc_id", "tile")
        .agg(
            F.flatten(F.collect_list("wanted")).alias("wanted"),
            F.some(~is_query).alias("holds"),
        )
    )


def _search_tiles(seated: DataFrame, rule: _Rule, by_token: bool) -> DataFrame:
    def search(docs: pa.Table) -> pa.Table:
        matches = _search_tile(docs, rule, by_token)
        release_memory()
        return matches

    return repartition_and_group(seated, "tile").applyInArrow(search, _SPANS_SCHEMA)


def _search_tile(docs: pa.Table, rule: _Rule, by_token: bool) -> pa.Table:
    """Find passages shared with the ``wanted`` sources, looked up by id or, if ``by_token``, token."""
    docs = docs.sort_by("doc_id")
    tile, ids, matches = _Tile(docs, rule), docs["doc_id"].to_numpy(), []
    is_source = docs["holds"].to_numpy()
    for row, lookup_keys in enumerate(docs["wanted"]):
        if len(lookup_keys := lookup_keys.values.to_numpy()):
            sources = (
                tile.holders(lookup_keys)
                if by_token
                else _find_matching_indices(ids, lookup_keys)[1]
            )
            sources = sources[is_source[sources] & (sources < row)]
            should_prune = by_token and len(sources) > _SMALL_SOURCE_COUNT
            spans = (docs["spans"][row].as_py() or []) if should_prune else None
            matches += [
                (ids[row], start, stop, ids[source], similarity)
                for start, stop, source, similarity in tile.passages(
                    row, sources, spans
                )
            ]
    dtypes = dict.fromkeys(("doc_id", "start", "stop", "source_id"), "i8") | {
        "similarity": "f8"
    }
    matches = np.array(matches, list(dtypes.items()))
    return pa.table({name: matches[name].copy() for name in dtypes})


def _find_matching_indices(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs at which ``queries`` and ``sorted_values`` are equal."""
    first = np.searchsorted(sorted_values, queries)
    counts = np.searchsorted(sorted_values, queries, side="right") - first
    return np.repeat(np.arange(len(queries)), counts), concat_ranges(first, counts)


class _Postings(NamedTuple):
    """Inverted index with one entry per (token, row) pair, sorted by token rank and then row."""

    tokens: np.ndarray  # distinct and sorted
    keys: np.ndarray
    rows: np.ndarray
    earliest: np.ndarray
    latest: np.ndarray


class _Tile:
    """Tokens and windows for a set of documents. Positions index their concatenated tokens."""

    def __init__(self, docs: pa.Table, rule: _Rule):
        parts = []
        for batch in docs.select(["bytes"]).to_batches(256):
            words = split_words(batch["bytes"])
            tokens, offsets = shingles(words, rule.width)
            first = concat_ranges(words.offsets[:-1], np.diff(offsets))
            bounds = words.starts[first], words.stops[first + rule.width - 1]
            parts.append((tokens, np.diff(offsets), *np.array(bounds, np.int32)))
        self.tokens, counts, self.starts, self.stops = map(np.concatenate, zip(*parts))
        self.rule = rule
        self.offsets = lengths_to_offsets(counts)

        windows = docs["windows"].combine_chunks()
        self.window_offsets = lengths_to_offsets(windows.value_lengths().to_numpy())
        self.minhash, self.centre, start, until, stop = (
            field.to_numpy() for field in windows.flatten().flatten()
        )
        self.window_row, row = (
            offsets_to_row_indices(self.window_offsets),
            offsets_to_row_indices(self.offsets) << 32,
        )
        base = self.window_row << 32
        self.first, self.until = np.searchsorted(
            row + self.starts, [base + start, base + until]
        )
        self.end = np.searchsorted(row + self.stops, base + stop, side="right")

    @cached_property
    def _index(self) -> _Postings:
        order = np.argsort(self.tokens, kind="stable").astype(np.int32)
        tokens = self.tokens[order]
        rows = offsets_to_row_indices(self.offsets).astype(np.int32)[order]
        is_new_token = np.append(True, tokens[1:] != tokens[:-1])
        keys = (np.cumsum(is_new_token) - 1 << 32) + rows
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        last = np.append(first[1:], len(keys)) - 1
        return _Postings(
            tokens[is_new_token], keys[first], rows[first], order[first], order[last]
        )

    def _postings(
        self, ranks: np.ndarray, start_row: int, end_row: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-token posting counts and posting indices for rows [start_row, end_row)."""
        first, end = np.searchsorted(
            self._index.keys, (ranks[:, None] << 32) + [start_row, end_row]
        ).T
        return end - first, concat_ranges(first, end - first)

    def holders(self, tokens: np.ndarray) -> np.ndarray:
        """Return the indices of the rows that contain any of ``tokens``."""
        ranks = find(self._index.tokens, tokens.view(np.uint64))
        _, entries = self._postings(ranks, 0, len(self.offsets))
        return np.flatnonzero(np.bincount(self._index.rows[entries]))

    def passages(
        self, row: int, sources: np.ndarray, spans: list[dict] | None
    ) -> Iterator[tuple[int, int, int, float]]:
        """Yield the passages that a row shares with its sources.

        If ``spans`` is given, candidates that cannot extend the covered range are pruned.
        """
        base = self.offsets[row]
        row_slice = slice(base, self.offsets[row + 1])
        known = np.zeros(row_slice.stop - base, bool)
        for span in spans or ():
            known |= (span["start"] <= self.starts[row_slice]) & (
                self.stops[row_slice] <= span["stop"]
            )
        if spans is None:
            candidates = self._candidates(row, sources)
        else:
            candidates = self._promising(row, sources, known)
        for start, end, source_start, source_end, source in candidates:
            copy = self.tokens[start:end]
            original = self.tokens[source_start:source_end]
            for first, stop, similarity in _similar_stretches(
                copy, original, self.rule
            ):
                known[start - base + first : start - base + stop] = True
                yield self.starts[start + first], self.stops[
                    start + stop - 1
                ], source, similarity

    def _candidates(self, row: int, sources: np.ndarray) -> np.ndarray:
        """Find candidates in memory, like :func:`_candidates`.

        Each result row holds the copy's token range, the source's token range and the source row.
        """
        bounds = self.window_offsets
        copy_windows = bounds[row] + np.argsort(
            self.minhash[bounds[row] : bounds[row + 1]]
        )
        source_windows = concat_ranges(
            bounds[sources], bounds[sources + 1] - bounds[sources]
        )
        source_idx, copy_idx = _find_matching_indices(
            self.minhash[copy_windows], self.minhash[source_windows]
        )
        if len(copy_idx) < self.rule.quorum:
            return np.empty((0, 5), int)
        copy_idx = copy_windows[copy_idx]
        source_idx = source_windows[source_idx]
        shift = (
            (self.window_row[source_idx] << 33)
            + self.centre[copy_idx]
            - self.centre[source_idx]
        )
        order = np.argsort(shift)
        alignment = np.empty_like(shift)
        alignment[order] = (
            np.cumsum(np.diff(shift[order], prepend=shift.min()) > _MAX_DRIFT) << 32
        )
        order = np.argsort(alignment + self.first[copy_idx])
        copy_idx = copy_idx[order]
        source_idx = source_idx[order]
        alignment = alignment[order]
        starts = alignment + self.first[copy_idx]
        ends = np.sort(alignment + self.until[copy_idx])
        group_starts = np.flatnonzero(starts > np.append(-1, ends[:-1]))
        votes = np.arange(1, len(starts) + 1) - np.searchsorted(
            ends, starts, side="right"
        )
        columns = [
            self.first[copy_idx[group_starts]],
            np.maximum.reduceat(self.end[copy_idx], group_starts),
            np.minimum.reduceat(self.first[source_idx], group_starts),
            np.maximum.reduceat(self.end[source_idx], group_starts),
            self.window_row[source_idx[group_starts]],
        ]
        return np.column_stack(columns)[
            np.maximum.reduceat(votes, group_starts) >= self.rule.quorum
        ]

    def _promising(
        self, row: int, sources: np.ndarray, known: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield candidates that may extend ``known``, which the caller updates between yields.

        Sources are pruned in batches of increasing size, since the first few cover most tokens.
        """
        base = self.offsets[row]
        batch_size = _SMALL_SOURCE_COUNT
        index = self._index
        distinct, inverse = np.unique(
            self.tokens[base : base + len(known)], return_inverse=True
        )
        ranks = find(index.tokens, distinct)
        seen_earlier = index.rows[np.searchsorted(index.keys, ranks << 32)] < row
        copy_positions = np.flatnonzero(seen_earlier[inverse])
        ranks = ranks[seen_earlier]
        inverse = lengths_to_offsets(seen_earlier)[inverse[copy_positions]]
        while len(sources) and len(copy_positions) and not known.all():
            source_batch = sources[:batch_size]
            sources = sources[batch_size:]
            batch_size = min(
                8 * batch_size, _SCREENED_TOKENS // len(copy_positions) + 1
            )
            counts, entries = self._postings(
                ranks, source_batch[0], source_batch[-1] + 1
            )
            slot = np.full(len(self.offsets), len(source_batch))
            width = len(source_batch) + 1
            slot[source_batch] = np.arange(len(source_batch))
            flat_idx = (
                np.repeat(np.arange(len(ranks)) * width, counts)
                + slot[index.rows[entries]]
            )
            source_bounds = np.full((2, len(ranks), width), -1, np.int32)
            source_bounds[0].ravel()[flat_idx] = index.earliest[entries]
            source_bounds[1].ravel()[flat_idx] = index.latest[entries]
            source_bounds = source_bounds.take(inverse, axis=1)[:, :, :-1]
            if (
                may_extend := _may_extend_spans(
                    copy_positions, *source_bounds, known, self.rule
                )
            ).any():
                candidates = self._candidates(row, source_batch[may_extend])
                for batch in np.split(
                    candidates, range(batch_size, len(candidates), batch_size)
                ):
                    batch_bounds = source_bounds.take(
                        np.searchsorted(source_batch, batch[:, -1]), axis=2
                    )
                    yield from self._adding(
                        batch, base, copy_positions, batch_bounds, known
                    )

    def _adding(
        self,
        left: np.ndarray,
        base: int,
        copy_positions: np.ndarray,
        source_bounds: np.ndarray,
        known: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Prune candidates by the tokens within their bounds, rechecking whenever ``known`` grows."""
        (start, end, source_start, source_end, _), tile_positions = (
            left.T,
            base + copy_positions[:, None],
        )
        earliest = np.maximum(source_bounds[0], source_start)
        latest = np.minimum(source_bounds[1], source_end - 1)
        latest[
            (earliest > latest) | (tile_positions < start) | (tile_positions >= end)
        ] = -1
        queue = np.arange(len(left))
        while len(queue):
            queue = queue[
                _may_extend_spans(
                    copy_positions,
                    earliest[:, queue],
                    latest[:, queue],
                    known,
                    self.rule,
                )
            ]
            known_count = known.sum()
            while len(queue) and known.sum() == known_count:
                yield left[queue[0]]
                queue = queue[1:]


def _may_extend_spans(
    copy_positions: np.ndarray,
    earliest: np.ndarray,
    latest: np.ndarray,
    known: np.ndarray,
    rule: _Rule,
) -> np.ndarray:
    """Return False for each source that cannot match any range with a token outside ``known``.

    ``earliest`` and ``latest`` have one row per token in ``copy_positions``, giving its first and
    last position in each source, or -1 if absent. A matching range must satisfy
    (1 + threshold) * overlap >= threshold * (copy length + source length). The source length is
    bounded below by both the overlap and the distance between the two end tokens.
    """
    present, threshold = latest >= 0, rule.threshold
    last_unknown = np.maximum.accumulate(np.where(known, -1, np.arange(len(known))))[
        copy_positions
    ]
    last_start = np.minimum(last_unknown, copy_positions - rule.min_tokens + 1)
    last_start = np.searchsorted(copy_positions, last_start, side="right") - 1
    overlap = np.cumsum(present, 0, np.int32)
    feasible = present & (last_start >= 0)[:, None]
    score = overlap * ((1 + threshold) / threshold) - copy_positions[:, None]
    for start_bound, end_bound in ((latest, earliest), (overlap, overlap)):
        prefix_min = np.minimum.accumulate(
            np.where(present, score - start_bound, np.inf)
        )
        feasible &= (
            score - end_bound - prefix_min[last_start] >= 1 - 1 / threshold - 1e-6
        )
        if not feasible.any():
            break
    return feasible.any(axis=0)


def _group_overlapping_spans(spans: DataFrame) -> GroupedData:
    """Group each document's overlapping spans by the ``start`` of their merged span."""
    by_start = Window.partitionBy("doc_id").orderBy("start")
    prev_max_stop = F.max("stop").over(
        by_start.rangeBetween(Window.unboundedPreceding, -1)
    )
    group_start = F.when(
        F.col("start") > F.nvl(prev_max_stop, F.lit(-1)), F.col("start")
    )
    return (
        spans.withColumn("opens", group_start)
        .withColumn("start", F.max("opens").over(by_start))
        .groupBy("doc_id", "start")
    )


def _merge_passages(passages: DataFrame) -> DataFrame:
    return _group_overlapping_spans(passages).agg(
        F.max("stop").alias("stop"),
        F.min("source_id").alias("source_id"),
        F.min("similarity").alias("similarity"),
    )
