"""Exact Jaccard self-join on word shingles, using size-banded tiles and bitmap signatures.

1. Documents with identical shingle sets are deduplicated.
2. Each set is hash-partitioned into buckets. Similar sets differ in few shingles, so some of their
   buckets match exactly and serve as blocking keys. Documents connected by their rarest shared keys
   form a candidate group, and links never cross groups. Most documents belong to no group.
3. Each candidate group is split into bands of similar set size, and the bands into tiles.
4. Within a tile, each set is hashed into a bitmap. Every bit that differs between two bitmaps
   implies a shingle found in only one set, so the popcount gives an upper bound on their overlap
   (Sandes et al., "Bitmap Filter", 2020). Only pairs that pass this filter are verified by
   intersecting their sorted arrays.

No step introduces false negatives. Shingles are compared by their 64-bit hashes.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spindlecast.llm.arrays import (
    find,
    from_binary,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from spindlecast.llm.components import (
    connected_components,
    build_spanning_forest,
    union_components,
)
from spindlecast.llm.frames import select_texts, with_key_aggregates, workbench
from spindlecast.llm.memory import releasing_memory
from spindlecast.llm.tiles import SPARSE_BLOCKS, link_in_tiles
from spindlecast.llm.words import shingles, split_words
from spindlecast.numerics.arrays import splitmix64
from spindlecast.operators.joins import LookupTable, lookup_join
from spindlecast.workspace import materialize

_BITS_PER_SHINGLE = 4


def jaccard_components(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
    block_rows: int = 1024,
    block_shingles: int = 500_000,
) -> DataFrame:
    """Find connected components of documents by Jaccard similarity of ``width``-word shingles.

    Returns one row per ``doc_id`` with ``n_shingles`` and ``component_id`` (the smallest id in the
    component). ``count_links`` adds ``n_links``, the number of directly linked documents. This
    verifies every pair in a near-duplicate group; otherwise, already connected pairs are skipped.

    Texts are split on ASCII whitespace, with A-Z lowercased, and are never truncated. A text with
    fewer than ``width`` words forms a single shingle. Null, empty or blank texts have no shingles
    and are never linked. ``threshold`` is inclusive. Rows that share an id are treated as one
    document, which links through any of its texts and reports the size of its largest set. Rows
    with a null id are dropped, other columns are ignored, and empty input yields empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    rule = _Rule(width, Fraction(threshold).limit_denominator(10**6))
    texts = select_texts(docs)
    texts = texts.withColumnRenamed("doc_id", "id").filter("id IS NOT NULL")
    with workbench(docs.sparkSession) as save_result:
        schema = "id long, digest binary, size long, slack int, keys array<array<long>>"
        sketches = materialize(
            texts.mapInArrow(partial(_compute_sketches, rule), schema), bulky=True
        )
        members = sketches.select("id", "digest", "size").distinct()
        members = materialize(
            with_key_aggregates(
                members, ["digest"], first=F.min("id"), weight=F.count("*")
            )
        )
        duplicates = members.filter("id <> first").select("id", "digest")
        groups = _find_candidate_groups(
            lookup_join(sketches, duplicates, ["id", "digest"], "left_anti")
        )

        sets = lookup_join(texts, groups, ["id"], "inner").mapInArrow(
            partial(_build_shingle_sets, rule),
            "id long, group long, digest binary, shingles binary",
        )
        canonical = members.filter("id = first AND size > 0").join(
            groups, "id", "left_semi"
        )
        sets = lookup_join(
            sets, canonical.drop("first"), ["id", "digest"], "inner"
        ).withColumns(
            {
                "band": F.floor(F.log("size") / (1e-9 - math.log(rule.threshold))),
                "load": F.greatest(
                    F.col("size") / block_shingles, F.lit(1 / block_rows)
                ),
                "clique": F.lit(None).cast("long"),
                "known": F.col("id"),
            }
        )
        links = _find_links(materialize(sets, bulky=True), rule, count_links)

        exact_links = members.filter("size > 0").select(
            "id", F.col("first").alias("other")
        )
        components = connected_components(
            links.select("id", "other").unionByName(exact_links)
        )
        aggregates = [F.max("size").alias("n_shingles")]
        if count_links:
            degrees = links.groupBy(F.col("id").alias("first")).agg(
                F.sum("n_links").alias("near")
            )
            members = lookup_join(members, degrees, ["first"])
            aggregates.append(
                F.expr("sum(IF(size > 0, nvl(near, 0) + weight - 1, 0)) AS n_links")
            )
        result = members.groupBy("id").agg(*aggregates).join(components, "id", "left")
        result = result.withColumn("component_id", F.coalesce("component_id", "id"))
        return save_result(result.withColumnRenamed("id", "doc_id"))


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`jaccard_components` component.

    All columns are preserved. Rows with the same id and text are deduplicated. Rows with a null id
    are always kept.
    """
    components = jaccard_components(docs, width, threshold)
    ids_to_drop = components.filter("doc_id <> component_id").select("doc_id")
    rows = lookup_join(
        docs.select("doc_id", F.struct("*").alias("row")),
        ids_to_drop,
        ["doc_id"],
        "left_anti",
    )
    repeated_ids = (
        docs.groupBy("doc_id").count().filter("doc_id IS NOT NULL AND count > 1")
    )
    if not repeated_ids.isEmpty():
        repeated_ids = LookupTable(repeated_ids, ["doc_id"])
        deduplicated = repeated_ids.join(rows, "left_semi").groupBy(
            "doc_id", "row.text"
        )
        deduplicated = deduplicated.agg(F.first("row").alias("row")).drop("text")
        rows = repeated_ids.join(rows, "left_anti").unionByName(deduplicated)
    return rows.select("row.*")


@dataclass(frozen=True)
class _Rule:
    """The Jaccard match criterion, with the size bounds and blocking keys derived from it."""

    width: int
    threshold: Fraction

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        hashes, offsets = shingles(split_words(texts), self.width)
        sorted_rows = (
            np.sort(hashes[start:stop]) for start, stop in zip(offsets, offsets[1:])
        )
        return [
            np.concatenate([row[:1], row[1:][row[1:] != row[:-1]]])
            for row in sorted_rows
        ]

    def links(self, overlap: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        numerator, denominator = self.threshold.as_integer_ratio()
        return denominator * overlap >= numerator * (size_sums - overlap)

    def differences(self, size: int) -> int:
        """Return the maximum size of the symmetric difference between a set and any match."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return size * (denominator - numerator) // numerator

    def n_keys(self, size: int) -> int:
        """Return the number of blocking keys: one more than can differ, plus 25% for slack."""
        return self.differences(size) * 5 // 4 + 1

    def slack(self, size: int) -> int:
        """Return how many keys a set can skip and still share one with its smallest match."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return self.differences(size * numerator // denominator) // 4

    def levels(self, size: int) -> range:
        """Return the levels at which a set of this size needs blocking keys.

        A pair of sets is compared using ``2 ** level`` buckets, at the level of the larger set.
        """
        max_size = size + self.differences(size)
        min_level, max_level = (
            (self.n_keys(n) * 3 // 2).bit_length() for n in (size, max_size)
        )
        return range(min_level, max_level + 1) if size else range(0)

    def keys(self, sorted_hashes: np.ndarray, level: int) -> np.ndarray:
        """Hash a set's largest buckets, which are the least likely to match other texts."""
        sizes = np.bincount(
            (sorted_hashes >> (64 - level)).view(np.int64), minlength=2**level
        )
        buckets = np.argsort(-sizes, kind="stable")[: self.n_keys(len(sorted_hashes))]
        prefix_sums = lengths_to_offsets(sorted_hashes.view(np.int64))
        offsets = lengths_to_offsets(sizes)
        bucket_sums = prefix_sums[offsets[buckets + 1]] - prefix_sums[offsets[buckets]]
        return splitmix64((bucket_sums + buckets + 2**level).view(np.uint64)).view(
            np.int64
        )


def _hash_shingle_sets(sets: list[np.ndarray]) -> pa.Array:
    return pa.array(
        [hashlib.blake2b(row, digest_size=16).digest() for row in sets], pa.binary()
    )


@releasing_memory
def _compute_sketches(
    rule: _Rule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = rule.sets(batch["text"])
        keys = [
            [rule.keys(row, level) for level in rule.levels(len(row))] for row in sets
        ]
        yield pa.record_batch(
            {
                "id": batch["id"],
                "digest": _hash_shingle_sets(sets),
                "size": pa.array(map(len, sets), pa.int64()),
                "slack": pa.array([rule.slack(len(row)) for row in sets], pa.int32()),
                "keys": pa.array(keys, pa.list_(pa.list_(pa.int64()))),
            }
        )


@releasing_memory
def _build_shingle_sets(
    rule: _Rule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = rule.sets(batch["text"])
        packed = pa.array([row.tobytes() for row in sets], pa.binary())
        yield pa.record_batch(
            {
                "id": batch["id"],
                "group": batch["group"],
                "digest": _hash_shingle_sets(sets),
                "shingles": packed,
            }
        )


def _find_candidate_groups(sketches: DataFrame) -> DataFrame:
    """Assign a candidate ``group`` to each ``id`` that may have a match.

    Each document skips its most frequent keys, so boilerplate alone does not put it in a group.
    """
    keys = sketches.select("id", "slack", F.posexplode("keys").alias("level", "keys"))
    keys = keys.select("id", "slack", "level", F.explode("keys").alias("key"))
    keys = with_key_aggregates(keys, ["key"], holders=F.count("*"), other=F.min("id"))
    frequency_window = Window.partitionBy("id", "level").orderBy(
        F.desc("holders"), "key"
    )
    shared = keys.filter("holders > 1").withColumn(
        "place", F.row_number().over(frequency_window)
    )
    members = connected_components(shared.filter("place > slack"))
    endpoints = F.explode(F.array("id", "component_id")).alias("id")
    return members.select(endpoints, F.col("component_id").alias("group")).distinct()


def _find_links(sets: DataFrame, rule: _Rule, count_links: bool) -> DataFrame:
    """Find enough verified links to span every component, or all links if ``count_links`` is set.

    A sparse tiling pass resolves normal-sized groups and connects most rows of oversized ones.
    Oversized groups are then fully tiled, skipping tiles that lie within a single component.
    """
    find_tile_links = partial(_link_tile, rule, count_links)
    links = materialize(link_in_tiles(sets, find_tile_links, sparse=not count_links))
    bands = sets.groupBy("group", "band").agg(F.sum("load").alias("load"))
    oversized_groups = (
        bands.filter(F.col("load") > SPARSE_BLOCKS - 1e-6).select("group").distinct()
    )
    if count_links or oversized_groups.isEmpty():
        return links
    pending = lookup_join(sets, oversized_groups, ["group"], "left_semi")
    pending = lookup_join(pending, connected_components(links), ["id"])
    pending = pending.withColumn("known", F.coalesce("component_id", "id")).drop(
        "component_id", "clique"
    )
    large_components = (
        pending.groupBy("known").agg(F.sum("load").alias("load")).filter("load >= 1")
    )
    pending = lookup_join(
        pending,
        large_components.select("known", F.col("known").alias("clique")),
        ["known"],
    )
    return links.unionByName(link_in_tiles(pending, find_tile_links))


def _link_tile(
    rule: _Rule, count_links: bool, tile: pa.Table, left: np.ndarray, right: np.ndarray
) -> pa.Table:
    ids = tile["id"].to_numpy()
    weights = tile["weight"].to_numpy().copy()
    weights[1:][ids[1:] == ids[:-1]] = 0
    hashes, offsets = from_binary(tile["shingles"].combine_chunks(), "u8")
    sizes = np.diff(offsets)
    bitmaps = _build_bitmaps(hashes, offsets)
    _, first_rows, inverse = np.unique(
        tile["known"].to_numpy(), return_index=True, return_inverse=True
    )
    roots = first_rows[inverse]
    n_links = np.zeros(len(ids), np.int64)
    for row in left:
        candidates = right[right > row] if right is left else right
        candidates = candidates[
            (
                ids[candidates] != ids[row]
                if count_links
                else roots[candidates] != roots[row]
            )
        ]
        size_sums = sizes[candidates] + sizes[row]
        hamming = np.bitwise_count(bitmaps[candidates] ^ bitmaps[row]).sum(
            axis=1, dtype=np.int64
        )
        max_overlap = np.minimum(
            (size_sums - hamming) // 2, np.minimum(sizes[candidates], sizes[row])
        )
        candidates = candidates[rule.links(max_overlap, size_sums)]
        if not len(candidates):
            continue
        candidate_hashes = hashes[concat_ranges(offsets[candidates], sizes[candidates])]
        is_shared = find(hashes[offsets[row] : offsets[row + 1]], candidate_hashes) >= 0
        overlap = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        candidates = candidates[rule.links(overlap, sizes[candidates] + sizes[row])]
        n_links[row] += weights[candidates].sum()
        n_links[candidates] += weights[row]
        union_components(roots, np.full(len(candidates), row), candidates)
    return build_spanning_forest(ids, roots, np.where(weights > 0, n_links, 0))


def _build_bitmaps(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build a bitmap per set, setting one bit per shingle, sized for the tile's largest set."""
    n_words = -(-_BITS_PER_SHINGLE * int(np.diff(offsets).max()) // 64)
    bits = np.zeros((len(offsets) - 1, 64 * n_words), bool)
    bits[offsets_to_row_indices(offsets), (hashes % (64 * n_words)).view(np.int64)] = (
        True
    )
    return np.packbits(bits, axis=1).view(np.uint64)
