"""Exact top-k inner-product search by norm buckets (Teflioudi et al., "LEMP", 2015).

Items are bucketed by length. Each query first searches a block of the longest ones, which gives it
a score to beat. Divided by the lengths of the query and of a bucket's longest item, that score is
the *local threshold*: the cosine that any better item of the bucket must reach.

- Above 1, the query is not sent to the bucket at all.
- Near 1, only items whose coordinates lie close to the query's can qualify: coordinate pruning.
- Otherwise, only items that are long enough can: length pruning.

The products of the remaining items are then computed in full.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from spindlecast.llm.arrays import to_padded_matrix, rank_in_run
from spindlecast.llm.frames import is_finite_vector, workbench
from spindlecast.operators.ordering import top_k_per_key
from spindlecast.operators.partitioning import repartition_and_group
from spindlecast.workspace import materialize

# Lengths in a bucket differ by at most this factor. All doubles fit into 8,000 buckets.
_BUCKET_RATIO = 1.1

# From this local threshold on, coordinate ranges are narrow enough to be worth looking up.
_COORDINATE_PRUNING_THRESHOLD = 0.9
_FOCUS_COORDINATES = 4

_QUERIES_PER_STRIP = 128

# Every bound is loosened by this much, so that rounding cannot prune a tie.
_ROUNDING_TOLERANCE = 1e-7


class _BlockRange(NamedTuple):
    """The blocks ``first`` to ``last`` of a bucket that has ``blocks`` in all."""

    bucket: int
    longest: float
    blocks: int
    first: int
    last: int


def top_inner_products(
    queries: DataFrame,
    items: DataFrame,
    k: int = 5,
    vector: str = "embedding",
    exclude_own: bool = True,
    block_rows: int = 8192,
) -> DataFrame:
    """Each query's ``k`` items of highest inner product: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id`` and the column ``vector``. ``exclude_own`` keeps a query from
    finding the item with its own id. Scores of whole-number vectors are exact longs, and the search
    fails rather than overflow; others are doubles. Neither side has to fit one machine: a task gets
    about ``block_rows`` of each.

    Ties go to the smaller ``vec_id``, and with fewer than ``k`` items all are returned. Rows
    without an id, and vectors that are null or hold a null or non-finite component, take no part.
    Shorter vectors, even empty ones, count as ending in zeros. Of rows that share an id, the
    greatest vector counts. Other columns are ignored, and an empty side gives no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    kinds = (side.schema[vector].dataType.elementType for side in (queries, items))
    number = (
        "long" if all(isinstance(kind, IntegralType) for kind in kinds) else "double"
    )
    schema = f"query_id long, vec_id long, score {number}"
    search_tile = partial(_search_tile, k, exclude_own)
    with workbench(items.sparkSession) as keep:
        queries, items = (
            materialize(_prepare_vectors(side, vector, number))
            for side in (queries, items)
        )
        bucket = F.floor(
            F.log(F.greatest("norm", F.lit(1e-300))) / math.log(_BUCKET_RATIO)
        )
        items = items.withColumn("bucket", bucket)
        query_blocks = max(1, math.ceil(queries.count() / block_rows))

        def search(seekers: DataFrame, spans: list[_BlockRange]) -> DataFrame:
            if not spans:
                return items.sparkSession.createDataFrame([], schema)
            asking, offered = _cogroup_tiles(seekers, items, spans, query_blocks)
            return asking.cogroup(offered).applyInArrow(search_tile, schema)

        def best(found: DataFrame) -> DataFrame:
            return top_k_per_key(found, ["query_id"], [F.desc("score"), "vec_id"], k)

        opening, remaining = _plan_search(
            items, block_rows, max(k + 1, block_rows // 8)
        )
        first = materialize(
            best(search(queries.withColumn("to_beat", F.lit(-math.inf)), opening))
        )
        to_beat = first.filter(F.col("rank") == k).selectExpr(
            "query_id id", "double(score) to_beat"
        )
        queries = queries.join(to_beat, "id", "left").fillna(-math.inf, "to_beat")
        queries = materialize(queries)
        shortest = queries.agg(
            F.coalesce(F.min(_min_candidate_norm()), F.lit(math.inf))
        ).first()[0]
        more = search(queries, [span for span in remaining if span.longest >= shortest])
        found = best(first.drop("rank").unionByName(more))
        return keep(found.select("query_id", "rank", "vec_id", "score"))


def _prepare_vectors(rows: DataFrame, vector: str, number: str) -> DataFrame:
    rows = rows.select(
        F.col("vec_id").cast("long").alias("id"),
        F.col(vector).cast(f"array<{number}>").alias("vector"),
    )
    rows = rows.filter(F.col("id").isNotNull() & is_finite_vector(F.col("vector")))
    norm = F.expr("sqrt(aggregate(vector, 0d, (total, x) -> total + double(x) * x))")
    return (
        rows.groupBy("id").agg(F.max("vector").alias("vector")).withColumn("norm", norm)
    )


def _plan_search(
    items: DataFrame, block_rows: int, opening_rows: int
) -> tuple[list[_BlockRange], list[_BlockRange]]:
    """The blocks that every query searches first, and all the others."""
    buckets = items.groupBy("bucket").agg(F.max("norm"), F.count("*")).collect()
    opening, remaining, covered = [], [], 0
    for bucket, longest, size in sorted(buckets, reverse=True):
        blocks = math.ceil(size / block_rows)
        span = _BlockRange(bucket, longest, blocks, 0, blocks - 1)
        if covered < opening_rows:
            covered += size // blocks
            opening.append(span._replace(last=0))
            span = span._replace(first=1)
        if span.first <= span.last:
            remaining.append(span)
    return opening, remaining


def _min_candidate_norm() -> Column:
    """The length below which no item can reach the query's score to beat."""
    return F.expr(
        f"IF(to_beat > 0 AND norm > 0, to_beat / norm * {1 - _ROUNDING_TOLERANCE}d, 0)"
    )


def _cogroup_tiles(
    queries: DataFrame, items: DataFrame, spans: list[_BlockRange], query_blocks: int
):
    """Both sides grouped by query block, bucket and item block."""
    by_bucket = F.map_from_arrays(
        F.lit([span.bucket for span in spans]).cast("array<long>"),
        F.arrays_zip(
            *(
                F.lit(list(x)).alias(name)
                for name, x in zip(_BlockRange._fields, zip(*spans))
            )
        ),
    )
    asking = (
        queries.select("*", F.explode(by_bucket).alias("bucket", "span"))
        .filter(F.col("span.longest") >= _min_candidate_norm())
        .withColumn("query_block", F.pmod(F.xxhash64("id"), query_blocks).cast("int"))
        .withColumn("block", F.expr("explode(sequence(span.first, span.last))"))
    )
    offered = (
        items.withColumn("span", F.try_element_at(by_bucket, "bucket"))
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("span.blocks")).cast("int"))
        .filter("block BETWEEN span.first AND span.last")
        .withColumn(
            "query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))
        )
    )
    keys = "query_block", "bucket", "block"
    return repartition_and_group(asking.drop("span"), *keys), repartition_and_group(
        offered.drop("span"), *keys
    )


def _search_tile(
    k: int, exclude_own: bool, queries: pa.Table, items: pa.Table
) -> pa.Table:
    number = queries.schema.field("vector").type.value_type
    schema = pa.schema({"query_id": pa.int64(), "vec_id": pa.int64(), "score": number})
    if not (len(queries) and len(items)):
        return schema.empty_table()
    items = items.sort_by([("norm", "descending")])
    width = max(
        1,
        *(pc.max(pc.list_value_length(x["vector"])).as_py() for x in (queries, items)),
    )
    asking = to_padded_matrix(queries["vector"], width)
    offered = to_padded_matrix(items["vector"], width)
    query_ids = queries["id"].to_numpy()
    item_ids = items["id"].to_numpy()
    query_norms = queries["norm"].to_numpy()
    item_norms = items["norm"].to_numpy()
    largest = query_norms.max() * item_norms[0]
    if largest < 2**52:
        # Doubles hold all sums of this size exactly, and multiply much faster.
        asking = asking.astype(np.float64)
        offered = offered.astype(np.float64)
    elif pa.types.is_integer(number) and largest >= 2**63 * (1 - _ROUNDING_TOLERANCE):
        raise OverflowError("inner products of these vectors may not fit 64 bits")

    to_beat = queries["to_beat"].to_numpy()
    to_beat = to_beat - np.abs(to_beat) * _ROUNDING_TOLERANCE
    found = [schema.empty_table()]
    for rows, columns in _candidates(asking, query_norms, to_beat, offered, item_norms):
        scores = asking[rows] @ offered[columns].T
        good = scores >= to_beat[rows, None]
        if len(columns) > k + 1:
            good &= scores >= np.partition(scores, -k - 1, axis=1)[:, [-k - 1]]
        if exclude_own:
            good &= query_ids[rows, None] != item_ids[columns]
        row, column = np.nonzero(good)
        query = query_ids[rows[row]]
        item = item_ids[columns[column]]
        score = scores[good]
        order = np.lexsort([item, -score, query])
        order = order[rank_in_run(query[order]) < k]
        found.append(pa.table([query[order], item[order], score[order]], schema=schema))
    return pa.concat_tables(found).combine_chunks()


def _candidates(
    queries: np.ndarray,
    query_norms: np.ndarray,
    to_beat: np.ndarray,
    items: np.ndarray,
    item_norms: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Queries, each with the items that pruning leaves for them. The longest item comes first."""
    shortest = np.zeros(len(queries))
    np.divide(
        to_beat, query_norms, out=shortest, where=(to_beat > 0) & (query_norms > 0)
    )
    local_threshold = shortest / max(item_norms[0], 1e-300)
    by_coordinates = local_threshold >= _COORDINATE_PRUNING_THRESHOLD
    long_enough = np.searchsorted(-item_norms, -shortest, side="right")

    by_length = np.flatnonzero(~by_coordinates)
    by_length = by_length[np.argsort(long_enough[by_length])]
    for start in range(0, len(by_length), _QUERIES_PER_STRIP):
        strip = by_length[start : start + _QUERIES_PER_STRIP]
        yield strip, np.arange(long_enough[strip[-1]])
    if not by_coordinates.any():
        return

    # An item within some angle of the query makes, with each axis, an angle that is that close to
    # the query's own.
    angles = np.arccos(
        np.clip(items / np.maximum(item_norms, 1e-300)[:, None], -1, 1)
    ).T
    order = np.argsort(angles, axis=1)
    ordered = np.take_along_axis(angles, order, axis=1)
    for row in np.flatnonzero(by_coordinates & (local_threshold <= 1)):
        focus = np.argsort(-np.abs(queries[row]))[:_FOCUS_COORDINATES]
        own = np.arccos(np.clip(queries[row, focus] / query_norms[row], -1, 1))
        leeway = math.acos(local_threshold[row]) + _ROUNDING_TOLERANCE
        low, high = np.searchsorted(
            ordered[focus[0]], [own[0] - leeway, own[0] + leeway]
        )
        near = order[focus[0], low:high]
        within = (np.abs(angles[np.ix_(focus, near)] - own[:, None]) <= leeway).all(
            axis=0
        )
        yield np.array([row]), near[within & (near < long_enough[row])]
