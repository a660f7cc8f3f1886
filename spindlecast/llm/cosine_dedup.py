"""Exact near-duplicate detection for embeddings, using PCA-ordered tiled comparison.

Unit vectors are rotated onto the principal axes of the whole table. This preserves cosine
similarity and concentrates it in the leading dimensions. Each tile accumulates dot products a few
dimensions at a time. The remainder is bounded by the product of the two suffix norms, so the
computation stops early once no pair can reach the threshold. Vectors that are too far apart on the
first principal axis are never assigned to the same tile.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindlecast.llm.arrays import to_padded_matrix
from spindlecast.llm.components import (
    connected_components,
    build_spanning_forest,
    union_components,
)
from spindlecast.llm.frames import is_finite_vector, with_key_aggregates, workbench
from spindlecast.llm.tiles import link_in_tiles
from spindlecast.numerics.arrays import to_matrix, to_vectors
from spindlecast.operators.joins import lookup_join
from spindlecast.workspace import broadcast_value, materialize

_DIMENSIONS_PER_STEP = 16
_ROWS_PER_STRIP = 128

# Well above the rounding error introduced by the rotation. Similarities this close to the
# threshold are recomputed from the original vectors.
_ROUNDING_TOLERANCE = 1e-9


def cosine_components(
    vectors: DataFrame,
    threshold: float = 0.98,
    within: str | None = None,
    vector_col: str = "embedding",
    block_rows: int = 4096,
) -> DataFrame:
    """Find connected components of vectors with cosine similarity of at least ``threshold``.

    If ``within`` is given, only vectors with the same value in that column are compared.

    Returns one row per ``vec_id`` with ``n_links`` (the number of directly linked vectors),
    ``component_id`` (the smallest id in the component) and ``kept`` (whether the row has that id).

    Vectors that are null, empty or zero, contain a null or non-finite element, or have a null
    ``within`` value are never linked. Shorter vectors are zero-padded. Identical vectors are
    linked, as are pairs exactly at the threshold. Duplicate ids resolve to the maximum vector. Rows
    with a null id are dropped, other columns are ignored, and empty input yields empty output.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must lie between -1 and 1")
    row = F.struct(
        F.col(vector_col).alias("vector"),
        (F.col(within) if within else F.lit(0)).alias("group"),
    )
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), row.alias("row"))
    rows = rows.filter("id IS NOT NULL").groupBy("id").agg(F.max("row").alias("row"))
    is_valid_vector = is_finite_vector(F.col("vector")) & F.exists(
        "vector", lambda x: x != 0
    )
    with workbench(vectors.sparkSession) as save_result:
        valid = rows.select("id", "row.*").filter(
            is_valid_vector & F.col("group").isNotNull()
        )
        members = materialize(
            with_key_aggregates(
                valid, ["group", "vector"], first=F.min("id"), weight=F.count("*")
            )
        )
        deduplicated = members.filter("id = first").drop("first")
        links = materialize(_find_links(deduplicated, threshold, block_rows))
        degrees = links.groupBy("id").agg(F.sum("n_links").alias("near"))
        components = degrees.join(connected_components(links), "id", "left")
        linked = lookup_join(
            members, components.withColumnRenamed("id", "first"), ["first"]
        )
        result = rows.select("id").join(linked, "id", "left")
        result = result.selectExpr(
            "id AS vec_id",
            "nvl(near, 0) + nvl(weight, 1) - 1 AS n_links",
            "coalesce(component_id, first, id) AS component_id",
        )
        return save_result(
            result.withColumn("kept", F.col("vec_id") == F.col("component_id"))
        )


def _find_links(df: DataFrame, threshold: float, block_rows: int) -> DataFrame:
    axes = broadcast_value(df.sparkSession, principal_axes(df.select("vector")))

    @F.arrow_udf("double")
    def project_onto_first_axis(vectors: pa.Array) -> pa.Array:
        return pa.array(
            _normalize_rows(to_padded_matrix(vectors, len(axes.value))) @ axes.value[0]
        )

    def find_tile_links(
        tile: pa.Table, left: np.ndarray, right: np.ndarray
    ) -> pa.Table:
        return _link_tile(tile, left, right, axes.value, threshold)

    max_distance = math.sqrt(2 - 2 * (threshold - _ROUNDING_TOLERANCE))
    banded = df.withColumns(
        {
            "band": F.floor(project_onto_first_axis("vector") / max_distance),
            "load": F.lit(1 / block_rows),
            "clique": F.lit(None).cast("long"),
        }
    )
    return link_in_tiles(materialize(banded), find_tile_links)


def principal_axes(df: DataFrame) -> np.ndarray:
    """Compute the eigenvectors of the second-moment matrix of the normalized ``vector`` column.

    Returns one eigenvector per row, in descending eigenvalue order.
    """
    width = df.agg(F.max(F.size("vector"))).first()[0] or 1
    moments = df.mapInArrow(
        partial(_compute_second_moments, width), "cell long, moment double"
    )
    moments = moments.groupBy("cell").agg(F.sum("moment").alias("moment"))

    def decompose(cells: pa.Table) -> pa.Table:
        matrix = cells.sort_by("cell")["moment"].to_numpy().reshape(width, width)
        axes = np.linalg.eigh(matrix).eigenvectors.T[::-1]
        return pa.table({"place": np.arange(width), "axis": to_vectors(axes)})

    axes = moments.groupBy().applyInArrow(decompose, "place long, axis array<double>")
    axes = axes.toArrow().sort_by("place")
    return to_matrix(axes["axis"]) if len(axes) else np.eye(width)


def _compute_second_moments(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total = np.zeros((width, width))
    for batch in batches:
        unit_vectors = _normalize_rows(to_padded_matrix(batch["vector"], width))
        total += unit_vectors.T @ unit_vectors
    yield pa.record_batch({"cell": np.arange(width * width), "moment": total.ravel()})


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale rows by exact powers of two to keep their squares in range."""
    matrix = matrix.astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    matrix = _rescale_rows(matrix)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _link_tile(
    tile: pa.Table,
    left: np.ndarray,
    right: np.ndarray,
    axes: np.ndarray,
    threshold: float,
) -> pa.Table:
    ids = tile["id"].to_numpy()
    weights = tile["weight"].to_numpy()
    original = _rescale_rows(to_padded_matrix(tile["vector"], len(axes)))
    norms = np.linalg.norm(original, axis=1)
    rotated = original / norms[:, None] @ axes.T
    suffix_norms = np.zeros((len(ids), len(axes) + _DIMENSIONS_PER_STEP))
    suffix_norms[:, : len(axes)] = np.sqrt(np.cumsum(rotated[:, ::-1] ** 2, axis=1))[
        :, ::-1
    ]

    roots = np.arange(len(ids))
    n_links = np.zeros(len(ids), np.int64)
    for start in range(0, len(left), _ROWS_PER_STRIP):
        strip = left[start : start + _ROWS_PER_STRIP]
        candidates = right[start:] if right is left else right
        pair_mask = strip[:, None] < candidates if right is left else True
        rows, columns, cosines = _accumulate_cosines(
            rotated, suffix_norms, strip, candidates, pair_mask, threshold
        )
        near_threshold = np.abs(cosines - threshold) < _ROUNDING_TOLERANCE
        for i in np.flatnonzero(near_threshold.any(axis=1)):
            row = rows[i]
            borderline = columns[near_threshold[i]]
            dot_products = (original[borderline] * original[row]).sum(axis=1)
            cosines[i, near_threshold[i]] = dot_products / (
                norms[borderline] * norms[row]
            )
        linked = cosines >= threshold
        n_links[rows] += linked @ weights[columns]
        n_links[columns] += weights[rows] @ linked
        row_indices, column_indices = np.nonzero(linked)
        union_components(roots, rows[row_indices], columns[column_indices])
    return build_spanning_forest(ids, roots, n_links)


def _accumulate_cosines(
    rotated: np.ndarray,
    suffix_norms: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    pair_mask: np.ndarray | bool,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Prune rows and columns in which no pair selected by ``pair_mask`` can reach the threshold.

    Returns the remaining rows and columns, and their cosine similarities.
    """
    sums = np.where(pair_mask, np.zeros((len(rows), len(columns))), -np.inf)
    for start in range(0, rotated.shape[1], _DIMENSIONS_PER_STEP):
        stop = start + _DIMENSIONS_PER_STEP
        sums += rotated[rows, start:stop] @ rotated[columns, start:stop].T
        upper_bound = sums + np.outer(
            suffix_norms[rows, stop], suffix_norms[columns, stop]
        )
        is_candidate = upper_bound >= threshold - _ROUNDING_TOLERANCE
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        rows = rows[row_mask]
        columns = columns[column_mask]
        sums = sums[np.ix_(row_mask, column_mask)]
        if not len(rows):
            break
    return rows, columns, sums
