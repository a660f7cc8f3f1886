"""Connected components, computed locally within a bounded tile or distributed over the cluster."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindlecast.operators.joins import LookupTable
from spindlecast.workspace import materialize

# Per-tile output for each connected node: a member of its component and its edge count in the tile.
FOREST_SCHEMA = "id long, other long, n_links long"


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union row pairs in place. ``roots`` maps each row to the lowest index in its component.

    This invariant must hold on entry and is preserved.
    """
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def build_spanning_forest(
    ids: np.ndarray, roots: np.ndarray, n_links: np.ndarray
) -> pa.Table:
    """Reduce a tile's edges to a spanning forest with at most one row per node."""
    is_connected = (n_links > 0) | (ids[roots] != ids)
    return pa.table({"id": ids, "other": ids[roots], "n_links": n_links}).filter(
        is_connected
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges ``(id, other)``, return each node's smallest reachable id as ``component_id``.

    Component roots are omitted from the output. In each iteration, every node takes its smallest
    neighbour as its parent and shortcuts to its grandparent, and all other edges are redirected to
    the parents (Liu and Tarjan, "Simple concurrent labeling algorithms for connected components",
    2019). Path lengths halve, and the edge count never grows.
    """
    edges = _write_oriented_edges(input_edges, F.col("id"), F.col("other"), F.lit(True))
    while not edges.filter("moved").isEmpty():
        parents = LookupTable(
            edges.groupBy("id").agg(F.min("other").alias("parent")), ["id"]
        )
        with_parent = parents.join(edges).selectExpr(
            "id AS upper", "parent AS hook", "other AS id"
        )
        is_parent_edge = F.col("id") == F.col("hook")
        edges = _write_oriented_edges(
            parents.join(with_parent),
            F.when(is_parent_edge, F.col("upper")).otherwise(F.col("hook")),
            F.coalesce("parent", "id"),
            ~is_parent_edge | F.col("parent").isNotNull(),
        )
    return edges.select("id", F.col("other").alias("component_id"))


def _write_oriented_edges(
    edges: DataFrame, src: Column, dst: Column, moved: Column
) -> DataFrame:
    """Materialize distinct edges, directed from the larger id to the smaller, minus self-loops."""
    endpoints = F.greatest(src, dst).alias("id"), F.least(src, dst).alias("other")
    oriented_edges = edges.select(*endpoints, moved.alias("moved")).filter(
        "id <> other"
    )
    return materialize(
        oriented_edges.groupBy("id", "other").agg(F.max("moved").alias("moved"))
    )
