"""Spatial partitioning of vector groups into cells that fit in a single task.

The learning operators pack their grouping columns into one struct, ``group``, in which nulls
compare equal. A group that is too large for one task is split along a Z-order curve, so each cell
covers a compact region and distant cells never need to be joined.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from spindlecast.functions.vectors import (
    bounding_box,
    min_squared_distance,
    max_squared_distance,
)
from spindlecast.numerics.arrays import to_matrix
from spindlecast.numerics.geometry import z_order
from spindlecast.operators.joins import LookupTable, null_safe_join
from spindlecast.operators.ordering import add_row_numbers
from spindlecast.operators.partitioning import max_tasks, repartition_and_group, spread
from spindlecast.workspace import materialize

# Oversized groups are split into this many times more cells than necessary, because the cost of a
# cell is quadratic in its size.
_REFINEMENT_FACTOR = 4

# A cell is shuffled as a single row, so its vector count is capped regardless of task capacity.
MAX_CELL_SIZE = 20_000

# Groups with at least this many vectors get a dedicated task, for up to _MAX_HEAVY_GROUPS groups.
_HEAVY_GROUP_THRESHOLD = 4000
_MAX_HEAVY_GROUPS = 2000

# Number of cells that share one shuffled copy of a block, which is replicated after the shuffle.
_CELLS_PER_STRIPE = 64

# Branching factor of the bounding box hierarchy: the number of adjacent boxes per parent box.
_BRANCHING = 32


def group_key(group_cols: Sequence[str]) -> Column:
    """Pack ``group_cols`` into the ``group`` struct. With no columns, all rows form one group."""
    return F.struct(*group_cols or [F.lit(True).alias("all_rows")]).alias("group")


def group_columns(group_cols: Sequence[str]) -> list[Column]:
    """Unpack the struct built by :func:`group_key` into its original columns."""
    return [F.col("group")[column].alias(column) for column in group_cols]


def estimate_cell_count(num_rows: int, capacity: int) -> int:
    """Estimate the number of cells needed for ``num_rows`` rows."""
    return num_rows * _REFINEMENT_FACTOR // min(capacity, MAX_CELL_SIZE)


def split_by_size(
    points: DataFrame, capacity: int
) -> tuple[GroupedData, DataFrame | None]:
    """Separate groups of at most ``capacity`` rows from oversized groups.

    Returns the small groups, grouped for a solver, and the rows of the oversized groups, if any.
    """
    group_sizes = points.groupBy("group").count()
    max_size, total_rows = (
        group_sizes.agg(F.max("count"), F.sum("count")).fillna(0).first()
    )
    small_groups, large_groups = points, None
    if max_size > capacity:
        oversized_keys = LookupTable(
            group_sizes.filter(F.col("count") > capacity), ["group"]
        )
        small_groups = oversized_keys.join(points, "left_anti")
        large_groups = materialize(oversized_keys.join(points, "left_semi"))
    if min(max_size, capacity) >= _HEAVY_GROUP_THRESHOLD:
        small_group_sizes = group_sizes.filter(F.col("count") <= capacity)
        return (
            _partition_largest_first(
                small_groups,
                small_group_sizes,
                estimate_cell_count(total_rows, capacity),
            ),
            large_groups,
        )
    return (
        repartition_and_group(
            small_groups, "group", tasks=estimate_cell_count(total_rows, capacity)
        ),
        large_groups,
    )


def _partition_largest_first(
    points: DataFrame, group_sizes: DataFrame, num_tasks: int
) -> GroupedData:
    """Give each heavy group its own task, largest first, and hash the rest into about ``num_tasks``.

    This avoids skew: hash partitioning could put several heavy groups in one task and leave other
    cores idle.
    """
    heavy_groups = group_sizes.filter(F.col("count") >= _HEAVY_GROUP_THRESHOLD).orderBy(
        F.desc("count")
    )
    group_hashes = (
        heavy_groups.limit(_MAX_HEAVY_GROUPS)
        .select(F.xxhash64("group"))
        .toArrow()[0]
        .unique()
    )
    task_lookup = pa.table(
        {"digest": group_hashes, "task": np.arange(len(group_hashes), dtype=np.int32)}
    )
    task_lookup = F.broadcast(points.sparkSession.createDataFrame(task_lookup))
    num_shared_tasks = min(max(num_tasks, 1), max_tasks(points))
    task_id = F.coalesce(
        "task", len(group_hashes) + F.pmod("digest", F.lit(num_shared_tasks))
    ).cast("int")
    return (
        null_safe_join(
            points.withColumn("digest", F.xxhash64("group")),
            task_lookup,
            ["digest"],
            "left",
        )
        .select(*points.columns, task_id.alias("task"))
        .repartitionById(len(group_hashes) + num_shared_tasks, "task")
        .groupBy("task", "group")
    )


def z_order_key(seed: int = 0) -> Column:
    """Return the Z-order sort key of ``features``. The seed changes which neighbours get separated."""

    @F.arrow_udf("binary")
    def encode_z_order(features: pa.Array) -> pa.Array:
        # A batch may contain groups with different vector lengths.
        lengths = features.value_lengths().to_numpy()
        key_arrays = []
        for length in np.unique(lengths):
            keys = z_order(to_matrix(features.filter(lengths == length)), seed)
            key_type = pa.binary(keys.shape[1])
            buffers = [None, pa.py_buffer(keys.tobytes())]
            key_arrays.append(
                pa.Array.from_buffers(key_type, len(keys), buffers).cast(pa.binary())
            )
        return pa.concat_arrays(key_arrays).take(
            np.argsort(np.argsort(lengths, kind="stable"))
        )

    return encode_z_order("features")


def assign_cells(points: DataFrame, capacity: int) -> DataFrame:
    """Split each group into equal-sized cells of at most ``capacity`` rows with nearby ``features``.

    Adds ``cell``, ``seq`` (the row number within the group) and ``key_rows`` (the group size).
    """
    keyed_points = materialize(points.withColumn("position", z_order_key()))
    group_size = F.col("key_rows")
    capacity = min(capacity, MAX_CELL_SIZE)
    num_cells = F.when(group_size <= capacity, 1).otherwise(
        F.ceil(group_size * _REFINEMENT_FACTOR / capacity)
    )
    cell_id = F.floor((F.col("seq") - 1) / F.ceil(group_size / num_cells))
    return (
        add_row_numbers(keyed_points, ["group"], ["position"])
        .withColumn("cell", cell_id)
        .drop("position")
    )


def pack_cells(points: DataFrame, capacity: int) -> DataFrame:
    """Aggregate to one row per cell, with its rows in the ``points`` array and their bounding ``box``."""
    fields = [column for column in points.columns if column != "group"]
    cells = assign_cells(points, capacity).groupBy("group", "cell")
    packed = cells.agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("points"))
    return materialize(
        packed.withColumn("box", bounding_box(F.col("points.features"))), bulky=True
    )


def _coarsen_boxes(boxes: DataFrame, id_col: str, *extra_aggs: Column) -> DataFrame:
    """Merge bounding boxes, numbered in Z-order by ``id_col``, into the next level of parent boxes."""
    parent_id = F.expr(f"{id_col} DIV {_BRANCHING}").alias(id_col)
    corners = F.concat(F.collect_list("box.low"), F.collect_list("box.high"))
    return boxes.groupBy("group", parent_id).agg(
        bounding_box(corners).alias("box"), *extra_aggs
    )


def _find_nearby_pairs(cells: DataFrame, blocks: DataFrame, last: int) -> DataFrame:
    """Find the (``cell``, ``block``) ID pairs whose bounding boxes are within range.

    ``last`` is the largest ID. Two boxes are compared only if their parent boxes are within range.
    """
    parent_ids = [
        F.expr(f"{n} DIV {_BRANCHING}").alias(f"{n}_parent") for n in ("cell", "block")
    ]
    pairs = cells.select("group", "cell", parent_ids[0], F.col("box").alias("cell_box"))
    if last < _BRANCHING:
        pairs = pairs.join(blocks, "group")
    else:
        max_reach = F.max("reach").alias("reach")
        parent_boxes = _coarsen_boxes(cells, "cell"), _coarsen_boxes(
            blocks, "block", max_reach
        )
        parent_pairs = _find_nearby_pairs(*parent_boxes, last // _BRANCHING).toDF(
            "group", "cell_parent", "block_parent"
        )
        candidate_blocks = parent_pairs.join(
            blocks.select("*", parent_ids[1]), ["group", "block_parent"]
        )
        pairs = pairs.join(candidate_blocks, ["group", "cell_parent"])
    boxes = F.col("cell_box"), F.col("box")
    min_distance = min_squared_distance(*boxes)
    max_distance = max_squared_distance(*boxes)
    threshold = F.coalesce(
        "reach",
        F.min(max_distance).over(Window.partitionBy("group", "cell")) * (1 + 1e-6),
    )
    return (
        pairs.withColumn("near", min_distance <= threshold)
        .filter("near")
        .select("group", "cell", "block")
    )


def join_nearby_blocks(cells: DataFrame, blocks: DataFrame) -> DataFrame:
    """Spatially join each packed cell to the nearby ``blocks`` in its group.

    Each block has a ``block`` ID in Z-order, a bounding ``box``, a ``members`` array and a squared
    search radius ``reach``. If ``reach`` is null, the block matches every cell for which it could be
    the nearest block. Only bounding boxes are shuffled until the matching pairs are known.
    """
    ids = cells.select("cell").union(blocks.select("block"))
    pairs = _find_nearby_pairs(
        cells.select("group", "cell", "box"),
        blocks.select("group", "block", "box", "reach"),
        last=ids.agg(F.max("cell")).first()[0] or 0,
    ).withColumn("stripe", F.floor(F.col("cell") / _CELLS_PER_STRIPE))
    # A block may match every cell, so shuffle it once per stripe and replicate it afterwards.
    cells_by_stripe = pairs.groupBy("group", "block", "stripe").agg(
        F.collect_list("cell").alias("cell")
    )
    stripe_blocks = cells_by_stripe.join(blocks.drop("box"), ["group", "block"])
    repartitioned = spread(stripe_blocks, "group", "block", "stripe")
    cell_blocks = repartitioned.withColumn("cell", F.explode("cell")).drop("stripe")
    return spread(
        cell_blocks.join(cells.drop("box"), ["group", "cell"]), "group", "cell", "block"
    )
