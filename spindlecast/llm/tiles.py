"""Partition pairwise comparisons of rows in the same or adjacent bands into bounded tasks (tiles).

Input rows have an ``id`` and these columns:

``group``
    Rows in different groups are never compared.
``band``
    An integer. Rows are compared only if their bands differ by at most 1.
``load``
    The fraction of a block's capacity that the row uses.
``clique``
    Rows with the same value do not need to be compared. Null means the row is in no clique.

Each band is hash-partitioned by id into blocks, and a tile contains one or two blocks. A skewed
band therefore produces more tiles rather than larger ones.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindlecast.llm.components import FOREST_SCHEMA
from spindlecast.llm.memory import release_memory
from spindlecast.operators.joins import lookup_join
from spindlecast.operators.partitioning import repartition_and_group

# Maximum number of blocks per band for which sparse tiling still covers every pair.
SPARSE_BLOCKS = 2


def link_in_tiles(
    df: DataFrame,
    link_fn: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table],
    sparse: bool = False,
) -> DataFrame:
    """Call ``link_fn(tile, left, right)`` on each tile and return the resulting forests.

    Each tile is sorted by id. ``left`` and ``right`` are the row indices of its two blocks, and are
    the same array when a block is compared with itself. ``sparse`` tiling pairs each block only
    with itself and its neighbours in a binary tree of blocks, which takes linear work and still
    connects any dense component.
    """
    payload_cols = [
        name for name in df.columns if name not in ("group", "band", "load", "clique")
    ]
    block_counts = df.groupBy("group", "band", "clique").agg(
        F.ceil(F.sum("load")).alias("blocks")
    )
    adjacent_cells = (
        block_counts.select("group", F.struct("band", "clique", "blocks").alias("cell"))
        .withColumn("band", F.expr("explode(sequence(cell.band - 1, cell.band + 1))"))
        .groupBy("group", "band")
        .agg(F.collect_list("cell").alias("cells"))
    )
    block_count_expr = (
        "filter(cells, cell -> cell.band = band AND cell.clique <=> clique)[0].blocks"
    )
    partner_blocks_expr = (
        "array_distinct(array(block, block DIV 2, 2 * block, 2 * block + 1))"
        if sparse
        else "sequence(0, cell.blocks - 1)"
    )
    replicated = (
        lookup_join(df, adjacent_cells, ["group", "band"])
        .withColumn("block", F.pmod(F.xxhash64("id"), F.expr(block_count_expr)))
        .withColumn("cell", F.explode("cells"))
        .filter("(cell.clique = clique) IS NOT TRUE")
        .withColumn("partner", F.explode(F.expr(partner_blocks_expr)))
        .filter("partner < cell.blocks")
    )
    block_key = F.struct("band", "clique", "block")
    partner_key = F.struct("cell.band", "cell.clique", F.col("partner").alias("block"))
    tiles = replicated.select(
        F.struct(
            "group", F.least(block_key, partner_key), F.greatest(block_key, partner_key)
        ).alias("tile"),
        F.when(block_key < partner_key, -1)
        .when(block_key > partner_key, 1)
        .otherwise(0)
        .alias("side"),
        *payload_cols,
    )

    def link_tile(tile: pa.Table) -> pa.Table:
        tile = tile.drop_columns("tile").sort_by("id")
        side = tile["side"].to_numpy()
        left = np.flatnonzero(side <= 0)
        forest = link_fn(tile, left, np.flatnonzero(side > 0) if side[0] else left)
        release_memory()
        return forest

    return repartition_and_group(tiles, "tile").applyInArrow(link_tile, FOREST_SCHEMA)
