"""Connect similar sets within each group, using bounded-size tiles instead of emitting all pairs."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from kioskledger.llm.arrays import group_indices
from kioskledger.llm.runtime import prepare_workers
from kioskledger.operators.partitioning import repartition_for_explode

SETS_PER_BLOCK = 1_024
ITEMS_PER_BLOCK = 2**19
_MAX_MATRIX_CELLS = 2**22
_ROUNDING_TOLERANCE = 1e-9


def meets_jaccard_threshold(
    intersection: Column | np.ndarray, union: Column | np.ndarray, threshold: float
):
    """Return whether the given intersection and union sizes meet the Jaccard threshold."""
    return intersection >= (threshold - _ROUNDING_TOLERANCE) * union


def block_fill_ratio(size: Column) -> Column:
    """Return the fraction of a block's capacity used by a set of the given size."""
    return least(greatest(size / ITEMS_PER_BLOCK, lit(1 / SETS_PER_BLOCK)), lit(1.0))


def links_in_tiles(
    members_df: DataFrame, sets_df: DataFrame, threshold: float
) -> DataFrame:
    """Return edges from ``high`` to ``low`` that connect the similar sets within each ``group``.

    A group's members are hash-partitioned into ``outer_blocks``, or into ``inner_blocks`` if they
    are flagged ``inner`` (already known to be connected). A tile is a pair of blocks, at least one
    of them outer. Each tile emits fewer edges than it has members.
    """
    outer = col("outer_blocks")
    inner = col("inner_blocks")
    node_hash = xxhash64("node")
    block = when(col("inner"), outer + pmod(node_hash, inner)).otherwise(
        pmod(node_hash, outer)
    )
    paired_blocks = sequence(
        lit(0), when(col("inner"), outer).otherwise(outer + inner) - 1
    )
    exploded_df = members_df.join(sets_df, "node").select(
        "group",
        "node",
        "items",
        block.alias("block"),
        explode(paired_blocks).alias("other"),
    )
    tile = struct("group", least("block", "other"), greatest("block", "other")).alias(
        "tile"
    )
    side = (col("block") - col("other")).alias("side")
    prepare_workers(members_df.sparkSession)
    return (
        repartition_for_explode(exploded_df.select(tile, side, "node", "items"), "tile")
        .groupBy("tile")
        .applyInArrow(
            lambda rows: _find_tile_edges(rows, threshold), "high bigint, low bigint"
        )
    )


def _find_tile_edges(tile: pa.Table, threshold: float) -> pa.Table:
    tile = tile.sort_by("node")
    nodes = tile["node"].to_numpy()
    side = tile["side"].to_numpy()
    sizes = pc.list_value_length(tile["items"]).to_numpy()
    left = np.flatnonzero(side <= 0)
    right = np.flatnonzero(side >= 0)

    intersections = _intersection_sizes(
        pc.list_flatten(tile["items"]).to_numpy(), sizes, left, right
    )
    unions = sizes[left, None] + sizes[right] - intersections
    rows, columns = np.nonzero(
        meets_jaccard_threshold(intersections, unions, threshold)
    )
    roots = nodes[_label_connected_components(len(nodes), left[rows], right[columns])]
    return pa.table({"high": nodes[roots < nodes], "low": roots[roots < nodes]})


def _intersection_sizes(
    items: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute exact pairwise intersection sizes by multiplying set membership matrices."""
    item_ids, _ = pd.factorize(items)
    is_shared = np.bincount(item_ids) > 1
    set_indices = group_indices(sizes)[is_shared[item_ids]]
    chunk_width = 1 + min(is_shared.sum(), _MAX_MATRIX_CELLS // len(sizes))
    chunk_ids, columns = np.divmod(
        np.cumsum(is_shared)[item_ids[is_shared[item_ids]]], chunk_width
    )

    intersections = np.zeros((len(left), len(right)))
    for chunk_id in range(chunk_ids.max(initial=-1) + 1):
        membership = np.zeros((len(sizes), chunk_width), np.float32)
        membership[
            set_indices[chunk_ids == chunk_id], columns[chunk_ids == chunk_id]
        ] = 1
        intersections += membership[left] @ membership[right].T
    return intersections


def _label_connected_components(
    count: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    roots = np.arange(count)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots
