"""Link similar sets within candidate groups of any size.

Groups are compared exactly, in tiles. The number of tiles grows quadratically with group size, so
skewed groups are pruned first. Skew has two causes, each with a linear-time mitigation:

- The sets are duplicates. Comparing each with a single pivot links them, and sets in the same
  connected component need no further comparison.
- The sets share one passage and little else. A set with too many items that are exclusive to its
  component cannot reach the threshold with any set outside it, and is dropped.

Both steps repeat as long as they halve the work, and the remainder falls back to tiled comparison.
The result is therefore always the same as an all-pairs comparison within every group.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from kioskledger.analysis.linkage import find_connected_components
from kioskledger.llm.runtime import stored
from kioskledger.llm.tile_links import (
    block_fill_ratio,
    links_in_tiles,
    meets_jaccard_threshold,
)
from kioskledger.operators.joins import build_lookup

# Break-even point: pruning shuffles each set about as often as tiling this many blocks copies it.
SKEWED_GROUP_BLOCKS = 8


def candidate_groups(bucketed: DataFrame) -> DataFrame:
    """Return ``group`` and ``node`` rows for each ``bucket`` that contains two or more nodes.

    Near-duplicates collide in many buckets. Merging buckets with the same minimum node avoids most
    redundant comparisons.
    """
    node_range = F.min("node").alias("group"), F.max("node").alias("highest")
    shared_buckets = build_lookup(bucketed, ["bucket"], *node_range).filter(
        col("group") < col("highest")
    )
    return (
        bucketed.join(shared_buckets.hint("merge"), "bucket")
        .select("group", "node")
        .distinct()
    )


def link_within_groups(
    members: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Link the nodes that share a group and have a Jaccard similarity of at least ``threshold``.

    ``sets`` holds each ``node``'s distinct ``items`` and their count as ``size``. The result maps
    each ``node`` to its ``root``, the minimum node of its component. Roots themselves are omitted.
    """
    members = members.join(sets.select("node", "size"), "node")
    members = members.withColumns({"root": col("node"), "own": lit(0).cast("bigint")})
    roots = members.select("node", "root").limit(0)
    tile_inputs = []
    previous_cost = math.inf
    is_skewed = col("outer_blocks") > SKEWED_GROUP_BLOCKS
    while True:
        members = stored(_filter_unresolved_groups(members))
        skewed = members.filter(is_skewed)
        (cost,) = skewed.agg(F.sum(col("outer_blocks").cast("double"))).first()
        if not cost or cost > previous_cost / 2:
            break
        tile_inputs.append(members.filter(~is_skewed))
        roots = _merge_components(roots, _links_to_pivots(skewed, sets, threshold))
        members = _filter_link_candidates(skewed, roots, sets, threshold)
        previous_cost = cost
    return _merge_components(
        roots, links_in_tiles(reduce(_union, tile_inputs, members), sets, threshold)
    )


def _union(one: DataFrame, other: DataFrame) -> DataFrame:
    return one.unionByName(other)


def _merge_components(roots: DataFrame, links: DataFrame) -> DataFrame:
    return find_connected_components(stored(links.union(roots))).toDF("node", "root")


def _aggregate_per_group(rows: DataFrame, *aggregates: Column) -> DataFrame:
    """Build a per-group lookup with a sort-merge hint, which Spark needs to split a skewed group."""
    return build_lookup(rows, ["group"], *aggregates).hint("merge")


def _filter_unresolved_groups(members: DataFrame) -> DataFrame:
    """Keep the members of multi-component groups, flagging the largest component as ``inner``."""
    components = members.groupBy("group", "root").agg(
        F.sum(block_fill_ratio(col("size"))).alias("fill")
    )
    group_stats = _aggregate_per_group(
        components,
        count("*").alias("parts"),
        F.max(struct("fill", "root"))["root"].alias("inner"),
        ceil(F.max("fill")).alias("inner_blocks"),
        ceil(F.sum("fill") - F.max("fill")).alias("outer_blocks"),
    )
    unresolved = members.join(group_stats.filter(col("parts") > 1), "group")
    return unresolved.withColumn("inner", col("root") == col("inner"))


def _links_to_pivots(
    members: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Compare each group with its pivot: the non-``inner`` member with the fewest ``own`` items."""
    pivot = F.min(struct("inner", "own", xxhash64("group", "node"), "node", "root"))
    with_pivot = members.join(
        _aggregate_per_group(members, pivot.alias("pivot")), "group"
    )
    unlinked = with_pivot.filter(col("root") != col("pivot.root"))
    pairs = unlinked.select("node", col("pivot.node").alias("other_node")).distinct()
    other_sets = sets.select(
        *[col(name).alias(f"other_{name}") for name in sets.columns]
    )
    paired_sets = pairs.join(sets, "node").join(other_sets, "other_node")

    intersection_size = F.size(array_intersect("items", "other_items"))
    union_at_threshold = (col("size") + col("other_size")) / (1 + threshold)
    return paired_sets.filter(
        meets_jaccard_threshold(intersection_size, union_at_threshold, threshold)
    ).select(
        greatest("node", "other_node").alias("high"),
        least("node", "other_node").alias("low"),
    )


def _filter_link_candidates(
    members: DataFrame, roots: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Keep the members that could still link two components, updating ``root`` and ``own``.

    ``own`` counts a set's exclusive items: those found in no other component. For two sets in
    different components, the intersection has no exclusive items, and the union contains all of one
    set plus the other's exclusive items. This gives an upper bound on their Jaccard similarity.
    """
    with_roots = members.select("group", "node", "size").join(roots, "node", "left")
    with_roots = stored(with_roots.withColumn("root", coalesce("root", "node")))
    member_sets = sets.join(with_roots.select("node", "root").distinct(), "node")
    items = member_sets.select("node", "root", explode("items").alias("item"))
    item_stats = build_lookup(
        items, ["item"], (F.min("root") != F.max("root")).alias("several")
    )
    overlaps = (
        items.join(item_stats.filter("several"), "item", "left_semi")
        .groupBy("node")
        .count()
    )

    shared_count, size = col("count"), col("size")
    candidates = with_roots.join(overlaps, "node").filter(
        meets_jaccard_threshold(shared_count, size, threshold)
    )
    candidates = stored(candidates.withColumn("own", size - shared_count))
    with_bounds = candidates.join(
        _aggregate_per_group(candidates, F.min("own").alias("fewest_own")), "group"
    )
    eligible = with_bounds.filter(
        meets_jaccard_threshold(shared_count, size + col("fewest_own"), threshold)
    )
    return eligible.select("group", "node", "size", "root", "own")
