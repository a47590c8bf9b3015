"""Group machines into connected components by shared machine code or location."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    posexplode,
    when,
)

from kioskledger.operators.joins import build_lookup
from kioskledger.schemas import MACHINE_KEY
from kioskledger.storage.scratch import materialize, materialize_as_table


def site_machine_groups(prints: DataFrame) -> DataFrame:
    """Label each machine with its group's smallest code and its counts of codes and locations."""
    distinct_machines = materialize(prints.select(*MACHINE_KEY).distinct())
    min_codes = build_lookup(
        distinct_machines, ["location"], F.min("machine_code").alias("anchor")
    )
    machines = distinct_machines.join(min_codes, "location")

    # One edge from each code to the location's smallest code is enough to connect them all.
    edges = machines.select(
        col("machine_code").alias("high"), col("anchor").alias("low")
    )
    components = find_connected_components(edges.filter(col("high") > col("low")))
    grouped = machines.join(
        components.toDF("machine_code", "root"), "machine_code", "left"
    ).withColumn("group_code", coalesce("root", "machine_code"))
    group_sizes = build_lookup(
        grouped,
        ["group_code"],
        count_distinct("machine_code").alias("group_codes"),
        count_if(col("machine_code") == col("anchor")).alias("group_locations"),
    )
    return grouped.join(group_sizes, "group_code").select(
        *MACHINE_KEY, "group_code", "group_codes", "group_locations"
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its component's smallest node, given edges from ``high`` to ``low``.

    Alternating large-star and small-star steps (Kiveris et al., 2014) roughly halve every path per
    iteration and never add edges. Both use a min aggregation and a join, so a high-degree node's
    neighbours are never collected in one place. A component's smallest node has no row of its own.
    """
    while True:
        edges = materialize_as_table(_small_star(_large_star(edges)).distinct())
        if _is_star_forest(edges):
            return edges


def _with_lowest_neighbour(edges: DataFrame, of: str) -> DataFrame:
    min_neighbours = build_lookup(
        edges.toDF(of, "other"), [of], F.min("other").alias("lowest")
    )
    return edges.join(min_neighbours, of, "left")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's smallest lower neighbour, if any."""
    joined = _with_lowest_neighbour(edges, of="low")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its smallest neighbour."""
    high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = _with_lowest_neighbour(edges, of="high")
    return joined.select(high.alias("high"), col("lowest").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("points", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), count("*").alias("links")
    )
    return nodes.filter((col("points") == 1) & (col("links") > 1)).isEmpty()
