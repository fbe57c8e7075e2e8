"""Chain resolution and connected components for tickers, in a logarithmic number of iterations.

Each iteration is materialized to shared scratch storage, so query plans stay small and losing an
executor costs at most the current iteration. Its output is deleted once the next one is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, struct, when

from candlemill.operators.joins import join_lookup
from candlemill.sources.scratch import materialized, make_iteration_materializer


def resolve_chains(successors: DataFrame) -> DataFrame:
    """Follow each ``node``'s single ``target`` to the end of its chain using pointer jumping.

    Returns ``node``, ``chain_end`` and ``hops``; the last two are null if the chain has a cycle.
    Each iteration replaces a target with that target's target, doubling the distance covered. A
    terminating chain has a node at every smaller distance from its end, so once an iteration
    resolves nothing, only cyclic chains remain. Many chains may merge into one target, so they are
    distributed across tasks to avoid skew.
    """
    is_unresolved = ~col("is_settled")
    checkpoint = make_iteration_materializer()
    paths = checkpoint(successors).select(
        "node",
        "target",
        lit(1).cast("long").alias("hops"),
        lit(False).alias("is_settled"),
    )
    previous_count = None
    while True:
        paths = checkpoint(_double_paths(paths))
        unresolved_count = paths.filter(is_unresolved).count()
        if unresolved_count in (0, previous_count):
            break
        previous_count = unresolved_count
    return paths.select(
        "node",
        when(~is_unresolved, col("target")).alias("chain_end"),
        when(~is_unresolved, col("hops")).alias("hops"),
    )


def _double_paths(paths: DataFrame) -> DataFrame:
    next_paths = paths.select(
        col("node").alias("target"),
        struct("target", "hops", "is_settled").alias("onward"),
    )
    unresolved_paths = paths.filter(~col("is_settled"))
    extended = join_lookup(
        unresolved_paths, next_paths, ["target"], "node", "left"
    ).select(
        "node",
        coalesce("onward.target", "target").alias("target"),
        (col("hops") + coalesce("onward.hops", lit(0))).alias("hops"),
        coalesce("onward.is_settled", lit(True)).alias("is_settled"),
    )
    return paths.filter("is_settled").unionByName(extended)


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has columns ``low`` and ``high`` with ``low < high``. This is the alternating
    large-star/small-star algorithm of Kiveris et al. (2014). The edge count never grows and a
    node's neighbours are only ever aggregated, so high-degree nodes are not a bottleneck.
    """
    checkpoint = make_iteration_materializer()
    edges = checkpoint(edges)
    while not _is_forest_of_stars(edges):
        with materialized(_lowest_neighbours(edges)) as min_neighbours:
            edges = _large_star(edges, min_neighbours)
            with materialized(_lowest_neighbours(edges)) as new_min_neighbours:
                edges = checkpoint(_small_star(edges, new_min_neighbours))
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    joined = join_lookup(
        edges, min_neighbours.withColumnRenamed("high", "low"), ["low"], "high", "left"
    )
    return joined.select(coalesce("lowest", "low").alias("low"), "high")


def _small_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = join_lookup(edges, min_neighbours, ["high"], "low")
    return joined.select(col("lowest").alias("low"), new_high.alias("high")).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    endpoints = edges.unpivot([], ["low", "high"], "end", "node")
    is_unresolved = bool_or(col("end") == "high") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_unresolved.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
