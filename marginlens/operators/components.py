"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Path lengths shrink geometrically, and each step needs only a node's minimum neighbour, which is pre-aggregated.
No component or neighbourhood is ever collected into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, greatest, least

from marginlens.operators.joins import look_up
from marginlens.operators.staging import ScratchSpace, stage


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's ``root``, given undirected edges in columns ``a`` and ``b``.

    The root is the minimum node of the component and has no row of its own.
    """
    edges = links.filter("a <> b").select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    with ScratchSpace(links.sparkSession, "components") as scratch:
        edges = scratch.stage(edges.distinct())
        while not (
            non_star_nodes := scratch.stage(_find_non_star_nodes(edges))
        ).isEmpty():
            edges = scratch.stage(
                _small_star(_large_star(edges, non_star_nodes), scratch)
            )
        return stage(edges)


def _find_non_star_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes with a smaller neighbour and degree > 1, with their ``least`` neighbour. Empty at convergence."""
    endpoints = edges.select(explode(array("node", "root")).alias("end"), "root")
    degrees = endpoints.groupBy("end").agg(
        F.min("root").alias("least"), count("*").alias("edges")
    )
    return degrees.filter("least < end AND edges > 1").select(
        col("end").alias("root"), "least"
    )


def _large_star(edges: DataFrame, non_star_nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    return look_up(edges, non_star_nodes, ["root"], "left").select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    root_bounds = edges.groupBy("node").agg(
        F.min("root").alias("least"), F.max("root").alias("greatest")
    )
    multi_root_nodes = scratch.stage(
        root_bounds.filter("least < greatest").drop("greatest")
    )
    updated_edges = look_up(edges, multi_root_nodes, ["node"], "left").select(
        explode(array("node", "root")).alias("node"),
        coalesce("least", "root").alias("least"),
    )
    return (
        updated_edges.filter("node <> least")
        .select("node", col("least").alias("root"))
        .distinct()
    )
