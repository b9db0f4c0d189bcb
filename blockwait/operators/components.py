"""Connected components by iterative edge contraction.

In each iteration, every node takes its smallest neighbour as its parent and then shortcuts to its grandparent, while
all other edges are rewired to their endpoints' parents (Liu and Tarjan, 2019, "Simple concurrent labeling algorithms
for connected components"). This takes O(log^2 n) iterations at worst, and none if the graph is already a star forest.
Parents are computed with partial aggregation and looked up with salted joins, so the edges of a high-degree node are
never concentrated in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
    when,
)

from blockwait.operators.joins import LookupTable
from blockwait.session import materialize


def _canonicalize_edges(
    edges: DataFrame, src: Column | str, dst: Column | str
) -> DataFrame:
    return materialize(
        edges.select(
            greatest(src, dst).alias("a"), least(src, dst).alias("b")
        ).distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints = edges.select(posexplode(array("b", "a")).alias("points", "node"))
    node_degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), count("*").alias("degree")
    )
    return node_degrees.where((col("points") == 1) & (col("degree") > 1)).count() == 0


def _contract_edges(edges: DataFrame) -> DataFrame:
    parent_lookup = LookupTable(
        materialize(
            edges.groupBy(col("a").alias("node")).agg(F.min("b").alias("hook"))
        ),
        ["node"],
    )
    for endpoint in "ab":
        joined = parent_lookup.join_to(edges.withColumn("node", col(endpoint)), "left")
        edges = joined.select(
            *edges.columns, coalesce("hook", "node").alias(f"hook_{endpoint}")
        )
    new_src = when(col("b") == col("hook_a"), col("a")).otherwise(col("hook_a"))
    return _canonicalize_edges(edges.where(new_src != col("hook_b")), new_src, "hook_b")


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return one row per ``node`` in the ``(a, b)`` edges, with the smallest node in its component as ``leader``."""
    canonical_edges = _canonicalize_edges(input_edges, "a", "b")
    edges = canonical_edges.where(col("a") != col("b"))
    while not _is_star_forest(edges):
        edges = _contract_edges(edges)
    with_self_loops = edges.union(canonical_edges.where(col("a") == col("b")))
    endpoints = with_self_loops.select(explode(array("a", "b")).alias("node"), "b")
    return endpoints.groupBy("node").agg(F.min("b").alias("leader"))
