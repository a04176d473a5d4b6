"""Iterative graph algorithms built on joins and aggregations."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feltlake.plans.scratch import checkpoint, scratch_scope, spill
from feltlake.plans.skew import lookup_join


def iterate(
    state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    n_iterations: int,
    store_every: int = 7,
) -> DataFrame:
    """Apply ``step`` a fixed number of times, materializing every ``store_every`` iterations.

    Iterations between materializations reuse the shuffle of any DataFrame joined to the state. A
    ``step`` that references the state twice doubles the plan size on each iteration, so it needs a
    lower ``store_every``.
    """
    for iteration in range(1, n_iterations + 1):
        state = step(state)
        if iteration % store_every == 0 and iteration < n_iterations:
            state = spill(state)
    return state


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` is an undirected edge list with two columns. Roots have no output row of their own.
    Uses the alternating large-star and small-star steps of Kiveris et al. (2014), so long chains
    converge in a logarithmic number of iterations. No step collects an adjacency list, so
    high-degree nodes are safe.
    """
    src_col, dst_col = edges.columns
    directed_edges = edges.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    with scratch_scope():
        current_edges = spill(directed_edges)
        while not _is_star_forest(current_edges):
            current_edges = spill(_small_star(_large_star(current_edges)))
        return checkpoint(current_edges)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbors = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("smallest")
    )
    new_edges = lookup_join(edges, min_neighbors, ["root"]).selectExpr(
        "node", "coalesce(smallest, root) AS root"
    )
    return new_edges.distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbors = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    new_edges = lookup_join(edges, min_neighbors, ["node"]).selectExpr(
        "IF(root = smallest, node, root) AS node", "smallest AS root"
    )
    return new_edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has no other edges."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    node_flags = endpoints.groupBy("node").agg(
        (F.max("points") & (F.count("*") > 1)).alias("tangled")
    )
    return node_flags.filter("tangled").isEmpty()
