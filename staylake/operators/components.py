"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows, and even a long chain converges in a logarithmic number of iterations. Each step is a
min aggregation and a join that never collects adjacency lists, so high-degree nodes are safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.operators.joins import null_safe_join
from staylake.sources.scratch import materialize, release


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each `node` to its `component`, identified by the smallest node id in that component.

    The smallest node of each component is omitted from the output.
    """
    edges = materialize(
        input_edges.select(
            F.greatest(src_col, dst_col).alias("high"),
            F.least(src_col, dst_col).alias("low"),
        )
        .filter("high > low")
        .distinct()
    )
    while not _has_converged(edges):
        previous_edges = edges
        edges = materialize(_small_star(_large_star(edges)))
        release(previous_edges)
    return edges.selectExpr("high AS node", "low AS component")


def _min_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_alias)).agg(
        F.min("low").alias("least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        null_safe_join(edges, _min_neighbours(edges, "low"), ["low"], "left")
        .selectExpr("high", "coalesce(least, low) AS low")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    return (
        null_safe_join(edges, _min_neighbours(edges, "high"), ["high"])
        .selectExpr("if(low = least, high, low) AS high", "least AS low")
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    return (
        edges.selectExpr("stack(2, high, true, low, false) AS (node, is_leaf)")
        .groupBy("node")
        .agg(F.expr("bool_or(is_leaf) AND count(*) > 1").alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
