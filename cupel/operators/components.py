"""Connected components of a graph of any size and diameter.

Implements the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and
Beyond" (SoCC 2014). The edge count never grows, and the number of iterations is logarithmic in path
length. Before each iteration, every task also flattens its partition's edges into stars, which
needs no shuffle and saves iterations. Each edge points from its higher node ID to its lower one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.operators import flattening
from cupel.operators.joins import lookup_join
from cupel.storage.scratch import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the lowest node ID in its component.

    ``edges`` must have two integer columns. Root nodes have no row of their own in the result.
    """
    endpoints = [F.col(name).cast("bigint") for name in edges.columns]
    edges = edges.select(
        F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
    )
    edges = edges.filter("high <> low")
    while True:
        flattened = edges.distinct().mapInArrow(
            flattening.flatten, "high bigint, low bigint"
        )
        edges = materialize(flattened, "edges")
        if _is_star_forest(edges):
            return edges.toDF("node", "root")
        edges = _small_star(_large_star(edges), edges)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, points)")
    nodes = endpoints.groupBy("node").agg(
        F.expr("any(points) AND count(*) > 1 AS is_unsettled")
    )
    return nodes.filter("is_unsettled").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the lowest node in its neighbourhood."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    joined = lookup_join(edges, min_neighbours, ["low"], spread_by="high")
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame, materialized_edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the lowest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    joined = lookup_join(
        edges, min_neighbours, ["high"], spread_by="low", skew_like=materialized_edges
    )
    return joined.selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")
