"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never grows, and
the number of iterations scales with the logarithm of a component's size rather than with its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.skew import salted_join
from holdfast.sources.storage import checkpoint


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Given edges between integer ids `a` and `b`, return each `node` with its smallest reachable id as `component`.

    The smallest node of each component is omitted from the result.
    """
    oriented_df = pairs_df.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges_df = checkpoint(oriented_df.distinct())
    while not _is_star_forest(edges_df):
        edges_df = checkpoint(_large_star(checkpoint(_small_star(edges_df))))
    return edges_df.selectExpr("high AS node", "low AS component")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    joined_df = salted_join(edges_df, _min_neighbours(edges_df), ["high"], by="low")
    return joined_df.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour, if that is smaller than the node."""
    joined_df = salted_join(
        edges_df,
        _min_neighbours(edges_df).withColumnRenamed("high", "low"),
        ["low"],
        by="high",
        how="left",
    )
    return joined_df.selectExpr("high", "coalesce(lowest, low) AS low").distinct()


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("lowest"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree one."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, true, low, false) AS (node, is_high)"
    )
    node_status_df = endpoints_df.groupBy("node").agg(
        F.expr("any(is_high) AND count(*) > 1 AS unsettled")
    )
    return not node_status_df.agg(F.bool_or("unsettled")).first()[0]
