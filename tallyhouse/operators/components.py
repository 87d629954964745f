"""Connected components of a graph given as a DataFrame of edges.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The number of iterations grows logarithmically with path length. Each step is a
`min` aggregation and a join, so the neighbors of a high-degree node are never collected in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, least, when

from tallyhouse.operators.joins import lookup
from tallyhouse.storage.scratch import materialize


def _with_min_neighbour(edges_df: DataFrame, endpoint_col: str) -> DataFrame:
    """Add `least`, the minimum of the smaller neighbors of the node in `endpoint_col`, or null if it has none."""
    min_neighbor_df = edges_df.groupBy(col("high").alias(endpoint_col)).agg(
        F.min("low").alias("least")
    )
    return lookup(edges_df, min_neighbor_df, [endpoint_col])


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum node in its neighborhood."""
    return _with_min_neighbour(edges_df, "low").select(
        "high", coalesce("least", "low").alias("low")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum among them."""
    child = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return (
        _with_min_neighbour(edges_df, "high")
        .select(child.alias("high"), col("least").alias("low"))
        .distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf with exactly one parent."""
    nodes = edges_df.unpivot([], ["high", "low"], "side", "node")
    degrees = nodes.groupBy("node").agg(
        count("*").alias("edges"), count_if(col("side") == "high").alias("hangs")
    )
    return degrees.filter("hangs > 0 AND edges > 1").isEmpty()


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each node with the minimum node in its component, given undirected edges in two non-null columns.

    Returns the columns `node` and `component`. The minimum node of each component has no row of its own.
    """
    edges_df = edges_df.select(
        greatest(*edges_df.columns).alias("high"), least(*edges_df.columns).alias("low")
    )
    edges_df = edges_df.filter("high != low")
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)))
    return edges_df.toDF("node", "component")
