"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each
step shortens paths by a constant factor, and the edge count never grows. Neighbours are only
aggregated and joined, so the edges of a high-degree node are never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.operators.joins import skew_aware_join
from ratebook.sources import scratch


def connected_components(links: DataFrame) -> DataFrame:
    """Return each `node` and its `component` for a two-column edge list.

    A component is identified by its minimum node, which is itself omitted from the result.
    """
    endpoint_cols = links.columns
    edges = links.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    edges = _materialize_edges(edges.filter(F.col("high") != F.col("low")))
    while not _has_converged(edges):
        edges = _materialize_edges(_small_star(_materialize_edges(_large_star(edges))))
    return edges.toDF("node", "component")


def _materialize_edges(edges: DataFrame) -> DataFrame:
    return scratch.materialize(edges.distinct(), "edges")


def _find_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's minimum lower neighbour, if it has one."""
    joined = skew_aware_join(edges, _find_min_neighbours(edges, "low"), ["low"], "left")
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its minimum neighbour."""
    joined = skew_aware_join(edges, _find_min_neighbours(edges, "high"), ["high"])
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(new_high.alias("high"), F.col("least").alias("low"))


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    node_degrees = (
        edges.unpivot([], ["high", "low"], "end", "node")
        .groupBy("node")
        .agg(
            F.count("*").alias("degree"),
            F.bool_or(F.col("end") == "high").alias("has_lower"),
        )
    )
    return node_degrees.filter(F.col("has_lower") & (F.col("degree") > 1)).isEmpty()
