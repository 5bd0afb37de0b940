"""Connected components for graphs of any size and topology."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.core.keyed import skew_aware_join
from leadmill.core.scratch import Scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component. Edges must have `high` > `low`.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows and path lengths halve with each iteration.
    Only the latest iteration's edges are kept in scratch storage.
    """
    scratch = Scratch()
    while True:
        edges = scratch.materialize(_large_star(edges))
        edges = scratch.materialize(_small_star(edges))
        scratch.keep_only(edges)
        if edges.where("moved").isEmpty():
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's `low` endpoint with that node's smallest lower neighbour, if it has one."""
    joined_df = skew_aware_join(edges, _min_neighbours(edges, "low"), ["low"])
    return joined_df.select(
        "high",
        F.coalesce("lowest", "low").alias("low"),
        F.col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its smallest neighbour."""
    is_rewired = F.col("low") != F.col("lowest")
    return (
        skew_aware_join(edges, _min_neighbours(edges, "high"), ["high"])
        .groupBy(
            F.when(is_rewired, F.col("low")).otherwise(F.col("high")).alias("high"),
            F.col("lowest").alias("low"),
        )
        .agg(F.bool_or(F.col("moved") | is_rewired).alias("moved"))
    )
