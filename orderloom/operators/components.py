"""Connected components, using the alternating large-star and small-star steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (2014).

The number of iterations is logarithmic in component size, and no step collects a node's
neighbours into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import skew_aware_join
from orderloom.sources.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Compute (`node`, `root`) rows from an edge list with two id columns.

    The root is the lowest id in the node's component. Roots and isolated nodes are omitted.
    """
    src, dst = edge_list.columns
    edges = materialize(
        edge_list.select(
            F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
        )
        .filter(F.col("high") != F.col("low"))
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_large_star(_small_star(edges)))
    return edges.toDF("node", "root")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the lowest of them."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = skew_aware_join(edges, _min_neighbours(edges), ["high"], "inner")
    return joined.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to its lowest neighbour."""
    joined = skew_aware_join(
        edges, _min_neighbours(edges).toDF("low", "lowest"), ["low"]
    )
    return joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node that has a lower neighbour has no other neighbour."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("is_high") == 1) & (F.col("edges") > 1)).isEmpty()
