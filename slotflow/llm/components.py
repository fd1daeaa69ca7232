"""Connected components via alternating large-star and small-star steps (Kiveris et al., 2014).

Each step uses a partial aggregation and a `skew_aware_left_join`, so no single task receives all
edges of a high-degree node. The step count is logarithmic in component size, whatever its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from slotflow.llm.hot_keys import skew_aware_left_join
from slotflow.sources.scratch import materialize


def _with_min_neighbour(edges: DataFrame, join_key: str) -> DataFrame:
    """Add ``lowest``: the `join_key` node's minimum neighbour, or null if it has no smaller one."""
    min_neighbours = edges.groupBy(col("high").alias(join_key)).agg(
        F.min("low").alias("lowest")
    )
    return skew_aware_left_join(edges, min_neighbours, join_key)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return _with_min_neighbour(edges, "low").select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = _with_min_neighbour(edges, "high")
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("lowest").alias("low")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.sum("is_high").alias("down"), count("*").alias("degree")
    )
    return degrees.filter("down > 0 AND degree > 1").count() == 0


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    `input_edges` has two node columns in either order. Self-loops, duplicates and nulls are ignored.
    """
    node_cols = input_edges.columns
    edges = input_edges.select(
        greatest(*node_cols).alias("high"), least(*node_cols).alias("low")
    )
    edges = materialize(edges.filter("high > low"))
    while not _has_converged(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.toDF("node", "root")
