"""Byte-level context-tree weighting (CTW), implemented with aggregations and joins.

Each byte is decomposed into eight binary decisions. A tree node is keyed by a context (the previous
d bytes) and a prefix (a leading 1 followed by the bits of the current byte seen so far). Each node
counts its zeros and ones, which give the Krichevsky-Trofimov estimate Pe. Its weighted probability
is Pe at the maximum depth, and otherwise the mean of Pe and the product of its children's weighted
probabilities (Willems, Shtarkov and Tjalkens, 1995).

These values depend only on the counts, not on the order of the text, so aggregated n-gram counts
produce the same tree as running a sequential coder over the whole corpus. A gram is a context plus
the next byte, packed into a long with the oldest byte most significant. Every aggregation in this
module has at most 256 rows per group, regardless of the corpus.
"""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    exp,
    get,
    greatest,
    inline,
    lit,
    log,
    log10,
    log1p,
    map_from_entries,
    shiftright,
    struct,
    try_element_at,
    when,
)

from slotflow.sources.scratch import materialize

MAX_DEPTH = 6

# Levels up to this depth are small enough to broadcast: at most 256 contexts of 255 nodes (< 2 MB).
_BROADCAST_DEPTH = 1

_STIRLING_MIN_COUNT = 32


def _log_gamma(count: Column, offset: float) -> Column:
    """Compute lgamma(count + offset) by table lookup for small counts, else Stirling's series."""
    lookup_table = lit([math.lgamma(n + offset) for n in range(_STIRLING_MIN_COUNT)])
    x = count + offset
    series = (1 / 12 - (1 / 360 - 1 / 1260 / (x * x)) / (x * x)) / x
    stirling = (x - 0.5) * log(x) - x + math.log(2 * math.pi) / 2 + series
    return when(
        count < _STIRLING_MIN_COUNT, get(lookup_table, count.cast("int"))
    ).otherwise(stirling)


def _bit_prefix(bit: int) -> Column:
    return shiftright(col("gram").bitwiseAND(255) + 256, 8 - bit).cast("int")


def _is_bit_set(bit: int) -> Column:
    return col("gram").bitwiseAND(128 >> bit) != 0


def _truncate_context(context: Column, depth: int) -> Column:
    return context.bitwiseAND(256**depth - 1)


def _build_leaf_nodes(grams: DataFrame) -> DataFrame:
    decisions = [
        struct(_bit_prefix(b).alias("prefix"), _is_bit_set(b).alias("one"))
        for b in range(8)
    ]
    context = shiftright("gram", 8).alias("context")
    return (
        grams.select(context, "count", inline(array(decisions)))
        .groupBy("context", "prefix")
        .agg(
            F.sum(when(col("one"), 0).otherwise(col("count"))).alias("zeros"),
            F.sum(when(col("one"), col("count")).otherwise(0)).alias("ones"),
            lit(None).cast("double").alias("log_children"),
        )
    )


def _aggregate_parent_nodes(nodes: DataFrame, depth: int) -> DataFrame:
    return nodes.groupBy(
        _truncate_context(col("context"), depth).alias("context"), "prefix"
    ).agg(
        F.sum("zeros").alias("zeros"),
        F.sum("ones").alias("ones"),
        F.sum("log_weighted").alias("log_children"),
    )


def _add_node_weights(nodes: DataFrame) -> DataFrame:
    """Add ``log_weighted`` and ``trust``, the mixture weight of the node's own estimate."""
    zeros = col("zeros")
    ones = col("ones")
    log_estimate = col("log_estimate")
    log_beta = (
        _log_gamma(zeros, 0.5) + _log_gamma(ones, 0.5) - _log_gamma(zeros + ones, 1.0)
    )
    log_children = col("log_children")
    log_mixture = (
        greatest(log_estimate, log_children)
        + log1p(exp(-F.abs(log_estimate - log_children)))
        - math.log(2)
    )
    return nodes.withColumn("log_estimate", log_beta - math.log(math.pi)).select(
        "context",
        "prefix",
        "zeros",
        "ones",
        coalesce(log_mixture, log_estimate).alias("log_weighted"),
        coalesce(1 / (1 + exp(log_children - log_estimate)), lit(1.0)).alias("trust"),
    )


def _mix_bit_probability(bit: int) -> Column:
    """Mix this level's estimate for a gram's bit with its probability at the child level."""
    node = try_element_at("nodes", _bit_prefix(bit))
    child_prob = col(f"chance_{bit}")
    observed_count = when(_is_bit_set(bit), node["ones"]).otherwise(node["zeros"])
    estimate = (observed_count + 0.5) / (node["zeros"] + node["ones"] + 1)
    return coalesce(
        node["trust"] * estimate + (1 - node["trust"]) * child_prob, child_prob
    )


@dataclass(frozen=True)
class ContextTree:
    """An unpruned context tree, stored as one DataFrame of weighted nodes per depth, root first."""

    levels: tuple[DataFrame, ...]

    @classmethod
    def grow(cls, grams: DataFrame, depth: int) -> Self:
        """Build the tree from n-gram counts: ``gram`` (`depth` + 1 bytes) and ``count``."""
        if not 0 <= depth <= MAX_DEPTH:
            raise ValueError(f"depth must be between 0 and {MAX_DEPTH}")
        levels = [materialize(_add_node_weights(_build_leaf_nodes(grams)))]
        for parent_depth in reversed(range(depth)):
            levels.insert(
                0,
                materialize(
                    _add_node_weights(_aggregate_parent_nodes(levels[0], parent_depth))
                ),
            )
        return cls(tuple(levels))

    @property
    def depth(self) -> int:
        """The maximum context length in bytes."""
        return len(self.levels) - 1

    def predict(self, grams: DataFrame) -> DataFrame:
        """Add ``log10``, the log probability of the last byte of each ``gram`` given its context.

        A node unseen in training predicts a probability of 0.5, as do all of its descendants.
        """
        input_cols = grams.columns
        prob_cols = [f"chance_{bit}" for bit in range(8)]
        grams = grams.select(*input_cols, *(lit(0.5).alias(name) for name in prob_cols))
        entry = struct("prefix", struct("zeros", "ones", "trust"))
        for depth, level in reversed(list(enumerate(self.levels))):
            nodes = map_from_entries(collect_list(entry)).alias("nodes")
            nodes_by_context = level.groupBy("context").agg(nodes)
            contexts = (
                broadcast(nodes_by_context)
                if depth <= _BROADCAST_DEPTH
                else nodes_by_context.hint("merge")
            )
            grams = (
                grams.withColumn(
                    "context", _truncate_context(shiftright("gram", 8), depth)
                )
                .join(contexts, "context", "left")
                .select(
                    *input_cols,
                    *(
                        _mix_bit_probability(bit).alias(name)
                        for bit, name in enumerate(prob_cols)
                    ),
                )
            )
        return grams.select(*input_cols, sum(map(log10, prob_cols)).alias("log10"))
