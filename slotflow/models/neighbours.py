"""Approximate nearest neighbour search for lanes with similar profiles at other sites.

The search uses a forest of random partition trees. Each tree rotates the profiles and repeatedly
bisects every axis, so its leaves are in Z-order. Splitting that order into equal-sized *cells*
keeps most similar profiles together regardless of their distribution. Lanes are compared exactly
within their cell of each tree, so the per-lane cost of a pass is independent of dataset size.

The stopping criterion is approximate recall: passes with new trees are added until the results for
a sample of lanes are nearly as close as their true neighbours, which are found by brute force.
"""

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    col,
    dense_rank,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from slotflow.operators.matrices import as_matrix
from slotflow.operators.relational import broadcast_if_small, number_rows, union_all
from slotflow.schema import DETECTOR, HOURS_PER_DAY, LANE, SITE
from slotflow.sources.scratch import materialize

# A neighbour counts towards recall if it is within this multiple of the true k-th nearest distance.
TOLERANCE = 1.1

SAMPLED_LANES = 256
TREES_PER_PASS = 6

# Cells grow with each pass, so the worst case terminates with an exact search.
_CELL_GROWTH = 1.5

_MATCH_SCHEMA = f"{SITE} bigint, {DETECTOR} int, neighbour_site bigint, neighbour_detector int, distance double"


def _profile_matrix(rows: pa.Table) -> np.ndarray:
    return as_matrix(rows["profile"], HOURS_PER_DAY)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    norms = np.add.outer((left * left).sum(axis=1), (right * right).sum(axis=1))
    return np.maximum(norms - 2 * left @ right.T, 0)


def _assign_leaves(
    sample: np.ndarray, trees: range, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each row once per ``tree`` with its ``leaf``, a Z-order key with one bit per split."""
    centre = np.median(sample, axis=0)
    scale = (
        np.median(np.linalg.norm(sample - centre, axis=1)) / np.sqrt(HOURS_PER_DAY)
        or 1.0
    )
    for batch, tree in ((batch, tree) for batch in batches for tree in trees):
        rng = np.random.default_rng(tree)
        rotation = np.linalg.qr(rng.standard_normal((HOURS_PER_DAY, HOURS_PER_DAY))).Q
        projected = (_profile_matrix(batch) - centre) @ rotation / scale + rng.normal(
            0, 0.2, HOURS_PER_DAY
        )
        quantized = ((np.arctan(projected) / np.pi + 0.5) * 0xFFFF).astype(">u2")
        bits = np.unpackbits(quantized[:, :, None].view(np.uint8), axis=2).swapaxes(
            1, 2
        )
        paths = np.packbits(bits.reshape(len(batch), -1), axis=1)
        leaves = pa.array(map(bytes, paths), pa.binary())
        yield batch.append_column("tree", pa.repeat(tree, len(batch))).append_column(
            "leaf", leaves
        )


def _match_block(count: int, queries: pa.Table, candidates: pa.Table) -> pa.Table:
    """Find each query's `count` nearest candidates from other sites within one block."""
    query_vectors = _profile_matrix(queries)
    candidate_vectors = _profile_matrix(candidates)
    sq_distances = _squared_distances(query_vectors, candidate_vectors)
    sq_distances[
        np.equal.outer(queries[SITE].to_numpy(), candidates[SITE].to_numpy())
    ] = np.inf
    nearest = np.argpartition(
        sq_distances, min(count, len(candidate_vectors)) - 1, axis=1
    )[:, :count]
    query_idx, position = np.nonzero(
        np.isfinite(np.take_along_axis(sq_distances, nearest, axis=1))
    )
    match_idx = nearest[query_idx, position]
    return pa.table(
        {
            SITE: queries[SITE].take(query_idx),
            DETECTOR: queries[DETECTOR].take(query_idx),
            "neighbour_site": candidates[SITE].take(match_idx),
            "neighbour_detector": candidates[DETECTOR].take(match_idx),
            "distance": np.linalg.norm(
                query_vectors[query_idx] - candidate_vectors[match_idx], axis=1
            ),
        }
    )


def _top_k_nearest(matches: DataFrame, count: int) -> DataFrame:
    """Keep each lane's `count` nearest distinct matches. Spark also prunes before the shuffle."""
    window = Window.partitionBy(*LANE).orderBy(
        "distance", "neighbour_site", "neighbour_detector"
    )
    ranked = matches.withColumn("neighbour_rank", dense_rank().over(window))
    return materialize(ranked.filter(col("neighbour_rank") <= count).distinct())


def _search_within_cells(
    queries: DataFrame, candidates: DataFrame, count: int, block_rows: int
) -> DataFrame:
    """Match each query within its ``cell``, splitting both sides of large cells into blocks."""

    def count_blocks(rows: DataFrame, side: str) -> DataFrame:
        return rows.groupBy("cell").agg(
            ceil(F.count("*") / block_rows).alias(f"{side}_blocks")
        )

    def group_by_block(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        bucket = pmod(xxhash64(*LANE), col(f"{side}_blocks")) + 1
        replica = explode(sequence(lit(1), col(f"{other_side}_blocks")))
        # Re-alias each side's columns to avoid ambiguous references in the cogroup.
        aliased_cols = (col(name).alias(name) for name in ("cell", *LANE, "profile"))
        return (
            rows.join(block_counts, "cell")
            .select(*aliased_cols, bucket.alias(side), replica.alias(other_side))
            .groupBy("cell", "seeker", "candidate")
        )

    candidate_blocks = count_blocks(candidates, "candidate")
    block_counts = broadcast_if_small(
        count_blocks(queries, "seeker").join(candidate_blocks, "cell")
    )
    cogrouped = group_by_block(queries, "seeker", "candidate").cogroup(
        group_by_block(candidates, "candidate", "seeker")
    )
    return cogrouped.applyInArrow(
        lambda left, right: _match_block(count, left, right), _MATCH_SCHEMA
    )


def _in_cells(
    profiles: DataFrame, sample: np.ndarray, trees: range, cell_rows: float
) -> DataFrame:
    schema = f"{profiles.schema.toNullable().toDDL()}, tree long, leaf binary"
    with_leaves = profiles.mapInArrow(partial(_assign_leaves, sample, trees), schema)
    # Break ties by hash so that identical profiles from different sites are interleaved.
    with_tiebreaker = with_leaves.withColumn("mix", xxhash64("tree", *LANE))
    numbered = number_rows(with_tiebreaker, ("tree", "leaf", "mix"), "position")
    return numbered.withColumn("cell", floor((col("position") + 0.5) / cell_rows))


def _approximate_recall(matches: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of the sampled lanes' matches that are within the distance tolerance."""
    limits = ground_truth.groupBy(*LANE).agg(
        (F.max("distance") * TOLERANCE).alias("limit")
    )
    sample_matches = matches.join(broadcast(limits), list(LANE))
    recall = sample_matches.agg(
        avg((col("distance") <= col("limit")).cast("int"))
    ).first()[0]
    return 1.0 if recall is None else recall


def find_similar_lanes(
    profiles: DataFrame,
    count: int = 5,
    good_share: float = 0.98,
    cell_rows: int = 400,
    block_rows: int = 2_000,
) -> DataFrame:
    """Find each lane's `count` approximate nearest neighbours at other sites, ranked by exact distance.

    `good_share` is the target fraction within `TOLERANCE` of the true k-th distance, estimated on a
    sample. A lane gets fewer neighbours only if no more exist. `cell_rows` is the initial cell
    size; `block_rows` only controls how the work is partitioned.
    """
    all_lanes = materialize(profiles.select(*LANE, "profile", lit(0).alias("cell")))
    profiles = all_lanes.drop("cell")
    lane_count = all_lanes.count()
    lane_hash = xxhash64(*LANE)
    sample = materialize(all_lanes.orderBy(lane_hash).limit(SAMPLED_LANES))
    ground_truth = _top_k_nearest(
        _search_within_cells(sample, all_lanes, count, block_rows), count
    )

    # Fallback candidates give every lane enough matches at other sites, even if its cells have none.
    site_rank = row_number().over(Window.partitionBy(SITE).orderBy(lane_hash))
    capped_per_site = all_lanes.withColumn("place", site_rank).filter(
        col("place") <= count
    )
    fallback = materialize(capped_per_site.orderBy(lane_hash).limit(2 * count))
    matches = (
        _search_within_cells(all_lanes, fallback, count, block_rows)
        if lane_count
        else ground_truth
    )

    for pass_index in itertools.count() if lane_count else ():
        cells_per_tree = -(-lane_count // (cell_rows * _CELL_GROWTH**pass_index))
        first_tree = pass_index * TREES_PER_PASS
        trees = range(
            first_tree, first_tree + (TREES_PER_PASS if cells_per_tree > 1 else 1)
        )
        cells = _in_cells(
            profiles,
            _profile_matrix(sample.toArrow()),
            trees,
            lane_count / cells_per_tree,
        )
        matches = _top_k_nearest(
            union_all(matches, _search_within_cells(cells, cells, count, block_rows)),
            count,
        )
        if (
            cells_per_tree == 1
            or _approximate_recall(matches, ground_truth) >= good_share
        ):
            break
    return matches.select(
        *LANE, "neighbour_rank", "neighbour_site", "neighbour_detector", "distance"
    )
