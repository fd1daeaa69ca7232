"""Shared vector search utilities: input validation, bounded-size tiling, and top-k merging.

Searches take rows and queries with the columns ``vec_id`` and ``embedding``, and read no others.
They return ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score`` for the highest inner
products, with ties broken by the smaller id. A query never matches the row with its own id.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    dense_rank,
    desc,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from slotflow.operators.relational import broadcast_if_small
from slotflow.sources.scratch import materialize

TILE_ROWS = 65_536
TILE_QUERIES = 8_192

# Maps a tile's rows and queries to a table of ``query_id``, ``vec_id`` and ``score``.
TileSearch = Callable[[pa.Table, pa.Table], pa.Table]

_PAIRS_PER_BATCH = 2**20
_COMPONENTS_PER_BATCH = 2**20


def filter_finite_vectors(rows: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and a vector with no null or non-finite components.

    Float vectors keep their type, which halves the data transferred; others are cast to double.
    """
    is_float32 = rows.select("embedding").dtypes[0][1] == "array<float>"
    embedding = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    rows = rows.select(col("vec_id").cast("long"), embedding)
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    return rows.filter(col("vec_id").isNotNull() & is_finite)


def clean_vectors(rows: DataFrame) -> DataFrame:
    """Apply `filter_finite_vectors` and deduplicate by ``vec_id``, keeping the first in sort order."""
    return (
        filter_finite_vectors(rows)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def to_padded_matrices(
    *tables: pa.Table | pa.RecordBatch, width: int = 1
) -> list[np.ndarray]:
    """Convert each table's vectors to a long or double matrix, zero-padded to a common width."""
    columns = [
        pa.chunked_array(table["embedding"]).combine_chunks() for table in tables
    ]
    lengths = [column.value_lengths().to_numpy() for column in columns]
    width = max(row_lengths.max(initial=width) for row_lengths in lengths)
    matrices = []
    for column, row_lengths in zip(columns, lengths):
        values = column.flatten().to_numpy()
        matrices.append(
            np.zeros((len(column), width), np.promote_types(values.dtype, np.int64))
        )
        matrices[-1][np.arange(width) < row_lengths[:, None]] = values
    return matrices


def _search_tiles(
    rows: DataFrame, queries: DataFrame, search: TileSearch, score_type: str, *keys: str
) -> DataFrame:
    """Run `search` per tile. Both inputs need the counts of row ``shards`` and query ``blocks``."""

    def group_by_tile(df: DataFrame, hash_col: str, replica_col: str) -> GroupedData:
        # Re-alias the columns: if both sides derive from one table, a cogroup finds them ambiguous.
        aliased_cols = (
            col(name).alias(name) for name in df.drop("shards", "blocks").columns
        )
        bucket = pmod(xxhash64("vec_id"), col(f"{hash_col}s")).alias(hash_col)
        replica = explode(sequence(lit(0), col(f"{replica_col}s").cast("long") - 1))
        tiles = df.select(*aliased_cols, bucket, replica.alias(replica_col))
        return tiles.groupBy(*keys, "shard", "block")

    cogrouped = group_by_tile(rows, "shard", "block").cogroup(
        group_by_tile(queries, "block", "shard")
    )
    return cogrouped.applyInArrow(
        search, f"query_id long, vec_id long, score {score_type}"
    )


def search_shards(
    rows: DataFrame,
    queries: DataFrame,
    search: TileSearch,
    score_type: str,
    tile_rows: int,
) -> DataFrame:
    """Run `search` for every query block against every shard of about `tile_rows` rows."""
    splits = {
        "shards": rows.count() / tile_rows,
        "blocks": queries.count() / TILE_QUERIES,
    }
    split_cols = {name: lit(max(math.ceil(count), 1)) for name, count in splits.items()}
    return _search_tiles(
        rows.withColumns(split_cols),
        queries.withColumns(split_cols),
        search,
        score_type,
    )


def search_cells(
    rows: DataFrame,
    queries: DataFrame,
    search: TileSearch,
    score_type: str,
    tile_rows: int,
) -> DataFrame:
    """Run a tiled search like `search_shards` within each ``cell``.

    Each cell's rows and queries are split according to their counts, so tile size stays bounded
    even for heavily skewed cells.
    """

    def count_splits(df: DataFrame, split_size: int, name: str) -> DataFrame:
        return df.groupBy("cell").agg(ceil(F.count("*") / split_size).alias(name))

    splits = count_splits(rows, tile_rows, "shards").join(
        count_splits(queries, TILE_QUERIES, "blocks"), "cell"
    )
    splits = broadcast_if_small(splits)
    inputs = rows.join(splits, "cell"), queries.join(splits, "cell")
    return _search_tiles(*inputs, search, score_type, "cell")


def top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return the top `k` distinct matches per query. Spark also prunes before the shuffle."""
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k).distinct()


class Reranker:
    """Tracks the top `k` candidates for each query in a tile, by exact inner product.

    Rounding in a matrix product varies by position, which would break ties between equal vectors
    arbitrarily. It is only used to build a shortlist, which is rescored in a fixed summation order.
    """

    def __init__(self, rows: pa.Table, queries: pa.Table, k: int):
        self._ids = rows["vec_id"].to_numpy()
        self._query_ids = queries["vec_id"].to_numpy()
        self._vectors, self._queries = to_padded_matrices(rows, queries)
        self._best = np.full((len(queries), k), -np.inf)
        magnitude = np.abs(self._queries) @ np.abs(self._vectors).max(axis=0, initial=0)
        self._slack = 4 * self._vectors.shape[1] * np.finfo(float).eps * magnitude
        self._shortlist = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        self._unsettled = 0

    def offer(self, query_indices: np.ndarray, start: int, end: int) -> None:
        """Score the rows in ``[start, end)`` as candidates for the queries at `query_indices`."""
        batch_size = max(_PAIRS_PER_BATCH // max(end - start, 1), 1)
        k = self._best.shape[1]
        for batch in (
            query_indices[i : i + batch_size]
            for i in range(0, len(query_indices), batch_size)
        ):
            scores = self._queries[batch] @ self._vectors[start:end].T
            not_self = self._query_ids[batch, None] != self._ids[start:end]
            merged_scores = np.hstack(
                [self._best[batch], np.where(not_self, scores, -np.inf)]
            )
            self._best[batch] = np.partition(merged_scores, -k)[:, -k:]
            query, row = np.nonzero(not_self & (scores >= self._floors(batch)[:, None]))
            self._shortlist.append((batch[query], start + row, scores[query, row]))
            self._unsettled += len(row)
            if self._unsettled > _PAIRS_PER_BATCH:
                self._settle()

    def matches(self) -> pa.Table:
        """Return ``query_id``, ``vec_id`` and ``score`` for the current top candidates."""
        query, row, scores = self._settle()
        columns = [self._query_ids[query], self._ids[row], scores]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    def _floors(self, query_indices: np.ndarray) -> np.ndarray:
        return self._best[query_indices, 0] - self._slack[query_indices]

    def _settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        query, row, scores = map(np.concatenate, zip(*self._shortlist))
        meets_cutoff = scores >= self._floors(query)
        query, row, scores = (
            query[meets_cutoff],
            row[meets_cutoff],
            scores[meets_cutoff],
        )
        batch_size = max(_COMPONENTS_PER_BATCH // self._vectors.shape[1], 1)
        for batch in (slice(i, i + batch_size) for i in range(0, len(row), batch_size)):
            scores[batch] = (
                self._queries[query[batch]] * self._vectors[row[batch]]
            ).sum(axis=1)
        order = np.lexsort((self._ids[row], -scores, query))
        ranks = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        top_k = order[ranks < self._best.shape[1]]
        self._shortlist, self._unsettled = [
            (query[top_k], row[top_k], scores[top_k])
        ], 0
        return self._shortlist[0]


def exact_search(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Run a tiled brute-force search, which serves as ground truth for evaluating an index."""

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        reranker = Reranker(shard, block, k)
        reranker.offer(np.arange(len(block)), 0, len(shard))
        return reranker.matches()

    inputs = (df.select("vec_id", "embedding") for df in (rows, queries))
    return top_k_matches(search_shards(*inputs, search_tile, "double", TILE_ROWS), k)


def compute_recall(retrieved: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ground-truth matches retrieved, or 1 if the ground truth is empty."""
    ground_truth = materialize(ground_truth)
    missed = ground_truth.join(retrieved, ["query_id", "vec_id"], "left_anti")
    return 1 - missed.count() / max(ground_truth.count(), 1)
