"""Approximate maximum inner product search (MIPS) using multiprobe cross-polytope LSH.

Each hash function rotates a unit vector with three rounds of random sign flips and a fast Hadamard
transform, then returns the nearest signed axis (Andoni et al., 2015). Each table concatenates
enough hashes to keep its buckets small. A query probes the buckets with the largest projections in
every table, and the candidates in them are reranked by exact inner product.

Rows and queries are shuffled by cell, a range of adjacent buckets. The probe count is the smallest
that reaches the target recall on a sample of the queries.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    exists,
    explode,
    shiftright,
    size,
    sqrt,
    transform,
    xxhash64,
)

from slotflow.functions.arrays import array_sum
from slotflow.llm.vectors import (
    TILE_ROWS,
    Reranker,
    top_k_matches,
    exact_search,
    filter_finite_vectors,
    to_padded_matrices,
    search_cells,
    clean_vectors,
)
from slotflow.sources.scratch import materialize

_ROTATIONS = 3
_VECTORS_PER_BATCH = 256
_PROBES_PER_BATCH = 2**17

# A cell groups 2**_CELL_BITS adjacent buckets of one table.
_CELL_BITS = 9


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to columns of power-of-two length."""
    length = len(columns)
    result = np.ascontiguousarray(columns / math.sqrt(length))
    for level in range(length.bit_length() - 1):
        low, high = result.reshape(2**level, 2, -1).swapaxes(0, 1)
        low[:], high[:] = low + high, low - high
    return result


def _top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` largest values in each row, largest first."""
    return np.argsort(-values, axis=1, kind="stable")[:, :k]


@dataclass(frozen=True)
class CrossPolytopeHasher:
    """The hash functions for all tables. The high bits of a bucket ID hold its table index.

    `signs` is indexed by table, hash, rotation and component. Hash h of a table produces ``bits[h]``
    bits and uses only as many axes as those bits can encode. `radius` bounds the norm of every row.
    """

    signs: np.ndarray
    bits: tuple[int, ...]
    radius: float

    @classmethod
    def draw(
        cls, dimensions: int, radius: float, tables: int, bits: int, seed: int
    ) -> Self:
        """Sample random hash functions for `tables` tables of ``2**bits`` buckets each."""
        max_hash_bits = dimensions.bit_length() + 1
        bits_per_hash = tuple(
            min(max_hash_bits, bits - used_bits)
            for used_bits in range(0, bits, max_hash_bits)
        )
        shape = (tables, len(bits_per_hash), _ROTATIONS, 2 ** (max_hash_bits - 1), 1)
        signs = np.random.default_rng(seed).choice(np.float32([-1, 1]), shape)
        return cls(signs, bits_per_hash, radius)

    def buckets(self, rows: pa.RecordBatch) -> np.ndarray:
        """Return each row's bucket ID in each table.

        Rows are augmented with an extra component so that they all have the same norm. It is 0 in
        queries, which reduces maximum inner product search to angular nearest neighbour search.
        """
        (points,) = to_padded_matrices(rows, width=self.signs.shape[-2])
        points /= self.radius
        points[:, -1] = np.sqrt(np.maximum(1 - np.square(points).sum(axis=1), 0))
        buckets = np.tile(np.arange(len(self.signs)), (len(points), 1))
        for table, table_buckets in enumerate(buckets.T):
            for bits, projections in zip(self.bits, self._leanings(points, table)):
                table_buckets[:] = table_buckets << bits | projections.argmax(axis=1)
        return buckets

    def probes(self, queries: pa.RecordBatch | pa.Table, num_probes: int) -> np.ndarray:
        """Return each query's `num_probes` highest-scoring buckets in each table, best first."""
        width = self.signs.shape[-2]
        points = to_padded_matrices(queries, width=width)[0][:, :width]
        points[:, -1] = 0
        points /= np.maximum(
            np.abs(points).max(axis=1, keepdims=True), np.finfo(float).tiny
        )
        return np.stack(
            [self._probe(points, t, num_probes) for t in range(len(self.signs))], axis=1
        )

    def _leanings(self, points: np.ndarray, table: int) -> Iterator[np.ndarray]:
        """Yield the rotated points' projections onto the signed axes for each hash of a table."""
        for rotations, bits in zip(self.signs[table], self.bits):
            columns = points.T.astype(np.float32)
            for signs in rotations:
                columns = hadamard_transform(columns * signs)
            axes = columns[: 2 ** (bits - 1)].T
            yield np.hstack([axes, -axes])

    def _probe(self, points: np.ndarray, table: int, num_probes: int) -> np.ndarray:
        buckets, scores = np.full((len(points), 1), table), np.zeros((len(points), 1))
        for bits, projections in zip(self.bits, self._leanings(points, table)):
            axes = _top_k_indices(projections, num_probes)
            # Prune pairs: i * j of them score at least as high as (i-th prefix, j-th axis).
            axes_per_prefix = np.minimum(
                num_probes // np.arange(1, buckets.shape[1] + 1), axes.shape[1]
            )
            prefix_idx = np.repeat(np.arange(len(axes_per_prefix)), axes_per_prefix)
            axis_idx = (
                np.arange(len(prefix_idx))
                - (np.cumsum(axes_per_prefix) - axes_per_prefix)[prefix_idx]
            )
            buckets = buckets[:, prefix_idx] << bits | axes[:, axis_idx]
            scores = scores[:, prefix_idx] + np.take_along_axis(
                projections, axes[:, axis_idx], 1
            )
            top_idx = _top_k_indices(scores, num_probes)
            buckets, scores = (
                np.take_along_axis(values, top_idx, 1) for values in (buckets, scores)
            )
        return buckets


def _nonzero_vectors(rows: DataFrame) -> DataFrame:
    return clean_vectors(rows.filter(exists("embedding", lambda x: x != 0)))


def _split_batches(
    batches: Iterator[pa.RecordBatch], num_probes: int = 1
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks that shrink as `num_probes` grows, as it does with index size."""
    chunk_size = min(max(_PROBES_PER_BATCH // num_probes, 1), _VECTORS_PER_BATCH)
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            yield batch[start : start + chunk_size]


def _count_probes_to_first_hit(
    sample: DataFrame, hasher: CrossPolytopeHasher, max_probes: int
) -> list[int]:
    """Return the sorted probe counts needed for the ``wanted`` neighbours within `max_probes`."""

    def count_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches, max_probes):
            for probed_buckets, neighbour_buckets in zip(
                hasher.probes(batch, max_probes), batch["wanted"].to_pylist()
            ):
                hits = (
                    (probed_buckets == np.c_[buckets]).any(axis=0)
                    for buckets in neighbour_buckets
                )
                probe_counts = [hit.argmax() + 1 for hit in hits if hit.any()]
                yield pa.record_batch({"needed": pa.array(probe_counts, pa.int64())})

    return sorted(
        row.needed for row in sample.mapInArrow(count_probes, "needed long").collect()
    )


@dataclass(frozen=True)
class LshIndex:
    """An LSH index. `rows` has ``vec_id``, ``embedding`` and ``buckets``, one per `hashes` table."""

    rows: DataFrame
    hashes: CrossPolytopeHasher

    @classmethod
    def build(
        cls, rows: DataFrame, tables: int = 8, bucket_rows: int = 64, seed: int = 0
    ) -> Self:
        """Index all valid nonzero vectors, with an average of `bucket_rows` rows per bucket."""
        squares = transform(col("embedding").cast("array<double>"), lambda x: x * x)
        norm = sqrt(array_sum(squares, "double"))
        stats = filter_finite_vectors(rows).agg(
            F.count("*"), F.max(size("embedding")), F.max(norm)
        )
        count, dimensions, radius = stats.first()
        bits = round(math.log2(max(count / bucket_rows, 2)))
        hasher = CrossPolytopeHasher.draw(
            dimensions or 1, radius or 1.0, tables, bits, seed
        )

        def assign_buckets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _split_batches(batches):
                buckets = hasher.buckets(batch).ravel()
                offsets = np.arange(0, len(buckets) + 1, tables)
                yield batch.append_column(
                    "buckets", pa.ListArray.from_arrays(offsets, buckets)
                )

        rows = _nonzero_vectors(rows)
        schema = f"{rows.schema.toDDL()}, buckets array<long>"
        return cls(materialize(rows.mapInArrow(assign_buckets, schema)), hasher)

    def probes_for(
        self, queries: DataFrame, k: int, recall: float, max_queries: int = 256
    ) -> int:
        """Return the minimum number of probes per table that reaches the target `recall` at `k`.

        Ground truth comes from a brute-force search of all rows for at most `max_queries` queries.
        Probes are generated on the executors; the driver collects only one count per true neighbour.
        """
        sample = (
            _nonzero_vectors(queries).orderBy(xxhash64("vec_id")).limit(max_queries)
        )
        sample = materialize(sample)
        ground_truth = broadcast(exact_search(self.rows, sample, k))
        by_query = self.rows.join(ground_truth, "vec_id").groupBy(
            col("query_id").alias("vec_id")
        )
        neighbour_buckets = by_query.agg(collect_list("buckets").alias("wanted"))
        num_partitions = min(
            sample.sparkSession.sparkContext.defaultParallelism, max_queries
        )
        sample = materialize(
            sample.join(neighbour_buckets, "vec_id").repartition(num_partitions)
        )
        num_neighbours = sample.agg(F.sum(size("wanted"))).first()[0]
        if not num_neighbours:
            return 1
        required_hits = math.ceil(recall * num_neighbours)
        for max_probes in (4**power for power in itertools.count(3)):
            if (
                len(
                    probe_counts := _count_probes_to_first_hit(
                        sample, self.hashes, max_probes
                    )
                )
                >= required_hits
            ):
                return probe_counts[required_hits - 1]

    def search(
        self, queries: DataFrame, k: int, num_probes: int, tile_rows: int = TILE_ROWS
    ) -> DataFrame:
        """Return each query's top `k` matches from its first `num_probes` buckets in every table."""
        hasher = self.hashes
        cell_bits = min(_CELL_BITS, sum(hasher.bits))

        def generate_probes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _split_batches(batches, num_probes):
                buckets = np.sort(
                    hasher.probes(batch, num_probes).reshape(len(batch), -1)
                )
                cells = buckets >> cell_bits
                offsets = np.flatnonzero(np.diff(cells, prepend=-1))
                by_cell = pa.ListArray.from_arrays(
                    np.append(offsets, cells.size), buckets.ravel()
                )
                cell_probes = batch.take(offsets // cells.shape[1]).append_column(
                    "buckets", by_cell
                )
                yield cell_probes.append_column(
                    "cell", pa.array(cells.ravel()[offsets])
                )

        def rerank(shard: pa.Table, query_block: pa.Table) -> pa.Table:
            shard = shard.sort_by("bucket")
            probed_buckets = query_block["buckets"].combine_chunks()
            order = np.argsort(probed_buckets.flatten().to_numpy())
            buckets, offsets = np.unique(
                probed_buckets.flatten().to_numpy()[order], return_index=True
            )
            queries_by_bucket = np.split(
                probed_buckets.value_parent_indices().to_numpy()[order], offsets[1:]
            )
            starts, ends = np.searchsorted(
                shard["bucket"].to_numpy(), [buckets, buckets + 1]
            )
            reranker = Reranker(shard, query_block, k)
            for query_indices, start, end in zip(queries_by_bucket, starts, ends):
                reranker.offer(query_indices, start, end)
            return reranker.matches()

        queries = _nonzero_vectors(queries)
        schema = f"{queries.schema.toDDL()}, buckets array<long>, cell long"
        cell_probes = materialize(queries.mapInArrow(generate_probes, schema))
        entries = self.rows.select(
            "vec_id", "embedding", explode("buckets").alias("bucket")
        )
        entries = entries.withColumn("cell", shiftright("bucket", cell_bits))
        matches = search_cells(entries, cell_probes, rerank, "double", tile_rows)
        return top_k_matches(matches, k)


def nearest_neighbours(
    rows: DataFrame, queries: DataFrame, k: int, recall: float = 0.97
) -> DataFrame:
    """Index the rows and find each query's top `k` by inner product, at about the target `recall`.

    Zero vectors and those dropped by `clean_vectors` are excluded; shorter vectors are zero-padded.
    A query with fewer than `k` candidates falls back to exact search, so it gets fewer than `k`
    matches only if no more exist. If `rows` is empty, so is the result.
    """
    if not 0 < recall <= 1:
        raise ValueError("recall must be above 0 and at most 1")
    index = LshIndex.build(rows)
    queries = materialize(_nonzero_vectors(queries))
    matches = materialize(
        index.search(queries, k, index.probes_for(queries, k, recall))
    )
    complete_query_ids = matches.filter(col("rank") == k).select(
        col("query_id").alias("vec_id")
    )
    fallback_queries = materialize(
        queries.join(complete_query_ids, "vec_id", "left_anti")
    )
    if fallback_queries.isEmpty():
        return matches
    return top_k_matches(
        matches.union(exact_search(index.rows, fallback_queries, k)), k
    )
