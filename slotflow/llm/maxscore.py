"""Exact top-k search over integer vectors using MaxScore (Turtle and Flood, 1995).

Each vector component is a term whose postings are the rows where it is nonzero. Within a shard, a
query traverses posting lists in descending order of upper bound, and periodically scores the top
candidates in full to raise the top-k threshold. Terms that together cannot reach the threshold are
non-essential: they are only probed for candidates that can still enter the top k.

Components may be negative, so a term's upper bound is its maximum contribution, floored at zero.
A set of terms is bounded both by the sum of their bounds and by their norm in the query times the
row's norm (Cauchy-Schwarz). The first bound prunes sparse vectors and the second prunes dense ones.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, transform

from slotflow.llm.vectors import (
    top_k_matches,
    to_padded_matrices,
    search_shards,
    clean_vectors,
)
from slotflow.sources.scratch import materialize

_LONG = np.iinfo(np.int64)

# Upper bounds are floating point, so inflate them by a margin well above any rounding error.
_ROUNDING_MARGIN = 1 + 1e-9

_TOP_CANDIDATES_PER_MATCH = 16
_PROBES_PER_BATCH = 4


def _postings(column: np.ndarray) -> tuple[np.ndarray | slice, np.ndarray]:
    """Return a term's row indices and weights. A term in most rows is stored dense, without indices."""
    rows = np.flatnonzero(column)
    return (
        (slice(None), column) if 2 * len(rows) > len(column) else (rows, column[rows])
    )


class Shard:
    """An inverted index over one shard that tracks the number of postings traversed or probed."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray):
        self._ids, self._matrix = ids, matrix
        self._columns = np.ascontiguousarray(matrix.T)
        self._postings = [_postings(column) for column in self._columns]
        self._highest = matrix.max(axis=0, initial=0)
        self._lowest = matrix.min(axis=0, initial=0)
        self._lengths = np.linalg.norm(matrix.astype(float), axis=1)
        self._longest = self._lengths.max(initial=0)
        self.postings_read = 0

    def search(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top `k` rows, excluding `query_id`."""
        term_bounds = np.maximum(query * self._highest, query * self._lowest)
        terms = np.flatnonzero(query)
        terms = terms[np.argsort(term_bounds[terms])]
        prefix_norms = (
            np.sqrt(np.cumsum(query[terms].astype(float) ** 2)) * _ROUNDING_MARGIN
        )
        prefix_sums = np.cumsum(term_bounds[terms]).astype(float) * _ROUNDING_MARGIN
        prefix_bounds = np.minimum(prefix_sums, prefix_norms * self._longest)
        is_eligible = self._ids != query_id

        partial_scores = np.zeros(len(self._ids), query.dtype)
        is_seen = np.zeros(len(self._ids), bool)
        threshold = -np.inf
        n_remaining = len(terms)
        step = 1
        while n_essential := np.count_nonzero(prefix_bounds[:n_remaining] >= threshold):
            top_terms = terms[n_remaining - min(n_essential, step) : n_remaining]
            for term in top_terms:
                rows, weights = self._postings[term]
                partial_scores[rows] += weights * query[term]
                is_seen[rows] = True
                self.postings_read += len(weights)
            n_remaining = n_remaining - len(top_terms)
            step = 4 * step
            threshold = max(
                threshold,
                self._kth_score(partial_scores, is_seen & is_eligible, query, k),
            )

        # A row that matches no terms scores 0, so it stays a candidate unless the threshold is positive.
        candidates = np.flatnonzero(is_eligible & (is_seen | (threshold <= 0)))
        scores = partial_scores[candidates]
        for last in range(n_remaining - 1, -1, -_PROBES_PER_BATCH):
            max_gain = np.minimum(
                prefix_bounds[last], prefix_norms[last] * self._lengths[candidates]
            )
            competitive = np.flatnonzero(threshold - scores <= max_gain)
            candidates = candidates[competitive]
            scores = scores[competitive]
            for term in terms[: last + 1][-_PROBES_PER_BATCH:]:
                scores += self._columns[term][candidates] * query[term]
                self.postings_read += len(candidates)
        candidates = candidates[scores >= threshold]
        scores = scores[scores >= threshold]
        top_indices = np.lexsort((self._ids[candidates], -scores))[:k]
        return self._ids[candidates[top_indices]], scores[top_indices]

    def _kth_score(
        self,
        partial_scores: np.ndarray,
        is_candidate: np.ndarray,
        query: np.ndarray,
        k: int,
    ) -> int | float:
        """Return a lower bound on the `k`-th best score, using the top rows by `partial_scores`."""
        candidates = np.flatnonzero(is_candidate)
        limit = _TOP_CANDIDATES_PER_MATCH * k
        if len(candidates) > limit:
            candidates = candidates[
                np.argpartition(partial_scores[candidates], -limit)[-limit:]
            ]
        self.postings_read += len(candidates) * np.count_nonzero(query)
        return (
            np.sort(self._matrix[candidates] @ query)[-k]
            if len(candidates) >= k
            else -np.inf
        )


def top_k(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    scale: float = 1.0,
    shard_rows: int = 16_384,
) -> DataFrame:
    """Return each query's top `k` inner products, quantizing each component x to floor(`scale` * x).

    Vectors dropped by `clean_vectors` are excluded. Zero vectors are kept, and shorter vectors are
    zero-padded. A query matches all rows if there are fewer than `k`, and empty input produces no
    matches. Components and scores that overflow a long are clamped to its range.
    """

    def quantize(df: DataFrame) -> DataFrame:
        quantized = transform("embedding", lambda x: floor(x.cast("double") * scale))
        return materialize(clean_vectors(df).withColumn("embedding", quantized))

    def search(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        matrix, query_matrix = to_padded_matrices(shard, query_block)
        max_abs = np.abs(matrix.astype(float)).max(axis=0, initial=0)
        if (np.abs(query_matrix.astype(float)) @ max_abs).max(
            initial=0
        ) > _LONG.max / 4:
            matrix = matrix.astype(object)
            query_matrix = query_matrix.astype(object)
        results = [np.empty((3, 0), np.int64)]
        if len(shard):
            index = Shard(shard["vec_id"].to_numpy(), matrix)
            for query_id, query in zip(query_block["vec_id"].to_numpy(), query_matrix):
                ids, scores = index.search(query_id, query, k)
                scores = scores.clip(_LONG.min, _LONG.max).astype(np.int64)
                results.append(np.stack([np.full(len(ids), query_id), ids, scores]))
        return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])

    matches = search_shards(
        quantize(rows), quantize(queries), search, "long", shard_rows
    )
    return top_k_matches(matches, k)
