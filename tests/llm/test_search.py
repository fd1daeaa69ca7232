"""Test vector search against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from slotflow.llm import cross_polytope, maxscore, vectors
from tests.llm.corpora import make_embeddings_df

pytestmark = pytest.mark.usefixtures("side_by_side")

INVALID_ROWS = [
    (900, None),
    (901, [1.0, None]),
    (902, [math.nan]),
    (903, [-math.inf]),
    (None, [9.0]),
]


def make_random_rows(count, dimensions, scale_sigma=0.0):
    rng = np.random.default_rng(count)
    points = rng.standard_normal((count, dimensions)) * rng.lognormal(
        0, scale_sigma, (count, 1)
    )
    return list(enumerate(points.tolist()))


def brute_force_search(rows, query_stride, k):
    matches = []
    for query_id, query in (row for row in rows if row[0] % query_stride == 0):
        scores = [
            (-sum(a * b for a, b in zip(query, v)), i) for i, v in rows if i != query_id
        ]
        matches += [
            (query_id, n + 1, i, -s) for n, (s, i) in enumerate(sorted(scores)[:k])
        ]
    return sorted(matches)


def run(search, spark, rows, query_stride, k, **options):
    embeddings_df = make_embeddings_df(spark, rows)
    result_df = search(
        embeddings_df,
        embeddings_df.filter(f"vec_id % {query_stride} = 0"),
        k,
        **options,
    )
    return sorted(map(tuple, result_df.collect()))


def test_maxscore_is_exact_across_shards(spark):
    rows = make_random_rows(150, 6) + [(200 + i, [2.0] * 6) for i in range(25)]
    rows += [(300, [0.0] * 6), (310, []), (320, [-0.5]), (331, [3e14, -3e14, 1e13])]
    quantized = [(i, [math.floor(8 * x) for x in vector]) for i, vector in rows]
    duplicates = [rows[0], (10, [99.0])]
    actual = run(
        maxscore.top_k,
        spark,
        rows + INVALID_ROWS + duplicates,
        10,
        10,
        scale=8,
        shard_rows=40,
    )
    assert actual == brute_force_search(quantized, 10, 10)


def test_overflowing_scores_are_clamped_to_long_range(spark):
    actual = run(
        maxscore.top_k,
        spark,
        [(0, [1e30]), (1, [1e15]), (2, [-1e15]), (3, [0.0])],
        9,
        5,
    )
    assert actual == [(0, 1, 1, 2**63 - 1), (0, 2, 3, 0), (0, 3, 2, -(2**63))]


@pytest.mark.parametrize("density", [0.02, 0.3, 1.0])
@pytest.mark.parametrize("lowest", [-9, 0])
def test_maxscore_is_exact_on_sparse_signed_and_tied_rows(density, lowest):
    rng = np.random.default_rng(1)
    matrix = rng.integers(lowest, 10, (400, 12)) * (rng.random((400, 12)) < density)
    shard = maxscore.Shard(np.arange(400), matrix)
    for query_id, query in [*enumerate(matrix[:40]), *enumerate(-matrix[:10])]:
        ranked = sorted((-s, i) for i, s in enumerate(matrix @ query) if i != query_id)
        ids, scores = shard.search(query_id, query, 5)
        assert list(zip(-scores, ids)) == ranked[:5]


def test_maxscore_skips_most_postings_of_low_impact_terms():
    matrix = np.random.default_rng(2).integers(1, 10, (2_000, 30))
    matrix[:, 0] *= 200
    shard = maxscore.Shard(np.arange(2_000), matrix)
    shard.search(0, matrix[0], 10)
    assert shard.postings_read < matrix.size / 4


def test_maxscore_skips_a_third_of_postings_for_dense_random_vectors():
    points = np.random.default_rng(3).standard_normal((16_000, 64))
    matrix = np.floor(
        1024 * points / np.linalg.norm(points, axis=1, keepdims=True)
    ).astype(int)
    shard = maxscore.Shard(np.arange(len(matrix)), matrix)
    for query_id, query in enumerate(matrix[:20]):
        _, scores = shard.search(query_id, query, 10)
        assert (
            list(scores)
            == sorted(np.delete(matrix @ query, query_id), reverse=True)[:10]
        )
    assert shard.postings_read < 20 * matrix.size * 2 / 3


def test_hadamard_transform_matches_matrix_multiplication():
    matrix = (
        np.array([[(-1) ** (i & j).bit_count() for j in range(16)] for i in range(16)])
        / 4
    )
    columns = np.random.default_rng(0).standard_normal((16, 3))
    np.testing.assert_allclose(
        cross_polytope.hadamard_transform(columns), matrix @ columns
    )


def test_probe_sequence_has_stable_prefix_and_visits_each_bucket_once():
    hasher = cross_polytope.CrossPolytopeHasher.draw(
        dimensions=6, radius=1.0, tables=2, bits=10, seed=0
    )
    queries = pa.table({"embedding": [vector for _, vector in make_random_rows(5, 6)]})
    all_probes = hasher.probes(queries, 2**10)
    assert (np.sort(all_probes.reshape(5, -1)) == np.arange(2 * 2**10)).all()
    for n_probes in (1, 7, 100):
        assert (hasher.probes(queries, n_probes) == all_probes[:, :, :n_probes]).all()


def test_tuned_probe_count_is_minimum_for_target_recall(spark):
    rows = make_random_rows(1_000, 12)
    embeddings_df = make_embeddings_df(spark, rows)
    expected = {(q, v) for q, _, v, _ in brute_force_search(rows, 50, 10)}
    queries_df = embeddings_df.filter("vec_id % 50 = 0")
    index = cross_polytope.LshIndex.build(embeddings_df, tables=1, bucket_rows=1)

    def measure_recall(n_probes):
        actual = (
            index.search(queries_df, 10, n_probes)
            .select("query_id", "vec_id")
            .collect()
        )
        return len(expected & set(map(tuple, actual))) / len(expected)

    n_probes = index.probes_for(queries_df, 10, 0.95)
    assert measure_recall(n_probes - 1) < 0.95 <= measure_recall(n_probes)


@pytest.mark.parametrize("spread", [0.0, 0.5])
def test_lsh_reaches_90_percent_recall_probing_a_fraction_of_buckets(spark, spread):
    rows = make_random_rows(3_000, 12, spread)
    embeddings_df = make_embeddings_df(spark, rows)
    queries_df = embeddings_df.filter("vec_id % 30 = 0")
    index = cross_polytope.LshIndex.build(embeddings_df, bucket_rows=3)
    n_probes = index.probes_for(queries_df, 10, 0.97, max_queries=40)
    result_df = index.search(queries_df, 10, n_probes, tile_rows=1_000).cache()
    expected = brute_force_search(rows, 30, 10)
    assert len(index.hashes.bits) > 1 and n_probes < 2 ** sum(index.hashes.bits) / 8
    assert (
        vectors.compute_recall(
            result_df, spark.createDataFrame(expected, result_df.schema)
        )
        >= 0.9
    )
    for query_id, _, vec_id, score in result_df.collect():
        assert score == pytest.approx(np.dot(rows[query_id][1], rows[vec_id][1]), 1e-12)
    result_df.unpersist()


def test_breaks_ties_by_smallest_id_and_ignores_invalid_vectors(spark):
    rows = make_random_rows(200, 5) + [
        (200 + i, [0.7, 2.1, 3.3, 1.9, 0.3]) for i in range(100)
    ]
    rows.append((400, [1.5]))
    input_rows = [*rows, *INVALID_ROWS, rows[0], (500, [0.0] * 5), (510, [])]
    actual = run(cross_polytope.nearest_neighbours, spark, input_rows, 10, 5, recall=1)
    assert [row[:3] for row in actual] == [
        row[:3] for row in brute_force_search(rows, 10, 5)
    ]


def test_float_embeddings_keep_their_type_and_are_scored_as_doubles(spark):
    rows = [
        (i, np.float32(1e25 * np.array(v)).tolist())
        for i, v in make_random_rows(200, 5)
    ]
    embeddings_df = spark.createDataFrame(
        rows, "vec_id long, embedding array<float>"
    ).coalesce(2)
    assert (
        dict(cross_polytope.LshIndex.build(embeddings_df).rows.dtypes)["embedding"]
        == "array<float>"
    )
    result_df = cross_polytope.nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 10 = 0"), 5, recall=1
    )
    np.testing.assert_allclose(
        sorted(result_df.collect()), brute_force_search(rows, 10, 5), 1e-12
    )


def test_returns_all_candidates_when_fewer_than_k(spark):
    rows = make_random_rows(4, 3)
    actual = run(cross_polytope.nearest_neighbours, spark, rows, 2, 20, recall=0.1)
    assert [row[:3] for row in actual] == [
        row[:3] for row in brute_force_search(rows, 2, 20)
    ]


@pytest.mark.parametrize("search", [maxscore.top_k, cross_polytope.nearest_neighbours])
@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_empty_result_without_candidates(spark, search, rows):
    assert run(search, spark, rows, 1, 3) == []
