"""Test SimHash fingerprints, near-duplicate pairs and groups against a brute-force reference."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from slotflow.llm import simhash
from slotflow.llm.components import connected_components
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text

pytestmark = pytest.mark.usefixtures("side_by_side")


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_groups(rows):
    groups = []
    for i, text in rows:
        fingerprint = reference_fingerprint(text)
        matches = [
            g
            for g in groups
            if any((fingerprint ^ other).bit_count() <= 2 for _, other in g)
        ]
        groups = [g for g in groups if g not in matches] + [
            [(i, fingerprint), *itertools.chain(*matches)]
        ]
    return groups


def smallest_id(group):
    return min((i for i, _ in group if i is not None), default=None)


@pytest.fixture(scope="module")
def rows():
    """Return edge-case rows plus sliding windows over a text, forming chains of near-duplicates."""
    words = generate_text(99, 900).split()
    window_rows = [(900 - i, " ".join(words[i : i + 800])) for i in range(100)]
    return [*make_edge_case_rows(), *window_rows, (None, window_rows[0][1].upper())]


def test_groups_match_brute_force(spark, rows):
    groups = reference_groups(rows)
    assert max((a ^ b).bit_count() for g in groups for _, a in g for _, b in g) > 4
    expected = Counter(
        (i, fingerprint, smallest_id(group))
        for group in groups
        for i, fingerprint in group
    )
    actual = simhash.near_duplicate_groups(make_documents_df(spark, rows)).collect()
    assert (
        Counter((i, fingerprint % 2**64, group) for i, fingerprint, group in actual)
        == expected
    )


def test_deduplication_keeps_one_row_per_group(spark, rows):
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = Counter(map(smallest_id, reference_groups(rows)))
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == expected


@pytest.mark.parametrize(("max_distance", "segments"), [(2, 2), (3, 3), (1, 2)])
def test_index_finds_all_pairs_with_skewed_buckets(spark, max_distance, segments):
    rng = random.Random(3)
    base = rng.getrandbits(64)
    bits = [0, 1, 20, 21, 31, 32, 33, 43, 62, 63]
    fingerprints = {
        base ^ sum(1 << b for b in rng.sample(bits, rng.randrange(5)))
        for _ in range(200)
    }
    fingerprints |= {
        base ^ rng.getrandbits(12) << shift for shift in (0, 52) for _ in range(700)
    }
    fingerprints = np.array(sorted(fingerprints), np.uint64)
    distances = np.bitwise_count(fingerprints[:, None] ^ fingerprints)
    signed = fingerprints.view(np.int64)
    is_near = (distances > 0) & (distances <= max_distance)
    expected = set(map(frozenset, signed[np.argwhere(is_near)]))
    fingerprints_df = spark.createDataFrame(
        [(int(value),) for value in signed], "fingerprint long"
    )
    actual = simhash.find_near_pairs(
        fingerprints_df.coalesce(2), max_distance, segments
    ).collect()
    assert set(map(frozenset, actual)) == expected


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = random.Random(5).sample(range(300), 300)
    edges = [
        *itertools.pairwise(chain),
        *((2_000, leaf) for leaf in range(1_000, 1_500)),
    ]
    edges += [(7_000, 7_000), (None, 7_001), edges[0]]
    actual = connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    expected = [(node, 0) for node in range(1, 300)] + [
        (n, 1_000) for n in range(1_001, 1_500)
    ]
    assert sorted(map(tuple, actual)) == [*expected, (2_000, 1_000)]


def test_empty_input_returns_no_groups(spark):
    assert simhash.near_duplicate_groups(make_documents_df(spark, [])).collect() == []
    assert simhash.drop_near_duplicates(make_documents_df(spark, [])).collect() == []
