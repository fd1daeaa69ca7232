"""Near-duplicate detection using 64-bit SimHash fingerprints and multi-index hashing.

Fingerprints are deduplicated before the search, so a group of exact duplicates costs one row
regardless of its size. Texts are read once and are never shuffled to find the groups.
"""

import itertools
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    inline,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from slotflow.llm.components import connected_components
from slotflow.llm.hot_keys import skew_aware_left_join
from slotflow.llm.ragged import RaggedArray
from slotflow.llm.texts import as_bytes, map_texts, split_words
from slotflow.operators.relational import broadcast_if_small
from slotflow.sources.scratch import materialize

BITS = 64
SEED = 42


def _hash_shingles(shingles: pa.Array) -> np.ndarray:
    hashes = map(xxhash.xxh64_intdigest, as_bytes(shingles), itertools.repeat(SEED))
    return np.fromiter(hashes, np.uint64, len(shingles))


def _majority_bits(hashes: RaggedArray) -> np.ndarray:
    """Return, for each row, the bits that are set in more than half of its hashes."""
    result = np.zeros(len(hashes), np.uint64)
    for bit in range(BITS // 2):
        # Count two bit positions per sum, using its lower and upper 32 bits as separate counters.
        counts = hashes.holding(hashes.values >> bit & (1 << 32 | 1)).reduce(np.add)
        for shift in (0, 32):
            is_majority = 2 * (counts >> shift & 0xFFFFFFFF) > hashes.lengths
            result |= is_majority.astype(np.uint64) << bit + shift
    return result


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text's word shingles, including repeats, as a long.

    A-Z is lowercased and words are split on ASCII whitespace. Each shingle is hashed as the XXH64
    of its space-joined words. A text with fewer than `shingle_words` words forms a single shingle,
    and a text with no words has fingerprint 0.
    """

    def compute_simhash(texts: pa.Array) -> pa.Array:
        words = split_words(pc.ascii_lower(texts))
        lengths = words.value_lengths().to_numpy()
        text_indices = words.value_parent_indices().to_numpy()
        n_windows = max(len(text_indices) - shingle_words + 1, 0)
        shifted = (
            words.values[shift : shift + n_windows] for shift in range(shingle_words)
        )
        in_same_text = text_indices[:n_windows] == text_indices[shingle_words - 1 :]
        hashes = _hash_shingles(pc.binary_join_element_wise(*shifted, " "))[
            in_same_text
        ]
        result = _majority_bits(
            RaggedArray.of_lengths(hashes, np.maximum(lengths - shingle_words + 1, 0))
        )
        is_short = (lengths > 0) & (lengths < shingle_words)
        result[is_short] = _hash_shingles(pc.binary_join(words.filter(is_short), " "))
        return pa.array(result.view(np.int64))

    return map_texts(text, compute_simhash, "long")


def _bit_mask(bits: tuple[int, ...] | range) -> Column:
    return lit(int(np.uint64(sum(1 << bit for bit in bits)).view(np.int64))).cast(
        "long"
    )


def _build_probes(max_distance: int, segments: int) -> list[Column]:
    """Build a struct of each segment's ``mask`` with every ``flip`` in its Hamming ball.

    If the sum of (radius + 1) over all segments exceeds `max_distance`, two fingerprints within
    that distance are within the radius in at least one segment (Norouzi, Punjani and Fleet, 2012).
    """
    probes = []
    for segment in range(segments):
        bits = range(BITS * segment // segments, BITS * (segment + 1) // segments)
        for n_flips in range((max_distance - segment) // segments + 1):
            for flipped in itertools.combinations(bits, n_flips):
                probes.append(
                    struct(
                        _bit_mask(bits).alias("mask"), _bit_mask(flipped).alias("flip")
                    )
                )
    return probes


def _expand_hamming_balls(probes: DataFrame, max_distance: int) -> DataFrame:
    """Enumerate each probe's candidate matches as ``other`` by flipping bits outside its segment."""
    flips = probes.select("fingerprint", "mask", "flip", lit(BITS).alias("bit"))
    for _ in range(max_distance):
        # Bits are chosen in descending order; -1 is a sentinel for no further flips.
        max_bit = when(bit_count("flip") < max_distance, col("bit") - 1)
        candidate_bits = sequence(lit(-1), greatest(max_bit, lit(-1)))
        flips = (
            flips.withColumn("bit", explode(candidate_bits))
            .filter("bit < 0 OR getbit(mask, greatest(bit, 0)) = 0")
            .withColumn("flip", expr("if(bit < 0, flip, flip | shiftleft(1L, bit))"))
        )
    return flips.select("fingerprint", expr("fingerprint ^ flip").alias("other"))


def find_near_pairs(
    fingerprints: DataFrame, max_distance: int = 2, segments: int = 2
) -> DataFrame:
    """Find all (``fingerprint``, ``other``) pairs at a Hamming distance of 1 to `max_distance`.

    The input must be distinct. A pair may appear in either order, and once per segment. If a bucket
    is larger than the Hamming ball outside its segment, the ball is enumerated and looked up
    instead of scanning the bucket. This bounds the cost per probe regardless of bucket skew.
    """
    mask = col("mask")
    fingerprint_col = col("fingerprint")
    probes = fingerprints.select(
        "fingerprint", inline(array(_build_probes(max_distance, segments)))
    )
    probes = probes.withColumn(
        "bucket", fingerprint_col.bitwiseXOR(col("flip")).bitwiseAND(mask)
    )
    probes = probes.filter(col("bucket") <= fingerprint_col.bitwiseAND(mask))
    hash_tables = probes.filter("flip = 0").select(
        "mask", "bucket", fingerprint_col.alias("other")
    )

    join_keys = ["mask", "bucket"]
    ball_size = sum(
        math.comb(BITS - BITS // segments, n_flips)
        for n_flips in range(max_distance + 1)
    )
    hot_buckets = broadcast_if_small(
        hash_tables.groupBy(join_keys).count().filter(col("count") > ball_size)
    )
    scan_pairs = probes.join(hot_buckets, join_keys, "left_anti").join(
        hash_tables, join_keys
    )
    scan_pairs = scan_pairs.filter("flip != 0 OR fingerprint > other").select(
        "fingerprint", "other"
    )
    lookup_pairs = _expand_hamming_balls(
        probes.join(hot_buckets, join_keys, "left_semi"), max_distance
    ).join(fingerprints.select(fingerprint_col.alias("other")), "other", "left_semi")
    distance = bit_count(fingerprint_col.bitwiseXOR(col("other")))
    return scan_pairs.unionByName(lookup_pairs).filter(
        distance.between(1, max_distance)
    )


def _cluster_fingerprints(
    members: DataFrame, max_distance: int, segments: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its smallest ``member`` and component ``root``."""
    fingerprints = materialize(
        members.groupBy("fingerprint").agg(F.min("member").alias("member"))
    )
    roots = connected_components(find_near_pairs(fingerprints, max_distance, segments))
    fingerprints = fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return fingerprints.withColumn("root", coalesce("root", "fingerprint"))


def _get_cluster_representatives(clusters: DataFrame) -> DataFrame:
    return clusters.groupBy("root").agg(F.min("member").alias("leader"))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, segments: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Fingerprints are connected if they differ in at most `max_distance` bits, and ``component_id``
    is the smallest id in the connected component. All texts without words fall into one group.
    Duplicate rows are preserved. Rows with a null id are clustered like any other; a group with
    only null ids has a null ``component_id``.
    """
    members = docs.select(
        col("doc_id").alias("member"),
        fingerprint("text", shingle_words).alias("fingerprint"),
    )
    members = materialize(members)
    clusters = materialize(_cluster_fingerprints(members, max_distance, segments))
    representatives = skew_aware_left_join(
        clusters, _get_cluster_representatives(clusters), "root"
    ).select("fingerprint", "leader")
    assignments = skew_aware_left_join(
        members, materialize(representatives), "fingerprint"
    )
    return assignments.selectExpr(
        "member AS doc_id", "fingerprint", "leader AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, segments: int = 2
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group in `near_duplicate_groups`.

    The row with the smallest ``doc_id`` is kept, with nulls last and ties broken by a hash of the
    text. Among rows with the same id and text, the choice is arbitrary.
    """
    dedup_key = struct(
        col("doc_id").isNull().alias("nameless"),
        "doc_id",
        xxhash64("text").alias("digest"),
    )
    members = docs.select(
        dedup_key.alias("member"),
        fingerprint("text", shingle_words).alias("fingerprint"),
    )
    representatives = _get_cluster_representatives(
        _cluster_fingerprints(members, max_distance, segments)
    ).selectExpr("leader AS member")
    row_number = F.row_number().over(Window.partitionBy("member").orderBy("member"))
    return (
        docs.select(dedup_key.alias("member"), struct("*").alias("row"))
        .withColumn("repeat", row_number)
        .filter("repeat = 1")
        .join(representatives, "member", "left_semi")
        .select("row.*")
    )
