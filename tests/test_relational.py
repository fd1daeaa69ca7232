"""Tests for the generic join, ranking and row numbering operators."""

from pyspark.sql.functions import col, spark_partition_id

from slotflow.operators import relational
from tests.builders import tuples
from tests.plans import get_physical_plan, session_settings


def test_rows_are_numbered_without_gaps_across_partitions(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        keys_df = spark.range(500).select((col("id") * 37 % 500).alias("key"))
        numbered_df = relational.number_rows(keys_df, ["key"], "number", start=10)
    assert numbered_df.select(spark_partition_id()).distinct().count() > 1
    assert tuples(numbered_df) == [(key, key + 10) for key in range(500)]


def test_ties_share_a_rank(spark):
    df = spark.createDataFrame(
        [("a", 5), ("b", 9), (None, 5), ("d", 0)], "name string, n int"
    )
    ranks = tuples(relational.rank_descending(df, "n", "rank"), "name", "rank")
    assert ranks == [(None, 2), ("a", 2), ("b", 1), ("d", 4)]


def test_null_safe_join_matches_null_keys(spark):
    left_df = spark.createDataFrame([(None, "l0"), (1, "l1")], "key int, l string")
    right_df = spark.createDataFrame([(None, "r0"), (2, "r2")], "key int, r string")
    joined_df = relational.join_null_safe(left_df, right_df, ["key"], "full")
    assert tuples(joined_df) == [(None, "l0", "r0"), (1, "l1", None), (2, None, "r2")]


def test_broadcasts_only_within_size_limit(spark):
    def build_join(max_bytes):
        right_df = relational.broadcast_if_small(spark.range(50), max_bytes)
        return spark.range(1000).join(right_df, "id")

    assert "BroadcastHashJoin" in get_physical_plan(build_join(10_000))
    assert "Broadcast" not in get_physical_plan(build_join(100))
    assert build_join(10_000).count() == build_join(100).count() == 50
