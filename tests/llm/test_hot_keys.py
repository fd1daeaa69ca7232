"""Tests for skew-aware joins where one hot key accounts for a third of the rows."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from slotflow.llm.hot_keys import skew_aware_left_join

pytestmark = pytest.mark.usefixtures("side_by_side")


@pytest.mark.parametrize("hot_keys", [1, 3, 100])
def test_matches_regular_left_join(spark, hot_keys):
    keys = [7, 7, 7, 7, None, None, None, 1, 1, 2, 2, 3, 4]
    values = {7: "a", 2: "b", 3: "c"}
    left_df = spark.createDataFrame(list(enumerate(keys)), "id long, count long")
    lookup_rows = [*values.items(), (None, "d"), (9, "e")]
    lookup_df = spark.createDataFrame(lookup_rows, "count long, value string")
    actual = (
        skew_aware_left_join(left_df, lookup_df, "count", hot_keys)
        .select("id", "value")
        .collect()
    )
    assert sorted(actual) == [(i, values.get(key)) for i, key in enumerate(keys)]
    assert skew_aware_left_join(
        left_df.limit(0), lookup_df, "count", hot_keys
    ).isEmpty()


def test_hot_key_is_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = session.range(0, 30_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS root"
    )
    lookup_df = skewed_df.groupBy("root").agg(F.min("id").alias("leader"))

    def get_max_partition_size(joined_df):
        sizes = joined_df.groupBy(spark_partition_id()).agg(count("leader"))
        return max(size for _, size in sizes.collect())

    assert get_max_partition_size(skewed_df.join(lookup_df, "root")) >= 10_000
    assert (
        get_max_partition_size(
            skew_aware_left_join(skewed_df, lookup_df, "root", hot_keys=16)
        )
        < 5_000
    )
