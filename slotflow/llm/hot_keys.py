"""Joins on heavily skewed keys.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. It
skips joins against an aggregate on the same key, which is the usual way to label a group's rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc

MAX_HOT_KEYS = 16_384


def skew_aware_left_join(
    df: DataFrame, lookup: DataFrame, join_key: str, hot_keys: int = MAX_HOT_KEYS
) -> DataFrame:
    """Left join `df` to `lookup`, which must have at most one small row per `join_key`.

    Rows with one of the `hot_keys` most frequent keys use a broadcast join against just those lookup
    entries. Only the rest are shuffled, so no key sends more than 1/`hot_keys` of the rows to a
    task. `df` is read three times and should be materialized. Null keys never match.
    """
    key_counts = df.groupBy(col(join_key).alias("key")).count()
    top_keys = key_counts.orderBy(desc("count"), "key").limit(hot_keys)
    hot_keys_df = broadcast(top_keys.select(col("key").alias(join_key)))
    hot_lookup = broadcast(lookup.join(hot_keys_df, join_key, "left_semi"))
    hot_joined = df.join(hot_keys_df, join_key, "left_semi").join(
        hot_lookup, join_key, "left"
    )
    return hot_joined.unionByName(
        df.join(hot_keys_df, join_key, "left_anti").join(lookup, join_key, "left")
    )
