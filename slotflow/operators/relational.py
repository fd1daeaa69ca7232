"""Generic join, ranking and row numbering helpers that stay distributed at any input size."""

import functools
import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    get,
    inline,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
    struct,
    to_json,
)

from slotflow.sources.scratch import materialize

MAX_BROADCAST_BYTES = 64 * 1024**2

# Number of low bits that ``monotonically_increasing_id`` uses for the row index in a partition.
_ROW_BITS = 33


def broadcast_calendar(per_date: DataFrame) -> DataFrame:
    """Broadcast a table of a few values per date (at most 3.7 million rows for years 1 to 9999)."""
    return broadcast(per_date)


def broadcast_if_small(
    rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize a join side and add a broadcast hint if its size is at most `max_bytes`.

    A larger side uses a sort-merge join, where adaptive query execution handles skewed keys.
    """
    rows = materialize(rows)
    size_bytes = rows.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    return broadcast(rows) if size_bytes <= max_bytes else rows.hint("merge")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the shared columns `keys` using null-safe equality."""
    right_keys = {key: f"right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_keys), conditions, how)
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, right_key) for key, right_key in right_keys.items()}
        )
    return joined.drop(*right_keys.values())


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs
    )


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters and lambdas do not re-evaluate them.

    After a plain ``withColumn`` the optimizer inlines the whole expression into every filter that
    references it. A generator acts as an optimization barrier.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(values)))


def rank_descending(rows: DataFrame, count_col: str, output_col: str) -> DataFrame:
    """Add a descending rank as `output_col`: 1 plus the number of rows with a greater `count_col`.

    Only the distinct counts are sorted in a single partition, never the rows. Counts that sum to N
    have at most sqrt(2N) + 1 distinct values.
    """
    rows = materialize(rows)
    running_total = F.sum("count").over(Window.orderBy(desc(count_col)))
    rank = (running_total - col("count") + 1).cast("int")
    ranks = rows.groupBy(count_col).count().select(count_col, rank.alias(output_col))
    return rows.join(ranks, count_col).select(*rows.columns, output_col)


def number_rows(
    rows: DataFrame, keys: Sequence[str], output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers from `start` as `output_col`, ordered by the unique `keys`.

    Rows are numbered within range partitions; only one row count per partition is collected.
    """
    local_index = monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)
    partitioned = materialize(
        rows.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumns({"key_range": spark_partition_id(), output_col: local_index})
    )
    sizes = dict(partitioned.groupBy("key_range").count().collect())
    preceding_sizes = (
        sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))
    )
    offsets = ", ".join(
        f"{offset}L" for offset in itertools.accumulate(preceding_sizes, initial=start)
    )
    row_number = get(expr(f"array({offsets})"), "key_range") + col(output_col)
    return partitioned.withColumn(output_col, row_number).drop("key_range")
