"""Compaction of the small files and per-batch partitions created by appends."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from slotflow.operators.cleaning import label_facts, pack_readings, unpack_readings
from slotflow.operators.relational import broadcast_calendar
from slotflow.schema import REGION_LANE, SLOT
from slotflow.sources.appends import get_committed_partitions, rewrite_partitions
from slotflow.sources.scratch import materialize
from slotflow.sources.warehouse import Warehouse
from slotflow.tables import FACT

ROWS_PER_FILE = 2_000_000


def count_rows_per_file(table_df: DataFrame, *keys: str) -> DataFrame:
    """Count the ``rows`` in each ``file`` of a stored table. Only Parquet footers are needed."""
    file_path = col("_metadata.file_path").alias("file")
    return table_df.groupBy(*keys, file_path).agg(count("*").alias("rows"))


def compact(
    warehouse: Warehouse,
    table_name: str = FACT.name,
    rows_per_file: int = ROWS_PER_FILE,
) -> int:
    """Compact each date's batches into evenly sized files of up to about `rows_per_file` rows.

    Works on any table that streams append to; live feed logs are compacted by hour. Skips dates
    that are already compact and uncommitted batches that a restarted stream will replay. An
    interrupted run never loses or duplicates data. Returns the number of dates compacted.
    """
    table = warehouse.table(table_name)
    committed = get_committed_partitions(warehouse, table)
    period_keys = table.partition_by[:-1]
    warehouse.drop_hidden(table)

    period = struct(*period_keys).alias("period")
    period_stats = (
        count_rows_per_file(warehouse.read(table, committed), *period_keys)
        .groupBy(period)
        .agg(
            ceil(F.sum("rows") / rows_per_file).alias("pieces"),
            count("*").alias("files"),
            F.max("rows").alias("largest"),
        )
    )
    to_compact = period_stats.filter(f"files > pieces OR largest > {2 * rows_per_file}")
    cumulative_tasks = F.sum("pieces").over(Window.orderBy("period"))
    plan = materialize(
        to_compact.select("period", "pieces", cumulative_tasks.alias("last_task"))
    )
    target_file_counts = {tuple(row.period): row.pieces for row in plan.collect()}
    if not target_file_counts:
        return 0

    # Assign rows to tasks in contiguous chunks, which keeps a detector's daily readings together
    # while spreading any duplicates across tasks.
    chunk_id = floor(monotonically_increasing_id() / max(rows_per_file // 1_000, 1))
    task_id = col("last_task") - pmod(xxhash64(chunk_id), "pieces")
    source_partitions = {
        partition for partition in committed if partition[:-1] in target_file_counts
    }
    source_df = warehouse.read(table, source_partitions)
    sort_columns = [
        column for column in (*REGION_LANE, SLOT) if column in source_df.columns
    ]
    is_fact_table = table.partition_by == FACT.partition_by and set(
        source_df.columns
    ) == set(FACT.columns)
    repartitioned = (
        (pack_readings(source_df) if is_fact_table else source_df)
        .select("*", period)
        .join(broadcast_calendar(plan), "period")
        .withColumn("task", task_id.cast("int"))
        .repartitionById(sum(target_file_counts.values()), "task")
    )
    compacted = unpack_readings(repartitioned) if is_fact_table else repartitioned
    compacted = compacted.sortWithinPartitions(*period_keys, "task", *sort_columns)
    if is_fact_table:
        table = FACT.named(table_name)
        compacted = label_facts(compacted)
    rewrite_partitions(
        warehouse, table, source_partitions, compacted.select(*source_df.columns)
    )
    return len(target_file_counts)
