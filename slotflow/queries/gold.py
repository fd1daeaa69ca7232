"""Queries that build the Gold reporting tables, individually or end to end."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, count, count_if, lit

from slotflow.functions.dates import year_and_month
from slotflow.operators import gold
from slotflow.operators.days import partition_by_date, sum_slots
from slotflow.operators.relational import union_all
from slotflow.plans import checks, layers
from slotflow.plans.backfill import Backfill
from slotflow.plans.bronze import iter_loads
from slotflow.plans.gold import build_gold
from slotflow.queries import sql_terms as sql
from slotflow.queries.inputs import (
    read_cells,
    read_dated_counts,
    restore_deliveries,
    write_and_read_back,
    read_table_or_empty,
    combine_aggregates,
    create_warehouse_with_facts,
)
from slotflow.schema import DATE, MONTH, REGION
from slotflow.sources.datasets import COUNTS, RELOADS
from slotflow.sources.warehouse import Warehouse
from slotflow.tables import (
    CONGESTION_FLAGS,
    DETECTOR_HOURLY,
    FACT,
    GOLD,
    RAW,
    REGION_HOURLY,
    REGION_MONTHLY,
    Table,
)


def gold_region_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the volume per region, date and 15-minute slot."""
    region_days_df = sum_slots(read_dated_counts(spark, data_dir), REGION, DATE)
    return write_and_read_back(
        REGION_HOURLY, gold.build_region_hourly(partition_by_date(region_days_df))
    )


GOLD_REGION_HOURLY_SQL = f"""
WITH {sql.FACTS}
SELECT nm_region, date, time_label, sum(volume)::BIGINT AS hourly_volume FROM facts GROUP BY ALL
"""


def gold_detector_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the volume per lane, date and 15-minute slot."""
    cells_df = partition_by_date(read_cells(spark, data_dir))
    return write_and_read_back(DETECTOR_HOURLY, gold.build_detector_hourly(cells_df))


GOLD_DETECTOR_HOURLY_SQL = f"""
WITH {sql.CELLS}
SELECT nm_region, nb_scats_site, nb_detector, date, time_label, volume AS hourly_volume FROM cells
"""


def gold_region_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the volume per region and month."""
    return write_and_read_back(
        REGION_MONTHLY, gold.build_region_monthly(read_dated_counts(spark, data_dir))
    )


GOLD_REGION_MONTHLY_SQL = f"""
WITH {sql.FACTS}
SELECT nm_region, {sql.YEAR_MONTH}, sum(volume)::BIGINT AS monthly_volume FROM facts GROUP BY ALL
"""


def gold_congestion_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the congestion flag and level per lane, date and 15-minute slot."""
    cells_df = partition_by_date(read_cells(spark, data_dir))
    return write_and_read_back(CONGESTION_FLAGS, gold.build_congestion_flags(cells_df))


GOLD_CONGESTION_FLAGS_SQL = f"""
WITH {sql.CELLS}
SELECT nm_region, nb_scats_site, nb_detector, date, time_label, volume AS hourly_volume,
       coalesce(volume > 50, false) AS congestion_flag, {sql.level("volume")} AS congestion_level
FROM cells
"""


def _summarize_by_month(warehouse: Warehouse, table: Table) -> DataFrame:
    is_monthly = table == REGION_MONTHLY
    flagged_count = (
        count_if("congestion_flag") if table == CONGESTION_FLAGS else lit(None)
    )
    month_columns = MONTH if is_monthly else year_and_month()
    group_keys = (lit(table.name).alias("table_name"), REGION, *month_columns)
    return (
        warehouse.read(table)
        .groupBy(*group_keys)
        .agg(
            count("*").alias("row_count"),
            F.sum("monthly_volume" if is_monthly else "hourly_volume").alias(
                "total_volume"
            ),
            flagged_count.cast("bigint").alias("flagged_rows"),
        )
    )


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four Gold tables from stored facts and summarize each by region and month."""
    warehouse = create_warehouse_with_facts(spark, data_dir)
    build_gold(warehouse)
    return union_all(*(_summarize_by_month(warehouse, table) for table in GOLD))


GOLD_BUILD_SQL = f"""
WITH {sql.CELLS}, months AS (
    SELECT nm_region, {sql.YEAR_MONTH}, count(*) AS cells, count(DISTINCT (date, hour)) AS slots,
           sum(volume)::BIGINT AS total_volume, count(*) FILTER (volume > 50) AS flagged
    FROM cells GROUP BY ALL
)
SELECT unnest({[table.name for table in GOLD]}) AS table_name, nm_region, year, month,
       unnest([slots, cells, 1, cells]) AS row_count, total_volume,
       unnest([NULL, NULL, NULL, flagged]) AS flagged_rows
FROM months
"""


def gold_build_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the Gold tables and report whether each exists, is non-empty and has all columns."""
    report_df = checks.rebuild_gold(
        create_warehouse_with_facts(spark, data_dir), strict=False
    )
    summary_df = report_df.withColumn("missing", array_size("missing"))
    return summary_df.withColumnRenamed("missing", "missing_columns")


GOLD_BUILD_CHECKED_SQL = f"""
WITH {sql.CELLS}, sizes AS (
    SELECT count(*) AS cells, count(DISTINCT (nm_region, date, hour)) AS slots,
           count(DISTINCT (nm_region, year(date), month(date))) AS months
    FROM cells
)
SELECT table_name, true AS table_exists, row_count, 0 AS missing_columns, row_count > 0 AS passed
FROM (
    SELECT unnest({[table.name for table in GOLD]}) AS table_name,
           unnest([slots, cells, months, cells]) AS row_count
    FROM sizes
)
"""


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact and Gold tables and reconcile volume totals across layers."""
    warehouse = create_warehouse_with_facts(spark, data_dir)
    build_gold(warehouse)
    return checks.reconcile(warehouse, read_dated_counts(spark, data_dir))


LAYER_RECONCILIATION_SQL = f"""
WITH {sql.FACTS}
SELECT *, fact_volume AS region_volume, fact_volume AS detector_volume,
       fact_volume AS monthly_volume, true AS balanced
FROM (
    SELECT nm_region, {sql.YEAR_MONTH}, count(*) // 96 AS raw_rows,
           coalesce(sum(sent), 0)::BIGINT AS raw_sum,
           coalesce(sum(sent) FILTER (sent < 0), 0)::BIGINT AS negative_sum,
           count(*) AS fact_rows, coalesce(sum(volume), 0)::BIGINT AS fact_volume
    FROM facts GROUP BY ALL
)
"""


def csv_to_gold_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all three layers from the delivered CSV files and return the region hourly table."""
    warehouse = Warehouse.scratch(spark)
    layers.build_from_csv(warehouse, restore_deliveries(warehouse, data_dir))
    return read_table_or_empty(warehouse, REGION_HOURLY)


CSV_TO_GOLD_RUN_SQL = f"""
WITH {sql.CSV_ROWS}, {sql.build_facts_cte("accepted")}
SELECT nm_region, date, time_label, sum(volume)::BIGINT AS hourly_volume FROM facts GROUP BY ALL
"""


def incremental_day_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all layers, apply each reload incrementally, and return the monthly table."""
    warehouse = Warehouse.scratch(spark)
    layers.load_days(warehouse, COUNTS.read(spark, data_dir), "initial")
    for reload_df, load_id in iter_loads(RELOADS.read(spark, data_dir)):
        layers.load_days(warehouse, reload_df, load_id)
    return read_table_or_empty(warehouse, REGION_MONTHLY)


INCREMENTAL_DAY_REFRESH_SQL = f"""
WITH {sql.ROWS_AFTER_RELOADS}, {sql.build_facts_cte("surviving")}
SELECT nm_region, {sql.YEAR_MONTH}, sum(volume)::BIGINT AS monthly_volume FROM facts GROUP BY ALL
"""


def backfill_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a backfill before the last month's Gold step, resume it, and return per-layer totals."""
    warehouse = Warehouse.scratch(spark)
    history_df = COUNTS.read(spark, data_dir)
    first_run = Backfill(warehouse, history_df, "history")
    first_run.run(max_steps=len(first_run.pending()) - 1)

    warehouse = warehouse.reopened()
    Backfill(warehouse, history_df, "history").run()
    return combine_aggregates(
        (DATE, REGION),
        raw_rows=(warehouse.read(RAW), count("*")),
        fact_rows=(warehouse.read(FACT), count("*")),
        total_volume=(warehouse.read(REGION_HOURLY), F.sum("hourly_volume")),
        congested_cells=(warehouse.read(CONGESTION_FLAGS), count_if("congestion_flag")),
    )


BACKFILL_RESUME_SQL = f"""
WITH {sql.FACTS}, cells AS (
    SELECT date, nm_region, count(*) AS facts, sum(volume) AS volume
    FROM facts GROUP BY date, nm_region, nb_scats_site, nb_detector, hour
)
SELECT date, nm_region, (sum(facts) // 96)::BIGINT AS raw_rows, sum(facts)::BIGINT AS fact_rows,
       sum(volume)::BIGINT AS total_volume, count(*) FILTER (volume > 50) AS congested_cells
FROM cells GROUP BY ALL
"""
