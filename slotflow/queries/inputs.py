"""Input and output helpers shared by the queries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotflow.operators import days, gold
from slotflow.operators.cleaning import (
    to_storage_schema,
    filter_valid_dates,
    unpivot_to_facts,
    pack_slots,
    get_rejected_rows,
)
from slotflow.operators.relational import union_all
from slotflow.plans.bronze import restore_files
from slotflow.plans.silver import build_facts
from slotflow.schema import DATE, DAY_TEXT, DETECTOR, RAW_SCHEMA, REGION, SITE
from slotflow.sources.datasets import COUNTS, DELIVERY_LINES
from slotflow.sources.warehouse import Warehouse
from slotflow.tables import (
    BAD_DATES,
    CONGESTION_FLAGS,
    DETECTOR_HOURLY,
    FACT,
    RAW,
    REGION_HOURLY,
    REGION_MONTHLY,
    Table,
)

PACKED_ROW_COLUMNS = (SITE, DAY_TEXT, DETECTOR, "volumes", REGION)


def read_dated_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw counts that have a valid date."""
    return filter_valid_dates(COUNTS.read(spark, data_dir))


def read_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw counts and sum each slot by region, lane and date."""
    return days.aggregate_cells(read_dated_counts(spark, data_dir))


def read_valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid counts, deduplicated by lane and date."""
    return days.get_valid_readings(read_dated_counts(spark, data_dir))


def restore_deliveries(warehouse: Warehouse, data_dir: str) -> str:
    """Restore archived deliveries as CSVs in a scratch warehouse and return the landing path."""
    landing_dir = f"{warehouse.location}/landing-files"
    restore_files(DELIVERY_LINES.read(warehouse.spark, data_dir), landing_dir)
    return landing_dir


def read_table_or_empty(warehouse: Warehouse, table: Table) -> DataFrame:
    """Read a lazily created table, or return an empty DataFrame with its schema if it is absent."""
    if warehouse.exists(table):
        return warehouse.read(table)
    empty_raw_df = to_storage_schema(warehouse.spark.createDataFrame([], RAW_SCHEMA))
    return {
        RAW: empty_raw_df,
        BAD_DATES: get_rejected_rows(empty_raw_df),
        FACT: unpivot_to_facts(empty_raw_df),
        REGION_HOURLY: gold.build_region_hourly(days.aggregate_cells(empty_raw_df)),
        DETECTOR_HOURLY: gold.build_detector_hourly(days.aggregate_cells(empty_raw_df)),
        REGION_MONTHLY: gold.build_region_monthly(empty_raw_df),
        CONGESTION_FLAGS: gold.build_congestion_flags(
            days.aggregate_cells(empty_raw_df)
        ),
    }[table]


def read_packed_raw_rows(warehouse: Warehouse) -> DataFrame:
    """Read the raw table's ingested rows, with their slot counts packed into a string."""
    return pack_slots(read_table_or_empty(warehouse, RAW)).select(
        "file_id", *PACKED_ROW_COLUMNS, DATE
    )


def combine_aggregates(
    keys: Sequence[str], **metrics: tuple[DataFrame, Column]
) -> DataFrame:
    """Aggregate each DataFrame by `keys` into one metric column, null where it lacks the key."""
    metric_dfs = (
        df.groupBy(*keys).agg(agg_expr.alias(name))
        for name, (df, agg_expr) in metrics.items()
    )
    return (
        union_all(*metric_dfs)
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )


def create_warehouse_with_raw(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse whose raw table reads the source counts in place."""
    warehouse = Warehouse.scratch(spark)
    warehouse.link(RAW.name, COUNTS.path(data_dir))
    return warehouse


def create_warehouse_with_facts(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse with a fact table built from the counts."""
    warehouse = Warehouse.scratch(spark)
    build_facts(warehouse, read_dated_counts(spark, data_dir))
    return warehouse


def write_and_read_back(table: Table, df: DataFrame) -> DataFrame:
    """Overwrite a table in a scratch warehouse with `df` and read it back."""
    warehouse = Warehouse.scratch(df.sparkSession)
    warehouse.overwrite(table, df)
    return warehouse.read(table)
