"""Tests that shuffle files are cleaned up after a large write."""

import time
from pathlib import Path

from slotflow.plans import bronze, serving, silver
from slotflow.schema import SLOT_COLUMNS
from slotflow.tables import RAW, Table
from tests.builders import tuples

NUM_DAYS = 2000


def make_incompressible_days(spark):
    """Build daily rows for a few lanes, with hashed counts that take a byte each even when compressed."""
    count_exprs = (f"pmod(hash(id, '{name}'), 128) AS {name}" for name in SLOT_COLUMNS)
    key_exprs = (
        "id % 5 AS nb_scats_site",
        "'6/1/2025' AS qt_interval_count",
        "1 AS nb_detector",
    )
    return spark.range(NUM_DAYS, numPartitions=1).selectExpr(
        *key_exprs, *count_exprs, "'NORTH' AS nm_region"
    )


def list_shuffle_files(spark):
    disk_block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    folders = (Path(folder.getPath()) for folder in disk_block_manager.localDirs())
    return {path for folder in folders for path in folder.rglob("shuffle_*.data")}


def measure_remaining_shuffle_bytes(spark, job):
    existing_files = list_shuffle_files(spark)
    job()
    # Spark removes the files in the background.
    time.sleep(1)
    return sum(
        path.stat().st_size for path in list_shuffle_files(spark) - existing_files
    )


def test_silver_build_removes_shuffle_files_before_report_runs(spark, warehouse):
    warehouse.overwrite(Table(RAW.name), make_incompressible_days(spark))
    assert (
        measure_remaining_shuffle_bytes(spark, lambda: silver.build_silver(warehouse))
        < 24 * NUM_DAYS
    )
    assert tuples(
        serving.build_weekday_report(warehouse), "site_count", "fact_rows"
    ) == [(5, 96 * NUM_DAYS)]


def test_bronze_load_removes_shuffle_files_after_write(spark, warehouse):
    df = make_incompressible_days(spark)
    assert (
        measure_remaining_shuffle_bytes(
            spark, lambda: bronze.load_rows(warehouse, df, "first")
        )
        < 24 * NUM_DAYS
    )
    assert (
        measure_remaining_shuffle_bytes(
            spark, lambda: bronze.load_rows(warehouse, df, "again")
        )
        < 24 * NUM_DAYS
    )
    assert warehouse.read(RAW).count() == NUM_DAYS
