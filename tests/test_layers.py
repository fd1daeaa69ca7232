"""Tests for warehouse layer jobs: rebuilds, daily refreshes, backfills, checks and file layouts."""

import datetime
from functools import partial

import pytest
from pyspark.sql.functions import lit

from slotflow.errors import CheckFailedError
from slotflow.functions.congestion import Thresholds
from slotflow.operators.cleaning import filter_valid_dates
from slotflow.plans import bronze, checks, serving, silver
from slotflow.schema import REGISTER_SCHEMA
from slotflow.session import run_concurrently
from slotflow.tables import (
    BAD_DATES,
    CONGESTION_FLAGS,
    DIM_DETECTOR,
    DIM_REGION,
    FACT,
    GOLD,
    QUALITY_REPORT,
    RAW,
    REGION_HOURLY,
    SILVER,
    Table,
)
from tests.builders import (
    MONDAY,
    list_data_files,
    day,
    add_days,
    make_df,
    tuples,
)

pytestmark = pytest.mark.usefixtures("side_by_side")

TUESDAY = add_days(MONDAY, 1)
NEW_YEARS_EVE = datetime.date(2024, 12, 31)
HISTORY = [
    day(60, NEW_YEARS_EVE),
    day({0: -1, 1: 30}, MONDAY, site=None, region=None),
    day({1: 30}, MONDAY, site=None, region=None),
    day(2, TUESDAY, site=50, region="CLOSING"),
]


def snapshot_tables(warehouse):
    """Return the rows of all Silver and Gold tables, excluding IDs that depend on load order."""
    read_jobs = (
        partial(tuples, warehouse.read(table).drop("detector_id"))
        for table in SILVER + GOLD
    )
    return dict(zip(SILVER + GOLD, run_concurrently(warehouse.spark, *read_jobs)))


def test_rebuild_supports_single_day_source_and_custom_thresholds(spark, warehouse):
    bronze.load_rows(warehouse, make_df(spark, HISTORY), "all")
    bronze.create_day_views(warehouse)
    checks.rebuild_silver(warehouse, "raw_traffic_2024_12_31")
    checks.rebuild_gold(warehouse, thresholds=Thresholds(10, 20, 30))
    level_counts_df = (
        warehouse.read(CONGESTION_FLAGS).groupBy("date", "congestion_level").count()
    )
    assert tuples(level_counts_df) == [(NEW_YEARS_EVE, "High", 96)]


def test_merge_detectors_is_idempotent(spark, warehouse):
    silver.merge_detectors(warehouse, filter_valid_dates(make_df(spark, HISTORY[:2])))
    first_df, second_df = (
        silver.merge_detectors(
            warehouse, filter_valid_dates(make_df(spark, HISTORY[2:]))
        )
        for _ in range(2)
    )
    stable_columns = ("nb_scats_site", "first_date", "last_date", "detector_id")
    assert tuples(first_df, *stable_columns) == tuples(second_df, *stable_columns)
    assert tuples(second_df, "merge_action") == [("kept",), ("updated",), ("updated",)]


def test_checks_report_missing_tables_and_columns(spark, warehouse):
    warehouse.overwrite(
        REGION_HOURLY,
        filter_valid_dates(make_df(spark, [day()])).select("NM_REGION", "date"),
    )
    report_df = checks.check_tables(warehouse, REGION_HOURLY, DIM_REGION)
    assert tuples(report_df) == [
        ("dim_region", False, 0, ["nm_region"], False),
        ("traffic_gold_region_hourly", True, 1, ["time_label", "hourly_volume"], False),
    ]
    with pytest.raises(CheckFailedError, match="region_hourly.*time_label"):
        checks.enforce_checks(report_df)


def test_rebuild_fails_on_empty_tables(spark, warehouse):
    bronze.load_rows(warehouse, make_df(spark, [day(date="never")]), "all")
    with pytest.raises(CheckFailedError, match="traffic_silver_fact"):
        checks.rebuild_silver(warehouse)


def test_strict_quality_report_is_written_before_raising(spark, warehouse):
    checks.report_quality(warehouse, make_df(spark, [day()]), strict=True)
    with pytest.raises(CheckFailedError, match="negative_count"):
        checks.report_quality(warehouse, make_df(spark, [day(-1)]), strict=True)
    failed_df = warehouse.read(QUALITY_REPORT).where("NOT passed")
    assert tuples(failed_df) == [("negative_count", 1, 1, False)]


def test_lookup_prunes_other_date_partitions(spark, warehouse):
    silver.build_facts(warehouse, filter_valid_dates(make_df(spark, HISTORY)))
    for path in list_data_files(warehouse, FACT) - list_data_files(
        warehouse, FACT, f"date={TUESDAY}"
    ):
        path.write_bytes(b"made unreadable for the test")
    assert serving.find_largest_region(warehouse, TUESDAY, TUESDAY) == "CLOSING"
    assert (
        len(serving.lookup_facts(warehouse, TUESDAY, TUESDAY, "CLOSING").collect())
        == 96
    )


def test_z_order_preserves_facts_and_enables_file_skipping(spark, warehouse):
    lanes = [(site, lane) for site in range(12) for lane in range(1, 7)] + [
        (None, None)
    ] * 2
    rows = [
        day(3, date, *lane)
        for lane in lanes
        for date in (MONDAY, TUESDAY, NEW_YEARS_EVE)
    ]
    silver.build_facts(warehouse, filter_valid_dates(make_df(spark, rows)))
    original_rows = tuples(warehouse.read(FACT))
    serving.zorder_facts(warehouse)

    rewritten_df = warehouse.read(FACT)
    assert tuples(rewritten_df) == original_rows
    file_ranges = serving.compute_file_ranges(rewritten_df).toPandas()
    for column, values in {
        "site": range(12),
        "detector": range(1, 7),
        "hour": range(96),
    }.items():
        low, high = file_ranges[f"min_{column}"], file_ranges[f"max_{column}"]
        assert max(((low <= value) & (value <= high)).mean() for value in values) < 0.5


def test_detector_ids_are_never_reused(spark, warehouse):
    for sites in ([5, 6], [5], [3, 5]):
        load = bronze.load_rows(
            warehouse, make_df(spark, [day(site=site) for site in sites]), "load"
        )
        silver.refresh_silver(warehouse, load.dates)
    merged_df = silver.merge_detectors(
        warehouse, filter_valid_dates(make_df(spark, [day(site=5), day(site=1)]))
    )
    assert tuples(
        merged_df, "nb_scats_site", "merge_action", "previous_id", "detector_id"
    ) == [
        (1, "inserted", None, 3),
        (3, "kept", 2, 2),
        (5, "updated", 0, 0),
    ]
    assert tuples(warehouse.read(DIM_DETECTOR), "detector_id") == [(0,), (2,), (3,)]


def test_invalid_dates_are_quarantined_when_source_has_date_column(spark, warehouse):
    raw_df = make_df(spark, [day(), day(date="31/2/2025")]).withColumn(
        "date", lit("of delivery")
    )
    warehouse.overwrite(Table("sent"), raw_df)
    silver.build_silver(warehouse, "sent")
    assert tuples(warehouse.read(BAD_DATES), "reason") == [("impossible",)]
    assert warehouse.read(FACT).count() == 96


def test_check_error_includes_failure_count(spark):
    with pytest.raises(CheckFailedError, match="25 failed: .*and 5 more"):
        checks.enforce_checks(spark.range(30).selectExpr("id", "id < 5 AS passed"))
