"""Tests for how often, and in which integer types, counts are shuffled during table writes."""

import pyarrow.parquet as pq
import pytest

from slotflow.operators.cleaning import filter_valid_dates, unpivot_to_facts
from slotflow.operators.narrow import shuffle_downcast_counts
from slotflow.plans import checks, serving, silver
from slotflow.plans.retention import expire_before
from slotflow.schema import SITE, SLOT_COLUMNS
from slotflow.tables import DETECTOR_HOURLY, FACT, RAW, Table
from tests.builders import MONDAY, day, make_df, tuples
from tests.test_storage import ROWS, WriteRecordingWarehouse

pytestmark = pytest.mark.usefixtures("side_by_side")

WIDE_COLUMNS = {*SLOT_COLUMNS, "volumes", "sums"}
NARROW_COLUMNS = {"tinyint_volumes", "smallint_volumes"}

# When duplicated and summed, every count but the first overflows its smallest integer type.
COUNTS_BY_SITE = {1: 1, 2: 127, 3: 2**15 - 1, 4: 2**31 - 1}
BOUNDARY_VALUE_DAYS = [day(count, site=site) for site, count in COUNTS_BY_SITE.items()]
DOUBLED_VOLUMES = [
    (site, 2 * count) for site, count in COUNTS_BY_SITE.items() for _ in SLOT_COLUMNS
]


def get_shuffled_count_columns(recorder, table):
    return recorder.shuffled[table.name] & (WIDE_COLUMNS | NARROW_COLUMNS)


def read_lane_volumes(warehouse):
    return tuples(warehouse.read(DETECTOR_HOURLY), SITE, "hourly_volume")


def make_warehouse_with_unordered_raw(warehouse):
    recorder = WriteRecordingWarehouse(warehouse)
    recorder.overwrite(Table(RAW.name), make_df(recorder.spark, ROWS))
    return recorder


def test_shuffle_downcasts_to_smallest_type_and_preserves_counts(spark):
    boundary_values = [
        -128,
        127,
        -129,
        128,
        -(2**15),
        2**15 - 1,
        -(2**15) - 1,
        2**15,
        -(2**31),
        2**31 - 1,
    ]
    rows = [day({0: 1, 95: count}, site=count) for count in boundary_values]
    df = make_df(spark, [*rows, day(None)])
    shuffle_inputs = []

    def record_and_repartition(downcast_df):
        shuffle_inputs.append(downcast_df)
        return downcast_df.repartition(SITE)

    shuffled_df = shuffle_downcast_counts(df, record_and_repartition)
    assert shuffled_df.dtypes == df.dtypes and tuples(shuffled_df) == tuples(df)
    for column, counts in (
        ("tinyint_volumes", boundary_values[:2]),
        ("smallint_volumes", boundary_values[2:6]),
    ):
        assert tuples(shuffle_inputs[0].dropna(subset=column), SITE) == sorted(
            zip(counts)
        )


def test_silver_rebuild_shuffles_downcast_counts(warehouse):
    recorder = make_warehouse_with_unordered_raw(warehouse)
    checks.rebuild_silver(recorder)
    assert get_shuffled_count_columns(recorder, FACT) == NARROW_COLUMNS
    assert tuples(recorder.read(FACT)) == tuples(
        unpivot_to_facts(filter_valid_dates(make_df(recorder.spark, ROWS)))
    )


def test_weekday_report_star_schema_is_built_from_downcast_counts(warehouse):
    recorder = make_warehouse_with_unordered_raw(warehouse)
    silver.build_silver(recorder)
    report = tuples(serving.build_weekday_report(recorder), "fact_rows", "total_volume")
    assert get_shuffled_count_columns(recorder, FACT) == NARROW_COLUMNS
    assert report == [(96, None), (96, 0), (2 * 96, 2 * 96 * 60)]


def test_lookup_facts_are_built_from_downcast_counts(warehouse):
    recorder = WriteRecordingWarehouse(warehouse)
    silver.build_facts(
        recorder,
        filter_valid_dates(make_df(recorder.spark, [day(1), day(300), day(70_000)])),
    )
    actual = tuples(serving.lookup_facts(recorder, MONDAY, MONDAY, "NORTH"), "volume")
    assert get_shuffled_count_columns(recorder, FACT) == NARROW_COLUMNS
    assert actual == [(1,)] * 96 + [(300,)] * 96 + [(70_000,)] * 96
