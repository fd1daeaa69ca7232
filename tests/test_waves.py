"""Test that large jobs processed in date chunks (waves) write the same tables as a single pass."""

from collections import defaultdict
from unittest import mock

import pytest

from slotflow.operators.cleaning import filter_valid_dates, unpivot_to_facts
from slotflow.operators.days import aggregate_cells
from slotflow.operators.gold import (
    build_congestion_flags,
    build_detector_hourly,
    build_region_monthly,
)
from slotflow.plans import checks, serving, silver, waves
from slotflow.schema import DATE
from slotflow.sources.partitions import collect_partitions
from slotflow.sources.warehouse import Warehouse
from slotflow.tables import CONGESTION_FLAGS, DETECTOR_HOURLY, FACT, REGION_MONTHLY
from tests.builders import (
    MONDAY,
    SimulatedCrash,
    crash_after_writing,
    day,
    add_days,
    make_df,
    tuples,
)

pytestmark = pytest.mark.usefixtures("small_waves", "side_by_side")

DATES = [add_days(MONDAY, -7), MONDAY, add_days(MONDAY, 1)]
LANES = [(30, 1), (30, 1), (-1, 2), (None, None)]
ROWS = [day(count, date, site) for date in DATES for count, site in LANES]
SINGLE_DATE_WRITES = [{(date,)} for date in DATES]


@pytest.fixture(scope="module")
def small_waves():
    with mock.patch.object(waves, "MIN_DAYS_PER_WAVE", 3):
        yield


class DateRecordingWarehouse(Warehouse):
    """A warehouse that records the dates included in each write to the given tables."""

    def __init__(self, warehouse, *tables):
        super().__init__(warehouse.spark, warehouse.database)
        self.noted, self.dates = tables, defaultdict(list)

    def _store(self, table, df, write):
        if table in self.noted:
            self.dates[table].append(collect_partitions(df, DATE))
        super()._store(table, df, write)


class CrashingWarehouse(DateRecordingWarehouse):
    """A warehouse that simulates a crash after the second write to DETECTOR_HOURLY."""

    def _store(self, table, df, write):
        super()._store(table, df, write)
        if table == DETECTOR_HOURLY and len(self.dates[table]) == 2:
            raise SimulatedCrash("stopped in the second wave")


def assert_gold_reconciles(warehouse, source_rows):
    df = filter_valid_dates(make_df(warehouse.spark, source_rows))
    assert tuples(warehouse.read(DETECTOR_HOURLY)) == tuples(
        build_detector_hourly(aggregate_cells(df))
    )
    assert tuples(warehouse.read(CONGESTION_FLAGS)) == tuples(
        build_congestion_flags(aggregate_cells(df))
    )
    assert tuples(warehouse.read(REGION_MONTHLY)) == tuples(build_region_monthly(df))
    assert set(tuples(checks.reconcile(warehouse, df), "balanced")) == {(True,)}


def test_chunks_are_balanced_and_limited_in_number():
    dates = [add_days(MONDAY, offset) for offset in range(80)]
    assert waves.compute_chunk_boundaries(dict.fromkeys(dates, 10**9)) == dates[10::10]
    assert waves.compute_chunk_boundaries(
        {dates[0]: 10**9, dates[1]: 1, dates[2]: 1, None: 1}
    ) == [dates[1]]
    assert (
        waves.compute_chunk_boundaries(dict.fromkeys(dates[:5], 1))
        == waves.compute_chunk_boundaries({})
        == []
    )


def test_every_row_is_in_exactly_one_chunk(spark):
    dates = [(None,), *zip(DATES), (add_days(MONDAY, 999),)]
    chunks = waves.split_into_chunks(
        spark.createDataFrame(dates, "date date"), DATES[1:]
    )
    assert list(map(tuples, chunks)) == [dates[:2], dates[2:3], dates[3:]]


def test_facts_are_shuffled_per_chunk_and_committed_atomically(spark, warehouse):
    recorder = DateRecordingWarehouse(warehouse, FACT)
    df = filter_valid_dates(make_df(spark, ROWS))
    silver.build_facts(recorder, df)
    assert recorder.dates[FACT] == SINGLE_DATE_WRITES
    assert (
        serving.lookup_facts(recorder, *DATES[1:], "NORTH").count()
        == 2 * len(LANES) * 96
    )

    crash_after_writing(recorder, FACT)
    with pytest.raises(SimulatedCrash):
        silver.build_facts(recorder, df.union(df))
    assert tuples(recorder.read(FACT)) == tuples(unpivot_to_facts(df))
