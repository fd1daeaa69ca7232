"""Tests that jobs use partition metadata, file footers or earlier results to avoid rescanning rows."""

from collections import defaultdict
from unittest import mock

import pytest
from slotflow.operators.cleaning import (
    to_storage_schema,
    filter_valid_dates,
    unpivot_to_facts,
)
from slotflow.plans import silver, waves
from slotflow.plans.retention import expire_before
from slotflow.schema import SLOTS_PER_DAY
from slotflow.sources.appends import append_batch, rewrite_partitions
from slotflow.sources.warehouse import FORMAT_OPTIONS, Warehouse
from slotflow.tables import (
    BAD_DATES,
    DETECTOR_HOURLY,
    DIM_TIME,
    FACT,
    RAW,
    ROSTER,
    SILVER,
    Table,
)
from tests.builders import (
    MONDAY,
    SimulatedCrash,
    crash_after_writing,
    day,
    add_days,
    make_df,
    tuples,
)

pytestmark = pytest.mark.usefixtures("side_by_side")

TUESDAY = add_days(MONDAY, 1)
NULL_KEY_ROW = day({0: -1, 1: 30}, TUESDAY, site=None, detector=None, region=None)
ROWS = [day(30), day(30), NULL_KEY_ROW, NULL_KEY_ROW, day(None, "1/1/0001")]
UNDATED = [day(date=None, site=7), day(date="31/2/2025", region="SOUTH")]


def get_formatted_plan(df):
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


class PlanRecordingWarehouse(Warehouse):
    """A warehouse that records the query plan of each table's latest write."""

    def __init__(self, warehouse):
        super().__init__(warehouse.spark, warehouse.database)
        self.plans = {}

    def _store(self, table, df, write):
        self.plans[table] = get_formatted_plan(df)
        super()._store(table, df, write)


@pytest.fixture(scope="module")
def from_footers():
    """Record whether each per-date count of a stored table was pushed down to file footers."""
    pushdowns_by_table = defaultdict(list)
    original_in_own_session = waves.in_own_session

    def record_pushdown(counts_df, settings):
        is_pushed_down = "PushedAggregation: [COUNT(*)]" in get_formatted_plan(
            counts_df
        )
        for folder in {path.partition("/date=")[0] for path in counts_df.inputFiles()}:
            pushdowns_by_table[folder.rpartition("/")[2]].append(is_pushed_down)
        return original_in_own_session(counts_df, settings)

    with mock.patch.object(waves, "in_own_session", record_pushdown):
        yield lambda warehouse, table: pushdowns_by_table[
            warehouse.folder(table).rpartition("/")[2]
        ]


@pytest.mark.parametrize("table_format", FORMAT_OPTIONS)
def test_footer_counts_include_all_batches_and_exclude_uncommitted_rewrites(
    spark, warehouse, table_format
):
    def count_by_date(partitions=None):
        return waves.count_lane_days_by_date(
            warehouse.read_for_counting(FACT, partitions), SLOTS_PER_DAY
        )

    writer = Warehouse(spark, warehouse.database, table_format=table_format)
    facts_df = unpivot_to_facts(filter_valid_dates(make_df(spark, ROWS)))
    writer.prepare(FACT, facts_df)
    assert count_by_date() == {}

    for batch_id in range(2):
        append_batch(writer, FACT, facts_df, batch_id)
    crash_after_writing(writer, FACT)
    with pytest.raises(SimulatedCrash):
        rewrite_partitions(writer, FACT, writer.partitions(FACT), facts_df)
    assert count_by_date() == waves.count_lane_days_by_date(
        facts_df.union(facts_df), SLOTS_PER_DAY
    )
    assert count_by_date({(MONDAY.min,), (MONDAY.max,)}) == {MONDAY.min: 2}
    assert count_by_date({(MONDAY, 0), (TUESDAY, 1)}) == {MONDAY: 2, TUESDAY: 2}
    assert count_by_date(set()) == count_by_date({(MONDAY.max,)}) == {}


def test_counts_facts_in_unpartitioned_tables_and_views(spark, warehouse):
    facts_df = unpivot_to_facts(filter_valid_dates(make_df(spark, ROWS)))
    warehouse.overwrite(Table("plain"), facts_df)
    warehouse.create_view("seen", Table("plain"), "true")
    for name in ("plain", "seen"):
        stored_df = warehouse.read_for_counting(FACT.named(name))
        assert waves.count_lane_days_by_date(
            stored_df
        ) == waves.count_lane_days_by_date(facts_df)


def test_expired_source_dates_are_quarantined_and_excluded_from_time_dimension(
    spark, warehouse
):
    warehouse.overwrite(
        RAW.named("archive"),
        to_storage_schema(filter_valid_dates(make_df(spark, ROWS))),
    )
    expire_before(warehouse, TUESDAY)
    silver.build_silver(warehouse, "archive")
    assert tuples(warehouse.read(BAD_DATES), "reason") == [("expired",)] * 3
    assert tuples(warehouse.read(DIM_TIME), "date") == [(TUESDAY,)] * SLOTS_PER_DAY
