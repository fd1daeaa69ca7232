"""Tests for disk usage: table size, intermediate data and sorting on write."""

from dataclasses import replace
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest

from slotflow.operators.cleaning import (
    filter_valid_dates,
    unpivot_to_facts,
    pack_readings,
    unpack_readings,
)
from slotflow.operators.days import partition_by_date, aggregate_cells
from slotflow.operators.gold import build_congestion_flags, build_detector_hourly
from slotflow.plans import serving, silver
from slotflow.plans.compaction import compact
from slotflow.schema import REGION_LANE_DAY
from slotflow.sources.warehouse import Warehouse
from slotflow.tables import CONGESTION_FLAGS, DETECTOR_HOURLY, FACT
from tests.builders import MONDAY, list_data_files, day, add_days, make_df, tuples
from tests.plans import get_shuffled_columns

pytestmark = pytest.mark.usefixtures("side_by_side")

ROWS = [
    day(60),
    day(60),
    day(None, "1/1/0001", None, None),
    day(-1, add_days(MONDAY, 1), -5),
]


def read_parquet_columns(paths):
    return {name for path in paths for name in pq.read_schema(path).names}


class WriteRecordingWarehouse(Warehouse):
    """A warehouse that records sorting, input files and shuffled columns for each table's last write.

    Uses a new session with the concurrent file writer setting reset to its default.
    """

    OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"

    def __init__(self, warehouse):
        session = warehouse.spark.newSession()
        session.conf.unset(self.OPEN_FILES)
        super().__init__(session, warehouse.database)
        self.sorts = {}
        self.sources = {}
        self.shuffled = {}

    def _store(self, table, df, write):
        def record_and_write(df):
            self.sorts[table.name] = df.sparkSession.conf.get(self.OPEN_FILES) == "0"
            self.sources[table.name] = df.inputFiles()
            self.shuffled[table.name] = get_shuffled_columns(df)
            write(df)

        super()._store(table, df, record_and_write)

    def came_from_staged_files(self, table):
        """Return whether the table's last write read only zstd files that have since been deleted."""
        paths = [Path(unquote(urlparse(uri).path)) for uri in self.sources[table.name]]
        return bool(paths) and all(
            ".zstd" in path.suffixes and not path.exists() for path in paths
        )


def test_fact_ids_are_not_stored_but_visible_to_all_readers(spark, warehouse):
    df = filter_valid_dates(make_df(spark, ROWS))
    silver.build_facts(warehouse, df)
    assert "fact_id" not in read_parquet_columns(list_data_files(warehouse, FACT))

    expected = tuples(unpivot_to_facts(df))
    reopened = warehouse.reopened()
    assert tuples(reopened.read(FACT)) == expected
    assert tuples(spark.table(reopened.qualified(FACT.name)), *FACT.columns) == expected
    reopened.drop(FACT)
    assert (
        spark.sql(f"SHOW TABLES IN {reopened.database}")
        .filter("NOT isTemporary")
        .isEmpty()
    )


def test_fact_table_with_stored_ids_supports_append_and_overwrite(spark, warehouse):
    facts_df = unpivot_to_facts(filter_valid_dates(make_df(spark, ROWS)))
    warehouse.overwrite(replace(FACT, generated=()), facts_df)
    warehouse.append(FACT, facts_df)
    assert tuples(warehouse.read(FACT)) == tuples(facts_df.union(facts_df))
    warehouse.reopened().overwrite(FACT, facts_df)
    assert tuples(warehouse.read(FACT)) == tuples(facts_df)


def test_fact_write_skips_sort_and_preserves_session_config(warehouse):
    recorder = WriteRecordingWarehouse(warehouse)
    spark = recorder.spark
    original_conf = recorder.spark.conf.getAll
    df = filter_valid_dates(
        make_df(spark, [day(1, add_days(MONDAY, offset)) for offset in range(70)])
    )
    silver.build_facts(recorder, df)
    assert spark.table(recorder.qualified(FACT.name)).count() == 70 * 96
    recorder.append(FACT, unpivot_to_facts(df.union(df)).coalesce(1))
    assert spark.table(recorder.qualified(FACT.name)).count() == 3 * 70 * 96
    assert recorder.sorts == {FACT.name: False} and spark.conf.getAll == original_conf


def test_pack_and_unpack_readings_round_trip(spark):
    pairs = [
        (slot, count) for slot in (0, 95) for count in (None, 0, 128, -1, 2**31 - 1)
    ]
    df = spark.createDataFrame(pairs, "hour int, volume int")
    assert tuples(unpack_readings(pack_readings(df))) == tuples(df)


def test_compaction_shuffles_only_day_keys_and_packed_readings(warehouse):
    recorder = WriteRecordingWarehouse(warehouse)
    facts_df = unpivot_to_facts(filter_valid_dates(make_df(recorder.spark, ROWS)))
    for _ in range(2):
        recorder.append(FACT, facts_df)
    assert compact(recorder) == 3
    assert recorder.shuffled[FACT.name] & set(FACT.columns) == set(REGION_LANE_DAY)
    assert tuples(recorder.read(FACT)) == tuples(facts_df.union(facts_df))


def test_z_ordering_shuffles_only_day_keys_and_packed_readings(warehouse):
    recorder = WriteRecordingWarehouse(warehouse)
    df = filter_valid_dates(make_df(recorder.spark, ROWS))
    silver.build_facts(recorder, df)
    serving.zorder_facts(recorder)
    assert recorder.shuffled[FACT.name] & {*FACT.columns, "z"} == set(REGION_LANE_DAY)
    assert tuples(recorder.read(FACT)) == tuples(unpivot_to_facts(df))


def test_detector_hourly_write_skips_sort(warehouse):
    recorder = WriteRecordingWarehouse(warehouse)
    hourly_df = build_detector_hourly(
        partition_by_date(
            aggregate_cells(filter_valid_dates(make_df(recorder.spark, ROWS)))
        )
    )
    recorder.overwrite(DETECTOR_HOURLY, hourly_df)
    assert recorder.sorts == {DETECTOR_HOURLY.name: False}
    assert tuples(recorder.read(DETECTOR_HOURLY)) == tuples(hourly_df)


def test_congestion_flags_write_skips_sort(warehouse):
    recorder = WriteRecordingWarehouse(warehouse)
    flags_df = build_congestion_flags(
        partition_by_date(
            aggregate_cells(filter_valid_dates(make_df(recorder.spark, ROWS)))
        )
    )
    recorder.overwrite(CONGESTION_FLAGS, flags_df)
    assert recorder.sorts == {CONGESTION_FLAGS.name: False}
    assert tuples(recorder.read(CONGESTION_FLAGS)) == tuples(flags_df)
