"""Tests for fact, dimension and reporting transformations, using hand-computed expected values."""

import datetime
import hashlib

import pytest
from pyspark.sql.functions import lit

from slotflow.errors import CheckFailedError
from slotflow.operators import cleaning, days, dimensions, gold
from slotflow.operators.cleaning import filter_valid_dates
from tests.builders import day, make_df, tuples

MAY_DAY = datetime.date(2025, 5, 1)


def test_negative_volumes_are_zeroed_and_nulls_preserved(spark):
    raw_df = make_df(spark, [day({0: -3, 2: 7}, ct_alarms=-1)])
    cleaned_df = cleaning.clean_negatives(raw_df)
    assert tuples(cleaned_df, "v00", "v01", "v02", "ct_alarms") == [(0, None, 7, -1)]
    facts = tuples(
        cleaning.unpivot_to_facts(filter_valid_dates(raw_df)), "hour", "volume"
    )
    assert facts == [
        (0, 0),
        (1, None),
        (2, 7),
        *((slot, None) for slot in range(3, 96)),
    ]


def test_fact_id_is_hash_of_natural_key(spark):
    facts_df = cleaning.unpivot_to_facts(
        filter_valid_dates(make_df(spark, [day(date=MAY_DAY)]))
    )
    digest = "2ac9e305f4091b48d6c0416806f96ffd51f47ce4c1d3c4c40332eb7100dc70e5"
    assert tuples(facts_df.filter("hour = 0"), "fact_id") == [(digest,)]


def test_fact_id_omits_null_key_columns(spark):
    facts_df = cleaning.unpivot_to_facts(
        filter_valid_dates(make_df(spark, [day(date=MAY_DAY, detector=None)]))
    )
    digest = hashlib.sha256(b"100-2025-05-01-3").hexdigest()
    assert tuples(facts_df.filter("hour = 3"), "fact_id") == [(digest,)]


def test_inferred_types_are_cast_to_declared_schema(spark):
    inferred_values = {
        "NB_SCATS_SITE": 1,
        "V00": 2.0,
        "V01": 2.5,
        "V02": "x",
        "V03": 2**40,
    }
    raw_df = make_df(spark, [day()])
    conformed_df = cleaning.conform_to_schema(
        raw_df.withColumns({k: lit(v) for k, v in inferred_values.items()})
    )
    assert conformed_df.dtypes == raw_df.dtypes
    assert tuples(conformed_df, *inferred_values) == [(1, 2, None, None, None)]


def test_missing_required_columns_fail_validation(spark):
    with pytest.raises(CheckFailedError, match="v50, nm_region"):
        cleaning.conform_to_schema(make_df(spark, [day()]).drop("nm_region", "v50"))


def test_duplicates_are_summed_in_cells_and_deduplicated_in_readings(spark):
    df = filter_valid_dates(
        make_df(spark, [day({0: 30, 1: -1}, "1/5/2025"), day({0: 40}, "01/05/2025")])
    )
    assert days.aggregate_cells(df).first().volumes[:3] == [70, 0, None]
    assert days.get_valid_readings(df).first().volumes[:3] == [40, None, None]
    assert tuples(
        days.aggregate_cells_from_facts(cleaning.unpivot_to_facts(df))
    ) == tuples(days.aggregate_cells(df))


def test_congestion_flags_use_sum_of_duplicate_rows(spark):
    flags_df = gold.build_congestion_flags(
        days.aggregate_cells(filter_valid_dates(make_df(spark, [day({0: 40})] * 2)))
    )
    assert tuples(flags_df, *flags_df.columns[-4:])[:2] == [
        ("00:00", 80, True, "Medium"),
        ("00:15", None, False, "Normal"),
    ]


def test_monthly_volume_is_null_when_all_counts_are_null(spark):
    june_rows = [day(-1, "1/6/2025"), day(2, "1/6/2025", region=None)]
    raw_df = make_df(spark, [day(None, "1/5/2025"), *june_rows])
    assert tuples(gold.build_region_monthly(filter_valid_dates(raw_df))) == [
        (None, 2025, 6, 192),
        ("NORTH", 2025, 5, None),
        ("NORTH", 2025, 6, 0),
    ]


def test_site_dimension_has_one_row_per_site_and_region(spark):
    raw_df = make_df(spark, [day(region=region) for region in ("A", "B", "B", None)])
    assert tuples(dimensions.build_site_dimension(raw_df)) == [
        (100, None),
        (100, "A"),
        (100, "B"),
    ]


def test_time_dimension_derives_calendar_attributes(spark):
    time_df = dimensions.build_time_dimension(
        filter_valid_dates(make_df(spark, [day(None, "1/5/2025"), day(1, "3/5/2025")]))
    )
    assert time_df.count() == 2 * 96
    assert tuples(time_df.filter("hour = 95")) == [
        (MAY_DAY, 95, 2025, 5, "Thursday", True),
        (datetime.date(2025, 5, 3), 95, 2025, 5, "Saturday", False),
    ]


def test_unstable_detector_ids_are_unique(spark):
    lanes = [
        day(site=site, detector=lane)
        for site in (None, *range(20))
        for lane in (None, 1)
    ]
    detector_df = dimensions.build_detector_dimension(
        make_df(spark, lanes * 2), stable_ids=False
    )
    ids = [detector_id for (detector_id,) in tuples(detector_df, "detector_id")]
    assert len(ids) == len(set(ids)) == len(lanes) and min(ids) >= 0
