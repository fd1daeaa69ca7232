"""Tests for column expressions, using Python's date, CSV and integer handling as the reference."""

import csv
import datetime
import io
import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit, struct

from slotflow.functions import dates, slots, text, zorder
from slotflow.functions.congestion import DEFAULT_THRESHOLDS, Thresholds
from tests import brute_force
from tests.builders import make_df


def evaluate(spark, expression, values, data_type="string"):
    df = make_df(
        spark, [{"n": n, "x": x} for n, x in enumerate(values)], f"n int, x {data_type}"
    )
    return [
        result for _, result in sorted(df.select("n", expression(col("x"))).collect())
    ]


def test_date_parsing_matches_gregorian_calendar(spark):
    numbers = [
        "0",
        "1",
        "02",
        "4",
        "10",
        "12",
        "13",
        "28",
        "29",
        "30",
        "31",
        "32",
        "001",
        "",
        "+1",
    ]
    years = [*"0000 0001 1582 1900 2000 2024 2025 9999 25 12025".split(), "2025\n"]
    date_strings = [None, *map("/".join, itertools.product(numbers, numbers, years))]
    assert evaluate(spark, dates.parse_day, date_strings) == list(
        map(brute_force.real_day, date_strings)
    )


def test_invalid_dates_have_rejection_reason(spark):
    reasons = {
        None: "missing",
        "": "missing",
        " 1/5/2025": "format",
        "2025-05-01": "format",
        "31/02/2025": "impossible",
        "1/1/0000": "impossible",
        "1/5/2025": None,
    }
    assert evaluate(spark, dates.day_problem, reasons) == list(reasons.values())


def test_pre_epoch_timestamps_map_to_correct_date_and_slot(spark):
    def to_date_and_slot(timestamp):
        quarter_hour = dates.timestamp_to_quarter_hour(timestamp)
        return struct(
            dates.quarter_date(quarter_hour), dates.quarter_hour_to_slot(quarter_hour)
        )

    timestamp = datetime.datetime(1969, 12, 31, 23, 59, 59, 999_999, datetime.UTC)
    assert evaluate(spark, to_date_and_slot, [timestamp], "timestamp") == [
        (datetime.date(1969, 12, 31), 95)
    ]


def test_slots_are_labelled_by_start_time(spark):
    labels = evaluate(spark, slots.time_label, [0, 3, 40, 95], "int")
    assert labels == ["00:00", "00:45", "10:00", "23:45"]


def test_congestion_thresholds_are_exclusive(spark):
    volumes = [None, 50, 51, 75, 76, 100, 101]
    levels = ["Normal", "Normal", "Low", "Low", "Medium", "Medium", "High"]
    assert evaluate(spark, DEFAULT_THRESHOLDS.level, volumes, "int") == levels
    assert (
        evaluate(spark, DEFAULT_THRESHOLDS.congested, volumes, "int")
        == [False] * 2 + [True] * 5
    )


def test_thresholds_must_be_increasing():
    with pytest.raises(ValueError, match="rise"):
        Thresholds(low=80)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.text('a", \\é', max_size=5), min_size=1, max_size=6), min_size=30
    )
)
def test_csv_fields_round_trip_quoted_values(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert evaluate(spark, text.csv_fields, buffer.getvalue().splitlines()) == records


def test_long_quoted_field_is_not_truncated(spark):
    long_field = 'a "b", ' * 10_000
    line = '1,"' + long_field.replace('"', '""') + '",2'
    assert evaluate(spark, text.csv_fields, [line]) == [["1", long_field, "2"]]


def test_scalar_and_array_integer_parsing_agree(spark):
    expected = {"7": 7, "-7": -7, "+7": 7, "007": 7, "-2147483648": -(2**31)}
    expected |= dict.fromkeys(
        ["", " 7", "7.0", "1e3", "2147483648", "1-2", "-", "1,2", "٧", None]
    )

    def parse_in_array(value):
        return text.parse_integers(array(lit("1"), value))[1]

    assert evaluate(spark, text.parse_integer, expected) == list(expected.values())
    assert evaluate(spark, parse_in_array, expected) == list(expected.values())


def test_z_values_interleave_base3_digits_of_both_columns(spark):
    bounds = dict.fromkeys("xy", range(zorder.BUCKETS - 1))
    grid_df = spark.range(27 * 27).selectExpr("id div 27 AS x", "id % 27 AS y")
    z = zorder.z_value(bounds)
    rows = grid_df.select(
        "x", "y", z.alias("z"), zorder.z_block(z, 2).alias("block")
    ).collect()
    assert sorted(row.z for row in rows) == list(range(27 * 27))
    assert all(row.block == row.x // 9 * 3 + row.y // 9 for row in rows)
