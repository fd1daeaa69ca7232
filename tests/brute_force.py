"""Brute-force reference implementations of the lane models, using exact arithmetic where needed."""

import datetime
import re
import statistics
from collections import defaultdict
from collections.abc import Iterable
from fractions import Fraction

import pyarrow.parquet as pq

from slotflow.schema import SLOT_COLUMNS
from slotflow.sources.datasets import COUNTS

Lane = tuple[int, int]
Days = dict[datetime.date, list[int | None]]


def real_day(text: str | None) -> datetime.date | None:
    match = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", text or "")
    try:
        return match and datetime.date(*map(int, reversed(match.groups())))
    except ValueError:
        return None


def group_readings_by_lane(rows: Iterable[dict]) -> dict[Lane, Days]:
    lanes = defaultdict(dict)
    for row in rows:
        lane = (row["nb_scats_site"], row["nb_detector"])
        date = real_day(row["qt_interval_count"])
        if date and None not in lane:
            max_volumes = lanes[lane].setdefault(date, [None] * 96)
            for slot, column in enumerate(SLOT_COLUMNS):
                if row[column] is not None and row[column] >= 0:
                    max_volumes[slot] = max(max_volumes[slot] or 0, row[column])
    return dict(lanes)


def load_readings(data_dir: str) -> dict[Lane, Days]:
    return group_readings_by_lane(pq.read_table(COUNTS.path(data_dir)).to_pylist())


def get_volumes_for_hour(days: Days, hour: int) -> list[int]:
    return [
        v
        for day in days.values()
        for v in day[4 * hour : 4 * hour + 4]
        if v is not None
    ]


def get_complete_day_totals(days: Days) -> dict[datetime.date, int]:
    return {date: sum(day) for date, day in sorted(days.items()) if None not in day}


def compute_profiles(lanes: dict[Lane, Days]) -> dict[Lane, list[float]]:
    profiles = {}
    for lane, days in lanes.items():
        volumes_by_hour = [get_volumes_for_hour(days, hour) for hour in range(24)]
        if all(volumes_by_hour) and sum(
            medians := list(map(statistics.median, volumes_by_hour))
        ):
            profiles[lane] = [median / sum(medians) for median in medians]
    return profiles


def clip(values: list[int]) -> tuple[int, list[int]]:
    """Apply 3-sigma clipping; return how many passes removed outliers, and the remaining values."""
    for passes in range(10):
        exact_values = list(map(Fraction, values))
        mean, variance = statistics.mean(exact_values), statistics.pvariance(
            exact_values
        )
        inliers = [value for value in values if (value - mean) ** 2 <= 9 * variance]
        if inliers == values:
            return passes, values
        values = inliers
    return 10, values


def split_into_segments(series: list[int]) -> list[list[int]]:
    def mean(segment: list[int]) -> Fraction:
        return Fraction(sum(segment), len(segment))

    def sum_squared_errors(split: int) -> Fraction:
        return sum(
            (x - mean(segment)) ** 2
            for segment in (series[:split], series[split:])
            for x in segment
        )

    if len(series) >= 10:
        split = min(range(5, len(series) - 4), key=sum_squared_errors)
        low, high = sorted((mean(series[:split]), mean(series[split:])))
        if high * 10 > low * 13:
            return split_into_segments(series[:split]) + split_into_segments(
                series[split:]
            )
    return [series] if series else []


def compute_adjusted_means(
    lanes: dict[Lane, Days],
) -> dict[Lane, tuple[int, float, float]]:
    daily_totals = {lane: get_complete_day_totals(days) for lane, days in lanes.items()}
    daily_totals = {
        lane: {d: t for d, t in days.items() if t}
        for lane, days in daily_totals.items()
    }
    daily_totals = {lane: days for lane, days in daily_totals.items() if days}
    factors = {date: 1.0 for days in daily_totals.values() for date in days}
    for _ in range(10):
        levels = {
            lane: sum(t.values()) / sum(map(factors.get, t))
            for lane, t in daily_totals.items()
        }
        for date in factors:
            active_lanes = [lane for lane in daily_totals if date in daily_totals[lane]]
            total = sum(daily_totals[lane][date] for lane in active_lanes)
            factors[date] = total / sum(map(levels.get, active_lanes))
    scale = statistics.mean(factors.values())
    return {
        lane: (len(days), statistics.mean(days.values()), levels[lane] * scale)
        for lane, days in daily_totals.items()
    }
