"""Forecast each lane's hourly volume for the coming week."""

import datetime

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    broadcast,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    greatest,
    least,
    lit,
    median,
    posexplode_outer,
    transform,
    when,
)

from slotflow.functions.arrays import array_sum_if_complete, indices
from slotflow.functions.dates import is_weekday
from slotflow.functions.slots import slots_of_hour
from slotflow.models.typical import (
    day_ratios,
    network_week,
    expected_on_dates,
    typical_week,
)
from slotflow.operators.matrices import Columns, LaneDays, map_lanes
from slotflow.operators.relational import broadcast_calendar
from slotflow.schema import DATE, HOURS_PER_DAY, LANE, LANE_DAY, SLOTS_PER_HOUR
from slotflow.sources.scratch import materialize

_DAYS_PER_WEEK = 7


def _compare_with_typical(history: DataFrame) -> DataFrame:
    """Compute each day's ``ratio`` to its lane's typical day, and its recency rank as ``age``.

    The lane's latest row also holds the typical weekday and weekend hourly volumes in ``hours``.
    """
    network = network_week(history)

    def compute_lane_ratios(lane: LaneDays) -> Columns:
        week_profile = typical_week(lane, network)
        ages = np.arange(len(lane.dates))[::-1]
        hourly_volumes = week_profile.reshape(-1, SLOTS_PER_HOUR).sum(axis=1)
        return {
            DATE: lane.dates,
            "age": ages,
            "ratio": day_ratios(lane.volumes, expected_on_dates(week_profile, lane)),
            "hours": [None if age else hourly_volumes for age in ages],
        }

    return map_lanes(
        history,
        compute_lane_ratios,
        f"{DATE} date, age int, ratio double, hours array<double>",
    )


def forecast_hours(
    readings: DataFrame, start: datetime.date, horizon_days: int = _DAYS_PER_WEEK
) -> DataFrame:
    """Forecast 24 hourly ``predicted`` volumes per lane and date from `start`, using only prior data.

    A forecast is the product of the lane's typical day, the network's day-of-week factor and the
    lane's level: the median ratio of its last seven days to typical, adjusted for network-wide
    effects on those dates. Lanes with no readings in the week before `start` are excluded.
    """
    history = materialize(readings.filter(col(DATE) < start))
    ratios = materialize(
        _compare_with_typical(history.filter(array_max("volumes").isNotNull()))
    )

    # Clip the ratios so that a dead or spiking detector cannot distort the network-wide factors.
    clipped_ratio = least(greatest("ratio", lit(0.25)), lit(2.0))
    date_factors = ratios.groupBy(DATE).agg(avg(clipped_ratio).alias("date_factor"))
    weekday = F.weekday(DATE).alias("weekday")
    weekday_factors = date_factors.groupBy(weekday).agg(
        median("date_factor").alias("weekday_factor")
    )

    levels = (
        ratios.filter(col("age") < _DAYS_PER_WEEK)
        .join(broadcast_calendar(date_factors), DATE)
        .groupBy(*LANE)
        .agg(
            median(col("ratio") / col("date_factor")).alias("level"),
            F.max("hours").alias("hours"),
            F.max(DATE).alias("last_seen"),
        )
        .filter(col("last_seen") >= start - datetime.timedelta(days=_DAYS_PER_WEEK))
    )

    hourly_volumes = F.slice(
        "hours", when(is_weekday(), 1).otherwise(HOURS_PER_DAY + 1), HOURS_PER_DAY
    )
    scale = col("level") * coalesce("weekday_factor", lit(1.0))
    return (
        levels.withColumn("ahead", explode(indices(horizon_days)))
        .withColumn(DATE, date_add(lit(start), "ahead"))
        .select("*", weekday)
        .join(broadcast(weekday_factors), "weekday", "left")
        .select(
            *LANE_DAY,
            transform(hourly_volumes, lambda volume: volume * scale).alias("predicted"),
        )
    )


def backtest(readings: DataFrame, start: datetime.date) -> DataFrame:
    """Join one week of `forecast_hours` output to the actual volumes, with one row per hour.

    ``actual_volume`` is null unless all four slots of the hour have a reading.
    """
    test_week = readings.filter(
        datediff(DATE, lit(start)).between(0, _DAYS_PER_WEEK - 1)
    )
    actual = array_sum_if_complete(slots_of_hour("volumes", col("clock_hour")))
    return (
        forecast_hours(readings, start)
        .join(test_week, list(LANE_DAY), "left")
        .select("*", posexplode_outer("predicted").alias("clock_hour", "volume"))
        .select(
            *LANE_DAY,
            "clock_hour",
            actual.alias("actual_volume"),
            F.round("volume", 3).alias("predicted_volume"),
        )
    )
