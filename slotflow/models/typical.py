"""Per-lane weekday and weekend baselines used by the predictive models.

A *week* is a 2 x 96 matrix of baseline volumes: row 0 for weekdays and row 1 for weekends.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit

from slotflow.functions.dates import is_weekday
from slotflow.operators.days import explode_slots
from slotflow.operators.matrices import LaneDays
from slotflow.schema import SLOT, SLOTS_PER_DAY

# Trim each tail to exclude outliers such as spikes, incidents, holidays and outages.
_TRIM_FRACTION = 0.2

# Variance between lanes far exceeds that within a lane, so trim only spikes and outages.
_NETWORK_TRIM_FRACTION = 0.02

# Pseudocount, in vehicles, that shrinks a ratio of counts towards its prior.
_PRIOR_VEHICLES = 20


def _coalesce_nan(values: np.ndarray, fallback: np.ndarray) -> np.ndarray:
    return np.where(np.isnan(values), fallback, values)


def _typical_day(volumes: np.ndarray) -> np.ndarray:
    """Return each slot's trimmed mean, smoothed with adjacent slots, or NaN if there is no data."""
    counts = np.isfinite(volumes).sum(axis=0)
    trim_counts = np.rint(counts * _TRIM_FRACTION)
    rank = np.arange(len(volumes))[:, None]
    keep_mask = (rank >= trim_counts) & (rank < counts - trim_counts)
    sums = np.sort(volumes, axis=0).sum(axis=0, where=keep_mask)
    means = sums / np.where(counts, keep_mask.sum(axis=0), np.nan)
    adjacent_means = np.pad((means[:-2] + means[2:]) / 2, 1, constant_values=np.nan)
    return _coalesce_nan(
        (means + adjacent_means) / 2, _coalesce_nan(means, adjacent_means)
    )


def _fill_missing_slots(week: np.ndarray) -> np.ndarray:
    """Impute missing slots from the other day type, falling back to interpolation and then 0."""
    week, slots = _coalesce_nan(week, week[::-1]), np.arange(SLOTS_PER_DAY)
    has_value = np.isfinite(week[0])
    if not has_value.any():
        return np.zeros_like(week)
    return np.stack(
        [np.interp(slots, slots[has_value], day[has_value]) for day in week]
    )


def typical_week(
    lane: LaneDays, network_baseline: np.ndarray | None = None
) -> np.ndarray:
    """Compute the lane's baseline week, filling gaps from `network_baseline` scaled to the lane."""
    week = np.stack(
        [_typical_day(lane.volumes[mask]) for mask in (~lane.weekend, lane.weekend)]
    )
    if network_baseline is not None:
        scale = day_ratios(week.reshape(1, -1), network_baseline.reshape(1, -1))
        week = _coalesce_nan(week, network_baseline * scale)
    return _fill_missing_slots(week)


def network_week(readings: DataFrame) -> np.ndarray:
    """Compute the network-wide baseline week as each slot's trimmed mean over all readings.

    The means are computed exactly from a volume histogram. Only the 192 results are collected.
    """
    slot = Window.partitionBy("weekend", SLOT)
    total = F.sum("count").over(slot)
    cumulative = F.sum("count").over(slot.orderBy("volume"))
    lower_bound = greatest(cumulative - col("count"), total * _NETWORK_TRIM_FRACTION)
    retained_count = (
        least(cumulative, total * (1 - _NETWORK_TRIM_FRACTION)) - lower_bound
    )
    means = (
        explode_slots(readings, (~is_weekday()).cast("int").alias("weekend"))
        .filter(col("volume").isNotNull())
        .groupBy("weekend", SLOT, "volume")
        .count()
        .withColumn("kept", greatest(retained_count, lit(0)))
        .groupBy("weekend", SLOT)
        .agg(F.sum(col("volume") * col("kept")) / F.sum("kept"))
    )
    week = np.full((2, SLOTS_PER_DAY), np.nan)
    for weekend, slot, mean in means.collect():
        week[weekend, slot] = mean
    return _fill_missing_slots(week)


def expected_on_dates(week: np.ndarray, lane: LaneDays) -> np.ndarray:
    """Return the baseline for each of the lane's dates, with the same shape as its volumes."""
    return week[lane.weekend.astype(int)]


def expected_where_observed(volumes: np.ndarray, baseline: np.ndarray) -> np.ndarray:
    """Return the baseline volume for slots that have a reading, and 0 elsewhere."""
    return np.where(np.isfinite(volumes), baseline, 0)


def smoothed_ratio(observed, expected, prior=1.0):
    """Return the ratio of observed to expected volume, shrunk towards `prior` for low counts.

    The arguments may be numbers, numpy arrays or Spark columns.
    """
    return (observed + prior * _PRIOR_VEHICLES) / (expected + _PRIOR_VEHICLES)


def day_ratios(volumes: np.ndarray, baseline: np.ndarray) -> np.ndarray:
    """Compute the `smoothed_ratio` of each day's total volume."""
    expected = expected_where_observed(volumes, baseline)
    return smoothed_ratio(np.nansum(volumes, axis=1), expected.sum(axis=1))


def nearby_ratios(
    volumes: np.ndarray,
    baseline: np.ndarray,
    weights: Mapping[int, float],
    prior: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Compute a sliding-window `smoothed_ratio` within each day, with `weights` by slot offset."""
    radius = max(map(abs, weights))

    def weighted_sum(values: np.ndarray) -> np.ndarray:
        padded = np.pad(values, ((0, 0), (radius, radius)))
        return sum(
            weight * padded[:, radius + offset :][:, :SLOTS_PER_DAY]
            for offset, weight in weights.items()
        )

    expected = expected_where_observed(volumes, baseline)
    return smoothed_ratio(
        weighted_sum(np.nan_to_num(volumes)), weighted_sum(expected), prior
    )
