"""Time-of-day baselines per lane, robust to spikes and incidents."""

import math

import numpy as np
from pyspark.sql import DataFrame

from slotflow.functions.dates import is_weekday
from slotflow.operators.matrices import Columns, LaneDays, column_medians, map_lanes
from slotflow.schema import DATE, SLOT

_ANOMALY_SCHEMA = (
    f"{DATE} date, {SLOT} int, volume int, median_volume double, median_deviation double, "
    "score double"
)
_BASELINE_COLUMN_TYPES = {
    "clock_hour": "int",
    "reading_count": "bigint",
    "rounds": "int",
    "kept_count": "bigint",
    "mean_volume": "double",
    "stddev_volume": "double",
}


def detect_anomalies(
    readings: DataFrame,
    threshold: float = 6,
    min_readings: int = 5,
    min_deviation: float = 2,
) -> DataFrame:
    """Return readings more than `threshold` MADs from the median for their lane and slot.

    Weekdays and weekends are scored separately. `min_deviation` is a floor on the median absolute
    deviation (MAD), so that a single vehicle in a near-constant slot is not flagged as an anomaly.
    """

    def find_outliers(lane: LaneDays) -> Columns:
        median = column_medians(lane.volumes)
        mad = column_medians(np.abs(lane.volumes - median))
        scores = (lane.volumes - median) / np.maximum(mad, min_deviation)
        has_enough_readings = np.isfinite(lane.volumes).sum(axis=0) >= min_readings
        day, slot = np.nonzero(has_enough_readings & (np.abs(scores) > threshold))
        return {
            DATE: lane.dates[day],
            SLOT: slot,
            "volume": lane.volumes[day, slot],
            "median_volume": median[slot],
            "median_deviation": mad[slot],
            "score": scores[day, slot],
        }

    return map_lanes(
        readings.withColumn("weekday", is_weekday()),
        find_outliers,
        _ANOMALY_SCHEMA,
        "weekday",
    )


def _sigma_clip(
    values: np.ndarray, sigmas: int, max_passes: int
) -> tuple[int, int, float, float]:
    """Return the number of passes that removed outliers, and the clipped count, mean and stddev.

    Both sides of the comparison are multiplied by the count, which keeps it in exact integers.
    """
    fits_int64 = values.max() ** 2 * len(values) < 2**62
    inliers = values.astype(np.int64).astype(np.int64 if fits_int64 else object)
    for passes in range(max_passes + 1):
        count, total = len(inliers), int(inliers.sum())
        scaled_variance = count * int(inliers @ inliers) - total**2
        inliers = inliers[
            np.abs(inliers * count - total) <= math.isqrt(sigmas**2 * scaled_variance)
        ]
        if len(inliers) == count:
            break
    return passes, count, total / count, math.sqrt(scaled_variance) / count


def compute_clipped_baselines(
    readings: DataFrame, sigmas: int = 3, max_passes: int = 10
) -> DataFrame:
    """Compute the sigma-clipped mean and standard deviation per lane and clock hour.

    Each pass drops readings more than `sigmas` standard deviations from the mean of the remaining
    readings. Clipping stops when a pass drops nothing, or after `max_passes` passes.
    """

    def compute_lane_baselines(lane: LaneDays) -> Columns:
        volumes_by_hour = (
            column[np.isfinite(column)] for column in lane.by_clock_hour().T
        )
        rows = [
            (hour, len(values), *_sigma_clip(values, sigmas, max_passes))
            for hour, values in enumerate(volumes_by_hour)
            if len(values)
        ]
        return {
            name: [row[i] for row in rows]
            for i, name in enumerate(_BASELINE_COLUMN_TYPES)
        }

    return map_lanes(
        readings,
        compute_lane_baselines,
        ", ".join(map(" ".join, _BASELINE_COLUMN_TYPES.items())),
    )
