"""Impute counts that are missing because of fault codes and gaps."""

import numpy as np
from pyspark.sql import DataFrame

from slotflow.models.typical import (
    day_ratios,
    nearby_ratios,
    expected_on_dates,
    typical_week,
)
from slotflow.operators.matrices import Columns, LaneDays, map_lanes
from slotflow.schema import DATE, SLOT, SLOTS_PER_DAY

# Exponentially decaying weights for readings up to an hour on either side of a missing slot.
_NEIGHBOUR_WEIGHTS = {offset: 0.7 ** abs(offset) for offset in range(-4, 5) if offset}

_ESTIMATE_SCHEMA = (
    f"{DATE} date, {SLOT} int, actual_volume int, estimated_volume double"
)


def _estimate_volumes(lane: LaneDays) -> np.ndarray:
    typical = expected_on_dates(typical_week(lane), lane)
    daily_ratios = day_ratios(lane.volumes, typical)[:, None]
    return typical * nearby_ratios(
        lane.volumes, typical, _NEIGHBOUR_WEIGHTS, daily_ratios
    )


def _mask_readings(lane: LaneDays, hide_one_in: int) -> LaneDays:
    day_of_month = (lane.dates - lane.dates.astype("datetime64[M]")).astype(int) + 1
    mask = np.add.outer(day_of_month, np.arange(SLOTS_PER_DAY)) % hide_one_in == 0
    return lane._replace(volumes=np.where(mask, np.nan, lane.volumes))


def impute(readings: DataFrame, hide_one_in: int | None = None) -> DataFrame:
    """Compute an ``estimated_volume`` for every missing slot on days with at least one reading.

    The estimate is the lane's typical volume for that slot, scaled by the observed-to-typical ratio
    of neighbouring slots. In long gaps with no neighbours, it falls back to that day's ratio.

    To measure the error, one in every `hide_one_in` slots can be masked and imputed too; the mask
    shifts with the day of the month. Masked readings are excluded from all estimates and returned
    as ``actual_volume``.
    """

    def impute_lane(lane: LaneDays) -> Columns:
        lane = lane.only(np.isfinite(lane.volumes).any(axis=1))
        masked_lane = _mask_readings(lane, hide_one_in) if hide_one_in else lane
        day, slot = np.nonzero(np.isnan(masked_lane.volumes))
        return {
            DATE: lane.dates[day],
            SLOT: slot,
            "actual_volume": np.ma.masked_invalid(lane.volumes[day, slot]),
            "estimated_volume": _estimate_volumes(masked_lane)[day, slot].round(3),
        }

    return map_lanes(readings, impute_lane, _ESTIMATE_SCHEMA)
