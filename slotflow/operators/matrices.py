"""Convert daily volume arrays to NumPy matrices for per-lane statistics that sort or iterate.

Spark interprets lambdas over arrays one boxed element at a time. That suits a single pass over a
day, but medians, trimmed means and iterative clipping are an order of magnitude faster on a matrix.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slotflow.schema import (
    DATE,
    HOURS_PER_DAY,
    LANE,
    LANE_DAY,
    SLOTS_PER_DAY,
    SLOTS_PER_HOUR,
)

Columns = Mapping[str, ArrayLike]


def as_matrix(
    arrays: pa.Array | pa.ChunkedArray, width: int = SLOTS_PER_DAY
) -> np.ndarray:
    """Convert a column of arrays of length `width` to a matrix of doubles, with NaN for null."""
    values = pc.list_flatten(arrays).to_numpy(zero_copy_only=False)
    return values.astype(float).reshape(-1, width)


def column_medians(matrix: np.ndarray) -> np.ndarray:
    """Return the median of each column, ignoring NaNs. An all-NaN column yields NaN."""
    counts = np.isfinite(matrix).sum(axis=0)
    middle_indices = np.stack([(counts - 1) // 2, counts // 2])
    return np.take_along_axis(np.sort(matrix, axis=0), middle_indices, axis=0).mean(
        axis=0
    )


class LaneDays(NamedTuple):
    """One lane's readings in date order: a row of 96 slots per date, with NaN where missing."""

    dates: np.ndarray
    volumes: np.ndarray

    @property
    def weekend(self) -> np.ndarray:
        """Boolean mask of the dates that fall on a Saturday or Sunday."""
        return ~np.is_busday(self.dates)

    def only(self, mask: np.ndarray) -> LaneDays:
        """Return the days selected by the boolean `mask`."""
        return LaneDays(self.dates[mask], self.volumes[mask])

    def by_clock_hour(self) -> np.ndarray:
        """Reshape the readings into a matrix with one column per clock hour."""
        quarters = self.volumes.reshape(-1, HOURS_PER_DAY, SLOTS_PER_HOUR)
        return quarters.swapaxes(1, 2).reshape(-1, HOURS_PER_DAY)


def map_lanes(
    readings: DataFrame,
    lane_fn: Callable[[LaneDays], Columns],
    output_ddl: str,
    *extra_keys: str,
) -> DataFrame:
    """Apply `lane_fn` to `days.get_valid_readings` output, grouped by lane and `extra_keys`.

    Each group yields any number of rows with the lane key and the columns in `output_ddl`.
    Readings are deduplicated to one row per lane and date, so group size is bounded by the date
    range: under 300 kB per year.
    """
    schema = StructType(
        [*readings.select(*LANE).schema, *StructType.fromDDL(output_ddl)]
    )
    arrow_schema = to_arrow_schema(schema)

    def compute_lane(table: pa.Table) -> pa.Table:
        table = table.sort_by(DATE)
        result = lane_fn(LaneDays(table[DATE].to_numpy(), as_matrix(table["volumes"])))
        num_rows = len(next(iter(result.values())))
        keys = {key: pa.repeat(table[key][0], num_rows) for key in LANE}
        return pa.table({**keys, **result}, schema=arrow_schema)

    lane_groups = readings.select(*LANE_DAY, "volumes", *extra_keys).groupBy(
        *LANE, *extra_keys
    )
    return lane_groups.applyInArrow(compute_lane, schema)
