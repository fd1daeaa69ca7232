"""Detect runs of consecutive quarter hours, such as congestion episodes or a stuck counter.

Segments are first found within each day's array, without a shuffle. Only those segments, a few
per day instead of 96 slots, are then sorted per lane and merged across midnight.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, when

from slotflow.functions.dates import slot_to_quarter_hour
from slotflow.operators.matrices import as_matrix
from slotflow.schema import DATE, SLOTS_PER_DAY

_SEGMENT_COLUMNS = (
    "first_quarter",
    "last_quarter",
    "opening",
    "closing",
    "total_volume",
    "peak_volume",
)


def run_length() -> Column:
    """Return the number of quarter hours in a run or segment."""
    return col("last_quarter") - col("first_quarter") + 1


def _find_segments(
    batch: pa.RecordBatch, label_fn: Callable[[np.ndarray], np.ndarray], min_slots: int
) -> pa.RecordBatch:
    volumes = as_matrix(batch["volumes"])
    labels = label_fn(volumes)
    in_segment = labels != 0
    boundaries = np.diff(labels, axis=1, prepend=0, append=0) != 0
    day_index, first_slot = np.nonzero(in_segment & boundaries[:, :-1])
    _, last_slot = np.nonzero(in_segment & boundaries[:, 1:])

    masked_volumes = np.where(in_segment, volumes, 0).ravel()
    starts = day_index * SLOTS_PER_DAY + first_slot
    midnight = batch["midnight"].to_numpy()[day_index]
    column_values = (
        midnight + first_slot,
        midnight + last_slot,
        volumes[day_index, first_slot],
        volumes[day_index, last_slot],
        np.add.reduceat(masked_volumes, starts),
        np.maximum.reduceat(masked_volumes, starts),
    )
    keep_mask = (
        (last_slot - first_slot + 1 >= min_slots)
        | (first_slot == 0)
        | (last_slot == SLOTS_PER_DAY - 1)
    )
    segments = batch.drop_columns(["midnight", "volumes"]).take(day_index[keep_mask])
    for name, values in zip(_SEGMENT_COLUMNS, column_values):
        segments = segments.append_column(
            name, pa.array(values[keep_mask].astype(np.int64))
        )
    return segments


def find_daily_segments(
    days: DataFrame,
    keys: Sequence[str],
    label_fn: Callable[[np.ndarray], np.ndarray],
    min_slots: int = 1,
) -> DataFrame:
    """Find segments of consecutive slots with the same nonzero label within each day.

    `label_fn` maps a matrix of volumes (NaN where missing) to a matrix of labels. Each segment has
    the `keys`, its ``first_quarter`` and ``last_quarter``, its ``opening`` and ``closing`` volume,
    its ``total_volume`` and its ``peak_volume``. Segments that cannot be part of a run of at least
    `min_slots` are dropped.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_find_segments(batch, label_fn, min_slots) for batch in batches)

    output_ddl = ", ".join(
        [
            days.select(*keys).schema.toDDL(),
            *(f"{name} bigint" for name in _SEGMENT_COLUMNS),
        ]
    )
    midnight = slot_to_quarter_hour(DATE, lit(0)).alias("midnight")
    return days.select(*keys, midnight, "volumes").mapInArrow(
        process_batches, output_ddl
    )


def merge_adjacent_segments(
    segments: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Merge adjacent segments with equal `keys` into runs, and aggregate each run."""
    key_window = Window.partitionBy(*keys).orderBy("first_quarter")
    first_quarter = col("first_quarter")
    is_adjacent = lag("last_quarter").over(key_window).eqNullSafe(first_quarter - 1)
    return (
        segments.withColumn("run_start", when(~is_adjacent, first_quarter))
        .withColumn("first_quarter", F.max("run_start").over(key_window))
        .groupBy(*keys, "first_quarter")
        .agg(F.max("last_quarter").alias("last_quarter"), *aggregates)
    )
