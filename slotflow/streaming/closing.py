"""Publish each day's volumes once, after the stream's watermark has passed that day.

Spark's built-in watermark follows the maximum event time, so one faulty clock would close every
earlier day. This module tracks its own watermark based on a quorum of reporting lanes. It never
uses processing time, so a replay produces the same results as the live run.
"""

import datetime
from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_date, when
from pyspark.sql.streaming import DataStreamWriter

from slotflow.functions.dates import day_problem
from slotflow.operators import gold
from slotflow.operators.cleaning import filter_valid_dates, with_date
from slotflow.operators.days import sum_volume_arrays, partition_by_date, sum_slots
from slotflow.schema import DATE, DAY_TEXT, LANE_DAY, REGION
from slotflow.session import run_concurrently
from slotflow.sources.appends import append_batch
from slotflow.sources.warehouse import Warehouse
from slotflow.streaming.batches import each_batch
from slotflow.tables import BATCH, REGION_HOURLY, Table

CLOSED_DAYS = REGION_HOURLY.named("traffic_gold_region_hourly_closed")
OPEN_DAYS = Table("open_day_sums", partition_by=(DATE, BATCH))
UNPUBLISHED_ROWS = Table("quarantine_unpublished_rows", partition_by=(BATCH,))

# The watermark advances to a day whose lane count reaches this fraction of the watermark day's.
QUORUM = 0.25

# A day more than MAX_GAP_DAYS past the watermark is treated as a clock error until DAYS_TO_RESUME
# days in the window starting on that day have a quorum.
MAX_GAP_DAYS = 7
DAYS_TO_RESUME = 3

_PROGRESS_KEY = "closed_day_progress"
_EPOCH = datetime.date(1970, 1, 1)


def compute_watermark_day(
    watermark: int | None, lane_counts: Mapping[int, int]
) -> int | None:
    """Return the new watermark as an epoch day, given the number of reporting lanes per day.

    A new stream starts from the median day, weighted by lane count.
    """
    days = sorted(lane_counts)
    if watermark is None and days:
        remaining = sum(lane_counts.values()) / 2
        watermark = next(
            day for day in days if (remaining := remaining - lane_counts[day]) <= 0
        )
    for day in days:
        quorum = QUORUM * lane_counts[watermark]
        if day > watermark and lane_counts[day] >= quorum:
            quorum_days = sum(
                lane_counts.get(day + offset, 0) >= quorum
                for offset in range(MAX_GAP_DAYS)
            )
            if day - watermark <= MAX_GAP_DAYS or quorum_days >= DAYS_TO_RESUME:
                watermark = day
    return watermark


def _advance_watermark(
    warehouse: Warehouse, batch_df: DataFrame, batch_id: int
) -> tuple[float, float]:
    """Advance the watermark idempotently and return its values before and after the batch."""
    progress = warehouse.notes.get(
        _PROGRESS_KEY, {"batch_id": None, "after": None, "lanes": []}
    )
    if progress["batch_id"] != batch_id:
        counts_df = (
            filter_valid_dates(batch_df)
            .select(*LANE_DAY)
            .distinct()
            .groupBy(unix_date(DATE))
            .count()
        )
        lane_counts = Counter(dict(progress["lanes"])) + Counter(
            dict(counts_df.collect())
        )
        old_watermark = progress["after"]
        new_watermark = compute_watermark_day(progress["after"], lane_counts)
        retained_counts = [
            (day, count) for day, count in lane_counts.items() if day >= new_watermark
        ]
        progress = {
            "batch_id": batch_id,
            "before": old_watermark,
            "after": new_watermark,
            "lanes": retained_counts,
        }
        warehouse.notes.put(_PROGRESS_KEY, progress)
    watermarks = progress["before"], progress["after"]
    return tuple(float("-inf") if day is None else day for day in watermarks)


def publish_closed_days(
    warehouse: Warehouse, raw: DataFrame, grace_days: int = 1
) -> DataStreamWriter:
    """Publish each day's volumes by region to `CLOSED_DAYS` once, with no later updates.

    A day closes when `grace_days` full days separate it from the watermark (see
    `compute_watermark_day`). Until then, its partial sums by region are staged in `OPEN_DAYS`.
    Rejected rows are quarantined in `UNPUBLISHED_ROWS` with a ``reason``: 'late' if the day has
    already closed, 'future' if it is more than `MAX_GAP_DAYS` past the watermark, or the date
    validation error.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        old_watermark, new_watermark = _advance_watermark(warehouse, batch_df, batch_id)
        epoch_day = unix_date(DATE)
        reason = (
            when(epoch_day.isNull(), day_problem(col(DAY_TEXT)))
            .when(epoch_day < old_watermark - grace_days, "late")
            .when(epoch_day > new_watermark + MAX_GAP_DAYS, "future")
        )
        flagged_df = with_date(batch_df).withColumn("reason", reason)
        sums_df = partition_by_date(
            sum_slots(flagged_df.filter("reason IS NULL"), REGION, DATE)
        )
        rejected_df = flagged_df.filter("reason IS NOT NULL").hint("rebalance")
        run_concurrently(
            warehouse.spark,
            lambda: append_batch(warehouse, OPEN_DAYS, sums_df, batch_id),
            lambda: append_batch(warehouse, UNPUBLISHED_ROWS, rejected_df, batch_id),
        )

        open_partitions = warehouse.partitions(OPEN_DAYS)
        deadlines = {p: (p[0] - _EPOCH).days + grace_days for p in open_partitions}
        dates_to_close = {
            p[:1]
            for p in open_partitions
            if old_watermark <= deadlines[p] < new_watermark
        }
        totals_df = sum_volume_arrays(
            warehouse.read(OPEN_DAYS, dates_to_close), REGION, DATE
        )
        warehouse.replace_partitions(
            CLOSED_DAYS, gold.build_region_hourly(partition_by_date(totals_df))
        )
        # Keep a closed day's partial sums until the next batch, as a retry of this one needs them.
        warehouse.drop_partitions(
            OPEN_DAYS, [p for p in open_partitions if deadlines[p] < old_watermark]
        )

    return each_batch(raw, warehouse, "closed_days", process_batch)
