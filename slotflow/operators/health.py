"""Detector health: data completeness, outages, stuck counters and gap interpolation."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    dayofmonth,
    explode,
    lag,
    last_day,
    lead,
    lit,
    row_number,
    sequence,
)

from slotflow.functions.dates import quarter_date, quarter_hour_to_slot, year_and_month
from slotflow.functions.slots import max_slot_volume, count_slots_where, time_label
from slotflow.operators.days import drop_null_lane_keys
from slotflow.operators.runs import (
    find_daily_segments,
    merge_adjacent_segments,
    run_length,
)
from slotflow.schema import DATE, LANE, LANE_DAY, SITE, SLOT, SLOTS_PER_DAY
from slotflow.sources.scratch import materialize


def compute_monthly_completeness(rows: DataFrame) -> DataFrame:
    """Count valid, faulty and missing slots per lane and month from dated raw rows.

    The fact table cannot be used, because cleaning makes fault codes look like zero traffic.
    """
    daily_stats = (
        drop_null_lane_keys(rows)
        .groupBy(*LANE_DAY)
        .agg(
            count_slots_where("{column} >= 0").alias("good"),
            count_slots_where("{column} IS NOT NULL").alias("sent"),
            max_slot_volume().alias("peak"),
        )
    )
    valid_slots = F.sum("good")
    is_complete = col("good") == SLOTS_PER_DAY
    month_slots = F.max(dayofmonth(last_day(DATE))) * SLOTS_PER_DAY
    return daily_stats.groupBy(*LANE, *year_and_month()).agg(
        count("*").alias("reported_days"),
        valid_slots.alias("good_slots"),
        (F.sum("sent") - valid_slots).alias("fault_slots"),
        (count("*") * SLOTS_PER_DAY - F.sum("sent")).alias("missing_slots"),
        count_if(is_complete).alias("complete_days"),
        count_if(is_complete & (col("peak") == 0)).alias("zero_days"),
        (valid_slots / month_slots).alias("availability"),
    )


def find_outages(rows: DataFrame) -> DataFrame:
    """Find each lane's date ranges with no valid readings, bounded by days with readings.

    ``site_up_days`` distinguishes a detector failure from a site-wide outage. It is computed as a
    difference of row numbers over the days each site was up, which avoids a range join.
    """
    daily_status = (
        drop_null_lane_keys(rows)
        .groupBy(*LANE_DAY)
        .agg((max_slot_volume() >= 0).alias("up"))
    )
    up_days = materialize(daily_status.filter("up"))
    site_day_no = (
        row_number().over(Window.partitionBy(SITE).orderBy(DATE)).cast("bigint")
    )
    site_days = (
        up_days.select(SITE, DATE).distinct().withColumn("site_day_no", site_day_no)
    )

    lane_window = Window.partitionBy(*LANE).orderBy(DATE)
    prev_up_date = lag(DATE).over(lane_window)
    gaps = up_days.join(site_days, [SITE, DATE]).select(
        *LANE,
        date_add(prev_up_date, 1).alias("first_date"),
        date_sub(DATE, 1).alias("last_date"),
        (datediff(DATE, prev_up_date) - 1).alias("day_count"),
        (col("site_day_no") - lag("site_day_no").over(lane_window) - 1).alias(
            "site_up_days"
        ),
    )
    return gaps.filter(col("day_count") > 0)


def find_stuck_runs(readings: DataFrame, min_slots: int = 8) -> DataFrame:
    """Find runs of at least `min_slots` slots in which a lane repeats the same positive count."""
    segments = find_daily_segments(readings, LANE, np.nan_to_num, min_slots)
    first_quarter = col("first_quarter")
    return (
        merge_adjacent_segments(segments, (*LANE, "opening"))
        .filter(run_length() >= min_slots)
        .select(
            *LANE,
            quarter_date(first_quarter).alias("start_date"),
            time_label(quarter_hour_to_slot(first_quarter)).alias("start_label"),
            run_length().alias("slot_count"),
            col("opening").cast("int").alias("volume"),
        )
    )


def interpolate_short_gaps(readings: DataFrame, max_slots: int = 4) -> DataFrame:
    """Return linearly interpolated volumes for gaps of up to `max_slots` between two readings."""
    segments = find_daily_segments(readings, LANE, np.isfinite)
    lane_window = Window.partitionBy(*LANE).orderBy("first_quarter")
    gap_slots = lead("first_quarter").over(lane_window) - col("last_quarter") - 1
    gaps = segments.withColumns(
        {"gap_slots": gap_slots.cast("int"), "after": lead("opening").over(lane_window)}
    ).filter(col("gap_slots").between(1, max_slots))

    step = col("step")
    prev_volume = col("closing")
    quarter = col("last_quarter") + step
    interpolated = prev_volume + (col("after") - prev_volume) * step / (
        col("gap_slots") + 1
    )
    return gaps.withColumn("step", explode(sequence(lit(1), "gap_slots"))).select(
        *LANE,
        quarter_date(quarter).alias(DATE),
        quarter_hour_to_slot(quarter).alias(SLOT),
        "gap_slots",
        interpolated.alias("filled_volume"),
    )
