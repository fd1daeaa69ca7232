"""Transforms for the real-time feed: one message per detector and quarter hour, plus revisions.

These are batch transforms. `slotflow.streaming.live` applies them to the hours affected by each
micro-batch, and they produce the same results on a stored copy of the full feed.
"""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    lit,
    struct,
    transform,
    unix_micros,
    when,
)

from slotflow.functions.arrays import array_sum, count_where
from slotflow.functions.congestion import DEFAULT_THRESHOLDS, Thresholds
from slotflow.functions.dates import (
    is_weekday,
    quarter_date,
    timestamp_to_quarter_hour,
    quarter_hour_to_slot,
    quarter_hour_to_timestamp,
)
from slotflow.functions.slots import clamp, clock_hour
from slotflow.operators import days
from slotflow.operators.congestion import episode_volume_aggregates
from slotflow.operators.register import with_labels_as_of
from slotflow.operators.relational import broadcast_calendar, broadcast_if_small
from slotflow.operators.runs import merge_adjacent_segments, run_length
from slotflow.schema import (
    DATE,
    DETECTOR,
    LANE,
    LANE_DAY,
    REGION,
    SITE,
    SLOT,
    SLOTS_PER_HOUR,
)

ALLOWED_DELAY = datetime.timedelta(hours=2)


def is_complete() -> Column:
    """Return whether a message has a non-null site, detector and interval start."""
    has_lane_key = col(SITE).isNotNull() & col(DETECTOR).isNotNull()
    return has_lane_key & col("interval_start").isNotNull()


def is_late(allowed_delay: datetime.timedelta = ALLOWED_DELAY) -> Column:
    """Return whether a message arrived more than `allowed_delay` after its interval start."""
    delay = unix_micros("received_at") - unix_micros("interval_start")
    return delay > allowed_delay // datetime.timedelta(microseconds=1)


def timing_rejection_reason(
    allowed_delay: datetime.timedelta = ALLOWED_DELAY,
) -> Column:
    """Return the real-time rejection reason ('incomplete', 'early' or 'late'), or null if valid."""
    return (
        when(~is_complete(), "incomplete")
        .when(col("received_at") < col("interval_start"), "early")
        .when(is_late(allowed_delay), "late")
    )


def assign_time_slots(feed: DataFrame) -> DataFrame:
    """Drop incomplete messages and add the UTC ``quarter``, date, slot and ``clock_hour``."""
    quarter = col("quarter")
    return (
        feed.filter(is_complete())
        .withColumn("quarter", timestamp_to_quarter_hour("interval_start"))
        .withColumns({DATE: quarter_date(quarter), SLOT: quarter_hour_to_slot(quarter)})
        .withColumn("clock_hour", clock_hour(col(SLOT)))
    )


def get_latest_messages(messages: DataFrame) -> DataFrame:
    """Return the most recently received message for each lane and quarter hour.

    Expects `assign_time_slots` output. The result retains the required columns, so earlier results
    can be merged by passing them through this function again.
    """
    keys = (*LANE, "quarter", DATE, SLOT, "clock_hour")
    latest = F.max(struct("received_at", "message_id", REGION, "volume"))
    return messages.groupBy(*keys).agg(latest.alias("newest")).select(*keys, "newest.*")


def aggregate_region_windows(
    messages: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Sum volume and count reporting and congested lanes per region and quarter hour.

    Expects `get_latest_messages` output.
    """
    window_start = quarter_hour_to_timestamp(col("quarter")).alias("window_start")
    return messages.groupBy(REGION, window_start, DATE, "clock_hour").agg(
        count("*").alias("detector_count"),
        F.sum(clamp(col("volume"))).alias("total_volume"),
        count_if(thresholds.congested(col("volume"))).alias("congested_detectors"),
    )


def build_alerts(
    congested_messages: DataFrame,
    records: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Add the congestion level and the register labels as of each message's date.

    Expects congested messages from `assign_time_slots`.
    """
    lane_days = congested_messages.select(*LANE_DAY).distinct()
    lane_records = records.join(
        broadcast_if_small(lane_days.select(*LANE)), list(LANE), "left_semi"
    )
    labels = with_labels_as_of(lane_days, lane_records)
    alerts = congested_messages.withColumn(
        "congestion_level", thresholds.level(col("volume"))
    )
    return alerts.join(labels, list(LANE_DAY)).drop("quarter", SLOT)


def find_congested_segments(
    messages: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find runs of congested slots per lane and clock hour in `get_latest_messages` output."""
    segments = messages.filter(thresholds.congested(col("volume"))).selectExpr(
        *LANE_DAY,
        "clock_hour",
        "quarter AS first_quarter",
        "quarter AS last_quarter",
        "volume AS total_volume",
        "volume AS peak_volume",
    )
    return merge_adjacent_segments(
        segments, (*LANE_DAY, "clock_hour"), *episode_volume_aggregates()
    )


def filter_sustained_episodes(
    runs: DataFrame, min_slots: int = SLOTS_PER_HOUR
) -> DataFrame:
    """Return congested runs of at least `min_slots`, with their time range and start date."""
    return runs.filter(run_length() >= min_slots).select(
        *LANE,
        quarter_hour_to_timestamp(col("first_quarter")).alias("episode_start"),
        quarter_hour_to_timestamp(col("last_quarter") + 1).alias("episode_end"),
        run_length().alias("slot_count"),
        "peak_volume",
        "total_volume",
        quarter_date(col("first_quarter")).alias(DATE),
    )


def build_message_stats(messages: DataFrame) -> DataFrame:
    """Convert each message to a partial aggregate for `merge_message_stats`.

    Expects distinct messages from `assign_time_slots`.
    """
    return messages.select(
        *LANE,
        struct("quarter", "received_at", "message_id", "volume").alias("latest"),
        lit(1).cast("bigint").alias("message_count"),
        is_late().cast("bigint").alias("late_messages"),
    )


def merge_message_stats(message_stats: DataFrame) -> DataFrame:
    """Merge partial aggregates into each lane's latest message and total and late counts."""
    return message_stats.groupBy(*LANE).agg(
        F.max("latest").alias("latest"),
        F.sum("message_count").alias("message_count"),
        F.sum("late_messages").alias("late_messages"),
    )


def build_lane_status(
    message_stats: DataFrame, max_lag_slots: int = SLOTS_PER_HOUR
) -> DataFrame:
    """Return each lane's latest reading and whether it lags the feed by over `max_lag_slots`."""
    quarter = col("latest.quarter")
    max_quarter = message_stats.agg(F.max(quarter)).first()[0]
    return message_stats.select(
        *LANE,
        quarter_hour_to_timestamp(quarter).alias("last_window"),
        clamp(col("latest.volume")).alias("last_volume"),
        "message_count",
        "late_messages",
        (lit(max_quarter) - quarter > max_lag_slots).alias("silent"),
    )


def compute_slot_baselines(readings: DataFrame, min_volume: int = 20) -> DataFrame:
    """Compute the sum and count of readings per lane, weekday flag and slot.

    Slots with a mean below `min_volume` are excluded, because noise alone can double or halve them.
    """
    return (
        days.explode_lane_slots(readings, is_weekday().alias("weekdayflag"))
        .groupBy(*LANE, "weekdayflag", SLOT)
        .agg(F.sum("volume").alias("usual_sum"), count("*").alias("usual_days"))
        .filter(col("usual_sum") >= col("usual_days") * min_volume)
        .withColumn("clock_hour", clock_hour(col(SLOT)))
    )


def find_baseline_deviations(
    messages: DataFrame, baselines: DataFrame, factor: int = 2
) -> DataFrame:
    """Find messages whose volume is more than `factor` times above or below the baseline.

    Expects `get_latest_messages` output.
    """
    baseline_sum = col("usual_sum")
    scaled = col("volume") * col("usual_days")
    deviation = when(scaled > baseline_sum * factor, "surge").when(
        scaled * factor < baseline_sum, "drop"
    )
    return (
        messages.filter(col("volume") >= 0)
        .withColumn("weekdayflag", is_weekday())
        .join(baselines, [*LANE, "weekdayflag", SLOT, "clock_hour"])
        .filter(deviation.isNotNull())
        .select(
            *LANE,
            quarter_hour_to_timestamp(col("quarter")).alias("window_start"),
            "volume",
            (baseline_sum / col("usual_days")).alias("baseline_volume"),
            deviation.alias("deviation"),
            DATE,
            "clock_hour",
        )
    )


def reconcile_with_daily(feed: DataFrame, rows: DataFrame) -> DataFrame:
    """Compare feed slots with the dated raw `rows` for each lane and date in the feed."""
    messages = assign_time_slots(feed)
    valid_reading = when(col("volume") >= 0, struct(SLOT, "volume"))
    live = (
        get_latest_messages(messages)
        .groupBy(*LANE_DAY)
        .agg(collect_list(valid_reading).alias("live"))
    )
    live_dates = broadcast_calendar(messages.select(DATE).distinct())
    daily = days.get_valid_readings(rows.join(live_dates, DATE, "left_semi"))

    abs_diffs = transform(
        "live", lambda reading: F.abs(reading.volume - get("volumes", reading[SLOT]))
    )
    shared_slots = array_size("gaps")
    daily_slots = coalesce(array_size(array_compact("volumes")), lit(0))
    metrics = {
        "equal_slots": count_where("gaps", lambda diff: diff == 0),
        "differing_slots": count_where("gaps", lambda diff: diff > 0),
        "live_only_slots": array_size("live") - shared_slots,
        "daily_only_slots": daily_slots - shared_slots,
        "absolute_difference": array_sum("gaps"),
    }
    return (
        live.join(daily, list(LANE_DAY), "left")
        .withColumn("gaps", array_compact(abs_diffs))
        .select(
            *LANE_DAY,
            *(value.cast("bigint").alias(name) for name, value in metrics.items()),
        )
    )
