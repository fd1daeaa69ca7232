"""Data completeness and arrival latency metrics, used to schedule loads and set watermarks."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
    trim,
    upper,
    when,
)

from slotflow.functions.dates import slot_to_quarter_hour, quarter_hour_to_timestamp
from slotflow.operators import deliveries, feed
from slotflow.operators.days import drop_null_lane_keys
from slotflow.operators.relational import broadcast_if_small
from slotflow.schema import DATE, LANE, REGION, SLOTS_PER_DAY, SLOTS_PER_HOUR


def find_delivery_gaps(
    df: DataFrame, window_days: int = 3, min_percent: int = 50
) -> DataFrame:
    """Find dates on which a region reported less than `min_percent` of its lanes, or none at all.

    ``expected_lanes`` is the smaller of the maximum daily lane counts in the `window_days` before
    and after the date, so a region that starts, ends or permanently shrinks is not flagged.
    Region names are trimmed and uppercased first.
    """
    lane_counts = (
        drop_null_lane_keys(df)
        .withColumn(REGION, upper(trim(REGION)))
        .filter(col(REGION) != "")
        .groupBy(REGION, DATE)
        .agg(count_distinct(*LANE).alias("lanes"))
    )
    offset, lanes = col("ahead"), col("lanes")
    max_before, on_date, max_after = (
        F.max(when(cond, lanes).otherwise(0))
        for cond in (offset > 0, offset == 0, offset < 0)
    )
    return (
        lane_counts.withColumn(
            "ahead", explode(sequence(lit(-window_days), lit(window_days)))
        )
        .groupBy(REGION, date_add(DATE, offset).alias(DATE))
        .agg(
            on_date.alias("reported_lanes"),
            least(max_before, max_after).alias("expected_lanes"),
        )
        .filter(col("reported_lanes") * 100 < col("expected_lanes") * min_percent)
    )


def delivery_punctuality(
    delivery_log: DataFrame, archive: DataFrame, deadline_hours: int = 12
) -> DataFrame:
    """Return file arrival times and the number of late rows for each measurement date.

    The deadline is `deadline_hours` after the end of the date, in UTC.
    """
    layouts = broadcast_if_small(
        deliveries.file_layouts(deliveries.archive_headers(archive))
    )
    lines = deliveries.accepted_lines(deliveries.laid_out(archive, layouts))
    deadline_slot = lit(SLOTS_PER_DAY + deadline_hours * SLOTS_PER_HOUR)
    is_late = col("received_at") > quarter_hour_to_timestamp(
        slot_to_quarter_hour(DATE, deadline_slot)
    )
    return (
        lines.groupBy("file_id", DATE)
        .count()
        .join(delivery_log, "file_id")
        .groupBy(DATE)
        .agg(
            count("*").alias("file_count"),
            F.sum("count").alias("row_count"),
            F.sum(when(is_late, col("count")).otherwise(0)).alias("late_rows"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )


def count_late_messages(
    messages: DataFrame, allowed_minutes: Sequence[int] = (20, 30, 60, 120, 360, 1440)
) -> DataFrame:
    """Count the messages a streaming job would reject as late, by region and allowed lateness."""
    late_counts = (
        struct(
            lit(minutes).alias("allowed_minutes"),
            count_if(feed.is_late(datetime.timedelta(minutes=minutes))).alias(
                "late_messages"
            ),
        )
        for minutes in allowed_minutes
    )
    return (
        messages.filter(feed.is_complete())
        .select("message_id", REGION, "interval_start", "received_at")
        .distinct()
        .groupBy(REGION)
        .agg(count("*").alias("message_count"), array(*late_counts).alias("delays"))
        .select(REGION, inline("delays"), "message_count")
        .withColumn("late_share", col("late_messages") / col("message_count"))
    )
