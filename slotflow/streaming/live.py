"""Streaming jobs on the real-time feed.

Most jobs append the messages they need to a log partitioned by event hour. Each micro-batch then
recomputes only the affected hours (one or two when messages arrive on time), so results are
independent of message order and batch boundaries. `report_silence` depends on elapsed time, so it
uses a watermark instead.
"""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    session_window,
    timestamp_seconds,
    unix_seconds,
)
from pyspark.sql.streaming import DataStreamWriter

from slotflow.functions.congestion import DEFAULT_THRESHOLDS, Thresholds
from slotflow.functions.dates import floor_divide, quarter_date
from slotflow.operators import feed
from slotflow.operators.cleaning import label_facts
from slotflow.operators.congestion import episode_volume_aggregates
from slotflow.operators.days import drop_null_lane_keys
from slotflow.operators.register import LABEL_COLUMNS
from slotflow.operators.runs import merge_adjacent_segments
from slotflow.schema import DATE, LANE, REGION
from slotflow.session import run_concurrently
from slotflow.sources.appends import append_batch
from slotflow.sources.partitions import Partition, in_partitions, collect_partitions
from slotflow.sources.scratch import materialize
from slotflow.sources.warehouse import Warehouse
from slotflow.streaming.batches import each_batch, unseen
from slotflow.tables import BATCH, FACT, Table

_HOUR_PARTITION_COLUMNS = (DATE, "clock_hour")
_HOUR_BATCH_PARTITION_COLUMNS = (*_HOUR_PARTITION_COLUMNS, BATCH)
_MAX_DATE_ORDINAL = datetime.date.max.toordinal()

LIVE_FACT = Table(
    "traffic_live_fact", (*FACT.columns, "message_id"), _HOUR_PARTITION_COLUMNS
)
FACT_MESSAGES = Table("live_fact_messages", partition_by=_HOUR_BATCH_PARTITION_COLUMNS)
INCOMPLETE_MESSAGES = Table("quarantine_live_messages", partition_by=(BATCH,))

MONITOR = Table("live_region_monitor", partition_by=_HOUR_PARTITION_COLUMNS)
MONITOR_MESSAGES = Table(
    "live_monitor_messages", partition_by=_HOUR_BATCH_PARTITION_COLUMNS
)
UNTIMELY_MESSAGES = Table("live_monitor_rejects", partition_by=(BATCH,))

ALERTS = Table(
    "live_congestion_alerts",
    (
        "message_id",
        *LANE,
        REGION,
        "interval_start",
        "volume",
        "congestion_level",
        *LABEL_COLUMNS,
    ),
    partition_by=_HOUR_BATCH_PARTITION_COLUMNS,
)

EPISODES = Table("live_congestion_episodes", partition_by=(DATE,))
EPISODE_MESSAGES = Table(
    "live_episode_messages", partition_by=_HOUR_BATCH_PARTITION_COLUMNS
)
EPISODE_PIECES = Table("live_episode_pieces", partition_by=_HOUR_PARTITION_COLUMNS)

STATUS = Table("live_detector_status")
STATUS_MESSAGES = Table(
    "live_status_messages", partition_by=_HOUR_BATCH_PARTITION_COLUMNS
)
STATUS_TALLIES = Table("live_status_tallies", partition_by=("generation",))

SILENCES = Table("live_silence_alerts", partition_by=(BATCH,))

DEVIATIONS = Table("live_deviations", partition_by=_HOUR_PARTITION_COLUMNS)
DEVIATION_MESSAGES = Table(
    "live_deviation_messages", partition_by=_HOUR_BATCH_PARTITION_COLUMNS
)
BASELINES = Table("lane_slot_baselines", partition_by=("clock_hour",))


def _rebalance_by_hour(df: DataFrame) -> DataFrame:
    return df.hint("rebalance", *_HOUR_PARTITION_COLUMNS)


def _log_batch_and_read_current(
    warehouse: Warehouse, log_table: Table, batch_df: DataFrame, batch_id: int
) -> tuple[DataFrame, set[Partition]]:
    """Log a batch and return the latest messages in its hour partitions, plus those partitions."""
    messages = feed.assign_time_slots(batch_df)
    hours = collect_partitions(messages, *_HOUR_PARTITION_COLUMNS)
    append_batch(
        warehouse,
        log_table,
        _rebalance_by_hour(feed.get_latest_messages(messages)),
        batch_id,
    )
    return feed.get_latest_messages(warehouse.read(log_table, hours)), hours


def upsert_facts(warehouse: Warehouse, stream: DataFrame) -> DataStreamWriter:
    """Upsert facts into `LIVE_FACT`, keeping the most recently received message per fact id."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def merge_facts() -> None:
            latest_df, _ = _log_batch_and_read_current(
                warehouse, FACT_MESSAGES, batch_df, batch_id
            )
            facts = label_facts(
                _rebalance_by_hour(latest_df), "message_id", "clock_hour"
            )
            warehouse.replace_partitions(LIVE_FACT, facts)

        incomplete_df = batch_df.filter(~feed.is_complete()).hint("rebalance")
        run_concurrently(
            warehouse.spark,
            merge_facts,
            lambda: append_batch(
                warehouse, INCOMPLETE_MESSAGES, incomplete_df, batch_id
            ),
        )

    return each_batch(stream, warehouse, "upsert_facts", process_batch)


def monitor_regions(
    warehouse: Warehouse,
    stream: DataFrame,
    allowed_delay: datetime.timedelta = feed.ALLOWED_DELAY,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataStreamWriter:
    """Maintain each region's volume and congested lanes per 15-minute window in `MONITOR`.

    Late, early and incomplete messages go to `UNTIMELY_MESSAGES`. Each message is validated using
    its own event and arrival times rather than a watermark, so a replay matches the live run.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        checked_df = batch_df.withColumn(
            "reason", feed.timing_rejection_reason(allowed_delay)
        )
        is_on_time = col("reason").isNull()

        def recompute_windows() -> None:
            latest_df, _ = _log_batch_and_read_current(
                warehouse, MONITOR_MESSAGES, checked_df.filter(is_on_time), batch_id
            )
            windows = feed.aggregate_region_windows(latest_df, thresholds)
            warehouse.replace_partitions(MONITOR, _rebalance_by_hour(windows))

        rejected_df = checked_df.filter(~is_on_time).hint("rebalance")
        run_concurrently(
            warehouse.spark,
            recompute_windows,
            lambda: append_batch(warehouse, UNTIMELY_MESSAGES, rejected_df, batch_id),
        )

    return each_batch(stream, warehouse, "monitor_regions", process_batch)


def write_congestion_alerts(
    warehouse: Warehouse,
    stream: DataFrame,
    register_df: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataStreamWriter:
    """Append one alert per congested message to `ALERTS`, with its level and register labels."""

    def process_batch(congested_df: DataFrame, batch_id: int) -> None:
        hours = collect_partitions(congested_df, *_HOUR_PARTITION_COLUMNS)
        new_messages = unseen(
            warehouse, ALERTS, congested_df, ("message_id",), hours, batch_id
        )
        append_batch(
            warehouse,
            ALERTS,
            _rebalance_by_hour(
                feed.build_alerts(new_messages, register_df, thresholds)
            ),
            batch_id,
        )

    messages = feed.assign_time_slots(stream.filter(col("volume") > thresholds.low))
    return each_batch(messages, warehouse, "raise_alerts", process_batch)


def _read_adjacent_runs(
    warehouse: Warehouse, updated_dates: set[Partition]
) -> tuple[DataFrame, set[Partition]]:
    """Return the runs around `updated_dates` and the dates on which an affected run can start.

    The result includes every run starting on those dates. Reads the adjacent date partitions first
    and expands the range only while an affected run reaches its boundary.
    """

    def shift_dates(dates: set[Partition], days: int) -> set[Partition]:
        ordinals = {date.toordinal() + days for (date,) in dates}
        return {
            (datetime.date.fromordinal(min(max(n, 1), _MAX_DATE_ORDINAL)),)
            for n in ordinals
        }

    first_quarter = col("first_quarter")
    last_quarter = col("last_quarter")
    affected_dates = updated_dates | shift_dates(updated_dates, 1)
    required_dates = affected_dates | shift_dates(updated_dates, -1)
    loaded_dates = None
    while required_dates != loaded_dates:
        loaded_dates = set(required_dates)
        segments = warehouse.read(EPISODE_PIECES, loaded_dates)
        runs = materialize(
            merge_adjacent_segments(segments, LANE, *episode_volume_aggregates())
        )
        run_bounds = collect_partitions(
            runs,
            *map(quarter_date, (first_quarter - 1, first_quarter, last_quarter + 1))
        )
        for _, start, after in run_bounds:
            if any(start <= date <= after for (date,) in updated_dates):
                affected_dates.add((start,))
        for before, start, after in run_bounds:
            if (start,) in affected_dates:
                required_dates |= {(before,), (after,)}
    return runs, affected_dates


def track_episodes(
    warehouse: Warehouse, stream: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataStreamWriter:
    """Maintain congestion episodes of at least an hour in `EPISODES`, partitioned by start date.

    Each batch reads only the messages in its own hour partitions and stores their congested
    segments. Episodes on the surrounding dates are then rebuilt by merging the stored segments.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_df, hours = _log_batch_and_read_current(
            warehouse, EPISODE_MESSAGES, batch_df, batch_id
        )
        segments = _rebalance_by_hour(
            feed.find_congested_segments(latest_df, thresholds)
        )
        warehouse.replace_partitions(EPISODE_PIECES, segments, hours)
        runs, affected_dates = _read_adjacent_runs(
            warehouse, {(date,) for date, _ in hours}
        )
        episodes = feed.filter_sustained_episodes(runs).filter(
            in_partitions([DATE], affected_dates)
        )
        warehouse.replace_partitions(
            EPISODES, episodes.hint("rebalance", DATE), affected_dates
        )

    return each_batch(stream, warehouse, "track_episodes", process_batch)


def track_status(warehouse: Warehouse, stream: DataFrame) -> DataStreamWriter:
    """Maintain each detector's latest reading, message counts and inactivity in `STATUS`.

    Each batch merges its new messages into the previous batch's statistics. Writes alternate
    between two generation partitions, so a retried batch starts from the same state.
    """

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        hours = collect_partitions(messages, *_HOUR_PARTITION_COLUMNS)
        new_messages = materialize(
            unseen(
                warehouse, STATUS_MESSAGES, messages, ("message_id",), hours, batch_id
            )
        )
        stats = feed.build_message_stats(new_messages)
        if warehouse.exists(STATUS_TALLIES):
            previous_stats = warehouse.read(STATUS_TALLIES, [((batch_id - 1) % 2,)])
            stats = stats.unionByName(previous_stats.drop("generation"))
        stats = materialize(feed.merge_message_stats(stats))

        processed_ids = _rebalance_by_hour(
            new_messages.select("message_id", *_HOUR_PARTITION_COLUMNS)
        )
        versioned_stats = stats.withColumn("generation", lit(batch_id % 2))
        run_concurrently(
            warehouse.spark,
            lambda: append_batch(warehouse, STATUS_MESSAGES, processed_ids, batch_id),
            lambda: warehouse.replace_partitions(STATUS_TALLIES, versioned_stats),
            lambda: warehouse.overwrite(STATUS, feed.build_lane_status(stats)),
        )

    return each_batch(
        feed.assign_time_slots(stream), warehouse, "track_status", process_batch
    )


def report_silence(
    warehouse: Warehouse,
    stream: DataFrame,
    silence: str = "1 hour",
    disorder: str = "30 minutes",
) -> DataStreamWriter:
    """Append an alert to `SILENCES` whenever a detector is inactive for the `silence` duration.

    Each alert describes the closed session window at minute precision. Sessions use arrival time,
    so sender clock skew has no effect, and `disorder` is the watermark delay for out-of-order data.
    An alert is emitted once other detectors' messages show that both `silence` and `disorder` have
    elapsed, so none is emitted if the whole feed stops. State is one open session per detector.
    """
    arrival_minute = timestamp_seconds(
        floor_divide(unix_seconds("received_at"), 60) * 60
    )
    closed_sessions = (
        drop_null_lane_keys(stream)
        .withColumn("heard_at", arrival_minute)
        .withWatermark("heard_at", disorder)
        .groupBy(*LANE, session_window("heard_at", silence))
        .agg(
            F.min("heard_at").alias("first_heard"),
            F.max("heard_at").alias("last_heard"),
        )
        .drop("session_window")
    )

    def process_batch(sessions: DataFrame, batch_id: int) -> None:
        append_batch(warehouse, SILENCES, sessions.hint("rebalance"), batch_id)

    return each_batch(
        closed_sessions, warehouse, "report_silence", process_batch
    ).outputMode("append")


def store_baselines(warehouse: Warehouse, readings: DataFrame) -> None:
    """Write a baseline per lane and slot, partitioned by hour so batches can prune their reads."""
    warehouse.overwrite(
        BASELINES, feed.compute_slot_baselines(readings).hint("rebalance", "clock_hour")
    )


def watch_deviations(warehouse: Warehouse, stream: DataFrame) -> DataStreamWriter:
    """Maintain surges and drops relative to the `store_baselines` output in `DEVIATIONS`.

    A row is removed if a later revision brings the reading back into the normal range.
    """
    warehouse.require(BASELINES)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_df, hours = _log_batch_and_read_current(
            warehouse, DEVIATION_MESSAGES, batch_df, batch_id
        )
        baselines = warehouse.read(BASELINES, {(hour,) for _, hour in hours})
        deviations = _rebalance_by_hour(
            feed.find_baseline_deviations(latest_df, baselines)
        )
        warehouse.replace_partitions(DEVIATIONS, deviations, hours)

    return each_batch(stream, warehouse, "watch_deviations", process_batch)
