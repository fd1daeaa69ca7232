"""Build the four gold reporting tables from daily volume arrays (see `days`)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring

from slotflow.functions.congestion import DEFAULT_THRESHOLDS, Thresholds
from slotflow.functions.dates import year_and_month
from slotflow.functions.slots import time_label, total_volume
from slotflow.operators.days import explode_slots
from slotflow.schema import DATE, REGION, REGION_LANE_DAY, SLOT, SLOT_MINUTES


def _explode_labelled_slots(days: DataFrame, *keys: str) -> DataFrame:
    return explode_slots(days, *keys).select(
        *keys,
        time_label(col(SLOT)).alias("time_label"),
        col("volume").alias("hourly_volume")
    )


def build_region_hourly(region_days: DataFrame) -> DataFrame:
    """Return the volume per region, date and quarter hour."""
    return _explode_labelled_slots(region_days, REGION, DATE)


def build_detector_hourly(region_lane_days: DataFrame) -> DataFrame:
    """Return the volume per reporting region, lane, date and quarter hour."""
    return _explode_labelled_slots(region_lane_days, *REGION_LANE_DAY)


def hourly_to_facts(hourly: DataFrame) -> DataFrame:
    """Convert stored `build_detector_hourly` output to facts with a slot number and ``volume``."""
    hour, minute = (substring("time_label", start, 2).cast("int") for start in (1, 4))
    slot = ((hour * 60 + minute) / SLOT_MINUTES).cast("int")
    return hourly.select(
        *REGION_LANE_DAY, slot.alias(SLOT), col("hourly_volume").alias("volume")
    )


def build_region_monthly(rows: DataFrame) -> DataFrame:
    """Sum the volume of dated raw rows per region and month; null if nothing was measured."""
    return rows.groupBy(REGION, *year_and_month()).agg(
        total_volume().alias("monthly_volume")
    )


def build_monthly_from_hourly(hourly: DataFrame) -> DataFrame:
    """Compute the `build_region_monthly` totals from stored `build_region_hourly` output."""
    total = F.sum("hourly_volume")
    return hourly.groupBy(REGION, *year_and_month()).agg(total.alias("monthly_volume"))


def build_congestion_flags(
    region_lane_days: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return `build_detector_hourly` rows with a congestion flag and level."""
    volume = col("hourly_volume")
    return build_detector_hourly(region_lane_days).select(
        "*",
        thresholds.congested(volume).alias("congestion_flag"),
        thresholds.level(volume).alias("congestion_level"),
    )
