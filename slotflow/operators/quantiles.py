"""Exact volume quantiles computed from histograms.

Volumes are small, low-cardinality integers, so map-side aggregation reduces a group of any size
to a few hundred rows. This is exact, and cheaper than a quantile sketch.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from slotflow.functions.congestion import DEFAULT_THRESHOLDS, Thresholds
from slotflow.functions.dates import is_weekday
from slotflow.functions.slots import clamp, clock_hour
from slotflow.operators.cleaning import unpivot
from slotflow.operators.days import explode_lane_slots
from slotflow.schema import LANE, REGION, SLOT


def aggregate_histogram(
    volumes: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Count the ``frequency`` of every ``volume`` per group, and aggregate that histogram."""
    cumulative_window = Window.partitionBy(*keys).orderBy("volume")
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    histogram = volumes.groupBy(*keys, "volume").agg(count("*").alias("frequency"))
    cumulative = histogram.select(
        "*",
        F.sum("frequency").over(cumulative_window).alias("at_or_below"),
        F.sum("frequency").over(group_window).alias("group_size"),
    )
    return cumulative.groupBy(*keys).agg(*aggregates)


def percentile(percent: int) -> Column:
    """Build a nearest-rank percentile expression for `aggregate_histogram`.

    The result is the smallest volume with at least `percent` percent of the group at or below it.
    """
    meets_percentile = col("at_or_below") * 100 >= col("group_size") * percent
    return F.min(when(meets_percentile, col("volume"))).alias(f"p{percent}")


def compute_lane_percentiles(
    readings: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute volume percentiles and the share of congested slots per lane and weekday flag."""
    reading_count = F.sum("frequency")
    congested_frequency = when(
        thresholds.congested(col("volume")), col("frequency")
    ).otherwise(0)
    return aggregate_histogram(
        explode_lane_slots(readings, is_weekday().alias("weekdayflag")),
        (*LANE, "weekdayflag"),
        reading_count.alias("reading_count"),
        *map(percentile, (50, 85, 95)),
        F.max("volume").alias("max_volume"),
        (F.sum(congested_frequency) / reading_count).alias("congested_share"),
    )


def compute_region_hour_quantiles(
    rows: DataFrame, percents: Sequence[int] = (50, 85, 99)
) -> DataFrame:
    """Compute quarter-hour volume percentiles per region and clock hour from dated raw rows."""
    volumes = (
        unpivot(rows)
        .filter(col("volume").isNotNull())
        .withColumns(
            {"clock_hour": clock_hour(col(SLOT)), "volume": clamp(col("volume"))}
        )
    )
    measured_count = F.sum("frequency").alias("measured_facts")
    return aggregate_histogram(
        volumes, (REGION, "clock_hour"), measured_count, *map(percentile, percents)
    )
