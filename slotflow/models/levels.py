"""Daily traffic levels per lane: calendar adjustment and change point detection."""

from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    avg,
    col,
    collect_list,
    count,
    explode,
    lit,
    pandas_udf,
    sort_array,
    struct,
    transform,
)

from slotflow.functions.arrays import array_sum
from slotflow.functions.dates import is_weekday
from slotflow.operators.days import compute_complete_day_totals
from slotflow.operators.relational import broadcast_calendar
from slotflow.schema import DATE, LANE
from slotflow.sources.scratch import cached, materialize


def adjusted_daily_means(readings: DataFrame, iterations: int = 10) -> DataFrame:
    """Estimate each lane's average daily traffic as if all lanes had reported on the same dates.

    A day's total is modelled as its lane's level times its date's factor, and the two are fitted
    alternately. The totals stay partitioned by lane, so an iteration shuffles only per-date sums.
    """
    totals = materialize(compute_complete_day_totals(readings)).where(col("total") > 0)
    lane_window = Window.partitionBy(*LANE)
    level = F.sum("total").over(lane_window) / F.sum("factor").over(lane_window)

    with cached(totals.repartition(*LANE).sortWithinPartitions(*LANE)) as days:
        factors = days.select(DATE, lit(1.0).alias("factor")).distinct()
        for _ in range(iterations):
            fitted = days.join(broadcast_calendar(factors), DATE).withColumn(
                "level", level
            )
            factor = F.sum("total") / F.sum("level")
            factors = materialize(fitted.groupBy(DATE).agg(factor.alias("factor")))

    mean_factor = factors.agg(avg("factor")).first()[0]
    return fitted.groupBy(*LANE).agg(
        count("*").alias("used_days"),
        avg("total").alias("plain_mean"),
        (F.max("level") * lit(mean_factor)).alias("adjusted_mean"),
    )


def _find_best_split(totals: np.ndarray, min_days: int) -> int:
    """Return the earliest split that minimizes squared error, comparing near ties exactly."""
    size = len(totals)
    prefix_sums = np.cumsum(totals.astype(object))
    splits = np.arange(min_days, size - min_days + 1)
    imbalance = prefix_sums[splits - 1] * size - prefix_sums[-1] * splits.astype(object)
    weights = splits * (size - splits)
    gains = imbalance.astype(float) ** 2 / weights
    near_ties = np.flatnonzero(gains >= gains.max() * (1 - 1e-9))
    return int(
        splits[
            max(near_ties, key=lambda i: Fraction(imbalance[i] ** 2, int(weights[i])))
        ]
    )


def _segment_series(
    totals: np.ndarray, min_days: int, min_ratio: Fraction
) -> list[tuple[int, int]]:
    """Run binary segmentation on one series and return each segment's start and length."""
    segments, stack = [], [(0, totals)]
    while stack:
        start, segment = stack.pop()
        if len(segment) >= 2 * min_days:
            before, after = np.split(segment, [_find_best_split(segment, min_days)])
            low_mean, high_mean = sorted(
                Fraction(int(side.sum()), len(side)) for side in (before, after)
            )
            if high_mean > low_mean * min_ratio:
                stack += [(start, before), (start + len(before), after)]
                continue
        segments.append((start, len(segment)))
    return segments


def detect_level_segments(
    readings: DataFrame, min_days: int = 5, min_ratio: Fraction = Fraction(13, 10)
) -> DataFrame:
    """Segment each lane's complete weekdays where the mean shifts by a factor above `min_ratio`.

    Spark aggregates each lane to daily totals. Only the change point search runs in Python.
    """

    @pandas_udf("array<array<int>>")
    def find_segments(series: pd.Series) -> pd.Series:
        return series.map(lambda totals: _segment_series(totals, min_days, min_ratio))

    histories = (
        compute_complete_day_totals(readings.where(is_weekday()))
        .groupBy(*LANE)
        .agg(sort_array(collect_list(struct(DATE, "total"))).alias("days"))
        .withColumn("spans", find_segments("days.total"))
    )
    segments = transform("spans", lambda span: F.slice("days", span[0] + 1, span[1]))
    day_count = array_size("part").cast("bigint")
    return histories.select(*LANE, explode(segments).alias("part")).select(
        *LANE,
        array_min("part.date").alias("first_date"),
        array_max("part.date").alias("last_date"),
        day_count.alias("day_count"),
        (array_sum("part.total") / day_count).alias("mean_volume"),
    )
