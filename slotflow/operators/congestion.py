"""Congestion reports, built on `days.aggregate_cells` to stay consistent with the stored flags."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    substring,
    try_divide,
)

from slotflow.functions.arrays import count_where
from slotflow.functions.congestion import DEFAULT_THRESHOLDS, Thresholds
from slotflow.functions.dates import (
    day_name,
    is_weekday,
    quarter_date,
    quarter_hour_to_slot,
)
from slotflow.functions.slots import clock_hour, time_label
from slotflow.operators.days import (
    explode_slots,
    drop_null_lane_keys,
    explode_lane_slots,
)
from slotflow.operators.relational import rank_descending
from slotflow.operators.runs import (
    find_daily_segments,
    merge_adjacent_segments,
    run_length,
)
from slotflow.schema import DATE, LANE, REGION, REGION_LANE, SLOT

# 2**14 registers give a standard error of 0.8 percent in at most 16 kB per sketch.
_SKETCH_BITS = 14


def _count_cells_above(limit: int) -> Column:
    return count_if(col("volume") > limit)


def _congested_share(thresholds: Thresholds) -> Column:
    return try_divide(_count_cells_above(thresholds.low), count("volume")).alias(
        "congested_share"
    )


def rank_regions_by_congestion(
    cells: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Rank regions by their number of congested cells (lane quarter hours). Ties share a rank."""
    region_stats = (
        explode_slots(cells, REGION)
        .groupBy(REGION)
        .agg(
            count("volume").alias("measured_cells"),
            _count_cells_above(thresholds.low).alias("congested_cells"),
            _count_cells_above(thresholds.high).alias("high_cells"),
            _congested_share(thresholds),
        )
    )
    return rank_descending(region_stats, "congested_cells", "congestion_rank")


def count_alerts_by_slot(
    cells: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Count the cells at each congestion level per slot, and rank the slots by alert count."""
    low, medium, high = map(
        _count_cells_above, (thresholds.low, thresholds.medium, thresholds.high)
    )
    counts = struct(
        time_label(col(SLOT)).alias("time_label"),
        (count("*") - low).alias("normal_cells"),
        (low - medium).alias("low_cells"),
        (medium - high).alias("medium_cells"),
        high.alias("high_cells"),
        low.alias("alert_cells"),
    )
    slot_stats = explode_slots(cells).groupBy(SLOT).agg(counts.alias("counts"))
    all_slots = slot_stats.agg(collect_list("counts").alias("day")).select(
        "day", inline("day")
    )
    num_ranked_higher = count_where(
        "day", lambda other: other.alert_cells > col("alert_cells")
    )
    return all_slots.withColumn("alert_rank", num_ranked_higher + 1).drop("day")


def build_heatmap(
    cells: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute the share of congested cells by region, day of week and hour of day."""
    with_day_name = cells.withColumn("dayofweek", day_name())
    return (
        explode_slots(with_day_name, REGION, "dayofweek")
        .groupBy(REGION, "dayofweek", clock_hour(col(SLOT)).alias("clock_hour"))
        .agg(
            count("volume").alias("measured_cells"),
            _count_cells_above(thresholds.low).alias("congested_cells"),
            _congested_share(thresholds),
        )
    )


def sweep_thresholds(
    cells: DataFrame, limits: Sequence[int] = (25, 50, 75, 100, 150, 200)
) -> DataFrame:
    """Count the cells per region that each candidate threshold in `limits` would flag."""
    flagged_counts = (
        struct(
            lit(limit).alias("threshold"),
            _count_cells_above(limit).alias("flagged_cells"),
        )
        for limit in limits
    )
    return (
        explode_slots(cells, REGION)
        .groupBy(REGION)
        .agg(
            count("volume").alias("measured_cells"),
            array(*flagged_counts).alias("outcomes"),
        )
        .filter(col("measured_cells") > 0)
        .select(REGION, inline("outcomes"), "measured_cells")
        .withColumn("flagged_share", col("flagged_cells") / col("measured_cells"))
    )


def episode_volume_aggregates() -> tuple[Column, Column]:
    """Return the aggregates that roll up segment volumes into an episode's total and peak."""
    return F.sum("total_volume").alias("total_volume"), F.max("peak_volume").alias(
        "peak_volume"
    )


def find_episodes(
    cells: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find each lane's runs of consecutive congested slots, including runs that span midnight."""
    segments = find_daily_segments(
        drop_null_lane_keys(cells),
        REGION_LANE,
        lambda volumes: volumes > thresholds.low,
    )
    start = col("first_quarter")
    end = col("last_quarter")
    return merge_adjacent_segments(
        segments, REGION_LANE, *episode_volume_aggregates()
    ).select(
        *REGION_LANE,
        quarter_date(start).alias("start_date"),
        time_label(quarter_hour_to_slot(start)).alias("start_label"),
        quarter_date(end).alias("end_date"),
        time_label(quarter_hour_to_slot(end)).alias("end_label"),
        run_length().alias("slot_count"),
        "total_volume",
        "peak_volume",
        thresholds.level(col("peak_volume")).alias("congestion_level"),
    )


def recurring_bottlenecks(
    cells: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    min_days: int = 5,
    min_percent: int = 80,
) -> DataFrame:
    """Find lane slots that are congested on at least `min_percent` of their measured weekdays."""
    measured_days = col("measured_days")
    congested_days = col("congested_days")
    return (
        explode_lane_slots(drop_null_lane_keys(cells).filter(is_weekday()), REGION)
        .groupBy(*REGION_LANE, SLOT)
        .agg(
            count("*").alias("measured_days"),
            _count_cells_above(thresholds.low).alias("congested_days"),
            avg("volume").alias("mean_volume"),
        )
        .filter(
            (measured_days >= min_days)
            & (congested_days * 100 >= measured_days * min_percent)
        )
        .withColumn(SLOT, time_label(col(SLOT)))
        .withColumnRenamed(SLOT, "time_label")
    )


def build_daily_lane_sketches(
    cells: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the congested lanes for each region and date."""
    sketch = hll_sketch_agg(concat_ws("/", *LANE), _SKETCH_BITS)
    congested_days = drop_null_lane_keys(cells).filter(
        array_max("volumes") > thresholds.low
    )
    return congested_days.groupBy(REGION, DATE).agg(sketch.alias("sketch"))


def estimate_congested_lane_counts(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate congested lanes per region by day, month and 'all'."""
    date_str = col(DATE).cast("string")
    periods = array(date_str, substring(date_str, 1, 7), lit("all"))
    return (
        sketches.select(REGION, explode(periods).alias("period"), "sketch")
        .groupBy(REGION, "period")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("congested_lanes"))
    )
