"""Traffic volume reports built from dated raw rows. Each report aggregates before unpivoting."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    bit_count,
    broadcast,
    col,
    count,
    count_if,
    desc,
    get,
    grouping_id,
    lit,
    min_by,
    row_number,
    struct,
    transform,
    try_divide,
)

from slotflow.functions.arrays import array_sum, array_sum_or_null, indices
from slotflow.functions.dates import is_weekday, year_and_month
from slotflow.functions.slots import (
    total_volume_or_zero,
    count_non_null_slots,
    slots_of_hour,
    time_label,
    total_volume,
)
from slotflow.operators.days import explode_slots, drop_null_lane_keys, sum_slots
from slotflow.operators.register import LABEL_COLUMNS, with_labels_as_of
from slotflow.operators.relational import evaluate_once, join_null_safe, rank_descending
from slotflow.schema import (
    DATE,
    DETECTOR,
    HOURS_PER_DAY,
    LANE,
    MONTH,
    REGION,
    REGION_LANE,
    REGION_LANE_DAY,
    SITE,
    SLOT,
    SLOTS_PER_DAY,
    SLOTS_PER_HOUR,
)
from slotflow.sources.scratch import materialize


def _argmax(array_col: str) -> Column:
    """Return the zero-based index of an array's maximum, taking the first on ties."""
    return (array_position(array_col, array_max(array_col)) - 1).cast("int")


def _relative_change(current: str, previous: Column) -> Column:
    return try_divide(col(current) - previous, previous)


def _aggregate_totals(df: DataFrame, *keys: Column | str) -> DataFrame:
    return df.groupBy(*keys).agg(
        total_volume().alias("total_volume"),
        count_non_null_slots().alias("measured_facts"),
    )


def _rollup_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("total_volume", "measured_facts")]


def find_region_peak_slots(df: DataFrame) -> DataFrame:
    """Find each region's busiest 15-minute slot of the day and its share of the total volume."""
    peak_volume = array_max("volumes")
    return (
        sum_slots(df, REGION)
        .filter(peak_volume.isNotNull())
        .select(
            REGION,
            time_label(_argmax("volumes")).alias("time_label"),
            peak_volume.alias("peak_volume"),
            try_divide(peak_volume, array_sum("volumes")).alias("peak_share"),
        )
    )


def region_monthly_trend(df: DataFrame) -> DataFrame:
    """Compute each region's monthly volume and its growth over the previous calendar month."""
    monthly_totals = (
        _aggregate_totals(df, REGION, DATE)
        .groupBy(REGION, *year_and_month())
        .agg(
            F.sum("total_volume").alias("monthly_volume"),
            count("*").alias("reported_days"),
        )
    )
    month_index = col("year") * 12 + col("month")
    previous_month_window = (
        Window.partitionBy(REGION).orderBy(month_index).rangeBetween(-1, -1)
    )
    previous_volume = F.max("monthly_volume").over(previous_month_window)
    return monthly_totals.select(
        "*",
        (col("monthly_volume") / col("reported_days")).alias("daily_mean"),
        previous_volume.alias("previous_volume"),
        _relative_change("monthly_volume", previous_volume).alias("growth_rate"),
    )


def rank_detector_numbers(df: DataFrame) -> DataFrame:
    """Rank detector numbers by volume across sites and count the slots where each ranks first."""
    detector_volumes = sum_slots(df.filter(col(DETECTOR).isNotNull()), DETECTOR)
    slots = explode_slots(detector_volumes, DETECTOR).filter(col("volume").isNotNull())
    max_per_slot = broadcast(slots.groupBy(SLOT).agg(F.max("volume").alias("best")))
    totals = (
        slots.join(max_per_slot, SLOT)
        .groupBy(DETECTOR)
        .agg(
            F.sum("volume").alias("total_volume"),
            count_if(col("volume") == col("best")).cast("int").alias("slots_led"),
        )
    )
    ranked = rank_descending(totals, "total_volume", "volume_rank")
    return ranked.select(DETECTOR, "total_volume", "volume_rank", "slots_led")


def weekday_weekend_profile(df: DataFrame) -> DataFrame:
    """Compute mean and maximum volume by region and 15-minute slot, for weekdays and weekends."""
    slots = explode_slots(
        sum_slots(df, REGION, DATE), REGION, is_weekday().alias("weekdayflag")
    )
    profile = slots.groupBy(REGION, "weekdayflag", SLOT).agg(
        count("volume").alias("measured_days"),
        avg("volume").alias("mean_volume"),
        F.max("volume").alias("max_volume"),
    )
    return profile.withColumn(SLOT, time_label(col(SLOT))).withColumnRenamed(
        SLOT, "time_label"
    )


def build_region_hour_matrix(df: DataFrame) -> DataFrame:
    """Return one row per region and date, with hourly volumes in columns ``h00`` to ``h23``."""
    hourly_volumes = transform(
        indices(HOURS_PER_DAY),
        lambda hour: array_sum_or_null(slots_of_hour("volumes", hour)),
    )
    region_days = evaluate_once(
        sum_slots(df, REGION, DATE),
        hours=hourly_volumes,
        total_volume=array_sum_or_null("volumes"),
    )
    hour_columns = (f"hours[{hour}] AS h{hour:02d}" for hour in range(HOURS_PER_DAY))
    return region_days.selectExpr(REGION, DATE, *hour_columns, "total_volume")


def compute_drilldown_totals(df: DataFrame) -> DataFrame:
    """Roll up monthly volume at the 'network', 'region', 'site' and 'detector' levels."""
    levels = ["detector", "site", "region", "network"]
    grouping_sets = [[*MONTH, *REGION_LANE[:depth]] for depth in range(len(levels))]
    num_rolled_up_keys = bit_count(grouping_id())
    return (
        _aggregate_totals(df, *year_and_month(), *REGION_LANE)
        .groupingSets(grouping_sets, *MONTH, *REGION_LANE)
        .agg(get(lit(levels), num_rolled_up_keys).alias("level"), *_rollup_aggregates())
        .select(*MONTH, "level", *REGION_LANE, "total_volume", "measured_facts")
    )


def find_top_sites(df: DataFrame, top_n: int = 5) -> DataFrame:
    """Find the `top_n` busiest sites per region and month, with their share of regional volume.

    Spark pushes the rank limit below the shuffle, which avoids fully sorting a large region.
    To preserve that optimization, region totals use a separate aggregation instead of the window.
    """
    group_keys = (REGION, *MONTH)
    site_months = materialize(
        _aggregate_totals(
            df.filter(col(SITE).isNotNull()), REGION, *year_and_month(), SITE
        ).filter(col("measured_facts") > 0)
    )
    rank_window = Window.partitionBy(*group_keys).orderBy(desc("total_volume"), SITE)
    ranked = site_months.withColumn("site_rank", row_number().over(rank_window))
    region_totals = site_months.groupBy(*group_keys).agg(
        F.sum("total_volume").alias("region_volume")
    )
    return join_null_safe(
        ranked.filter(col("site_rank") <= top_n), region_totals, group_keys
    ).select(
        *group_keys,
        "site_rank",
        SITE,
        "total_volume",
        try_divide("total_volume", "region_volume").alias("region_share"),
    )


def find_site_peak_hours(df: DataFrame) -> DataFrame:
    """Find each site's daily peak hour: the four consecutive slots with the highest volume.

    The peak hour factor is 1 when traffic is uniform over that hour, and 0.25 when it all falls
    in a single slot.
    """

    def slice_hour(start_slot: Column) -> Column:
        return F.slice("volumes", start_slot + 1, SLOTS_PER_HOUR)

    site_days = sum_slots(df.filter(col(SITE).isNotNull()), SITE, DATE)
    start_slots = indices(SLOTS_PER_DAY - SLOTS_PER_HOUR + 1)
    rolling_sums = transform(start_slots, lambda slot: array_sum(slice_hour(slot)))
    peak_start = _argmax("rolling")
    peak_volume = array_max("rolling")
    return evaluate_once(
        site_days.filter(array_max("volumes") > 0), rolling=rolling_sums
    ).select(
        SITE,
        DATE,
        array_sum("volumes").alias("day_volume"),
        time_label(peak_start).alias("start_label"),
        peak_volume.alias("peak_volume"),
        (peak_volume / (SLOTS_PER_HOUR * array_max(slice_hour(peak_start)))).alias(
            "peak_hour_factor"
        ),
    )


def site_lane_imbalance(df: DataFrame) -> DataFrame:
    """Return the busiest lane and imbalance ratio per site-month with at least two active lanes."""
    lane_volumes = (
        drop_null_lane_keys(df)
        .groupBy(*LANE, *year_and_month())
        .agg(total_volume_or_zero().alias("volume"))
        .filter(col("volume") > 0)
    )
    lane_count = count("*")
    busiest_share = F.max("volume") / F.sum("volume")
    site_months = lane_volumes.groupBy(SITE, *MONTH).agg(
        lane_count.alias("lane_count"),
        F.sum("volume").alias("total_volume"),
        min_by(DETECTOR, struct(-col("volume"), DETECTOR)).alias("busiest_detector"),
        busiest_share.alias("busiest_share"),
        (busiest_share * lane_count).alias("imbalance"),
    )
    return site_months.filter(col("lane_count") >= 2)


def site_daily_trend(df: DataFrame) -> DataFrame:
    """Compute each site's daily volume, trailing seven-day average and week-over-week change."""
    site_days = (
        _aggregate_totals(df.filter(col(SITE).isNotNull()), SITE, DATE)
        .filter(col("measured_facts") > 0)
        .selectExpr(
            SITE, DATE, "total_volume AS day_volume", f"unix_date({DATE}) AS day"
        )
    )
    site_window = Window.partitionBy(SITE).orderBy("day")
    trailing_week_window = site_window.rangeBetween(-6, 0)
    week_ago_volume = F.max("day_volume").over(site_window.rangeBetween(-7, -7))
    return site_days.select(
        "*",
        count("*").over(trailing_week_window).alias("week_days"),
        avg("day_volume").over(trailing_week_window).alias("week_mean"),
        week_ago_volume.alias("week_ago_volume"),
        _relative_change("day_volume", week_ago_volume).alias("week_change"),
    ).drop("day")


def sum_volume_by_lane_type(df: DataFrame, register_records: DataFrame) -> DataFrame:
    """Sum monthly volume by region, lane type and direction, using the register as of each date."""
    labelled = with_labels_as_of(
        _aggregate_totals(df, *REGION_LANE_DAY), register_records
    )
    return labelled.groupBy(REGION, *year_and_month(), *LABEL_COLUMNS).agg(
        *_rollup_aggregates()
    )
