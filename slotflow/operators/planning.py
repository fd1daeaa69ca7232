"""Road and signal planning metrics: design hours, tidal flow and like-for-like growth."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    row_number,
    try_divide,
    when,
    year,
)

from slotflow.functions.arrays import array_sum_if_complete
from slotflow.functions.dates import is_weekday, year_and_month
from slotflow.functions.slots import clock_hour
from slotflow.operators.days import compute_complete_day_totals, explode_slots
from slotflow.operators.register import with_labels_as_of
from slotflow.operators.relational import evaluate_once
from slotflow.schema import (
    DATE,
    HOURS_PER_DAY,
    LANE,
    LANE_DAY,
    MONTH,
    SITE,
    SLOT,
    SLOTS_PER_HOUR,
)

# The two opposite directions of each axis through a junction.
AXES = {
    "north-south": ("northbound", "southbound"),
    "east-west": ("eastbound", "westbound"),
}

# The clock hours of the two weekday peaks.
PEAK_HOURS = {"morning": range(7, 9), "evening": range(16, 18)}


def compute_design_hours(readings: DataFrame, rank: int = 30) -> DataFrame:
    """Compute the volume of the `rank`-th busiest clock hour per site and year.

    Junctions are sized for that hour rather than for the very busiest, which are rare events.
    An hour is included only if all lanes that reported on its date have all four of its slots;
    ``coverage`` is the share of such hours on those dates. Mean daily volume is the sum of the 24
    hourly means, so gaps at particular times of day do not bias it, and is null if any clock hour
    was never measured. ``k_factor`` is the ratio of design hour volume to mean daily volume.
    Site-years with fewer than `rank` measured hours are excluded.
    """
    complete_volume = when(count("volume") == count("*"), F.sum("volume"))
    active_days = evaluate_once(readings, highest=array_max("volumes")).dropna(
        subset="highest"
    )
    hourly = (
        explode_slots(active_days, SITE, DATE)
        .groupBy(SITE, DATE, clock_hour(col(SLOT)).alias("clock_hour"))
        .agg(complete_volume.alias("volume"))
        .withColumn("year", year(DATE))
    )
    volume_rank = row_number().over(
        Window.partitionBy(SITE, "year").orderBy(desc("volume"))
    )
    mean_day_volume = when(count("mean") == HOURS_PER_DAY, F.sum("mean"))
    return (
        hourly.withColumn("place", volume_rank)
        .groupBy(SITE, "year", "clock_hour")
        .agg(
            count("*").alias("days"),
            count("volume").alias("measured"),
            avg("volume").alias("mean"),
            F.max("volume").alias("busiest"),
            F.max(when(col("place") == rank, col("volume"))).alias("design"),
        )
        .groupBy(SITE, "year")
        .agg(
            F.sum("measured").alias("measured_hours"),
            (F.sum("measured") / F.sum("days")).alias("coverage"),
            F.max("busiest").alias("busiest_volume"),
            F.max("design").alias("design_volume"),
            mean_day_volume.alias("mean_day_volume"),
            try_divide(F.max("design"), mean_day_volume).alias("k_factor"),
        )
        .filter(col("measured_hours") >= rank)
    )


def _volume_during(hours: range) -> Column:
    """Sum a day's volume over the given clock hours; null if any of their slots is missing."""
    slots = F.slice(
        "volumes", hours.start * SLOTS_PER_HOUR + 1, len(hours) * SLOTS_PER_HOUR
    )
    return array_sum_if_complete(slots)


def compute_tidal_flow(readings: DataFrame, records: DataFrame) -> DataFrame:
    """Compute the northbound or eastbound share of weekday peak traffic per site and axis.

    A large ``swing`` between morning and evening indicates a commuter route, whose signals need a
    plan for each peak. Lane directions come from the register as of each date, and only axes with
    traffic in both directions are included.
    """
    peaks = {peak: _volume_during(hours) for peak, hours in PEAK_HOURS.items()}
    daily_peaks = (
        evaluate_once(readings.filter(is_weekday()), **peaks)
        .select(*LANE_DAY, *peaks)
        .dropna()
    )
    direction = col("movement_direction")
    axis = coalesce(
        *(when(direction.isin(*directions), name) for name, directions in AXES.items())
    )
    is_forward = direction.isin([forward for forward, _ in AXES.values()])

    def forward_share(peak: str) -> Column:
        return try_divide(F.sum(when(is_forward, col(peak))), F.sum(peak))

    return (
        with_labels_as_of(daily_peaks, records)
        .filter(axis.isNotNull() & (col("morning") + col("evening") > 0))
        .groupBy(SITE, axis.alias("axis"))
        .agg(
            *(F.sum(peak).alias(f"{peak}_volume") for peak in PEAK_HOURS),
            *(forward_share(peak).alias(f"{peak}_share") for peak in PEAK_HOURS),
            (bool_or(is_forward) & bool_or(~is_forward)).alias("both_ways"),
        )
        .filter("both_ways")
        .withColumn("swing", col("morning_share") - col("evening_share"))
        .drop("both_ways")
    )


def like_for_like_growth(readings: DataFrame, min_days: int = 3) -> DataFrame:
    """Compute network-wide month-over-month weekday growth for lanes measured in both months.

    Unadjusted monthly volumes also change when sites open, close or fail. Here each lane
    contributes its mean over at least `min_days` complete weekdays with nonzero traffic.
    """
    lane_months = (
        compute_complete_day_totals(readings.filter(is_weekday()))
        .filter(col("total") > 0)
        .groupBy(*LANE, *year_and_month())
        .agg(avg("total").alias("mean"), count("*").alias("days"))
        .filter(col("days") >= min_days)
    )
    lane_window = Window.partitionBy(*LANE).orderBy(col("year") * 12 + col("month"))
    return (
        lane_months.withColumn(
            "previous", F.max("mean").over(lane_window.rangeBetween(-1, -1))
        )
        .filter(col("previous").isNotNull())
        .groupBy(*MONTH)
        .agg(
            count("*").alias("matched_lanes"),
            F.sum("mean").alias("weekday_volume"),
            F.sum("previous").alias("previous_volume"),
            (F.sum("mean") / F.sum("previous") - 1).alias("growth_rate"),
        )
    )
