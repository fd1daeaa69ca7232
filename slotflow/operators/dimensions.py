"""Build the dimension tables of the star schema.

Dimensions are derived from the key columns of raw rows. Every dated row produces all 96 facts, so
the result matches the fact table without scanning 96 times as many rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    explode,
    lag,
    lead,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    trim,
    upper,
    when,
)

from slotflow.functions.arrays import indices
from slotflow.functions.dates import day_name, is_weekday, year_and_month
from slotflow.operators.cleaning import with_date
from slotflow.operators.relational import join_null_safe, number_rows, union_all
from slotflow.schema import (
    DATE,
    LANE,
    MONTH,
    REGION,
    REGION_LANE,
    SITE,
    SLOT,
    SLOTS_PER_DAY,
)

LANE_ATTRIBUTES = ("lane_type", "movement_direction", "description")
UNDATED_MONTH = (0, 0)


def regions(raw_df: DataFrame) -> DataFrame:
    """Return the distinct regions without normalizing them, including null."""
    return raw_df.select(REGION).distinct()


def build_site_dimension(raw_df: DataFrame) -> DataFrame:
    """Return the distinct (site, region) pairs."""
    return raw_df.select(SITE, REGION).distinct()


def build_time_dimension(df: DataFrame) -> DataFrame:
    """Build 96 slot rows for each distinct date, with the date's calendar attributes."""
    return (
        df.select(DATE)
        .distinct()
        .select(
            DATE,
            explode(indices(SLOTS_PER_DAY)).alias(SLOT),
            *year_and_month(),
            day_name().alias("dayofweek"),
            is_weekday().alias("weekdayflag"),
        )
    )


def build_detector_dimension(
    df: DataFrame, stable_ids: bool = True, first_id: int = 0
) -> DataFrame:
    """Build one row per lane, with the surrogate key ``detector_id`` and null attributes.

    With `stable_ids`, ids are deterministic and sequential from `first_id` in lane order.
    Otherwise they are only guaranteed to be unique, which avoids a sort.
    """
    lanes = df.select(*LANE).distinct()
    if stable_ids:
        lanes_with_ids = number_rows(lanes, LANE, "detector_id", first_id)
    else:
        lanes_with_ids = lanes.withColumn(
            "detector_id", monotonically_increasing_id() + first_id
        )
    return lanes_with_ids.withColumns(
        dict.fromkeys(LANE_ATTRIBUTES, lit(None).cast("string"))
    )


def find_new_lanes(dim_df: DataFrame, df: DataFrame) -> DataFrame:
    """Return the lanes in `df` that are missing from the detector dimension."""
    return join_null_safe(df.select(*LANE).distinct(), dim_df, LANE, "left_anti")


def synchronize_detectors(dim_df: DataFrame, df: DataFrame, first_id: int) -> DataFrame:
    """Return the detector dimension updated to contain exactly the lanes in `df`.

    Existing lanes keep their ids and attributes. New lanes get ids starting at `first_id`.
    """
    matched_df = join_null_safe(dim_df, df.select(*LANE).distinct(), LANE, "left_semi")
    return matched_df.unionByName(
        build_detector_dimension(find_new_lanes(dim_df, df), first_id=first_id)
    )


def build_lane_roster(raw_df: DataFrame) -> DataFrame:
    """Return the distinct lanes per region and month, using `UNDATED_MONTH` for null dates."""
    lane_months = with_date(raw_df).select(*REGION_LANE, *year_and_month())
    return lane_months.fillna(dict(zip(MONTH, UNDATED_MONTH))).distinct()


def merge_lane_activity(df: DataFrame, previous_df: DataFrame | None) -> DataFrame:
    """Compute each lane's first and last date across dated rows and an optional previous result.

    ``reported`` is true if the lane appears in `df`.
    """
    date_ranges = df.selectExpr(
        *LANE, "date AS first_date", "date AS last_date", "true AS reported"
    )
    date_ranges = (
        date_ranges if previous_df is None else union_all(date_ranges, previous_df)
    )
    return date_ranges.groupBy(*LANE).agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        (count("reported") > 0).alias("reported"),
    )


def build_site_region_history(df: DataFrame) -> DataFrame:
    """Build each site's region history (SCD Type 2) from its most frequent region per date.

    Region names are trimmed and uppercased first. Dates without rows do not end a period.
    """
    region_counts = (
        df.select(SITE, DATE, upper(trim(REGION)).alias(REGION))
        .filter(col(SITE).isNotNull() & (col(REGION) != ""))
        .groupBy(SITE, DATE, REGION)
        .count()
    )
    most_frequent = min_by(REGION, struct(-col("count"), REGION))
    daily_df = region_counts.groupBy(SITE, DATE).agg(most_frequent.alias(REGION))

    window = Window.partitionBy(SITE).orderBy(DATE)
    has_changed = ~lag(REGION).over(window).eqNullSafe(col(REGION))
    return (
        daily_df.withColumns(
            {"changed": has_changed, "latest": lead(DATE).over(window).isNull()}
        )
        .withColumn("first_date", F.max(when(col("changed"), col(DATE))).over(window))
        .groupBy(SITE, "first_date", REGION)
        .agg(
            F.max(DATE).alias("last_date"),
            count("*").alias("reported_days"),
            bool_or("latest").alias("is_current"),
        )
        .select(SITE, "first_date", "last_date", REGION, "reported_days", "is_current")
    )
