"""Data quality checks: rule violations, duplicates, reload diffs and layer reconciliation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    forall,
    lit,
    struct,
    transform,
    when,
    zip_with,
)

from slotflow.functions.arrays import array_sum, array_sum_or_null, count_where
from slotflow.functions.dates import raw_table_name, year_and_month
from slotflow.functions.slots import (
    any_slot,
    clamp,
    total_volume_or_zero,
    fault_code_sum,
    slot_array,
    slot_maxima,
)
from slotflow.operators.cleaning import filter_valid_dates, with_date
from slotflow.operators.days import sum_slots
from slotflow.operators.relational import (
    broadcast_calendar,
    broadcast_if_small,
    join_null_safe,
    union_all,
)
from slotflow.schema import (
    DATE,
    DETECTOR,
    LANE,
    LANE_DAY,
    MONTH,
    REGION,
    SITE,
    SLOTS_PER_DAY,
)


def _sum_or_zero(name: str) -> Column:
    return coalesce(F.sum(name), lit(0)).alias(name)


def build_day_catalog(raw: DataFrame) -> DataFrame:
    """Count rows, regions and sites per date. Rows without a valid date are grouped under null."""
    site_counts = with_date(raw).groupBy(DATE, REGION, SITE).count()
    return site_counts.groupBy(DATE).agg(
        raw_table_name(col(DATE)).alias("table_name"),
        F.sum("count").alias("row_count"),
        count_distinct(REGION).alias("region_count"),
        count_distinct(SITE).alias("site_count"),
    )


def build_quality_report(raw: DataFrame) -> DataFrame:
    """Count the raw rows that violate each rule. The slot columns are scanned only once."""
    row_rules = {
        "null_site": col(SITE).isNull(),
        "null_detector": col(DETECTOR).isNull(),
        "null_region": col(REGION).isNull(),
        "bad_date": col(DATE).isNull(),
        "negative_count": any_slot("{column} < 0"),
        "missing_count": any_slot("{column} IS NULL"),
    }
    site_region_counts = (
        with_date(raw)
        .groupBy(SITE, REGION)
        .agg(
            count("*").alias("row_count"),
            *(
                count_if(is_violation).alias(rule)
                for rule, is_violation in row_rules.items()
            ),
        )
    )
    has_multiple_regions = col(SITE).isNotNull() & (count(REGION) > 1)
    site_counts = site_region_counts.groupBy(SITE).agg(
        *map(_sum_or_zero, ("row_count", *row_rules)),
        when(has_multiple_regions, F.sum("row_count")).alias("ambiguous_region"),
    )
    duplicate_counts = (
        filter_valid_dates(raw)
        .groupBy(*LANE_DAY)
        .agg(count("*").alias("repeated_key"))
        .filter(col("repeated_key") > 1)
    )
    rules = [*row_rules, "repeated_key", "ambiguous_region"]
    return (
        union_all(site_counts, duplicate_counts)
        .agg(*map(_sum_or_zero, ("row_count", *rules)))
        .unpivot("row_count", rules, "check_name", "failing_rows")
        .selectExpr(
            "check_name", "failing_rows", "row_count", "failing_rows = 0 AS passed"
        )
    )


def find_duplicate_days(rows: DataFrame) -> DataFrame:
    """Find duplicated detector-days and the excess volume that the duplicates add.

    Duplicates are identified by key first, so only their rows are compared in full.
    """
    duplicate_keys = (
        rows.groupBy(*LANE_DAY).count().filter(col("count") > 1).drop("count")
    )
    deduplicated_volume = array_sum(transform(slot_maxima(), clamp))
    return (
        join_null_safe(rows, broadcast_if_small(duplicate_keys), LANE_DAY, "left_semi")
        .groupBy(*LANE_DAY)
        .agg(
            count("*").alias("row_count"),
            count_distinct(struct(REGION, slot_array())).alias("version_count"),
            total_volume_or_zero().alias("total_volume"),
            (total_volume_or_zero() - deduplicated_volume).alias("excess_volume"),
        )
    )


def get_latest_loads(reloads: DataFrame) -> DataFrame:
    """Return the rows with the highest ``load_no`` for each date."""
    latest_loads = reloads.groupBy(DATE).agg(F.max("load_no").alias("load_no"))
    return reloads.join(
        broadcast_calendar(latest_loads), [DATE, "load_no"], "left_semi"
    )


def diff_reloads(rows: DataFrame, reloads: DataFrame) -> DataFrame:
    """Return the detector-days that applying dated `reloads` to dated `rows` would change."""
    reloaded_dates = broadcast_calendar(reloads.select(DATE).distinct())
    before = sum_slots(rows.join(reloaded_dates, DATE, "left_semi"), *LANE_DAY)
    after = sum_slots(get_latest_loads(reloads), *LANE_DAY)
    old, new = col("old"), col("new")
    changed_mask = zip_with(
        old, new, lambda old_volume, new_volume: ~old_volume.eqNullSafe(new_volume)
    )
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    joined = join_null_safe(
        before.withColumnRenamed("volumes", "old"),
        after.withColumnRenamed("volumes", "new"),
        LANE_DAY,
        "full",
    )
    return joined.filter(~old.eqNullSafe(new)).select(
        DATE,
        *LANE,
        change_type.alias("change_type"),
        count_where(changed_mask, lambda changed: changed).alias("changed_slots"),
        array_sum_or_null(old).alias("old_volume"),
        array_sum_or_null(new).alias("new_volume"),
    )


def reconcile_layers(
    rows: DataFrame,
    facts: DataFrame,
    region_hourly: DataFrame,
    detector_hourly: DataFrame,
    region_monthly: DataFrame,
) -> DataFrame:
    """Compute each layer's totals per region and month, and flag whether they reconcile."""

    def aggregate_monthly(layer: DataFrame, **metrics: Column) -> DataFrame:
        aggregates = (metric.alias(name) for name, metric in metrics.items())
        return layer.groupBy(REGION, *year_and_month()).agg(*aggregates)

    layer_metrics = union_all(
        aggregate_monthly(
            rows,
            raw_rows=count("*"),
            raw_sum=total_volume_or_zero() + fault_code_sum(),
            negative_sum=fault_code_sum(),
        ),
        aggregate_monthly(facts, fact_rows=count("*"), fact_volume=F.sum("volume")),
        aggregate_monthly(region_hourly, region_volume=F.sum("hourly_volume")),
        aggregate_monthly(detector_hourly, detector_volume=F.sum("hourly_volume")),
        region_monthly,
    )
    keys = (REGION, *MONTH)
    totals = layer_metrics.groupBy(*keys).agg(
        *map(_sum_or_zero, layer_metrics.columns[len(keys) :])
    )
    expected_volume = col("raw_sum") - col("negative_sum")
    volumes = array("fact_volume", "region_volume", "detector_volume", "monthly_volume")
    row_counts_match = col("fact_rows") == col("raw_rows") * SLOTS_PER_DAY
    return totals.withColumn(
        "balanced", row_counts_match & forall(volumes, lambda v: v == expected_volume)
    )
