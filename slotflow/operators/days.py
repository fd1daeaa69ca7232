"""Aggregate and partition daily counts in array form.

Each day remains one row with a 96-element ``volumes`` array, and is exploded only after its last
shuffle. This shuffles 96 times fewer rows, with one copy of the keys per day.

Duplicate rows are merged in one of two ways:

* *cells* sum them, treating fault codes as 0, exactly as the reporting tables do;
* *readings* take the maximum valid count, for analyses that re-sent rows must not distort.

Both use map-side aggregation, so a heavily duplicated key produces only one row per task.
Afterwards a lane has one row per date, so the date range bounds every per-lane window or list.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    floor,
    greatest,
    lit,
    median,
    pmod,
    posexplode_outer,
    spark_partition_id,
    when,
)

from slotflow.functions.arrays import array_sum_if_complete
from slotflow.functions.slots import map_slots, slot_sums
from slotflow.operators.narrow import shuffle_downcast_counts, shuffle_downcast_volumes
from slotflow.operators.relational import broadcast_calendar, evaluate_once
from slotflow.schema import (
    DATE,
    DETECTOR,
    LANE,
    LANE_DAY,
    REGION_LANE,
    REGION_LANE_DAY,
    SITE,
    SLOT,
    SLOTS_PER_HOUR,
)
from slotflow.tables import BUCKET

# Enough shuffle partitions that dates rarely collide and can be coalesced into balanced tasks.
_MIN_DATE_PARTITIONS = 256


def sum_slots(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Group dated raw rows by `keys` and sum each slot's clamped counts into ``volumes``."""
    return rows.groupBy(*keys).agg(slot_sums().alias("volumes"))


def aggregate_cells(rows: DataFrame) -> DataFrame:
    """Sum dated raw rows into one ``volumes`` array per region, lane and date."""
    return sum_slots(rows, *REGION_LANE_DAY)


def lane_bucket(num_buckets: int) -> Column:
    """Return the lane's hash bucket. Hashing by lane distributes even large sites evenly."""
    return pmod(F.hash(*LANE), lit(num_buckets)) if num_buckets > 1 else lit(0)


def repartition_by_lane_bucket(rows: DataFrame, num_buckets: int) -> DataFrame:
    """Add the `lane_bucket` to rows with ``volumes``, and repartition by date and bucket."""
    # Spark drops a constant from grouping keys but not from a partitioning. A later aggregate
    # would then shuffle again, and scatter each date over all tasks.
    partition_keys = (DATE, BUCKET) if num_buckets > 1 else (DATE,)
    bucketed_df = rows.withColumn(BUCKET, lane_bucket(num_buckets))
    return shuffle_downcast_volumes(
        bucketed_df, lambda df: df.repartition(*partition_keys)
    )


def aggregate_cells_from_facts(facts: DataFrame, num_buckets: int = 1) -> DataFrame:
    """Compute `aggregate_cells` from facts, partitioned as in `repartition_by_lane_bucket`.

    Each task pre-aggregates its facts into three-hour blocks before the shuffle. Aggregating
    directly into whole days would test every fact against all 96 slots. The second shuffle is
    used both to combine the blocks and to partition the write.
    """
    width = 3 * SLOTS_PER_HOUR
    sums = (F.sum(when(col(SLOT) % width == i, col("volume"))) for i in range(width))
    blocks = facts.groupBy(
        *REGION_LANE_DAY, floor(col(SLOT) / width).alias("stretch")
    ).agg(array(*sums).alias("volumes"))
    volumes = map_slots(
        f"max(volumes[{{slot}} % {width}]) FILTER (WHERE stretch = {{slot}} div {width})"
    )
    bucketed_df = repartition_by_lane_bucket(blocks, num_buckets)
    return (
        bucketed_df.groupBy(*REGION_LANE_DAY, BUCKET)
        .agg(volumes.alias("volumes"))
        .drop(BUCKET)
    )


def sum_volume_arrays(days: DataFrame, *keys: str) -> DataFrame:
    """Group by `keys` and sum the ``volumes`` arrays element-wise."""
    return days.groupBy(*keys).agg(map_slots("sum(volumes[{slot}])").alias("volumes"))


def drop_null_lane_keys(rows: DataFrame) -> DataFrame:
    """Drop rows with a null site or detector."""
    return rows.filter(col(SITE).isNotNull() & col(DETECTOR).isNotNull())


def get_valid_readings(rows: DataFrame) -> DataFrame:
    """Return each slot's maximum count per lane and date as ``volumes``, ignoring fault codes."""
    valid_maxima = map_slots("max({column}) FILTER (WHERE {column} >= 0)")
    return (
        drop_null_lane_keys(rows).groupBy(*LANE_DAY).agg(valid_maxima.alias("volumes"))
    )


def compute_complete_day_totals(lane_readings: DataFrame) -> DataFrame:
    """Compute the ``total`` of each day from `get_valid_readings` that has all 96 slots."""
    totals = evaluate_once(lane_readings, total=array_sum_if_complete("volumes"))
    return totals.select(*LANE_DAY, "total").filter(col("total").isNotNull())


def explode_slots(days: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Explode each day into one row per slot, with `extra_cols`, the slot number and ``volume``."""
    # The arrays are never empty. The outer variant just stops Spark from adding a filter for that.
    return days.select(*extra_cols, posexplode_outer("volumes").alias(SLOT, "volume"))


def explode_lane_slots(days: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Explode non-null slots, partitioned by lane so that per-lane grouping needs no shuffle."""
    slots = explode_slots(days.repartition(*LANE), *LANE, *extra_cols)
    return slots.filter(col("volume").isNotNull())


def partition_by_date(days: DataFrame, *extra_keys: str) -> DataFrame:
    """Rebalance and sort rows for a date-partitioned table, before they are exploded.

    Rebalancing gives a small date one file and splits a large one across many tasks. Sorting
    within a file lets filters on region or site skip row groups.
    """
    sort_keys = [key for key in REGION_LANE if key in days.columns]
    num_partitions = int(days.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    balanced_df = days.hint(
        "rebalance", max(num_partitions, _MIN_DATE_PARTITIONS), DATE, *extra_keys
    )
    return balanced_df.sortWithinPartitions(DATE, *sort_keys)


def order_by_date(rows: DataFrame) -> DataFrame:
    """Sort raw rows already stored by date in `partition_by_date` order, without a shuffle."""
    return shuffle_downcast_counts(
        rows, lambda df: df.sortWithinPartitions(DATE, *REGION_LANE)
    )


def spread_by_date(
    rows: DataFrame, min_rows_per_piece: int = 10_000, sizes: DataFrame | None = None
) -> DataFrame:
    """Apply `partition_by_date` to raw rows, salting skewed dates into median-sized chunks.

    Rebalancing uses compressed size, so it misses skew caused by duplicates of one row. This uses
    row counts instead, and salts with the input partition id to separate the duplicates.
    Pass `sizes`, the ``count`` per date, if it is already known or cheaper to compute elsewhere.
    """
    sizes = rows.groupBy(DATE).count() if sizes is None else sizes
    target_size = sizes.agg(greatest(median("count"), lit(min_rows_per_piece))).scalar()
    num_salts = greatest(floor(col("count") / target_size), lit(1))
    salt_counts = sizes.select(DATE, num_salts.alias("pieces"))
    salt = pmod(F.hash(SITE).cast("bigint") + spark_partition_id(), "pieces")
    salted_df = rows.join(broadcast_calendar(salt_counts), DATE).withColumn(
        "piece", salt
    )
    partitioned_df = shuffle_downcast_counts(
        salted_df, lambda df: partition_by_date(df, "piece")
    )
    return partitioned_df.drop("piece", "pieces")
