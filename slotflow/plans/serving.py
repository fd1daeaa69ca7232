"""Star schema serving: partition-pruned lookups, SQL reports and Z-ordering for data skipping."""

import datetime
from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    min_by,
    percentile_approx,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from slotflow.functions.zorder import BUCKETS, RADIX, z_block, z_value
from slotflow.operators.cleaning import (
    PACKED_SLOT,
    label_facts,
    pack_readings,
    unpack_readings,
)
from slotflow.operators.relational import broadcast_calendar
from slotflow.schema import (
    DATE,
    DETECTOR,
    LANE,
    LANE_DAY,
    REGION,
    SITE,
    SLOT,
    SLOTS_PER_DAY,
)
from slotflow.sources.appends import get_committed_partitions, rewrite_partitions
from slotflow.sources.partitions import Partition, to_month_partitions
from slotflow.sources.scratch import materialize
from slotflow.sources.warehouse import Warehouse
from slotflow.tables import FACT, ROSTER, SILVER

_ZORDER_COLUMNS = {"site": SITE, "detector": DETECTOR, "hour": SLOT}
_NUM_BLOCKS = RADIX ** len(_ZORDER_COLUMNS)

# A date with less than two detector-days of facts per block is too small to be worth splitting.
_MIN_FACTS_TO_SPLIT = 2 * _NUM_BLOCKS * SLOTS_PER_DAY

# Pre-aggregate facts by detector and day so the dimension joins process 1/96 of the rows. Join
# null-safely (<=>) on region, site and detector, and include the region in the site join key, so
# that no fact is dropped or duplicated.
WEEKDAY_REPORT_SQL = """
    WITH days AS (
        SELECT nm_region, nb_scats_site, nb_detector, date,
               count(*) AS fact_rows, sum(volume) AS volume
        FROM traffic_silver_fact
        GROUP BY ALL
    ),
    calendar AS (
        SELECT DISTINCT date, year, month, dayofweek FROM dim_time
    )
    SELECT r.nm_region, c.year, c.month, c.dayofweek,
           count(DISTINCT struct(s.nb_scats_site)) AS site_count,
           count(DISTINCT d.detector_id) AS detector_count,
           sum(f.fact_rows) AS fact_rows,
           sum(f.volume) AS total_volume
    FROM days f
    JOIN calendar c ON f.date = c.date
    JOIN dim_region r ON f.nm_region <=> r.nm_region
    JOIN dim_site s ON f.nb_scats_site <=> s.nb_scats_site AND f.nm_region <=> s.nm_region
    JOIN dim_detector d ON f.nb_scats_site <=> d.nb_scats_site AND f.nb_detector <=> d.nb_detector
    GROUP BY ALL
"""


def build_weekday_report(warehouse: Warehouse) -> DataFrame:
    """Query the star schema for site/detector counts and volume by region, month and day of week."""
    warehouse.expose(*SILVER)
    return warehouse.spark.sql(WEEKDAY_REPORT_SQL)


def _read_facts_between(
    warehouse: Warehouse, start: datetime.date, end: datetime.date
) -> DataFrame:
    return warehouse.read(FACT).filter(col(DATE).between(start, end))


def lookup_facts(
    warehouse: Warehouse, start: datetime.date, end: datetime.date, region: str | None
) -> DataFrame:
    """Return a region's facts from `start` to `end` inclusive, pruning other date partitions."""
    return _read_facts_between(warehouse, start, end).filter(col(REGION) == lit(region))


def find_largest_region(
    warehouse: Warehouse, start: datetime.date, end: datetime.date
) -> str | None:
    """Return the non-null region with the most facts from `start` to `end` inclusive, if any."""
    region_counts = (
        _read_facts_between(warehouse, start, end)
        .dropna(subset=REGION)
        .groupBy(REGION)
        .count()
    )
    return region_counts.agg(min_by(REGION, struct(-col("count"), REGION))).first()[0]


def _compute_bucket_bounds(lanes: DataFrame) -> dict[str, list[int]]:
    """Compute bounds that split each Z-order column into roughly equal-frequency buckets."""
    probabilities = [bucket / BUCKETS for bucket in range(1, BUCKETS)]
    quantile_exprs = (percentile_approx(column, probabilities) for column in LANE)
    quantiles = lanes.select(*LANE).distinct().agg(*quantile_exprs).first()
    bounds = {column: values or [] for column, values in zip(LANE, quantiles)}
    return {
        **bounds,
        PACKED_SLOT: [round(p * SLOTS_PER_DAY) - 1 for p in probabilities],
    }


def zorder_facts(
    warehouse: Warehouse,
    dates: Collection[Partition] | None = None,
    rows_per_file: int = 4_000_000,
) -> None:
    """Z-order the given dates of the fact table (all by default) by site, detector and slot.

    Each file then covers a narrow range of all three columns, so a filter on any of them can skip
    most files using min/max statistics. Each date gets one file for each of the curve's 27
    top-level blocks, or more if those would exceed about `rows_per_file`; very small dates get a
    single file. Other dates are not read. An interrupted run loses no data, and later loads
    overwrite their dates as usual.
    """
    source_partitions = get_committed_partitions(warehouse, FACT, dates)
    if not source_partitions:
        return
    facts = warehouse.read(FACT, source_partitions).select(
        REGION, *LANE_DAY, SLOT, "volume"
    )
    months = to_month_partitions([partition[:1] for partition in source_partitions])
    bounds = _compute_bucket_bounds(
        warehouse.read(ROSTER, months) if warehouse.exists(ROSTER) else facts
    )
    counts_by_date = materialize(facts.groupBy(DATE).count())
    num_tasks = max(
        2 * _NUM_BLOCKS,
        (counts_by_date.agg(F.sum("count")).first()[0] or 0) // rows_per_file,
    )

    # Range-partition by block first: a task that crosses a block boundary gets different dates on
    # each side, so no file spans two blocks. The input partition ID salts hot keys across tasks.
    # IDs, labels and z derive from the keys, and recomputing them is cheaper than shuffling them.
    should_split = col("count") >= _MIN_FACTS_TO_SPLIT
    z = when(should_split, z_value(bounds))
    repartitioned = (
        pack_readings(facts)
        .join(broadcast_calendar(counts_by_date), DATE)
        .withColumn("split", when(should_split, spark_partition_id()))
        .repartitionByRange(num_tasks, z_block(z, len(bounds)), DATE, z, "split")
        .withColumn("z", z)
    )
    sorted_df = unpack_readings(repartitioned).sortWithinPartitions(
        DATE, "z", *LANE, SLOT
    )
    rewrite_partitions(warehouse, FACT, source_partitions, label_facts(sorted_df))


def compute_file_ranges(facts: DataFrame) -> DataFrame:
    """Compute the per-file min/max statistics used for data skipping in a stored fact table."""
    min_max_exprs = (
        agg_func(column).alias(f"{prefix}_{label}")
        for label, column in _ZORDER_COLUMNS.items()
        for prefix, agg_func in (("min", F.min), ("max", F.max))
    )
    file_stats = facts.groupBy(DATE, col("_metadata.file_name").alias("file_no")).agg(
        count("*").alias("row_count"),
        F.sum("volume").alias("total_volume"),
        *min_max_exprs,
    )
    date_window = Window.partitionBy(DATE).orderBy("file_no")
    return file_stats.withColumn("file_no", row_number().over(date_window))
