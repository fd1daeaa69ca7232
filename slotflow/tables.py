"""Bronze, silver and gold table definitions: names, guaranteed columns and storage layout."""

from __future__ import annotations

from dataclasses import dataclass, replace

from slotflow.schema import (
    DATE,
    DETECTOR,
    LANE,
    MONTH,
    REGION,
    REGION_LANE_DAY,
    SITE,
    SLOT,
)

# Partition columns used only for storage layout: the batch that appended a row, and its lane
# bucket. Rows written without these columns get the defaults below.
BATCH = "batch_id"
BUCKET = "lane_bucket"
BATCH_LOAD_ID = -1
LAYOUT_DEFAULTS = {BATCH: BATCH_LOAD_ID, BUCKET: 0}


@dataclass(frozen=True)
class Table:
    """Storage definition of a table.

    Attributes:
        name: the table's name within its warehouse.
        columns: the columns guaranteed to readers, in read order.
        partition_by: the partition columns; each partition can be overwritten independently.
        fixed_schema: whether to reject an overwrite with different columns.
        rows_per_file: the maximum number of rows per output file; 0 for no limit.
        generated: the name and SQL expression of each column derived from the other `columns`.
            These are computed on read and not stored in the data files.
        presorted: whether rows arrive grouped by partition, so the writer can skip sorting.
        large: whether a write shuffles enough data to warrant cleaning up its shuffle files
            afterwards. They are always cleaned up for a `presorted` table.
    """

    name: str
    columns: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    fixed_schema: bool = False
    rows_per_file: int = 0
    generated: tuple[tuple[str, str], ...] = ()
    presorted: bool = False
    large: bool = False

    def named(self, name: str) -> Table:
        """Return a copy of this table definition with a different name."""
        return replace(self, name=name)


# Bronze: raw rows as ingested.
RAW = Table("raw_traffic", partition_by=(DATE, BATCH), large=True)
CHECKED_DELIVERIES = Table("raw_deliveries", partition_by=("table_name",))
BAD_DATES = Table("quarantine_bad_dates", partition_by=("load_id",))
BAD_LINES = Table("quarantine_csv_lines", partition_by=("load_id",))
QUALITY_REPORT = Table("quality_report")

# Silver: the fact table at 15-minute grain and its dimensions. The fact id is generated on read:
# a fact takes about one byte on disk, while its id cannot be compressed below 32 bytes.
FACT = Table(
    "traffic_silver_fact",
    (SITE, DATE, DETECTOR, REGION, "volume", SLOT, "time_label", "fact_id"),
    partition_by=(DATE, BATCH),
    rows_per_file=8_000_000,
    generated=(
        ("fact_id", f"sha2(concat_ws('-', {SITE}, {DATE}, {DETECTOR}, {SLOT}), 256)"),
    ),
    presorted=True,
)
DIM_REGION = Table("dim_region", (REGION,), fixed_schema=True)
DIM_SITE = Table("dim_site", (SITE, REGION), fixed_schema=True)
DIM_TIME = Table(
    "dim_time", (DATE, SLOT, *MONTH, "dayofweek", "weekdayflag"), fixed_schema=True
)
DIM_DETECTOR = Table(
    "dim_detector",
    (*LANE, "detector_id", "lane_type", "movement_direction", "description"),
    fixed_schema=True,
)
SILVER = (FACT, DIM_REGION, DIM_SITE, DIM_TIME, DIM_DETECTOR)

ROSTER = Table("detector_roster", partition_by=MONTH)
DETECTOR_ACTIVITY = Table("detector_activity", fixed_schema=True)
DETECTOR_HISTORY = Table("dim_detector_history", fixed_schema=True)

# Gold: aggregates for the dashboards.
REGION_HOURLY = Table(
    "traffic_gold_region_hourly",
    (REGION, DATE, "time_label", "hourly_volume"),
    partition_by=(DATE,),
)
DETECTOR_HOURLY = Table(
    "traffic_gold_detector_hourly",
    (*REGION_LANE_DAY, "time_label", "hourly_volume"),
    partition_by=(DATE, BUCKET),
    presorted=True,
)
REGION_MONTHLY = Table(
    "traffic_gold_region_monthly",
    (REGION, *MONTH, "monthly_volume"),
    partition_by=MONTH,
)
CONGESTION_FLAGS = Table(
    "traffic_gold_congestion_flags",
    (*DETECTOR_HOURLY.columns, "congestion_flag", "congestion_level"),
    partition_by=(DATE, BUCKET),
    presorted=True,
)
GOLD = (REGION_HOURLY, DETECTOR_HOURLY, REGION_MONTHLY, CONGESTION_FLAGS)

CONGESTED_LANE_SKETCHES = Table("congested_lane_sketches", partition_by=(DATE,))
PROFILE_CENTRES = Table("lane_profile_centres")
