"""Queries that build the fact and dimension tables and read the stored star schema."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from slotflow.operators import cleaning, dimensions, register
from slotflow.plans import checks, serving, silver
from slotflow.queries import sql_terms as sql
from slotflow.queries.inputs import (
    read_dated_counts,
    write_and_read_back,
    create_warehouse_with_facts,
    create_warehouse_with_raw,
)
from slotflow.schema import DATE, LANE
from slotflow.sources.datasets import COUNTS, REGISTER
from slotflow.sources.warehouse import Warehouse
from slotflow.tables import (
    DETECTOR_HISTORY,
    DIM_DETECTOR,
    DIM_REGION,
    DIM_SITE,
    DIM_TIME,
    FACT,
)


def clean_wide_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw rows with fault codes replaced by 0."""
    return cleaning.pack_slots(cleaning.clean_negatives(COUNTS.read(spark, data_dir)))


CLEAN_WIDE_NEGATIVES_SQL = f"""
SELECT nb_scats_site, qt_interval_count, nb_detector,
       {sql.pack_counts(f"[{sql.clamp_volume('c')} FOR c IN {sql.SLOT_LIST}]")} AS volumes,
       nm_region, ct_alarms, ds_remark
FROM detector_counts
"""


def unpivot_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the raw counts to one row per slot, preserving fault codes for inspection."""
    return cleaning.unpivot(read_dated_counts(spark, data_dir))


UNPIVOT_SLOTS_SQL = f"""
WITH {sql.FACTS}
SELECT nb_scats_site, date, nb_detector, nm_region, hour, sent AS volume FROM facts
"""


def silver_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cleaned facts with their labels and IDs in one pass, without writing them."""
    return cleaning.unpivot_to_facts(read_dated_counts(spark, data_dir))


SILVER_FACT_SQL = f"""
WITH {sql.FACTS}
SELECT nb_scats_site, date, nb_detector, nm_region, volume, hour, time_label,
       {sql.FACT_ID} AS fact_id
FROM facts
"""


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from the raw counts, and return the fact table."""
    warehouse = create_warehouse_with_raw(spark, data_dir)
    silver.build_silver(warehouse)
    return warehouse.read(FACT)


SILVER_BUILD_SQL = SILVER_FACT_SQL


def silver_build_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the star schema from scratch, and report whether each table exists and has rows."""
    return checks.rebuild_silver(
        create_warehouse_with_raw(spark, data_dir), strict=False
    ).drop("missing")


SILVER_BUILD_CHECKED_SQL = f"""
WITH {sql.FACTS}, sizes(table_name, row_count) AS (
    SELECT 'traffic_silver_fact', count(*) FROM facts
    UNION ALL SELECT 'dim_region', count(*) FROM (SELECT DISTINCT nm_region FROM detector_counts)
    UNION ALL SELECT 'dim_site', count(DISTINCT (nb_scats_site, nm_region)) FROM detector_counts
    UNION ALL SELECT 'dim_time', count(DISTINCT (date, hour)) FROM facts
    UNION ALL SELECT 'dim_detector', count(DISTINCT (nb_scats_site, nb_detector)) FROM facts
)
SELECT table_name, true AS table_exists, row_count, row_count > 0 AS passed FROM sizes
"""


def dim_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the region dimension."""
    return write_and_read_back(
        DIM_REGION, dimensions.regions(COUNTS.read(spark, data_dir))
    )


DIM_REGION_SQL = "SELECT DISTINCT nm_region FROM detector_counts"


def dim_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the site dimension."""
    return write_and_read_back(
        DIM_SITE, dimensions.build_site_dimension(COUNTS.read(spark, data_dir))
    )


DIM_SITE_SQL = "SELECT DISTINCT nb_scats_site, nm_region FROM detector_counts"


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the time dimension."""
    return write_and_read_back(
        DIM_TIME, dimensions.build_time_dimension(read_dated_counts(spark, data_dir))
    )


DIM_TIME_SQL = f"""
WITH {sql.FACTS}
SELECT DISTINCT date, hour, {sql.YEAR_MONTH}, dayname(date) AS dayofweek,
       isodow(date) <= 5 AS weekdayflag
FROM facts
"""


def dim_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the detector dimension with deterministic surrogate keys."""
    return write_and_read_back(
        DIM_DETECTOR,
        dimensions.build_detector_dimension(read_dated_counts(spark, data_dir)),
    )


DIM_DETECTOR_SQL = f"""
WITH {sql.DATED}
SELECT *,
       row_number() OVER (ORDER BY nb_scats_site NULLS FIRST, nb_detector NULLS FIRST) - 1
           AS detector_id,
       NULL::VARCHAR AS lane_type, NULL::VARCHAR AS movement_direction, NULL::VARCHAR AS description
FROM (SELECT DISTINCT nb_scats_site, nb_detector FROM dated)
"""


def dim_detector_unstable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the detector dimension with unique, nondeterministic IDs to avoid a sort."""
    detectors_df = dimensions.build_detector_dimension(
        read_dated_counts(spark, data_dir), stable_ids=False
    )
    return write_and_read_back(DIM_DETECTOR, detectors_df)


def dim_detector_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the detector dimension and enrich it with attributes from the lane register."""
    warehouse = Warehouse.scratch(spark)
    warehouse.overwrite(
        DIM_DETECTOR,
        dimensions.build_detector_dimension(read_dated_counts(spark, data_dir)),
    )
    enriched_df = silver.enrich_detector_dimension(
        warehouse, REGISTER.read(spark, data_dir)
    )
    return enriched_df.select(*LANE, "record_id", *dimensions.LANE_ATTRIBUTES)


DIM_DETECTOR_ENRICHED_SQL = f"""
WITH {sql.DATED}, {sql.DAILY_RECORDS}, latest AS (
    SELECT * FROM records
    QUALIFY valid_from = max(valid_from) OVER (PARTITION BY nb_scats_site, nb_detector)
)
SELECT nb_scats_site, nb_detector, record_id, lane_type, movement_direction, description
FROM (SELECT DISTINCT nb_scats_site, nb_detector FROM dated)
LEFT JOIN latest USING (nb_scats_site, nb_detector)
"""


def dim_detector_upsert(
    spark: SparkSession,
    data_dir: str,
    second_load: datetime.date = datetime.date(2025, 1, 1),
) -> DataFrame:
    """Load the detectors seen before `second_load`, then upsert the rest, keeping existing IDs."""
    warehouse = Warehouse.scratch(spark)
    counts_df = read_dated_counts(spark, data_dir)
    silver.merge_detectors(warehouse, counts_df.filter(col(DATE) < second_load))
    return silver.merge_detectors(warehouse, counts_df.filter(col(DATE) >= second_load))


DIM_DETECTOR_UPSERT_SQL = f"""
WITH {sql.DATED}, lanes AS (
    SELECT nb_scats_site, nb_detector, min(date) AS first_date, max(date) AS last_date,
           CASE WHEN max(date) < DATE '2025-01-01' THEN 'kept'
                WHEN min(date) >= DATE '2025-01-01' THEN 'inserted'
                ELSE 'updated' END AS merge_action
    FROM dated GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (
        ORDER BY merge_action = 'inserted', nb_scats_site NULLS FIRST, nb_detector NULLS FIRST
    ) - 1 AS id
    FROM lanes
)
SELECT * EXCLUDE (id), CASE WHEN merge_action <> 'inserted' THEN id END AS previous_id,
       id AS detector_id
FROM numbered
"""


def dim_detector_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each lane's type and direction."""
    return write_and_read_back(
        DETECTOR_HISTORY, register.build_label_history(REGISTER.read(spark, data_dir))
    )


DIM_DETECTOR_HISTORY_SQL = f"""
WITH {sql.DAILY_RECORDS}, changes AS (
    SELECT * FROM records
    WINDOW lane AS (PARTITION BY nb_scats_site, nb_detector ORDER BY valid_from)
    QUALIFY row_number() OVER lane = 1 OR lag(lane_type) OVER lane IS DISTINCT FROM lane_type
        OR lag(movement_direction) OVER lane IS DISTINCT FROM movement_direction
)
SELECT nb_scats_site, nb_detector, (row_number() OVER lane)::INT AS version_no, valid_from,
       lead(valid_from) OVER lane AS valid_to, lane_type, movement_direction,
       valid_to IS NULL AS is_current
FROM changes WINDOW lane AS (PARTITION BY nb_scats_site, nb_detector ORDER BY valid_from)
"""


def site_region_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each site to one region per period, even if it was reported under several."""
    return dimensions.build_site_region_history(read_dated_counts(spark, data_dir))


SITE_REGION_HISTORY_SQL = f"""
WITH {sql.DATED}, daily AS (
    SELECT nb_scats_site, date, upper(trim(nm_region, ' ')) AS region
    FROM dated WHERE nb_scats_site IS NOT NULL AND region <> ''
    GROUP BY nb_scats_site, date, region
    QUALIFY row_number() OVER (PARTITION BY nb_scats_site, date ORDER BY count(*) DESC, region) = 1
), periods AS (
    SELECT *, max(date) OVER (PARTITION BY nb_scats_site) AS latest,
           row_number() OVER (PARTITION BY nb_scats_site ORDER BY date)
           - row_number() OVER (PARTITION BY nb_scats_site, region ORDER BY date) AS period
    FROM daily
)
SELECT nb_scats_site, min(date) AS first_date, max(date) AS last_date, region AS nm_region,
       count(*) AS reported_days, max(date) = max(latest) AS is_current
FROM periods GROUP BY nb_scats_site, region, period
"""


def star_weekday_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and run the weekday report SQL using unqualified table names."""
    warehouse = create_warehouse_with_raw(spark, data_dir)
    silver.build_silver(warehouse)
    return serving.build_weekday_report(warehouse)


STAR_WEEKDAY_REPORT_SQL = f"""
WITH {sql.FACTS}
SELECT nm_region, {sql.YEAR_MONTH}, dayname(date) AS dayofweek,
       count(DISTINCT [nb_scats_site]) AS site_count,
       count(DISTINCT (nb_scats_site, nb_detector)) AS detector_count,
       count(*) AS fact_rows, sum(volume)::BIGINT AS total_volume
FROM facts GROUP BY ALL
"""


def fact_partitioned_lookup(
    spark: SparkSession,
    data_dir: str,
    first: datetime.date = datetime.date(2025, 1, 20),
    last: datetime.date = datetime.date(2025, 1, 26),
    region: str | None = None,
) -> DataFrame:
    """Write date-partitioned facts and read a date range for one region (default: the largest)."""
    warehouse = create_warehouse_with_facts(spark, data_dir)
    if region is None:
        region = serving.find_largest_region(warehouse, first, last)
    return serving.lookup_facts(warehouse, first, last, region).drop("fact_id")


FACT_PARTITIONED_LOOKUP_SQL = f"""
WITH {sql.FACTS}, week AS (
    SELECT * FROM facts WHERE date BETWEEN DATE '2025-01-20' AND DATE '2025-01-26'
)
SELECT nb_scats_site, date, nb_detector, nm_region, volume, hour, time_label
FROM week
WHERE nm_region = (
    SELECT nm_region FROM week WHERE nm_region IS NOT NULL
    GROUP BY nm_region ORDER BY count(*) DESC, nm_region LIMIT 1
)
"""


def fact_zorder_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the facts, rewrite them in Z-order, and return each new file's min/max ranges."""
    warehouse = create_warehouse_with_facts(spark, data_dir)
    serving.zorder_facts(warehouse)
    return serving.compute_file_ranges(warehouse.read(FACT))
