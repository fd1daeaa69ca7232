"""Queries for traffic planners, and for tuning the thresholds and deadlines of the other jobs."""

from pyspark.sql import DataFrame, SparkSession

from slotflow.operators import congestion, planning, timeliness
from slotflow.queries import sql_terms as sql
from slotflow.queries.inputs import read_cells, read_valid_readings, read_dated_counts
from slotflow.sources.datasets import DELIVERY_LINES, DELIVERY_LOG, FEED, REGISTER


def site_design_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's design hour (30th busiest of the year), used to size junctions."""
    return planning.compute_design_hours(read_valid_readings(spark, data_dir))


SITE_DESIGN_HOUR_SQL = f"""
WITH {sql.READINGS}, days AS (
    SELECT nb_scats_site, date, count(DISTINCT nb_detector) AS lanes,
           count(*) OVER (PARTITION BY nb_scats_site, year(date)) AS days_of_year
    FROM readings GROUP BY nb_scats_site, date
), hours AS (
    SELECT nb_scats_site, date, days_of_year, hour // 4 AS clock_hour, sum(volume)::BIGINT AS volume
    FROM readings JOIN days USING (nb_scats_site, date)
    GROUP BY ALL HAVING count(*) = 4 * max(lanes)
), weighted AS (
    SELECT *, volume / count(*) OVER (PARTITION BY nb_scats_site, year(date), clock_hour) AS share
    FROM hours
)
SELECT *, design_volume / nullif(mean_day_volume, 0) AS k_factor
FROM (
    SELECT nb_scats_site, year(date)::INT AS year, count(*) AS measured_hours,
           count(*) / max(days_of_year) / 24 AS coverage, max(volume) AS busiest_volume,
           list(volume ORDER BY volume DESC)[30] AS design_volume,
           CASE WHEN count(DISTINCT clock_hour) = 24 THEN sum(share) END AS mean_day_volume
    FROM weighted GROUP BY ALL HAVING measured_hours >= 30
)
"""


def site_tidal_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each site's directional split between the morning and evening peaks."""
    return planning.compute_tidal_flow(
        read_valid_readings(spark, data_dir), REGISTER.read(spark, data_dir)
    )


SITE_TIDAL_FLOW_SQL = f"""
WITH {sql.READINGS}, {sql.DAILY_RECORDS}, peaks AS (
    SELECT nb_scats_site, nb_detector, date, sum(volume) FILTER (hour < 48) AS morning,
           sum(volume) FILTER (hour >= 48) AS evening
    FROM readings WHERE isodow(date) <= 5 AND hour // 4 IN (7, 8, 16, 17)
    GROUP BY ALL HAVING count(*) = 16 AND sum(volume) > 0
), directed AS (
    SELECT p.*, movement_direction IN ('northbound', 'eastbound') AS onward,
           CASE WHEN movement_direction IN ('northbound', 'southbound') THEN 'north-south'
                WHEN movement_direction IN ('eastbound', 'westbound') THEN 'east-west' END AS axis
    FROM peaks p
    ASOF JOIN records r ON p.nb_scats_site = r.nb_scats_site AND p.nb_detector = r.nb_detector
        AND p.date >= r.valid_from
)
SELECT nb_scats_site, axis,
       sum(morning)::BIGINT AS morning_volume, sum(evening)::BIGINT AS evening_volume,
       sum(morning) FILTER (onward) / nullif(morning_volume, 0) AS morning_share,
       sum(evening) FILTER (onward) / nullif(evening_volume, 0) AS evening_share,
       morning_share - evening_share AS swing
FROM directed WHERE axis IS NOT NULL GROUP BY nb_scats_site, axis HAVING count(DISTINCT onward) = 2
"""


def like_for_like_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly growth on lanes measured in both months, ignoring new and closed sites."""
    return planning.like_for_like_growth(read_valid_readings(spark, data_dir))


LIKE_FOR_LIKE_GROWTH_SQL = f"""
WITH {sql.READINGS}, days AS (
    SELECT nb_scats_site, nb_detector, date, sum(volume) AS total
    FROM readings WHERE isodow(date) <= 5 GROUP BY ALL HAVING count(*) = 96 AND total > 0
), months AS (
    SELECT nb_scats_site, nb_detector, {sql.YEAR_MONTH}, avg(total) AS mean
    FROM days GROUP BY ALL HAVING count(*) >= 3
)
SELECT m.year, m.month, count(*) AS matched_lanes, sum(m.mean) AS weekday_volume,
       sum(p.mean) AS previous_volume, sum(m.mean) / sum(p.mean) - 1 AS growth_rate
FROM months m JOIN months p USING (nb_scats_site, nb_detector)
WHERE m.year * 12 + m.month = p.year * 12 + p.month + 1 GROUP BY ALL
"""


def congestion_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the slots flagged per region at each candidate congestion threshold."""
    return congestion.sweep_thresholds(read_cells(spark, data_dir))


CONGESTION_THRESHOLD_SWEEP_SQL = f"""
WITH {sql.CELLS}
SELECT nm_region, threshold, count(*) FILTER (volume > threshold) AS flagged_cells,
       count(*) AS measured_cells, flagged_cells / measured_cells AS flagged_share
FROM (SELECT *, unnest([25, 50, 75, 100, 150, 200]) AS threshold FROM cells)
WHERE volume IS NOT NULL GROUP BY nm_region, threshold
"""


def region_delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates for which a region's delivery is incomplete or missing and needs resending."""
    return timeliness.find_delivery_gaps(read_dated_counts(spark, data_dir))


REGION_DELIVERY_GAPS_SQL = f"""
WITH {sql.DATED}, reported AS (
    SELECT upper(trim(nm_region, ' ')) AS region, date AS day,
           count(DISTINCT (nb_scats_site, nb_detector)) AS lanes
    FROM dated WHERE region <> '' AND nb_scats_site IS NOT NULL AND nb_detector IS NOT NULL
    GROUP BY ALL
), enclosed AS (
    SELECT a.region, a.day + ahead AS date, max(least(a.lanes, b.lanes)) AS expected_lanes
    FROM (SELECT *, unnest([1, 2, 3]) AS ahead FROM reported) a
    JOIN reported b ON a.region = b.region AND b.day - (a.day + ahead) BETWEEN 1 AND 3
    GROUP BY ALL
)
SELECT e.region AS nm_region, date, coalesce(lanes, 0) AS reported_lanes, expected_lanes
FROM enclosed e LEFT JOIN reported r ON e.region = r.region AND e.date = r.day
WHERE reported_lanes * 2 < expected_lanes
"""


def delivery_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each date's files arrived and how many rows a next-day noon load would miss."""
    log_df = DELIVERY_LOG.read(spark, data_dir)
    lines_df = DELIVERY_LINES.read(spark, data_dir)
    return timeliness.delivery_punctuality(log_df, lines_df)


DELIVERY_PUNCTUALITY_SQL = f"""
WITH {sql.CSV_ROWS}, arrivals AS (
    SELECT file_id, date, make_timestamp(epoch_us(received_at)) AS arrived
    FROM accepted JOIN csv_files USING (file_id)
)
SELECT date, count(DISTINCT file_id) AS file_count, count(*) AS row_count,
       count(*) FILTER (arrived > date + INTERVAL 36 HOUR) AS late_rows,
       min(arrived) AS first_received, max(arrived) AS last_received
FROM arrivals GROUP BY date
"""


def feed_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's share of late messages at several allowed lateness thresholds."""
    return timeliness.count_late_messages(FEED.read(spark, data_dir))


FEED_DELAY_PROFILE_SQL = f"""
WITH {sql.MESSAGES}
SELECT nm_region, allowed_minutes,
       count(*) FILTER (delay_us > allowed_minutes::BIGINT * 60000000) AS late_messages,
       count(*) AS message_count, late_messages / message_count AS late_share
FROM (SELECT *, unnest([20, 30, 60, 120, 360, 1440]) AS allowed_minutes FROM messages)
GROUP BY nm_region, allowed_minutes
"""
