"""Queries for the traffic and congestion dashboards."""

from pyspark.sql import DataFrame, SparkSession

from slotflow.operators import congestion, quantiles, sampling, traffic
from slotflow.operators.days import partition_by_date
from slotflow.queries import sql_terms as sql
from slotflow.queries.inputs import (
    read_cells,
    read_valid_readings,
    read_dated_counts,
    write_and_read_back,
)
from slotflow.sources.datasets import REGISTER
from slotflow.sources.exports import export_by_month
from slotflow.sources.warehouse import Warehouse
from slotflow.tables import CONGESTED_LANE_SKETCHES


def peak_slot_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 15-minute slot of the day with the highest volume in each region."""
    return traffic.find_region_peak_slots(read_dated_counts(spark, data_dir))


PEAK_SLOT_BY_REGION_SQL = f"""
WITH {sql.FACTS}, slots AS (
    SELECT nm_region, time_label, sum(volume)::BIGINT AS peak_volume
    FROM facts WHERE volume IS NOT NULL GROUP BY ALL
)
SELECT *, peak_volume / nullif(sum(peak_volume) OVER (PARTITION BY nm_region), 0) AS peak_share
FROM slots
QUALIFY row_number() OVER (PARTITION BY nm_region ORDER BY peak_volume DESC, time_label) = 1
"""


def region_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's monthly volume and month-over-month growth."""
    return traffic.region_monthly_trend(read_dated_counts(spark, data_dir))


REGION_MONTHLY_TREND_SQL = f"""
WITH {sql.FACTS}, months AS (
    SELECT nm_region, {sql.YEAR_MONTH}, sum(volume)::BIGINT AS monthly_volume,
           count(DISTINCT date) AS reported_days
    FROM facts GROUP BY ALL
)
SELECT m.*, m.monthly_volume / m.reported_days AS daily_mean, p.monthly_volume AS previous_volume,
       (m.monthly_volume - p.monthly_volume) / nullif(p.monthly_volume, 0) AS growth_rate
FROM months m
LEFT JOIN months p ON m.nm_region IS NOT DISTINCT FROM p.nm_region
    AND m.year * 12 + m.month = p.year * 12 + p.month + 1
"""


def detector_number_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank detector numbers by total volume across all sites."""
    return traffic.rank_detector_numbers(read_dated_counts(spark, data_dir))


DETECTOR_NUMBER_RANK_SQL = f"""
WITH {sql.FACTS}, slots AS (
    SELECT nb_detector, sum(volume) AS volume,
           rank() OVER (PARTITION BY hour ORDER BY sum(volume) DESC) AS place
    FROM facts WHERE nb_detector IS NOT NULL AND volume IS NOT NULL GROUP BY nb_detector, hour
)
SELECT nb_detector, sum(volume)::BIGINT AS total_volume,
       (rank() OVER (ORDER BY sum(volume) DESC))::INT AS volume_rank,
       count(*) FILTER (place = 1)::INT AS slots_led
FROM slots GROUP BY nb_detector
"""


def weekday_weekend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each region's weekday and weekend volume profiles by 15-minute slot."""
    return traffic.weekday_weekend_profile(read_dated_counts(spark, data_dir))


WEEKDAY_WEEKEND_PROFILE_SQL = f"""
WITH {sql.FACTS}
SELECT nm_region, isodow(date) <= 5 AS weekdayflag, time_label, count(volume) AS measured_days,
       avg(volume) AS mean_volume, max(volume)::BIGINT AS max_volume
FROM (SELECT nm_region, date, time_label, sum(volume) AS volume FROM facts GROUP BY ALL)
GROUP BY ALL
"""


def region_hour_matrix_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the volumes by region, date and clock hour, and read the export back."""
    matrix_df = traffic.build_region_hour_matrix(read_dated_counts(spark, data_dir))
    return export_by_month(
        matrix_df, Warehouse.scratch(spark).location, "region_hour_matrix"
    )


_HOUR_SUMS = (
    f"sum(volume) FILTER (hour // 4 = {h})::BIGINT AS h{h:02d}" for h in range(24)
)

REGION_HOUR_MATRIX_EXPORT_SQL = f"""
WITH {sql.FACTS}
SELECT nm_region, date, {", ".join(_HOUR_SUMS)}, sum(volume)::BIGINT AS total_volume
FROM facts GROUP BY ALL
"""


def volume_drilldown_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly volumes at the detector, site, region and network levels."""
    return traffic.compute_drilldown_totals(read_dated_counts(spark, data_dir))


VOLUME_DRILLDOWN_TOTALS_SQL = f"""
WITH {sql.FACTS}
SELECT year, month,
       CASE grouping(nm_region, nb_scats_site, nb_detector)
           WHEN 0 THEN 'detector' WHEN 1 THEN 'site' WHEN 3 THEN 'region' ELSE 'network'
       END AS level,
       nm_region, nb_scats_site, nb_detector,
       sum(volume)::BIGINT AS total_volume, count(volume) AS measured_facts
FROM (SELECT *, {sql.YEAR_MONTH} FROM facts)
GROUP BY year, month, ROLLUP (nm_region, nb_scats_site, nb_detector)
"""


def top_sites_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five sites by volume for each region and month."""
    return traffic.find_top_sites(read_dated_counts(spark, data_dir))


TOP_SITES_BY_REGION_SQL = f"""
WITH {sql.FACTS}, sites AS (
    SELECT nm_region, {sql.YEAR_MONTH}, nb_scats_site, sum(volume)::BIGINT AS total_volume
    FROM facts WHERE nb_scats_site IS NOT NULL AND volume IS NOT NULL GROUP BY ALL
)
SELECT nm_region, year, month,
       (row_number() OVER (months ORDER BY total_volume DESC, nb_scats_site))::INT AS site_rank,
       nb_scats_site, total_volume,
       total_volume / nullif(sum(total_volume) OVER months, 0) AS region_share
FROM sites WINDOW months AS (PARTITION BY nm_region, year, month)
QUALIFY site_rank <= 5
"""


def site_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 60-minute window with the highest volume for each site and day."""
    return traffic.find_site_peak_hours(read_dated_counts(spark, data_dir))


SITE_PEAK_HOUR_SQL = f"""
WITH {sql.FACTS}, slots AS (
    SELECT nb_scats_site, date, hour, time_label, coalesce(sum(volume), 0) AS volume
    FROM facts WHERE nb_scats_site IS NOT NULL GROUP BY ALL
), hours AS (
    SELECT *, (sum(volume) OVER site_day)::BIGINT AS day_volume,
           (sum(volume) OVER ahead)::BIGINT AS peak_volume, max(volume) OVER ahead AS busiest
    FROM slots
    WINDOW site_day AS (PARTITION BY nb_scats_site, date),
           ahead AS (PARTITION BY nb_scats_site, date ORDER BY hour
                     ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
)
SELECT nb_scats_site, date, day_volume, time_label AS start_label, peak_volume,
       peak_volume / (4 * busiest) AS peak_hour_factor
FROM hours WHERE hour <= 92 AND day_volume > 0
QUALIFY row_number() OVER (PARTITION BY nb_scats_site, date ORDER BY peak_volume DESC, hour) = 1
"""


def site_lane_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the busiest lane and the lane volume imbalance for each site and month."""
    return traffic.site_lane_imbalance(read_dated_counts(spark, data_dir))


SITE_LANE_IMBALANCE_SQL = f"""
WITH {sql.FACTS}, lanes AS (
    SELECT nb_scats_site, {sql.YEAR_MONTH}, nb_detector, sum(volume) AS total
    FROM facts WHERE nb_scats_site IS NOT NULL AND nb_detector IS NOT NULL
    GROUP BY ALL HAVING total > 0
)
SELECT nb_scats_site, year, month, count(*) AS lane_count, sum(total)::BIGINT AS total_volume,
       first(nb_detector ORDER BY total DESC, nb_detector) AS busiest_detector,
       max(total) / sum(total) AS busiest_share, max(total) / sum(total) * count(*) AS imbalance
FROM lanes GROUP BY ALL HAVING lane_count >= 2
"""


def site_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's daily volume, trailing 7-day average and week-over-week change."""
    return traffic.site_daily_trend(read_dated_counts(spark, data_dir))


SITE_DAILY_TREND_SQL = f"""
WITH {sql.FACTS}, days AS (
    SELECT nb_scats_site, date, sum(volume)::BIGINT AS day_volume
    FROM facts WHERE nb_scats_site IS NOT NULL AND volume IS NOT NULL GROUP BY ALL
)
SELECT *, (day_volume - week_ago_volume) / nullif(week_ago_volume, 0) AS week_change
FROM (
    SELECT d.*, count(*) FILTER (e.date > d.date - 7) AS week_days,
           avg(e.day_volume) FILTER (e.date > d.date - 7) AS week_mean,
           max(e.day_volume) FILTER (e.date = d.date - 7) AS week_ago_volume
    FROM days d
    JOIN days e ON d.nb_scats_site = e.nb_scats_site AND e.date BETWEEN d.date - 7 AND d.date
    GROUP BY ALL
)
"""


def lane_type_volume_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum monthly volume by lane type and direction, using an as-of join to the lane register."""
    register_df = REGISTER.read(spark, data_dir)
    return traffic.sum_volume_by_lane_type(
        read_dated_counts(spark, data_dir), register_df
    )


LANE_TYPE_VOLUME_ASOF_SQL = f"""
WITH {sql.FACTS}, {sql.DAILY_RECORDS}
SELECT nm_region, {sql.YEAR_MONTH}, lane_type, movement_direction,
       sum(volume)::BIGINT AS total_volume, count(volume) AS measured_facts
FROM facts f
ASOF LEFT JOIN records r
    ON f.nb_scats_site = r.nb_scats_site AND f.nb_detector = r.nb_detector
    AND f.date >= r.valid_from
GROUP BY ALL
"""


def detector_volume_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact volume percentiles per lane, to evaluate the congestion threshold."""
    return quantiles.compute_lane_percentiles(read_valid_readings(spark, data_dir))


DETECTOR_VOLUME_PERCENTILES_SQL = f"""
WITH {sql.READINGS}, lanes AS (
    SELECT nb_scats_site, nb_detector, isodow(date) <= 5 AS weekdayflag, count(*) AS n,
           list(volume ORDER BY volume) AS ordered, avg((volume > 50)::INT) AS congested_share
    FROM readings GROUP BY ALL
)
SELECT nb_scats_site, nb_detector, weekdayflag, n AS reading_count,
       ordered[(n * 50 + 99) // 100] AS p50, ordered[(n * 85 + 99) // 100] AS p85,
       ordered[(n * 95 + 99) // 100] AS p95, ordered[n] AS max_volume, congested_share
FROM lanes
"""


def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact volume quantiles per region and clock hour, though estimates would suffice."""
    return quantiles.compute_region_hour_quantiles(read_dated_counts(spark, data_dir))


APPROX_VOLUME_QUANTILES_SQL = f"""
WITH {sql.FACTS}, hours AS (
    SELECT nm_region, hour // 4 AS clock_hour, count(*) AS n,
           list(volume ORDER BY volume) AS ordered
    FROM facts WHERE volume IS NOT NULL GROUP BY ALL
)
SELECT nm_region, clock_hour, n AS measured_facts, ordered[(n * 50 + 99) // 100] AS p50,
       ordered[(n * 85 + 99) // 100] AS p85, ordered[(n * 99 + 99) // 100] AS p99
FROM hours
"""


def dashboard_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted 1% sample of detector-days, stratified by region."""
    return sampling.sample_detector_days(read_dated_counts(spark, data_dir))


def region_congestion_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by their number of congested 15-minute slots across all lanes."""
    return congestion.rank_regions_by_congestion(read_cells(spark, data_dir))


REGION_CONGESTION_RANK_SQL = f"""
WITH {sql.CELLS}
SELECT nm_region, count(volume) AS measured_cells, count(*) FILTER (volume > 50) AS congested_cells,
       count(*) FILTER (volume > 100) AS high_cells,
       congested_cells / nullif(measured_cells, 0) AS congested_share,
       (rank() OVER (ORDER BY congested_cells DESC))::INT AS congestion_rank
FROM cells GROUP BY nm_region
"""


def congestion_by_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count congestion alerts by time of day and level."""
    return congestion.count_alerts_by_slot(read_cells(spark, data_dir))


CONGESTION_BY_SLOT_SQL = f"""
WITH {sql.CELLS}
SELECT time_label, count(*) FILTER (grade = 'Normal') AS normal_cells,
       count(*) FILTER (grade = 'Low') AS low_cells,
       count(*) FILTER (grade = 'Medium') AS medium_cells,
       count(*) FILTER (grade = 'High') AS high_cells,
       count(*) FILTER (grade <> 'Normal') AS alert_cells,
       (rank() OVER (ORDER BY alert_cells DESC))::INT AS alert_rank
FROM (SELECT time_label, {sql.level("volume")} AS grade FROM cells) GROUP BY time_label
"""


def congestion_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of congested 15-minute slots by region, day of week and clock hour."""
    return congestion.build_heatmap(read_cells(spark, data_dir))


CONGESTION_HEATMAP_SQL = f"""
WITH {sql.CELLS}
SELECT nm_region, dayname(date) AS dayofweek, hour // 4 AS clock_hour,
       count(volume) AS measured_cells, count(*) FILTER (volume > 50) AS congested_cells,
       avg((volume > 50)::INT) AS congested_share
FROM cells GROUP BY ALL
"""


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each lane's runs of consecutive congested slots, with their length and severity."""
    return congestion.find_episodes(read_cells(spark, data_dir))


CONGESTION_EPISODES_SQL = f"""
WITH {sql.CELLS}, congested AS (
    SELECT *, {sql.QUARTER_HOUR_INDEX} - row_number() OVER (
        PARTITION BY nm_region, nb_scats_site, nb_detector ORDER BY date, hour
    ) AS run
    FROM cells WHERE volume > 50 AND nb_scats_site IS NOT NULL AND nb_detector IS NOT NULL
)
SELECT nm_region, nb_scats_site, nb_detector,
       min(date) AS start_date, first(time_label ORDER BY date, hour) AS start_label,
       max(date) AS end_date, last(time_label ORDER BY date, hour) AS end_label,
       count(*) AS slot_count, sum(volume)::BIGINT AS total_volume, max(volume) AS peak_volume,
       {sql.level("max(volume)")} AS congestion_level
FROM congested GROUP BY nm_region, nb_scats_site, nb_detector, run
"""


def recurring_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lanes that are congested at the same time of day on most weekdays."""
    return congestion.recurring_bottlenecks(read_cells(spark, data_dir))


RECURRING_BOTTLENECKS_SQL = f"""
WITH {sql.CELLS}
SELECT nm_region, nb_scats_site, nb_detector, time_label, count(volume) AS measured_days,
       count(*) FILTER (volume > 50) AS congested_days, avg(volume) AS mean_volume
FROM cells WHERE isodow(date) <= 5 AND nb_scats_site IS NOT NULL AND nb_detector IS NOT NULL
GROUP BY ALL HAVING measured_days >= 5 AND congested_days * 5 >= measured_days * 4
"""


def approx_congested_detectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and estimate distinct congested lanes per day, month and overall."""
    sketches_df = partition_by_date(
        congestion.build_daily_lane_sketches(read_cells(spark, data_dir))
    )
    return congestion.estimate_congested_lane_counts(
        write_and_read_back(CONGESTED_LANE_SKETCHES, sketches_df)
    )


EXACT_CONGESTED_LANES_SQL = f"""
WITH {sql.CELLS}
SELECT nm_region, period, count(DISTINCT (nb_scats_site, nb_detector)) AS congested_lanes
FROM (SELECT *, unnest([date::VARCHAR, left(date::VARCHAR, 7), 'all']) AS period FROM cells)
WHERE volume > 50 AND nb_scats_site IS NOT NULL AND nb_detector IS NOT NULL
GROUP BY ALL
"""
