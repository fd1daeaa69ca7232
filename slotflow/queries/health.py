"""Data quality and detector health queries."""

from pyspark.sql import DataFrame, SparkSession

from slotflow.operators import correlation, feed, health, quality
from slotflow.operators.cleaning import filter_valid_dates
from slotflow.plans import checks
from slotflow.queries import sql_terms as sql
from slotflow.queries.inputs import read_valid_readings, read_dated_counts
from slotflow.sources.datasets import COUNTS, FEED, RELOADS
from slotflow.sources.warehouse import Warehouse


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the number of raw rows that fail each data quality check."""
    return checks.report_quality(Warehouse.scratch(spark), COUNTS.read(spark, data_dir))


QUALITY_REPORT_SQL = f"""
WITH raw AS (
    SELECT *, {sql.parse_date("qt_interval_count")} AS date, {sql.SLOT_LIST} AS counts,
           count(*) OVER (PARTITION BY date, nb_scats_site, nb_detector) AS copies,
           count(DISTINCT nm_region) OVER (PARTITION BY nb_scats_site) AS regions
    FROM detector_counts
), failing AS (
    SELECT count(*) AS row_count,
           count(*) FILTER (nb_scats_site IS NULL) AS null_site,
           count(*) FILTER (nb_detector IS NULL) AS null_detector,
           count(*) FILTER (nm_region IS NULL) AS null_region,
           count(*) FILTER (date IS NULL) AS bad_date,
           count(*) FILTER (list_min(counts) < 0) AS negative_count,
           count(*) FILTER (list_count(counts) < 96) AS missing_count,
           count(*) FILTER (date IS NOT NULL AND copies > 1) AS repeated_key,
           count(*) FILTER (nb_scats_site IS NOT NULL AND regions > 1) AS ambiguous_region
    FROM raw
)
SELECT check_name, failing_rows, row_count, failing_rows = 0 AS passed
FROM (UNPIVOT failing ON COLUMNS(* EXCLUDE row_count) INTO NAME check_name VALUE failing_rows)
"""


def repeated_detector_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate detector-days, which inflate the reported volumes."""
    return quality.find_duplicate_days(read_dated_counts(spark, data_dir))


REPEATED_DETECTOR_DAYS_SQL = f"""
WITH {sql.FACTS}, repeated AS (
    SELECT nb_scats_site, nb_detector, date, count(*) AS row_count,
           count(DISTINCT (nm_region, counts)) AS version_count
    FROM dated GROUP BY ALL HAVING row_count > 1
), slots AS (
    SELECT nb_scats_site, nb_detector, date, hour,
           sum(coalesce(volume, 0)) AS total, max(coalesce(volume, 0)) AS once
    FROM facts GROUP BY ALL
)
SELECT r.*, sum(total)::BIGINT AS total_volume, sum(total - once)::BIGINT AS excess_volume
FROM repeated r
JOIN slots s ON r.date = s.date AND r.nb_scats_site IS NOT DISTINCT FROM s.nb_scats_site
    AND r.nb_detector IS NOT DISTINCT FROM s.nb_detector
GROUP BY ALL
"""


def reload_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detector-days that the pending reloads would add, remove or change."""
    reloads_df = filter_valid_dates(RELOADS.read(spark, data_dir))
    return quality.diff_reloads(read_dated_counts(spark, data_dir), reloads_df)


RELOAD_CHANGE_AUDIT_SQL = f"""
WITH {sql.DATED}, {sql.LATEST_RELOADS}, sides AS (
    SELECT true AS is_new, * FROM winning
    UNION ALL BY NAME
    SELECT false AS is_new, * FROM dated WHERE date IN (SELECT date FROM winning)
), slots AS (
    SELECT date, nb_scats_site, nb_detector, hour,
           bool_and(is_new) AS added, bool_and(NOT is_new) AS removed,
           sum({sql.clamp_volume("sent")}) FILTER (NOT is_new) AS was,
           sum({sql.clamp_volume("sent")}) FILTER (is_new) AS becomes
    FROM (SELECT *, unnest(range(96)) AS hour, unnest(counts) AS sent FROM sides) GROUP BY ALL
)
SELECT date, nb_scats_site, nb_detector,
       CASE WHEN added THEN 'added' WHEN removed THEN 'removed' ELSE 'changed' END AS change_type,
       CASE WHEN NOT (added OR removed)
           THEN count(*) FILTER (was IS DISTINCT FROM becomes) END::INT AS changed_slots,
       sum(was)::BIGINT AS old_volume, sum(becomes)::BIGINT AS new_volume
FROM slots GROUP BY date, nb_scats_site, nb_detector, added, removed
HAVING changed_slots IS DISTINCT FROM 0
"""


def detector_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, faulty and missing slots per detector and month."""
    return health.compute_monthly_completeness(read_dated_counts(spark, data_dir))


DETECTOR_COMPLETENESS_SQL = f"""
WITH {sql.FACTS}, slots AS (
    SELECT nb_scats_site, nb_detector, date, hour, max(sent) AS best
    FROM facts WHERE nb_scats_site IS NOT NULL AND nb_detector IS NOT NULL GROUP BY ALL
), days AS (
    SELECT nb_scats_site, nb_detector, date, count(*) FILTER (best >= 0) AS good,
           count(*) FILTER (best < 0) AS faulty, count(*) FILTER (best IS NULL) AS missing,
           count(*) FILTER (best = 0) AS zeros
    FROM slots GROUP BY ALL
)
SELECT nb_scats_site, nb_detector, {sql.YEAR_MONTH}, count(*) AS reported_days,
       sum(good)::BIGINT AS good_slots, sum(faulty)::BIGINT AS fault_slots,
       sum(missing)::BIGINT AS missing_slots, count(*) FILTER (good = 96) AS complete_days,
       count(*) FILTER (zeros = 96) AS zero_days,
       sum(good) / (96 * max(day(last_day(date)))) AS availability
FROM days GROUP BY ALL
"""


def detector_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which a detector has no valid readings."""
    return health.find_outages(read_dated_counts(spark, data_dir))


DETECTOR_OUTAGES_SQL = f"""
WITH {sql.READINGS}, up AS (
    SELECT DISTINCT nb_scats_site, nb_detector, date FROM readings
), gaps AS (
    SELECT nb_scats_site, nb_detector,
           lag(date) OVER (PARTITION BY nb_scats_site, nb_detector ORDER BY date) + 1 AS first_date,
           date - 1 AS last_date
    FROM up QUALIFY first_date <= last_date
)
SELECT *, (last_date - first_date + 1)::INT AS day_count,
       (SELECT count(DISTINCT date) FROM up
        WHERE up.nb_scats_site = gaps.nb_scats_site AND date BETWEEN first_date AND last_date)
           AS site_up_days
FROM gaps
"""


def stuck_detector_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs in which a detector reported the same nonzero count for two hours or more."""
    return health.find_stuck_runs(read_valid_readings(spark, data_dir))


STUCK_DETECTOR_RUNS_SQL = f"""
WITH {sql.READINGS}, numbered AS (
    SELECT *, {sql.QUARTER_HOUR_INDEX} - row_number() OVER (
        PARTITION BY nb_scats_site, nb_detector, volume ORDER BY date, hour
    ) AS run
    FROM readings WHERE volume > 0
)
SELECT nb_scats_site, nb_detector, min(date) AS start_date,
       first({sql.slot_label("hour")} ORDER BY date, hour) AS start_label, count(*) AS slot_count, volume
FROM numbered GROUP BY nb_scats_site, nb_detector, volume, run HAVING slot_count >= 8
"""


def short_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return linearly interpolated counts for gaps of up to an hour."""
    return health.interpolate_short_gaps(read_valid_readings(spark, data_dir))


SHORT_GAP_FILL_SQL = f"""
WITH {sql.READINGS}, gaps AS (
    SELECT *, {sql.QUARTER_HOUR_INDEX} AS quarter, lead({sql.QUARTER_HOUR_INDEX}) OVER lane - quarter - 1 AS gap,
           lead(volume) OVER lane AS following
    FROM readings WINDOW lane AS (PARTITION BY nb_scats_site, nb_detector ORDER BY date, hour)
    QUALIFY gap BETWEEN 1 AND 4
)
SELECT nb_scats_site, nb_detector, DATE '0001-01-01' + ((quarter + k) // 96)::INT AS date,
       ((quarter + k) % 96)::INT AS hour, gap::INT AS gap_slots,
       volume + (following::DOUBLE - volume) * k / (gap + 1) AS filled_volume
FROM (SELECT *, unnest(range(1, gap + 1)) AS k FROM gaps)
"""


def lane_pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise lane correlations within each site to find detectors on the same loop."""
    return correlation.compute_lane_correlations(read_valid_readings(spark, data_dir))


# Subtracting each lane's minimum preserves correlations and avoids precision loss on large counts.
LANE_PAIR_CORRELATION_SQL = f"""
WITH {sql.READINGS}, lanes AS (
    SELECT *, volume - min(volume) OVER (PARTITION BY nb_scats_site, nb_detector) AS shifted
    FROM readings
)
SELECT nb_scats_site, a.nb_detector AS detector_a, b.nb_detector AS detector_b,
       count(*) AS shared_slots,
       count(*) FILTER (a.volume = b.volume AND a.volume > 0) AS equal_slots,
       CASE WHEN min(a.volume) < max(a.volume) AND min(b.volume) < max(b.volume)
           THEN corr(a.shifted, b.shifted) END AS correlation
FROM lanes a JOIN lanes b USING (nb_scats_site, date, hour)
WHERE a.nb_detector < b.nb_detector GROUP BY ALL HAVING shared_slots >= 96
"""


def live_daily_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the real-time feed with the daily files, per detector and date."""
    return feed.reconcile_with_daily(
        FEED.read(spark, data_dir), read_dated_counts(spark, data_dir)
    )


LIVE_DAILY_RECONCILIATION_SQL = f"""
WITH {sql.READINGS}, {sql.LATEST_MESSAGES}, slots AS (
    SELECT *, unnest(range(96)) AS hour
    FROM (SELECT DISTINCT nb_scats_site, nb_detector, date FROM newest)
)
SELECT nb_scats_site, nb_detector, date,
       count(*) FILTER (l.volume = r.volume) AS equal_slots,
       count(*) FILTER (l.volume <> r.volume) AS differing_slots,
       count(l.volume) FILTER (r.volume IS NULL) AS live_only_slots,
       count(r.volume) FILTER (l.volume IS NULL) AS daily_only_slots,
       coalesce(sum(abs(l.volume - r.volume)), 0)::BIGINT AS absolute_difference
FROM slots
LEFT JOIN (SELECT * FROM newest WHERE volume >= 0) l USING (nb_scats_site, nb_detector, date, hour)
LEFT JOIN readings r USING (nb_scats_site, nb_detector, date, hour)
GROUP BY ALL
"""
