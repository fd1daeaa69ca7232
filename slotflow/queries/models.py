"""Lane modelling queries: baselines, daily profiles, forecasts and fault detection."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from slotflow.models import (
    baselines,
    early_warning,
    faults,
    forecast,
    imputation,
    lane_types,
    levels,
    neighbours,
    profiles,
)
from slotflow.queries import sql_terms as sql
from slotflow.queries.inputs import read_valid_readings, write_and_read_back
from slotflow.sources.datasets import MAINTENANCE_LOG, REGISTER
from slotflow.sources.scratch import materialize
from slotflow.tables import PROFILE_CENTRES

# The predictive queries train on earlier dates and are evaluated from this date onward.
EVALUATION_START = datetime.date(2025, 1, 25)


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find slots whose volume is an outlier for their lane and time of day."""
    return baselines.detect_anomalies(read_valid_readings(spark, data_dir))


VOLUME_ANOMALIES_SQL = f"""
WITH {sql.READINGS}, centred AS (
    SELECT *, median(volume::DOUBLE) OVER slot AS median_volume
    FROM readings WINDOW slot AS (PARTITION BY nb_scats_site, nb_detector, hour, isodow(date) <= 5)
    QUALIFY count(*) OVER slot >= 5
)
SELECT *, median(abs(volume - median_volume)) OVER slot AS median_deviation,
       (volume - median_volume) / greatest(median_deviation, 2) AS score
FROM centred WINDOW slot AS (PARTITION BY nb_scats_site, nb_detector, hour, isodow(date) <= 5)
QUALIFY abs(score) > 6
"""


def clipped_hour_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lane's baseline volume and spread by clock hour, excluding outliers."""
    return baselines.compute_clipped_baselines(read_valid_readings(spark, data_dir))


def adjusted_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lane's average daily traffic, adjusted for the dates on which it reported."""
    return levels.adjusted_daily_means(read_valid_readings(spark, data_dir))


def detector_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each lane's history at sustained shifts in its traffic level."""
    return levels.detect_level_segments(read_valid_readings(spark, data_dir))


def similar_detector_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each detector to five with similar profiles at other sites, as outage fallbacks."""
    return neighbours.find_similar_lanes(
        profiles.build_hourly_profiles(read_valid_readings(spark, data_dir))
    )


def detector_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and write five daily profile centroids, then assign each lane to the nearest."""
    profiles_df = materialize(
        profiles.build_hourly_profiles(read_valid_readings(spark, data_dir))
    )
    return profiles.assign_clusters(
        profiles_df,
        write_and_read_back(PROFILE_CENTRES, profiles.fit_centroids(profiles_df)),
    )


def daily_profile_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top three principal components of the detector-day slot profiles."""
    return profiles.principal_components(read_valid_readings(spark, data_dir))


def detector_volume_forecast(
    spark: SparkSession, data_dir: str, start: datetime.date = EVALUATION_START
) -> DataFrame:
    """Return each lane's forecast and actual hourly volumes for the week from `start`."""
    return forecast.backtest(read_valid_readings(spark, data_dir), start)


def congestion_next_hour_model(
    spark: SparkSession, data_dir: str, start: datetime.date = EVALUATION_START
) -> DataFrame:
    """Predict the probability of congestion one hour ahead for each reading from `start` on."""
    return early_warning.predict_congestion(read_valid_readings(spark, data_dir), start)


def lane_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each detector's lane type from its counts and return it with the registered type."""
    register_df = REGISTER.read(spark, data_dir)
    return lane_types.infer_lane_types(
        read_valid_readings(spark, data_dir), register_df
    )


def missing_volume_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing counts, plus a holdout sample of known counts for evaluation."""
    return imputation.impute(read_valid_readings(spark, data_dir), hide_one_in=48)


def faulty_day_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each detector-day by the likelihood of a detector fault rather than unusual traffic."""
    return faults.compute_fault_scores(read_valid_readings(spark, data_dir))


def fault_visit_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the logged faults detected and the visits required at each fault score cutoff."""
    maintenance_df = MAINTENANCE_LOG.read(spark, data_dir)
    return faults.evaluate_cutoffs(faulty_day_scores(spark, data_dir), maintenance_df)
