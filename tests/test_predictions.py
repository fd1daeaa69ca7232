"""Tests for the predictive models: accuracy on held-out data and absence of data leakage."""

import statistics
from collections import Counter

import numpy as np
import pytest

from slotflow.models import early_warning, faults, forecast, imputation, lane_types
from slotflow.queries import models
from slotflow.queries.models import EVALUATION_START
from slotflow.schema import LANE, LANE_DAY, REGISTER_SCHEMA, SLOT_COLUMNS
from slotflow.sources.datasets import COUNTS, REGISTER
from tests import brute_force, odd_data
from tests.builders import MONDAY, day, add_days, make_df, make_readings_df, tuples

EDGE_CASE_ROWS = odd_data.DATASETS[COUNTS]


def perturb_readings(rows, predicate):
    """Return the rows with valid readings set to a constant where ``predicate(date, slot)`` is true."""

    def perturb_row(row):
        date = brute_force.real_day(row["qt_interval_count"])
        columns = (
            name
            for slot, name in enumerate(SLOT_COLUMNS)
            if date and predicate(date, slot)
        )
        return row | {
            name: 77 for name in columns if row[name] is not None and row[name] >= 0
        }

    return list(map(perturb_row, rows))


def get_hourly_volume(history, date, hour):
    slot_volumes = history.get(date, [None] * 96)[4 * hour : 4 * hour + 4]
    return None if None in slot_volumes else sum(slot_volumes)


def mean_absolute_error(pairs):
    return statistics.fmean(abs(actual - estimate) for actual, estimate in pairs)


def test_forecast_covers_all_recent_lanes_without_leakage(spark):
    forecast_dates = [add_days(EVALUATION_START, offset) for offset in range(7)]
    expected = sorted(
        (*lane, date, hour, get_hourly_volume(history, date, hour))
        for lane, history in brute_force.group_readings_by_lane(EDGE_CASE_ROWS).items()
        if any(
            set(history.get(add_days(date, -7), ())) - {None} for date in forecast_dates
        )
        for date in forecast_dates
        for hour in range(24)
    )
    actual, perturbed = (
        tuples(forecast.backtest(make_readings_df(spark, rows), EVALUATION_START))
        for rows in (
            EDGE_CASE_ROWS,
            perturb_readings(EDGE_CASE_ROWS, lambda date, _: date >= EVALUATION_START),
        )
    )
    assert [row[:-1] for row in actual] == expected
    assert [row[-1] for row in actual] == [row[-1] for row in perturbed]
    assert all(0 <= row[-1] < np.inf for row in actual)


def test_forecast_beats_lane_hourly_mean_baseline(spark, folders):
    hourly_means = {}
    for lane, history in brute_force.load_readings(folders["medium"]).items():
        for hour in range(24):
            training_volumes = (
                get_hourly_volume(history, d, hour)
                for d in history
                if d < EVALUATION_START
            )
            if volumes := [volume for volume in training_volumes if volume is not None]:
                hourly_means[*lane, hour] = statistics.fmean(volumes)
    predictions = models.detector_volume_forecast(spark, folders["medium"]).dropna()
    predictions = [
        row for row in tuples(predictions.drop("date")) if row[:3] in hourly_means
    ]
    model_mae = mean_absolute_error(row[3:] for row in predictions)
    assert model_mae <= 0.8 * mean_absolute_error(
        (row[3], hourly_means[row[:3]]) for row in predictions
    )


def test_early_warning_does_not_use_future_readings(spark):
    cutoff = (EVALUATION_START, 40)
    expected = sorted(
        (*lane, date, slot, volumes[slot + 4] > 50)
        for lane, history in brute_force.group_readings_by_lane(EDGE_CASE_ROWS).items()
        for date, volumes in history.items()
        for slot in range(92)
        if date >= EVALUATION_START and None not in (volumes[slot], volumes[slot + 4])
    )
    actual, perturbed = (
        tuples(
            early_warning.predict_congestion(
                make_readings_df(spark, rows), EVALUATION_START
            )
        )
        for rows in (
            EDGE_CASE_ROWS,
            perturb_readings(EDGE_CASE_ROWS, lambda *date_slot: date_slot > cutoff),
        )
    )
    assert [row[:-1] for row in actual] == expected
    assert all(0 <= row[-1] <= 1 for row in actual)
    changed_slots = [
        before[2:4]
        for before, after in zip(actual, perturbed)
        if before[-1] != after[-1]
    ]
    assert min(changed_slots) == (EVALUATION_START, 41)


def test_early_warning_works_without_history(spark):
    readings_df = make_readings_df(spark, [day(5), day(120, detector=2)])
    predictions_df = early_warning.predict_congestion(readings_df, start=MONDAY).filter(
        "hour >= 8"
    )
    assert all(
        (row.probability > 0.5) == row.congested_later
        for row in predictions_df.collect()
    )


@pytest.mark.parametrize("data", ["small", "medium"])
def test_early_warning_beats_persistence_baseline(spark, folders, data):
    lanes = brute_force.load_readings(folders[data])
    rows = models.congestion_next_hour_model(spark, folders[data]).collect()
    model_error = sum((row.probability - row.congested_later) ** 2 for row in rows)
    baseline_error = sum(
        (lanes[row[:2]][row.date][row.hour] > 50) != row.congested_later for row in rows
    )
    assert model_error <= 0.7 * baseline_error


def test_imputation_fills_all_gaps_without_leaking_masked_readings(spark):
    def is_masked(date, slot):
        return (slot + date.day) % 48 == 0

    expected = sorted(
        (*lane, date, slot, volume)
        for lane, history in brute_force.group_readings_by_lane(EDGE_CASE_ROWS).items()
        for date, volumes in history.items()
        for slot, volume in enumerate(volumes)
        if set(volumes) != {None} and (volume is None or is_masked(date, slot))
    )
    actual, perturbed = (
        tuples(imputation.impute(make_readings_df(spark, rows), hide_one_in=48))
        for rows in (EDGE_CASE_ROWS, perturb_readings(EDGE_CASE_ROWS, is_masked))
    )
    assert [row[:-1] for row in actual] == expected
    assert [row[-1] for row in actual] == [row[-1] for row in perturbed]
    assert all(0 <= row[-1] < np.inf for row in actual)


@pytest.mark.parametrize("data", ["small", "medium"])
def test_imputation_beats_lane_slot_mean_baseline(spark, folders, data):
    lanes = brute_force.load_readings(folders[data])

    def compute_slot_mean(row):
        unmasked_days = (
            volumes
            for date, volumes in lanes[row[:2]].items()
            if (row.hour + date.day) % 48
        )
        return statistics.fmean(
            [v[row.hour] for v in unmasked_days if v[row.hour] is not None] or [0]
        )

    rows = models.missing_volume_imputation(spark, folders[data]).dropna().collect()
    model_mae = mean_absolute_error(
        (row.actual_volume, row.estimated_volume) for row in rows
    )
    assert model_mae <= 0.85 * mean_absolute_error(
        (row.actual_volume, compute_slot_mean(row)) for row in rows
    )


def test_lane_type_inference_beats_majority_class_on_held_out_sites(spark, folders):
    labelled_rows = (
        models.lane_type_inference(spark, folders["medium"]).dropna().collect()
    )
    [(majority_class, _)] = Counter(
        row.known_type for row in labelled_rows if not row.held_out
    ).most_common(1)
    held_out = [row for row in labelled_rows if row.held_out]
    model_accuracy = statistics.fmean(
        row.predicted_type == row.known_type for row in held_out
    )
    assert (
        model_accuracy
        >= statistics.fmean(row.known_type == majority_class for row in held_out) + 0.1
    )


def test_lane_type_inference_ignores_held_out_site_records(spark):
    def predict_lane_types(records):
        register_df = make_df(spark, records, REGISTER_SCHEMA)
        predictions_df = lane_types.infer_lane_types(
            make_readings_df(spark, EDGE_CASE_ROWS), register_df
        )
        return tuples(predictions_df, *LANE, "predicted_type")

    records = odd_data.DATASETS[REGISTER]
    actual = predict_lane_types(records)
    lanes = brute_force.group_readings_by_lane(EDGE_CASE_ROWS)
    active_lanes = sorted(
        lane for lane, history in lanes.items() if any(map(any, history.values()))
    )
    assert [row[:2] for row in actual] == active_lanes
    assert {row[2] for row in actual} <= {"through", "cycle", "turn"}
    assert actual == predict_lane_types(
        [record for record in records if record["nb_scats_site"] % 5]
    )
    assert {row[2] for row in predict_lane_types([])} == {None}


def test_faults_score_above_holidays_and_ordinary_days(spark):
    rng = np.random.default_rng(5)
    dates = [add_days(MONDAY, n) for n in range(19) if n % 7 < 5]
    holiday = dates[-1]
    counts = {
        (detector, date): odd_data.generate_daily_counts(
            rng, 30 if date == holiday else 100, 40
        )
        for detector in (1, 2, 3, 4)
        for date in dates
    }
    fault_injectors = {
        "unusable": lambda volumes: [-1] * 60 + volumes[60:],
        "frozen": lambda volumes: volumes[:30] + [42] * 20 + volumes[50:],
        "dead": lambda volumes: [0] * 96,
        "spiking": lambda volumes: [4000, 4100, *volumes[2:]],
        "off_level": lambda volumes: [count * 3 for count in volumes],
    }
    expected = {}
    for (symptom, inject_fault), date in zip(fault_injectors.items(), dates):
        counts[1, date], expected[1, date] = inject_fault(counts[1, date]), symptom
    counts[3, dates[8]], counts[5, dates[9]] = counts[2, dates[8]], [0] * 96
    expected |= {
        (2, dates[8]): "copied",
        (3, dates[8]): "copied",
        (5, dates[9]): "never_counts",
    }

    rows = [
        day(volumes, date, detector=detector)
        for (detector, date), volumes in counts.items()
    ]
    scores_df = faults.compute_fault_scores(make_readings_df(spark, rows))
    flagged_rows = tuples(
        scores_df.filter("fault_score > 0.2"), "nb_detector", "date", "main_symptom"
    )
    assert {row[:2]: row[2] for row in flagged_rows} == expected


def test_each_edge_case_lane_day_gets_one_fault_score(spark, folders):
    scores = tuples(
        models.faulty_day_scores(spark, folders["odd"]), *LANE_DAY, "fault_score"
    )
    lanes = brute_force.group_readings_by_lane(EDGE_CASE_ROWS)
    assert [row[:3] for row in scores] == sorted(
        (*lane, d) for lane in lanes for d in lanes[lane]
    )
    assert all(0 <= row[3] <= 1 for row in scores)
