"""Predict the probability that a lane will be congested one hour ahead.

The model is a logistic regression on three volumes: the current reading, the typical volume an hour
later, and that typical volume scaled by the last two hours' traffic. Features are quantized to a
coarse grid, so one pass aggregates any number of examples into a small weighted training set.
"""

import datetime
import math
from functools import partial

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, lit

from slotflow.functions.congestion import DEFAULT_THRESHOLDS, Thresholds
from slotflow.functions.dates import floor_divide
from slotflow.models.typical import (
    nearby_ratios,
    network_week,
    expected_on_dates,
    typical_week,
)
from slotflow.operators.matrices import Columns, LaneDays, map_lanes
from slotflow.schema import DATE, LANE_DAY, SLOT, SLOTS_PER_HOUR
from slotflow.sources.scratch import materialize

_LAG_WEIGHTS = {-lag: 0.8**lag for lag in range(2 * SLOTS_PER_HOUR)}

# Each feature is a volume's margin over the threshold, on a square-root scale to stabilize variance.
# Margins are clipped to +/- this value. The grid shape gives the bins: projected, typical, current.
_MAX_MARGIN = 5
_GRID_SHAPE = (201, 41, 21)

# Fallback until the history contains both classes: assume little changes within the hour.
_DEFAULT_COEFFICIENTS = (0.0, 0.0, 2.0)


def _quantize_to_grid(volumes: list[np.ndarray], thresholds: Thresholds) -> np.ndarray:
    margins = np.sqrt(volumes) - math.sqrt(thresholds.low + 0.5)
    normalized = np.clip(margins / _MAX_MARGIN + 1, 0, 2) / 2
    bins = np.rint(normalized * (np.array(_GRID_SHAPE)[:, None] - 1)).astype(int)
    return np.ravel_multi_index(bins, _GRID_SHAPE)


def _decode_grid_features(grid_index: Column) -> list[Column]:
    """Decode a flat grid index into its three margin features."""
    strides = (math.prod(_GRID_SHAPE[axis + 1 :]) for axis in range(len(_GRID_SHAPE)))
    bins = (
        floor_divide(grid_index, stride) % size
        for stride, size in zip(strides, _GRID_SHAPE)
    )
    return [
        (2 * index / (size - 1) - 1) * _MAX_MARGIN
        for index, size in zip(bins, _GRID_SHAPE)
    ]


def _build_examples(
    days: LaneDays, week_profile: np.ndarray, thresholds: Thresholds
) -> Columns:
    volumes = days.volumes
    typical = expected_on_dates(week_profile, days)
    day, slot = np.nonzero(
        np.isfinite(volumes[:, :-SLOTS_PER_HOUR] + volumes[:, SLOTS_PER_HOUR:])
    )
    typical_next_hour = typical[day, slot + SLOTS_PER_HOUR]
    projected = (
        typical_next_hour * nearby_ratios(volumes, typical, _LAG_WEIGHTS)[day, slot]
    )
    return {
        DATE: days.dates[day],
        SLOT: slot,
        "congested_later": volumes[day, slot + SLOTS_PER_HOUR] > thresholds.low,
        "point": _quantize_to_grid(
            [projected, typical_next_hour, volumes[day, slot]], thresholds
        ),
    }


def _tally(network: np.ndarray, thresholds: Thresholds, lane: LaneDays) -> Columns:
    """Count a lane's examples by grid point and label."""
    examples = _build_examples(lane, typical_week(lane, network), thresholds)
    keys = examples["point"] * 2 + examples["congested_later"]
    keys, counts = np.unique(keys, return_counts=True)
    return {"point": keys // 2, "label": keys % 2, "examples": counts}


def _fit(counts_by_lane: DataFrame) -> tuple[float, tuple[float, ...]]:
    """Fit the logistic regression and return its intercept and coefficients."""
    counts = counts_by_lane.groupBy("label", "point").agg(
        F.sum("examples").alias("examples")
    )
    # The grid bounds this to 2 * 201 * 41 * 21 rows. A fixed order makes the fit deterministic.
    grid = materialize(counts.repartition(1).sortWithinPartitions("label", "point"))
    if not grid.agg(F.min("label") < F.max("label")).first()[0]:
        return 0.0, _DEFAULT_COEFFICIENTS
    training = grid.withColumn(
        "features", array_to_vector(array(*_decode_grid_features(col("point"))))
    )
    regression = LogisticRegression(
        weightCol="examples", regParam=1e-5, maxIter=40, tol=1e-5
    )
    model = regression.fit(training)
    return model.intercept, tuple(model.coefficients.toArray().tolist())


def predict_congestion(
    readings: DataFrame,
    start: datetime.date,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Train on dates before `start` and predict a ``probability`` for each example from then on.

    An example is a reading whose lane has another one an hour later on the same date. That later
    reading provides the ``congested_later`` label and does not leak into the prediction.
    """
    readings = materialize(readings)
    history = readings.filter(col(DATE) < start)
    network = network_week(history)
    count_examples = partial(_tally, network, thresholds)
    intercept, weights = _fit(
        map_lanes(history, count_examples, "point int, label int, examples bigint")
    )

    def build_scoring_examples(lane: LaneDays) -> Columns:
        is_training = lane.dates < np.datetime64(start)
        week_profile = typical_week(lane.only(is_training), network)
        return _build_examples(lane.only(~is_training), week_profile, thresholds)

    schema = f"{DATE} date, {SLOT} int, congested_later boolean, point int"
    terms = (
        feature * weight
        for feature, weight in zip(_decode_grid_features(col("point")), weights)
    )
    probability = 1 / (1 + exp(-sum(terms, lit(intercept))))
    return map_lanes(readings, build_scoring_examples, schema).select(
        *LANE_DAY, SLOT, "congested_later", probability.alias("probability")
    )
