"""Infer a detector's lane type from its counts when the type is missing from the register."""

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, count, get, lit

from slotflow.models.typical import typical_week
from slotflow.operators.matrices import Columns, LaneDays, map_lanes
from slotflow.operators.register import get_current_records
from slotflow.schema import DETECTOR, LANE, SITE
from slotflow.sources.scratch import materialize

_SLOTS_PER_PERIOD = 8
_TRAINING_ROWS_PER_TASK = 100_000


def _extract_lane_features(lane: LaneDays) -> Columns:
    """Extract log weekday volume, weekend-to-weekday ratio, and weekday share per two-hour period."""
    active_days = lane.only((lane.volumes > 0).any(axis=1))
    if not len(active_days.dates):
        return {"traits": []}
    weekday, weekend = typical_week(active_days)
    weekday_total = weekday.sum() + 1
    shares = weekday.reshape(-1, _SLOTS_PER_PERIOD).sum(axis=1) / weekday_total
    return {"traits": [[np.log(weekday_total), weekend.sum() / weekday_total, *shares]]}


def _build_feature_vectors(readings: DataFrame) -> DataFrame:
    features = array_to_vector(array_append("traits", col(DETECTOR).cast("double")))
    lanes = map_lanes(readings, _extract_lane_features, "traits array<double>")
    return lanes.select(*LANE, features.alias("features"))


def infer_lane_types(
    readings: DataFrame, records: DataFrame, holdout_one_in: int = 5
) -> DataFrame:
    """Return the ``predicted_type`` and ``known_type`` of every lane with a nonzero count.

    A random forest is trained on the register and is robust to its label noise. Sites whose
    number is divisible by `holdout_one_in` are ``held_out`` of training for evaluation.
    """
    known_types = get_current_records(records).select(
        *LANE, col("lane_type").alias("known_type")
    )
    lanes = materialize(
        _build_feature_vectors(readings)
        .join(known_types, list(LANE), "left")
        .withColumn("held_out", col(SITE) % holdout_one_in == 0)
    )
    training = lanes.filter(~col("held_out") & col("known_type").isNotNull())
    row_count, min_type, max_type = training.agg(
        count("*"), F.min("known_type"), F.max("known_type")
    ).first()

    predicted = lit(min_type).cast("string")
    if min_type != max_type:
        # The forest samples by partition and row position, so both must be deterministic.
        num_partitions = row_count // _TRAINING_ROWS_PER_TASK + 1
        training = training.repartition(num_partitions, *LANE).sortWithinPartitions(
            *LANE
        )
        indexer = StringIndexer(inputCol="known_type", outputCol="label")
        forest = RandomForestClassifier(
            numTrees=60, maxDepth=6, minInstancesPerNode=2, seed=0
        )
        model = Pipeline(stages=[indexer, forest]).fit(training)
        lanes = model.transform(lanes)
        predicted = get(lit(model.stages[0].labels), col("prediction").cast("int"))
    return lanes.select(
        *LANE, "known_type", "held_out", predicted.alias("predicted_type")
    )
