"""Distinguish detector faults from unusual traffic, to prioritize maintenance visits.

Holidays and incidents affect all lanes of a site together and still look like traffic. A failing
detector shows symptoms that traffic cannot cause, or is alone in deviating from its typical level.
"""

import math
from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    col,
    count,
    count_if,
    element_at,
    explode,
    greatest,
    least,
    lit,
    log,
    max_by,
    try_divide,
    when,
)

from slotflow.models.typical import (
    expected_where_observed,
    expected_on_dates,
    smoothed_ratio,
    typical_week,
)
from slotflow.operators.matrices import Columns, LaneDays, map_lanes
from slotflow.operators.relational import evaluate_once
from slotflow.schema import DATE, LANE, LANE_DAY, SITE, SLOTS_PER_DAY
from slotflow.sources.scratch import materialize

# Probability of a detector fault given each symptom at full severity.
SYMPTOM_WEIGHTS = {
    "unusable": 0.99,
    "frozen": 0.98,
    "dead": 0.97,
    "spiking": 0.9,
    "copied": 0.7,
    "never_counts": 0.6,
    "off_level": 0.5,
}

# No lane carries more vehicles than this in 15 minutes, so a higher count is a fault symptom.
LANE_CAPACITY = 600

# At or above this volume, this many consecutive zeros or repeated counts rarely occur by chance.
_BUSY_VOLUME_THRESHOLD = 8
_SIGNIFICANCE_THRESHOLD = 5

# A symptom reaches full severity after this many slots (three hours).
_SUSTAINED_RUN_SLOTS = 12

# A day's fingerprint is the dot product of its readings and these odd numbers, with 64-bit overflow.
_FINGERPRINT_FACTORS = np.random.default_rng(0).integers(2**63, size=SLOTS_PER_DAY) | 1

_EVIDENCE_SCHEMA = (
    f"{DATE} date, observed double, expected double, unusable_slots int, frozen_slots int, "
    "dead_slots int, spike_slots int, fingerprint bigint"
)


def _scale_to_unit_interval(value: Column, lower: float, upper: float) -> Column:
    return least(greatest((value - lower) / (upper - lower), lit(0.0)), lit(1.0))


def _count_slots_in_runs(mask: np.ndarray) -> np.ndarray:
    """Count each day's flagged slots that fall in runs of at least `_SIGNIFICANCE_THRESHOLD`."""
    starts = sliding_window_view(mask, _SIGNIFICANCE_THRESHOLD, axis=1).all(axis=2)
    padded = np.pad(starts, [(0, 0), (_SIGNIFICANCE_THRESHOLD - 1,) * 2])
    return (
        sliding_window_view(padded, _SIGNIFICANCE_THRESHOLD, axis=1)
        .any(axis=2)
        .sum(axis=1)
    )


def _compute_daily_evidence(lane: LaneDays) -> Columns:
    volumes = lane.volumes
    typical = expected_on_dates(
        typical_week(lane.only((volumes > 0).any(axis=1))), lane
    )
    is_busy = np.fmax(volumes, typical) >= _BUSY_VOLUME_THRESHOLD
    is_unchanged = (np.diff(volumes, axis=1) == 0) & (volumes[:, 1:] > 0)
    return {
        DATE: lane.dates,
        "observed": np.nansum(volumes, axis=1),
        "expected": expected_where_observed(volumes, typical).sum(axis=1),
        "unusable_slots": np.isnan(volumes).sum(axis=1),
        "frozen_slots": _count_slots_in_runs(is_unchanged & is_busy[:, 1:]),
        "dead_slots": _count_slots_in_runs((volumes == 0) & is_busy),
        "spike_slots": (volumes > LANE_CAPACITY).sum(axis=1),
        "fingerprint": np.nan_to_num(volumes, nan=-1).astype(np.int64)
        @ _FINGERPRINT_FACTORS,
    }


def compute_fault_scores(readings: DataFrame) -> DataFrame:
    """Compute a ``fault_score`` from 0 to 1 per lane and date, with the supporting evidence.

    The symptoms are slots that are *unusable* (fault codes or missing), *frozen* on one count,
    *dead* at 0 when the lane is usually busy, or *spiking* beyond a lane's capacity; a day
    *copied* from another lane of the site; a lane that *never counts* anything; and a day that is
    *off level*. The last uses ``level_ratio``: the lane's observed-to-expected volume ratio divided
    by that of the site's other lanes. The score is the probability that at least one symptom
    indicates a fault (noisy-OR), and ``main_symptom`` is the largest contributor.
    """
    evidence = materialize(
        map_lanes(readings, _compute_daily_evidence, _EVIDENCE_SCHEMA)
    )

    is_healthy = col("frozen_slots") + col("dead_slots") + col("spike_slots") == 0
    lane_totals = {
        name: when(is_healthy, col(name)).otherwise(0)
        for name in ("observed", "expected")
    }
    site_totals = evidence.groupBy(SITE, DATE).agg(
        *(F.sum(lane_totals[name]).alias(f"site_{name}") for name in lane_totals)
    )
    peer_ratio = smoothed_ratio(
        *(col(f"site_{name}") - lane_totals[name] for name in lane_totals)
    )
    level_ratio = smoothed_ratio(col("observed"), col("expected")) / peer_ratio

    duplicates = (
        evidence.filter(col("observed") >= SLOTS_PER_DAY)
        .groupBy(SITE, DATE, "fingerprint")
        .agg((count("*") > 1).alias("copied"))
        .filter("copied")
    )
    enriched = (
        evidence.join(site_totals, [SITE, DATE])
        .join(duplicates, [SITE, DATE, "fingerprint"], "left")
        .withColumn("copied", col("copied").isNotNull())
        .withColumn("level_ratio", level_ratio)
    )

    is_always_zero = (col("observed") == 0) & (col("expected") == 0)
    never_counts = is_always_zero & (col("unusable_slots") < SLOTS_PER_DAY / 2)
    severities = {
        "unusable": _scale_to_unit_interval(
            col("unusable_slots"), 0, SLOTS_PER_DAY / 2
        ),
        "frozen": _scale_to_unit_interval(
            col("frozen_slots"), _SIGNIFICANCE_THRESHOLD - 1, _SUSTAINED_RUN_SLOTS
        ),
        "dead": _scale_to_unit_interval(col("dead_slots"), 0, _SUSTAINED_RUN_SLOTS),
        "spiking": _scale_to_unit_interval(col("spike_slots"), 0, 2),
        "copied": col("copied").cast("double"),
        "never_counts": never_counts.cast("double"),
        "off_level": _scale_to_unit_interval(
            F.abs(log("level_ratio")), math.log(1.3), math.log(4)
        ),
    }
    fault_probs = array(
        *(severities[name] * weight for name, weight in SYMPTOM_WEIGHTS.items())
    )
    no_fault_prob = aggregate("chances", lit(1.0), lambda acc, prob: acc * (1 - prob))
    max_position = array_position("chances", array_max("chances")).cast("int")
    symptom = element_at(lit(list(SYMPTOM_WEIGHTS)), max_position)
    return evaluate_once(enriched, chances=fault_probs).select(
        *LANE_DAY,
        F.round(1 - no_fault_prob, 6).alias("fault_score"),
        when(array_max("chances") > 0, symptom).alias("main_symptom"),
        "unusable_slots",
        "frozen_slots",
        "dead_slots",
        "spike_slots",
        "copied",
        F.round("level_ratio", 4).alias("level_ratio"),
    )


def evaluate_cutoffs(
    scores: DataFrame,
    maintenance_log: DataFrame,
    cutoffs: Sequence[float] = (0.1, 0.3, 0.5, 0.7, 0.9),
) -> DataFrame:
    """Compute precision and recall at each score ``cutoff`` against the maintenance log.

    Only scored days with a label are evaluated, using the latest label entered. A day without an
    entry is treated as unknown, not healthy. ``precision`` is the fraction of flagged days that
    were faulty, and ``recall`` is the fraction of faulty days that were flagged.
    """
    labels = (
        maintenance_log.filter(col("faulty").isNotNull())
        .groupBy(*LANE, col("count_date").alias(DATE))
        .agg(max_by("faulty", "entry_id").alias("faulty"))
    )
    is_flagged = col("fault_score") >= col("cutoff")
    true_positives = count_if(is_flagged & col("faulty"))
    return (
        scores.join(labels, list(LANE_DAY))
        .select("fault_score", "faulty", explode(lit(list(cutoffs))).alias("cutoff"))
        .groupBy("cutoff")
        .agg(
            count("*").alias("judged_days"),
            count_if(is_flagged).alias("flagged_days"),
            true_positives.alias("confirmed_days"),
            try_divide(true_positives, count_if(is_flagged)).alias("precision"),
            try_divide(true_positives, count_if("faulty")).alias("recall"),
        )
    )
