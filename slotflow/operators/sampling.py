"""Stratified, weighted sampling of detector-days for low-latency dashboards."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    row_number,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from slotflow.functions.dates import floor_divide
from slotflow.functions.slots import total_volume_or_zero
from slotflow.operators.relational import join_null_safe
from slotflow.schema import LANE_DAY, REGION, REGION_LANE_DAY
from slotflow.sources.scratch import materialize

# The leading bits of the sampling hash split each region into 2**14 buckets (``band``).
_BAND_SHIFT = 64 - 14


def sample_detector_days(
    rows: DataFrame, seed: int = 0, downsample_factor: int = 100, min_samples: int = 30
) -> DataFrame:
    """Sample one in `downsample_factor` detector-days per region.

    Each region contributes at least `min_samples` detector-days, or all of them if it has fewer.
    Those with the lowest seeded hash of their keys are selected, so the sample is independent of
    row order and task retries. To avoid sorting a whole region, hashes are split into buckets
    whose sizes determine how many rows to take from each.
    ``weight`` is the number of detector-days that each sampled row represents.
    """
    sample_hash = xxhash64(lit(seed), to_json(struct(*REGION_LANE_DAY)))
    detector_days = materialize(
        rows.groupBy(*REGION_LANE_DAY)
        .agg(total_volume_or_zero().alias("day_volume"))
        .withColumn("ticket", sample_hash)
        .withColumn("band", shiftright("ticket", _BAND_SHIFT))
    )

    region_window = Window.partitionBy(REGION)
    region_size = F.sum("count").over(region_window)
    sample_size = least(
        region_size,
        greatest(
            floor_divide(region_size + downsample_factor - 1, downsample_factor),
            lit(min_samples),
        ),
    )
    preceding_count = F.sum("count").over(region_window.orderBy("band")) - col("count")
    sampled_buckets = (
        detector_days.groupBy(REGION, "band")
        .count()
        .withColumns(
            {
                "places": sample_size - preceding_count,
                "weight": region_size / sample_size,
            }
        )
        .filter(col("places") > 0)
    )

    rank_in_bucket = row_number().over(
        Window.partitionBy(REGION, "band").orderBy("ticket", *LANE_DAY)
    )
    return (
        join_null_safe(detector_days, sampled_buckets, (REGION, "band"))
        .withColumn("place", rank_in_bucket)
        .filter(col("place") <= col("places"))
        .select(*REGION_LANE_DAY, "day_volume", "weight")
    )
