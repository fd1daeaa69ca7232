"""Pairwise lane correlation within a site. Lanes that always match share a detector loop.

To avoid a pairwise self-join, each task processes a tile of one site's lanes over a span of
days, and computes the sums for all its pairs with a few matrix products. Tiles have a fixed size,
so a site with many lanes or days is distributed across many tasks. All sums are exact integers.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    sqrt,
    struct,
    try_divide,
    unix_date,
)

from slotflow.functions.dates import floor_divide
from slotflow.schema import DATE, DETECTOR, SITE, SLOTS_PER_DAY
from slotflow.sources.scratch import materialize

_SUM_COLUMNS = ("shared", "equal", "sum_a", "sum_b", "sum_aa", "sum_bb", "sum_ab")
_TILE_SCHEMA = f"{SITE} bigint, detector_a int, detector_b int, " + ", ".join(
    f"{name} decimal(38,0)" for name in _SUM_COLUMNS
)


def _compute_tile_sums(tile: pa.Table) -> pa.Table:
    """Compute partial sums over shared slots for each lane pair assigned to the tile."""
    lanes, first_row, lane_index = np.unique(
        tile[DETECTOR].to_numpy(), return_index=True, return_inverse=True
    )
    days, day_index = np.unique(tile["day"].to_numpy(), return_inverse=True)
    counts = tile["volumes"].combine_chunks().flatten().fill_null(-1).to_numpy()
    grid = np.full((len(lanes), len(days), SLOTS_PER_DAY), -1)
    grid[lane_index, day_index] = counts.reshape(-1, SLOTS_PER_DAY)
    grid = grid.reshape(len(lanes), -1)

    # Doubles are fastest but only exact below 2**53, so very large counts use Python ints.
    dtype = float if int(grid.max()) ** 2 * grid.shape[1] < 2**53 else object
    present = np.where(grid >= 0, 1, 0).astype(dtype)
    values = np.maximum(grid, 0).astype(dtype)
    sums = values @ present.T
    squares = (values * values) @ present.T
    matches = np.array([((grid == lane) & (lane > 0)).sum(axis=1) for lane in grid])
    matrices = (
        present @ present.T,
        matches,
        sums,
        sums.T,
        squares,
        squares.T,
        values @ values.T,
    )

    band = tile["band"].to_numpy()[first_row]
    pair_mask = np.outer(
        band == tile["band_a"][0].as_py(), band == tile["band_b"][0].as_py()
    )
    index_a, index_b = np.nonzero(np.triu(pair_mask, 1))
    site = pa.repeat(tile[SITE][0], len(index_a))
    columns = {SITE: site, "detector_a": lanes[index_a], "detector_b": lanes[index_b]}
    for name, matrix in zip(_SUM_COLUMNS, matrices):
        columns[name] = pa.array(
            map(int, matrix[index_a, index_b]), pa.decimal128(38, 0)
        )
    return pa.table(columns)


def compute_lane_correlations(
    readings: DataFrame,
    min_shared_slots: int = SLOTS_PER_DAY,
    lanes_per_band: int = 32,
    days_per_span: int = 256,
) -> DataFrame:
    """Compute the Pearson correlation of each lane pair in a site, over slots both measured.

    A tile covers two bands of `lanes_per_band` detector numbers over `days_per_span` days. These
    sizes only control partitioning and do not affect the result.
    """
    days = materialize(
        readings.withColumn("day", unix_date(DATE)).select(
            SITE,
            DETECTOR,
            "day",
            "volumes",
            floor_divide(col(DETECTOR).cast("bigint"), lanes_per_band).alias("band"),
            floor_divide(col("day"), days_per_span).alias("span"),
        )
    )
    partner_bands = days.select(SITE, "span", col("band").alias("partner")).distinct()
    # A struct key forces a shuffle by tile instead of reusing the join's partitioning by site.
    tile = struct(SITE, "span", "band_a", "band_b").alias("tile")
    totals = (
        days.join(partner_bands, [SITE, "span"])
        .withColumn("band_a", least("band", "partner"))
        .withColumn("band_b", greatest("band", "partner"))
        .groupBy(tile)
        .applyInArrow(_compute_tile_sums, _TILE_SCHEMA)
        .groupBy(SITE, "detector_a", "detector_b")
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
    )

    def scaled_cov(x: str, y: str) -> Column:
        products = col("shared") * col(f"sum_{x}{y}") - col(f"sum_{x}") * col(
            f"sum_{y}"
        )
        return products.cast("double")

    correlation = try_divide(
        scaled_cov("a", "b"), sqrt(scaled_cov("a", "a") * scaled_cov("b", "b"))
    )
    return totals.filter(col("shared") >= min_shared_slots).select(
        SITE,
        "detector_a",
        "detector_b",
        col("shared").cast("bigint").alias("shared_slots"),
        col("equal").cast("bigint").alias("equal_slots"),
        correlation.alias("correlation"),
    )
