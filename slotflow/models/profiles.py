"""Daily lane traffic patterns: hourly profiles, k-means clustering and PCA."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_position,
    col,
    posexplode,
    transform,
)

from slotflow.functions.arrays import constant_matrix, euclidean_distance
from slotflow.operators.matrices import (
    Columns,
    LaneDays,
    as_matrix,
    column_medians,
    map_lanes,
)
from slotflow.operators.relational import evaluate_once
from slotflow.schema import LANE, SLOT, SLOTS_PER_DAY
from slotflow.session import run_concurrently

_COMPONENT_SCHEMA = f"component int, {SLOT} int, mean_volume double, loading double, explained_share double"


def _index_of(array_col: str, value: Column) -> Column:
    return (array_position(array_col, value) - 1).cast("int")


def build_hourly_profiles(readings: DataFrame) -> DataFrame:
    """Build each lane's ``profile``: its 24 hourly median readings, normalized to sum to 1.

    Lanes with a missing hour or all-zero medians are omitted.
    """

    def compute_profile(lane: LaneDays) -> Columns:
        medians = column_medians(lane.by_clock_hour())
        return {"profile": [medians / medians.sum()] if medians.sum() > 0 else []}

    return map_lanes(readings, compute_profile, "profile array<double>")


def fit_centroids(
    profiles: DataFrame, num_clusters: int = 5, restarts: int = 3
) -> DataFrame:
    """Fit k-means and return up to `num_clusters` centroids as ``cluster_id`` and ``centre``.

    K-means can converge to a poor local optimum, so the lowest-cost of `restarts` runs is used.
    """
    spark = profiles.sparkSession
    features = profiles.select(array_to_vector("profile").alias("features"))
    centroids = []
    if not features.isEmpty():
        estimators = (
            KMeans(k=num_clusters, seed=seed, initSteps=4) for seed in range(restarts)
        )
        models = run_concurrently(
            spark, *(partial(kmeans.fit, features) for kmeans in estimators)
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        centroids = sorted(
            centroid.tolist() for centroid in best_model.clusterCenters()
        )
    indexed_centroids = posexplode(constant_matrix(centroids)).alias(
        "cluster_id", "centre"
    )
    return spark.range(0, 1, numPartitions=1).select(indexed_centroids)


def assign_clusters(profiles: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return each profile's peak hour, nearest cluster and distance to that cluster's centroid.

    `centroids` is the output of `fit_centroids`, which is small enough to collect.
    """
    matrix = constant_matrix([row.centre for row in sorted(centroids.collect())])
    distances = transform(
        matrix, lambda centroid: euclidean_distance(col("profile"), centroid)
    )
    min_distance = array_min("distances")
    return evaluate_once(profiles, distances=distances).select(
        *LANE,
        _index_of("profile", array_max("profile")).alias("peak_hour"),
        _index_of("distances", min_distance).alias("cluster_id"),
        min_distance.alias("distance"),
    )


def _sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute the exact Gram matrix (sums of slot products) over a partition's complete days.

    A leading column of ones adds the day count and the per-slot sums to the matrix.
    """
    gram = np.zeros((SLOTS_PER_DAY + 1,) * 2, dtype=object)
    for batch in batches:
        days = as_matrix(batch["volumes"])
        days = np.insert(days[np.isfinite(days).all(axis=1)], 0, 1, axis=1)
        # Doubles are fastest but only exact below 2**53, so very large counts use Python ints.
        needs_bigint = days.max(axis=1) ** 2 * len(days) >= 2**53
        small = days[~needs_bigint]
        large = days[needs_bigint].astype(np.int64).astype(object)
        gram += (small.T @ small).astype(np.int64).astype(object) + large.T @ large
    products = pa.array(gram.ravel().tolist(), pa.decimal128(38, 0))
    yield pa.record_batch({"pair": np.arange(gram.size), "products": products})


def principal_components(readings: DataFrame, k: int = 3) -> DataFrame:
    """Compute the top `k` principal components of complete days, one row per component and slot.

    Signs are chosen so that each component's largest loading is positive. The result is empty
    unless at least two days differ. The input is scanned once, and only a 97 x 97 Gram matrix is
    collected to the driver.
    """
    partial_sums = readings.select("volumes").mapInArrow(
        _sum_products, "pair bigint, products decimal(38,0)"
    )
    totals = sorted(partial_sums.groupBy("pair").agg(F.sum("products")).collect())
    gram = np.zeros((SLOTS_PER_DAY + 1,) * 2, dtype=object)
    gram.flat[: len(totals)] = [int(total) for _, total in totals]
    day_count, slot_totals = gram[0, 0], gram[0, 1:]
    scatter = (day_count * gram[1:, 1:] - np.outer(slot_totals, slot_totals)).astype(
        float
    )
    if not scatter.any():
        return readings.sparkSession.createDataFrame([], _COMPONENT_SCHEMA)

    eigenvalues, eigenvectors = np.linalg.eigh(scatter)
    eigenvalues = eigenvalues[::-1][:k].clip(min=0)
    loadings = eigenvectors.T[::-1][:k]
    largest = np.take_along_axis(
        loadings, np.abs(loadings).argmax(axis=1, keepdims=True), axis=1
    )
    columns = {
        "component": np.repeat(np.arange(1, k + 1), SLOTS_PER_DAY),
        SLOT: np.tile(np.arange(SLOTS_PER_DAY), k),
        "mean_volume": np.tile((slot_totals / day_count).astype(float), k),
        "loading": (loadings * np.sign(largest)).ravel(),
        "explained_share": np.repeat(eigenvalues / np.trace(scatter), SLOTS_PER_DAY),
    }
    return readings.sparkSession.createDataFrame(pa.table(columns), _COMPONENT_SCHEMA)
