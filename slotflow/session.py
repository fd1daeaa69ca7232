"""Spark session configuration and concurrent execution of independent jobs."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# These settings only affect performance, never results.
RECOMMENDED_SETTINGS = {
    # Whole-stage codegen fuses a 96-column aggregate into one method that takes the JVM a minute
    # to compile, blocking other compilation. Wide operators perform better as many small methods.
    "spark.sql.codegen.maxFields": "64",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A shuffled row is usually a whole day that is later unpivoted to 96 rows, so partitions
    # should be smaller than Spark's defaults.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.files.openCostInBytes": "1m",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows reach the writer sorted by date, but Spark loses track of the ordering at the unpivot.
    # Without this setting it would re-sort all 96 rows of every day.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}

# These can only be set at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Without this, shuffle files stay on the executors' disks until the next garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

MAX_CONCURRENT_JOBS = 8


def apply_recommended_settings(spark: SparkSession) -> SparkSession:
    """Apply the recommended settings that are not already set, and return the session."""
    for key, value in RECOMMENDED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def in_own_session(rows: DataFrame, settings: Mapping[str, str]) -> Iterator[DataFrame]:
    """Yield `rows` in an isolated copy of its session, with `settings` and recommended defaults.

    No data is computed or copied, and the original session is unchanged. The DataFrame is meant
    for a single action, as Spark removes its shuffle files as soon as that action finishes.
    """
    spark = rows.sparkSession
    view_name = f"slotflow_{uuid.uuid4().hex}"
    isolated_session = spark.newSession()
    inherited_settings = isolated_session.conf.getAll
    for key, value in {
        **spark.conf.getAll,
        **_SHUFFLE_CLEANUP_SETTINGS,
        **settings,
    }.items():
        if inherited_settings.get(key) != value:
            # Spark rejects changes to static configs, which all sessions already share.
            with suppress(AnalysisException):
                isolated_session.conf.set(key, value)
    rows.createGlobalTempView(view_name)
    try:
        yield apply_recommended_settings(isolated_session).table(
            f"{isolated_session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended defaults. `settings` override all others."""
    options = {**STARTUP_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName("slotflow").config(map=options)
    return apply_recommended_settings(
        (builder.master(master) if master else builder).getOrCreate()
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    This lets small writes use the cores that a large one leaves idle. All jobs finish before this
    returns or raises, so a failure never leaves a write running in the background.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
