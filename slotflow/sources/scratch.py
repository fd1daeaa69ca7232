"""Checkpointing and caching helpers for intermediate results that must survive executor loss."""

import atexit
import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from slotflow.errors import SlotflowError


@functools.cache
def _get_local_folder() -> str:
    temp_dir = tempfile.TemporaryDirectory(
        prefix="slotflow-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out. It gets a temporary folder, which lasts as
    long as the process.
    """
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    shared_dir = configured_dir or spark.sparkContext.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise SlotflowError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_folder()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory, truncating its lineage."""
    sc = rows.sparkSession.sparkContext
    shared_dir = get_shared_folder(rows.sparkSession)
    if shared_dir not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(shared_dir)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of a ``with`` block. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
