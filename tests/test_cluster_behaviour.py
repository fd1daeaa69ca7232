"""Tests for cluster concerns: data skew, executor loss and externally created sessions."""

import time
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id

from slotflow.errors import SlotflowError
from slotflow.operators import days
from slotflow.session import (
    RECOMMENDED_SETTINGS,
    run_concurrently,
    apply_recommended_settings,
)
from slotflow.sources.datasets import COUNTS
from slotflow.sources.scratch import materialize, get_shared_folder
from tests.builders import SimulatedCrash, tuples
from tests.plans import session_settings


def test_duplicate_rows_are_spread_across_partitions(spark):
    skewed_df = spark.range(0, 9_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 1, id) AS nb_scats_site",
        "date_add(DATE'2025-01-01', int(if(id % 3 = 0, 0, id % 50))) AS date",
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        repartitioned_df = days.spread_by_date(skewed_df, min_rows_per_piece=100)
        partition_ids = (
            repartitioned_df.select(spark_partition_id().alias("task")).toPandas().task
        )
    assert tuples(repartitioned_df, *skewed_df.columns) == tuples(skewed_df)
    assert partition_ids.value_counts(normalize=True).max() < 0.12


def test_materialize_checkpoints_to_shared_folder(spark):
    df = materialize(spark.range(10))
    assert b"ReliableCheckpointRDD" in df.rdd.toDebugString()
    assert get_shared_folder(spark) in spark.sparkContext.getCheckpointDir()


def test_cluster_session_requires_checkpoint_dir():
    def make_cluster_session(settings):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=settings, sparkContext=context)

    assert (
        get_shared_folder(make_cluster_session({"spark.checkpoint.dir": "/shared/"}))
        == "/shared"
    )
    with pytest.raises(SlotflowError, match="spark.checkpoint.dir"):
        get_shared_folder(make_cluster_session({}))


def test_recommended_settings_do_not_override_existing_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.codegen.maxFields", "100")
    actual = {
        key: apply_recommended_settings(session).conf.get(key)
        for key in RECOMMENDED_SETTINGS
    }
    assert actual == RECOMMENDED_SETTINGS | {"spark.sql.codegen.maxFields": "100"}


def test_run_concurrently_waits_for_other_jobs_before_raising(spark):
    finished = []

    def fail():
        raise SimulatedCrash

    with pytest.raises(SimulatedCrash):
        run_concurrently(spark, fail, lambda: finished.append(time.sleep(0.3)))
    assert finished


def test_reads_do_not_modify_session_config(spark, folders):
    session = spark.newSession()
    original_conf = session.conf.getAll
    COUNTS.read(session, folders["small"])
    COUNTS.stream(session, folders["small"])
    assert session.conf.getAll == original_conf
