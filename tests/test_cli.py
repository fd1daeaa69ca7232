"""Test the CLI using the shared test SparkSession."""

import pytest

from slotflow.cli import main
from slotflow.queries.catalog import QUERIES
from slotflow.sources.datasets import COUNTS, FEED, REGISTER
from slotflow.streaming import live
from slotflow.tables import CONGESTION_FLAGS, DIM_DETECTOR, REGION_MONTHLY
from tests.builders import (
    make_csv_lines,
    day,
    append_parquet_file,
    make_message,
    tuples,
    write_csv,
)


@pytest.fixture
def run(warehouse):
    return lambda *args: main(["--database", warehouse.database, *map(str, args)])


def test_individual_commands_run_pipeline_end_to_end(run, warehouse, folders, tmp_path):
    path = write_csv(
        tmp_path / "a.csv", make_csv_lines([day(20), day(1, site=2, region="SOUTH")])
    )
    assert run("bronze", path, "--infer") == 0
    assert run("expect", 2, "--raw-table", "raw_traffic_2025_01_06") == 0
    assert run("quality", "--strict") == 0
    assert run("silver", "--rebuild") == 0
    assert run("enrich", REGISTER.path(folders["odd"])) == 0
    assert run("gold", "--thresholds", "5,10,15") == 0
    assert run("reconcile") == 0
    assert run("export", tmp_path / "out") == 0

    assert (
        warehouse.read(CONGESTION_FLAGS).filter("congestion_level = 'High'").count()
        == 96
    )
    assert tuples(warehouse.read(DIM_DETECTOR), "movement_direction") == [
        (None,),
        ("southbound",),
    ]
    assert list(tmp_path.glob("out/region_hour_matrix/export_month=2025-01/*.csv"))


def test_daily_load_is_incremental_after_full_build(run, warehouse, tmp_path, capsys):
    assert run("build", write_csv(tmp_path / "a.csv", make_csv_lines([day(1)]))) == 0
    lines = make_csv_lines([day(2, "7/1/2025"), day(2, "")])
    assert run("load", write_csv(tmp_path / "b.csv", lines)) == 0
    assert "1 rows on 1 dates, 1 quarantined" in capsys.readouterr().out
    assert tuples(warehouse.read(REGION_MONTHLY)) == [("NORTH", 2025, 1, 3 * 96)]


def test_daily_load_is_incremental_after_backfill(run, warehouse, tmp_path):
    append_parquet_file(tmp_path / "history", [day(1)], COUNTS.columns)
    assert run("backfill", tmp_path / "history") == 0
    assert (
        run("load", write_csv(tmp_path / "b.csv", make_csv_lines([day(2, "7/1/2025")])))
        == 0
    )
    assert tuples(warehouse.read(REGION_MONTHLY)) == [("NORTH", 2025, 1, 3 * 96)]


def test_stream_processes_source_directory(run, warehouse, folders, tmp_path):
    append_parquet_file(
        tmp_path, [make_message(1, "2025-01-31 08:00", 90)], FEED.columns
    )
    assert run("stream", "alerts", tmp_path) == 1
    assert (
        run("stream", "alerts", tmp_path, "--register", REGISTER.path(folders["odd"]))
        == 0
    )
    alerts = tuples(warehouse.read(live.ALERTS), "congestion_level", "lane_type")
    assert alerts == [("Medium", "through")]


def test_failure_prints_one_line_error(run, capsys):
    assert run("gold") == 1
    assert "slotflow: there is no table traffic_silver_fact" in capsys.readouterr().err


def test_queries_are_listed_and_run_by_name(run, spark, folders, tmp_path, capsys):
    assert run("list") == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    assert run("query", "dim_region", folders["odd"], "--output", tmp_path / "out") == 0
    assert ("NORTH",) in tuples(spark.read.parquet(str(tmp_path / "out")))
