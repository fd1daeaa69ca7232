"""Tests for warehouse tables: overwrites, partition replacement and recovery from failed writes."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from slotflow.errors import MissingTableError, SchemaChangeError, SlotflowError
from slotflow.sources.exports import export_by_month
from slotflow.sources.warehouse import Warehouse, scratch_scope
from slotflow.tables import Table
from tests.builders import (
    MONDAY,
    SimulatedCrash,
    crash_after_writing,
    list_data_files,
    add_days,
    get_local_path,
    tuples,
    write_csv,
)

PLAIN_TABLE = Table("plain")
FIXED_SCHEMA_TABLE = Table("fixed", fixed_schema=True)
MONTHLY_TABLE = Table("monthly", partition_by=("year", "month"))


def make_monthly_df(spark, *rows):
    return spark.createDataFrame(rows, "value string, year int, month int")


def test_missing_table_error_includes_table_name(warehouse):
    with pytest.raises(MissingTableError, match="plain"):
        warehouse.read(PLAIN_TABLE)
    warehouse.drop(PLAIN_TABLE)


def test_overwrite_replaces_rows_and_schema(spark, warehouse):
    warehouse.overwrite(
        MONTHLY_TABLE, make_monthly_df(spark, ("old", 2024, 12), ("old", 2025, 1))
    )
    warehouse.overwrite(
        MONTHLY_TABLE,
        make_monthly_df(spark, ("new", 2025, 1)).withColumn("extra", lit(1)),
    )
    assert tuples(warehouse.read(MONTHLY_TABLE)) == [("new", 1, 2025, 1)]


def test_fixed_schema_rejects_extra_columns(spark, warehouse):
    warehouse.overwrite(FIXED_SCHEMA_TABLE, spark.range(2))
    with pytest.raises(SchemaChangeError, match="extra int"):
        warehouse.overwrite(
            FIXED_SCHEMA_TABLE, spark.range(5).withColumn("extra", lit(1))
        )
    assert tuples(warehouse.read(FIXED_SCHEMA_TABLE)) == [(0,), (1,)]


def test_overwrite_can_read_from_target_table(spark, warehouse):
    warehouse.overwrite(FIXED_SCHEMA_TABLE, spark.range(2))
    warehouse.overwrite(
        FIXED_SCHEMA_TABLE,
        warehouse.read(FIXED_SCHEMA_TABLE).selectExpr("id + 10 AS id"),
    )
    assert tuples(warehouse.read(FIXED_SCHEMA_TABLE)) == [(10,), (11,)]


def test_failed_overwrite_preserves_previous_state(spark, warehouse):
    failing_df = spark.range(3).selectExpr("if(id < 2, id, raise_error('lost')) AS id")
    with pytest.raises(PySparkException):
        warehouse.overwrite(PLAIN_TABLE, failing_df)
    assert not warehouse.exists(PLAIN_TABLE)

    warehouse.overwrite(PLAIN_TABLE, spark.range(1))
    with pytest.raises(PySparkException):
        warehouse.overwrite(PLAIN_TABLE, failing_df)
    assert tuples(warehouse.read(PLAIN_TABLE)) == [(0,)]


@pytest.mark.parametrize("dropped", [False, True])
def test_interrupted_table_swap_completes_on_next_access(
    spark, warehouse, monkeypatch, dropped
):
    warehouse.overwrite(PLAIN_TABLE, spark.range(1))
    original_drop = warehouse._drop

    def drop_and_crash(name):
        if dropped:
            original_drop(name)
        raise SimulatedCrash

    monkeypatch.setattr(warehouse, "_drop", drop_and_crash)
    with pytest.raises(SimulatedCrash):
        warehouse.overwrite(PLAIN_TABLE, spark.range(7, 8))
    assert tuples(Warehouse(spark, warehouse.database).read(PLAIN_TABLE)) == [(7,)]


def test_new_catalog_recovers_tables_views_and_properties_from_storage(
    spark, warehouse
):
    warehouse.overwrite(
        MONTHLY_TABLE,
        make_monthly_df(spark, ("old", 2024, 12), ("old", 2025, 1)),
        owner="me",
    )
    warehouse.create_view("recent", MONTHLY_TABLE, "year = 2025")
    warehouse.reopened().replace_partitions(
        MONTHLY_TABLE, make_monthly_df(spark, ("new", 2025, 1))
    )
    assert tuples(warehouse.reopened().read(Table("recent"))) == [("new", 2025, 1)]
    warehouse.reopened().drop_partitions(MONTHLY_TABLE, [(2025, 1)])
    assert warehouse.reopened().partitions(MONTHLY_TABLE) == {(2024, 12)}
    assert warehouse.reopened().properties(MONTHLY_TABLE)["owner"] == "me"
    warehouse.reopened().drop(MONTHLY_TABLE)
    assert not warehouse.reopened().exists(MONTHLY_TABLE)


def test_second_warehouse_on_same_catalog_preserves_table_with_redacted_name(
    spark, warehouse
):
    warehouse.overwrite(Table("hourly_secrets"), spark.range(1))
    assert tuples(
        Warehouse(spark, warehouse.database).read(Table("hourly_secrets"))
    ) == [(0,)]


def test_partially_written_table_is_not_visible(spark, warehouse):
    crash_after_writing(warehouse)
    with pytest.raises(SimulatedCrash):
        warehouse.append(PLAIN_TABLE, spark.range(3))
    assert list(
        get_local_path(warehouse).rglob("part-*")
    ) and not warehouse.reopened().exists(PLAIN_TABLE)
    warehouse.reopened().append(PLAIN_TABLE, spark.range(1))
    assert tuples(warehouse.reopened().read(PLAIN_TABLE)) == [(0,)]


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_replace_partitions_preserves_other_partitions(spark, warehouse, table_format):
    warehouse = Warehouse(spark, warehouse.database, table_format=table_format)
    for _ in range(2):
        warehouse.overwrite(
            MONTHLY_TABLE, make_monthly_df(spark, ("old", 2024, 12), ("old", 2025, 1))
        )
    december_files = list_data_files(warehouse, MONTHLY_TABLE, "year=2024")
    warehouse.replace_partitions(
        MONTHLY_TABLE, make_monthly_df(spark, ("new", 2025, 1))
    )
    assert tuples(warehouse.read(MONTHLY_TABLE)) == [
        ("new", 2025, 1),
        ("old", 2024, 12),
    ]
    assert (
        december_files
        == list_data_files(warehouse, MONTHLY_TABLE, "year=2024")
        != set()
    )


def test_rejects_format_without_safe_partition_overwrite(spark, warehouse):
    with pytest.raises(ValueError, match="parquet or orc"):
        Warehouse(spark, warehouse.database, table_format="jdbc")


def test_replace_partitions_clears_target_partitions_with_no_new_rows(spark, warehouse):
    warehouse.overwrite(
        MONTHLY_TABLE,
        make_monthly_df(spark, *(("old", 2025, month) for month in (1, 2, 3))),
    )
    warehouse.replace_partitions(
        MONTHLY_TABLE, make_monthly_df(spark), [(2025, 1), (2025, 2), (2025, 9)]
    )
    assert tuples(warehouse.read(MONTHLY_TABLE)) == [("old", 2025, 3)]


def test_read_returns_only_requested_partitions(spark, warehouse):
    rows = [("x", year, month) for year in (2024, 2025) for month in (1, 12)]
    warehouse.overwrite(MONTHLY_TABLE, make_monthly_df(spark, *rows))
    partitions = [(2024, 12), (2025, 1)]
    assert (
        tuples(warehouse.read(MONTHLY_TABLE, partitions), "year", "month") == partitions
    )


def test_replace_partitions_rejects_table_without_dynamic_overwrite(spark, warehouse):
    writer = make_monthly_df(spark, ("old", 2024, 12)).write.partitionBy(
        "year", "month"
    )
    writer.saveAsTable(warehouse.qualified(MONTHLY_TABLE.name))
    with pytest.raises(SchemaChangeError, match="partitionOverwriteMode"):
        warehouse.replace_partitions(
            MONTHLY_TABLE, make_monthly_df(spark, ("new", 2025, 1))
        )
    assert tuples(warehouse.read(MONTHLY_TABLE)) == [("old", 2024, 12)]


def test_scratch_scope_drops_only_warehouses_created_inside_it(spark, warehouse):
    with scratch_scope(spark):
        scratch_warehouse = Warehouse.scratch(spark)
        scratch_warehouse.overwrite(PLAIN_TABLE, spark.range(1))
    assert (
        get_local_path(warehouse).exists()
        and not get_local_path(scratch_warehouse).exists()
    )


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_export_preserves_edge_case_strings_and_overwrites_previous_export(
    spark, tmp_path, file_format
):
    def export_and_verify(date):
        names = [None, "", " padded ", 'a,"b"', "two\nlines"]
        df = spark.createDataFrame(
            [(name, date) for name in names], "name string, date date"
        )
        assert tuples(
            export_by_month(df, str(tmp_path), "names", file_format)
        ) == tuples(df)

    export_and_verify(MONDAY)
    export_and_verify(add_days(MONDAY, 31))
    assert [path.name for path in tmp_path.glob("names/export_*")] == [
        "export_month=2025-02"
    ]


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    unrelated_file = Path(write_csv(tmp_path / "names" / "notes.csv", ["keep"]))
    with pytest.raises(SlotflowError, match="notes.csv"):
        export_by_month(
            spark.createDataFrame([(MONDAY,)], "date date"), str(tmp_path), "names"
        )
    assert unrelated_file.exists()
