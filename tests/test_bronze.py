"""Test ingestion of files and rows into the raw table. The corrupted lines are synthetic."""

import pytest

from slotflow.errors import CheckFailedError
from slotflow.plans import bronze, checks
from slotflow.schema import RAW_TYPES
from slotflow.tables import BAD_DATES, BAD_LINES, FACT, RAW
from tests.builders import (
    MONDAY,
    make_csv_lines,
    list_data_files,
    day,
    add_days,
    make_df,
    tuples,
    write_csv,
)

TUESDAY = add_days(MONDAY, 1)


@pytest.mark.parametrize("rows", [25, 32])
def test_day_view_has_expected_name_row_count_and_region_count(
    warehouse, tmp_path, rows
):
    lines = make_csv_lines(
        day(site=site, region=f"R{site % 2}") for site in range(rows)
    )
    result = bronze.ingest_csv(warehouse, write_csv(tmp_path / "counts.csv", lines))
    bronze.create_day_views(warehouse)

    assert result == bronze.LoadResult({(MONDAY,)}, accepted=rows, quarantined=0)
    checks.enforce_checks(
        checks.check_counts(warehouse, "raw_traffic_2025_01_06", rows)
    )
    with pytest.raises(CheckFailedError, match="region_count"):
        checks.enforce_checks(
            checks.check_counts(warehouse, "raw_traffic_2025_01_06", rows, regions=3)
        )


def test_each_file_is_parsed_with_its_own_header(warehouse, tmp_path):
    write_csv(
        tmp_path / "counts_1.csv",
        make_csv_lines([day({0: 1, 95: -2})]),
        line_end="\r\n",
    )
    reordered_columns = ["weather", *reversed(RAW_TYPES)]
    lines = make_csv_lines([day({0: 3}, weather="wet")], reordered_columns)
    write_csv(tmp_path / "deep" / "counts_2.csv", lines)
    bronze.ingest_csv(warehouse, str(tmp_path))
    assert tuples(
        warehouse.read(RAW), "file_id", "v00", "v95", "ds_remark", "extra_columns"
    ) == [
        (1, 1, -2, None, {}),
        (2, 3, None, None, {"weather": "wet"}),
    ]


def test_rerun_overwrites_its_date_partitions_and_quarantined_lines(
    warehouse, tmp_path
):
    initial_lines = make_csv_lines([day(1), day(1, TUESDAY)])
    bronze.ingest_csv(warehouse, write_csv(tmp_path / "a.csv", initial_lines))
    monday_files = list_data_files(warehouse, RAW, f"date={MONDAY}")
    for lines in (
        make_csv_lines([day(2, TUESDAY), day(2, "soon")]),
        make_csv_lines([day(3, TUESDAY)]),
    ):
        bronze.ingest_csv(warehouse, write_csv(tmp_path / "b.csv", lines))

    assert tuples(warehouse.read(RAW), "date", "v00") == [(MONDAY, 1), (TUESDAY, 3)]
    assert list_data_files(warehouse, RAW, f"date={MONDAY}") == monday_files != set()
    assert warehouse.read(BAD_LINES).isEmpty()


def test_invalid_lines_are_quarantined_with_reason(warehouse, tmp_path):
    header, valid_line, bad_date_line = make_csv_lines([day(), day(date="31/2/2025")])
    write_csv(
        tmp_path / "1.csv",
        [header, valid_line, "", bad_date_line, bad_date_line, header, "100"],
    )
    write_csv(tmp_path / "2.csv", ["NB_SCATS_SITE,QT_INTERVAL_COUNT", "100,6/1/2025"])
    result = bronze.ingest_csv(warehouse, str(tmp_path))

    assert (result.accepted, result.quarantined) == (1, 5)
    assert tuples(
        warehouse.read(BAD_LINES), "file_id", "reason", "line_text", "copies"
    ) == [
        (1, "format", header, 1),
        (1, "impossible", bad_date_line, 2),
        (1, "missing", "100", 1),
        (2, "header", "100,6/1/2025", 1),
    ]


@pytest.mark.parametrize(
    "lines", [[], make_csv_lines([])], ids=["no lines", "header only"]
)
def test_ingesting_file_without_rows_is_noop(warehouse, tmp_path, lines):
    bronze.ingest_csv(warehouse, write_csv(tmp_path / "a.csv", make_csv_lines([day()])))
    files_before = list_data_files(warehouse, RAW)
    assert bronze.ingest_csv(warehouse, write_csv(tmp_path / "b.csv", lines)) == (
        set(),
        0,
        0,
    )
    assert list_data_files(warehouse, RAW) == files_before


def test_strict_load_fails_before_any_write(spark, warehouse, tmp_path):
    rows = [day(), day(date="31/2/2025")]
    with pytest.raises(CheckFailedError, match="impossible"):
        bronze.load_rows(warehouse, make_df(spark, rows), "load", strict=True)
    with pytest.raises(CheckFailedError, match="bad.csv"):
        bronze.ingest_csv(
            warehouse,
            write_csv(tmp_path / "bad.csv", make_csv_lines(rows)),
            strict=True,
        )
    assert not any(map(warehouse.exists, (RAW, BAD_DATES, BAD_LINES)))


def test_union_of_accepted_and_quarantined_rows_equals_input(spark, warehouse):
    raw_df = make_df(
        spark, [day(1), day(1), day(-2, None), day(3, "x", ds_remark="why")] * 2
    )
    for _ in range(2):
        assert bronze.load_rows(warehouse, raw_df, "it's/load=1") == ({(MONDAY,)}, 4, 4)
    accepted_df, quarantined_df = (
        warehouse.read(table).select(raw_df.columns) for table in (RAW, BAD_DATES)
    )
    assert tuples(accepted_df.union(quarantined_df)) == tuples(raw_df)
