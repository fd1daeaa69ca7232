"""Helpers for building small test inputs and inspecting job output."""

import csv
import datetime
import io
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from slotflow.operators import days
from slotflow.operators.cleaning import filter_valid_dates
from slotflow.schema import RAW_SCHEMA, RAW_TYPES, SLOT_COLUMNS, SLOTS_PER_DAY
from slotflow.sources import datasets
from slotflow.sources.warehouse import Warehouse
from slotflow.tables import Table

MONDAY = datetime.date(2025, 1, 6)

Counts = int | None | Sequence[int | None] | Mapping[int, int | None]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def add_days(date: datetime.date, num_days: int) -> datetime.date:
    return date + datetime.timedelta(days=num_days)


def day(
    counts: Counts = 1,
    date: datetime.date | str | None = MONDAY,
    site: int | None = 100,
    detector: int | None = 1,
    region: str | None = "NORTH",
    **overrides,
) -> dict:
    """Build a raw row. `counts` is one value for all slots, a list of 96, or a mapping by slot."""
    if isinstance(date, datetime.date):
        date = f"{date.day}/{date.month}/{date.year:04d}"
    if isinstance(counts, Mapping):
        counts = [counts.get(slot) for slot in range(SLOTS_PER_DAY)]
    elif not isinstance(counts, Sequence):
        counts = [counts] * SLOTS_PER_DAY
    keys = {"nb_scats_site": site, "qt_interval_count": date, "nb_detector": detector}
    return {
        **keys,
        **dict(zip(SLOT_COLUMNS, counts, strict=True)),
        "nm_region": region,
        **overrides,
    }


def make_message(
    msg_id: int,
    start: str | None,
    volume: int | None,
    delay_minutes: float = 16,
    **overrides,
) -> dict:
    """Build a feed message for the 15-minute interval beginning at `start` (UTC)."""
    start_time = datetime.datetime.fromisoformat(start or "2025-01-31").replace(
        tzinfo=datetime.UTC
    )
    return {
        "message_id": msg_id,
        "nb_scats_site": 100,
        "nb_detector": 1,
        "nm_region": "NORTH",
        "interval_start": start_time if start else None,
        "volume": volume,
        "received_at": start_time + datetime.timedelta(minutes=delay_minutes),
        **overrides,
    }


def make_arrow_table(rows: Iterable[dict], columns: str) -> pa.Table:
    fields = (column.split() for column in columns.split(","))
    schema = pa.schema((name, _ARROW_TYPES[data_type]) for name, data_type in fields)
    return pa.Table.from_pylist(list(rows), schema)


def make_df(
    spark: SparkSession, rows: Iterable[dict], columns: str = RAW_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, columns))


def make_readings_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return days.get_valid_readings(filter_valid_dates(make_df(spark, rows)))


def make_csv_lines(
    rows: Iterable[dict], columns: Sequence[str] = tuple(RAW_TYPES)
) -> list[str]:
    """Return an uppercase CSV header followed by one line per row."""
    buffer = io.StringIO()
    csv.writer(buffer).writerows([row.get(name) for name in columns] for row in rows)
    return [",".join(columns).upper(), *buffer.getvalue().splitlines()]


def write_csv(path: Path, lines: Iterable[str], line_end: str = "\n") -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_end for line in lines).encode())
    return str(path)


def append_parquet_file(directory: Path, rows: Iterable[dict], columns: str) -> None:
    """Write the rows to a new Parquet file in the directory."""
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, columns),
        directory / f"{len(list(directory.iterdir()))}.parquet",
    )


def write_datasets(data_dir: Path, rows: Mapping[datasets.Dataset, list[dict]]) -> str:
    """Write every dataset to `data_dir`. Datasets missing from `rows` are written empty."""
    for dataset in datasets.ALL:
        pq.write_table(
            make_arrow_table(rows.get(dataset, []), dataset.columns),
            dataset.path(data_dir),
        )
    return str(data_dir)


def tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    records = map(tuple, rows.select(*columns or rows.columns).collect())
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def get_local_path(warehouse: Warehouse, table: Table | None = None) -> Path:
    return Path(
        unquote(urlparse(warehouse.folder(table) if table else warehouse.location).path)
    )


def list_data_files(
    warehouse: Warehouse, table: Table, partition: str = ""
) -> set[Path]:
    """List the data files of a table or partition. Names are unique, so a rewrite changes them."""
    return set((get_local_path(warehouse, table) / partition).rglob("part-*"))


class SimulatedCrash(Exception):
    """Raised to simulate a failure of the entire job."""


def crash_after_writing(warehouse: Warehouse, table: Table | None = None) -> None:
    """Inject a `SimulatedCrash` after the next write to `table` (any table if None) completes."""
    original_store = warehouse._store

    def store_and_crash(target: Table, *args) -> None:
        original_store(target, *args)
        if table is None or target.name == table.name:
            warehouse._store = original_store
            raise SimulatedCrash(f"crashed after writing {target.name}")

    warehouse._store = store_and_crash
