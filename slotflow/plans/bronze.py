"""Bronze layer: ingest deliveries into the raw table as received.

A load overwrites only the date partitions present in its input. This makes loads idempotent, but
each load must contain the complete data for every date it covers.
"""

import hashlib
import logging
from collections.abc import Collection, Iterator
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit, when

from slotflow.errors import CheckFailedError
from slotflow.functions.dates import raw_table_name
from slotflow.functions.slots import total_volume
from slotflow.operators import deliveries
from slotflow.operators.cleaning import (
    to_storage_schema,
    conform_to_schema,
    filter_valid_dates,
    get_rejected_rows,
    filter_since,
    with_date,
)
from slotflow.operators.days import spread_by_date
from slotflow.operators.relational import broadcast_if_small
from slotflow.plans.handover import mark_pending
from slotflow.plans.retention import get_retention_cutoff
from slotflow.schema import DATE, DAY_TEXT, REGION
from slotflow.session import run_concurrently
from slotflow.sources.appends import replace_days
from slotflow.sources.csv_files import file_headers, read_lines, write_files
from slotflow.sources.partitions import Partition, collect_partitions, sql_literal
from slotflow.sources.scratch import materialize
from slotflow.sources.warehouse import Warehouse
from slotflow.tables import BAD_DATES, BAD_LINES, CHECKED_DELIVERIES, RAW, Table

log = logging.getLogger(__name__)

FILE_COLUMNS = ("file_id", "source_file")

# Expected number of regions in a delivery when the sender does not declare a count.
DEFAULT_REGION_COUNT = 2


class LoadResult(NamedTuple):
    """Summary of a load: the dates overwritten or added, and accepted/quarantined row counts."""

    dates: set[Partition]
    accepted: int
    quarantined: int


def _raise_if_rejected(rejected: DataFrame, *context_columns: str) -> None:
    example = rejected.select(*context_columns, "reason").first()
    if example:
        raise CheckFailedError(
            f"the load has unusable rows, such as {example.asDict()}"
        )


def _summarize_load(load_id: str, sizes: DataFrame, quarantined: int) -> LoadResult:
    counts_by_date = dict(sizes.collect())
    result = LoadResult(
        {(date,) for date in counts_by_date}, sum(counts_by_date.values()), quarantined
    )
    log.info(
        "load %s: %d rows to accept, %d to quarantine",
        load_id,
        result.accepted,
        quarantined,
    )
    return result


def _write_raw(warehouse: Warehouse, df: DataFrame, result: LoadResult) -> None:
    mark_pending(warehouse, "silver", result.dates)
    replace_days(warehouse, RAW, df, result.dates)


def quarantine(
    warehouse: Warehouse, table: Table, rejected: DataFrame, load_id: str
) -> None:
    """Write a load's rejected rows, replacing those from any previous run of the same load."""
    warehouse.drop_partitions(table, [(load_id,)])
    warehouse.append(
        table, rejected.withColumn("load_id", lit(load_id)).hint("rebalance")
    )


def filter_valid_rows(warehouse: Warehouse, raw_df: DataFrame) -> DataFrame:
    """Return the raw rows with a valid date within the retention period."""
    return filter_since(filter_valid_dates(raw_df), get_retention_cutoff(warehouse))


def quarantine_invalid_rows(
    warehouse: Warehouse, raw_df: DataFrame, load_id: str
) -> None:
    """Quarantine the raw rows that `filter_valid_rows` excludes, with the rejection reason."""
    rejected = get_rejected_rows(
        to_storage_schema(with_date(raw_df)), get_retention_cutoff(warehouse)
    )
    quarantine(warehouse, BAD_DATES, rejected, load_id)


def require_valid_dates(warehouse: Warehouse, raw_df: DataFrame) -> None:
    """Raise `CheckFailedError` if any raw row has an invalid or expired date."""
    _raise_if_rejected(
        get_rejected_rows(raw_df, get_retention_cutoff(warehouse)), DAY_TEXT
    )


def load_rows(
    warehouse: Warehouse, raw_df: DataFrame, load_id: str, strict: bool = False
) -> LoadResult:
    """Ingest raw rows as a single load. Empty input writes nothing.

    Rows with an invalid or expired date are quarantined under `load_id`. With `strict`, they
    fail the load instead, before anything is written.
    """
    raw_df = conform_to_schema(raw_df)
    if strict:
        require_valid_dates(warehouse, raw_df)
    counts = materialize(with_date(raw_df).groupBy(DATE).count())
    valid_counts = filter_valid_rows(warehouse, counts)
    result = _summarize_load(
        load_id,
        valid_counts,
        sum(count for _, count in counts.subtract(valid_counts).collect()),
    )
    if result.accepted or result.quarantined:
        valid_df = spread_by_date(
            to_storage_schema(filter_valid_rows(warehouse, raw_df)), sizes=valid_counts
        )
        run_concurrently(
            warehouse.spark,
            lambda: _write_raw(warehouse, valid_df, result),
            lambda: quarantine_invalid_rows(warehouse, raw_df, load_id),
        )
    return result


def iter_loads(reloads: DataFrame) -> Iterator[tuple[DataFrame, str]]:
    """Yield the rows and load ID for each ``load_no``, oldest first."""
    for (load_no,) in sorted(collect_partitions(reloads, "load_no")):
        yield reloads.filter(col("load_no") == load_no), f"reload-{load_no}"


class ParsedDelivery(NamedTuple):
    """Parsed files: raw `rows` to write, their counts by date (`sizes`) and `rejected` lines."""

    rows: DataFrame
    sizes: DataFrame
    rejected: DataFrame


def classify_lines(warehouse: Warehouse, lines: DataFrame) -> ParsedDelivery:
    """Split file lines into accepted rows and rejected lines."""
    layouts = broadcast_if_small(deliveries.file_layouts(file_headers(lines)))
    lines_with_layout = deliveries.laid_out(lines, layouts, "source_file")
    cutoff = get_retention_cutoff(warehouse)
    line_counts = materialize(
        deliveries.line_tallies(lines_with_layout, cutoff, *FILE_COLUMNS)
    )
    valid_counts = line_counts.filter(col("reason").isNull()).select(
        DATE, col("copies").alias("count")
    )
    accepted = filter_since(deliveries.accepted_lines(lines_with_layout), cutoff)
    valid_df = spread_by_date(
        deliveries.typed_rows(accepted, *FILE_COLUMNS, DATE), sizes=valid_counts
    )
    return ParsedDelivery(
        to_storage_schema(valid_df),
        valid_counts,
        line_counts.filter(col("reason").isNotNull()).drop(DATE),
    )


def derive_load_id(path: str) -> str:
    """Derive a deterministic load ID from a file or directory path."""
    return "files_" + hashlib.sha256(path.rstrip("/").encode()).hexdigest()[:16]


def ingest_csv(warehouse: Warehouse, path: str, strict: bool = False) -> LoadResult:
    """Ingest a CSV file, or all files under a directory, as a single load.

    Lines from files missing required columns, and lines with an invalid or expired date, are
    quarantined. With `strict`, they fail the load instead, before anything is written. Input with
    no data lines writes nothing.
    """
    valid_df, valid_counts, rejected = classify_lines(
        warehouse, read_lines(warehouse.spark, path)
    )
    if strict:
        _raise_if_rejected(rejected, "source_file")
    load_id = derive_load_id(path)
    result = _summarize_load(
        load_id, valid_counts, rejected.agg(F.sum("copies")).first()[0] or 0
    )
    if result.accepted or result.quarantined:
        run_concurrently(
            warehouse.spark,
            lambda: _write_raw(warehouse, valid_df, result),
            lambda: quarantine(warehouse, BAD_LINES, rejected, load_id),
        )
    return result


def restore_files(archive: DataFrame, landing_dir: str) -> None:
    """Restore archived deliveries to a new landing directory so they can be reingested."""
    write_files(deliveries.archived_files(archive), landing_dir)


def ingest_latest(
    warehouse: Warehouse, delivery_log: DataFrame, archive: DataFrame
) -> DataFrame:
    """Rebuild the raw table from the latest delivery of each file name.

    Returns the stored row count and total volume for each file name.
    """
    latest = deliveries.latest_deliveries(delivery_log)
    headers = deliveries.archive_headers(archive).join(latest, "file_id", "left_semi")
    lines = deliveries.laid_out(
        archive, broadcast_if_small(deliveries.file_layouts(headers))
    )
    accepted = filter_since(
        deliveries.accepted_lines(lines), get_retention_cutoff(warehouse)
    )
    valid_df = deliveries.typed_rows(accepted, "file_id", DATE)
    warehouse.overwrite(
        RAW,
        to_storage_schema(
            spread_by_date(valid_df, sizes=accepted.groupBy(DATE).count())
        ),
    )

    file_stats = (
        warehouse.read(RAW)
        .groupBy("file_id")
        .agg(F.count("*").alias("row_count"), total_volume().alias("total_volume"))
    )
    return (
        latest.join(file_stats, "file_id", "left")
        .fillna(0, "row_count")
        .select("file_name", "file_id", "deliveries", "row_count", "total_volume")
    )


def ingest_checked(
    warehouse: Warehouse, delivery_log: DataFrame, archive: DataFrame
) -> DataFrame:
    """Store each file in full under the date of its first row and validate its declared counts.

    Returns one row per logged file. ``status`` is 'skipped' if the file has no such date,
    'passed' if the stored row and region counts match the declared ones, and 'failed' otherwise.
    """
    warehouse.overwrite(CHECKED_DELIVERIES, deliveries.rows_under_first_date(archive))

    file_stats = (
        warehouse.read(CHECKED_DELIVERIES)
        .groupBy("file_id", "table_name")
        .agg(
            F.count("*").alias("row_count"),
            count_distinct(REGION).alias("region_count"),
        )
    )
    counts_match = (col("row_count") == col("declared_rows")) & (
        col("region_count") == coalesce("declared_regions", lit(DEFAULT_REGION_COUNT))
    )
    status = (
        when(col("table_name").isNull(), "skipped")
        .when(counts_match, "passed")
        .otherwise("failed")
    )
    return delivery_log.join(file_stats, "file_id", "left").select(
        "file_id", status.alias("status"), "table_name", "row_count", "region_count"
    )


def create_day_views(
    warehouse: Warehouse,
    table: Table = RAW,
    only: Collection[Partition] | None = None,
    temporary: bool = False,
) -> None:
    """Create a ``raw_traffic_yyyy_MM_dd`` view over each daily partition.

    `table` is the raw table or the checked deliveries table; `only` selects a subset of its days.
    With `temporary`, the views are session-scoped and need no database prefix.
    """
    if not warehouse.exists(table):
        return
    partition_col = table.partition_by[0]
    view_name_expr = (
        raw_table_name(col(partition_col))
        if partition_col == DATE
        else col(partition_col)
    )
    days = collect_partitions(
        warehouse.partition_values(table), view_name_expr, partition_col
    )
    view_tasks = (
        partial(
            warehouse.create_view,
            view_name,
            table,
            f"{partition_col} = {sql_literal(day)}",
            temporary,
        )
        for view_name, day in days
        if only is None or (day,) in only
    )
    run_concurrently(warehouse.spark, *view_tasks)
