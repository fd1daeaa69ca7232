"""The Silver layer: the cleaned fact table and the four dimensions of the star schema."""

import datetime
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_date, when

from slotflow.operators import dimensions, register
from slotflow.operators.cleaning import conform_to_schema, unpivot_to_facts
from slotflow.operators.days import order_by_date, spread_by_date
from slotflow.operators.relational import join_null_safe
from slotflow.plans.bronze import (
    filter_valid_rows,
    quarantine_invalid_rows,
    require_valid_dates,
)
from slotflow.plans.handover import get_pending_dates, mark_done, mark_pending
from slotflow.plans.retention import read_expired_rows, get_retention_cutoff
from slotflow.plans.waves import split_into_chunks, compute_chunk_boundaries
from slotflow.schema import DATE, LANE, MONTH
from slotflow.session import run_concurrently
from slotflow.sources.appends import replace_days, require_no_open_batch
from slotflow.sources.partitions import (
    Partition,
    to_date_partitions,
    to_month_partitions,
    collect_partitions,
)
from slotflow.sources.scratch import materialize
from slotflow.sources.warehouse import Warehouse
from slotflow.tables import (
    DETECTOR_ACTIVITY,
    DIM_DETECTOR,
    DIM_REGION,
    DIM_SITE,
    DIM_TIME,
    FACT,
    RAW,
    ROSTER,
    Table,
)

# Each chunk rescans the raw rows. With three, each shuffle is half the size of the fact table.
_FACT_CHUNKS = 3


def _build_partition_facts(
    raw_df: DataFrame, partitions: Collection[Partition]
) -> DataFrame:
    """Build the facts for raw `partitions`, shuffling only if a date has multiple batches."""
    one_batch_per_date = len({partition[0] for partition in partitions}) == len(
        partitions
    )
    return unpivot_to_facts(
        raw_df, order_by_date if one_batch_per_date else spread_by_date
    )


def build_facts(warehouse: Warehouse, raw_df: DataFrame) -> None:
    """Overwrite the fact table from dated raw rows, shuffling them before the unpivot."""
    date_counts_df = materialize(raw_df.groupBy(DATE).count())
    chunks = split_into_chunks(
        raw_df, compute_chunk_boundaries(dict(date_counts_df.collect()), _FACT_CHUNKS)
    )
    repartition = partial(spread_by_date, sizes=date_counts_df)
    warehouse.overwrite(
        FACT, *(unpivot_to_facts(chunk, repartition) for chunk in chunks)
    )


def build_silver(
    warehouse: Warehouse, raw_table: str = RAW.name, strict: bool = False
) -> None:
    """Overwrite the fact table and the dimensions from a raw table or view in the warehouse.

    Nothing is written if the source is missing. Invalid rows are quarantined; with `strict` they
    fail the build before any write.
    """
    raw_df = conform_to_schema(warehouse.read(RAW.named(raw_table)))
    if strict:
        require_valid_dates(warehouse, raw_df)
    valid_df = filter_valid_rows(warehouse, raw_df)
    require_no_open_batch(warehouse)
    mark_pending(warehouse, "gold", get_pending_dates(warehouse, "silver"))
    source = warehouse.table(raw_table)
    is_date_partitioned = (
        source.partition_by == RAW.partition_by and (DATE, "date") in raw_df.dtypes
    )

    def write_facts() -> None:
        if is_date_partitioned:
            warehouse.overwrite(
                FACT, _build_partition_facts(valid_df, warehouse.partitions(source))
            )
        else:
            build_facts(warehouse, valid_df)

    def build_dimensions() -> None:
        warehouse.overwrite(ROSTER, _build_roster(warehouse, raw_df))
        dates_df = (
            filter_valid_rows(warehouse, warehouse.partition_values(source))
            if is_date_partitioned
            else valid_df
        )
        write_dimensions(warehouse, dates_df)

    run_concurrently(
        warehouse.spark,
        write_facts,
        build_dimensions,
        lambda: quarantine_invalid_rows(warehouse, raw_df, f"table-{raw_table}"),
    )
    mark_done(warehouse, "silver")


def _build_roster(
    warehouse: Warehouse, raw_df: DataFrame, months: Collection[Partition] | None = None
) -> DataFrame:
    """Build the roster for whole months, keeping existing entries for months with expired days."""
    roster_df = dimensions.build_lane_roster(raw_df)
    cutoff_date = get_retention_cutoff(warehouse)
    if cutoff_date == datetime.date.min or not warehouse.exists(ROSTER):
        return roster_df
    month_start = when(col("year") > 0, make_date(*MONTH, lit(1)))
    retained_df = warehouse.read(ROSTER, months).filter(month_start < cutoff_date)
    return materialize(roster_df.unionByName(retained_df).distinct())


def _filter_dated_members(roster_df: DataFrame) -> DataFrame:
    return roster_df.filter(col("year") != dimensions.UNDATED_MONTH[0])


def _next_detector_id(warehouse: Warehouse) -> int:
    """Return the next detector id, never reusing the id of a deleted lane."""
    max_id = warehouse.read(DIM_DETECTOR).agg(F.max("detector_id")).first()[0]
    stored_next_id = warehouse.properties(DIM_DETECTOR).get("next_id", 0)
    return stored_next_id if max_id is None else max(max_id + 1, stored_next_id)


def write_dimensions(warehouse: Warehouse, dates_df: DataFrame) -> None:
    """Synchronize the dimensions with the stored roster, `dates_df` and all expired dates.

    The roster has one row per lane and month, so this never scans the historical counts. Lanes
    already in the detector dimension keep their ids and attributes.
    """
    roster_df, time_df = warehouse.read(ROSTER), dimensions.build_time_dimension(
        dates_df
    )
    if (expired_df := read_expired_rows(warehouse, DIM_TIME)) is not None:
        time_df = time_df.unionByName(expired_df).distinct()

    def write_detectors() -> None:
        if not warehouse.exists(DIM_DETECTOR):
            add_detectors(warehouse, _filter_dated_members(roster_df))
            return
        existing_df = warehouse.read(DIM_DETECTOR)
        next_id = _next_detector_id(warehouse)
        detectors_df = dimensions.synchronize_detectors(
            existing_df, _filter_dated_members(roster_df), next_id
        )
        warehouse.overwrite(DIM_DETECTOR, detectors_df, next_id=next_id)

    run_concurrently(
        warehouse.spark,
        write_detectors,
        lambda: warehouse.overwrite(DIM_REGION, dimensions.regions(roster_df)),
        lambda: warehouse.overwrite(
            DIM_SITE, dimensions.build_site_dimension(roster_df)
        ),
        lambda: warehouse.overwrite(DIM_TIME, time_df),
    )


def refresh_silver(warehouse: Warehouse, dates: Collection[Partition]) -> None:
    """Rebuild the facts for the given dates from the raw table and update the dimensions."""

    def refresh_facts() -> None:
        batch_partitions = warehouse.partitions(RAW, dates)
        date_partitions = {partition[:1] for partition in batch_partitions}
        facts_df = _build_partition_facts(
            warehouse.read(RAW, date_partitions), batch_partitions
        )
        replace_days(warehouse, FACT, facts_df, date_partitions)

    def refresh_dimensions() -> None:
        months = to_month_partitions(dates)
        raw_df = warehouse.read(RAW, to_date_partitions(months))
        warehouse.replace_partitions(ROSTER, _build_roster(warehouse, raw_df, months))
        write_dimensions(warehouse, warehouse.partition_values(RAW))

    run_concurrently(warehouse.spark, refresh_facts, refresh_dimensions)


def _find_missing_rows(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    partitions: Collection[Partition] | None = None,
) -> DataFrame | None:
    """Return the rows of `df` missing from the table (or its `partitions`), or None if none are."""
    if not warehouse.exists(table):
        return df
    existing_df = warehouse.read(table, partitions)
    missing_df = materialize(join_null_safe(df, existing_df, df.columns, "left_anti"))
    return None if missing_df.isEmpty() else missing_df


def add_detectors(warehouse: Warehouse, df: DataFrame) -> int:
    """Append new lanes in `df` to the detector dimension and return their starting id."""
    if not warehouse.exists(DIM_DETECTOR):
        warehouse.overwrite(DIM_DETECTOR, dimensions.build_detector_dimension(df))
        return 0
    first_id = _next_detector_id(warehouse)
    new_lanes_df = materialize(
        dimensions.find_new_lanes(warehouse.read(DIM_DETECTOR), df)
    )
    if not new_lanes_df.isEmpty():
        warehouse.append(
            DIM_DETECTOR,
            dimensions.build_detector_dimension(new_lanes_df, first_id=first_id),
        )
    return first_id


def extend_dimensions(
    warehouse: Warehouse, raw_df: DataFrame, dates_df: DataFrame
) -> None:
    """Append new dimension members from `raw_df`, whose valid dates are given by `dates_df`.

    Dimensions with no new members are not written. The roster is updated last, so that retrying an
    interrupted run detects the same new members.
    """

    def append_missing_rows(table: Table, df: DataFrame) -> None:
        if (missing_df := _find_missing_rows(warehouse, table, df)) is not None:
            warehouse.append(table, missing_df)

    def add_members() -> None:
        months = to_month_partitions(collect_partitions(dates_df, DATE)) | {
            dimensions.UNDATED_MONTH
        }
        roster_df = dimensions.build_lane_roster(raw_df)
        if not warehouse.exists(ROSTER):
            roster_df = materialize(roster_df)
        if (
            new_members_df := _find_missing_rows(warehouse, ROSTER, roster_df, months)
        ) is not None:
            run_concurrently(
                warehouse.spark,
                lambda: add_detectors(warehouse, _filter_dated_members(new_members_df)),
                lambda: append_missing_rows(
                    DIM_REGION, dimensions.regions(new_members_df)
                ),
                lambda: append_missing_rows(
                    DIM_SITE, dimensions.build_site_dimension(new_members_df)
                ),
            )
            warehouse.append(ROSTER, new_members_df)

    time_df = dimensions.build_time_dimension(dates_df)
    run_concurrently(
        warehouse.spark, add_members, lambda: append_missing_rows(DIM_TIME, time_df)
    )


def enrich_detector_dimension(
    warehouse: Warehouse, register_df: DataFrame
) -> DataFrame:
    """Enrich the stored detector dimension from the lane register, preserving its rows and ids.

    Returns the enriched rows, each with the ``record_id`` that supplied its attributes.
    """
    enriched_df = materialize(
        register.enrich_detectors(warehouse.read(DIM_DETECTOR), register_df)
    )
    warehouse.overwrite(DIM_DETECTOR, enriched_df.select(*DIM_DETECTOR.columns))
    return enriched_df


def merge_detectors(warehouse: Warehouse, raw_df: DataFrame) -> DataFrame:
    """Merge lanes from dated raw rows into the detector dimension, preserving ids and attributes.

    Returns every lane with its first and last date across all merges. ``merge_action`` is
    'inserted' for a new lane, 'updated' for an existing lane also in `raw_df`, or 'kept' otherwise;
    ``previous_id`` is its id before the merge. The merge is idempotent.
    """
    activity_df = materialize(
        dimensions.merge_lane_activity(
            raw_df, warehouse.read_if_present(DETECTOR_ACTIVITY)
        )
    )
    is_new = col("detector_id") >= add_detectors(
        warehouse, activity_df.filter("reported")
    )
    warehouse.overwrite(DETECTOR_ACTIVITY, activity_df.drop("reported"))
    action = when(is_new, "inserted").when(col("reported"), "updated").otherwise("kept")
    merged_df = join_null_safe(
        warehouse.read(DIM_DETECTOR), activity_df, LANE, "left"
    ).select(
        *LANE,
        "first_date",
        "last_date",
        action.alias("merge_action"),
        when(~is_new, col("detector_id")).alias("previous_id"),
        "detector_id",
    )
    return materialize(merged_df)
