"""Current and historical detector attributes from the manually maintained lane register."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    lag,
    last,
    lead,
    lit,
    max_by,
    row_number,
    struct,
)

from slotflow.functions.text import normalize_label
from slotflow.operators.dimensions import LANE_ATTRIBUTES
from slotflow.operators.relational import union_all
from slotflow.schema import DATE, LANE

LABEL_COLUMNS = ("lane_type", "movement_direction")


def _normalize_labels(records: DataFrame) -> DataFrame:
    return records.withColumns(
        {label: normalize_label(col(label)) for label in LABEL_COLUMNS}
    )


def get_current_records(records: DataFrame) -> DataFrame:
    """Return each lane's latest record by ``valid_from``; ties go to the highest ``record_id``."""
    latest = max_by(
        struct("record_id", *LANE_ATTRIBUTES), struct("valid_from", "record_id")
    )
    return _normalize_labels(
        records.groupBy(*LANE).agg(latest.alias("record")).select(*LANE, "record.*")
    )


def _get_latest_daily_records(records: DataFrame) -> DataFrame:
    """Return the most recently entered ``labels`` for each lane and ``valid_from``."""
    latest = max_by(struct(*LABEL_COLUMNS), "record_id")
    return (
        _normalize_labels(records)
        .groupBy(*LANE, "valid_from")
        .agg(latest.alias("labels"))
    )


def enrich_detectors(dimension: DataFrame, records: DataFrame) -> DataFrame:
    """Enrich the detector dimension with each lane's current attributes and ``record_id``."""
    return dimension.drop(*LANE_ATTRIBUTES).join(
        get_current_records(records), list(LANE), "left"
    )


def build_label_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per period of unchanged lane type and direction.

    ``valid_to`` is exclusive, and null for the current period.
    """
    lane_window = Window.partitionBy(*LANE).orderBy("valid_from")
    has_changed = ~lag("labels").over(lane_window).eqNullSafe(col("labels"))
    valid_to = lead("valid_from").over(lane_window)
    return (
        _get_latest_daily_records(records)
        .withColumn("changed", has_changed)
        .filter("changed")
        .select(
            *LANE,
            row_number().over(lane_window).alias("version_no"),
            "valid_from",
            valid_to.alias("valid_to"),
            "labels.*",
            valid_to.isNull().alias("is_current"),
        )
    )


def with_labels_as_of(lane_days: DataFrame, records: DataFrame) -> DataFrame:
    """Add the lane type and direction as of each row's date; null before the first record.

    This as-of join unions rows and records and forward-fills the labels per lane, avoiding join
    fan-out. Aggregate the rows to daily grain first: each lane is processed by a single task.
    """
    daily_records = _get_latest_daily_records(records).withColumnRenamed(
        "valid_from", DATE
    )
    timeline = union_all(
        lane_days.withColumn("is_entry", lit(False)),
        daily_records.withColumn("is_entry", lit(True)),
    )
    fill_window = (
        Window.partitionBy(*LANE)
        .orderBy(DATE, desc("is_entry"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.withColumn(
            "labels", last("labels", ignorenulls=True).over(fill_window)
        )
        .filter(~col("is_entry"))
        .select(*lane_days.columns, "labels.*")
    )
