"""Retention for lane-level data. Region reports and dimensions keep their full history."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from slotflow.schema import DATE
from slotflow.sources.warehouse import Warehouse
from slotflow.tables import CONGESTION_FLAGS, DETECTOR_HOURLY, FACT, RAW, Table

LANE_LEVEL_TABLES = (RAW, FACT, DETECTOR_HOURLY, CONGESTION_FLAGS)

_CUTOFF_KEY = "first_kept_day"


def get_retention_cutoff(warehouse: Warehouse) -> datetime.date:
    """Return the earliest retained date. Loads reject rows dated before it."""
    return datetime.date.fromisoformat(
        warehouse.notes.get(_CUTOFF_KEY, datetime.date.min.isoformat())
    )


def read_expired_rows(warehouse: Warehouse, table: Table) -> DataFrame | None:
    """Return a full-history table's rows before the cutoff; None if there is no cutoff or table."""
    cutoff = get_retention_cutoff(warehouse)
    if cutoff == datetime.date.min or not warehouse.exists(table):
        return None
    return warehouse.read(table).filter(col(DATE) < cutoff)


def expire_before(warehouse: Warehouse, cutoff: datetime.date) -> None:
    """Drop partitions before `cutoff` from `LANE_LEVEL_TABLES` without reading or rewriting files.

    The cutoff is saved first, so a load cannot overwrite an expired date's totals with partial
    data. The cutoff never moves backward, and an interrupted run can be completed by rerunning it.
    """
    cutoff = max(cutoff, get_retention_cutoff(warehouse))
    warehouse.notes.put(_CUTOFF_KEY, cutoff.isoformat())
    for table in LANE_LEVEL_TABLES:
        expired = [
            partition
            for partition in warehouse.partitions(table)
            if partition[0] < cutoff
        ]
        warehouse.drop_partitions(table, expired)
        warehouse.drop_hidden(table)
