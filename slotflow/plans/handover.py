"""Track date partitions that changed upstream and are pending in the next layer.

Dates are marked pending before they change and cleared once processed, so a run in another
process, or after a crash, can resume without diffing tables.
"""

import datetime
from collections.abc import Collection

from slotflow.sources.partitions import Partition
from slotflow.sources.warehouse import Warehouse


def get_pending_dates(warehouse: Warehouse, layer: str) -> set[Partition]:
    """Return the dates for which `layer` ('silver' or 'gold') is behind its upstream layer."""
    iso_dates = warehouse.notes.get(f"due_in_{layer}", ())
    return {(datetime.date.fromisoformat(iso_date),) for iso_date in iso_dates}


def _store(warehouse: Warehouse, layer: str, dates: set[Partition]) -> None:
    warehouse.notes.put(
        f"due_in_{layer}", sorted(date.isoformat() for (date,) in dates)
    )


def mark_pending(
    warehouse: Warehouse, layer: str, dates: Collection[Partition]
) -> None:
    """Mark `dates` as pending for `layer`. Call this before changing them upstream."""
    _store(warehouse, layer, get_pending_dates(warehouse, layer) | set(dates))


def mark_done(
    warehouse: Warehouse, layer: str, dates: Collection[Partition] | None = None
) -> None:
    """Mark `dates` as processed by `layer`, or all pending dates if `dates` is None."""
    _store(
        warehouse,
        layer,
        set() if dates is None else get_pending_dates(warehouse, layer) - set(dates),
    )
