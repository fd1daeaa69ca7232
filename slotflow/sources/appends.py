"""Exactly-once writes to tables that batch loads overwrite by date and streams append to.

The last partition column of these tables is `BATCH`, the id of the batch that wrote the row.
Batch loads use `BATCH_LOAD_ID`. Streams use their micro-batch ids, starting at 0, so a retried
batch overwrites its own output. Other jobs allocate ids below `BATCH_LOAD_ID`.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from slotflow.errors import SlotflowError
from slotflow.sources.partitions import Partition
from slotflow.sources.warehouse import Warehouse
from slotflow.tables import BATCH, BATCH_LOAD_ID, Table

_LOWEST_BATCH_ID_KEY = "lowest_batch_id"
_OPEN_BATCH_KEY = "open_batch"


def _get_active_stream_id(warehouse: Warehouse) -> str | None:
    """Return the id of the streaming query running on this thread, if any."""
    return warehouse.spark.sparkContext.getLocalProperty("sql.streaming.queryId")


def _allocate_batch_id(warehouse: Warehouse) -> int:
    batch_id = warehouse.notes.get(_LOWEST_BATCH_ID_KEY, BATCH_LOAD_ID) - 1
    warehouse.notes.put(_LOWEST_BATCH_ID_KEY, batch_id)
    return batch_id


def get_last_committed_batch(warehouse: Warehouse, stream_id: str | None = None) -> int:
    """Return a stream's last committed micro-batch id. Defaults to the active stream."""
    return warehouse.notes.get(
        f"stream-{stream_id or _get_active_stream_id(warehouse)}", BATCH_LOAD_ID
    )


def require_no_open_batch(
    warehouse: Warehouse, allowed_batch: list | None = None
) -> None:
    """Raise if another batch is uncommitted, since its retry could undo or duplicate new writes."""
    if (pending_batch := warehouse.notes.get(_OPEN_BATCH_KEY)) not in (
        None,
        allowed_batch,
    ):
        job = f"stream {pending_batch[0]}" if pending_batch[0] else "a replay"
        raise SlotflowError(
            f"a batch of {job} is only partly stored; resume its job first"
        )


def open_batch(warehouse: Warehouse, batch_id: int) -> list:
    """Lock the layers for a batch until `commit_batch` and return ``[stream_id, batch_id]``."""
    batch_key = [_get_active_stream_id(warehouse), batch_id]
    require_no_open_batch(warehouse, batch_key)
    warehouse.notes.put(_OPEN_BATCH_KEY, batch_key)
    return batch_key


def begin_append(warehouse: Warehouse) -> int:
    """Open a batch for a non-streaming job, or resume an interrupted one, and return its id."""
    stream_id, batch_id = warehouse.notes.get(_OPEN_BATCH_KEY, (None, None))
    return open_batch(
        warehouse,
        _allocate_batch_id(warehouse) if stream_id or not batch_id else batch_id,
    )[1]


def commit_batch(warehouse: Warehouse, batch_id: int) -> None:
    """Mark a micro-batch or a `begin_append` batch as committed, so it is not written again."""
    if stream_id := _get_active_stream_id(warehouse):
        warehouse.notes.put(f"stream-{stream_id}", batch_id)
    if warehouse.notes.get(_OPEN_BATCH_KEY) == [stream_id, batch_id]:
        warehouse.notes.put(_OPEN_BATCH_KEY, None)


def bind_table_to_stream(warehouse: Warehouse, table: Table, df: DataFrame) -> None:
    """Prepare the table and bind it to the active stream, as batch ids are per checkpoint."""
    warehouse.prepare(table, df)
    stream_id = _get_active_stream_id(warehouse)
    owner_id = warehouse.properties(table).get("stream")
    if stream_id and not owner_id:
        warehouse.set_properties(table, stream=stream_id)
    elif stream_id and stream_id != owner_id:
        raise SlotflowError(
            f"{table.name} holds the batches of another stream or checkpoint"
        )


def append_batch(
    warehouse: Warehouse, table: Table, df: DataFrame, batch_id: int
) -> None:
    """Append a batch idempotently, overwriting the output of any earlier attempt."""
    bind_table_to_stream(warehouse, table, df)
    warehouse.replace_partitions(table, df.withColumn(BATCH, lit(batch_id)))


def replace_days(
    warehouse: Warehouse, table: Table, df: DataFrame, dates: Collection[Partition]
) -> None:
    """Replace all data for `dates` with `df`, regardless of which batches wrote it."""
    require_no_open_batch(warehouse)
    warehouse.replace_partitions(table, df)
    stale_partitions = [
        p for p in warehouse.partitions(table, dates) if p[-1] != BATCH_LOAD_ID
    ]
    warehouse.drop_partitions(table, stale_partitions)


def get_committed_partitions(
    warehouse: Warehouse, table: Table, dates: Collection[Partition] | None = None
) -> set[Partition]:
    """Return the partitions of committed batches, which are safe to rewrite."""
    warehouse.require(table)
    if table.partition_by[-1:] != (BATCH,):
        raise SlotflowError(f"{table.name} is not stored batch by batch")
    last_committed = get_last_committed_batch(
        warehouse, warehouse.properties(table).get("stream")
    )
    stream_id, open_id = warehouse.notes.get(_OPEN_BATCH_KEY, (None, None))
    partitions = warehouse.partitions(table, dates)
    return {
        p
        for p in partitions
        if p[-1] <= last_committed and (stream_id or p[-1] != open_id)
    }


def rewrite_partitions(
    warehouse: Warehouse,
    table: Table,
    old_partitions: Collection[Partition],
    df: DataFrame,
) -> None:
    """Rewrite `old_partitions` as a single batch. A failure cannot lose or duplicate rows."""
    batch_id = _allocate_batch_id(warehouse)
    new_partitions = {(*partition[:-1], batch_id) for partition in old_partitions}
    warehouse.exchange_partitions(
        table, old_partitions, new_partitions, df.withColumn(BATCH, lit(batch_id))
    )
