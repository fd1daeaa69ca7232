"""Process a long history in chunks (waves) of consecutive dates.

Counts take several times more space in a shuffle than in a table. No shuffle on the write path
combines dates, so a job can finish one date range and free its shuffle files before starting the
next. Each chunk is a separate distributed job whose size scales with the input.
"""

import datetime
from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from slotflow.schema import DATE
from slotflow.session import in_own_session
from slotflow.sources.partitions import sql_literal
from slotflow.tables import LAYOUT_DEFAULTS

# Below this many lane-days, the overhead of another job outweighs the shuffle space saved.
MIN_DAYS_PER_WAVE = 150_000
MAX_WAVES = 8

DateSizes = Mapping[datetime.date | None, float]


def count_lane_days_by_date(rows: DataFrame, rows_per_day: int = 1) -> Counter:
    """Count the lane-days per date. The result size is bounded by the number of dates.

    Rows from `Warehouse.read_for_counting` are counted per partition, without scanning the data.
    """
    layout_columns = [name for name in LAYOUT_DEFAULTS if name in rows.columns]
    sizes = Counter()
    with in_own_session(rows.groupBy(DATE, *layout_columns).count(), {}) as counts_df:
        for date, *_, count in counts_df.collect():
            sizes[date] += count / rows_per_day
    return sizes


def compute_chunk_boundaries(
    sizes: DateSizes, max_chunks: int = MAX_WAVES
) -> list[datetime.date]:
    """Return the start date of each chunk after the first, roughly balancing their lane-days."""
    total_size = sum(sizes.values())
    num_chunks = max(1, min(max_chunks, total_size // MIN_DAYS_PER_WAVE))
    start_dates, cumulative_size = {}, 0
    for date in sorted(filter(None, sizes)):
        start_dates.setdefault(cumulative_size * num_chunks // total_size, date)
        cumulative_size += sizes[date]
    return list(start_dates.values())[1:]


def split_into_chunks(
    rows: DataFrame, boundaries: Sequence[datetime.date]
) -> list[DataFrame]:
    """Split `rows` before each date in `boundaries`. Every row is in exactly one chunk."""
    if not boundaries:
        return [rows]
    date = col(DATE)
    bounds = [expr(sql_literal(boundary)) for boundary in boundaries]
    range_filters = ((date >= start) & (date < end) for start, end in pairwise(bounds))
    return list(
        map(
            rows.where,
            (date.isNull() | (date < bounds[0]), *range_filters, date >= bounds[-1]),
        )
    )
