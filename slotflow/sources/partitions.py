"""Helpers for identifying the partitions a load affects, so reads and writes can skip the rest.

Tables are partitioned by calendar units only, so a partition list grows with a load's date range
rather than its row count.
"""

import calendar
import datetime
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

Partition = tuple[datetime.date | int | str, ...]


def sql_literal(value: datetime.date | int | str) -> str:
    """Format a partition value or path as a SQL literal."""
    if isinstance(value, datetime.date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(int(value))


def collect_partitions(df: DataFrame, *columns: Column | str) -> set[Partition]:
    """Collect the distinct values of the given partition columns to the driver."""
    return {tuple(row) for row in df.select(*columns).distinct().collect()}


def to_month_partitions(dates: Collection[Partition]) -> set[Partition]:
    """Return the (year, month) partitions that contain the given date partitions."""
    return {(date.year, date.month) for (date,) in dates}


def to_date_partitions(months: Collection[Partition]) -> set[Partition]:
    """Expand (year, month) partitions into one date partition per day."""
    return {
        (datetime.date(year, month, day + 1),)
        for year, month in months
        for day in range(calendar.monthrange(year, month)[1])
    }


def in_partitions(columns: Sequence[str], partitions: Collection[Partition]) -> Column:
    """Build a partition-pruning predicate for the given values of the leading `columns`.

    The per-column IN lists can be pushed down to a metastore. With multiple columns, a final
    condition restricts the match to the exact value combinations.
    """
    if not partitions:
        return lit(False)
    values_by_column = dict(zip(columns, zip(*partitions)))
    if len(values_by_column) > 1:
        path_expr = f"concat_ws('/', {', '.join(values_by_column)})"
        values_by_column[path_expr] = tuple("/".join(map(str, p)) for p in partitions)
    conditions = (
        f"{column} IN ({', '.join(map(sql_literal, sorted(set(values))))})"
        for column, values in values_by_column.items()
    )
    return expr(" AND ".join(conditions))
