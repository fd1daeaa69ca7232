"""Arithmetic on array columns, such as the 96 volumes of a day."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_size,
    coalesce,
    from_json,
    lit,
    sequence,
    sqrt,
    when,
    zip_with,
)


def indices(count: int) -> Column:
    """Return the array 0, 1, ..., `count` - 1."""
    return sequence(lit(0), lit(count - 1))


def constant_matrix(rows: Sequence[Sequence[float]]) -> Column:
    """Build a constant matrix column from a single JSON literal."""
    return from_json(lit(json.dumps(rows)), "array<array<double>>")


def array_sum(values: Column | str, data_type: str = "bigint") -> Column:
    """Sum the non-null elements as SQL type `data_type`, returning 0 if there are none."""
    zero = lit(0).cast(data_type)
    return aggregate(values, zero, lambda acc, x: acc + coalesce(x, zero))


def array_sum_or_null(values: Column | str) -> Column:
    """Sum the elements with SQL ``sum`` semantics, returning null if all are null."""
    return when(array_max(values).isNotNull(), array_sum(values))


def array_sum_if_complete(values: Column | str) -> Column:
    """Sum the elements, returning null if any is null."""
    return aggregate(values, lit(0).cast("bigint"), lambda acc, x: acc + x)


def count_where(values: Column | str, condition: Callable[[Column], Column]) -> Column:
    """Count the elements that satisfy `condition`."""
    return array_size(F.filter(values, condition))


def euclidean_distance(left: Column, right: Column) -> Column:
    """Return the Euclidean distance between two equal-length arrays of doubles."""
    return sqrt(
        array_sum(zip_with(left, right, lambda a, b: (a - b) * (a - b)), "double")
    )
