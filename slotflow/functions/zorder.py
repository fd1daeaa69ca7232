"""Z-order sort keys that preserve data locality across multiple columns.

Keys interleave ternary digits, so the top level of the curve splits each column into thirds. With
27 files, a filter on any of three columns can skip most of them. Binary digits would need 64 files.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor

RADIX = 3
DIGITS = 3
BUCKETS = RADIX**DIGITS


def _spread_digits(number: int, stride: int) -> int:
    powers = (RADIX**position for position in range(DIGITS))
    return sum(number // power % RADIX * power**stride for power in powers)


def _binary_search(
    column: str, bounds: Sequence[int], bucket_values: Sequence[int]
) -> str:
    """Build SQL that returns the bucket value for the first bound the column does not exceed."""
    if not bounds:
        return str(bucket_values[0])
    middle = len(bounds) // 2
    upper_sql = _binary_search(
        column, bounds[middle + 1 :], bucket_values[middle + 1 :]
    )
    lower_sql = _binary_search(column, bounds[:middle], bucket_values[: middle + 1])
    return f"if({column} > {bounds[middle]}, {upper_sql}, {lower_sql})"


def z_value(bounds: Mapping[str, Sequence[int]]) -> Column:
    """Interleave the digits of each column's bucket number. Nulls go in the first bucket.

    `bounds` maps each column to the ascending upper bounds of its `BUCKETS`, excluding the last.
    Using quantiles as bounds weights all columns equally, regardless of range and skew.
    """
    terms = []
    for offset, (column, upper_bounds) in enumerate(reversed(list(bounds.items()))):
        buckets = range(len(upper_bounds) + 1)
        bucket_values = [
            _spread_digits(bucket, len(bounds)) * RADIX**offset for bucket in buckets
        ]
        terms.append(_binary_search(column, upper_bounds, bucket_values))
    return expr(" + ".join(terms))


def z_block(z: Column, num_columns: int) -> Column:
    """Return the top-level block of a `z_value`: which third of each column a row falls in."""
    return floor(z / RADIX ** (num_columns * (DIGITS - 1)))
