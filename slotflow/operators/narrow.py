"""Downcast counts to the smallest integer type that fits for the duration of a shuffle or sort.

Spark uses eight bytes per column in a row, but stores array elements at their native width. The
type is chosen per row, so the cast is lossless and a large count does not widen other rows.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_min, coalesce, col, when

from slotflow.functions.slots import slot_array
from slotflow.functions.text import quoted_name
from slotflow.schema import SLOT_COLUMNS

ShuffleFn = Callable[[DataFrame], DataFrame]

_INT_TYPE_BOUNDS = {"tinyint": 2**7, "smallint": 2**15}


def shuffle_downcast_volumes(days: DataFrame, shuffle_fn: ShuffleFn) -> DataFrame:
    """Downcast the ``volumes`` array, shuffle or sort with `shuffle_fn`, then restore its type.

    The ``volumes`` column is not available to `shuffle_fn`.
    """
    low = array_min("volumes")
    high = array_max("volumes")
    candidate_types = (
        when((low >= -bound) & (high < bound), dtype)
        for dtype, bound in _INT_TYPE_BOUNDS.items()
    )
    volumes = col("volumes")
    narrowest_type = col("narrowest")
    typed_columns = {
        f"{dtype}_volumes": when(
            narrowest_type == dtype, volumes.cast(f"array<{dtype}>")
        )
        for dtype in _INT_TYPE_BOUNDS
    }
    typed_columns["wide_volumes"] = when(narrowest_type.isNull(), volumes)
    downcast = days.withColumn("narrowest", coalesce(*candidate_types)).withColumns(
        typed_columns
    )
    restored = coalesce(
        *(col(name).cast(dict(days.dtypes)["volumes"]) for name in typed_columns)
    )
    shuffled = shuffle_fn(downcast.drop("volumes", "narrowest")).withColumn(
        "volumes", restored
    )
    return shuffled.selectExpr(*map(quoted_name, days.columns))


def shuffle_downcast_counts(rows: DataFrame, shuffle_fn: ShuffleFn) -> DataFrame:
    """Apply `shuffle_downcast_volumes` to counts stored in slot columns or an array.

    Rows with any other schema are passed to `shuffle_fn` unchanged.
    """
    dtypes = dict(rows.dtypes)
    if dtypes.get("volumes") == "array<int>":
        return shuffle_downcast_volumes(rows, shuffle_fn)
    if any(dtypes.get(name) != "int" for name in SLOT_COLUMNS) or "volumes" in map(
        str.lower, dtypes
    ):
        return shuffle_fn(rows)
    days = shuffle_downcast_volumes(
        rows.withColumn("volumes", slot_array()).drop(*SLOT_COLUMNS), shuffle_fn
    )
    slot_exprs = {
        name: f"volumes[{slot}] AS {name}" for slot, name in enumerate(SLOT_COLUMNS)
    }
    return days.selectExpr(
        *(slot_exprs.get(name, quoted_name(name)) for name in rows.columns)
    )
