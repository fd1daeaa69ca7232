"""Convert raw rows to facts: cast types, parse dates, clean fault codes and unpivot slots."""

import datetime
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    map_from_arrays,
    posexplode,
    posexplode_outer,
    regexp_replace,
    sha2,
    shiftleft,
    shiftright,
    when,
)

from slotflow.errors import CheckFailedError
from slotflow.functions.dates import day_problem, expiry_reason, parse_day
from slotflow.functions.slots import (
    clamp,
    clamped_slots,
    packed_slots,
    slot_array,
    time_label,
)
from slotflow.functions.text import parse_integer, quoted_name
from slotflow.schema import (
    DATE,
    DAY_TEXT,
    DETECTOR,
    ORIGIN_TYPES,
    RAW_TYPES,
    REGION,
    REQUIRED_TYPES,
    SITE,
    SLOT,
    SLOT_COLUMNS,
)

# Null flag bit of a packed reading. The lower bits hold the slot and the higher bits the count.
_NULL_COUNT_SENTINEL = 128
PACKED_SLOT = f"int(reading & {_NULL_COUNT_SENTINEL - 1})"


def conform_to_schema(raw_df: DataFrame) -> DataFrame:
    """Convert raw columns with an inferred schema to their declared names and types.

    Values that cannot be cast become null, as they do when loading a CSV file.
    """
    actual = {name.lower(): (name, dtype) for name, dtype in raw_df.dtypes}
    if missing := [name for name in REQUIRED_TYPES if name not in actual]:
        raise CheckFailedError(f"the raw rows lack the columns {', '.join(missing)}")
    casts = {}
    for name, dtype in RAW_TYPES.items():
        if name in actual and actual[name] != (name, dtype):
            text = col(name).cast("string")
            int_text = (
                regexp_replace(text, r"\.0\z", "")
                if actual[name][1] == "double"
                else text
            )
            converted = text if dtype == "string" else parse_integer(int_text, dtype)
            casts[name] = col(name) if actual[name][1] == dtype else converted
    return raw_df.withColumns(casts) if casts else raw_df


def to_storage_schema(df: DataFrame) -> DataFrame:
    """Project raw rows from any source onto the raw table's schema.

    Missing optional columns are filled with null. Undeclared columns are stored by name in the
    ``extra_columns`` map, so a new source column never changes the table schema.
    """
    schema = (
        RAW_TYPES | ORIGIN_TYPES | {"extra_columns": "map<string,string>", DATE: "date"}
    )
    cols = df.columns
    if extra_cols := [name for name in cols if name not in schema]:
        values = array(*(col(quoted_name(name)).cast("string") for name in extra_cols))
        names = lit([name.lower() for name in extra_cols])
        df = df.withColumn("extra_columns", map_from_arrays(names, values))
        cols = df.columns
    return df.selectExpr(
        *(
            name if name in cols else f"NULL::{dtype} AS {name}"
            for name, dtype in schema.items()
        )
    )


def with_date(raw_df: DataFrame) -> DataFrame:
    """Add ``date``, which is null if parsing fails. An existing date-typed column is preserved."""
    if (DATE, "date") in raw_df.dtypes:
        return raw_df
    return raw_df.withColumn(DATE, parse_day(col(DAY_TEXT)))


def filter_valid_dates(raw_df: DataFrame) -> DataFrame:
    """Add ``date`` and keep the rows where it is valid. Most operators take this as input."""
    return with_date(raw_df).filter(col(DATE).isNotNull())


def filter_since(df: DataFrame, start_date: datetime.date) -> DataFrame:
    """Keep rows dated on or after `start_date`."""
    return (
        df
        if start_date == datetime.date.min
        else df.filter(expiry_reason(start_date).isNull())
    )


def get_rejected_rows(
    raw_df: DataFrame, start_date: datetime.date = datetime.date.min
) -> DataFrame:
    """Return the raw rows dropped by `filter_valid_dates` or `filter_since`, with a ``reason``."""
    parse_error = coalesce(day_problem(col(DAY_TEXT)), lit("missing"))
    reason = when(col(DATE).isNull(), parse_error).otherwise(expiry_reason(start_date))
    # Filter on the date alone so Spark can prune the partitions of a stored table.
    rejected_df = with_date(raw_df).filter(
        col(DATE).isNull() | expiry_reason(start_date).isNotNull()
    )
    return rejected_df.withColumn("reason", reason).drop(DATE)


def clean_negatives(raw_df: DataFrame) -> DataFrame:
    """Replace fault codes with 0, preserving the grain of one row per detector and day."""
    return raw_df.withColumns(clamped_slots())


def pack_slots(raw_df: DataFrame) -> DataFrame:
    """Replace the 96 slot columns with the string column ``volumes``, for display or comparison."""
    packed_df = raw_df.withColumn(SLOT_COLUMNS[0], packed_slots())
    return packed_df.withColumnRenamed(SLOT_COLUMNS[0], "volumes").drop(
        *SLOT_COLUMNS[1:]
    )


def unpivot(df: DataFrame) -> DataFrame:
    """Unpivot each dated row into exactly 96 rows of slot and raw count, without a shuffle."""
    return df.select(
        SITE, DATE, DETECTOR, REGION, posexplode(slot_array()).alias(SLOT, "volume")
    )


def day_key() -> Column:
    """Build the key prefix shared by all 96 facts of a detector and date, for use in `fact_id`."""
    return concat_ws("-", SITE, DATE, DETECTOR)


def fact_id(day: Column, slot: Column) -> Column:
    """Return the SHA-256 of ``site-date-detector-slot``, skipping nulls and their separators."""
    return sha2(concat_ws("-", day, slot), 256)


def label_facts(
    readings: DataFrame, *extra_cols: str, day: Column | None = None
) -> DataFrame:
    """Convert per-slot rows to facts by clamping the volume and adding a time label and id.

    `extra_cols` are passed through. `day` is an optional precomputed `day_key`.
    """
    return readings.select(
        SITE,
        DATE,
        DETECTOR,
        REGION,
        clamp(col("volume")).alias("volume"),
        SLOT,
        time_label(col(SLOT)).alias("time_label"),
        fact_id(day_key() if day is None else day, col(SLOT)).alias("fact_id"),
        *extra_cols,
    )


def unpivot_to_facts(
    df: DataFrame, layout_fn: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Unpivot each dated row into 96 facts, preserving null counts and duplicate rows.

    `layout_fn` partitions or sorts the rows for writing, before ``volumes`` is exploded.
    """
    days = df.select(SITE, DATE, DETECTOR, REGION, slot_array().alias("volumes"))
    days = (layout_fn(days) if layout_fn else days).withColumn("day_key", day_key())
    slots = days.select("*", posexplode_outer("volumes").alias(SLOT, "volume"))
    return label_facts(slots, day=col("day_key"))


def pack_readings(df: DataFrame) -> DataFrame:
    """Bit-pack each fact's slot and count into ``reading``, and drop its time label and id.

    A day's facts then differ in two adjacent bytes, so they compress well in a shuffle.
    """
    count_bits = coalesce(
        shiftleft(col("volume").cast("bigint"), 8), lit(_NULL_COUNT_SENTINEL)
    )
    packed_df = df.withColumn("reading", count_bits + col(SLOT))
    return packed_df.drop(SLOT, "volume", "time_label", "fact_id")


def unpack_readings(df: DataFrame) -> DataFrame:
    """Restore the slot and count columns from the output of `pack_readings`."""
    reading = col("reading")
    count = when(
        reading.bitwiseAND(_NULL_COUNT_SENTINEL) == 0, shiftright(reading, 8)
    ).cast("int")
    return df.withColumns({SLOT: expr(PACKED_SLOT), "volume": count}).drop("reading")
