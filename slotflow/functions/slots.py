"""Expressions over all 96 slots of a day.

These use SQL strings so that each expression is built in one call. The Column API would need
several hundred calls into the JVM.
"""

import itertools

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    expr,
    floor,
    get,
    lit,
    when,
)

from slotflow.schema import SLOT_COLUMNS, SLOT_MINUTES, SLOTS_PER_DAY, SLOTS_PER_HOUR

# Spark generates one method per aggregate. This limit keeps each method small enough to be
# JIT-compiled, which makes a daily total four times faster than a single sum of 96 terms.
_TERMS_PER_AGGREGATE = 12

_CLAMP_TEMPLATE = "if({column} < 0, 0, {column})"


def _render_slot_exprs(template: str) -> list[str]:
    return [
        template.format(column=name, slot=slot)
        for slot, name in enumerate(SLOT_COLUMNS)
    ]


def _chunks(template: str) -> list[tuple[str, ...]]:
    return list(itertools.batched(_render_slot_exprs(template), _TERMS_PER_AGGREGATE))


def _sum_all_slots(template: str) -> Column:
    return expr(" + ".join(f"sum({' + '.join(chunk)})" for chunk in _chunks(template)))


def map_slots(template: str) -> Column:
    """Build an array of one SQL expression per slot, substituting ``{column}`` and ``{slot}``."""
    return expr(f"array({', '.join(_render_slot_exprs(template))})")


def slot_array() -> Column:
    """Return a row's raw slot counts as an array."""
    return map_slots("{column}")


def packed_slots() -> Column:
    """Serialize a row's raw counts as a comma-separated string, with nulls as empty fields."""
    return array_join(slot_array().cast("array<string>"), ",", "")


def clamp(volume: Column) -> Column:
    """Clamp fault codes (negative counts) to 0. Unlike ``greatest``, this preserves nulls."""
    return when(volume < 0, 0).otherwise(volume)


def clamped_slots() -> dict[str, Column]:
    """Map each slot column name to its clamped expression (see `clamp`)."""
    return dict(zip(SLOT_COLUMNS, map(expr, _render_slot_exprs(_CLAMP_TEMPLATE))))


def any_slot(condition: str) -> Column:
    """Return whether any slot of a raw row satisfies a SQL `condition` on ``{column}``."""
    return coalesce(array_contains(map_slots(condition), True), lit(False))


def slot_sums() -> Column:
    """Aggregate clamped counts into an array of per-slot sums, with null for all-null slots."""
    return map_slots(f"sum({_CLAMP_TEMPLATE})")


def slot_maxima() -> Column:
    """Aggregate raw counts, including fault codes, into an array of per-slot maxima."""
    return map_slots("max({column})")


def max_slot_volume() -> Column:
    """Aggregate to the maximum raw count across all slots, or null if all counts are null."""
    maxima = (f"max(greatest({', '.join(chunk)}))" for chunk in _chunks("{column}"))
    return expr(f"greatest({', '.join(maxima)})")


def count_slots_where(condition: str) -> Column:
    """Count the slots where any row in the group satisfies a SQL `condition` on ``{column}``.

    Rows are aggregated into bitmasks with one bit per slot to avoid shuffling the counts.
    """
    bits = _chunks(
        f"if({condition}, shiftleft(1, {{slot}} % {_TERMS_PER_AGGREGATE}), 0)"
    )
    return expr(" + ".join(f"bit_count(bit_or({' | '.join(chunk)}))" for chunk in bits))


def total_volume_or_zero() -> Column:
    """Sum all vehicle counts in the group, treating fault codes and nulls as 0."""
    return _sum_all_slots("greatest({column}, 0L)")


def fault_code_sum() -> Column:
    """Sum the group's negative counts (the fault codes removed during cleaning)."""
    return _sum_all_slots("least({column}, 0L)")


def count_non_null_slots() -> Column:
    """Count the non-null slot values in the group."""
    return _sum_all_slots("int({column} is not null)")


def total_volume() -> Column:
    """Sum the clamped counts in the group, returning null if all are null."""
    return when(count_non_null_slots() > 0, total_volume_or_zero())


def time_label(slot: Column) -> Column:
    """Return a slot's start time as ``HH:MM``, using a lookup to avoid per-row formatting."""
    start_times = (divmod(index * SLOT_MINUTES, 60) for index in range(SLOTS_PER_DAY))
    labels = ", ".join(f"'{hours:02d}:{minutes:02d}'" for hours, minutes in start_times)
    return get(expr(f"array({labels})"), slot.cast("int"))


def clock_hour(slot: Column) -> Column:
    """Return the hour of day (0 to 23) containing a slot."""
    return floor(slot / SLOTS_PER_HOUR).cast("int")


def slots_of_hour(volumes: Column | str, hour: Column | int) -> Column:
    """Slice the four slots of `hour` from a daily volume array."""
    return F.slice(volumes, hour * SLOTS_PER_HOUR + 1, SLOTS_PER_HOUR)
