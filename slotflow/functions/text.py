"""CSV field parsing and normalization of manually entered labels."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    replace,
    split,
    transform,
    trim,
    when,
)

from slotflow.functions.dates import parse_iso_date

# Matches a field and its trailing comma. Possessive quantifiers prevent backtracking and stack
# overflows on long fields. A field with malformed quoting ends at the next comma.
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'
_INTEGER_PATTERN = r"^[+-]?[0-9]++\z"
_INTEGER_LIST_PATTERN = r"^(?:[0-9-]++,)*+[0-9-]++\z"
_DECIMAL_PATTERN = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z"

# Candidate types for CSV schema inference, narrowest first, mapped to their bit flags.
_TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "date": 8}


def quoted_name(identifier: str) -> str:
    """Quote and escape a column or table name for use in SQL."""
    return "`" + identifier.replace("`", "``") + "`"


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    inner = field.substr(lit(2), length(field) - 2)
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)


def csv_fields(line: Column, needed: Column | None = None) -> Column:
    """Split a CSV line into any number of unquoted fields, without trimming whitespace.

    If `needed` is set, anything after that many fields may be left unsplit.
    """
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(_CSV_FIELD_PATTERN), 1
    )
    plain_fields = split(line, ",", -1 if needed is None else needed + 1)
    return when(line.contains('"'), transform(quoted_fields, _unquote)).otherwise(
        plain_fields
    )


def parse_header(header: Column) -> Column:
    """Parse a header line into lowercase column names."""
    return transform(csv_fields(header), lambda name: lower(name))


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def parse_integer(text: Column, kind: str = "int") -> Column:
    """Parse optionally signed ASCII digits as SQL type `kind`; null if invalid or out of range."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(kind))


def parse_integers(texts: Column) -> Column:
    """Apply `parse_integer` to each element, using a single cast for arrays of plain numbers."""
    all_numeric = array_join(texts, ",").rlike(_INTEGER_LIST_PATTERN)
    parsed_elements = transform(texts, lambda text: parse_integer(text))
    return when(all_numeric, texts.try_cast("array<int>")).otherwise(parsed_elements)


def compatible_type_mask(text: Column) -> Column:
    """Return a bitmask of the types compatible with a value. Combine rows with ``bit_and``."""

    def build_mask(*data_types: str) -> int:
        return sum(_TYPE_BITS[kind] for kind in data_types)

    return (
        when(
            parse_integer(text, "int").isNotNull(),
            build_mask("int", "bigint", "double"),
        )
        .when(parse_integer(text, "bigint").isNotNull(), build_mask("bigint", "double"))
        .when(text.rlike(_DECIMAL_PATTERN), build_mask("double"))
        .when(parse_iso_date(text).isNotNull(), build_mask("date"))
        .otherwise(0)
    )


def narrowest_type(mask: Column) -> Column:
    """Return the narrowest type name in a `compatible_type_mask`, or 'string' if 0 or null."""
    candidates = (
        when(mask.bitwiseAND(bit) != 0, kind) for kind, bit in _TYPE_BITS.items()
    )
    return coalesce(*candidates, lit("string"))


def normalize_label(text: Column) -> Column:
    """Trim and lowercase a manually entered label, returning null if the result is empty."""
    return null_if_empty(lower(trim(text)))
