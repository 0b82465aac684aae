"""Column expressions for parsing CSV lines and fields.

Spark's CSV reader loads the records. These expressions provide details that it does not expose: the number of fields
in a line, whether a quote is unclosed, and which types a field is compatible with.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from wardlake.schemas import DATE, DOUBLE, INT, LONG, TEXT, TIMESTAMP

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long fields.
_QUOTED_CONTENT_PATTERN = r'(?:[^"\\]++|\\.?)*+'
_FIELD_AFTER_COMMA_PATTERN = rf'(?s),((?:"{_QUOTED_CONTENT_PATTERN}"?)?[^,]*+)'
_QUOTED_FIELD_PATTERN = rf'(?s)^"({_QUOTED_CONTENT_PATTERN})"?'
_UNCLOSED_QUOTE_PATTERN = rf'(?s)^(?:(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT_PATTERN}\z'

_INTEGER_PATTERN = r"[+-]?\d++"
_DECIMAL_PATTERN = r"[+-]?(\d++\.?\d*+|\.\d++)"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r" \d\d:\d\d:\d\d"

# Candidate types for schema inference, keyed by reported name and ordered narrowest first.
INFERRED_TYPES = {
    "int": INT,
    "bigint": LONG,
    "double": DOUBLE,
    "date": DATE,
    "timestamp": TIMESTAMP,
    "string": TEXT,
}


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted, unescaped fields. An unclosed quote extends to the end of the line."""

    def unquote(field: Column) -> Column:
        unquoted = F.regexp_replace(field, _QUOTED_FIELD_PATTERN, "$1")
        return F.when(
            field.startswith('"'), F.regexp_replace(unquoted, r'\\(["\\])', "$1")
        ).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA_PATTERN), 1
    )
    return F.when(line.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(line, ",")
    )


def parse_header_fields(line: Column) -> Column:
    """Split a header line into column names, stripping any leading byte-order mark."""
    return split_fields(F.regexp_replace(line, "^\ufeff", ""))


def has_open_quote(line: Column) -> Column:
    """Check whether the line ends inside a quoted field, as the first line of a multiline record does."""
    return line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)


def parse_field(text: Column, data_type: DataType) -> Column:
    """Strictly parse a field as ``data_type``, returning null if it is empty, malformed or out of range."""
    if isinstance(data_type, StringType):
        return F.when(text != "", text)
    return F.when(
        text.rlike(rf"^{_get_type_pattern(data_type)}\z"), text.try_cast(data_type)
    )


def compatible_type_mask(text: Column) -> Column:
    """Return a bitmask of the compatible ``INFERRED_TYPES``, or null for null input. Aggregate with ``bit_and``."""

    def to_mask(*types: DataType) -> int:
        return sum(
            1 << bit
            for bit, data_type in enumerate(INFERRED_TYPES.values())
            if data_type in (*types, TEXT)
        )

    def parses_as(data_type: DataType) -> Column:
        return parse_field(text, data_type).isNotNull()

    # Numbers and dates start with a sign, a decimal point or a digit, all of which sort before the colon.
    return (
        F.when(text >= ":", to_mask())
        .when(parses_as(INT), to_mask(INT, LONG, DOUBLE))
        .when(parses_as(DATE), to_mask(DATE, TIMESTAMP))
        .when(parses_as(LONG), to_mask(LONG, DOUBLE))
        .when(parses_as(DOUBLE), to_mask(DOUBLE))
        .when(parses_as(TIMESTAMP), to_mask(TIMESTAMP))
        .when(text.isNotNull(), to_mask())
    )


def narrowest_type(type_mask: Column) -> Column:
    """Return the name of the narrowest type in a ``compatible_type_mask``, or ``string`` if there were no values."""
    candidates = [
        F.when(F.bit_get(type_mask, F.lit(bit)) == 1, name)
        for bit, name in enumerate(INFERRED_TYPES)
    ]
    return F.coalesce(*candidates, F.lit("string"))


def _get_type_pattern(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return _INTEGER_PATTERN
    if isinstance(data_type, DecimalType):
        return _DECIMAL_PATTERN
    if isinstance(data_type, FractionalType):
        return rf"{_DECIMAL_PATTERN}([eE][+-]?\d++)?"
    if isinstance(data_type, DateType):
        return _DATE_PATTERN
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        return _DATE_PATTERN + _TIME_PATTERN
    raise TypeError(f"a CSV field cannot hold a {data_type.simpleString()}")
