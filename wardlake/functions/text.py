"""String predicates and normalization. Only U+0020 counts as a space; tabs and non-breaking spaces are preserved."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlake.schemas import UNKNOWN


def column(value: str | Column) -> Column:
    """Convert a column name to a Column, escaping dots and backticks. A Column is returned unchanged."""
    return (
        F.col("`" + value.replace("`", "``") + "`") if isinstance(value, str) else value
    )


def label(value: str | Column) -> Column:
    """Trim and lowercase a value to normalize it for status comparisons."""
    return F.lower(F.trim(column(value)))


def has_label(value: str | Column, expected: str) -> Column:
    """Check whether the trimmed, lowercased value equals ``expected``. Null input yields null."""
    return label(value) == expected


def is_missing(value: str | Column) -> Column:
    """Check whether a raw value is null, empty or all spaces."""
    return column(value).isNull() | (F.trim(column(value)) == "")


def is_known(value: str | Column) -> Column:
    """Check whether a cleansed value is neither empty nor the ``UNKNOWN`` placeholder."""
    return ~column(value).isin("", UNKNOWN)


def unknown_if_null(value: str | Column) -> Column:
    """Replace null with the ``UNKNOWN`` placeholder."""
    return F.coalesce(column(value), F.lit(UNKNOWN))


def full_name(
    first: str | Column = "first_name", last: str | Column = "last_name"
) -> Column:
    """Concatenate the first and last name with a space, skipping nulls."""
    return F.concat_ws(" ", column(first), column(last))
