"""Parsers for manually entered dates, and calendar period helpers. All are independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlake.functions.text import column

UNDATED = "undated"

# Sentinel values that the source systems use for unknown birth dates and other unknown dates.
PLACEHOLDER_BIRTH_DATE = date(1900, 1, 1)
PLACEHOLDER_EVENT_DATES = (date(1970, 1, 1), date(2099, 12, 31))
PLACEHOLDER_DATES = (PLACEHOLDER_BIRTH_DATE, *PLACEHOLDER_EVENT_DATES)

# Spark's cast alone would also accept signed, five-digit and zero years, which are typos in these exports.
_TEXT_DATE_PATTERN = r"(?s)^\s*(?!0000)\d{4}(-\d{1,2}(-\d{1,2}([ T].*)?)?)?\s*\z"


def parse_date(text: str | Column) -> Column:
    """Parse ``yyyy``, ``yyyy-m`` or ``yyyy-m-d`` with an optional time. Other formats and invalid dates yield null."""
    text = column(text)
    return F.when(text.rlike(_TEXT_DATE_PATTERN), text.try_cast("date"))


def parse_period_end(text: str | Column) -> Column:
    """Parse a date string, resolving a partial date (year or year-month) to the last day of its period."""
    text, first_day = column(text), parse_date(text)
    return (
        F.when(~text.contains("-"), F.last_day(F.add_months(first_day, 11)))
        .when(~text.like("%-%-%"), F.last_day(first_day))
        .otherwise(first_day)
    )


def to_valid_date(value: str | Column) -> Column:
    """Cast a date or timestamp to a date, replacing placeholder dates with null."""
    day = column(value).cast("date")
    return F.when(~day.isin(*PLACEHOLDER_DATES), day)


def month_start(day: str | Column) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(column(day), "month")


def month_number(day: str | Column) -> Column:
    """Return a sequential month index, for computing differences in calendar months."""
    return F.year(column(day)) * 12 + F.month(column(day))


def month_name(day: str | Column) -> Column:
    """Format a date as ``yyyy-mm``. Null dates map to ``UNDATED``, so the result can be used as a partition value."""
    return F.coalesce(
        F.substring_index(column(day).cast("string"), "-", 2), F.lit(UNDATED)
    )
