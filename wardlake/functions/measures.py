"""Aggregate and ratio expressions shared by marts and monitors."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlake.functions.text import column, has_label
from wardlake.schemas import FAILED, HEALTHY, MONEY_TOTAL, SUCCESS


def zero_if_null(value: str | Column) -> Column:
    """Replace null with 0."""
    return F.coalesce(column(value), F.lit(0))


def added(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the expressions."""
    return reduce(operator.add, terms, F.lit(0).cast("long"))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def sum_counts(counts: str | Column, where: Column | None = None) -> Column:
    """Sum a count column over the rows matching ``where``, returning 0 if there are none."""
    return zero_if_null(
        F.sum(column(counts) if where is None else F.when(where, column(counts)))
    )


def sum_amounts(amount: str | Column, where: Column | None = None) -> Column:
    """Return the exact sum of the amounts matching ``where``, treating nulls as 0."""
    return sum_counts(amount, where).cast(MONEY_TOTAL)


def multiply_amount(amount: str | Column, count: str | Column) -> Column:
    """Multiply an amount by ``count``, skipping the slow wide-decimal multiplication for the usual count of 1."""
    amount, count = column(amount), column(count)
    return F.when(count == 1, amount).otherwise((amount * count).cast(MONEY_TOTAL))


def is_paid(status: str | Column = "payment_status") -> Column:
    """Check whether a bill is paid."""
    return has_label(status, "paid")


def sum_paid_amounts(
    amount: str | Column = "amount", status: str | Column = "payment_status"
) -> Column:
    """Sum the paid amounts."""
    return sum_amounts(amount, is_paid(status))


def sum_pending_amounts(
    amount: str | Column = "amount", status: str | Column = "payment_status"
) -> Column:
    """Sum the unpaid amounts, including failed and refunded. A null status counts as neither paid nor pending."""
    return sum_amounts(amount, ~is_paid(status))


def log_quantile(value: str | Column, quantile: float) -> Column:
    """Return the logarithm of a quantile of positive values. The result is independent of partitioning.

    Values are first rounded to four significant digits, which bounds the aggregation state for each group.
    """
    rounding_unit = F.pow(F.lit(10), F.floor(F.log10(column(value))) - 3)
    return F.log(
        F.percentile(F.rint(column(value) / rounding_unit) * rounding_unit, quantile)
    )


def ratio(part: str | Column, whole: str | Column) -> Column:
    """Return ``part / whole`` as a double, or null if ``whole`` is 0."""
    return F.try_divide(column(part).cast("double"), column(whole).cast("double"))


def percentage(part: str | Column, whole: str | Column) -> Column:
    """Return ``100 * part / whole``, or null if ``whole`` is 0."""
    return ratio(column(part).cast("double") * 100, whole)


def percentage_text(part: str | Column, whole: str | Column) -> Column:
    """Format a ratio of counts as a percentage with two decimals, rounded half up. Return null if ``whole`` is 0.

    Uses integer division, since floating-point error can round a tie such as 1.005 the wrong way.
    """
    part = column(part).cast("decimal(20,0)")
    whole = column(whole).cast("decimal(20,0)")
    thousandths = F.when(whole != 0, F.call_function("div", part * 100_000, whole))
    return F.round(thousandths.cast("decimal(20,0)") / 1000, 2).cast("string")


def quality_percentage() -> Column:
    """Return the percentage of landed records that are valid over a group of audit rows, weighted by source size."""
    return percentage(F.sum("valid_record_count"), F.sum("landing_record_count"))


def has_failed(status: str | Column = "pipeline_status") -> Column:
    """Check whether an audit row has a status other than ``SUCCESS``."""
    return column(status) != SUCCESS


def aggregate_health_status(status: str | Column = "pipeline_status") -> Column:
    """Return ``FAILED`` if any audit row in the group failed, otherwise ``HEALTHY``."""
    return F.when(F.count_if(has_failed(status)) > 0, FAILED).otherwise(HEALTHY)
