"""Checks for out-of-order dates, such as a bill dated before its treatment."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.dates import parse_period_end, parse_date, to_valid_date
from wardlake.functions.text import is_known
from wardlake.operators.cleansing import standardize
from wardlake.operators.frames import union_with_label
from wardlake.operators.skew import skew_join
from wardlake.schemas import APPOINTMENTS, BILLING, PATIENTS, TREATMENTS, Source
from wardlake.sources.extract import Extract, open_extract
from wardlake.sources.silver_tables import SilverTables


class Event(NamedTuple):
    """The source and column that hold an event's date."""

    source: Source
    column: str

    def day(self) -> Column:
        return to_valid_date(self.column)


BIRTH = Event(PATIENTS, "date_of_birth")
REGISTRATION = Event(PATIENTS, "registration_date")
BOOKING = Event(APPOINTMENTS, "booked_at")
VISIT = Event(APPOINTMENTS, "appointment_date")
TREATMENT = Event(TREATMENTS, "treatment_date")
BILL = Event(BILLING, "bill_date")

# A treatment with a partial date (year or month only) is too early only if the entire period is.
TREATMENT_UPPER_BOUND = Event(TREATMENTS, "treated_by")

# Event pairs in expected order, keyed by the finding reported when the second precedes the first.
EXPECTED_ORDER = {
    "registered_before_birth": (BIRTH, REGISTRATION),
    "visit_before_registration": (REGISTRATION, VISIT),
    "visit_before_booking": (BOOKING, VISIT),
    "treated_before_visit": (VISIT, TREATMENT_UPPER_BOUND),
    "billed_before_treatment": (TREATMENT, BILL),
}


def find_out_of_order_events(
    silver: SilverTables, earlier: Event, later: Event
) -> DataFrame:
    """Return the ids whose ``later`` event precedes ``earlier`` in the same row or its parent, with the gap in days.

    A duplicated parent id uses its earliest date, so a record is reported only if it precedes every dated parent row.
    """
    df = silver.values(later.source.name).filter(later.day().isNotNull())
    min_date = earlier.day()
    if earlier.source != later.source:
        join_key = earlier.source.key
        parent_df = (
            silver.values(earlier.source.name)
            .groupBy(join_key)
            .agg(F.min(min_date).alias("due"))
        )
        child_df = df.filter(is_known(join_key)).select(
            later.source.key, join_key, later.column
        )
        df = skew_join(child_df, parent_df, join_key, "inner")
        min_date = F.col("due")
    return (
        df.filter(later.day() < min_date)
        .groupBy(
            F.lit(later.source.name).alias("table_name"),
            F.col(later.source.key).alias("record_id"),
        )
        .agg(F.max(F.datediff(min_date, later.day())).alias("days_early"))
    )


def with_treatment_periods(extract: Extract) -> SilverTables:
    """Return the silver tables with each treatment date's upper bound, which can only be derived from the raw string."""
    period_end = F.when(
        to_valid_date(parse_date(TREATMENT.column)).isNotNull(),
        parse_period_end(TREATMENT.column),
    )
    treatments_df = standardize(
        extract.raw(TREATMENTS.name).withColumn(
            TREATMENT_UPPER_BOUND.column, period_end
        )
    )
    return SilverTables(
        lambda table: (
            treatments_df if table == TREATMENTS.name else extract.silver.values(table)
        )
    )


def date_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report records dated before the birth, registration, booking, visit or treatment that they should follow."""
    silver = with_treatment_periods(open_extract(spark, data_dir))
    return union_with_label(
        {
            finding: find_out_of_order_events(silver, *events)
            for finding, events in EXPECTED_ORDER.items()
        },
        "finding",
    )
