"""Transformations of silver appointments shared by the care reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.functions.text import has_label, unknown_if_null
from wardlake.operators.skew import skew_join


def filter_dated_appointments(appointments: DataFrame) -> DataFrame:
    """Return appointments with a non-null date."""
    return appointments.filter(F.col("appointment_date").isNotNull())


def filter_completed_visits(appointments: DataFrame) -> DataFrame:
    """Return completed appointments with a non-null date."""
    return filter_dated_appointments(appointments).filter(
        has_label("status", "completed")
    )


def with_department(df: DataFrame, doctors: DataFrame) -> DataFrame:
    """Add a ``department`` column: the minimum ``hospital_branch`` per doctor, or ``Unknown`` if there is none."""
    departments = doctors.groupBy("doctor_id").agg(
        F.min("hospital_branch").alias("department")
    )
    return skew_join(df, departments, "doctor_id").withColumn(
        "department", unknown_if_null("department")
    )
