"""Preview the effect of each cleansing rule in isolation on the raw data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.dates import parse_date
from wardlake.functions.measures import is_paid
from wardlake.functions.text import is_missing, label
from wardlake.operators.cleansing import (
    convert_dates,
    count_row_occurrences,
    drop_exact_duplicates,
    drop_missing_keys,
    fill_nulls,
    has_missing_key,
    trim_text,
)
from wardlake.schemas import APPOINTMENTS, BILLING
from wardlake.sources.extract import open_extract


def distinct_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw bills with exact duplicates removed."""
    return drop_exact_duplicates(open_extract(spark, data_dir).raw("billing"))


def trimmed_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw patients with all string columns trimmed."""
    return trim_text(open_extract(spark, data_dir).raw("patients"))


def appointments_with_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw appointments that have a patient ID."""
    return drop_missing_keys(
        open_extract(spark, data_dir).raw("appointments"), APPOINTMENTS.required_keys
    )


def filled_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw bills with null strings replaced by ``Unknown`` and null amounts by 0."""
    return fill_nulls(open_extract(spark, data_dir).raw("billing"))


def dated_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw treatments with date strings parsed as dates."""
    return convert_dates(open_extract(spark, data_dir).raw("treatments"))


def birth_date_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw birth date with its row count and parsed date."""
    value_counts = count_row_occurrences(
        open_extract(spark, data_dir).raw("patients").select("date_of_birth"),
        "row_count",
    )
    return value_counts.withColumn("read_as", parse_date("date_of_birth"))


def status_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw appointment status with its row count and the normalized label used by the marts."""
    value_counts = count_row_occurrences(
        open_extract(spark, data_dir).raw("appointments").select("status"), "row_count"
    )
    return value_counts.withColumn("read_as", label("status"))


def bill_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw bills by the outcomes of the rule predicates. A predicate on a null amount or status is null."""
    predicates = {
        "lacks_id": is_missing("bill_id"),
        "lacks_reference": has_missing_key(BILLING.foreign_keys),
        "is_charge": F.col("amount") > 0,
        "is_paid": is_paid(),
        "is_open": (F.col("amount") > 0) & ~is_paid(),
    }
    return count_row_occurrences(
        open_extract(spark, data_dir)
        .raw("billing")
        .withColumns(predicates)
        .select(*predicates),
        "row_count",
    )
