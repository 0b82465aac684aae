"""Build one golden record per patient by merging all of their registrations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.dates import PLACEHOLDER_BIRTH_DATE, to_valid_date
from wardlake.functions.text import is_known, label
from wardlake.identity.master_index import (
    CONTACT_COLUMNS,
    MAX_IDS_PER_VALUE,
    build_master_index,
)
from wardlake.operators.skew import skew_join
from wardlake.schemas import PATIENTS
from wardlake.scratch import materialize
from wardlake.sources.extract import open_extract

MERGED_FIELDS = [
    name
    for name in PATIENTS.schema.names
    if name not in ("patient_id", "registration_date")
]

# Matches dummy values entered when a required contact field is unknown: an all-zero number with an optional country
# code, or an email address such as none@ or noreply@.
PLACEHOLDER_CONTACT_PATTERN = (
    r"(?i)^(\+\d{1,3})?[ ().-]*0[0 ().-]*$|^(none|no-?e?mail|no-?reply|unknown|n/?a)@"
)


def nullify_placeholder_contacts(patients: DataFrame) -> DataFrame:
    """Blank out contact values that match the placeholder pattern or exceed the master index's frequency limit."""
    cleaned = patients
    for name in CONTACT_COLUMNS:
        patient_values = (
            patients.filter(is_known(name))
            .select(label(name).alias("value"), "patient_id")
            .distinct()
        )
        frequent_values = materialize(
            patient_values.groupBy("value")
            .count()
            .filter(F.col("count") > MAX_IDS_PER_VALUE)
        )
        is_placeholder = F.col("count").isNotNull() | F.col(name).rlike(
            PLACEHOLDER_CONTACT_PATTERN
        )
        flagged = skew_join(
            cleaned.withColumn("value", label(name)), frequent_values, "value"
        )
        cleaned = flagged.withColumn(
            name, F.when(is_placeholder, "").otherwise(F.col(name))
        ).drop("value", "count")
    return cleaned


def merge_registrations(patients: DataFrame, master_index: DataFrame) -> DataFrame:
    """Merge registrations by ``master_id``, keeping the latest valid value of each field.

    Placeholder dates and contacts are ignored. Registrations without a date are treated as the oldest, and ties on
    registration date are broken by taking the greater value.
    """
    registration_date = to_valid_date("registration_date")

    def get_latest_value(name: str) -> Column:
        value = F.col(name)
        is_valid = (
            value > PLACEHOLDER_BIRTH_DATE
            if name == "date_of_birth"
            else is_known(value)
        )
        return F.max(F.when(is_valid, F.struct(registration_date, value)))[name].alias(
            name
        )

    return (
        skew_join(
            nullify_placeholder_contacts(patients),
            master_index,
            "patient_id",
            "inner",
            sized_by=patients,
        )
        .groupBy("master_id", F.col("cluster_size").alias("registrations"))
        .agg(
            F.min(registration_date).alias("first_registered"),
            *map(get_latest_value, MERGED_FIELDS),
        )
    )


def patient_golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per person in the master patient index, with the latest known value of each field."""
    extract = open_extract(spark, data_dir)
    return merge_registrations(
        extract.silver.values("patients"), build_master_index(extract.raw("patients"))
    )
