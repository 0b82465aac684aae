"""Drill-down queries for tracing mart metrics back to the underlying records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.measures import is_paid, sum_amounts, zero_if_null
from wardlake.functions.text import has_label, unknown_if_null
from wardlake.operators.aggregates import join_totals, count_distinct_ids
from wardlake.operators.skew import many_to_many_join
from wardlake.plans.lineage import aggregate_bills_by_owner, visit_owners
from wardlake.plans.marts import (
    billed_totals,
    cost_statistics,
    doctor_display_columns,
    patient_display_columns,
)
from wardlake.scratch import materialize
from wardlake.sources.extract import open_extract
from wardlake.sources.silver_tables import SilverTables

LARGEST_BILLS = 7


def attribute_treatments(silver: SilverTables) -> DataFrame:
    """Return each treatment row once per patient on its appointment, with the number of join ``paths`` the marts count.

    Treatments with no matching appointment are kept, with null ``patient_id`` and ``paths``.
    """
    visits = visit_owners(silver.rows("appointments"), "patient_id").toDF(
        "appointment_id", "patient_id", "paths"
    )
    treatments = materialize(
        silver.rows("treatments").select("appointment_id", "treatment_id", "cost")
    )
    return many_to_many_join(treatments, visits, "appointment_id")


def attribute_bills(silver: SilverTables) -> DataFrame:
    """Attribute each bill row to patients via its treatment. Unmatched paths collapse into one null-patient row."""

    def path_count_aggs(weight: Column) -> list[Column]:
        return [F.sum(F.col("paths") * weight).alias("paths")]

    bills = materialize(
        silver.rows("billing").select("treatment_id", "bill_id", "amount")
    )
    billed_treatments = bills.select("treatment_id", F.lit(1).alias("paths")).distinct()
    treatments = materialize(
        silver.rows("treatments").select("treatment_id", "appointment_id")
    )
    visits = visit_owners(silver.rows("appointments"), "patient_id")
    patient_paths = aggregate_bills_by_owner(
        billed_treatments, treatments, visits, ["treatment_id"], path_count_aggs
    )
    patient_paths = patient_paths.withColumn(
        "paths", F.when(F.col("owner_id").isNotNull(), F.col("paths"))
    )
    return many_to_many_join(
        bills,
        materialize(patient_paths.withColumnRenamed("owner_id", "patient_id")),
        "treatment_id",
    )


def patient_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting columns for each patient row, including the full name."""
    return patient_display_columns(
        open_extract(spark, data_dir).silver.rows("patients")
    )


def doctor_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting columns for each doctor row, including the full name and department."""
    return doctor_display_columns(open_extract(spark, data_dir).silver.rows("doctors"))


def credited_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return treatments attributed to the patient on their appointment."""
    return attribute_treatments(open_extract(spark, data_dir).silver)


def credited_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bills attributed to the patient on their treatment's appointment."""
    return attribute_bills(open_extract(spark, data_dir).silver)


def patient_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join patients to treatment and bill totals directly on ``patient_id``, to reconcile with the patient summary."""
    silver = open_extract(spark, data_dir).silver
    costs = (
        silver.rows("treatments")
        .groupBy("patient_id")
        .agg(sum_amounts("cost").alias("total_treatment_cost"))
    )
    bills = silver.rows("billing").groupBy("patient_id").agg(*billed_totals())
    return join_totals(
        patient_display_columns(silver.rows("patients")), "patient_id", costs, bills
    )


def doctor_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return booked hours and mean appointment duration per doctor row; doctors with no appointments get zeros."""
    silver = open_extract(spark, data_dir).silver
    hours = (
        silver.rows("appointments")
        .groupBy("doctor_id")
        .agg(
            (F.sum("duration_minutes") / 60).alias("booked_hours"),
            F.avg("duration_minutes").alias("mean_minutes"),
        )
    )
    return join_totals(
        doctor_display_columns(silver.rows("doctors")), "doctor_id", hours
    )


def appointments_by_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct appointments per patient ID, including IDs missing from the patients table."""
    appointments = open_extract(spark, data_dir).silver.values("appointments")
    return count_distinct_ids(
        appointments, ["patient_id"], "appointment_id", "total_appointments"
    )


def outcomes_by_doctor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct appointments (total, completed, cancelled) per doctor ID, even if not in the doctors table."""
    appointments = open_extract(spark, data_dir).silver.values("appointments")
    outcomes = {
        f"{outcome}_appointments": has_label("status", outcome)
        for outcome in ("completed", "cancelled")
    }
    return count_distinct_ids(
        appointments, ["doctor_id"], "appointment_id", "total_appointments", outcomes
    )


def cost_by_appointment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum treatment costs for each appointment ID in the treatments table."""
    treatments = open_extract(spark, data_dir).silver.rows("treatments")
    return treatments.groupBy("appointment_id").agg(
        sum_amounts("cost").alias("total_treatment_cost")
    )


def cost_statistics_by_doctor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, minimum, maximum and total cost for each doctor ID in the treatments table."""
    return (
        open_extract(spark, data_dir)
        .silver.rows("treatments")
        .groupBy("doctor_id")
        .agg(*cost_statistics())
    )


def settlement_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the billed, paid and pending amounts per payment method."""
    return (
        open_extract(spark, data_dir)
        .silver.rows("billing")
        .groupBy("payment_method")
        .agg(*billed_totals())
    )


def settlement_by_bill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paid and pending amounts for each raw bill row; both are 0 if the status is null."""
    amount = zero_if_null("amount")
    return (
        open_extract(spark, data_dir)
        .raw("billing")
        .select(
            unknown_if_null("bill_id").alias("bill_id"),
            F.when(is_paid(), amount).otherwise(0).alias("paid_amount"),
            F.when(~is_paid(), amount).otherwise(0).alias("pending_amount"),
            F.when(amount < 0, "refund").alias("note"),
        )
    )


def largest_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven largest bills, a starting point for investigating unusually high daily revenue."""
    bills = (
        open_extract(spark, data_dir)
        .silver.rows("billing")
        .select("bill_id", "bill_date", "amount")
    )
    return bills.orderBy(F.desc("amount"), "bill_id", "bill_date").limit(LARGEST_BILLS)
