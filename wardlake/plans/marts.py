"""Transformations that build the five gold marts from silver tables.

IDs are not unique in silver. Counts therefore use distinct IDs, while sums include a fact once per join path to a
patient or doctor. Amounts are multiplied by path counts to avoid join fan-out, so a placeholder ID with many rows on
both sides of a join is no more expensive than any other key.

Facts are attributed via bill -> treatment -> appointment; their own patient and doctor IDs are ignored.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.measures import (
    sum_counts,
    is_paid,
    sum_amounts,
    zero_if_null,
    sum_paid_amounts,
    sum_pending_amounts,
    ratio,
    multiply_amount,
)
from wardlake.functions.text import full_name, has_label
from wardlake.operators.aggregates import (
    join_totals,
    count_distinct_ids,
    count_mostly_unique_ids,
    duplicate_item_links,
    compute_overcounts,
)
from wardlake.operators.frames import zero_fill
from wardlake.operators.repeats import flag_match_candidates, split_by_flag
from wardlake.operators.skew import skew_join
from wardlake.schemas import MONEY_TOTAL
from wardlake.scratch import materialize
from wardlake.sources.silver_tables import SilverTables

DASHBOARD_GRAIN = ["appointment_date", "status", "department"]
REVENUE_GRAIN = ["bill_date", "payment_status", "payment_method"]


def patient_display_columns(patients: DataFrame) -> DataFrame:
    """Select the patient columns shown in reports."""
    return patients.select(
        "patient_id", full_name().alias("patient_name"), "gender", "insurance_provider"
    )


def doctor_display_columns(doctors: DataFrame) -> DataFrame:
    """Select the doctor columns shown in reports, using the hospital branch as the department."""
    department = F.col("hospital_branch").alias("department")
    return doctors.select(
        "doctor_id", full_name().alias("doctor_name"), "specialization", department
    )


def billed_totals() -> list[Column]:
    """Return aggregate expressions for the total billed, paid and pending amounts."""
    return [
        sum_amounts("amount").alias("total_billed_amount"),
        sum_paid_amounts().alias("total_paid_amount"),
        sum_pending_amounts().alias("total_pending_amount"),
    ]


def cost_statistics() -> list[Column]:
    """Return aggregate expressions for mean, minimum, maximum and total treatment cost. The mean treats nulls as 0."""
    return [
        ratio(sum_amounts("cost"), F.count("*")).alias("average_treatment_cost"),
        F.min("cost").alias("minimum_treatment_cost"),
        F.max("cost").alias("maximum_treatment_cost"),
        sum_amounts("cost").alias("total_treatment_cost"),
    ]


def repeated_treatments(silver: SilverTables) -> DataFrame:
    """Materialize the duplicated treatment IDs with their appointment IDs."""
    return duplicate_item_links(
        silver.values("treatments"), "treatment_id", "appointment_id"
    )


def patient_summary(silver: SilverTables) -> DataFrame:
    """Return appointment and treatment totals and the billed, paid and pending amounts for each patient row."""
    bills = (
        silver.rows("billing", cluster_by="treatment_id")
        .groupBy("treatment_id")
        .agg(
            sum_amounts("amount").alias("total_billed_amount"),
            sum_paid_amounts().alias("total_paid_amount"),
        )
    )
    distinct_treatments = _distinct_treatments(
        silver.rows("treatments", cluster_by="treatment_id")
    )
    treatments = skew_join(
        distinct_treatments, bills, "treatment_id", sized_by=silver.values("treatments")
    )
    weighted_bill_amounts = {
        name: multiply_amount(name, "rows") for name in bills.columns[1:]
    }
    amounts = {"total_treatment_cost": F.col("cost"), **weighted_bill_amounts}
    totals = _totals_by("patient_id", silver, ["completed"], treatments, amounts)
    patients = patient_display_columns(silver.rows("patients", cluster_by="patient_id"))
    summary = join_totals(
        patients, "patient_id", totals, sized_by=silver.values("patients")
    )
    # Payment status is never null in silver, so any unpaid amount is pending.
    pending = F.col("total_billed_amount") - F.col("total_paid_amount")
    return summary.withColumn("total_pending_amount", pending.cast(MONEY_TOTAL))


def doctor_performance(silver: SilverTables) -> DataFrame:
    """Return workload and treatment revenue for each doctor row."""
    amounts = {"total_treatment_revenue": F.col("cost")}
    treatment_costs = silver.rows("treatments").select(
        "treatment_id", "appointment_id", "cost"
    )
    # Treatments with a unique ID can skip deduplication and be aggregated directly by appointment.
    duplicate_ids = silver.once(repeated_treatments).select("treatment_id")
    unique_rows, duplicate_candidates = split_by_flag(
        flag_match_candidates(treatment_costs, ["treatment_id"], duplicate_ids)
    )
    treatments = unique_rows.unionByName(
        _distinct_treatments(duplicate_candidates).drop("rows")
    )
    totals = _totals_by(
        "doctor_id", silver, ["completed", "cancelled"], treatments, amounts
    )
    doctors = doctor_display_columns(silver.rows("doctors", cluster_by="doctor_id"))
    return join_totals(doctors, "doctor_id", totals, sized_by=silver.values("doctors"))


def doctor_departments(doctors: DataFrame) -> DataFrame:
    """Return the distinct pairs of doctor ID and department."""
    return doctor_display_columns(doctors).select("doctor_id", "department").distinct()


def with_outcome_counts(counts: DataFrame) -> DataFrame:
    """Add completed and cancelled counts to totals grouped by status. Each is either the row's total or 0."""

    def count_for_outcome(outcome: str) -> Column:
        return F.when(
            has_label("status", outcome), F.col("total_appointments")
        ).otherwise(0)

    return counts.withColumns(
        {
            f"{outcome}_appointments": count_for_outcome(outcome)
            for outcome in ("completed", "cancelled")
        }
    )


def appointment_dashboard(appointments: DataFrame, doctors: DataFrame) -> DataFrame:
    """Count appointments by day, status and department. The department is null for unmatched doctor IDs."""
    visits = appointments.select(
        "appointment_id", "doctor_id", "appointment_date", "status"
    )
    visits_with_department = skew_join(visits, doctor_departments(doctors), "doctor_id")
    return with_outcome_counts(
        count_distinct_ids(
            visits_with_department,
            DASHBOARD_GRAIN,
            "appointment_id",
            "total_appointments",
        )
    )


def treatment_analysis(
    treatments: DataFrame, duplicates: DataFrame | None = None
) -> DataFrame:
    """Return cost statistics per treatment type. Pass a precomputed ``repeated_treatments`` result to save a scan."""
    statistics = count_mostly_unique_ids(
        treatments,
        ["treatment_type"],
        "treatment_id",
        "total_treatments",
        *cost_statistics(),
        repeated=duplicates,
    )
    return zero_fill(statistics, statistics.columns[1:])


def with_settlement(totals: DataFrame) -> DataFrame:
    """Add paid and pending amounts to totals grouped by payment status. Each is either the row's billed total or 0."""

    def billed_amount_if(condition: Column) -> Column:
        return F.when(condition, F.col("total_billed_amount")).otherwise(0)

    paid = is_paid()
    return totals.withColumns(
        {
            "total_paid_amount": billed_amount_if(paid),
            "total_pending_amount": billed_amount_if(~paid),
        }
    )


def hospital_revenue(billing: DataFrame) -> DataFrame:
    """Return billed, paid and pending amounts by day, payment status and payment method."""
    total_billed = sum_amounts("amount").alias("total_billed_amount")
    return with_settlement(
        count_mostly_unique_ids(
            billing, REVENUE_GRAIN, "bill_id", "total_bills", total_billed
        )
    )


def _distinct_treatments(treatments: DataFrame) -> DataFrame:
    """Aggregate to one row per treatment ID and appointment ID, with the row count and total cost."""
    grouped = treatments.groupBy("treatment_id", "appointment_id")
    return grouped.agg(F.count("*").alias("rows"), sum_amounts("cost").alias("cost"))


def _visits_with_duplicate_treatments(silver: SilverTables) -> DataFrame:
    """Materialize patient and doctor IDs for appointments with a duplicated treatment; may include false positives."""
    visits = silver.values("appointments").select(
        "appointment_id", "patient_id", "doctor_id"
    )
    appointment_ids = silver.once(repeated_treatments).select("appointment_id")
    _, candidates = split_by_flag(
        flag_match_candidates(visits, ["appointment_id"], appointment_ids)
    )
    return materialize(candidates)


def _totals_by(
    owner_key: str,
    silver: SilverTables,
    outcomes: list[str],
    treatments: DataFrame,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Aggregate appointment counts (total and by outcome), treatment counts and amounts per patient or doctor ID."""
    outcome_flags = [
        F.max(has_label("status", outcome)).alias(outcome) for outcome in outcomes
    ]
    appointments = silver.rows("appointments", cluster_by="appointment_id")
    visits = appointments.groupBy("appointment_id", owner_key).agg(
        F.count("*").alias("rows"), *outcome_flags
    )
    amount_aggs = [sum_amounts(value).alias(name) for name, value in amounts.items()]
    treatment_totals = treatments.groupBy("appointment_id").agg(
        F.count("treatment_id").alias("treatments"), *amount_aggs
    )
    totals = (
        skew_join(
            visits,
            treatment_totals,
            "appointment_id",
            sized_by=silver.values("appointments"),
        )
        .groupBy(owner_key)
        .agg(
            F.count("*").alias("total_appointments"),
            *(
                F.count_if(outcome).alias(f"{outcome}_appointments")
                for outcome in outcomes
            ),
            sum_counts("treatments").alias("total_treatments"),
            *(
                sum_amounts(multiply_amount(name, "rows")).alias(name)
                for name in amounts
            ),
        )
    )
    duplicate_links = silver.once(repeated_treatments)
    owners = silver.once(_visits_with_duplicate_treatments)
    overcounts = compute_overcounts(
        duplicate_links, owners, "treatment_id", "appointment_id", owner_key
    )
    corrected_count = F.col("total_treatments") - zero_if_null("surplus")
    return (
        totals.join(overcounts, owner_key, "left")
        .withColumn("total_treatments", corrected_count)
        .drop("surplus")
    )
