"""Patient journey reports: return visits, cohort retention, care episodes and the booking-to-payment funnel.

Per-patient windows run over daily or monthly aggregates, never individual visits, so window partitions are bounded
by the date range, even for the heavily skewed shared walk-in account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlake.care.visits import filter_completed_visits
from wardlake.functions.dates import month_number, month_start
from wardlake.functions.measures import sum_counts, is_paid, sum_amounts, ratio
from wardlake.functions.text import has_label
from wardlake.operators.frames import min_row_per_key
from wardlake.operators.skew import skew_join
from wardlake.sources.extract import open_extract


def compute_return_visit_rates(
    appointments: DataFrame, within_days: int = 30
) -> DataFrame:
    """Compute the share of completed visits followed by another 1 to ``within_days`` days later, by reason and month."""
    patient_day_keys = ["patient_id", "appointment_date"]
    visits = (
        filter_completed_visits(appointments)
        .select(*patient_day_keys, F.lower("reason_for_visit").alias("reason"))
        .distinct()
    )
    next_visit_date = F.lead("appointment_date").over(
        Window.partitionBy("patient_id").orderBy("appointment_date")
    )
    gaps = (
        visits.select(*patient_day_keys)
        .distinct()
        .withColumn("gap", F.datediff(next_visit_date, "appointment_date"))
    )
    return (
        skew_join(
            visits,
            gaps.filter(F.col("gap") <= within_days),
            patient_day_keys,
            sized_by=appointments,
        )
        .groupBy("reason", month_start("appointment_date").alias("visit_month"))
        .agg(
            F.count("*").alias("visits"),
            F.count("gap").alias("returned"),
            ratio(F.count("gap"), F.count("*")).alias("return_rate"),
            F.avg("gap").alias("mean_days"),
        )
    )


def compute_cohort_retention(appointments: DataFrame) -> DataFrame:
    """Compute monthly retention for patient cohorts defined by the month of their first completed visit."""
    patient_months = filter_completed_visits(appointments).select(
        "patient_id", month_start("appointment_date").alias("month")
    )
    months_since = month_number("month") - month_number("cohort_month")
    return (
        patient_months.distinct()
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("patient_id"))
        )
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_patients"))
        # Every patient is active in the cohort's first month, so the maximum equals the cohort size.
        .withColumn(
            "cohort_size",
            F.max("active_patients").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", ratio("active_patients", "cohort_size"))
    )


def build_care_episodes(
    appointments: DataFrame, treatments: DataFrame, max_gap_days: int = 30
) -> DataFrame:
    """Sessionize each patient's completed visits into episodes, with treatment counts and total cost.

    A gap of more than ``max_gap_days`` between visits starts a new episode.
    """
    visits = min_row_per_key(
        filter_completed_visits(appointments),
        ["appointment_id"],
        ["appointment_date", "patient_id"],
    )
    treatment_totals = (
        treatments.groupBy("appointment_id", "treatment_id")
        .agg(F.max("cost").alias("cost"))
        .groupBy("appointment_id")
        .agg(F.count("*").alias("treatments"), sum_amounts("cost").alias("total_cost"))
    )
    total_exprs = [
        sum_counts("treatments").alias("treatments"),
        sum_amounts("total_cost").alias("total_cost"),
    ]
    daily_totals = (
        visits.join(treatment_totals, "appointment_id", "left")
        .groupBy("patient_id", "appointment_date")
        .agg(F.count("*").alias("visits"), *total_exprs)
    )
    patient_window = Window.partitionBy("patient_id").orderBy("appointment_date")
    gap_days = F.datediff(
        "appointment_date", F.lag("appointment_date").over(patient_window)
    )
    return (
        daily_totals.withColumn("after_break", gap_days > max_gap_days)
        .withColumn(
            "episode_no",
            (F.count_if("after_break").over(patient_window) + 1).cast("int"),
        )
        .groupBy("patient_id", "episode_no")
        .agg(
            F.min("appointment_date").alias("start_date"),
            F.max("appointment_date").alias("end_date"),
            F.sum("visits").alias("visits"),
            *total_exprs,
        )
    )


def compute_appointment_funnel(
    appointments: DataFrame, treatments: DataFrame, billing: DataFrame
) -> DataFrame:
    """Count appointments by month at each funnel stage: booked, completed, treated, billed and paid in full."""
    # After the join, ``settled`` is null for unbilled treatments, and aggregates ignore nulls.
    settlement_status = billing.groupBy("treatment_id").agg(
        F.bool_and(is_paid()).alias("settled")
    )
    treatment_keys = treatments.select("appointment_id", "treatment_id")
    treated_appointments = (
        skew_join(
            treatment_keys.distinct(),
            settlement_status,
            "treatment_id",
            sized_by=treatments,
        )
        .groupBy("appointment_id")
        .agg(F.lit(True).alias("treated"), F.bool_and("settled").alias("settled"))
    )
    visits = appointments.groupBy("appointment_id").agg(
        month_start(F.min("appointment_date")).alias("visit_month"),
        F.bool_or(has_label("status", "completed")).alias("completed"),
    )
    is_treated = F.col("completed") & F.col("treated")
    return (
        visits.join(treated_appointments, "appointment_id", "left")
        .groupBy("visit_month")
        .agg(
            F.count("*").alias("booked"),
            F.count_if("completed").alias("completed"),
            F.count_if(is_treated).alias("treated"),
            F.count_if(is_treated & F.col("settled").isNotNull()).alias("billed"),
            F.count_if(is_treated & F.col("settled")).alias("paid"),
        )
    )


def patient_return_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the 30-day return visit rate by reason and month."""
    return compute_return_visit_rates(
        open_extract(spark, data_dir).silver.values("appointments")
    )


def patient_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report patient retention for each month after the first completed visit."""
    return compute_cohort_retention(
        open_extract(spark, data_dir).silver.values("appointments")
    )


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each patient's completed visits into care episodes with their total cost."""
    silver = open_extract(spark, data_dir).silver
    return build_care_episodes(
        silver.values("appointments"), silver.values("treatments")
    )


def care_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly counts of booked, completed, treated, billed and fully paid appointments."""
    return compute_appointment_funnel(
        *map(
            open_extract(spark, data_dir).silver.values,
            ("appointments", "treatments", "billing"),
        )
    )
