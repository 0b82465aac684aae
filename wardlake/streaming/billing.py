"""Streaming billing jobs. All aggregates are order-independent and tolerate late and duplicate rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.finance.changes import CHANGE_ORDER, cleanse_changes
from wardlake.functions.measures import is_paid, sum_amounts
from wardlake.functions.text import has_label, is_missing
from wardlake.sources.extract import open_extract
from wardlake.streaming.job import StreamJob, backfill, thin_copies

BILL_STATE = "bill_state"
PAYMENT_WINDOWS = "payment_windows"
BILLING_DELAYS = "billing_delays"


def track_bills(job: StreamJob, changes: DataFrame) -> None:
    """Upsert each bill's latest state. Deleted bills remain as tombstones so that older changes cannot restore them."""
    state = F.struct(*CHANGE_ORDER, "is_deleted", "amount", "payment_status")
    bills = (
        cleanse_changes(changes)
        .transform(thin_copies)
        .dropDuplicates(["change_id"])
        .groupBy("bill_id")
        .agg(
            F.max(state).alias("last"),
            F.count("*").alias("changes"),
            F.min(F.when(is_paid() & ~F.col("is_deleted"), F.col("changed_at"))).alias(
                "first_paid_at"
            ),
        )
    )
    latest = F.col("last")
    current_state = bills.select(
        "bill_id",
        latest["change_id"].alias("last_change_id"),
        latest["changed_at"].alias("last_changed_at"),
        latest["is_deleted"].alias("is_deleted"),
        *(
            F.when(~latest["is_deleted"], latest[name]).alias(name)
            for name in ("amount", "payment_status")
        ),
        "changes",
        "first_paid_at",
    )
    job.upsert(current_state, BILL_STATE, ["bill_id"])


def total_payments(
    job: StreamJob,
    changes: DataFrame,
    window: str = "24 hours",
    slide: str = "6 hours",
    late_after_hours: int = 24,
) -> None:
    """Aggregate payments over sliding windows. Late-arriving payments are counted separately rather than dropped."""
    is_late = F.col("arrived_at") > F.col("changed_at") + F.make_dt_interval(
        F.lit(0), F.lit(late_after_hours)
    )
    totals = (
        changes.filter((F.col("change_type") != "delete") & is_paid())
        .transform(thin_copies)
        .dropDuplicates(["change_id"])
        .groupBy(F.window("changed_at", window, slide)["start"].alias("window_start"))
        .agg(
            F.count_if(~is_late).alias("payments"),
            sum_amounts("amount", ~is_late).alias("paid_amount"),
            F.count_if(is_late).alias("late_payments"),
            sum_amounts("amount", is_late).alias("late_amount"),
        )
    )
    job.upsert(totals, PAYMENT_WINDOWS, ["window_start"])


def watch_billing_delays(
    job: StreamJob, appointments: DataFrame, billing: DataFrame, due_days: int = 14
) -> None:
    """Track the completed visits not billed within ``due_days`` for each appointment ID.

    A stream-stream join could emit a missing bill only after the watermark passed, and could not retract the result.
    Instead, both streams are unioned and aggregated into sets of visit and bill dates, so the state per ID is bounded
    by the number of calendar days. An ID's result is recomputed whenever either stream receives a row for it.
    """
    key = F.trim("appointment_id").alias("appointment_id")
    visits = appointments.filter(has_label("status", "completed")).select(
        key, "appointment_date"
    )
    dates_by_id = (
        visits.unionByName(billing.select(key, "bill_date"), allowMissingColumns=True)
        .filter(~is_missing("appointment_id"))
        .groupBy("appointment_id")
        .agg(
            F.collect_set("appointment_date").alias("visit_days"),
            F.collect_set("bill_date").alias("bill_days"),
        )
    )

    def compute_delay(visit_date: Column) -> Column:
        first_bill_date = F.array_min(
            F.filter("bill_days", lambda bill_date: bill_date >= visit_date)
        )
        delay = F.datediff(first_bill_date, visit_date).alias("delay_days")
        return F.struct(
            visit_date.alias("appointment_date"),
            first_bill_date.alias("first_bill_date"),
            delay,
        )

    def is_overdue(visit: Column) -> Column:
        return visit["delay_days"].isNull() | (visit["delay_days"] > due_days)

    overdue = F.filter(F.transform("visit_days", compute_delay), is_overdue)
    billing_delays = dates_by_id.filter(F.size("visit_days") > 0).select(
        "appointment_id", overdue.alias("overdue")
    )
    job.upsert(billing_delays, BILLING_DELAYS, ["appointment_id"])


def get_overdue_visits(job: StreamJob) -> DataFrame:
    """Return the current output of ``watch_billing_delays``, exploded to one row per overdue visit."""
    return job.read(BILLING_DELAYS).select("appointment_id", F.inline("overdue"))


def stream_bill_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the billing change feed and return each bill's final state."""
    return backfill(open_extract(spark, data_dir), track_bills, "billing_changes").read(
        BILL_STATE
    )


def stream_payment_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the billing change feed and return payment totals over sliding 24-hour windows."""
    return backfill(
        open_extract(spark, data_dir), total_payments, "billing_changes"
    ).read(PAYMENT_WINDOWS)


def stream_billing_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the appointment and billing streams and return the visits not billed within two weeks."""
    extract = open_extract(spark, data_dir)
    return get_overdue_visits(
        backfill(extract, watch_billing_delays, "appointments", "billing")
    )
