"""Workload, attendance and booking lead time metrics for doctors and departments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlake.care.visits import (
    filter_completed_visits,
    filter_dated_appointments,
    with_department,
)
from wardlake.functions.dates import month_number, month_start, to_valid_date
from wardlake.functions.measures import sum_counts, ratio
from wardlake.functions.text import has_label, is_known
from wardlake.operators.aggregates import count_distinct_ids
from wardlake.operators.cleansing import trim_text
from wardlake.operators.frames import literal_rows
from wardlake.operators.ordering import contains_quantile, add_cumulative_counts
from wardlake.operators.skew import skew_join
from wardlake.scratch import materialize
from wardlake.sources.extract import open_extract

DOCTOR_DAY_KEYS = ["doctor_id", "appointment_date"]
MINUTES_IN_DAY = 1440


def rank_doctors_by_visits(
    appointments: DataFrame, doctors: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` doctors by completed visits in each department and month, including ties.

    Ranks are computed from a histogram of visit counts to avoid sorting all doctors in a department.
    """
    group_keys = ["department", "visit_month"]
    visits = filter_completed_visits(appointments).filter(is_known("doctor_id"))
    visits = visits.withColumn("visit_month", month_start("appointment_date"))
    workloads = materialize(
        with_department(
            count_distinct_ids(
                visits, ["doctor_id", "visit_month"], "appointment_id", "completed"
            ),
            doctors,
        )
    )
    total_completed = F.sum(F.col("completed") * F.col("count")).over(
        Window.partitionBy(*group_keys)
    )
    top_workloads = (
        add_cumulative_counts(
            workloads.groupBy(*group_keys, "completed").count(),
            group_keys,
            F.desc("completed"),
        )
        .withColumn("share", ratio("completed", total_completed))
        .filter(F.col("rows_before") < top_n)
        .select(
            *group_keys,
            "completed",
            (F.col("rows_before") + 1).cast("int").alias("doctor_rank"),
            "share",
        )
    )
    ranked = skew_join(
        workloads, materialize(top_workloads), [*group_keys, "completed"], "inner"
    )
    return ranked.select(*group_keys, "doctor_id", "completed", "doctor_rank", "share")


def compute_monthly_attendance(
    appointments: DataFrame, doctors: DataFrame
) -> DataFrame:
    """Compute monthly outcome counts and no-show rates by department, with the previous calendar month's rate."""
    visits = filter_dated_appointments(appointments).select(
        "appointment_id",
        "doctor_id",
        "status",
        month_start("appointment_date").alias("visit_month"),
    )
    statuses = {
        "completed": "completed",
        "cancelled": "cancelled",
        "no_shows": "no-show",
    }
    outcome_conditions = {
        name: has_label("status", status) for name, status in statuses.items()
    }
    previous_month_window = (
        Window.partitionBy("department")
        .orderBy(month_number("visit_month"))
        .rangeBetween(-1, -1)
    )
    return (
        count_distinct_ids(
            with_department(visits, doctors),
            ["department", "visit_month"],
            "appointment_id",
            "booked",
            outcome_conditions,
        )
        .withColumn(
            "no_show_rate", ratio("no_shows", F.col("completed") + F.col("no_shows"))
        )
        .withColumn("previous_rate", F.max("no_show_rate").over(previous_month_window))
    )


def compute_lead_times(appointments: DataFrame, doctors: DataFrame) -> DataFrame:
    """Compute the mean, exact median and 90th percentile of days from booking to visit, by department and month.

    Retroactively booked visits have no lead time and are excluded. Quantiles come from a histogram of lead times.
    """
    group_keys = ["department", "visit_month"]
    days = F.col("days")
    count = F.col("count")
    lead_time = F.datediff(
        to_valid_date("appointment_date"), to_valid_date("booked_at")
    )
    bookings = appointments.select(
        "appointment_id",
        "doctor_id",
        month_start("appointment_date").alias("visit_month"),
        lead_time.alias("days"),
    )
    histogram = count_distinct_ids(
        with_department(bookings.filter(days >= 0), doctors),
        [*group_keys, "days"],
        "appointment_id",
        "count",
    )

    def quantile_days(fraction: tuple[int, int]) -> Column:
        return F.max(
            F.when(
                contains_quantile(F.col("rows_before"), F.col("group_rows"), fraction),
                days,
            )
        )

    return (
        add_cumulative_counts(histogram, group_keys, "days")
        .groupBy(*group_keys)
        .agg(
            F.sum(count).alias("bookings"),
            ratio(F.sum(days * count), F.sum(count)).alias("mean_days"),
            quantile_days((1, 2)).alias("median_days"),
            quantile_days((9, 10)).alias("p90_days"),
        )
    )


def get_booked_slots(appointments: DataFrame) -> DataFrame:
    """Return distinct, non-cancelled slots that have a known doctor, a date and a positive duration."""
    is_booked = (
        (F.col("duration_minutes") > 0)
        & ~has_label("status", "cancelled")
        & is_known("doctor_id")
    )
    slots = (
        filter_dated_appointments(appointments)
        .filter(is_booked)
        .select("appointment_id", *DOCTOR_DAY_KEYS, "start_minute", "duration_minutes")
    )
    return slots.distinct()


def build_slot_timeline(appointments: DataFrame) -> DataFrame:
    """Count concurrent slots (``running``) as of each ``minute`` at which a slot starts or ends, per doctor and day.

    Slots are pre-aggregated into ``starts`` and ``ends`` per minute, which keeps window partitions small even for the
    heavily skewed duty account.
    """
    start = F.col("start_minute").cast("long")
    end = start + F.col("duration_minutes")
    doctor_day_window = Window.partitionBy(*DOCTOR_DAY_KEYS).orderBy("minute")
    return (
        get_booked_slots(appointments)
        .select(
            *DOCTOR_DAY_KEYS,
            literal_rows(
                [{"minute": start, "opens": True}, {"minute": end, "opens": False}]
            ),
        )
        .groupBy(*DOCTOR_DAY_KEYS, "minute")
        .agg(
            F.count_if("opens").alias("starts"),
            F.count_if(~F.col("opens")).alias("ends"),
        )
        .withColumn(
            "running", F.sum(F.col("starts") - F.col("ends")).over(doctor_day_window)
        )
    )


def find_double_bookings(appointments: DataFrame) -> DataFrame:
    """Find days on which a doctor's slots overlap, with the number of overlapping pairs and the peak concurrency.

    Pairs are counted without enumerating them: each new slot overlaps the slots still active and those that start in
    the same minute.
    """
    starts = F.col("starts")
    running = F.col("running")
    new_pairs = starts * (running - starts) + F.shiftright(starts * (starts - 1), 1)
    return (
        build_slot_timeline(appointments)
        .groupBy(*DOCTOR_DAY_KEYS)
        .agg(
            F.sum(starts).alias("slots"),
            F.sum(new_pairs).alias("overlapping_pairs"),
            F.max(running).alias("peak_concurrent"),
        )
        .filter(F.col("overlapping_pairs") > 0)
    )


def utilization(appointments: DataFrame, raw_shifts: DataFrame) -> DataFrame:
    """Compute the share of rostered minutes that are booked, per doctor and month; null if there are no shifts.

    ``booked_minutes`` sums all slot durations. The other metrics count each minute once, even if shifts or slots
    overlap: ``rostered_minutes``, ``busy_minutes`` (booked within a shift) and ``unrostered_minutes`` (booked outside
    any shift). Intervals that cross midnight are attributed to the month of their start date. Placeholder dates and
    shifts without a positive duration are excluded.
    """

    def to_boundary_events(
        df: DataFrame, date_col: str, end_minute: Column, count_col: str
    ) -> DataFrame:
        day_offset = F.unix_date(date_col).cast("long") * MINUTES_IN_DAY
        events = [
            {"minute": day_offset + F.col("start_minute"), count_col: 1},
            {"minute": day_offset + end_minute, count_col: -1},
        ]
        is_valid = (
            to_valid_date(date_col).isNotNull()
            & is_known("doctor_id")
            & (end_minute > F.col("start_minute"))
        )
        return df.filter(is_valid).select(
            "doctor_id",
            month_start(date_col).alias("visit_month"),
            literal_rows(events),
        )

    slot_end = F.col("start_minute").cast("long") + F.col("duration_minutes")
    slot_events = to_boundary_events(
        get_booked_slots(appointments), "appointment_date", slot_end, "slots"
    )
    shift_events = to_boundary_events(
        trim_text(raw_shifts), "shift_date", F.col("end_minute"), "shifts"
    )
    group_keys = ["doctor_id", "visit_month"]
    count_cols = ("slots", "shifts")
    doctor_month_window = Window.partitionBy(*group_keys).orderBy("minute")
    is_booked = F.col("slots") > 0
    is_rostered = F.col("shifts") > 0
    return (
        slot_events.unionByName(shift_events, allowMissingColumns=True)
        .groupBy(*group_keys, "minute")
        .agg(*(sum_counts(name).alias(name) for name in count_cols))
        .withColumns(
            {name: F.sum(name).over(doctor_month_window) for name in count_cols}
        )
        .withColumn(
            "lasting", F.lead("minute").over(doctor_month_window) - F.col("minute")
        )
        .groupBy(*group_keys)
        .agg(
            sum_counts("lasting", is_rostered).alias("rostered_minutes"),
            sum_counts(F.col("lasting") * F.col("slots")).alias("booked_minutes"),
            sum_counts("lasting", is_booked & is_rostered).alias("busy_minutes"),
            sum_counts("lasting", is_booked & ~is_rostered).alias("unrostered_minutes"),
        )
        .withColumn("utilization", ratio("busy_minutes", "rostered_minutes"))
    )


def doctor_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top three doctors by completed visits in each department and month."""
    silver = open_extract(spark, data_dir).silver
    return rank_doctors_by_visits(
        silver.values("appointments"), silver.values("doctors")
    )


def department_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly outcomes and no-show rates by department, with the previous month's rate."""
    silver = open_extract(spark, data_dir).silver
    return compute_monthly_attendance(
        silver.values("appointments"), silver.values("doctors")
    )


def doctor_double_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the days on which a doctor's appointments overlap."""
    return find_double_bookings(
        open_extract(spark, data_dir).silver.values("appointments")
    )


def doctor_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each doctor's rostered time that is booked, by month."""
    extract = open_extract(spark, data_dir)
    return utilization(
        extract.silver.values("appointments"), extract.raw("doctor_shifts")
    )


def booking_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report booking lead times by department and month."""
    silver = open_extract(spark, data_dir).silver
    return compute_lead_times(silver.values("appointments"), silver.values("doctors"))
