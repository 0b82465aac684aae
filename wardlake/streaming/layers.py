"""Streaming jobs that update the lakehouse layers incrementally, with the same results as the batch refresh.

None of these jobs uses a watermark: late rows must still be counted and late duplicates must still be detected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.fields import split_fields
from wardlake.functions.measures import sum_amounts
from wardlake.operators.cleansing import (
    cleanse,
    drop_exact_duplicates,
    drop_missing_keys,
    has_missing_key,
    standardize,
)
from wardlake.operators.frames import union_with_label
from wardlake.operators.profiling import count_nulls_in_row
from wardlake.operators.skew import skew_join
from wardlake.plans.marts import (
    DASHBOARD_GRAIN,
    REVENUE_GRAIN,
    doctor_departments,
    with_outcome_counts,
    with_settlement,
)
from wardlake.schemas import APPOINTMENTS, BILLING, SOURCES, Source
from wardlake.sources.extract import open_extract
from wardlake.sources.landing import is_from_sources, is_record, typed_columns
from wardlake.streaming.job import StreamJob, backfill, thin_copies

SILVER_APPOINTMENTS = "silver_appointments"
REJECTED_APPOINTMENTS = "rejected_appointments"


def get_bronze_table_name(source: Source) -> str:
    return f"bronze_{source.name}"


def ingest_lines(job: StreamJob, lines: DataFrame) -> None:
    """Parse landing lines into typed records and append them, with lineage columns, to each source's bronze table."""
    lineage_cols = ["file_id", "line_no", "delivered_at"]
    for source in SOURCES:
        parsed = lines.filter(is_from_sources(source) & is_record()).withColumn(
            "fields", split_fields(F.col("line_text"))
        )
        job.append(
            parsed.select(*typed_columns(F.col("fields"), source), *lineage_cols),
            get_bronze_table_name(source),
        )


def cleanse_appointments(job: StreamJob, appointments: DataFrame) -> None:
    """Deduplicate and cleanse raw appointments into silver. Rows missing a patient ID are quarantined unchanged."""
    keys = APPOINTMENTS.required_keys
    job.append(
        cleanse(thin_copies(drop_missing_keys(appointments, keys))), SILVER_APPOINTMENTS
    )
    job.append(
        drop_exact_duplicates(thin_copies(appointments.filter(has_missing_key(keys)))),
        REJECTED_APPOINTMENTS,
    )


def maintain_revenue(job: StreamJob, billing: DataFrame) -> None:
    """Incrementally update the revenue mart from raw bills.

    Structured Streaming does not support distinct counts, so two streams are unioned into one aggregation:
    deduplicated rows supply the amounts, and bill IDs deduplicated within each group supply the count.
    """
    amounts = cleanse(thin_copies(billing)).select(*REVENUE_GRAIN, "amount")
    distinct_ids = thin_copies(
        standardize(billing).select(*REVENUE_GRAIN, "bill_id")
    ).dropDuplicates()
    grouped = amounts.unionByName(distinct_ids, allowMissingColumns=True).groupBy(
        *REVENUE_GRAIN
    )
    totals = grouped.agg(
        F.count("bill_id").alias("total_bills"),
        sum_amounts("amount").alias("total_billed_amount"),
    )
    job.upsert(with_settlement(totals), BILLING.mart, REVENUE_GRAIN)


def maintain_dashboard(
    job: StreamJob, appointments: DataFrame, silver_doctors: DataFrame
) -> None:
    """Incrementally update the appointment dashboard from raw appointments.

    Only distinct IDs are counted, so the raw rows need no separate deduplication step.
    """
    visits = standardize(appointments, APPOINTMENTS.required_keys)
    visits = thin_copies(
        visits.select("appointment_id", "doctor_id", "appointment_date", "status")
    )
    distinct_ids = (
        skew_join(visits, doctor_departments(silver_doctors), "doctor_id")
        .drop("doctor_id")
        .dropDuplicates()
    )
    counts = distinct_ids.groupBy(*DASHBOARD_GRAIN).agg(
        F.count("*").alias("total_appointments")
    )
    job.upsert(with_outcome_counts(counts), APPOINTMENTS.mart, DASHBOARD_GRAIN)


def stream_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landing lines into bronze and return the stored record count and null count for each file."""
    job = backfill(open_extract(spark, data_dir), ingest_lines, "landing_lines")
    null_counts = {
        source.name: job.read(get_bronze_table_name(source)).select(
            "file_id", count_nulls_in_row(source.schema.names).alias("nulls")
        )
        for source in SOURCES
    }
    grouped_by_file = union_with_label(null_counts, "table_name").groupBy(
        "table_name", "file_id"
    )
    return grouped_by_file.agg(
        F.count("*").alias("records"), F.sum("nulls").alias("null_cells")
    )


def stream_silver_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse the appointments stream and return the silver table."""
    return backfill(
        open_extract(spark, data_dir), cleanse_appointments, "appointments"
    ).read(SILVER_APPOINTMENTS)


def stream_hospital_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the revenue mart from the billing stream."""
    return backfill(open_extract(spark, data_dir), maintain_revenue, "billing").read(
        BILLING.mart
    )


def stream_appointment_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the appointment dashboard from the appointments stream and the static doctors table."""
    extract = open_extract(spark, data_dir)
    doctors = extract.silver.values("doctors")
    job = backfill(
        extract,
        lambda job, stream: maintain_dashboard(job, stream, doctors),
        "appointments",
    )
    return job.read(APPOINTMENTS.mart)
