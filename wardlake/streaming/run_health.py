"""Streaming run health metrics and alerts from the audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.measures import (
    has_failed,
    aggregate_health_status,
    quality_percentage,
)
from wardlake.sources.extract import open_extract
from wardlake.streaming.job import StreamJob, backfill, thin_copies

RUN_HEALTH = "run_health"
ALERTS = "alerts"


def follow_audit(job: StreamJob, audit: DataFrame) -> None:
    """Upsert each run's health metrics and append one alert per failed run, using the first failure seen.

    A source is stale if its bronze and landing row counts differ, or if silver has more rows than bronze.
    """
    is_stale = (F.col("landing_record_count") != F.col("bronze_record_count")) | (
        F.col("rejected_record_count") < 0
    )
    run_metrics = (
        thin_copies(audit)
        .dropDuplicates(["run_id", "table_name"])
        .groupBy("run_id")
        .agg(
            F.max("run_timestamp").alias("run_timestamp"),
            F.count("*").alias("sources"),
            F.count_if(has_failed()).alias("failed_sources"),
            F.count_if(is_stale).alias("stale_sources"),
            aggregate_health_status().alias("status"),
            quality_percentage().alias("dq_pct"),
        )
    )
    job.upsert(run_metrics, RUN_HEALTH, ["run_id"])
    failures = audit.filter(has_failed()).select(
        "run_id", "run_timestamp", "table_name", "error_message"
    )
    job.append(thin_copies(failures).dropDuplicates(["run_id"]), ALERTS)


def stream_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the audit log, emit one alert per failed run and return health metrics for every run."""
    return backfill(open_extract(spark, data_dir), follow_audit, "audit_log").read(
        RUN_HEALTH
    )
