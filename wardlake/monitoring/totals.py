"""Historical metrics over the full audit log. Duplicate rows from retried appends are included in the totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.measures import (
    sum_counts,
    aggregate_health_status,
    zero_if_null,
    percentage,
    percentage_text,
    quality_percentage,
)
from wardlake.monitoring.runs import get_latest_run_rows, newest_first, read_audit_log
from wardlake.operators.frames import union_with_label
from wardlake.operators.ordering import sort_balanced


def log_totals(audit: DataFrame) -> DataFrame:
    """Return one row with the run count, bronze and silver record totals, and latest run timestamp."""
    return audit.agg(
        F.count_distinct("run_id").alias("runs"),
        sum_counts("bronze_record_count").alias("bronze_records"),
        sum_counts("silver_record_count").alias("silver_records"),
        F.max("run_timestamp").alias("last_run_at"),
    )


def audit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return run and record totals for the full audit log."""
    return log_totals(read_audit_log(spark, data_dir))


def latest_against_all_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals for the latest run and for all runs as two rows labelled by ``scope``."""
    audit = read_audit_log(spark, data_dir)
    return union_with_label(
        {
            "latest run": log_totals(get_latest_run_rows(audit)),
            "all runs": log_totals(audit),
        },
        "scope",
    )


def quality_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid records as a percentage of landing records per source, across all runs."""
    return (
        read_audit_log(spark, data_dir)
        .groupBy("table_name")
        .agg(quality_percentage().alias("dq_pct"))
    )


def quality_text_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's valid record count and data quality percentage, formatted as strings for the dashboard."""
    valid_count = F.sum("valid_record_count")
    landing_count = F.sum("landing_record_count")
    by_run = read_audit_log(spark, data_dir).groupBy("run_id")
    return by_run.agg(
        valid_count.cast("string").alias("valid_records"),
        percentage_text(valid_count, landing_count).alias("dq_pct"),
    )


def health_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the health status per run date, indicating whether every audited load succeeded."""
    by_date = read_audit_log(spark, data_dir).groupBy(
        F.col("run_timestamp").cast("date").alias("run_date")
    )
    return by_date.agg(aggregate_health_status().alias("status"))


def loss_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of landing records dropped before silver for each audit row."""
    lost_count = F.col("landing_record_count") - F.col("silver_record_count")
    lost_pct = zero_if_null(percentage(lost_count, "landing_record_count")).alias(
        "lost_pct"
    )
    return read_audit_log(spark, data_dir).select(
        "run_id", "table_name", lost_count.alias("lost_records"), lost_pct
    )


def loads_worst_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all audited loads in ascending order of data quality, with ties ordered newest first."""
    loads = sort_balanced(
        read_audit_log(spark, data_dir),
        "data_quality_percentage",
        *newest_first(),
        "table_name",
    )
    return loads.select(
        "run_id", "table_name", "data_quality_percentage", "pipeline_status"
    )
