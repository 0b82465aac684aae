"""Run-level audit log queries. Duplicate rows from retried appends are included in results and totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.measures import (
    has_failed,
    aggregate_health_status,
    quality_percentage,
)
from wardlake.operators.ordering import number_rows, sort_balanced
from wardlake.plans.audit import get_run_audit_rows
from wardlake.schemas import AUDIT_TABLE
from wardlake.sources.extract import open_extract

RECENT_RUNS = 7


def read_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the audit log from an extract or a lakehouse."""
    return open_extract(spark, data_dir).raw(AUDIT_TABLE)


def newest_first() -> list[Column]:
    """Return sort expressions that order runs by descending timestamp, breaking ties by descending run id."""
    return [F.desc("run_timestamp"), F.desc("run_id")]


def get_latest_run_id(audit: DataFrame) -> DataFrame:
    """Return the latest run id as a single row, or no rows if the log is empty."""
    return audit.orderBy(*newest_first()).limit(1).select("run_id")


def get_latest_run_rows(audit: DataFrame, condition: Column | None = None) -> DataFrame:
    """Return all rows of the latest run, or of the run containing the latest row that matches ``condition``."""
    latest_run = get_latest_run_id(
        audit if condition is None else audit.filter(condition)
    )
    return audit.join(F.broadcast(latest_run), "run_id", "left_semi")


def rows_of_run(audit: DataFrame, run_id: str | None = None) -> DataFrame:
    """Return the audit rows of one run, ordered by table. Defaults to the most recent failed run."""
    return (
        get_run_audit_rows(audit, run_id)
        if run_id
        else sort_balanced(get_latest_run_rows(audit, has_failed()), "table_name")
    )


def run_totals(audit: DataFrame) -> DataFrame:
    """Return the timestamp, health status, record totals and data quality percentage of each run."""
    return audit.groupBy("run_id").agg(
        F.max("run_timestamp").alias("run_timestamp"),
        aggregate_health_status().alias("status"),
        F.sum("bronze_record_count").alias("bronze_records"),
        F.sum("silver_record_count").alias("silver_records"),
        F.sum("rejected_record_count").alias("records_removed"),
        quality_percentage().alias("dq_pct"),
    )


def recent_runs(audit: DataFrame, runs: int = RECENT_RUNS) -> DataFrame:
    """Return the totals of the most recent runs, newest first."""
    return run_totals(audit).orderBy(*newest_first()).limit(runs)


def quality_trend(audit: DataFrame) -> DataFrame:
    """Return the overall data quality percentage of each run, oldest first."""
    trend = run_totals(audit).select(
        "run_id", "run_timestamp", F.col("dq_pct").alias("overall_dq_pct")
    )
    return trend.orderBy("run_timestamp", "run_id")


def numbered_history(audit: DataFrame) -> DataFrame:
    """Return the full audit log, newest first, with a ``position`` row number for pagination."""
    numbered_df = number_rows(audit, [*newest_first(), "table_name"], "position")
    return numbered_df.select("position", *audit.columns).orderBy("position")


def monitor_latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id of the latest run in the audit log."""
    return get_latest_run_id(read_audit_log(spark, data_dir))


def latest_run_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all audit rows of the latest run."""
    return get_latest_run_rows(read_audit_log(spark, data_dir))


def audit_run_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all audit rows of the most recent failed run."""
    return rows_of_run(read_audit_log(spark, data_dir))


def monitor_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and totals of the seven most recent runs."""
    return recent_runs(read_audit_log(spark, data_dir))


def monitor_dq_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall data quality percentage of each run, oldest first."""
    return quality_trend(read_audit_log(spark, data_dir))


def audit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full audit log with row numbers, newest first."""
    return numbered_history(read_audit_log(spark, data_dir))
