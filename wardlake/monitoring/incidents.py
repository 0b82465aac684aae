"""Detect volume anomalies, consecutive failures and recurring errors in the audit log. Duplicate rows count once."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from wardlake.functions.measures import has_failed
from wardlake.monitoring.runs import read_audit_log
from wardlake.operators.ordering import OrderedGroups

RUN_ORDER = ["run_timestamp", "run_id"]


def volume_anomalies(
    audit: DataFrame, history: int = 7, tolerance: Decimal = Decimal("0.3")
) -> DataFrame:
    """Return loads whose landing count deviates from the source's rolling median by more than ``tolerance``.

    The median is robust to an occasional empty or duplicated file. It covers the previous ``history`` loads, and loads
    with fewer predecessors are not flagged.
    """
    loads = audit.select(
        "run_id", "table_name", "run_timestamp", "landing_record_count"
    ).distinct()

    def collect_previous_counts(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous": F.collect_list("landing_record_count").over(
                window.rowsBetween(-history, -1)
            )
        }

    landing_count = F.col("landing_record_count")
    baseline = F.col("baseline")
    anomaly_type = F.when(landing_count < baseline * (1 - tolerance), "drop").when(
        landing_count > baseline * (1 + tolerance), "spike"
    )
    return (
        OrderedGroups.of(loads, ["table_name"], RUN_ORDER)
        .sliding(history, collect_previous_counts)
        .rows()
        .filter(F.size("previous") == history)
        .select(
            *loads.columns,
            F.get(F.sort_array("previous"), history // 2).alias("baseline"),
        )
        .withColumn("finding", anomaly_type)
        .filter(F.col("finding").isNotNull())
    )


def failure_streaks(audit: DataFrame) -> DataFrame:
    """Group each source's consecutive failed runs into incidents, with the recovery time of each."""
    runs = audit.select(
        "table_name", *RUN_ORDER, has_failed().alias("failed")
    ).distinct()
    failures = (
        OrderedGroups.of(runs, ["table_name"], RUN_ORDER)
        .numbered("run_no")
        .sliding(1, lambda window: {"next_at": F.lead("run_timestamp").over(window)})
        .where(F.col("failed"))
        .numbered("failure_no")
        .rows()
    )
    # Gaps and islands: both row numbers increase together within a streak, so their difference identifies it.
    return (
        failures.groupBy(
            "table_name", (F.col("run_no") - F.col("failure_no")).alias("streak")
        )
        .agg(
            F.min_by("run_id", "run_no").alias("first_run_id"),
            F.min("run_timestamp").alias("started_at"),
            F.max("run_timestamp").alias("last_failed_at"),
            F.count("*").alias("failed_runs"),
            F.max_by("next_at", "run_no").alias("recovered_at"),
        )
        .drop("streak")
    )


def error_summary(audit: DataFrame) -> DataFrame:
    """Summarize failures by source and error pattern (the first line of the message, with numbers masked)."""
    pattern = F.regexp_replace(
        F.substring_index("error_message", "\n", 1), "[0-9]+", "#"
    )
    failures = (
        audit.filter(has_failed())
        .select("table_name", pattern.alias("pattern"), *RUN_ORDER)
        .distinct()
    )
    return failures.groupBy("table_name", "pattern").agg(
        F.count("*").alias("failures"),
        F.min("run_timestamp").alias("first_seen"),
        F.max("run_timestamp").alias("last_seen"),
        F.max(F.struct(*RUN_ORDER))["run_id"].alias("last_run_id"),
    )


def audit_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loads whose volume deviates sharply from the source's recent runs."""
    return volume_anomalies(read_audit_log(spark, data_dir))


def audit_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaks of consecutive failed runs per source, with their recovery times."""
    return failure_streaks(read_audit_log(spark, data_dir))


def audit_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize audit log failures by source and error pattern."""
    return error_summary(read_audit_log(spark, data_dir))
