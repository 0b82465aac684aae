"""Monitoring dashboard panels: metrics for the latest run and current row counts for the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.measures import (
    sum_counts,
    aggregate_health_status,
    percentage_text,
    quality_percentage,
)
from wardlake.monitoring.runs import get_latest_run_rows, read_audit_log
from wardlake.operators.frames import literal_rows
from wardlake.operators.ordering import sort_balanced
from wardlake.operators.profiling import row_counts
from wardlake.plans.gold import MARTS, build_scratch_gold
from wardlake.sources.extract import LakehouseExtract, open_extract
from wardlake.sources.tables import TableReader


def headline_figures(audit: DataFrame) -> DataFrame:
    """Return one row of KPIs for the latest run. An empty log is reported as healthy, with 0 files received."""
    return get_latest_run_rows(audit).agg(
        F.count_distinct("source_file").alias("files_received"),
        F.sum("bronze_record_count").alias("bronze_records"),
        F.sum("silver_record_count").alias("silver_valid"),
        F.sum("rejected_record_count").alias("records_removed"),
        quality_percentage().alias("dq_pct"),
        F.max("run_timestamp").alias("run_timestamp"),
        aggregate_health_status().alias("pipeline_status"),
    )


def flow(audit: DataFrame) -> DataFrame:
    """Return the latest run's metrics from landing to monitoring as labelled strings, using a single aggregation."""
    stage_metrics = [
        ("Landing", "CSV Files", F.count_distinct("source_file")),
        ("Bronze", "Raw Ingestion", F.sum("bronze_record_count")),
        ("Silver", "Cleaned & Validated", F.sum("silver_record_count")),
        ("Silver", "Records Removed", F.sum("rejected_record_count")),
        ("Gold", "Business Ready Tables", F.lit(len(MARTS))),
        (
            "Monitoring",
            "Latest DQ %",
            percentage_text(F.sum("valid_record_count"), F.sum("landing_record_count")),
        ),
        ("Monitoring", "Latest Status", aggregate_health_status()),
    ]
    rows = (
        {"stage": stage, "label": label, "value": value.cast("string")}
        for stage, label, value in stage_metrics
    )
    return get_latest_run_rows(audit).select(literal_rows(rows))


def datasets(audit: DataFrame) -> DataFrame:
    """Return layer counts, data quality metrics and status per source for the latest run, ordered by table."""
    return sort_balanced(get_latest_run_rows(audit), "table_name").select(
        F.col("source_file").alias("dataset"),
        "bronze_record_count",
        "silver_record_count",
        "rejected_record_count",
        "duplicate_record_count",
        "null_record_count",
        "data_quality_percentage",
        "pipeline_status",
    )


def records_by_layer(audit: DataFrame) -> DataFrame:
    """Return bronze and silver row counts per source for the latest run, with columns named for the bar chart."""
    counts = datasets(audit).select(
        "dataset", "bronze_record_count", "silver_record_count"
    )
    return counts.toDF("name", "Bronze", "Silver")


def dataset_quality(audit: DataFrame) -> DataFrame:
    """Return defect counts, silver row count and data quality percentage per source for the latest run."""
    return datasets(audit).select(
        "dataset",
        "duplicate_record_count",
        "null_record_count",
        "rejected_record_count",
        "silver_record_count",
        "data_quality_percentage",
    )


def quality_breakdown(audit: DataFrame) -> DataFrame:
    """Return the valid, rejected, duplicate and null totals for the latest run.

    The categories overlap: rejected records include duplicates, and nulls are counted per cell rather than per row.
    """
    category_cols = {
        "Valid Records": "silver_record_count",
        "Rejected Records": "rejected_record_count",
        "Duplicate Records": "duplicate_record_count",
        "Null Records": "null_record_count",
    }
    rows = literal_rows(
        {"name": name, "value": sum_counts(count_col)}
        for name, count_col in category_cols.items()
    )
    return get_latest_run_rows(audit).select(rows)


def count_mart_rows(gold: TableReader) -> DataFrame:
    """Count the current rows in each mart, independently of the audit log. Raises if a mart is missing."""
    return row_counts({mart.name: gold.read(mart.name) for mart in MARTS}, "gold_table")


def monitor_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs and health status of the latest run."""
    return headline_figures(read_audit_log(spark, data_dir))


def monitor_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seven labelled stage metrics for the latest run, from landing to monitoring."""
    return flow(read_audit_log(spark, data_dir))


def monitor_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record counts and status per source for the latest run."""
    return datasets(read_audit_log(spark, data_dir))


def monitor_records_by_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze and silver row counts per source for the latest run."""
    return records_by_layer(read_audit_log(spark, data_dir))


def monitor_dataset_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return defect counts and data quality percentage per source for the latest run."""
    return dataset_quality(read_audit_log(spark, data_dir))


def monitor_dq_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid, rejected, duplicate and null totals for the latest run."""
    return quality_breakdown(read_audit_log(spark, data_dir))


def monitor_gold_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the five marts. A raw extract has no marts, so they are first built in scratch space."""
    extract = open_extract(spark, data_dir)
    return count_mart_rows(
        extract.layer("gold")
        if isinstance(extract, LakehouseExtract)
        else build_scratch_gold(extract).gold
    )
