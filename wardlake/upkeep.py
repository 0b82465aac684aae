"""Maintenance jobs that load individual tables or run individual checks between full refreshes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlake.finance.changes import apply_changes
from wardlake.monitoring.runs import run_totals
from wardlake.operators.frames import create_small_df
from wardlake.plans.audit import Auditor, Run, missing_key_error, count_rows_if_exists
from wardlake.plans.gold import MARTS, build_scratch_gold
from wardlake.plans.refresh import last_landing
from wardlake.plans.silver import build_scratch_silver
from wardlake.quality.profiles import missing_key_count
from wardlake.schemas import BILLING, DOCTORS, FAILED, SCHEMAS, SOURCES, SUCCESS
from wardlake.session import run_concurrently
from wardlake.sources.extract import LakehouseExtract, open_extract
from wardlake.sources.feeds import split_by_arrival_period
from wardlake.sources.tables import Lakehouse


def load_and_query_doctors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the silver doctors table and read it from the catalog by qualified name, as a SQL client would."""
    silver = build_scratch_silver(open_extract(spark, data_dir), [DOCTORS]).silver
    return spark.table(silver.qualified(DOCTORS.name))


def reload_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed to silver billing as a full overwrite, preserving the table's schema.

    When nearly every month has changed, this is cheaper than merging.
    """
    extract = open_extract(spark, data_dir)
    silver = build_scratch_silver(extract, [BILLING]).silver
    silver.overwrite(
        apply_changes(silver.read(BILLING.name), extract.raw("billing_changes")),
        BILLING.name,
    )
    return silver.read(BILLING.name)


def publish_run_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the totals of every audit run as a gold table, and return its name and verified row count."""
    gold = Lakehouse.for_products(spark).gold
    table = "gold_run_totals"
    row_count = gold.publish(
        run_totals(open_extract(spark, data_dir).raw("audit_log")), table
    )
    return create_small_df(
        spark, [(table, row_count)], "gold_table string, row_count long"
    )


def archive_billing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the billing change feed to a bronze table in batches by arrival month, and return the table."""
    bronze = Lakehouse.scratch(spark).bronze
    table = "billing_changes"
    changes = open_extract(spark, data_dir).raw(table)
    bronze.replace(create_small_df(spark, [], changes.schema), table)
    for batch in split_by_arrival_period(changes, "month"):
        bronze.append(batch, table)
    return bronze.read(table)


def count_extract_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each known table and mart. Missing tables are reported as 0, with a warning."""
    extract = open_extract(spark, data_dir)
    tables = [*SCHEMAS, *(mart.name for mart in MARTS)]
    counts = run_concurrently(
        spark, lambda table: (table, count_rows_if_exists(extract, table)), tables
    )
    return create_small_df(spark, counts, "table_name string, row_count long")


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each source across landing, bronze, silver and gold without logging a run.

    For a lakehouse, the stored layers are compared with the landing folder of the latest refresh. A standalone extract
    has only raw tables, so silver and gold are first built from it in scratch space.
    """
    extract = open_extract(spark, data_dir)
    if isinstance(extract, LakehouseExtract):
        landing = last_landing(Lakehouse.at(spark, data_dir))
        auditor = Auditor(landing, *map(extract.layer, ("bronze", "silver", "gold")))
    else:
        lakehouse = build_scratch_gold(extract)
        auditor = Auditor(None, extract, lakehouse.silver, lakehouse.gold)
    audit = auditor.check_all(Run())
    return audit.drop(
        "run_id",
        "run_timestamp",
        "source_file",
        "layer_name",
        "pipeline_status",
        "error_message",
    )


def check_required_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each raw table against the audit's required-key rule before loading, and return its status."""
    missing_counts = dict(missing_key_count(spark, data_dir).collect())
    messages = {
        source.name: missing_key_error(source, missing_counts.get(source.name, 0))
        for source in SOURCES
    }
    results = [
        (table, FAILED if message else SUCCESS, message)
        for table, message in messages.items()
    ]
    return create_small_df(
        spark,
        results,
        "table_name string, pipeline_status string, error_message string",
    )
