"""Billing change data capture (CDC): deduplicate changes, apply them to a snapshot and diff snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.measures import sum_amounts
from wardlake.operators.cleansing import standardize
from wardlake.operators.frames import latest_row_per_key
from wardlake.operators.skew import skew_join
from wardlake.scratch import materialize
from wardlake.sources.extract import open_extract

# Changes are applied in this order, regardless of arrival time.
CHANGE_ORDER = ["changed_at", "change_id"]


def cleanse_changes(changes: DataFrame) -> DataFrame:
    """Apply silver standardization, drop changes without a bill ID and replace ``change_type`` with ``is_deleted``."""
    flagged_changes = changes.withColumn(
        "is_deleted", F.col("change_type") == "delete"
    ).drop("change_type", "arrived_at")
    return standardize(flagged_changes, required_keys=["bill_id"])


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each bill. Each change is a full row image, so it supersedes earlier ones."""
    return latest_row_per_key(cleanse_changes(changes), ["bill_id"], CHANGE_ORDER)


def apply_changes(billing: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply upserts and deletes to ``billing``, leaving at most one row per changed bill and other rows unchanged."""
    latest_changes = get_latest_changes(changes)
    unchanged_bills = skew_join(
        billing, latest_changes.select("bill_id"), "bill_id", "left_anti"
    )
    return unchanged_bills.unionByName(
        latest_changes.filter(~F.col("is_deleted")).select(*billing.columns)
    )


def diff_snapshots(old_snapshot: DataFrame, new_snapshot: DataFrame) -> DataFrame:
    """Return the bills that differ between two snapshots, compared as multisets of full rows."""
    is_new = F.col("is_new")
    old_count = F.col("old_rows")
    new_count = F.col("new_rows")
    row_counts = (
        old_snapshot.withColumn("is_new", F.lit(False))
        .unionByName(new_snapshot.withColumn("is_new", F.lit(True)))
        .groupBy(*old_snapshot.columns)
        .agg(
            F.count_if(~is_new).alias("old_rows"), F.count_if(is_new).alias("new_rows")
        )
    )
    bill_diffs = row_counts.groupBy("bill_id").agg(
        F.max(old_count != new_count).alias("differs"),
        F.sum(old_count).alias("old_rows"),
        F.sum(new_count).alias("new_rows"),
        sum_amounts(F.col("amount") * (new_count - old_count)).alias("amount_delta"),
    )
    diff_type = (
        F.when(old_count == 0, "added")
        .when(new_count == 0, "removed")
        .otherwise("changed")
    )
    return bill_diffs.filter("differs").select(
        "bill_id", diff_type.alias("difference"), old_count, new_count, "amount_delta"
    )


def billing_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bills added, removed or changed by applying the change feed to the billing snapshot."""
    extract = open_extract(spark, data_dir)
    snapshot = materialize(extract.silver.rows("billing"))
    return diff_snapshots(
        snapshot, apply_changes(snapshot, extract.raw("billing_changes"))
    )
