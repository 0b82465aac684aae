"""Time to payment for new bills, estimated as a survival curve (Kaplan and Meier, 1958).

A mean over paid bills would be biased low, since the slowest payers have not paid yet. Bills that are still open or
were deleted unpaid are therefore right-censored at the end of their observation period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlake.finance.changes import CHANGE_ORDER, cleanse_changes
from wardlake.functions.measures import is_paid, ratio
from wardlake.operators.ordering import add_cumulative_counts
from wardlake.operators.skew import skew_join
from wardlake.scratch import materialize
from wardlake.sources.extract import open_extract


def compute_bill_lifetimes(changes: DataFrame) -> DataFrame:
    """Compute the ``days`` from each bill's insert until it was first ``paid``, was deleted, or the feed ended.

    A delete is ignored if a later change restores the bill.
    """
    change_date = F.col("changed_at").cast("date")
    is_deleted = F.col("is_deleted")
    is_insert = F.col("is_insert")
    feed_end_date = F.lit(changes.agg(F.max(change_date)).first()[0]).cast("date")
    cleansed = cleanse_changes(
        changes.withColumn("is_insert", F.col("change_type") == "insert")
    )
    version = F.struct(*CHANGE_ORDER)
    bills = materialize(
        cleansed.filter(~is_deleted)
        .groupBy("bill_id")
        .agg(
            F.min(F.when(is_insert, F.lower("payment_method"))).alias("payment_method"),
            F.min(F.when(is_insert, change_date)).alias("issued_on"),
            F.min(F.when(is_paid(), change_date)).alias("paid_on"),
            F.max(version).alias("last_alive"),
        )
    )
    final_deletes = skew_join(
        cleansed.filter(is_deleted), bills, "bill_id", "inner"
    ).filter(version > F.col("last_alive"))
    bills = bills.join(
        final_deletes.groupBy("bill_id").agg(F.min(change_date).alias("deleted_on")),
        "bill_id",
        "left",
    )
    ended_on = F.least("paid_on", "deleted_on", feed_end_date)
    return bills.filter(ended_on >= F.col("issued_on")).select(
        "payment_method",
        F.datediff(ended_on, "issued_on").alias("days"),
        ended_on.eqNullSafe(F.col("paid_on")).alias("paid"),
    )


def estimate_unpaid_survival_curve(lifetimes: DataFrame) -> DataFrame:
    """Estimate the share of bills still unpaid after each age at which a payment occurred, by payment method.

    Bills are pre-aggregated by age, so a window partition holds at most one row per day of the feed.
    """
    counts_by_age = lifetimes.groupBy("payment_method", "days").agg(
        F.count("*").alias("count"), F.count_if("paid").alias("paid_bills")
    )
    survival_rate = 1 - ratio("paid_bills", "open_bills")
    return (
        add_cumulative_counts(counts_by_age, ["payment_method"], "days")
        .withColumn("open_bills", F.col("group_rows") - F.col("rows_before"))
        .withColumn(
            "unpaid_share",
            F.product(survival_rate).over(
                Window.partitionBy("payment_method").orderBy("days")
            ),
        )
        .filter(F.col("paid_bills") > 0)
        .select("payment_method", "days", "open_bills", "paid_bills", "unpaid_share")
    )


def time_to_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of new bills still unpaid, by payment method and days since issue."""
    return estimate_unpaid_survival_curve(
        compute_bill_lifetimes(open_extract(spark, data_dir).raw("billing_changes"))
    )
