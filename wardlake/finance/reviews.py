"""Reports that flag charges for manual review by the billing office."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from wardlake.functions.measures import sum_amounts
from wardlake.functions.text import is_known
from wardlake.operators.frames import min_row_per_key, zero_fill
from wardlake.operators.ordering import (
    OrderedGroups,
    exact_quantiles,
    add_cumulative_counts,
)
from wardlake.operators.skew import skew_join
from wardlake.schemas import MONEY_TOTAL
from wardlake.scratch import materialize
from wardlake.sources.extract import open_extract

# Sampling hashes are grouped into 2^14 histogram buckets by their leading bits.
SAMPLE_BUCKET_BITS = 14


def find_billing_variances(treatments: DataFrame, billing: DataFrame) -> DataFrame:
    """Find priced treatments whose billed total differs from their cost. Duplicate ids keep their maximum value."""
    costs = (
        treatments.filter(is_known("treatment_id"))
        .groupBy("treatment_id")
        .agg(F.max("cost").alias("cost"))
    )
    billed = (
        billing.filter(is_known("treatment_id"))
        .groupBy("treatment_id", "bill_id")
        .agg(F.max("amount").alias("amount"))
        .groupBy("treatment_id")
        .agg(F.count("*").alias("bills"), sum_amounts("amount").alias("billed_amount"))
    )
    variance = F.col("variance")
    finding = (
        F.when(F.col("bills") == 0, "unbilled")
        .when(variance < 0, "underbilled")
        .otherwise("overbilled")
    )
    return (
        zero_fill(
            costs.filter(F.col("cost") > 0).join(billed, "treatment_id", "left"),
            ["bills", "billed_amount"],
        )
        .withColumn(
            "variance", (F.col("billed_amount") - F.col("cost")).cast(MONEY_TOTAL)
        )
        .filter(variance != 0)
        .withColumn("finding", finding)
    )


def find_duplicate_charges(billing: DataFrame, within_days: int = 7) -> DataFrame:
    """Find bills issued at most ``within_days`` days after another bill for the same treatment and amount."""
    is_valid = (
        F.col("bill_date").isNotNull()
        & (F.col("amount") > 0)
        & is_known("bill_id")
        & is_known("treatment_id")
    )
    bills = materialize(
        min_row_per_key(
            billing.filter(is_valid),
            ["bill_id"],
            ["bill_date", "treatment_id", "amount"],
        )
    )

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "earlier_bill_id": F.lag("bill_id").over(window),
            "days_apart": F.datediff("bill_date", F.lag("bill_date").over(window)),
        }

    return (
        OrderedGroups.of(bills, ["treatment_id", "amount"], ["bill_date", "bill_id"])
        .sliding(1, build_lag_columns)
        .rows()
        .filter(F.col("days_apart") <= within_days)
        .select(
            "bill_id",
            "treatment_id",
            "amount",
            "bill_date",
            "earlier_bill_id",
            "days_apart",
        )
    )


def find_cost_outliers(treatments: DataFrame, iqr_factor: int = 3) -> DataFrame:
    """Find treatments whose cost is over ``iqr_factor`` interquartile ranges outside their type's exact quartiles."""
    priced = treatments.filter(F.col("cost") > 0).select(
        "treatment_id", F.lower("treatment_type").alias("treatment_type"), "cost"
    )
    quartiles = exact_quantiles(
        priced.distinct(), ["treatment_type"], "cost", {"q1": (1, 4), "q3": (3, 4)}
    )
    cost = F.col("cost")
    q1 = F.col("q1")
    q3 = F.col("q3")
    direction = F.when(cost > q3 + iqr_factor * (q3 - q1), "high").when(
        cost < q1 - iqr_factor * (q3 - q1), "low"
    )
    return (
        skew_join(priced, materialize(quartiles), "treatment_type", "inner")
        .select(*priced.columns, q1, q3, direction.alias("direction"))
        .filter(F.col("direction").isNotNull())
        .distinct()
    )


def sample_bills_for_review(
    billing: DataFrame, one_in_n: int = 50, seed: int = 0
) -> DataFrame:
    """Take a uniform stratified sample of exactly ``ceil(count / one_in_n)`` bills per payment method.

    The bills with the lowest hashes of the seed and bill id are selected, so the sample does not depend on row
    order. A histogram of the hashes locates the cutoff bucket, and only bills up to that bucket are ranked.
    """
    bills = materialize(
        billing.filter(is_known("bill_id"))
        .groupBy("bill_id")
        .agg(F.min(F.lower("payment_method")).alias("stratum"))
    )
    bill_hash = F.xxhash64(F.lit(seed), "bill_id")
    bucketed = bills.withColumn(
        "bucket", F.shiftright(bill_hash, 64 - SAMPLE_BUCKET_BITS)
    )
    histogram = add_cumulative_counts(
        bucketed.groupBy("stratum", "bucket").count(), ["stratum"], "bucket"
    )

    def is_within_quota(rows_before: Column) -> Column:
        return rows_before * one_in_n < F.col("group_rows")

    offset_in_bucket = (
        F.row_number().over(
            Window.partitionBy("stratum", "bucket").orderBy(bill_hash, "bill_id")
        )
        - 1
    )
    return (
        bucketed.join(
            materialize(histogram.filter(is_within_quota(F.col("rows_before")))),
            ["stratum", "bucket"],
        )
        .withColumn("chosen", is_within_quota(F.col("rows_before") + offset_in_bucket))
        .filter("chosen")
        .select("bill_id", "stratum", F.col("group_rows").alias("stratum_size"))
    )


def treatment_billing_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return treatments that were never billed, or were billed above or below their cost."""
    silver = open_extract(spark, data_dir).silver
    return find_billing_variances(silver.values("treatments"), silver.values("billing"))


def repeat_bill_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return suspected duplicate charges, billed again under a new id within a week."""
    return find_duplicate_charges(
        open_extract(spark, data_dir).silver.values("billing")
    )


def treatment_cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return treatments whose cost is an outlier for their type."""
    return find_cost_outliers(open_extract(spark, data_dir).silver.values("treatments"))


def bill_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible 2% random sample of bills for manual review, stratified by payment method."""
    return sample_bills_for_review(
        open_extract(spark, data_dir).silver.values("billing")
    )
