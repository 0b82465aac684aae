"""Revenue reports on silver bills: by period, insurer, age and amount."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlake.finance.coverage import cleanse_coverage
from wardlake.functions.dates import month_start
from wardlake.functions.measures import (
    any_of,
    is_paid,
    sum_amounts,
    sum_paid_amounts,
    sum_pending_amounts,
    ratio,
)
from wardlake.functions.text import is_known, unknown_if_null
from wardlake.operators.frames import latest_row_per_key
from wardlake.operators.ordering import number_rows
from wardlake.operators.repeats import CANDIDATE_FLAG, flag_duplicate_candidates
from wardlake.schemas import MONEY, MONEY_TOTAL
from wardlake.sources.extract import open_extract

BALANCE_DATE = date(2024, 12, 31)

# 52 weeks, so the prior-year comparison falls on the same weekday.
PRIOR_YEAR_DAYS = 364

# KLL sketches of this size have a rank error of about 0.07%.
QUANTILE_SKETCH_SIZE = 4096


def rollup_by_period(billing: DataFrame) -> DataFrame:
    """Roll up dated bills by year, month and payment method, with subtotals and a grand total.

    A distinct count in a rollup would shuffle every bill once per level. Instead, the few groups containing an id are
    sorted, and the id is counted at a level whenever that level's grouping keys differ from the previous row's.
    Bills with a guaranteed unique id count at every level, so they are pre-aggregated without their ids.
    """
    grain = ["bill_year", "bill_month", "payment_method"]
    levels = {"total": [], "year": grain[:1], "month": grain[:2], "method": grain}
    amounts = {
        "billed_amount": sum_amounts("amount"),
        "paid_amount": sum_paid_amounts(),
        "pending_amount": sum_pending_amounts(),
    }
    sums = [sum_amounts(name).alias(name) for name in amounts]

    def distinct_count_increment(keys: list[str]) -> Column:
        is_new_group = F.isnull("before") | any_of(
            F.col("before")[key] != F.col(key) for key in keys
        )
        return (
            F.when(~F.col(CANDIDATE_FLAG), F.col("rows"))
            .when(is_new_group, 1)
            .otherwise(0)
        )

    def select_by_level(level_expr: Callable[[str], Column]) -> Column:
        depth = len(grain) - F.bit_count(F.grouping_id())
        return F.coalesce(
            *(
                F.when(depth == len(keys), level_expr(level))
                for level, keys in levels.items()
            )
        )

    return (
        flag_duplicate_candidates(_prepare_dated_bills(billing), ["bill_id"])
        .withColumns(
            {"bill_year": F.year("bill_date"), "bill_month": F.month("bill_date")}
        )
        .groupBy(
            CANDIDATE_FLAG,
            F.when(F.col(CANDIDATE_FLAG), F.col("bill_id")).alias("bill_id"),
            *grain,
        )
        .agg(
            F.count("*").alias("rows"),
            *(total.alias(name) for name, total in amounts.items()),
        )
        .withColumn(
            "before",
            F.lag(F.struct(*grain)).over(
                Window.partitionBy(CANDIDATE_FLAG, "bill_id").orderBy(*grain)
            ),
        )
        .groupBy(*grain)
        .agg(
            *(
                F.sum(distinct_count_increment(keys)).alias(level)
                for level, keys in levels.items()
            ),
            *sums,
        )
        .rollup(*grain)
        .agg(
            select_by_level(F.lit).alias("level"),
            select_by_level(F.sum).alias("total_bills"),
            *sums,
        )
        .select("level", *grain, "total_bills", *amounts)
    )


def compute_daily_trend(billing: DataFrame) -> DataFrame:
    """Compute daily billing per payment method, with trailing, year-to-date and prior-year totals.

    Bills are pre-aggregated by day, so a window partition holds at most one row per calendar day.
    """
    daily_totals = (
        _prepare_dated_bills(billing)
        .groupBy("payment_method", "bill_date")
        .agg(sum_amounts("amount").alias("billed_amount"))
    )

    def sum_billed_between(start: int, end: int, *partition_cols: Column) -> Column:
        window = Window.partitionBy("payment_method", *partition_cols).orderBy(
            F.unix_date("bill_date")
        )
        return (
            F.sum("billed_amount")
            .over(window.rangeBetween(start, end))
            .cast(MONEY_TOTAL)
        )

    return daily_totals.withColumns(
        {
            "trailing_7_days": sum_billed_between(-6, 0),
            "trailing_30_days": sum_billed_between(-29, 0),
            "year_to_date": sum_billed_between(
                Window.unboundedPreceding, 0, F.year("bill_date")
            ),
            "prior_year_amount": sum_billed_between(-PRIOR_YEAR_DAYS, -PRIOR_YEAR_DAYS),
        }
    )


def aggregate_by_covering_insurer(
    billing: DataFrame, coverage_changes: DataFrame
) -> DataFrame:
    """Aggregate monthly billing by the patient's insurer as of the bill date.

    The as-of join reduces bills and coverage changes to one row each per patient and day, unions them, and
    forward-fills the insurer. This avoids join fan-out and bounds each window partition by the number of calendar
    days, even for a shared account.
    """
    changes = cleanse_coverage(coverage_changes).withColumn(
        "day", F.col("changed_at").cast("date")
    )
    daily_coverage = latest_row_per_key(
        changes, ["patient_id", "day"], ["changed_at", "change_id"]
    ).drop("changed_at", "change_id")
    daily_bills = (
        _prepare_dated_bills(billing)
        .groupBy("patient_id", F.col("bill_date").alias("day"))
        .agg(
            F.count("*").alias("bill_rows"),
            sum_amounts("amount").alias("billed"),
            sum_paid_amounts().alias("paid"),
        )
    )
    is_bill = F.col("bill_rows").isNotNull()
    window = (
        Window.partitionBy("patient_id")
        .orderBy("day", is_bill)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        daily_coverage.unionByName(daily_bills, allowMissingColumns=True)
        .withColumn(
            "insurance_provider",
            unknown_if_null(
                F.last("insurance_provider", ignorenulls=True).over(window)
            ),
        )
        .filter(is_bill)
        .groupBy("insurance_provider", month_start("day").alias("bill_month"))
        .agg(
            F.sum("bill_rows").alias("bill_rows"),
            sum_amounts("billed").alias("billed_amount"),
            sum_amounts("paid").alias("paid_amount"),
        )
        .withColumn("collection_rate", ratio("paid_amount", "billed_amount"))
    )


def compute_aged_receivables(
    billing: DataFrame, patients: DataFrame, as_of: date = BALANCE_DATE
) -> DataFrame:
    """Compute outstanding balances on ``as_of``, by the patient's insurer and aging bucket."""
    age = F.datediff(F.lit(as_of), "bill_date")
    buckets = {
        "days_0_30": age.between(0, 30),
        "days_31_60": age.between(31, 60),
        "days_61_90": age.between(61, 90),
        "days_over_90": age > 90,
        "undated": age.isNull(),
        "total_open": None,
    }
    balances = (
        billing.filter((F.col("amount") > 0) & ~is_paid() & (age.isNull() | (age >= 0)))
        .groupBy("patient_id")
        .agg(
            F.count("*").alias("open_rows"),
            *(
                sum_amounts("amount", cond).alias(name)
                for name, cond in buckets.items()
            ),
        )
    )
    insurers = patients.groupBy("patient_id").agg(
        F.min("insurance_provider").alias("insurer")
    )
    return (
        balances.join(insurers, "patient_id", "left")
        .groupBy(F.lower(unknown_if_null("insurer")).alias("insurer"))
        .agg(
            F.sum("open_rows").alias("open_rows"),
            *(sum_amounts(name).alias(name) for name in buckets),
        )
    )


def compute_spend_deciles(billing: DataFrame) -> DataFrame:
    """Split patients into deciles by descending spend, with each decile's cumulative share of total spend."""
    patient_spend = (
        billing.filter(is_known("patient_id"))
        .groupBy("patient_id")
        .agg(sum_amounts("amount").alias("spend"))
    )
    ranked = number_rows(patient_spend, [F.desc("spend"), "patient_id"], "rank")
    decile_size, remainder = divmod(ranked.count(), 10)
    max_ranks = {
        decile: decile * decile_size + min(decile, remainder) for decile in range(1, 11)
    }
    decile = F.coalesce(
        *(
            F.when(F.col("rank") <= max_rank, number)
            for number, max_rank in max_ranks.items()
        )
    )
    deciles = ranked.groupBy(decile.alias("decile")).agg(
        F.count("*").alias("patients"),
        F.min("spend").alias("min_spend"),
        F.max("spend").alias("max_spend"),
        sum_amounts("spend").alias("total_spend"),
    )

    def sum_spend(rows: Column) -> Column:
        zero = F.lit(0).cast(MONEY_TOTAL)
        return F.aggregate(
            rows, zero, lambda acc, row: (acc + row["total_spend"]).cast(MONEY_TOTAL)
        )

    all_deciles = F.col("ten")
    return (
        deciles.agg(F.sort_array(F.collect_list(F.struct("*"))).alias("ten"))
        .select(all_deciles, F.inline(all_deciles))
        .withColumn(
            "cumulative_share",
            ratio(
                sum_spend(F.slice(all_deciles, 1, F.col("decile"))),
                sum_spend(all_deciles),
            ),
        )
        .drop("ten")
    )


def estimate_amount_quantiles(billing: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 bill amounts for each payment method and year.

    The sketches store integer cents, so every estimate is an actual billed amount, even for large values.
    """
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    cents = (F.col("amount") * 100).cast("long")
    sketches = (
        billing.filter(F.col("amount") > 0)
        .groupBy(
            F.lower("payment_method").alias("payment_method"),
            F.year("bill_date").alias("bill_year"),
        )
        .agg(
            F.count("*").alias("bill_rows"),
            F.kll_sketch_agg_bigint(cents, QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )

    def get_quantile(rank: float) -> Column:
        return (
            F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank)).cast(
                "decimal(20,0)"
            )
            / 100
        ).cast(MONEY)

    return sketches.withColumns(
        {name: get_quantile(rank) for name, rank in quantiles.items()}
    ).drop("sketch")


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billing by year, month and payment method, with subtotals and a grand total."""
    return rollup_by_period(open_extract(spark, data_dir).silver.rows("billing"))


def revenue_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily billing per payment method, with trailing, year-to-date and prior-year totals."""
    return compute_daily_trend(open_extract(spark, data_dir).silver.rows("billing"))


def revenue_by_insurer_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly billing by the patient's insurer as of the bill date."""
    extract = open_extract(spark, data_dir)
    return aggregate_by_covering_insurer(
        extract.silver.rows("billing"), extract.raw("coverage_changes")
    )


def receivables_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outstanding balances at the end of 2024, by insurer and aging bucket."""
    silver = open_extract(spark, data_dir).silver
    return compute_aged_receivables(silver.rows("billing"), silver.values("patients"))


def patient_spend_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend deciles showing how billing is concentrated among the highest-cost patients."""
    return compute_spend_deciles(open_extract(spark, data_dir).silver.rows("billing"))


def approx_bill_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median, 90th and 99th percentile bill amounts for each payment method and year."""
    return estimate_amount_quantiles(
        open_extract(spark, data_dir).silver.rows("billing")
    )


def _prepare_dated_bills(billing: DataFrame) -> DataFrame:
    return billing.filter(F.col("bill_date").isNotNull()).withColumn(
        "payment_method", F.lower("payment_method")
    )
