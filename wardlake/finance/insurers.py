"""Reports on the coverage change feed: insurer switches and patient records with an outdated insurer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.finance.changes import CHANGE_ORDER
from wardlake.finance.coverage import cleanse_coverage
from wardlake.functions.text import is_known
from wardlake.operators.frames import latest_row_per_key
from wardlake.operators.ordering import OrderedGroups
from wardlake.operators.skew import skew_join
from wardlake.scratch import materialize
from wardlake.sources.extract import open_extract


def aggregate_insurer_switches(coverage_changes: DataFrame) -> DataFrame:
    """Count switches by year and insurer pair, with the mean number of days covered by the previous insurer.

    Insurers are compared case-insensitively, so a casing correction does not count as a switch. Changes without a
    known insurer carry no information and are excluded.
    """
    valid_changes = cleanse_coverage(coverage_changes).filter(
        is_known("insurance_provider")
    )
    normalized = valid_changes.withColumn("to_insurer", F.lower("insurance_provider"))
    deduplicated = materialize(
        latest_row_per_key(
            normalized.drop("insurance_provider"),
            ["patient_id", "changed_at"],
            ["change_id"],
        )
    )
    change_date = F.col("changed_at").cast("date")
    return (
        OrderedGroups.of(deduplicated, ["patient_id"], ["changed_at"])
        .sliding(1, lambda window: {"from_insurer": F.lag("to_insurer").over(window)})
        .where(~F.col("to_insurer").eqNullSafe(F.col("from_insurer")))
        .sliding(
            1,
            lambda window: {
                "days": F.datediff(change_date, F.lag(change_date).over(window))
            },
        )
        .rows()
        .filter(F.col("from_insurer").isNotNull())
        .groupBy(F.year(change_date).alias("switch_year"), "from_insurer", "to_insurer")
        .agg(F.count("*").alias("switches"), F.avg("days").alias("mean_days_covered"))
    )


def find_outdated_insurers(
    patients: DataFrame, coverage_changes: DataFrame
) -> DataFrame:
    """Find patients with no record matching the insurer in their latest coverage change, ignoring case."""
    latest_changes = latest_row_per_key(
        cleanse_coverage(coverage_changes), ["patient_id"], CHANGE_ORDER
    )
    current_coverage = latest_changes.filter(
        is_known("insurance_provider")
    ).withColumnRenamed("insurance_provider", "covering_insurer")
    insurer_matches = F.lower("insurance_provider") == F.lower("covering_insurer")
    return (
        skew_join(
            patients.select("patient_id", "insurance_provider"),
            current_coverage,
            "patient_id",
            "inner",
        )
        .groupBy("patient_id", "covering_insurer", "changed_at")
        .agg(
            F.min("insurance_provider").alias("registered_insurer"),
            F.bool_or(insurer_matches).alias("agrees"),
        )
        .filter(~F.col("agrees"))
        .select("patient_id", "registered_insurer", "covering_insurer", "changed_at")
    )


def insurer_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report yearly switch counts for each pair of insurers."""
    return aggregate_insurer_switches(
        open_extract(spark, data_dir).raw("coverage_changes")
    )


def coverage_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report patients whose claims would go to an insurer that no longer covers them."""
    extract = open_extract(spark, data_dir)
    return find_outdated_insurers(
        extract.silver.values("patients"), extract.raw("coverage_changes")
    )
