"""Cross-table checks: referential integrity and its effect on the monetary totals in the marts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.measures import (
    sum_counts,
    sum_amounts,
    zero_if_null,
    multiply_amount,
)
from wardlake.functions.text import is_known, is_missing
from wardlake.operators.cleansing import count_row_occurrences
from wardlake.operators.frames import literal_rows, union_all
from wardlake.operators.skew import skew_join
from wardlake.plans.lineage import aggregate_bills_by_owner, visit_owners
from wardlake.schemas import DOCTORS, PATIENTS, SOURCES, Source
from wardlake.scratch import materialize
from wardlake.sources.extract import open_extract
from wardlake.sources.silver_tables import SilverTables


def check_referential_integrity(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the missing, orphaned and matched rows for each foreign key.

    Each table is scanned once and key occurrences are counted in a single aggregation, without joins. Partial
    aggregation reduces hot keys (such as a shared account) before the shuffle, and duplicate parents cause no fan-out.
    """

    def select_key_occurrences(source: Source) -> DataFrame:
        occurrences = (
            {
                "key_column": key,
                "value": F.trim(key),
                "used_by": "" if key == source.key else source.name,
            }
            for key in (source.key, *source.foreign_keys)
            if any(key in child.foreign_keys for child in SOURCES)
        )
        return raw_tables[source.name].select(literal_rows(occurrences))

    def build_integrity_metrics(child_table: str, key: str) -> dict[str, object]:
        matches_key = F.col("key_column") == key
        is_populated = matches_key & ~is_missing("value")
        is_orphan = is_populated & ~F.col("has_parent")
        return {
            "child_table": child_table,
            "key_column": key,
            "child_rows": sum_counts(child_table, matches_key),
            "missing_rows": sum_counts(child_table, matches_key & is_missing("value")),
            "orphan_rows": sum_counts(child_table, is_orphan),
            "orphan_keys": F.count_if(is_orphan & (F.col(child_table) > 0)),
            "matched_rows": sum_counts(child_table, is_populated & F.col("has_parent")),
        }

    children = [source for source in SOURCES if source.foreign_keys]
    used_by = F.col("used_by")
    key_counts = (
        union_all(map(select_key_occurrences, SOURCES))
        .groupBy("key_column", "value")
        .agg(
            F.max(used_by == "").alias("has_parent"),
            *(F.count_if(used_by == c.name).alias(c.name) for c in children),
        )
    )
    return key_counts.select(
        literal_rows(
            build_integrity_metrics(c.name, key)
            for c in children
            for key in c.foreign_keys
        )
    )


def find_misattributed_bills(
    billing: DataFrame, treatments: DataFrame, appointments: DataFrame
) -> DataFrame:
    """Return bills whose patient differs from the one on their treatment's appointment, which the marts use."""
    bill_keys = ["bill_id", "billed_patient_id"]
    max_amount = F.max("amount").alias("amount")
    bills = billing.filter(is_known("patient_id")).withColumnRenamed(
        "patient_id", "billed_patient_id"
    )
    visits = visit_owners(appointments, "patient_id")
    return (
        aggregate_bills_by_owner(
            bills.groupBy(*bill_keys, "treatment_id").agg(max_amount),
            treatments,
            visits,
            bill_keys,
            lambda _: [max_amount],
        )
        .withColumnRenamed("owner_id", "visit_patient_id")
        .filter(F.col("billed_patient_id") != F.col("visit_patient_id"))
    )


def reconcile_marts(silver: SilverTables) -> DataFrame:
    """Reconcile source totals to mart totals by subtracting unattributed amounts and adding overcounted ones.

    A mart counts a fact once per join path to a patient or doctor row. Path counts are propagated from those rows
    one table at a time, without materializing the join fan-out.
    """
    visits = silver.rows("appointments").select(
        "appointment_id", "patient_id", "doctor_id"
    )
    for dimension in (DOCTORS, PATIENTS):
        ids = silver.rows(dimension.name, cluster_by=dimension.key).select(
            dimension.key
        )
        path_counts = count_row_occurrences(ids, f"{dimension.record_name}_paths")
        visits = skew_join(
            visits, path_counts, dimension.key, sized_by=silver.values("appointments")
        )
    appointment_paths = visits.groupBy("appointment_id").agg(
        F.sum("patient_paths").alias("patient_paths"),
        F.sum("doctor_paths").alias("doctor_paths"),
    )

    treatments = silver.rows("treatments").select(
        "treatment_id", "appointment_id", "cost"
    )
    treatments = skew_join(
        treatments,
        appointment_paths,
        "appointment_id",
        sized_by=silver.values("treatments"),
    )
    treatments = materialize(treatments.drop("appointment_id"))
    treatment_paths = treatments.groupBy("treatment_id").agg(
        F.sum("patient_paths").alias("patient_paths")
    )

    bills = silver.rows("billing", cluster_by="treatment_id").select(
        "bill_id", "treatment_id", "amount"
    )
    bills = skew_join(
        bills, treatment_paths, "treatment_id", sized_by=silver.values("billing")
    )

    billed_totals = bills.select(
        literal_rows(
            [_reconciliation_columns("patient_billed", "amount", "patient_paths")]
        )
    )
    cost_metrics = [
        _reconciliation_columns("patient_cost", "cost", "patient_paths"),
        _reconciliation_columns("doctor_cost", "cost", "doctor_paths"),
    ]
    return billed_totals.unionByName(treatments.select(literal_rows(cost_metrics)))


def referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and orphaned foreign keys for every declared relationship."""
    extract = open_extract(spark, data_dir)
    return check_referential_integrity(
        {source.name: extract.raw(source.name) for source in SOURCES}
    )


def bill_attribution_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bills that the marts attribute to someone other than the billed patient."""
    silver = open_extract(spark, data_dir).silver
    return find_misattributed_bills(
        *map(silver.values, ("billing", "treatments", "appointments"))
    )


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the differences between the source totals and the patient and doctor marts."""
    return reconcile_marts(open_extract(spark, data_dir).silver)


def _reconciliation_columns(
    measure: str, amount_col: str, path_count_col: str
) -> dict[str, str | Column]:
    path_count = zero_if_null(path_count_col)
    return {
        "measure": measure,
        "source_total": sum_amounts(amount_col),
        "unattributed": sum_amounts(amount_col, path_count == 0),
        "unattributed_rows": F.count_if(path_count == 0),
        "overcounted": sum_amounts(
            F.col(amount_col) * (path_count - 1), path_count > 1
        ),
        "mart_total": sum_amounts(multiply_amount(amount_col, path_count)),
    }
