"""Trace bills and treatments to every owner (patient or doctor) whose mart totals include them.

IDs are not unique, so a record can match many owners via many join paths. Each join counts paths rather than expanding them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.measures import sum_amounts, zero_if_null, multiply_amount
from wardlake.operators.frames import union_with_label
from wardlake.operators.repeats import split_duplicate_candidates
from wardlake.operators.skew import many_to_many_join, skew_join
from wardlake.schemas import DOCTORS, PATIENTS, Source
from wardlake.scratch import materialize
from wardlake.sources.extract import open_extract
from wardlake.sources.silver_tables import SilverTables
from wardlake.sources.tables import Lakehouse

LINEAGE_TABLE = "mart_lineage"


def visit_owners(appointments: DataFrame, owner_key: str) -> DataFrame:
    """Count rows per ``appointment_id`` and ``owner_id`` as ``visit_rows``, and materialize the result."""
    visits = appointments.groupBy("appointment_id", F.col(owner_key).alias("owner_id"))
    return materialize(visits.agg(F.count("*").alias("visit_rows")))


def aggregate_bills_by_owner(
    bills: DataFrame,
    treatments: DataFrame,
    visits: DataFrame,
    group_keys: Sequence[str],
    weighted_aggs: Callable[[Column], list[Column]],
) -> DataFrame:
    """Aggregate bills by ``group_keys`` and ``owner_id``, which is null where a join path has no matching parent.

    ``visits`` comes from ``visit_owners``. ``weighted_aggs`` takes a row weight and returns aggregate expressions,
    each aliased to the name of the column it sums.

    Both joins can fan out, so their inputs are pre-aggregated. Single-owner appointments are resolved before joining
    to bills. Multi-owner appointments are resolved after bills are aggregated to one row per key and appointment.
    """
    has_single_owner = F.count("*") == 1
    appointments = visits.groupBy("appointment_id").agg(
        F.when(has_single_owner, F.min("owner_id")).alias("sole_owner"),
        F.when(has_single_owner, F.min("visit_rows")).alias("visit_rows"),
        (~has_single_owner).alias("is_shared"),
    )
    treatment_paths = materialize(
        skew_join(
            treatments.select("treatment_id", "appointment_id"),
            appointments,
            "appointment_id",
        )
        .withColumn(
            "appointment_id", F.when(F.col("is_shared"), F.col("appointment_id"))
        )
        .groupBy("treatment_id", "sole_owner", "appointment_id")
        .agg(F.sum(_coalesce_to_one("visit_rows")).alias("ways"))
    )
    grouped_bills = many_to_many_join(
        materialize(bills), treatment_paths, "treatment_id"
    ).groupBy(*group_keys, "sole_owner", "appointment_id")
    partial_totals = materialize(
        grouped_bills.agg(*weighted_aggs(_coalesce_to_one("ways")))
    )
    is_unresolved = F.col("appointment_id").isNotNull()
    return (
        many_to_many_join(
            partial_totals.filter(is_unresolved), visits, "appointment_id"
        )
        .unionByName(partial_totals.filter(~is_unresolved), allowMissingColumns=True)
        .groupBy(*group_keys, F.coalesce("sole_owner", "owner_id").alias("owner_id"))
        .agg(*weighted_aggs(_coalesce_to_one("visit_rows")))
    )


def build_mart_lineage(silver: SilverTables) -> DataFrame:
    """Return the number of join ``paths`` and the ``credited`` amount per ``measure``, ``record_id`` and ``owner_id``.

    An unmatched path counts once, with a null owner. ``in_mart`` flags owners found in the patients or doctors table.
    """

    def attribution_aggs(weight: Column) -> list[Column]:
        return [
            F.sum(F.col("paths") * weight).alias("paths"),
            sum_amounts(multiply_amount("credited", weight)).alias("credited"),
        ]

    def aggregate_records(
        df: DataFrame, record_key: str, parent_key: str, amount_col: str
    ) -> DataFrame:
        group_keys = ["record_id", parent_key]
        paths = df.select(
            record_key, parent_key, F.lit(1).cast("long"), zero_if_null(amount_col)
        ).toDF(*group_keys, "paths", "credited")
        unique_rows, duplicate_candidates = split_duplicate_candidates(
            paths, group_keys
        )
        return unique_rows.unionByName(
            duplicate_candidates.groupBy(*group_keys).agg(*attribution_aggs(F.lit(1)))
        )

    def build_owner_visits(owner: Source) -> DataFrame:
        """Count visits per owner, packing ``in_mart`` with the owner ID to avoid a lookup per bill and treatment."""
        known_owners = (
            silver.values(owner.name)
            .select(owner.key, F.lit(True).alias("in_mart"))
            .distinct()
        )
        owner_id = F.col(owner.key)
        owner_struct = F.when(
            owner_id.isNotNull(), F.struct(owner_id.alias("id"), "in_mart")
        )
        flagged_visits = skew_join(
            appointments.select("appointment_id", owner.key), known_owners, owner.key
        )
        return visit_owners(
            flagged_visits.withColumn(owner.key, owner_struct), owner.key
        )

    treatments = materialize(
        silver.rows("treatments").select("treatment_id", "appointment_id", "cost")
    )
    appointments = materialize(
        silver.rows("appointments").select("appointment_id", "patient_id", "doctor_id")
    )
    patient_visits = build_owner_visits(PATIENTS)
    doctor_visits = build_owner_visits(DOCTORS)
    bills = aggregate_records(
        silver.rows("billing"), "bill_id", "treatment_id", "amount"
    )
    treatment_costs = materialize(
        aggregate_records(treatments, "treatment_id", "appointment_id", "cost")
    )

    def attribute_costs(visits: DataFrame) -> DataFrame:
        grouped_costs = many_to_many_join(
            treatment_costs, visits, "appointment_id"
        ).groupBy("record_id", "owner_id")
        return grouped_costs.agg(*attribution_aggs(_coalesce_to_one("visit_rows")))

    measures = {
        "patient_billed": aggregate_bills_by_owner(
            bills, treatments, patient_visits, ["record_id"], attribution_aggs
        ),
        "patient_cost": attribute_costs(patient_visits),
        "doctor_cost": attribute_costs(doctor_visits),
    }
    owner_columns = {
        "owner_id": F.col("owner_id.id"),
        "in_mart": F.col("owner_id.in_mart").isNotNull(),
    }
    return union_with_label(measures, "measure").withColumns(owner_columns)


def mart_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the lineage table linking bills and treatments to each patient's and doctor's mart totals."""
    gold = Lakehouse.for_products(spark).gold
    gold.replace(
        build_mart_lineage(open_extract(spark, data_dir).silver), LINEAGE_TABLE
    )
    return gold.read(LINEAGE_TABLE)


def _coalesce_to_one(weight_col: str) -> Column:
    return F.coalesce(weight_col, F.lit(1))
