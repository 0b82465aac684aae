"""Build a master patient index by linking ids that share contact values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.text import is_missing, label
from wardlake.operators.graph import connected_components
from wardlake.operators.skew import skew_join
from wardlake.sources.extract import open_extract
from wardlake.sources.tables import Lakehouse

CONTACT_COLUMNS = ("email", "contact_number", "insurance_number")
MASTER_INDEX_TABLE = "patient_master_index"

# Values shared by more ids than this are treated as non-identifying placeholders, such as the front desk's number.
MAX_IDS_PER_VALUE = 20


def find_shared_values(
    patients: DataFrame,
    columns: Sequence[str],
    max_ids_per_value: int = MAX_IDS_PER_VALUE,
) -> DataFrame:
    """Return ``field``, ``value``, ``patient_id`` and ``first_holder`` for shared values, excluding placeholders."""
    unpivoted = (
        patients.select("patient_id", *(label(name).alias(name) for name in columns))
        .unpivot("patient_id", list(columns), "field", "value")
        .filter(F.col("value") != "")
    )
    patient_values = unpivoted.distinct()
    shared_values = (
        patient_values.groupBy("field", "value")
        .agg(F.count("*").alias("holders"), F.min("patient_id").alias("first_holder"))
        .filter(F.col("holders").between(2, max_ids_per_value))
    )
    return skew_join(
        patient_values,
        shared_values.drop("holders"),
        ["field", "value"],
        "inner",
        sized_by=unpivoted,
    )


def build_master_index(raw_patients: DataFrame) -> DataFrame:
    """Map each patient id to the smallest id it is transitively linked to through shared contact values.

    Each id gets an edge to the smallest id with the same value, which connects the group without enumerating all pairs.
    """
    patients = raw_patients.filter(~is_missing("patient_id")).withColumn(
        "patient_id", F.trim("patient_id")
    )
    edges = find_shared_values(patients, CONTACT_COLUMNS).select(
        "patient_id", "first_holder"
    )
    components = connected_components(edges).toDF("patient_id", "master_id")
    sizes = components.groupBy("master_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    clustered = skew_join(components, sizes, "master_id").unionByName(
        sizes.withColumn("patient_id", F.col("master_id"))
    )
    return (
        patients.select("patient_id")
        .distinct()
        .join(clustered, "patient_id", "left")
        .select(
            "patient_id",
            F.coalesce("master_id", "patient_id").alias("master_id"),
            F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
        )
    )


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the master patient index to the gold layer and return it."""
    gold = Lakehouse.for_products(spark).gold
    gold.replace(
        build_master_index(open_extract(spark, data_dir).raw("patients")),
        MASTER_INDEX_TABLE,
    )
    return gold.read(MASTER_INDEX_TABLE)
