"""Find likely duplicate registrations by exact birth date and fuzzy name matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.dates import PLACEHOLDER_BIRTH_DATE
from wardlake.functions.text import full_name, is_known
from wardlake.operators.similarity import find_similar_pairs
from wardlake.operators.skew import many_to_many_join
from wardlake.scratch import materialize
from wardlake.sources.extract import open_extract


def find_similar_registrations(patients: DataFrame) -> DataFrame:
    """Return all id pairs with the same birth date and names within two edits, with their minimum ``distance``.

    Names are deduplicated first, so a name that appears in many registrations is compared only once.
    """
    has_required_fields = (
        is_known("patient_id") & is_known("first_name") & is_known("last_name")
    )
    patient_names = materialize(
        patients.filter(
            has_required_fields & (F.col("date_of_birth") > PLACEHOLDER_BIRTH_DATE)
        )
        .select("date_of_birth", F.lower(full_name()).alias("name"), "patient_id")
        .distinct()
    )
    name_counts = patient_names.groupBy("date_of_birth", "name").count()
    exact_matches = name_counts.filter(F.col("count") > 1).select(
        "date_of_birth", "name", "name", F.lit(0)
    )
    name_pairs = materialize(
        find_similar_pairs(name_counts, "date_of_birth", "name").union(exact_matches)
    )

    def join_patient_ids(pairs: DataFrame, name_col: str, id_col: str) -> DataFrame:
        return many_to_many_join(
            patient_names.toDF("date_of_birth", name_col, id_col),
            pairs,
            ["date_of_birth", name_col],
            "inner",
        )

    return (
        join_patient_ids(
            materialize(join_patient_ids(name_pairs, "text_a", "one")),
            "text_b",
            "other",
        )
        .filter(F.col("one") != F.col("other"))
        .groupBy(
            F.least("one", "other").alias("patient_id_a"),
            F.greatest("one", "other").alias("patient_id_b"),
        )
        .agg(F.min("distance").alias("distance"))
    )


def patient_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of patient ids with the same birth date and a similar name."""
    return find_similar_registrations(
        open_extract(spark, data_dir).silver.values("patients")
    )
