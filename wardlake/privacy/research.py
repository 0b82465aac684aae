"""De-identified visits for research: pseudonymized, k-anonymous, and without names or calendar dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.dates import PLACEHOLDER_EVENT_DATES
from wardlake.operators.skew import skew_join
from wardlake.schemas import UNKNOWN
from wardlake.scratch import materialize
from wardlake.sources.extract import open_extract
from wardlake.sources.silver_tables import SilverTables
from wardlake.sources.tables import Database, Lakehouse, VerificationError

RESEARCH_TABLE = "research_visits"
QUASI_IDENTIFIERS = ["birth_decade", "gender", "insurer"]
MIN_GROUP_SIZE = 5

# Anyone who knows the secret can re-identify patients from their pseudonyms, so a real study must set its own.
SECRET_SETTING = "spark.wardlake.studySecret"
EXAMPLE_SECRET = "study-1"


def deidentify(
    silver: SilverTables, secret: str, min_group_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Return one pseudonymized row per dated visit of a registered patient, with days counted from their first visit.

    In quasi-identifier groups with fewer than ``min_group_size`` patients, the insurer is generalized to ``*``.
    Patients whose group is still too small are suppressed.
    """

    def filter_valid_visits(df: DataFrame) -> DataFrame:
        has_valid_date = ~F.col("appointment_date").isin(*PLACEHOLDER_EVENT_DATES)
        return df.filter(has_valid_date & (F.col("patient_id") != UNKNOWN))

    birth_year = F.year(F.min("date_of_birth"))
    quasi_identifiers_df = (
        silver.values("patients")
        .groupBy("patient_id")
        .agg(
            (birth_year - birth_year % 10).alias("birth_decade"),
            F.min(F.lower("gender")).alias("gender"),
            F.min(F.lower("insurance_provider")).alias("insurer"),
        )
    )
    appointments_df = silver.values("appointments")
    first_visits_df = (
        filter_valid_visits(appointments_df)
        .groupBy("patient_id")
        .agg(F.min("appointment_date").alias("start"))
    )
    is_small_group = F.col("group_size") < min_group_size
    generalized_df = _with_group_sizes(
        quasi_identifiers_df.join(first_visits_df, "patient_id")
    )
    generalized_df = generalized_df.withColumn(
        "insurer", F.when(is_small_group, "*").otherwise(F.col("insurer"))
    ).drop("group_size")
    cohort_df = materialize(_with_group_sizes(generalized_df).filter(~is_small_group))
    visits_df = filter_valid_visits(silver.rows("appointments"))
    return skew_join(
        visits_df, cohort_df, "patient_id", "inner", sized_by=appointments_df
    ).select(
        F.sha2(F.concat(F.lit(f"{secret}:"), "patient_id"), 256).alias("patient_key"),
        *QUASI_IDENTIFIERS,
        F.datediff("appointment_date", "start").alias("visit_day"),
        *(F.lower(name).alias(name) for name in ("status", "reason_for_visit")),
    )


def publish_for_research(
    visits_df: DataFrame, database: Database, min_group_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Replace the research table only after verifying that the staged rows satisfy k-anonymity."""
    staged_write = database.draft(visits_df, RESEARCH_TABLE)
    groups_df = staged_write.rows.groupBy(*QUASI_IDENTIFIERS).agg(
        F.count_distinct("patient_key").alias("patients")
    )
    if small_group_count := groups_df.filter(
        F.col("patients") < min_group_size
    ).count():
        raise VerificationError(
            f"{small_group_count} combinations of traits have fewer than {min_group_size} patients"
        )
    database.swap_in(staged_write)
    return database.read(RESEARCH_TABLE)


def deidentified_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return pseudonymized visits, with at least five patients per quasi-identifier group."""
    visits_df = deidentify(
        open_extract(spark, data_dir).silver,
        spark.conf.get(SECRET_SETTING, EXAMPLE_SECRET),
    )
    return publish_for_research(visits_df, Lakehouse.for_products(spark).gold)


def _with_group_sizes(df: DataFrame) -> DataFrame:
    # Use a struct as the join key so that null quasi-identifiers compare equal.
    df = materialize(df.withColumn("traits", F.struct(*QUASI_IDENTIFIERS)))
    return skew_join(
        df, df.groupBy("traits").agg(F.count("*").alias("group_size")), "traits"
    ).drop("traits")
