"""Patient demographics and reach (distinct patients) by department."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.care.visits import filter_dated_appointments, with_department
from wardlake.functions.dates import month_name
from wardlake.operators.profiling import distinct_estimate, distinct_sketch
from wardlake.sources.extract import open_extract
from wardlake.sources.tables import Lakehouse

REPORTING_YEAR = 2024
AGE_BANDS = ((0, 17), (18, 39), (40, 64), (65, 110))
REACH_TABLE = "patient_reach_sketches"


def age_band(age: Column) -> Column:
    """Return the age band label, or ``unknown`` for a null or out-of-range age."""
    return F.coalesce(
        *(F.when(age.between(low, high), f"{low}-{high}") for low, high in AGE_BANDS),
        F.lit("unknown"),
    )


def aggregate_demographics(
    patients: DataFrame, year: int = REPORTING_YEAR
) -> DataFrame:
    """Count distinct patients over a cube of gender, age band and insurer; a null dimension means "all"."""
    demographics = patients.select(
        "patient_id",
        F.lower("gender").alias("gender"),
        age_band(year - F.year("date_of_birth")).alias("age_band"),
        F.lower("insurance_provider").alias("insurer"),
    )
    return demographics.cube("gender", "age_band", "insurer").agg(
        F.count_distinct("patient_id").alias("patients")
    )


def build_monthly_reach_sketches(
    appointments: DataFrame, doctors: DataFrame
) -> DataFrame:
    """Build a HyperLogLog (HLL) sketch of the patients with an appointment in each department and month."""
    visits = filter_dated_appointments(appointments).select(
        "doctor_id", "patient_id", month_name("appointment_date").alias("month")
    )
    grouped_visits = with_department(visits, doctors).groupBy("department", "month")
    return grouped_visits.agg(distinct_sketch("patient_id").alias("sketch"))


def estimate_reach_by_period(sketches: DataFrame) -> DataFrame:
    """Merge monthly HLL sketches to estimate each department's distinct patients by month, by year and overall."""
    periods = F.array("month", F.substring_index("month", "-", 1), F.lit("all"))
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("department", "period")
        .agg(distinct_estimate(F.hll_union_agg("sketch")).alias("patients_estimate"))
    )


def patient_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report patient counts by gender, age band and insurer, including all subtotals."""
    return aggregate_demographics(
        open_extract(spark, data_dir).silver.values("patients")
    )


def approx_patient_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly HLL sketches per department to gold and estimate distinct patients for each period."""
    silver = open_extract(spark, data_dir).silver
    gold = Lakehouse.for_products(spark).gold
    gold.replace(
        build_monthly_reach_sketches(
            silver.values("appointments"), silver.values("doctors")
        ),
        REACH_TABLE,
    )
    return estimate_reach_by_period(gold.read(REACH_TABLE))
