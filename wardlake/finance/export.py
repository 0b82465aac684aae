"""Denormalized billing fact table for reporting tools, with exactly one row per silver bill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.dates import UNDATED
from wardlake.functions.measures import sum_amounts
from wardlake.operators.frames import min_row_per_key
from wardlake.operators.skew import skew_join
from wardlake.plans.marts import doctor_display_columns
from wardlake.scratch import materialize, get_output_dir
from wardlake.sources.extract import open_extract
from wardlake.sources.partitioned import PartitionedTable
from wardlake.sources.silver_tables import SilverTables
from wardlake.sources.tables import VerificationError

BILL_COLUMNS = ["bill_id", "bill_date", "amount", "payment_status"]
TREATMENT_COLUMNS = ["appointment_id", "treatment_type"]
APPOINTMENT_COLUMNS = ["patient_id", "doctor_id", "appointment_date"]


def billing_facts(bills: DataFrame, silver: SilverTables) -> DataFrame:
    """Enrich each bill with its treatment, appointment, insurer and department.

    Dimensions are deduplicated to the minimum row per join key to prevent fan-out. An unmatched foreign key leaves
    the dependent columns null. Dimensions are joined to each other first, so billing, the largest table, is joined
    only once.
    """
    insurers = min_row_per_key(
        silver.values("patients"), ["patient_id"], ["insurance_provider"]
    )
    departments = min_row_per_key(
        doctor_display_columns(silver.values("doctors")), ["doctor_id"], ["department"]
    )
    appointments = silver.values("appointments")
    treatments = silver.values("treatments")

    appointment_dim = min_row_per_key(
        appointments, ["appointment_id"], APPOINTMENT_COLUMNS
    )
    appointment_dim = skew_join(
        appointment_dim, departments, "doctor_id", sized_by=appointments
    )
    appointment_dim = skew_join(
        appointment_dim, insurers, "patient_id", sized_by=appointments
    )
    treatment_dim = min_row_per_key(treatments, ["treatment_id"], TREATMENT_COLUMNS)
    treatment_dim = skew_join(
        treatment_dim, appointment_dim, "appointment_id", sized_by=treatments
    )
    facts = skew_join(bills, treatment_dim, "treatment_id")
    return facts.select(
        *BILL_COLUMNS,
        *TREATMENT_COLUMNS,
        *APPOINTMENT_COLUMNS,
        "insurance_provider",
        "department",
    )


def export_facts(silver: SilverTables, output_dir: str) -> DataFrame:
    """Overwrite the export in ``output_dir``, partitioned by year, and return the exported rows.

    Raises ``VerificationError`` if the row count or total amount does not reconcile with silver billing.
    """
    bills = materialize(silver.rows("billing").select(*BILL_COLUMNS, "treatment_id"))
    bill_year = F.coalesce(F.year("bill_date").cast("string"), F.lit(UNDATED))
    facts = billing_facts(bills, silver).withColumn("bill_year", bill_year)
    export_table = PartitionedTable(
        facts.sparkSession, output_dir, facts.schema, "bill_year"
    )
    export_table.replace_all(facts)

    exported = export_table.read().drop("bill_year")
    actual, expected = (
        tuple(df.agg(F.count("*"), sum_amounts("amount")).first())
        for df in (exported, bills)
    )
    if actual != expected:
        raise VerificationError(
            f"the export's rows and total are {actual}, but the bills' are {expected}"
        )
    return exported


def billing_fact_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the billing fact table, reconcile it with silver billing and return the exported rows."""
    silver = open_extract(spark, data_dir).silver
    return export_facts(silver, get_output_dir(spark, "billing_facts"))
