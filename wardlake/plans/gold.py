"""Gold layer: build the marts from silver, verify the written data and publish it."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wardlake.functions.measures import sum_counts
from wardlake.operators.frames import create_small_df
from wardlake.plans import marts
from wardlake.plans.silver import build_scratch_silver
from wardlake.plans.stage import loading, show
from wardlake.schemas import APPOINTMENTS, BILLING, DOCTORS, PATIENTS, TREATMENTS
from wardlake.session import run_concurrently
from wardlake.sources.extract import Extract, open_extract
from wardlake.sources.silver_tables import SilverTables
from wardlake.sources.tables import Database, StagedWrite, Lakehouse, TableReader

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Mart:
    """A gold table definition: its name, the count column summed as its control total, and its build function."""

    name: str
    control_column: str
    build: Callable[[SilverTables], DataFrame]


PATIENT_SUMMARY = Mart(PATIENTS.mart, "total_appointments", marts.patient_summary)
DOCTOR_PERFORMANCE = Mart(DOCTORS.mart, "total_appointments", marts.doctor_performance)
APPOINTMENT_DASHBOARD = Mart(
    APPOINTMENTS.mart,
    "total_appointments",
    lambda silver: marts.appointment_dashboard(
        silver.values("appointments"), silver.values("doctors")
    ),
)
TREATMENT_ANALYSIS = Mart(
    TREATMENTS.mart,
    "total_treatments",
    lambda silver: marts.treatment_analysis(
        silver.rows("treatments"), silver.once(marts.repeated_treatments)
    ),
)
HOSPITAL_REVENUE = Mart(
    BILLING.mart,
    "total_bills",
    lambda silver: marts.hospital_revenue(silver.rows("billing")),
)

MARTS = (
    PATIENT_SUMMARY,
    DOCTOR_PERFORMANCE,
    APPOINTMENT_DASHBOARD,
    TREATMENT_ANALYSIS,
    HOSPITAL_REVENUE,
)


class GoldLoad(NamedTuple):
    """The verified row count and control total of a published mart."""

    table_name: str
    row_count: int
    control_total: int


def draft_mart(
    silver: SilverTables, gold: Database, mart: Mart
) -> tuple[StagedWrite, GoldLoad]:
    """Write one mart to staging, report its schema and sample rows, and verify the staged data."""
    with loading("gold", mart.name):
        staged = gold.draft(mart.build(silver), mart.name)
        show(mart.name, staged.rows)
        return staged, GoldLoad(
            mart.name, *staged.verify(sum_counts(mart.control_column))
        )


def load_gold(
    silver: TableReader, gold: Database, selected_marts: Sequence[Mart] = MARTS
) -> Iterator[GoldLoad]:
    """Overwrite each mart's data and schema, yielding its verified totals.

    Staging does not modify live tables, so all marts are built concurrently while readers see the previous versions.
    They are then published in order, stopping at the first that could not be built or written.
    """
    for staged, load in run_concurrently(
        gold.spark, partial(draft_mart, SilverTables(silver.read), gold), selected_marts
    ):
        with loading("gold", load.table_name):
            gold.swap_in(staged)
        log.info("%s: verified %d stored rows", load.table_name, load.row_count)
        yield load


def build_scratch_gold(extract: Extract) -> Lakehouse:
    """Build a scratch lakehouse's silver and gold layers from an extract, loading each layer's tables concurrently."""
    lake = build_scratch_silver(extract)
    lake.gold.create()
    silver = SilverTables(lake.silver.read)
    list(
        run_concurrently(
            lake.spark,
            lambda mart: lake.gold.publish(mart.build(silver), mart.name),
            MARTS,
        )
    )
    return lake


def gold_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all five marts from the stored silver tables and return each mart's row count and control total."""
    lake = build_scratch_silver(open_extract(spark, data_dir))
    loads = load_gold(lake.silver, lake.gold)
    return create_small_df(
        spark, loads, "gold_table string, row_count long, control_total long"
    )


def gold_patient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return appointment, treatment and billing totals per patient."""
    return _publish_and_read_mart(spark, data_dir, PATIENT_SUMMARY)


def gold_doctor_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return workload and treatment revenue per doctor."""
    return _publish_and_read_mart(spark, data_dir, DOCTOR_PERFORMANCE)


def gold_appointment_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return appointment counts by day, status and department."""
    return _publish_and_read_mart(spark, data_dir, APPOINTMENT_DASHBOARD)


def gold_treatment_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return cost statistics per treatment type."""
    # Materializing the duplicate treatments is only worthwhile when other marts reuse them.
    standalone_mart = replace(
        TREATMENT_ANALYSIS,
        build=lambda silver: marts.treatment_analysis(silver.rows("treatments")),
    )
    return _publish_and_read_mart(spark, data_dir, standalone_mart)


def gold_hospital_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return billing totals by day, payment status and payment method."""
    return _publish_and_read_mart(spark, data_dir, HOSPITAL_REVENUE)


def _publish_and_read_mart(spark: SparkSession, data_dir: str, mart: Mart) -> DataFrame:
    gold = Lakehouse.for_products(spark).gold
    gold.publish(mart.build(open_extract(spark, data_dir).silver), mart.name)
    return gold.read(mart.name)
