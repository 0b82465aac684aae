"""Tests that marts compute distinct counts without storing IDs that occur only once."""

import pytest

from tests.faults import track_table_scans
from wardlake.plans import gold
from wardlake.plans.gold import gold_hospital_revenue, gold_treatment_analysis
from wardlake.sources.extract import Extract
from wardlake.sources.silver_tables import SilverTables


def test_marts_scan_once_for_duplicate_treatments_and_their_appointments(
    spark, orderly_dir
):
    extract = Extract(spark, orderly_dir)
    silver = SilverTables(extract.raw)
    with track_table_scans(spark, extract.path("appointments")) as appointment_scans:
        gold.PATIENT_SUMMARY.build(silver)
        gold.DOCTOR_PERFORMANCE.build(silver)
    with track_table_scans(spark, extract.path("treatments")) as treatment_scans:
        gold.TREATMENT_ANALYSIS.build(silver).collect()
    # One of the two appointment scans detects hot keys.
    assert (sum(appointment_scans), sum(treatment_scans)) == (2, 1)
