"""Test patient erasure and the de-identified research extract on synthetic data."""

import hashlib

import pytest

from tests.support import make_dataframe, collect_sorted_rows
from wardlake.plans.gold import load_gold
from wardlake.plans.silver import load_silver
from wardlake.privacy.erasure import IncompleteErasureError, erase_patients
from wardlake.privacy.research import RESEARCH_TABLE, deidentify, publish_for_research
from wardlake.sources.silver_tables import CleansedTables
from wardlake.sources.tables import VerificationError

BRONZE = {
    "patients": ("patient_id", ("P1",), (" p1",), ("P2",), ("P2",), (None,)),
    "doctors": ("doctor_id", ("D1",)),
    "appointments": (
        "appointment_id patient_id",
        ("A1", "P1 "),
        (" ", "P1"),
        ("A1", "P2"),
        ("A2", "P2"),
    ),
    "treatments": (
        "treatment_id appointment_id patient_id",
        ("T1", "a1", "P2"),
        ("T2", " ", "P2"),
        ("T3", "A2", "P1"),
    ),
    "billing": (
        "bill_id treatment_id appointment_id",
        ("B1", "t1", None),
        ("B2", "T2", "A2"),
        ("B3", "T2", "A1"),
    ),
}


def test_erasure_cascades_and_reports_backups_it_must_not_delete(spark, lake):
    for table, rows in BRONZE.items():
        lake.bronze.replace(make_dataframe(spark, table, *rows), table)
    list(load_silver(lake.bronze, lake.silver))
    list(load_gold(lake.silver, lake.gold))
    request = make_dataframe(
        spark, "patients", "patient_id", ("p1",), ("",), (None,), ("unknown",)
    )

    counts = {
        row[:2]: row[2:] for row in collect_sorted_rows(erase_patients(lake, request))
    }
    assert [counts["bronze", table] for table in BRONZE] == [
        (5, 3),
        (1, 1),
        (4, 2),
        (3, 1),
        (3, 1),
    ]
    assert len(counts) == 15 and counts["silver", "patients"] == counts[
        "gold", "gold_patient_summary"
    ] == (4, 2)
    assert collect_sorted_rows(lake.silver.read("billing"), "bill_id") == [("B2",)]

    lake.bronze.append(
        make_dataframe(spark, "patients", "patient_id", ("P1",)), "patients"
    )
    with pytest.raises(IncompleteErasureError, match="_replaced/patients"):
        erase_patients(lake, request)
    assert [lake.bronze.read(table).count() for table in BRONZE] == [3, 1, 2, 1, 1]


def test_rare_quasi_identifiers_are_generalized_or_suppressed(spark, lake):
    demographics = [("1984-05-05", "F", "Acme")] * 5 + [
        (None, "M", f"Insurer {i}") for i in range(5)
    ]
    demographics += [("1984", "F", "Beta")] * 4
    patients = [
        (f"P{i}", *quasi_identifiers)
        for i, quasi_identifiers in enumerate(demographics)
    ]
    visits = [(patient_id, "2024-01-01") for patient_id, *_ in patients]
    visits += [
        ("P0", "2024-01-31"),
        ("P0", "1970-01-01"),
        ("P0", None),
        ("p0", "2023-01-01"),
    ]
    raw = {
        "patients": make_dataframe(
            spark,
            "patients",
            "patient_id date_of_birth gender insurance_provider",
            *patients,
        ),
        "appointments": make_dataframe(
            spark, "appointments", "patient_id appointment_date", *visits
        ),
    }
    extract = deidentify(CleansedTables(raw.get), "made-up secret")
    published = publish_for_research(extract, lake.gold)
    assert (
        collect_sorted_rows(published, "birth_decade", "gender", "insurer")
        == [(None, "m", "*")] * 5 + [(1980, "f", "acme")] * 6
    )
    pseudonym = hashlib.sha256(b"made-up secret:P0").hexdigest()
    assert collect_sorted_rows(
        published.filter("visit_day > 0"), "patient_key", "visit_day"
    ) == [(pseudonym, 30)]

    with pytest.raises(VerificationError, match="fewer than 5"):
        publish_for_research(extract.filter(f"patient_key <> '{pseudonym}'"), lake.gold)
    assert lake.gold.read(RESEARCH_TABLE).count() == 11
