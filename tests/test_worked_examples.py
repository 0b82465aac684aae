"""Finance, care and quality reports on a few made-up rows at the edges of their rules, worked out by hand."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from typing import NamedTuple

import pytest

from tests.support import records, collect_sorted_rows, write_extract
from wardlake.care import bundles, follow_ups, journeys, population, scheduling
from wardlake.finance import changes, export, insurers, revenue, reviews
from wardlake.plans import drilldowns, lineage
from wardlake.quality import (
    chronology,
    cleansing_effects,
    deliveries,
    drift,
    relationships,
)

JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in range(1, 5))


class Example(NamedTuple):
    """The rows that a job must return, and its input: for each table, column names followed by rows."""

    expected: list[tuple]
    tables: dict[str, tuple]


def example(*expected: tuple, **tables: tuple) -> Example:
    return Example(list(expected), tables)


def day(offset: int) -> date:
    """So many days after New Year 2024."""
    return JANUARY + timedelta(offset)


def make_file_lines(file_id: int, *lines: str) -> list[tuple]:
    return [
        (file_id, number, "doctors.csv", "2024-01-01", line)
        for number, line in enumerate(lines, start=1)
    ]


LINE_COLUMNS = "file_id line_no source_file delivered_at line_text"
DOCTOR_HEADER = "doctor_id,first_name,last_name,specialization,hospital_branch,years_experience,email"
VISIT_COLUMNS = "appointment_id patient_id appointment_date status"

# One appointment id with three patients, of whom the first has two rows; a bill on it, and a bill on an orphan.
SHARED_VISIT = {
    "patients": ("patient_id", ("P1",), ("P2",)),
    "appointments": (
        "appointment_id patient_id",
        ("A1", "P1"),
        ("A1 ", "P1"),
        ("A1", "P2"),
        ("A1", "P3"),
    ),
    "treatments": (
        "treatment_id appointment_id cost",
        ("T1", "A1", 10),
        ("T2", "A9", 7),
    ),
    "billing": (
        "bill_id treatment_id patient_id amount",
        ("B1", "T1", "P1", 4),
        ("B2", "T2", "P1", 3),
    ),
}

EXAMPLES = {
    revenue.revenue_rollup: example(
        ("method", 2024, 1, "card", 1, 10, 10, 0),
        ("method", 2024, 1, "cash", 1, 5, 0, 5),
        ("month", 2024, 1, None, 1, 15, 10, 5),
        ("total", None, None, None, 1, 15, 10, 5),
        ("year", 2024, None, None, 1, 15, 10, 5),
        billing=(
            "bill_id bill_date amount payment_method payment_status",
            ("B1", day(0), 10, "Card", "PAID"),
            ("B1", day(30), 5, "Cash", None),
            ("B2", None, 99, "Cash", "Paid"),
        ),
    ),
    revenue.revenue_daily_trend: example(
        ("unknown", day(-364), 1, 1, 1, 1, None),
        ("unknown", day(0), 2, 2, 2, 2, 1),
        ("unknown", day(6), 4, 6, 6, 6, None),
        ("unknown", day(7), 8, 12, 14, 14, None),
        ("unknown", day(30), 16, 16, 28, 30, None),
        billing=(
            "bill_date amount",
            *((day(offset), 2**n) for n, offset in enumerate([-364, 0, 6, 7, 30])),
        ),
    ),
    revenue.revenue_by_insurer_asof: example(
        ("Beta", JANUARY, 2, 40, 10, 0.25),
        ("Unknown", JANUARY, 1, 5, 5, 1.0),
        billing=(
            "patient_id bill_date amount payment_status",
            ("P1", day(8), 5, "Paid"),
            ("P1", day(9), 10, "Paid"),
            ("P1", day(20), 30, "Failed"),
        ),
        coverage_changes=(
            "change_id changed_at patient_id insurance_provider",
            (1, "2024-01-10 23:00", "P1", "Acme"),
            (2, "2024-01-10 23:00", "P1", "Beta"),
        ),
    ),
    revenue.receivables_aging: example(
        ("unknown", 8, 2 + 4, 8 + 16, 32 + 64, 128, 256, 510),
        billing=(
            "bill_date amount",
            *(
                (day(365 - age), 2**n)
                for n, age in enumerate([-1, 0, 30, 31, 60, 61, 90, 91])
            ),
            (None, 256),
            (None, -9),
        ),
    ),
    revenue.patient_spend_deciles: example(
        (1, 2, 1, 10, 11, 0.55),
        *(
            (decile, 1, 1, 1, 1, pytest.approx((10 + decile) / 20))
            for decile in range(2, 11)
        ),
        billing=(
            "patient_id amount",
            ("P", 10),
            (None, 99),
            *((f"P{number}", 1) for number in range(10)),
        ),
    ),
    reviews.treatment_billing_variance: example(
        ("T2", 10, 2, 6, -4, "underbilled"),
        ("T3", 10, 0, 0, -10, "unbilled"),
        treatments=(
            "treatment_id cost",
            ("T1", 9),
            ("T1", 10),
            ("T2", 10),
            ("T3", 10),
            ("T4", 0),
        ),
        billing=(
            "bill_id treatment_id amount",
            ("B1", "T1", 10),
            ("B1", "T1", 3),
            ("B2", "T2", 10),
            ("B3", "T2", -4),
        ),
    ),
    reviews.repeat_bill_suspects: example(
        ("B7", "T1", 5, day(7), "B0", 7),
        billing=(
            "bill_id treatment_id amount bill_date",
            *((f"B{n}", "T1", 5, day(n)) for n in (0, 7, 15)),
        ),
    ),
    reviews.treatment_cost_outliers: example(
        ("T7", "unknown", 19, 10, 12, "high"),
        treatments=(
            "treatment_id cost",
            *(
                (f"T{n}", cost)
                for n, cost in enumerate([4, 10, 10, 11, 11, 12, 18, 19])
            ),
        ),
    ),
    changes.billing_snapshot_diff: example(
        ("B2", "removed", 1, 0, -2),
        ("B3", "changed", 2, 1, -4),
        ("B4", "added", 0, 1, 9),
        billing=("bill_id amount", ("B1", 1), ("B2", 2), ("B3", 3), ("B3", 4)),
        billing_changes=(
            "change_id change_type bill_id amount",
            (1, "update", "B1 ", 1),
            (2, "delete", "B2", None),
            (3, "update", "B3", 3),
            (4, "update", "B4", 9),
        ),
    ),
    export.billing_fact_export: example(
        (
            "B1",
            None,
            4,
            "Unknown",
            "A1",
            "Unknown",
            "P1",
            "Unknown",
            None,
            "Unknown",
            None,
        ),
        ("B2", None, 3, "Unknown", "A9", "Unknown", None, None, None, None, None),
        **SHARED_VISIT,
    ),
    insurers.insurer_switches: example(
        (2024, "acme", "beta", 1, 40.0),
        coverage_changes=(
            "change_id changed_at patient_id insurance_provider",
            *(
                (n, str(day(10 * n)), "P1", insurer)
                for n, insurer in enumerate(["Acme", None, "ACME", " ", "Beta"])
            ),
        ),
    ),
    insurers.coverage_mismatch: example(
        ("P2", "Acme", "Beta", datetime(2024, 1, 1)),
        patients=(
            "patient_id insurance_provider",
            ("P1", "Acme"),
            ("P1", "beta"),
            ("P2", "Acme"),
            ("P3", "Acme"),
        ),
        coverage_changes=(
            "change_id changed_at patient_id insurance_provider",
            *(
                (n, "2024-01-01", f"P{n}", insurer)
                for n, insurer in enumerate(["Beta", "Beta", None], start=1)
            ),
        ),
    ),
    scheduling.doctor_ranking: example(
        *(("Unknown", JANUARY, f"D{number}", 3, 1, 3 / 11) for number in (0, 1)),
        *(("Unknown", JANUARY, f"D{number}", 2, 3, 2 / 11) for number in (2, 3)),
        appointments=(
            f"{VISIT_COLUMNS} doctor_id",
            *(
                (f"A{n}", "P1", day(n), "Completed", f"D{doctor}")
                for n, doctor in enumerate("00011122334")
            ),
        ),
    ),
    scheduling.department_attendance: example(
        ("Unknown", JANUARY, 3, 1, 0, 1, 0.5, None),
        ("Unknown", FEBRUARY, 1, 0, 0, 1, 1.0, 0.5),
        ("Unknown", APRIL, 1, 0, 1, 0, None, None),
        appointments=(
            VISIT_COLUMNS,
            *(
                (f"A{n}", "P1", day(30), status)
                for n, status in enumerate(["Completed", "NO-SHOW", "Canceled"])
            ),
            ("A3", "P1", FEBRUARY, "No-show"),
            ("A4", "P1", APRIL, "Cancelled"),
        ),
    ),
    scheduling.doctor_double_booking: example(
        ("D1", day(0), 3, 2, 2),
        appointments=(
            "patient_id doctor_id appointment_date start_minute duration_minutes",
            *(("P1", "D1", day(0), start, 30) for start in (540, 569, 570)),
            *(("P1", "D1", day(1), start, 30) for start in (540, 570)),
        ),
    ),
    scheduling.booking_lead_times: example(
        ("Unknown", JANUARY, 4, 4.0, 2, 10),
        appointments=(
            "appointment_id patient_id appointment_date booked_at",
            *(
                (f"A{wait}", "P1", day(20), f"{day(20 - wait)} 23:59")
                for wait in (-1, 0, 2, 4, 10)
            ),
        ),
    ),
    journeys.patient_return_visits: example(
        ("unknown", JANUARY, 2, 1, 0.5, 30.0),
        ("unknown", MARCH, 1, 0, 0.0, None),
        appointments=(
            VISIT_COLUMNS,
            *(
                (f"A{n}", "P1", day(offset), "Completed")
                for n, offset in enumerate([0, 30, 30, 61])
            ),
        ),
    ),
    journeys.patient_cohort_retention: example(
        (JANUARY, 0, 2, 2, 1.0),
        (JANUARY, 1, 1, 2, 0.5),
        appointments=(
            VISIT_COLUMNS,
            *(("A1", "P1", day(offset), "Completed") for offset in (30, 31, 32)),
            ("A2", "P2", day(0), "Completed"),
            ("A3", "P2", MARCH, "No-show"),
        ),
    ),
    journeys.care_episodes: example(
        ("P1", 1, day(0), day(30), 2, 2, 12),
        ("P1", 2, day(61), day(61), 1, 0, 0),
        appointments=(
            VISIT_COLUMNS,
            *((f"A{offset}", "P1", day(offset), "Completed") for offset in (0, 30, 61)),
        ),
        treatments=(
            "treatment_id appointment_id cost",
            ("T1", "A0", 3),
            ("T1", "A0", 5),
            ("T1", "A30", 7),
        ),
    ),
    journeys.care_funnel: example(
        (JANUARY, 5, 4, 3, 2, 1),
        appointments=(
            VISIT_COLUMNS,
            ("A0", "P1", day(0), "No-show"),
            *((f"A{n}", "P1", day(0), "Completed") for n in "1234"),
        ),
        treatments=(
            "treatment_id appointment_id",
            *((f"T{number}", f"A{number}") for number in "0234"),
        ),
        billing=(
            "treatment_id payment_status",
            ("T0", "Paid"),
            ("T3", "Paid"),
            ("T3", None),
            ("T4", "PAID"),
        ),
    ),
    population.patient_demographics: example(
        *(
            (gender, band, insurer, 1 if band else 2)
            for gender in (None, "f")
            for band in (None, "0-17", "18-39")
            for insurer in (None, "unknown")
        ),
        patients=(
            "patient_id gender date_of_birth",
            ("P1", "F", "2007-01-01"),
            ("P2", "f", "2006-12-31"),
        ),
    ),
    follow_ups.follow_up_chains: example(
        ("A1", "A1", 0, False),
        ("A2", "A1", 1, False),
        ("A3", None, None, True),
        ("A4", None, None, True),
        appointments=(
            "patient_id appointment_id follow_up_of",
            *(
                ("P1", *link)
                for link in [
                    ("A1", "gone"),
                    ("A2", "A1"),
                    ("A2", "A3"),
                    ("A3", "A3"),
                    ("A4", "A3"),
                ]
            ),
        ),
    ),
    follow_ups.doctor_referral_rank: example(
        ("D1", 0, 1, pytest.approx(1 / 2.85)),
        ("D2", 1, 0, pytest.approx(1.85 / 2.85)),
        appointments=(
            "patient_id appointment_id doctor_id follow_up_of",
            *(
                ("P1", *visit)
                for visit in [
                    ("A1", "D1", None),
                    ("A2", "D2", "A1"),
                    ("A3", "D2", "A2"),
                ]
            ),
        ),
    ),
    bundles.treatment_bundles: example(
        ("a + b", 2, 2, 0.5, pytest.approx(0.5 / (0.75 * 0.5))),
        treatments=(
            "appointment_id treatment_type",
            *map(tuple, ["1a", "1A", "1b", "2a", "2b", "3a", "3c", "4c"]),
        ),
    ),
    drilldowns.credited_treatments: example(
        *(
            ("A1", "T1", 10, patient, paths)
            for patient, paths in [("P1", 2), ("P2", 1), ("P3", 1)]
        ),
        ("A9", "T2", 7, None, None),
        **SHARED_VISIT,
    ),
    drilldowns.credited_bills: example(
        *(
            ("T1", "B1", 4, patient, paths)
            for patient, paths in [("P1", 2), ("P2", 1), ("P3", 1)]
        ),
        ("T2", "B2", 3, None, None),
        **SHARED_VISIT,
    ),
    drilldowns.settlement_by_bill: example(
        ("B1", 0, 0, None),
        ("B2", 0, -7, "refund"),
        ("B3", 9, 0, None),
        billing=(
            "bill_id amount payment_status",
            ("B1", 5, None),
            ("B2", -7, "Refunded"),
            ("B3", 9, " PAID"),
        ),
    ),
    lineage.mart_lineage: example(
        ("doctor_cost", "T1", "Unknown", 4, 40, False),
        ("doctor_cost", "T2", None, 1, 7, False),
        *(
            ("patient_billed", "B1", *rest)
            for rest in [("P1", 2, 8, True), ("P2", 1, 4, True), ("P3", 1, 4, False)]
        ),
        ("patient_billed", "B2", None, 1, 3, False),
        *(
            ("patient_cost", "T1", *rest)
            for rest in [("P1", 2, 20, True), ("P2", 1, 10, True), ("P3", 1, 10, False)]
        ),
        ("patient_cost", "T2", None, 1, 7, False),
        **SHARED_VISIT,
    ),
    relationships.bill_attribution_mismatch: example(
        ("B1", "P1", "P2", 4), ("B1", "P1", "P3", 4), **SHARED_VISIT
    ),
    relationships.mart_reconciliation: example(
        ("doctor_cost", 17, 17, 2, 0, 0),
        ("patient_billed", 7, 3, 1, 8, 12),
        ("patient_cost", 17, 7, 1, 20, 30),
        **SHARED_VISIT,
    ),
    relationships.referential_integrity: example(
        ("appointments", "doctor_id", 4, 4, 0, 0, 0),
        ("appointments", "patient_id", 4, 0, 1, 1, 3),
        ("billing", "appointment_id", 2, 2, 0, 0, 0),
        ("billing", "patient_id", 2, 0, 0, 0, 2),
        ("billing", "treatment_id", 2, 0, 0, 0, 2),
        ("treatments", "appointment_id", 2, 0, 1, 1, 1),
        ("treatments", "doctor_id", 2, 2, 0, 0, 0),
        ("treatments", "patient_id", 2, 2, 0, 0, 0),
        **SHARED_VISIT,
    ),
    chronology.date_order_violations: example(
        ("treated_before_visit", "treatments", "2023", 65),
        ("treated_before_visit", "treatments", "2024-03-04", 1),
        ("treated_before_visit", "treatments", "2024-2", 5),
        appointments=(VISIT_COLUMNS, ("A1", "P1", "2024-03-05", "Completed")),
        treatments=(
            "treatment_id appointment_id treatment_date",
            *(
                (text, "A1", text)
                for text in [
                    "2024",
                    "2024-3",
                    "2024-03-05",
                    "2023",
                    "2024-2",
                    "2024-03-04",
                    "1970",
                ]
            ),
        ),
    ),
    drift.label_drift: example(
        ("treatment_type", FEBRUARY, 4, 2, 0.25, "ecg"),
        treatments=(
            "treatment_id treatment_date treatment_type",
            *((f"T{n}", "2024-01-31", kind) for n, kind in enumerate(["ECG", "MRI"])),
            *(
                (f"T{n}", "2024-02-01", kind)
                for n, kind in enumerate(["ecg", "MRI", "MRI", "MRI"])
            ),
        ),
    ),
    cleansing_effects.repeated_key_report: example(
        ("appointments", "A1", 4, 3, "patient_id"),
        ("billing", "B1", 2, 1, ""),
        appointments=SHARED_VISIT["appointments"],
        billing=("bill_id amount", ("B1", None), ("B1", 0), ("B2", 1), ("B2", 1)),
    ),
    cleansing_effects.label_variants: example(
        ("treatment_type", "X Ray", "xray", 1, "x-ray"),
        ("treatment_type", "x-ray", "xray", 2, "x-ray"),
        treatments=(
            "treatment_id treatment_type",
            ("T1", "x-ray"),
            ("T2", " x-ray"),
            ("T3", "X Ray"),
            ("T4", "MRI"),
        ),
    ),
    cleansing_effects.date_parse_report: example(
        ("patients", "date_of_birth", " ", 1, None),
        ("patients", "date_of_birth", "2023-02-29", 2, "P1"),
        patients=(
            "patient_id date_of_birth",
            ("P2", "2023-02-29"),
            ("P1", "2023-02-29"),
            (None, " "),
            ("P3", "2024"),
        ),
    ),
    cleansing_effects.silver_rejects: example(
        ("appointments", "A1", "duplicate", 2),
        ("appointments", "A1", "missing_patient_id", 1),
        appointments=(
            "appointment_id patient_id",
            *[("A1", " ")] * 3,
            ("A2", "P1"),
            ("A2", "P1 "),
        ),
    ),
    deliveries.landing_quarantine: example(
        (1, 3, "doctors.csv", "too_many_fields", "D2,,,,,,,"),
        (1, 4, "doctors.csv", "bad_value", "D3,,,,,7.5,"),
        (1, 5, "doctors.csv", "open_quote", 'D4,"x'),
        landing_lines=(
            LINE_COLUMNS,
            *make_file_lines(
                1,
                DOCTOR_HEADER,
                'D1,a"b,,,,7,',
                "D2,,,,,,,",
                "D3,,,,,7.5,",
                'D4,"x',
                " ",
            ),
        ),
    ),
    deliveries.landing_header_drift: example(
        (2, 7, "doctors.csv", "email", None, "missing"),
        (3, 8, "doctors.csv", None, "", "added"),
        landing_lines=(
            LINE_COLUMNS,
            *make_file_lines(1, "\ufeff" + DOCTOR_HEADER.upper()),
            *make_file_lines(2, DOCTOR_HEADER.removesuffix(",email")),
            *make_file_lines(3, DOCTOR_HEADER + ","),
        ),
    ),
    deliveries.landing_row_count: example(
        ("doctors.csv", 2, 1, 2, 1, datetime(2024, 1, 1)),
        landing_lines=(
            LINE_COLUMNS,
            *make_file_lines(1, "id", '"two', 'lines"'),
            *make_file_lines(2, "id", "  "),
        ),
    ),
    deliveries.csv_schema_inference: example(
        ("doctors.csv", 1, "a", "int", 2),
        ("doctors.csv", 2, "b", "bigint", 2),
        ("doctors.csv", 3, "c", "string", 2),
        ("doctors.csv", 4, "d", "string", 0),
        landing_lines=(
            LINE_COLUMNS,
            *make_file_lines(1, "a,b,c,d", "2147483647,2147483648,1", "-1,1, 1"),
        ),
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """The future result of every selected example. Small jobs mostly wait, so several run at once."""
    root = tmp_path_factory.mktemp("examples")

    def run(job):
        tables = {name: records(*rows) for name, rows in EXAMPLES[job].tables.items()}
        return collect_sorted_rows(
            job(spark.newSession(), write_extract(root / job.__name__, **tables))
        )

    jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {job: pool.submit(run, job) for job in jobs}


@pytest.mark.parametrize("job", EXAMPLES)
def test_job_gives_the_result_worked_out_by_hand(results, job):
    assert results[job].result() == EXAMPLES[job].expected
