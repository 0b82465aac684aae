"""Test reports on small inputs against hand-computed results. All personal data and malformed lines are synthetic."""

from datetime import date

import pytest

from tests.support import make_dataframe, collect_sorted_rows
from wardlake.care.scheduling import utilization
from wardlake.finance.payment_times import (
    compute_bill_lifetimes,
    estimate_unpaid_survival_curve,
)
from wardlake.identity.golden_records import merge_registrations
from wardlake.identity.master_index import build_master_index
from wardlake.operators.cleansing import standardize
from wardlake.plans.marts import hospital_revenue
from wardlake.quality.deliveries import (
    validate_records,
    landing_record_repair,
    reassemble_multiline_records,
)
from wardlake.schemas import BILLING
from wardlake.sources.extract import Extract


def test_multiline_records_are_reassembled_only_if_result_is_valid(spark):
    prefix = "B1,P1,A1,T1,2024-01-05,7.50,"
    repairable = [
        prefix + '"by hand,\n\n\\"see\\",\nsheet 2",Paid',
        prefix + 'Card,"said \\"later\\"\n"',
    ]
    unrepairable = [
        prefix + '"too\nfew"',
        prefix + '"never closed',
        'B2,P1,A1,T1,TBD,1,"bad\ndate",Paid',
        'x,"last',
    ]
    valid_record = prefix + '"Card",Paid'
    text = "\n".join(
        [
            ",".join(BILLING.schema.names),
            repairable[0],
            valid_record,
            repairable[1],
            *unrepairable,
        ]
    )
    lines = [
        (1, line_no, "billing.csv", line)
        for line_no, line in enumerate(text.split("\n"), start=1)
    ]
    headerless = [
        (2, line_no, "billing.csv", line) for _, line_no, _, line in lines[1:]
    ]
    lines_df = make_dataframe(
        spark,
        "landing_lines",
        "file_id line_no source_file line_text",
        *lines,
        *headerless,
    )
    assert collect_sorted_rows(
        reassemble_multiline_records(lines_df), "file_id", "line_no", "record_text"
    ) == [
        (1, 2, repairable[0]),
        (1, 7, repairable[1]),
    ]


@pytest.mark.parametrize("extract", ["medium_dir", "odd_dir", "empty_dir"])
def test_every_repaired_record_was_quarantined(request, spark, extract):
    data_dir = request.getfixturevalue(extract)
    open_quote_df = validate_records(
        Extract(spark, data_dir).raw("landing_lines")
    ).filter("reason = 'open_quote'")
    repaired = collect_sorted_rows(
        landing_record_repair(spark, data_dir), "file_id", "line_no"
    )
    assert set(repaired) <= set(
        collect_sorted_rows(open_quote_df, "file_id", "line_no")
    ) and (repaired or extract != "medium_dir")


def test_survival_curve_right_censors_open_and_deleted_bills(spark):
    inserts = [
        (f"B{i}", "2025-01-01", "insert", "Pending", "Card") for i in range(1, 5)
    ]
    other_changes = [
        ("B1", "2025-01-03", "update", "PAID ", "Cash"),
        ("B1", "2025-01-03", "update", "PAID ", "Cash"),
        ("B2", "2025-01-04", "delete", None, None),
        ("B3", "2025-01-06", "update", "Paid", "Card"),
        ("B9", "2025-01-20", "update", "Paid", "Card"),
        (None, "2025-01-01", "insert", "Paid", "Card"),
    ]
    columns = "bill_id changed_at change_type payment_status payment_method"
    changes = make_dataframe(
        spark, "billing_changes", columns, *inserts, *other_changes
    )
    assert collect_sorted_rows(
        estimate_unpaid_survival_curve(compute_bill_lifetimes(changes))
    ) == [("card", 2, 4, 1, 0.75), ("card", 5, 2, 1, 0.375)]


def test_raw_bill_with_null_status_is_neither_paid_nor_pending(spark):
    bills = make_dataframe(
        spark,
        "billing",
        "bill_id amount payment_status",
        ("B1", 5, None),
        ("B2", 7, "Failed"),
    )
    assert collect_sorted_rows(
        hospital_revenue(bills),
        "total_billed_amount",
        "total_paid_amount",
        "total_pending_amount",
    ) == [
        (5, 0, 0),
        (7, 0, 7),
    ]


def test_utilization_counts_overlapping_minutes_once(spark):
    slots = [
        ("A1", 540, 30, "Completed"),
        ("A2", 555, 30, None),
        ("A3", 600, 60, "No-show"),
        ("A4", 0, 9, "Cancelled"),
    ]
    columns = (
        "doctor_id appointment_date appointment_id start_minute duration_minutes status"
    )
    appointments = standardize(
        make_dataframe(
            spark,
            "appointments",
            columns,
            *(("D1", "2024-03-05", *slot) for slot in slots),
        )
    )
    shifts = [
        ("D1", "2024-03-05", 480, 600),
        ("D1 ", "2024-03-05", 540, 630),
        ("D1", "2024-03-06", None, 600),
    ]
    shifts_df = make_dataframe(
        spark, "doctor_shifts", "doctor_id shift_date start_minute end_minute", *shifts
    )
    assert collect_sorted_rows(utilization(appointments, shifts_df)) == [
        ("D1", date(2024, 3, 1), 150, 120, 75, 30, 0.5)
    ]


def test_overnight_shift_utilization_counts_only_booked_minutes(spark):
    slots = [
        ("D1", "2024-03-06", 60, 30),
        ("D1", "2099-12-31", 60, 30),
        ("D2", "2024-03-06", 60, 30),
    ]
    appointments = make_dataframe(
        spark,
        "appointments",
        "doctor_id appointment_date start_minute duration_minutes",
        *slots,
    )
    shift = ("D1", "2024-03-05", 1320, 1620)
    shifts_df = make_dataframe(
        spark, "doctor_shifts", "doctor_id shift_date start_minute end_minute", shift
    )
    assert collect_sorted_rows(
        utilization(standardize(appointments), shifts_df), "doctor_id", "utilization"
    ) == [
        ("D1", 0.1),
        ("D2", None),
    ]


def test_restored_bill_counts_as_paid_and_deleted_bill_ends_at_first_unreverted_delete(
    spark,
):
    change_types_by_bill = {
        "B1": ["insert", "delete", "update", "update"],
        "B2": ["insert", "delete", "delete", "delete"],
    }
    rows = [
        (
            bill_id,
            day,
            f"2025-01-0{day}",
            change_type,
            "Paid" if day == 4 else "Pending",
        )
        for bill_id, change_types in change_types_by_bill.items()
        for day, change_type in enumerate(change_types, start=1)
    ]
    changes = make_dataframe(
        spark,
        "billing_changes",
        "bill_id change_id changed_at change_type payment_status",
        *rows,
    )
    assert collect_sorted_rows(compute_bill_lifetimes(changes), "days", "paid") == [
        (1, False),
        (3, True),
    ]


def test_placeholder_contacts_do_not_overwrite_valid_contacts(spark):
    registrations = [
        ("P1", "2020-01-01", "N1", "555", "ada@mail.example"),
        ("P2", "2023-01-01", "N1", "+999-0000", "d@desk"),
    ]
    shared_email_rows = [(f"Q{i}", None, None, None, "D@desk") for i in range(20)]
    columns = "patient_id registration_date insurance_number contact_number email"
    raw = make_dataframe(spark, "patients", columns, *registrations, *shared_email_rows)
    merged = merge_registrations(standardize(raw), build_master_index(raw))
    assert set(collect_sorted_rows(merged, "contact_number", "email")) == {
        ("555", "ada@mail.example"),
        (None, None),
    }


def test_golden_record_uses_latest_valid_value_per_field(spark):
    registrations = [
        ("P1", "2020-01-01", "Lee", "1980-02-29", "ada@mail.example", "1 Elm Way"),
        ("P2", "2023-01-01", "Leigh", "1900-01-01", "ADA@mail.example", " "),
        ("P3", "2099-12-31", "Le", None, "ada@mail.example", "9 Oak Row"),
    ]
    raw = make_dataframe(
        spark,
        "patients",
        "patient_id registration_date last_name date_of_birth email address",
        *registrations,
    )
    merged = merge_registrations(standardize(raw), build_master_index(raw))
    assert collect_sorted_rows(
        merged,
        "master_id",
        "registrations",
        "last_name",
        "date_of_birth",
        "address",
        "gender",
    ) == [("P1", 3, "Leigh", date(1980, 2, 29), "1 Elm Way", None)]
