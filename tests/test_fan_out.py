"""Tests that join output stays linear in input size when placeholder keys are skewed on both sides."""

import pytest

from tests.faults import measuring_joins
from tests.support import records, collect_sorted_rows, write_extract
from wardlake.plans.gold import gold_doctor_performance, gold_patient_summary
from wardlake.quality.relationships import bill_attribution_mismatch
from wardlake.scratch import materialize

FAN_OUT_SIZE = 300


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a one-bill extract linking every treatment, patient and doctor to both null and blank appointment IDs."""
    key_pairs = [(n, appt_id) for n in range(FAN_OUT_SIZE) for appt_id in (None, "")]
    return write_extract(
        tmp_path_factory.mktemp("crowded"),
        patients=records("patient_id", *((f"P{n}",) for n in range(FAN_OUT_SIZE))),
        doctors=records("doctor_id", *((f"D{n}",) for n in range(FAN_OUT_SIZE))),
        appointments=records(
            "appointment_id patient_id doctor_id",
            *((appt_id, f"P{n}", f"D{n}") for n, appt_id in key_pairs),
        ),
        treatments=records(
            "treatment_id appointment_id cost",
            *((f"T{n}", appt_id, 1) for n, appt_id in key_pairs),
        ),
        billing=records(
            "bill_id patient_id treatment_id amount", ("B1", "P0", "T0", 5)
        ),
    )


@pytest.mark.parametrize(
    "job, columns, expected",
    [
        (
            gold_patient_summary,
            ["total_treatments", "total_billed_amount"],
            [(FAN_OUT_SIZE, 10)] * FAN_OUT_SIZE,
        ),
        (
            gold_doctor_performance,
            ["total_treatments", "total_treatment_revenue"],
            [(FAN_OUT_SIZE, 2 * FAN_OUT_SIZE)] * FAN_OUT_SIZE,
        ),
        (
            bill_attribution_mismatch,
            ["billed_patient_id", "amount"],
            [("P0", 5)] * (FAN_OUT_SIZE - 1),
        ),
    ],
)
def test_skewed_join_keys_do_not_cause_row_explosion(
    spark, crowded_dir, job, columns, expected
):
    with measuring_joins(spark) as join_row_counts:
        assert (
            collect_sorted_rows(materialize(job(spark, crowded_dir)), *columns)
            == expected
        )
    assert FAN_OUT_SIZE <= max(join_row_counts) <= 4 * FAN_OUT_SIZE
