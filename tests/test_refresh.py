"""Test the refresh end to end, from CSV ingestion to audit, against hand-computed results."""

import csv
import logging
from dataclasses import replace
from datetime import date
from unittest.mock import patch

import pytest

from tests.delivery import RECORDS, write_source_files
from tests.support import (
    assert_results_equal,
    list_parquet_files,
    make_dataframe,
    collect_sorted_rows,
    run_sql,
)
from wardlake import folders, upkeep
from wardlake.definitions import get_sql_definition
from wardlake.monitoring import dashboard
from wardlake.plans import drilldowns
from wardlake.plans.audit import Auditor, Run
from wardlake.plans.bronze import load_bronze
from wardlake.plans.gold import HOSPITAL_REVENUE, MARTS, load_gold
from wardlake.plans.refresh import PROGRESS_FILE, Progress, refresh
from wardlake.plans.silver import cleanse_table, draft_cleansed, load_silver
from wardlake.plans.stage import LoadError
from wardlake.quality.staleness import check_layers
from wardlake.schemas import (
    APPOINTMENTS,
    AUDIT_TABLE,
    BILLING,
    DOCTORS,
    PATIENTS,
    SOURCES,
)
from wardlake.sources.extract import open_extract
from wardlake.sources.landing import LandingFolder
from wardlake.sources.tables import Lakehouse
from wardlake.streaming.layers import stream_hospital_revenue

COUNT_COLUMNS = [
    f"{name}_record_count"
    for name in ("landing", "bronze", "silver", "gold", "duplicate", "rejected", "null")
]


class SimulatedFailure(Exception):
    pass


def make_failure_callback(fail_after_table):
    def on_stored(table):
        if table == fail_after_table:
            raise SimulatedFailure

    return on_stored


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    return LandingFolder(spark, write_source_files(tmp_path_factory.mktemp("landing")))


@pytest.fixture(scope="module")
def loaded(spark, landing):
    lake = Lakehouse.scratch(spark)
    refresh(lake, landing)
    return lake


def test_duplicate_appointment_inflates_patient_summary_sums_but_not_counts(loaded):
    assert collect_sorted_rows(loaded.gold.read("gold_patient_summary")) == [
        ("P1", "Ada Lee", "F", "Acme", 3, 2, 2, 100, 100, 70, 30),
        ("P2", "Unknown Kim", "M", "Beta", 1, 0, 1, 80, 80, 0, 80),
        ("P3", "Sam Roy", "Unknown", "Acme", 0, 0, 0, 0, 0, 0, 0),
    ]


def test_doctor_performance(loaded):
    assert collect_sorted_rows(loaded.gold.read("gold_doctor_performance")) == [
        ("DR1", "Ira Fox", "Cardiology", "North", 2, 2, 0, 2, 100),
        ("DR2", "Max Orr", "Oncology", "Unknown", 1, 0, 1, 1, 80),
    ]


def test_dashboard_distinguishes_unmatched_doctor_from_unknown_branch(loaded):
    assert collect_sorted_rows(loaded.gold.read("gold_appointment_dashboard")) == [
        (date(2024, 1, 1), "COMPLETED", "North", 1, 1, 0),
        (date(2024, 1, 1), "Completed", "North", 1, 1, 0),
        (date(2024, 1, 2), "Cancelled", "Unknown", 1, 0, 1),
        (date(2024, 1, 3), "Scheduled", None, 1, 0, 0),
    ]


def test_treatment_and_revenue_marts_retain_orphaned_records(loaded):
    assert collect_sorted_rows(loaded.gold.read("gold_treatment_analysis")) == [
        ("ECG", 2, 50, 40, 60, 100),
        ("MRI", 2, 50, 0, 100, 100),
    ]
    assert collect_sorted_rows(loaded.gold.read("gold_hospital_revenue")) == [
        (date(2024, 1, 5), "Failed", "Card", 1, 30, 0, 30),
        (date(2024, 1, 5), "Paid", "Card", 2, 130, 130, 0),
        (date(2024, 1, 6), "Unknown", "Cash", 1, 40, 0, 40),
    ]


def test_audit(loaded):
    audit = loaded.monitoring.read(AUDIT_TABLE)
    message = "Critical data quality failure: 3 appointment record(s) have missing patient_id."
    assert len(set(collect_sorted_rows(audit, "run_id", "run_timestamp"))) == 1
    assert collect_sorted_rows(
        audit,
        "table_name",
        *COUNT_COLUMNS,
        "data_quality_percentage",
        "pipeline_status",
        "error_message",
    ) == [
        ("appointments", 8, 8, 5, 4, 1, 3, 2, 62.5, "FAILED", message),
        ("billing", 4, 4, 4, 3, 0, 0, 1, 100, "SUCCESS", None),
        ("doctors", 2, 2, 2, 2, 0, 0, 1, 100, "SUCCESS", None),
        ("patients", 4, 4, 3, 3, 1, 1, 2, 75, "SUCCESS", None),
        ("treatments", 4, 4, 4, 2, 0, 0, 1, 100, "SUCCESS", None),
    ]


def test_monitoring(loaded):
    audit = loaded.monitoring.read(AUDIT_TABLE)
    kpis = dashboard.headline_figures(audit).drop("dq_pct", "run_timestamp")
    assert collect_sorted_rows(kpis) == [(5, 22, 18, 4, "FAILED")]
    assert [row.value for row in dashboard.flow(audit).collect()] == [
        "5",
        "22",
        "18",
        "4",
        "5",
        "81.82",
        "FAILED",
    ]
    assert [row.value for row in dashboard.quality_breakdown(audit).collect()] == [
        18,
        4,
        2,
        7,
    ]


def test_jobs_read_lakehouse_without_recleansing(spark, loaded):
    treatments = drilldowns.credited_treatments(spark, loaded.root)
    assert collect_sorted_rows(treatments, "treatment_id", "paths") == [
        ("T1", 1),
        ("T2", 1),
        ("T3", 2),
        ("T4", None),
    ]
    assert all(
        "/silver/" in path
        for path in drilldowns.patient_accounts(spark, loaded.root).inputFiles()
    )
    assert collect_sorted_rows(
        dashboard.monitor_kpis(spark, loaded.root), "bronze_records"
    ) == [(22,)]
    assert open_extract(spark, loaded.root).raw("billing").schema == BILLING.schema
    assert_results_equal(
        stream_hospital_revenue(spark, loaded.root), loaded.gold.read(BILLING.mart)
    )


def test_monitors_count_rows_in_materialized_marts(spark, loaded):
    expected_counts = dict(zip((mart.name for mart in MARTS), [3, 2, 4, 2, 3]))
    outputs = dashboard.monitor_gold_outputs(spark, loaded.root)
    assert dict(collect_sorted_rows(outputs)) == expected_counts
    assert all(
        loaded.gold.folder.removeprefix("file:") in path
        for path in outputs.inputFiles()
    )
    row_counts = dict(
        collect_sorted_rows(upkeep.count_extract_rows(spark, loaded.root))
    )
    assert (
        expected_counts | {"appointments": 8, "audit_log": 5, "billing_changes": 0}
    ).items() <= row_counts.items()


def test_fractional_input_preserves_other_values_and_layer_drift_is_detected(
    spark, tmp_path
):
    doctors = [
        f"DR{i},Ira,Fox,Cardiology,North,{years},x"
        for i, years in enumerate([12, 30, 7.5])
    ]
    appointments = [
        "A1,P1,DR1,2024-01-01,Completed,540,30",
        "A2,P1,DR1,,Completed,600.25,n/a",
        "A3,P1,,,,1,2.0",
    ]
    lake = Lakehouse.at(spark, str(tmp_path / "lake"), prefix="drifting_")
    refresh(
        lake,
        LandingFolder(
            spark,
            write_source_files(
                tmp_path / "landing", doctors=doctors, appointments=appointments
            ),
        ),
    )
    assert collect_sorted_rows(lake.silver.read("doctors"), "years_experience") == [
        (8,),
        (12,),
        (30,),
    ]
    slots = collect_sorted_rows(
        lake.silver.read("appointments"), "start_minute", "duration_minutes"
    )
    assert slots == [(1, 2), (540, 30), (600, 0)]

    lake.silver.overwrite(
        lake.silver.read("billing").filter("bill_id = 'B1'"), "billing"
    )
    lake.bronze.overwrite(
        lake.bronze.read("treatments").replace("head", "knee"), "treatments"
    )
    lake.gold.withdraw(DOCTORS.mart)
    write_source_files(tmp_path / "landing")
    files_before = list_parquet_files(tmp_path)
    results_by_table = {
        name: values
        for name, *values in collect_sorted_rows(
            upkeep.reconcile_layers(spark, lake.root)
        )
    }
    assert (results_by_table["billing"][:4], results_by_table["doctors"][:4]) == (
        [4, 4, 1, 3],
        [2, 3, 3, 0],
    )
    assert collect_sorted_rows(
        check_layers(spark, lake.bronze, lake.silver, lake.gold).filter(
            "state <> 'current'"
        )
    ) == [
        ("gold", "gold_doctor_performance", 0, 3, 3, 0, "absent"),
        ("gold", "gold_hospital_revenue", 3, 1, 1, 3, "stale"),
        ("gold", "gold_patient_summary", 3, 3, 1, 1, "stale"),
        ("silver", "billing", 1, 4, 3, 0, "stale"),
        ("silver", "treatments", 4, 4, 1, 1, "stale"),
    ]
    assert list_parquet_files(tmp_path) == files_before


def test_tables_with_missing_upstream_layer_are_unchecked(spark, loaded, lake):
    report = check_layers(spark, loaded.bronze, lake.silver, loaded.gold)
    assert set(collect_sorted_rows(report, "layer", "state")) == {
        ("silver", "absent"),
        ("gold", "unchecked"),
    }


def test_extra_missing_and_reordered_source_columns_produce_same_marts(
    spark, loaded, lake, tmp_path
):
    unused_columns = {"email", "address", "description", "booked_at", "start_minute"}
    for source in SOURCES:
        with open(tmp_path / source.file_name, "w", newline="") as file:
            columns = ["ward", *sorted(set(source.schema.names) - unused_columns)]
            writer = csv.DictWriter(file, columns, restval="7", extrasaction="ignore")
            writer.writeheader()
            writer.writerows(csv.DictReader(RECORDS[source.name], source.schema.names))
    refresh(lake, LandingFolder(spark, str(tmp_path), by_header=True))
    for source in SOURCES:
        assert_results_equal(lake.gold.read(source.mart), loaded.gold.read(source.mart))
        assert set(collect_sorted_rows(lake.silver.read(source.name), "ward")) == {(7,)}


def test_failed_mart_build_preserves_published_table(loaded, lake):
    list(load_gold(loaded.silver, lake.gold, [HOSPITAL_REVENUE]))
    failing_mart = replace(
        HOSPITAL_REVENUE,
        build=lambda silver: silver.rows("billing").selectExpr("int(bill_id) AS bill"),
    )
    with pytest.raises(LoadError, match="gold table gold_hospital_revenue"):
        list(load_gold(loaded.silver, lake.gold, [failing_mart]))
    assert_results_equal(lake.gold.read(BILLING.mart), loaded.gold.read(BILLING.mart))


def test_missing_mart_fails_monitor_but_not_audit(loaded, landing, lake, caplog):
    with pytest.raises(LookupError, match="gold_patient_summary"):
        dashboard.count_mart_rows(lake.gold)
    audit = replace(Auditor.of(loaded, landing), gold=lake.gold).check(PATIENTS)
    assert (
        audit.gold_record_count,
        audit.rejected_record_count,
        audit.pipeline_status,
    ) == (0, 1, "SUCCESS")
    assert "gold_patient_summary does not exist" in caplog.text


def test_audit_keeps_partial_counts_and_continues_after_source_failure(
    loaded, landing, lake
):
    lake.silver.replace(loaded.silver.read("doctors"), "doctors")
    audit = replace(Auditor.of(loaded, landing), silver=lake.silver).check_all(Run())
    results_by_table = {
        name: values
        for name, *values in collect_sorted_rows(
            audit, "table_name", *COUNT_COLUMNS, "pipeline_status"
        )
    }
    assert results_by_table["doctors"] == [2, 2, 2, 2, 0, 0, 1, "SUCCESS"]
    assert results_by_table["patients"] == [4, 4, 0, 0, 1, 0, 2, "FAILED"]


def test_corrupt_mart_fails_source_audit(spark, loaded, landing, lake):
    lake.gold.replace(loaded.gold.read(BILLING.mart), BILLING.mart)
    # Simulate a corrupt Parquet file.
    folders.write_text(
        spark,
        f"{lake.gold.path(BILLING.mart)}/part-damaged.parquet",
        "this is not Parquet",
    )
    audit = replace(Auditor.of(loaded, landing), gold=lake.gold).check(BILLING)
    assert (
        audit.silver_record_count,
        audit.valid_record_count,
        audit.pipeline_status,
    ) == (4, 0, "FAILED")


def test_refresh_resumes_without_reprocessing_tables_or_duplicating_rows(
    loaded, landing, lake
):
    for fail_after_table in (
        "bronze.doctors",
        "silver.appointments",
        "gold.gold_appointment_dashboard",
    ):
        with pytest.raises(SimulatedFailure):
            refresh(lake, landing, make_failure_callback(fail_after_table))
        assert not lake.monitoring.exists(AUDIT_TABLE)

    reopened_lake = Lakehouse.at(
        lake.spark, lake.root, prefix=f"again_{lake.silver.name}_"
    )
    written_tables = []
    audit = collect_sorted_rows(refresh(reopened_lake, landing, written_tables.append))
    assert written_tables == [
        "gold.gold_treatment_analysis",
        "gold.gold_hospital_revenue",
    ]
    for source in SOURCES:
        assert_results_equal(
            lake.silver.read(source.name), loaded.silver.read(source.name)
        )
        assert_results_equal(lake.gold.read(source.mart), loaded.gold.read(source.mart))

    replace(Progress.load(lake), finished=False).save(lake)
    assert collect_sorted_rows(refresh(lake, landing)) == audit
    assert lake.monitoring.read(AUDIT_TABLE).count() == 5


def test_resumed_refresh_cleanses_each_silver_table_once(spark, lake, odd_dir):
    lake = replace(lake, bronze=open_extract(spark, odd_dir))
    with patch(
        "wardlake.plans.silver.draft_cleansed", wraps=draft_cleansed
    ) as cleanse_spy:
        for fail_after_table in ("silver.appointments", "silver.billing"):
            with pytest.raises(SimulatedFailure):
                refresh(lake, on_stored=make_failure_callback(fail_after_table))
    assert [call.args[-1] for call in cleanse_spy.call_args_list] == list(SOURCES)
    for source in SOURCES:
        assert_results_equal(
            lake.silver.read(source.name),
            run_sql(get_sql_definition(f"silver_{source.name}"), odd_dir),
        )


def test_new_source_files_after_failure_trigger_full_reload(spark, lake, tmp_path):
    landing = LandingFolder(spark, write_source_files(tmp_path))
    with pytest.raises(SimulatedFailure):
        refresh(lake, landing, make_failure_callback("silver.patients"))
    previous_progress = Progress.load(lake)
    write_source_files(tmp_path, patients=RECORDS["patients"][2:])
    with pytest.raises(SimulatedFailure):
        refresh(lake, landing, make_failure_callback("silver.patients"))
    assert Progress.load(lake).run_id != previous_progress.run_id
    assert collect_sorted_rows(lake.silver.read("patients"), "patient_id") == [
        ("P2",),
        ("P3",),
    ]


def test_truncated_progress_file_is_treated_as_missing(spark, lake):
    folders.write_text(spark, f"{lake.root}/{PROGRESS_FILE}", '{"run_id": "a')
    assert Progress.load(lake) is None


def test_refresh_aborts_at_first_missing_source_file(spark, lake, tmp_path):
    for source in (PATIENTS, BILLING):
        (tmp_path / source.file_name).write_text("header\n" + RECORDS[source.name][0])
    with pytest.raises(LoadError, match="bronze table doctors"):
        refresh(lake, LandingFolder(spark, str(tmp_path)))
    assert [lake.bronze.exists(source.name) for source in SOURCES] == [
        True,
        False,
        False,
        False,
        False,
    ]
    assert not lake.monitoring.exists(AUDIT_TABLE)


def test_bronze_logs_profile_before_writing_and_rejects_type_change(
    spark, lake, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "wardlake")
    landing = LandingFolder(spark, write_source_files(tmp_path))
    for _ in range(2):
        assert list(load_bronze(landing, lake.bronze, [BILLING])) == [
            ("billing", 4, 0, 1)
        ]
    assert (
        "amount:double" in caplog.text
        and "'bill_id': 'B1'" in caplog.text
        and "'payment_status': 1" in caplog.text
    )
    write_source_files(tmp_path, billing=["B1,P1,A1,T1,2024-01-05,waived,Card,Paid"])
    with pytest.raises(LoadError, match=r"amount \(double -> string\)"):
        list(load_bronze(landing, lake.bronze, [BILLING]))
    assert lake.bronze.read("billing").count() == 4


def test_silver_cleanses_extra_columns_and_warns_on_rejected_rows(spark, lake, caplog):
    raw = make_dataframe(
        spark,
        "appointments",
        "appointment_id patient_id",
        ("A1", "P1"),
        ("A2", " "),
        ("A2", " "),
    )
    lake.bronze.replace(
        raw.selectExpr("*", "' 2024-5 ' AS review_date", "int(null) AS room"),
        "appointments",
    )
    assert cleanse_table(lake.bronze, lake.silver, APPOINTMENTS) == (
        "appointments",
        3,
        1,
        1,
        1,
        1,
    )
    assert collect_sorted_rows(
        lake.silver.read("appointments"), "review_date", "room"
    ) == [(date(2024, 5, 1), 0)]
    assert "rejected 1 rows without a patient_id" in caplog.text
    lake.bronze.replace(raw, "appointments")
    with pytest.raises(LoadError, match="silver table appointments.*review_date"):
        cleanse_table(lake.bronze, lake.silver, APPOINTMENTS)


def test_source_supports_explicit_date_columns(spark, lake):
    raw = make_dataframe(spark, "doctors", "doctor_id", ("D1",)).selectExpr(
        "*", "'ann' AS updated_by", "'2024-5' AS hired"
    )
    lake.bronze.replace(raw, "doctors")
    cleanse_table(lake.bronze, lake.silver, replace(DOCTORS, date_columns=("hired",)))
    assert collect_sorted_rows(lake.silver.read("doctors"), "updated_by", "hired") == [
        ("ann", date(2024, 5, 1))
    ]


def test_silver_and_gold_stop_at_first_failing_table(loaded, lake):
    for source in SOURCES:
        if source != DOCTORS:
            lake.bronze.replace(loaded.silver.read(source.name), source.name)
    with pytest.raises(LoadError, match="silver table doctors"):
        list(load_silver(lake.bronze, lake.silver))
    with pytest.raises(LoadError, match="gold table gold_doctor_performance"):
        list(load_gold(lake.bronze, lake.gold))
    assert [lake.silver.exists(source.name) for source in SOURCES] == [
        True,
        False,
        False,
        False,
        False,
    ]
    assert [lake.gold.exists(mart.name) for mart in MARTS] == [
        True,
        False,
        False,
        False,
        False,
    ]
