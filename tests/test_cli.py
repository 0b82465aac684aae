"""Tests for the command-line interface."""

import json
import logging

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.delivery import write_source_files
from tests.support import assert_results_equal, run_sql
from wardlake.cli import PANELS, discover_extract_jobs, main
from wardlake.definitions import get_sql_definition
from wardlake.finance.changes import apply_changes
from wardlake.finance.coverage import CoverageHistory
from wardlake.finance.ledger import RevenueMart
from wardlake.plans.marts import hospital_revenue
from wardlake.plans.refresh import PROGRESS_FILE
from wardlake.sources.extract import open_extract


@pytest.fixture(autouse=True)
def restored_log_levels(spark, caplog):
    """Register loggers with caplog so pytest restores the levels that the CLI sets process-wide."""
    for logger_name in ("wardlake", "wardlake.samples"):
        caplog.set_level(logging.NOTSET, logger_name)


def test_refresh_audit_and_monitor(tmp_path, capsys, caplog):
    lake_args = ["--root", str(tmp_path / "lake"), "--prefix", "cli_"]
    landing_args = ["--landing", write_source_files(tmp_path / "landing")]
    assert main(["monitor", "kpis", *lake_args]) == 1
    assert main(["refresh", *lake_args, *landing_args]) == 0
    assert "Ada" not in caplog.text
    assert main(["audit", *lake_args, *landing_args]) == 0
    capsys.readouterr()
    assert main(["monitor", "runs", *lake_args]) == 0
    assert capsys.readouterr().out.count("FAILED") == 2
    refresh_run_id = json.loads((tmp_path / "lake" / PROGRESS_FILE).read_text())[
        "run_id"
    ]
    assert main(["monitor", "runs", *lake_args, "--run-id", refresh_run_id]) == 0
    assert capsys.readouterr().out.count("FAILED") == 1
    assert all(
        main(["monitor", panel, *lake_args]) == 0 for panel in [*PANELS, "marts"]
    )

    pq.write_table(pa.table({"patient_id": ["P1"]}), tmp_path / "erase.parquet")
    assert (
        main(["erase", *lake_args, "--patients", str(tmp_path / "erase.parquet")]) == 0
    )
    assert pq.read_table(tmp_path / "lake" / "bronze" / "patients").num_rows == 2
    assert main(["verify", *lake_args]) == 0


def test_failed_load_exits_with_status_1(tmp_path, caplog):
    lake_args = ["--root", str(tmp_path / "lake"), "--prefix", "cli_failed_"]
    assert main(["refresh", *lake_args, "--landing", str(tmp_path)]) == 1
    assert "bronze table patients" in caplog.text


def test_merges_are_idempotent_after_refresh_from_archive(spark, small_dir, tmp_path):
    lake_args = ["--root", str(tmp_path), "--prefix", "cli_merged_"]
    assert main(["refresh", *lake_args, "--archive", small_dir]) == 0
    for _ in range(2):
        assert (
            main(
                [
                    "merge-bills",
                    *lake_args,
                    "--changes",
                    f"{small_dir}/billing_changes.parquet",
                ]
            )
            == 0
        )
        assert (
            main(
                [
                    "merge-coverage",
                    *lake_args,
                    "--changes",
                    f"{small_dir}/coverage_changes.parquet",
                ]
            )
            == 0
        )

    billing_df = open_extract(spark, str(tmp_path)).silver.rows("billing")
    merged_df = apply_changes(
        billing_df, open_extract(spark, small_dir).raw("billing_changes")
    )
    assert_results_equal(
        RevenueMart.open(f"{tmp_path}/merged", billing_df).read(),
        hospital_revenue(merged_df),
    )
    history = CoverageHistory(spark, f"{tmp_path}/merged/coverage")
    assert_results_equal(
        history.periods(), run_sql(get_sql_definition("coverage_periods"), small_dir)
    )


def test_run_writes_job_output(small_dir, tmp_path):
    assert (
        main(
            [
                "run",
                "monitor_run_history",
                "--data",
                small_dir,
                "--output",
                str(tmp_path / "runs"),
            ]
        )
        == 0
    )
    assert pq.read_table(tmp_path / "runs").num_rows == 7


def test_saved_model_is_reused_without_retraining(small_dir, tmp_path):
    run_args = ["--data", small_dir, "--keep", str(tmp_path / "kept")]
    assert main(["run", "no_show_model", *run_args]) == 0
    assert (
        main(
            [
                "run",
                "scheduled_no_show_risk",
                *run_args,
                "--as-of",
                "2024-11-01",
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    assert len(list((tmp_path / "kept" / "models" / "no_show").iterdir())) == 1
    assert (
        str(min(pq.read_table(tmp_path / "out")["appointment_date"].to_pylist()))
        >= "2024-11-01"
    )


def test_stream_processes_available_data_and_exits(spark, odd_dir, tmp_path):
    (tmp_path / "audit_log").mkdir()
    pq.write_table(
        pq.read_table(f"{odd_dir}/audit_log.parquet"),
        tmp_path / "audit_log" / "1.parquet",
    )
    assert (
        main(
            [
                "stream",
                "run-health",
                "--root",
                str(tmp_path / "lake"),
                "--inbox",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert (
        spark.read.parquet(
            str(tmp_path / "lake" / "streams" / "run-health" / "alerts")
        ).count()
        > 0
    )


def test_lists_all_jobs_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert {line.split()[0] for line in lines} == set(discover_extract_jobs())
    assert all(line.endswith(".") for line in lines)
