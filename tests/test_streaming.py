"""Tests for streaming jobs across restarts and for their upsert sink."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    make_arrow_table,
    assert_results_equal,
    records,
    collect_sorted_rows,
    run_sql,
)
from wardlake.definitions import get_sql_definition
from wardlake.folders import SUCCESS_MARKER_OPTIONS
from wardlake.operators.frames import create_small_df
from wardlake.schemas import APPOINTMENTS, INT, SOURCES, TEXT, schema_of
from wardlake.session import temporary_settings
from wardlake.sources.extract import Extract
from wardlake.sources.upserts import UpsertTable
from wardlake.streaming import billing, layers, run_health
from wardlake.streaming.job import StreamJob, read_stream, replay, thin_copies


class StreamHarness:
    """Writes files to source folders and restarts a streaming job from its checkpoint to process them."""

    def __init__(self, spark, folder: Path, start, *tables):
        self.spark = spark
        self.folder = folder
        self.start = start
        self.tables = tables
        for table in tables:
            (folder / table).mkdir()

    def receive(self, table, rows):
        pq.write_table(
            rows,
            self.folder
            / table
            / f"{len(list((self.folder / table).iterdir()))}.parquet",
        )

    def receive_half(self, data_dir, offset):
        for table in self.tables:
            rows = pq.read_table(f"{data_dir}/{table}.parquet")
            self.receive(table, rows.take(list(range(offset, rows.num_rows, 2))))

    def catch_up(self):
        job = StreamJob(self.spark, str(self.folder / "job"), state_partitions=2)
        self.start(
            job,
            *(
                read_stream(self.spark, str(self.folder / table), table)
                for table in self.tables
            ),
        )
        job.wait()
        return job

    def run_in_two_starts(self, data_dir):
        for offset in (0, 1):
            self.receive_half(data_dir, offset)
            job = self.catch_up()
        return job


def test_appointments_are_deduplicated_across_restarts(spark, odd_dir, tmp_path):
    job = StreamHarness(
        spark, tmp_path, layers.cleanse_appointments, "appointments"
    ).run_in_two_starts(odd_dir)
    assert_results_equal(
        job.read(layers.SILVER_APPOINTMENTS),
        run_sql(get_sql_definition("silver_appointments"), odd_dir),
    )
    missing_key_sql = "SELECT DISTINCT * FROM appointments WHERE coalesce(trim(patient_id, ' '), '') = ''"
    assert_results_equal(
        job.read(layers.REJECTED_APPOINTMENTS), run_sql(missing_key_sql, odd_dir)
    )


def test_dashboard_resumes_after_restart(spark, odd_dir, tmp_path):
    doctors = Extract(spark, odd_dir).silver.rows("doctors")
    harness = StreamHarness(
        spark,
        tmp_path,
        lambda job, stream: layers.maintain_dashboard(job, stream, doctors),
        "appointments",
    )
    job = harness.run_in_two_starts(odd_dir)
    assert_results_equal(
        job.read(APPOINTMENTS.mart),
        run_sql(get_sql_definition("appointment_dashboard"), odd_dir),
    )


def test_bronze_ingests_each_record_exactly_once_with_lineage(spark, odd_dir, tmp_path):
    job = StreamHarness(
        spark, tmp_path, layers.ingest_lines, "landing_lines"
    ).run_in_two_starts(odd_dir)
    for source in SOURCES:
        lineage_sql = f"""
            SELECT file_id, line_no, delivered_at FROM landing_lines
            WHERE source_file = '{source.file_name}' AND line_no > 1 AND trim(line_text, ' ') <> ''
        """
        assert_results_equal(
            job.read(layers.get_bronze_table_name(source)).drop(*source.schema.names),
            run_sql(lineage_sql, odd_dir),
        )


def test_emits_one_alert_per_failed_run(spark, odd_dir, tmp_path):
    job = StreamHarness(
        spark, tmp_path, run_health.follow_audit, "audit_log"
    ).run_in_two_starts(odd_dir)
    runs = job.read(run_health.RUN_HEALTH)
    assert_results_equal(runs, run_sql(get_sql_definition("run_health"), odd_dir))
    assert collect_sorted_rows(
        job.read(run_health.ALERTS), "run_id"
    ) == collect_sorted_rows(runs.filter("status = 'FAILED'"), "run_id")


def test_late_arriving_bill_updates_overdue_visits(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, billing.watch_billing_delays, "appointments", "billing"
    )

    def ingest_and_get_overdue(table, columns, *rows):
        harness.receive(table, make_arrow_table(table, records(columns, *rows)))
        return collect_sorted_rows(
            billing.get_overdue_visits(harness.catch_up()),
            "appointment_id",
            "first_bill_date",
            "delay_days",
        )

    bill_columns = "appointment_id bill_date"
    visit_columns = "appointment_id appointment_date status"
    assert (
        ingest_and_get_overdue(
            "billing", bill_columns, ("A2", "2024-03-02"), ("A1", "2024-02-29")
        )
        == []
    )
    visits = [("A1", "2024-03-01", "Completed"), ("A2", "2024-03-01", "Completed")]
    assert ingest_and_get_overdue("appointments", visit_columns, *visits) == [
        ("A1", None, None)
    ]
    assert ingest_and_get_overdue("billing", bill_columns, (" A1", "2024-03-16")) == [
        ("A1", date(2024, 3, 16), 15)
    ]
    assert ingest_and_get_overdue("billing", bill_columns, ("A1", "2024-03-15")) == []


def test_upsert_table_handles_snapshots_retries_and_uncommitted_batches(
    spark, tmp_path
):
    table = UpsertTable(
        spark, str(tmp_path), schema_of(key=TEXT, value=INT), ["key"], snapshot_every=3
    )
    assert collect_sorted_rows(table.read()) == []
    expected = {}
    for batch_id, key in enumerate(["a", None, "a", "b", None]):
        for _ in range(2):
            table.upsert(
                create_small_df(spark, [(key, -batch_id)], table.schema), batch_id
            )
        expected[key] = -batch_id
        assert dict(
            collect_sorted_rows(table.read())
        ) == expected and table.read().count() == len(expected)
    assert {Path(path).parent.name for path in table.read().inputFiles()} == {
        "batch=3",
        "batch=4",
    }

    uncommitted_dir = tmp_path / "kind=changes" / "batch=5"
    uncommitted_dir.mkdir()
    pq.write_table(
        create_small_df(spark, [("a", 99)], table.schema).toArrow(),
        uncommitted_dir / "part-0.parquet",
    )
    assert dict(collect_sorted_rows(table.read())) == expected


def test_superseded_batches_are_deleted(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), schema_of(key=INT, value=INT), ["key"], snapshot_every=2
    )
    for batch_id in range(5):
        table.upsert(
            create_small_df(spark, [(batch_id, 1)], table.schema), table.next_batch_id()
        )
    assert sorted(path.name for path in tmp_path.glob("*/*")) == [
        "batch=2",
        "batch=3",
        "batch=4",
    ]
    assert table.read().count() == 5


def test_batches_are_visible_when_cluster_disables_success_markers(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), schema_of(key=TEXT, value=INT), ["key"])
    with temporary_settings(spark, dict.fromkeys(SUCCESS_MARKER_OPTIONS, "false")):
        table.upsert(create_small_df(spark, [("a", 1)], table.schema), 0)
    assert collect_sorted_rows(table.read()) == [("a", 1)]


def test_thin_copies_reduces_duplicates_and_preserves_distinct_rows(spark, odd_dir):
    bills = Extract(spark, odd_dir).raw("billing")
    duplicates = (
        bills.limit(1)
        .select("*", F.explode(F.sequence(F.lit(1), F.lit(50_000))))
        .select(*bills.columns)
    )
    reduced_df = thin_copies(bills.union(duplicates))
    assert reduced_df.count() < bills.count()
    assert_results_equal(reduced_df.distinct(), bills.distinct())


@pytest.mark.parametrize("files", [1, 7])
def test_replay_delivers_all_rows_across_micro_batches(
    spark, small_dir, tmp_path, files
):
    source_df = Extract(spark, small_dir).raw("billing")
    source_df.repartition(files).write.parquet(str(tmp_path / "billing.parquet"))
    job = StreamJob(spark, str(tmp_path / "job"))
    job.append(replay(Extract(spark, str(tmp_path)), "billing"), "copy")
    job.wait()
    assert_results_equal(job.read("copy"), source_df)
    assert (
        len(list((tmp_path / "job" / "checkpoints" / "copy" / "commits").glob("[0-9]")))
        == 3
    )
