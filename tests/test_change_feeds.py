"""Test merging change feeds into stored tables, including late-arriving, replayed and interrupted batches."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_results_equal,
    list_parquet_files,
    make_dataframe,
    collect_sorted_rows,
    run_sql,
)
from wardlake.definitions import get_sql_definition
from wardlake.finance.coverage import CoverageHistory
from wardlake.finance.export import export_facts
from wardlake.finance.ledger import BillingLedger, RevenueMart
from wardlake.operators.cleansing import cleanse
from wardlake.plans.marts import hospital_revenue
from wardlake.sources.extract import Extract
from wardlake.sources.partitioned import PartitionedTable


def changes(spark, *rows):
    return make_dataframe(
        spark,
        "billing_changes",
        "change_id changed_at change_type bill_id bill_date amount",
        *rows,
    )


def collect_bill_amounts(ledger):
    return collect_sorted_rows(ledger.bills(), "bill_id", "amount")


@pytest.fixture
def ledger(spark, tmp_path):
    duplicate_id_bills = [("B2", "2024-02-10", 2), ("B2", "2024-02-11", 2)]
    bills = [
        ("B1", "2024-01-10", 1),
        *duplicate_id_bills,
        ("B3", None, 3),
        ("B4", "2024-04-10", 4),
    ]
    ledger = BillingLedger(spark, str(tmp_path / "ledger"))
    ledger.load(
        cleanse(make_dataframe(spark, "billing", "bill_id bill_date amount", *bills))
    )
    return ledger


def test_stale_changes_do_not_overwrite_updates_or_undo_deletes(
    spark, ledger, tmp_path
):
    batch_df = changes(
        spark,
        (1, "2025-01-05", "delete", "B1", None, None),
        (2, "2025-01-05", "update", " B2", "2024-02-10", 20),
        (3, "2025-01-05", "update", "B9", "2024-09-10", 90),
        (4, "2025-01-05", "delete", "B8", None, None),
        (5, "2025-01-05", "update", "  ", None, 7),
    )
    assert ledger.merge(batch_df) == 1
    assert collect_bill_amounts(ledger) == [
        ("B2", 20),
        ("B3", 3),
        ("B4", 4),
        ("B9", 90),
    ]

    files_before = list_parquet_files(tmp_path)
    ledger.merge(batch_df)
    ledger.merge(
        changes(
            spark,
            *[
                (10 + n, "2025-01-04", "insert", f"B{n}", "2024-01-10", 5)
                for n in (1, 2, 8)
            ],
        )
    )
    assert list_parquet_files(tmp_path) == files_before

    ledger.merge(changes(spark, (6, "2025-01-05", "insert", "B1", "2024-01-10", 10)))
    assert collect_bill_amounts(ledger)[0] == ("B1", 10)


def test_merge_rewrites_no_files_below_compaction_threshold(spark, ledger, tmp_path):
    files_before, ledger.fold_share = list_parquet_files(tmp_path), 0.3
    ledger.merge(changes(spark, (1, "2025-01-05", "update", "B1", "2024-04-20", 10)))
    assert files_before < list_parquet_files(tmp_path) and collect_bill_amounts(ledger)[
        0
    ] == ("B1", 10)

    ledger.merge(changes(spark, (2, "2025-01-06", "delete", "B4", None, None)))
    assert {
        path.parent.name for path in files_before - list_parquet_files(tmp_path)
    } == {"bill_month=2024-01", "bill_month=2024-04"}
    assert collect_sorted_rows(ledger.table.read(), "bill_id", "amount") == [
        ("B1", 10),
        ("B2", 2),
        ("B2", 2),
        ("B3", 3),
    ]


@pytest.mark.parametrize("month_done", ["2024-01", "2024-04"])
def test_compaction_recovers_from_interrupted_cross_partition_update(
    spark, ledger, month_done, monkeypatch
):
    def fail_after_one_partition(table, df, _):
        replace_partitions(
            table, df.filter(F.col("bill_month") == month_done), [month_done]
        )
        raise InterruptedError

    replace_partitions, ledger.fold_share = PartitionedTable.replace_partitions, 1
    ledger.merge(changes(spark, (1, "2025-01-05", "update", "B1", "2024-04-20", 10)))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "replace_partitions", fail_after_one_partition)
        ledger.fold()
    expected = [("B1", 10), ("B2", 2), ("B2", 2), ("B3", 3), ("B4", 4)]
    assert collect_bill_amounts(ledger) == expected
    ledger.fold()
    assert collect_sorted_rows(ledger.table.read(), "bill_id", "amount") == expected


def test_mart_refresh_rewrites_only_affected_partitions(spark, ledger, tmp_path):
    mart = RevenueMart(ledger, str(tmp_path / "mart"))
    mart.rebuild()
    february_files = list_parquet_files(tmp_path / "mart" / "bill_month=2024-02")
    batch_df = changes(
        spark,
        (1, "2025-01-05", "update", "B1", "2024-04-10", 10),
        (2, "2025-01-05", "delete", "B3", None, None),
    )
    assert mart.refresh(batch_df) == ["2024-01", "2024-04", "undated"]
    assert (
        list_parquet_files(tmp_path / "mart" / "bill_month=2024-02") == february_files
    )
    assert collect_sorted_rows(
        mart.read(), "bill_date", "total_bills", "total_billed_amount"
    )[-1] == (date(2024, 4, 10), 2, 14)
    assert_results_equal(mart.read(), hospital_revenue(ledger.bills()))

    files_before = list_parquet_files(tmp_path)
    assert mart.refresh(batch_df) == []
    assert list_parquet_files(tmp_path) == files_before


def test_late_coverage_changes_split_and_merge_periods(spark, tmp_path):
    history = CoverageHistory(spark, str(tmp_path / "coverage"))

    def merge_and_collect_periods(*rows):
        history.merge(
            make_dataframe(
                spark,
                "coverage_changes",
                "change_id changed_at patient_id insurance_provider",
                *rows,
            )
        )
        return collect_sorted_rows(
            history.periods(), "version", "insurance_provider", "valid_from", "valid_to"
        )

    january, march, june = (datetime(2024, month, 1) for month in (1, 3, 6))
    single_period = [(1, "Acme", january, None)]
    split_periods = [
        (1, "Acme", january, march),
        (2, "Beta", march, june),
        (3, "Acme", june, None),
    ]
    assert (
        merge_and_collect_periods((1, january, "P1", "Acme"), (2, june, "P1 ", " Acme"))
        == single_period
    )
    assert merge_and_collect_periods((3, march, "P1", "Beta")) == split_periods
    assert merge_and_collect_periods((3, march, "P1", "Beta")) == split_periods
    assert merge_and_collect_periods((4, march, "P1", "Acme")) == single_period
    assert (
        merge_and_collect_periods((3, march, "P1", "Beta"), (5, march, None, "Beta"))
        == single_period
    )


def test_coverage_merge_writes_only_affected_patients_and_is_idempotent(
    spark, tmp_path
):
    def merge_and_list_files(change, patient_ids):
        columns = "change_id changed_at insurance_provider patient_id"
        history = CoverageHistory(spark, str(tmp_path))
        history.merge(
            make_dataframe(
                spark,
                "coverage_changes",
                columns,
                *((*change, patient_id) for patient_id in patient_ids),
            )
        )
        return list_parquet_files(tmp_path)

    files_before = merge_and_list_files(
        (1, "2024-01-01", "Acme"), [f"P{i}" for i in range(12)]
    )
    files_after, files_after_replay = (
        merge_and_list_files((2, "2024-02-01", "Beta"), ["P1"]) for _ in range(2)
    )
    assert files_before < files_after == files_after_replay
    assert (
        spark.read.parquet(
            *(str(tmp_path / path) for path in files_after - files_before)
        ).count()
        == 2
    )
    assert CoverageHistory(spark, str(tmp_path)).periods().count() == 13


def test_results_do_not_depend_on_batching(spark, odd_dir, tmp_path):
    extract = Extract(spark, odd_dir)
    ledger = BillingLedger(spark, str(tmp_path / "ledger"))
    history = CoverageHistory(spark, str(tmp_path / "coverage"))
    ledger.load(extract.silver.rows("billing"))
    for batch_id in (2, 0, 1):
        ledger.merge(
            extract.raw("billing_changes").filter(F.col("change_id") % 3 == batch_id)
        )
        history.merge(
            extract.raw("coverage_changes").filter(F.col("change_id") % 3 == batch_id)
        )
    assert_results_equal(
        ledger.bills(), run_sql(get_sql_definition("changed_billing"), odd_dir)
    )
    assert_results_equal(
        history.periods(), run_sql(get_sql_definition("coverage_periods"), odd_dir)
    )


def test_rerun_overwrites_entire_export(spark, odd_dir, empty_dir, tmp_path):
    export_facts(Extract(spark, odd_dir).silver, str(tmp_path))
    assert {"bill_year=2024", "bill_year=undated"} <= {
        path.parts[0] for path in list_parquet_files(tmp_path)
    }
    assert export_facts(Extract(spark, empty_dir).silver, str(tmp_path)).count() == 0
