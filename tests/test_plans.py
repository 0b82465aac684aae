"""Test physical plan structure and the row order of jobs that guarantee sorted output."""

import re

import pytest

from tests.support import (
    LARGE_INPUT_SETTINGS,
    assert_results_equal,
    get_physical_plan,
    run_sql,
)
from wardlake.care import journeys, scheduling
from wardlake.definitions import get_sql_definition
from wardlake.finance import changes, revenue, reviews
from wardlake.monitoring import dashboard, incidents, runs, totals
from wardlake.operators.profiling import profile_table
from wardlake.plans import drilldowns
from wardlake.plans.gold import MARTS
from wardlake.quality import profiles, relationships
from wardlake.session import temporary_settings
from wardlake.sources.extract import Extract

UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|EvalPython|InPandas|Window .*\n.*Sort .*\n.*SinglePartition"
)


@pytest.mark.parametrize("mart", MARTS, ids=lambda mart: mart.name)
def test_mart_plans_avoid_expand_and_unscalable_operators(spark, small_dir, mart):
    plan = get_physical_plan(mart.build(Extract(spark, small_dir).silver))
    assert not UNSCALABLE_PLAN_PATTERN.search(plan) and "Expand" not in plan


@pytest.mark.parametrize(
    "job",
    [
        runs.audit_history,
        incidents.audit_failure_streaks,
        revenue.patient_spend_deciles,
        revenue.revenue_by_insurer_asof,
        reviews.treatment_cost_outliers,
        changes.billing_snapshot_diff,
        scheduling.doctor_double_booking,
        journeys.patient_return_visits,
    ],
)
def test_job_plans_avoid_cross_joins_and_single_partition_windows(
    spark, small_dir, job
):
    assert not UNSCALABLE_PLAN_PATTERN.search(get_physical_plan(job(spark, small_dir)))


def test_deduplication_shares_downstream_shuffle_unless_key_is_skewed(spark, odd_dir):
    def sum_by_treatment():
        bills = Extract(spark, odd_dir).silver.rows(
            "billing", cluster_by="treatment_id"
        )
        return bills.groupBy("treatment_id").sum("amount")

    uniform_df = sum_by_treatment()
    with temporary_settings(spark, LARGE_INPUT_SETTINGS):
        skewed_df = sum_by_treatment()
    assert [
        get_physical_plan(df).count("Exchange") for df in (uniform_df, skewed_df)
    ] == [1, 2]
    assert_results_equal(uniform_df, skewed_df)


def test_profiling_scans_each_table_once(spark, small_dir):
    assert (
        get_physical_plan(
            profile_table(Extract(spark, small_dir).raw("appointments"), ["patient_id"])
        ).count("FileScan")
        == 1
    )
    plan = get_physical_plan(profiles.column_profile(spark, small_dir))
    assert plan.count("FileScan") == 5 and "hashpartitioning" not in plan


def test_referential_integrity_uses_one_shuffle_and_no_join(spark, small_dir):
    plan = get_physical_plan(relationships.referential_integrity(spark, small_dir))
    assert (
        plan.count("FileScan"),
        plan.count("hashpartitioning"),
        plan.count("Join"),
    ) == (5, 1, 0)


def test_duplicate_insensitive_reports_prune_columns_and_push_down_filters(
    spark, small_dir
):
    plan = get_physical_plan(journeys.patient_cohort_retention(spark, small_dir))
    assert (
        "ReadSchema: struct<patient_id:string,appointment_date:date,status:string>"
        in plan
    )
    assert "IsNotNull(appointment_date)" in plan


def test_latest_run_lookup_avoids_global_sort(spark, small_dir):
    plan = get_physical_plan(dashboard.monitor_kpis(spark, small_dir))
    assert "TakeOrderedAndProject(limit=1" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "job, expected, column",
    [
        (runs.monitor_run_history, "recent_runs", "run_id"),
        (runs.monitor_dq_trend, "quality_trend", "run_id"),
        (runs.audit_history, "numbered_history", "position"),
        (runs.audit_run_rows, "last_failed_run_rows", "table_name"),
        (dashboard.monitor_datasets, "latest_datasets", "dataset"),
        (totals.loads_worst_first, "loads_worst_first", "run_id"),
        (drilldowns.largest_bills, "largest_bills", "bill_id"),
    ],
)
def test_row_order(spark, odd_dir, job, expected, column):
    actual_table = job(spark, odd_dir).toArrow()
    expected_table = run_sql(get_sql_definition(expected), odd_dir)
    assert actual_table[column].to_pylist() == expected_table[column].to_pylist()
