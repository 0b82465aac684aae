"""Test that the revenue rollup retains bill IDs only for duplicate candidates."""

from tests.faults import track_text_shuffles
from tests.support import WELL_FORMED_ROW_COUNT, assert_results_equal, run_sql
from wardlake.definitions import get_sql_definition
from wardlake.finance.revenue import revenue_rollup


def test_rollup_preaggregates_unique_bills_before_shuffle(spark, orderly_dir):
    with track_text_shuffles(spark) as shuffle_row_counts:
        totals = revenue_rollup(spark, orderly_dir)
        totals.collect()
    assert_results_equal(
        totals, run_sql(get_sql_definition("revenue_by_period"), orderly_dir)
    )
    assert 0 < sum(shuffle_row_counts) < WELL_FORMED_ROW_COUNT / 10
