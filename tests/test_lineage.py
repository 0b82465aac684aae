"""Tests that the lineage job limits how often each record is shuffled."""

from tests.faults import track_text_shuffles
from tests.support import WELL_FORMED_ROW_COUNT, assert_results_equal, run_sql
from wardlake.definitions import get_sql_definition
from wardlake.plans.lineage import mart_lineage


def test_resolved_records_are_not_reshuffled(spark, orderly_dir):
    with track_text_shuffles(spark) as shuffle_row_counts:
        lineage_df = mart_lineage(spark, orderly_dir)
    assert_results_equal(
        lineage_df, run_sql(get_sql_definition("record_lineage"), orderly_dir)
    )
    assert sum(shuffle_row_counts) < 19 * WELL_FORMED_ROW_COUNT
