"""Test that deduplication finds every duplicate while shuffling only candidate rows."""

import pytest

from tests.faults import track_text_shuffles
from tests.support import WELL_FORMED_ROW_COUNT, assert_results_equal, run_sql
from wardlake.definitions import get_sql_definition
from wardlake.operators import repeats
from wardlake.operators.cleansing import (
    count_row_occurrences,
    count_mostly_unique_rows,
    drop_exact_duplicates,
)
from wardlake.plans.gold import gold_doctor_performance
from wardlake.plans.silver import silver_billing
from wardlake.sources.extract import Extract


def test_cleansing_shuffles_only_duplicate_candidates(spark, orderly_dir):
    with track_text_shuffles(spark) as shuffle_row_counts:
        silver_df = silver_billing(spark, orderly_dir)
    assert_results_equal(
        silver_df, run_sql(get_sql_definition("silver_billing"), orderly_dir)
    )
    assert 0 < sum(shuffle_row_counts) < WELL_FORMED_ROW_COUNT / 10


def test_saturated_filter_does_not_change_results(
    spark, odd_dir, as_if_large, monkeypatch
):
    monkeypatch.setattr(repeats, "_WORD_BITS", 0)
    bills = Extract(spark, odd_dir).raw("billing")
    assert_results_equal(
        count_mostly_unique_rows(bills, "copies"),
        count_row_occurrences(bills, "copies"),
    )


def test_duplicates_are_detected_by_equality_not_hash(spark, as_if_large):
    df = spark.sql(
        "SELECT a, b AS `b.c`, double(number) AS _suspect, text COLLATE UTF8_LCASE AS text FROM VALUES"
        " ('x', null, '1', 'a'), (null, 'x', '1', 'a'), (null, null, '0.0', 'a'), (null, null, '-0.0', 'a'),"
        " (null, null, 'NaN', 'b'), (null, null, 'NaN', 'B') AS given(a, b, number, text)"
    )
    assert drop_exact_duplicates(df).count() == 4
