"""Test that stale rows are counted exactly without a full-table shuffle."""

from tests.faults import track_text_shuffles
from tests.support import WELL_FORMED_ROW_COUNT, make_dataframe, collect_sorted_rows
from wardlake.plans.silver import cleanse_table
from wardlake.quality import staleness
from wardlake.schemas import BILLING
from wardlake.sources.extract import Extract


def test_detects_changed_bill_without_full_shuffle(
    spark, lake, orderly_dir, monkeypatch
):
    monkeypatch.setattr(staleness, "MARTS", ())
    extract = Extract(spark, orderly_dir)
    cleanse_table(extract, lake.silver, BILLING)
    lake.bronze.replace(
        extract.raw("billing").replace("T99", "t99", "treatment_id"), "billing"
    )
    with track_text_shuffles(spark) as shuffle_row_counts:
        report = staleness.check_layers(spark, lake.bronze, lake.silver, lake.gold)
    assert (
        "silver",
        "billing",
        WELL_FORMED_ROW_COUNT + 5,
        WELL_FORMED_ROW_COUNT + 5,
        1,
        1,
        "stale",
    ) in collect_sorted_rows(report)
    assert sum(shuffle_row_counts) < WELL_FORMED_ROW_COUNT / 10


def test_digests_distinguish_null_positions_column_boundaries_and_duplicate_counts(
    spark,
):
    columns = "bill_id patient_id"
    stored = make_dataframe(
        spark,
        "billing",
        columns,
        ("a", None),
        ("ab", "c"),
        *[("x", "y")] * 3,
        (None, None)
    )
    expected = make_dataframe(
        spark, "billing", columns, (None, "a"), ("a", "bc"), ("x", "y"), (None, None)
    )
    assert staleness.compare_digests(stored, expected) == (6, 4, 2, 4)
    assert staleness.compare_digests(
        stored, stored.select(*reversed(stored.columns))
    ) == (6, 6, 0, 0)
