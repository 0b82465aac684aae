"""Test that the audit counts duplicates without shuffling entire tables."""

from tests.faults import track_table_scans, track_text_shuffles
from tests.support import WELL_FORMED_ROW_COUNT
from wardlake.operators.frames import create_small_df
from wardlake.operators.profiling import profile_table
from wardlake.plans.audit import Auditor
from wardlake.plans.silver import build_scratch_silver
from wardlake.schemas import BILLING, SUCCESS
from wardlake.sources.extract import Extract


def test_audit_shuffles_only_duplicate_candidates(spark, orderly_dir):
    extract = Extract(spark, orderly_dir)
    row_count = WELL_FORMED_ROW_COUNT + 15
    lake = build_scratch_silver(extract, [BILLING])
    with track_text_shuffles(spark) as shuffled_row_counts:
        audit = Auditor(None, extract, lake.silver, lake.gold).check(BILLING)
    assert (
        audit.bronze_record_count,
        audit.duplicate_record_count,
        audit.null_record_count,
    ) == (row_count, 10, 2 * row_count)
    assert (
        audit.pipeline_status == SUCCESS
        and 0 < sum(shuffled_row_counts) < WELL_FORMED_ROW_COUNT / 10
    )


def test_profiles_large_table_in_two_scans(spark, orderly_dir):
    extract = Extract(spark, orderly_dir)
    with track_table_scans(spark, extract.path("billing")) as scans:
        (profile,) = profile_table(extract.raw("billing")).collect()
    assert (profile.row_count, profile.duplicate_count, sum(scans)) == (
        WELL_FORMED_ROW_COUNT + 15,
        10,
        2,
    )


def test_counts_quality_issues_in_unique_and_duplicate_rows(spark, as_if_large):
    unique_rows = [
        ("a", 1),
        ("b", 1),
        ("c", None),
        ("d", None),
        (None, 2),
        (None, 3),
        ("", 4),
    ]
    duplicate_rows = [(None, None)] * 3 + [(" ", 5)] * 2 + [("a", 2)] * 2
    df = create_small_df(
        spark, unique_rows + duplicate_rows, "`a.b` string, defects int"
    )
    assert tuple(profile_table(df, ["a.b"]).first()) == (
        14,
        4,
        10,
        8,
        {"a.b": 5, "defects": 5},
    )
    assert tuple(profile_table(df.limit(0), ["a.b"]).first()) == (
        0,
        0,
        0,
        0,
        {"a.b": 0, "defects": 0},
    )
