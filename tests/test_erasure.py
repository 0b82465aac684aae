"""Tests that patient erasure avoids shuffling unaffected rows."""

import pytest

from tests.faults import track_table_scans, track_text_shuffles
from tests.support import (
    LARGE_INPUT_SETTINGS,
    WELL_FORMED_ROW_COUNT,
    assert_results_equal,
    make_dataframe,
)
from wardlake.operators.frames import create_small_df
from wardlake.privacy.erasure import _split_erased_rows, _count_table_rows, _verify
from wardlake.schemas import BILLING, SOURCES
from wardlake.session import temporary_settings
from wardlake.sources.extract import Extract
from wardlake.sources.tables import Lakehouse, VerificationError


@pytest.fixture(scope="module")
def layers(spark, orderly_dir):
    """Build a lakehouse with well-formed bronze, empty marts and only a few synthetic patients and doctors in silver."""
    lake = Lakehouse.scratch(spark)
    extract = Extract(spark, orderly_dir)
    silver_ids = {
        "patients": [(" Q1",), (" Q1",), ("Unknown",), ("",), (None,)],
        "doctors": [("Q2",)],
    }
    for source in SOURCES:
        lake.bronze.replace(extract.raw(source.name), source.name)
        lake.silver.replace(
            make_dataframe(
                spark, source.name, source.key, *silver_ids.get(source.name, [])
            ),
            source.name,
        )
        lake.gold.replace(make_dataframe(spark, source.name), source.mart)
    return lake


def test_shuffles_only_candidate_bills(spark, orderly_dir):
    billing_df = Extract(spark, orderly_dir).raw("billing")
    erasure_predicate = "patient_id = 'P3' OR treatment_id = 'T4'"
    ids = {"patient_id": "p3", "treatment_id": "t4"}
    erased_ids_by_key = {
        key: create_small_df(spark, [(value,)], "id string")
        for key, value in ids.items()
    }
    with track_text_shuffles(spark) as shuffle_row_counts:
        erased_df, retained_df = _split_erased_rows(
            billing_df, BILLING, erased_ids_by_key
        )
        retained_df.collect()
    assert_results_equal(erased_df, billing_df.filter(erasure_predicate))
    assert_results_equal(retained_df, billing_df.filter(f"NOT ({erasure_predicate})"))
    assert 0 < sum(shuffle_row_counts) < WELL_FORMED_ROW_COUNT / 5


def test_verify_counts_rows_in_single_scan_without_full_shuffle(spark, layers):
    erased_ids_df = create_small_df(spark, [("q2",)], "id string")
    with track_table_scans(spark, "bronze/billing") as scans, track_text_shuffles(
        spark
    ) as shuffle_row_counts:
        table_row_counts = _verify(layers, erased_ids_df)
    assert sum(scans) == 1 and sum(shuffle_row_counts) < WELL_FORMED_ROW_COUNT / 10
    assert table_row_counts["bronze", "billing"] == WELL_FORMED_ROW_COUNT + 15


@pytest.mark.parametrize("settings", [{}, LARGE_INPUT_SETTINGS], ids=["small", "large"])
def test_verify_counts_placeholder_rows_and_detects_unnormalized_erased_ids(
    spark, layers, settings
):
    with temporary_settings(spark, settings):
        assert _verify(
            layers, create_small_df(spark, [("unknown",), ("q2",)], "id string")
        ) == _count_table_rows(layers)
        assert (
            _verify(layers, create_small_df(spark, [], "id string"))[
                "silver", "patients"
            ]
            == 5
        )
        with pytest.raises(
            VerificationError,
            match=r"named in bronze.appointments, bronze.billing, silver.patients$",
        ):
            _verify(layers, create_small_df(spark, [("q1",), ("p19",)], "id string"))
