"""Tests for cleansing and profiling operators on arbitrary schemas."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import collect_sorted_rows
from wardlake.operators.cleansing import (
    cleanse,
    conform_types,
    convert_dates,
    fill_nulls,
)
from wardlake.operators.frames import create_small_df, zero_fill
from wardlake.operators.profiling import frequent_values, profile_columns, profile_table
from wardlake.schemas import BILLING


@pytest.mark.parametrize("cluster_by", [None, "id"])
def test_cleanse_deduplicates_before_trimming(spark, cluster_by):
    raw_df = create_small_df(
        spark, [("a",), ("a",), (" a",), (None,), (None,), ("  ",)], "id string"
    )
    assert collect_sorted_rows(cleanse(raw_df, cluster_by=cluster_by)) == [
        ("",),
        ("Unknown",),
        ("a",),
        ("a",),
    ]
    assert collect_sorted_rows(
        cleanse(raw_df, required_keys=["id"], cluster_by=cluster_by)
    ) == [("a",), ("a",)]


def test_fill_nulls_preserves_types_and_nan_but_zero_fill_replaces_nan(spark):
    schema = "small short, money decimal(4,2), ratio double, flag boolean"
    raw_df = create_small_df(spark, [(None, None, math.nan, None)], schema)
    filled_df = fill_nulls(raw_df)
    assert filled_df.dtypes == raw_df.dtypes
    small, money, ratio, flag = filled_df.first()
    assert (small, money, flag) == (0, 0, None) and math.isnan(ratio)
    assert tuple(zero_fill(raw_df, ["money", "ratio"]).first()) == (None, 0, 0, None)


def test_date_columns_are_detected_by_name_unless_specified(spark):
    row = ("2024-1-2", "ann", datetime(2024, 1, 2, 3), datetime(2024, 1, 2, 3))
    raw_df = create_small_df(
        spark,
        [row],
        "Due_DATE string, updated_by string, end_date timestamp_ntz, at timestamp_ntz",
    )
    assert tuple(convert_dates(raw_df).first()) == (
        date(2024, 1, 2),
        None,
        date(2024, 1, 2),
        row[3],
    )
    assert tuple(convert_dates(raw_df, ["Due_DATE"]).first()) == (
        date(2024, 1, 2),
        *row[1:],
    )


def test_conform_types_casts_to_declared_schema(spark):
    rows = [(7, "2024-01-02", "1.50", "x"), (8, "TBD", "waived", "y")]
    raw_df = create_small_df(
        spark, rows, "bill_id int, bill_date string, amount string, extra string"
    )
    assert collect_sorted_rows(conform_types(raw_df, BILLING.schema)) == [
        ("7", date(2024, 1, 2), Decimal("1.50"), "x"),
        ("8", None, None, "y"),
    ]


def test_handles_special_column_names(spark):
    column_names = ["a.b", "count", "copies", "due date", "tick`ed"]
    row = (" x", None, 1, "2024", "")
    raw_df = create_small_df(
        spark, [row, row], "a string, b int, c int, d string, e string"
    ).toDF(*column_names)
    cleansed_df = cleanse(raw_df, required_keys=["a.b"])
    assert cleansed_df.columns == column_names
    assert collect_sorted_rows(cleansed_df) == [("x", 0, 1, date(2024, 1, 1), "")]
    assert tuple(profile_table(raw_df, ["tick`ed"]).first()) == (
        2,
        1,
        2,
        2,
        dict.fromkeys(column_names, 0) | {"count": 2},
    )
    profiles = collect_sorted_rows(
        profile_columns(raw_df),
        "position",
        "column_name",
        "null_count",
        "blank_count",
        "padded_count",
    )
    assert profiles[0] == (1, "a.b", 0, 0, 2) and profiles[4] == (5, "tick`ed", 0, 2, 0)


def test_frequent_values_applies_threshold_on_high_cardinality_column(spark):
    values = [f"rare {i}" for i in range(9_801)] + ["just in"] * 100 + ["just out"] * 99
    df = create_small_df(
        spark, [(value,) for value in values], "account string"
    ).repartition(5)
    assert collect_sorted_rows(frequent_values(df, 0.01)) == [
        ("account", "just in", 100)
    ]
