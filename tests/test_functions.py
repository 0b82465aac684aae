"""Unit tests for column expressions."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from wardlake.functions.dates import month_name, parse_date
from wardlake.functions.fields import (
    compatible_type_mask,
    has_open_quote,
    narrowest_type,
    parse_field,
    split_fields,
)
from wardlake.functions.measures import (
    aggregate_health_status,
    sum_paid_amounts,
    sum_pending_amounts,
    percentage,
    percentage_text,
)
from wardlake.functions.text import full_name, is_missing, label
from wardlake.operators.frames import create_small_df
from wardlake.schemas import DATE, INT, MONEY, TEXT, TIMESTAMP


def assert_maps(spark, column_fn, cases, schema="value string"):
    rows = [value if isinstance(value, tuple) else (value,) for value in cases]
    df = create_small_df(spark, rows, schema)
    actual = [
        result for (result,) in df.select(column_fn(*map(F.col, df.columns))).collect()
    ]
    assert dict(zip(cases, actual)) == cases


def test_only_spaces_are_trimmed(spark):
    assert_maps(
        spark,
        label,
        {"  PAID ": "paid", "Paid\t": "paid\t", "Paid\xa0": "paid\xa0", None: None},
    )
    assert_maps(
        spark,
        is_missing,
        {None: True, "": True, "  ": True, "\t": False, "Unknown": False},
    )


def test_full_name_skips_null_parts(spark):
    assert_maps(
        spark,
        full_name,
        {("Ada", "Lee"): "Ada Lee", (None, "Lee"): "Lee"},
        "first string, last string",
    )


def test_parse_date_handles_valid_partial_and_invalid_strings(spark):
    date_strings = [
        "2024-02-29",
        "2024-2-29",
        "\t2024-02-29 \n",
        "2024-02-29T8",
        "2024-02-29 or so",
    ]
    valid = dict.fromkeys(date_strings, date(2024, 2, 29))
    partial = {"2024": date(2024, 1, 1), "2024-7": date(2024, 7, 1)}
    invalid = [
        "2023-02-29",
        "2024/02/29",
        "2024-02-29x",
        "2024-02 x",
        "+2024",
        "12024",
        "0000",
        "Unknown",
        "",
        None,
    ]
    assert_maps(spark, parse_date, valid | partial | dict.fromkeys(invalid))


def test_month_name_maps_null_to_undated(spark):
    assert_maps(
        spark, month_name, {date(2024, 3, 31): "2024-03", None: "undated"}, "day date"
    )


def test_split_fields_handles_quotes_and_escapes(spark):
    cases = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","",c': ["a,b", "", "c"],
        '"say \\"hi\\"","back\\\\",x': ['say "hi"', "back\\", "x"],
        'a"b, "c,d"': ['a"b', ' "c', 'd"'],
        '"closed" late,x': ["closed late", "x"],
        'a,"open, to the end': ["a", "open, to the end"],
        '"' + '\\"' * 50_000 + '"': ['"' * 50_000],
    }
    assert_maps(spark, split_fields, cases)
    assert_maps(
        spark,
        has_open_quote,
        {line: "open" in line for line in cases} | {'a,"b\\"': True, 'half"': False},
    )


@pytest.mark.parametrize(
    "data_type, cases",
    [
        (TEXT, {"": None, " ": " "}),
        (INT, {"+007": 7, " 7": None, "7\n": None, "7.0": None, "2147483648": None}),
        (
            MONEY,
            {
                "1.005": Decimal("1.01"),
                "-.5": Decimal("-0.50"),
                "1e3": None,
                "1" * 17: None,
                "12.50 due": None,
            },
        ),
        (
            DATE,
            {"2024-02-29": date(2024, 2, 29), "2024-2-29": None, "2023-02-29": None},
        ),
        (TIMESTAMP, {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)}),
        (TIMESTAMP, {"2024-03-10": None, "2024-03-10 24:00:00": None}),
    ],
)
def test_parse_field_requires_strict_format(spark, data_type, cases):
    assert_maps(spark, lambda column: parse_field(column, data_type), cases)


@pytest.mark.parametrize(
    "values, expected",
    [
        (["1", "-2", None], "int"),
        (["1", "2147483648"], "bigint"),
        (["1", "9223372036854775808"], "double"),
        (["1", "2.5e-3"], "double"),
        (["2024-01-01"], "date"),
        (["2024-01-01", "2024-01-01 10:00:00"], "timestamp"),
        (["1", "2024-01-01"], "string"),
        (["1", " 2"], "string"),
        (["1.5", "NaN"], "string"),
        ([None], "string"),
    ],
)
def test_single_incompatible_value_widens_inferred_type(spark, values, expected):
    df = create_small_df(spark, [(value,) for value in values], "value string")
    assert (
        df.agg(narrowest_type(F.bit_and(compatible_type_mask(F.col("value"))))).first()[
            0
        ]
        == expected
    )


def test_percentages(spark):
    schema = "part long, whole long"
    assert_maps(spark, percentage, {(1, 8): 12.5, (1, 0): None}, schema)
    cases = {
        (5, 5): "100.00",
        (0, 5): "0.00",
        (201, 20_000): "1.01",
        (-201, 20_000): "-1.01",
        (2, 3): "66.67",
    }
    assert_maps(
        spark,
        percentage_text,
        cases | {(1, 0): None, (2**63 - 1, 2**63 - 1): "100.00"},
        schema,
    )


def test_null_status_is_neither_paid_nor_pending(spark):
    rows = [
        (1, " PAID"),
        (None, "paid"),
        (10, "Failed"),
        (100, "Unknown"),
        (1000, None),
    ]
    billing_df = create_small_df(spark, rows, "amount int, payment_status string")
    assert tuple(billing_df.agg(sum_paid_amounts(), sum_pending_amounts()).first()) == (
        1,
        110,
    )


@pytest.mark.parametrize(
    "statuses, expected",
    [
        ([], "HEALTHY"),
        (["SUCCESS", None], "HEALTHY"),
        (["SUCCESS", "success"], "FAILED"),
    ],
)
def test_aggregate_health_status(spark, statuses, expected):
    audit_df = create_small_df(
        spark, [(status,) for status in statuses], "pipeline_status string"
    )
    assert audit_df.agg(aggregate_health_status()).first()[0] == expected
