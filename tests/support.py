"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, DecimalType, TimestampNTZType
from pyspark.sql.pandas.types import to_arrow_schema

from wardlake.operators.skew import HOT_KEY_ROWS_SETTING
from wardlake.schemas import SCHEMAS

# Exercise large-input code paths on small inputs by disabling auto-broadcast and lowering the hot-key threshold.
LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    HOT_KEY_ROWS_SETTING: 6,
}

# Number of distinct visits, treatments and bills in the well-formed extract.
WELL_FORMED_ROW_COUNT = 2000

_TYPE_PARSERS = {
    DateType: date.fromisoformat,
    TimestampNTZType: datetime.fromisoformat,
    DecimalType: Decimal,
}


def make_arrow_table(table_name: str, records: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named table's schema.

    Omitted columns are null. Dates, timestamps and decimals may be given as strings.
    """
    schema = SCHEMAS[table_name]

    def cast_value(name: str, value):
        parser = _TYPE_PARSERS.get(type(schema[name].dataType))
        return parser(value) if parser and isinstance(value, (str, int)) else value

    rows = [
        {name: cast_value(name, value) for name, value in record.items()}
        for record in records
    ]
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def records(columns: str, *rows: tuple) -> list[dict]:
    """Convert tuples to dicts keyed by the space-separated column names."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_dataframe(
    spark: SparkSession, table_name: str, columns: str = "", *rows: tuple
) -> DataFrame:
    """Build a DataFrame with the named table's schema, leaving omitted columns null."""
    return spark.createDataFrame(
        make_arrow_table(table_name, records(columns, *rows)), SCHEMAS[table_name]
    )


def write_extract(output_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write the given rows as a Parquet extract and return its path. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables of an extract."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        return pa.table(connection.sql(statement))


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, optionally selecting only the given columns."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*(table[name].to_pylist() for name in columns or table.column_names))
    return sorted(rows, key=_sort_key)


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both results have the same columns and rows, ignoring row order and floating-point rounding error."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def list_parquet_files(root_dir: Path) -> set[Path]:
    """List Parquet files recursively as relative paths. Spark generates new file names on every write."""
    return {path.relative_to(root_dir) for path in root_dir.rglob("*.parquet")}


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (
            value is not None,
            float(f"{value:.9g}") if isinstance(value, float) else value,
        )
        for value in row
    )


def _is_close(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other
