"""Cleansing rules that transform raw rows into silver rows.

Rules select columns by type and name, so they also apply to columns added through schema evolution.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from wardlake.functions.dates import parse_date
from wardlake.functions.measures import any_of
from wardlake.functions.text import column, is_missing, unknown_if_null
from wardlake.operators.frames import unique_column_name
from wardlake.operators.repeats import split_duplicate_candidates


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate on all columns, treating nulls as equal. For batch input, only duplicate candidates are shuffled."""
    if df.isStreaming:
        return df.dropDuplicates()
    unique_df, candidates_df = split_duplicate_candidates(df, df.columns)
    return unique_df.union(candidates_df.dropDuplicates())


def count_row_occurrences(df: DataFrame, count_col: str) -> DataFrame:
    """Return the distinct rows with their occurrence counts in ``count_col``."""
    return df.groupBy(*map(column, df.columns)).agg(F.count("*").alias(count_col))


def count_mostly_unique_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Count row occurrences in a stored table of mostly unique rows, shuffling only duplicate candidates."""
    unique_df, candidates_df = split_duplicate_candidates(df, df.columns)
    return unique_df.withColumn(count_col, F.lit(1).cast("long")).union(
        count_row_occurrences(candidates_df, count_col)
    )


def trim_text(df: DataFrame) -> DataFrame:
    """Trim leading and trailing spaces from every string column."""
    return _replace_columns(
        df,
        {
            field.name: _trim_if_string(column(field.name), field.dataType)
            for field in df.schema
        },
    )


def has_missing_key(keys: Sequence[str]) -> Column:
    """Return a predicate that is true when any key is null or blank."""
    return any_of(is_missing(key) for key in keys)


def drop_missing_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop the rows in which a required key is null or blank."""
    return df.filter(~has_missing_key(keys)) if keys else df


def conform_types(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Cast columns to their types in ``target_schema``; values that cannot be cast become null.

    The raw schema is inferred for each load, so one non-numeric value can turn a numeric column into strings, and one
    fractional value can widen integers to doubles. Each value is therefore cast individually, and fractional values
    are rounded when the target type is integral.
    """

    def cast_field(field: StructField) -> Column:
        if isinstance(field.dataType, DateType):
            return _as_date(column(field.name))
        string_value = column(field.name).cast("string")
        cast_input = (
            string_value.try_cast("decimal(20,0)")
            if isinstance(field.dataType, IntegralType)
            else string_value
        )
        return cast_input.try_cast(field.dataType)

    actual_types = {field.name: field.dataType for field in df.schema}
    mismatched_fields = [
        field
        for field in target_schema
        if actual_types.get(field.name, field.dataType) != field.dataType
    ]
    return _replace_columns(
        df, {field.name: cast_field(field) for field in mismatched_fields}
    )


def fill_nulls(df: DataFrame) -> DataFrame:
    """Fill null strings with ``Unknown`` and null numbers with 0. Empty strings, NaN and other types are unchanged."""
    return _replace_columns(
        df,
        {
            field.name: _fill_null(column(field.name), field.dataType)
            for field in df.schema
        },
    )


def unconverted_date_columns(df: DataFrame) -> list[str]:
    """Return the string and TimestampNTZ columns whose names contain "date" (case-insensitive)."""
    return [
        name
        for name in columns_of_type(df, StringType, TimestampNTZType)
        if "date" in name.lower()
    ]


def convert_dates(df: DataFrame, date_cols: Sequence[str] | None = None) -> DataFrame:
    """Convert columns to dates; unparseable values become null.

    Defaults to ``unconverted_date_columns``. Pass ``date_cols`` to avoid false matches on names like ``updated_by``.
    """
    date_cols = unconverted_date_columns(df) if date_cols is None else date_cols
    return _replace_columns(df, {name: _as_date(column(name)) for name in date_cols})


def standardize(
    df: DataFrame, required_keys: Sequence[str] = (), dates: Sequence[str] | None = None
) -> DataFrame:
    """Apply the row-level rules: drop rows with missing keys, trim strings, fill nulls and convert dates."""
    return _replace_columns(
        drop_missing_keys(df, required_keys), _standardized_columns(df, dates)
    )


def cleanse(
    df: DataFrame,
    required_keys: Sequence[str] = (),
    dates: Sequence[str] | None = None,
    cluster_by: str | None = None,
) -> DataFrame:
    """Drop exact duplicates, then standardize.

    Deduplication runs first, so rows that differ only in padding are both kept: they are distinct source records.

    With ``cluster_by``, rows are repartitioned by that column's cleansed value before deduplication, so downstream
    aggregations and joins on it need no further shuffle. All rows with the same value go to one partition, so the
    column must not have hot keys.
    """
    if cluster_by is None:
        return standardize(drop_exact_duplicates(df), required_keys, dates)
    exprs = _standardized_columns(df, dates)
    partition_col = unique_column_name(df, "cluster")
    partitioned_df = (
        drop_missing_keys(df, required_keys)
        .withColumn(partition_col, exprs[cluster_by])
        .repartition(partition_col)
    )
    return (
        partitioned_df.dropDuplicates()
        .withColumns(exprs | {cluster_by: column(partition_col)})
        .drop(partition_col)
    )


def columns_of_type(df: DataFrame, *types: type) -> list[str]:
    """Return the names of the columns whose data type is one of the given classes."""
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def _standardized_columns(
    df: DataFrame, dates: Sequence[str] | None
) -> dict[str, Column]:
    exprs = {
        f.name: _fill_null(_trim_if_string(column(f.name), f.dataType), f.dataType)
        for f in df.schema
    }
    return exprs | {
        name: _as_date(exprs[name])
        for name in (unconverted_date_columns(df) if dates is None else dates)
    }


def _trim_if_string(value: Column, data_type: DataType) -> Column:
    return F.trim(value) if isinstance(data_type, StringType) else value


def _fill_null(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return unknown_if_null(value)
    return (
        F.coalesce(value, F.lit(0).cast(data_type))
        if isinstance(data_type, NumericType)
        else value
    )


def _as_date(value: Column) -> Column:
    return parse_date(value.cast("string"))


def _replace_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    return df.withColumns(dict(columns)) if columns else df
