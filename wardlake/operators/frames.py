"""Helpers for creating, combining and reshaping DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlake.functions.text import column


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from Python tuples, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def literal_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Explode each input row into ``rows``, given as mappings of column name to literal or expression."""
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in row.items()))
        for row in rows
    ]
    return F.inline(F.array(*structs))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union the DataFrames, prepending a ``label_col`` column with the name of each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Append underscores to ``candidate`` until it no longer collides with a column of ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate


def zero_fill(df: DataFrame, metrics: Iterable[str]) -> DataFrame:
    """Replace null and NaN with 0 in the given numeric columns, preserving their types."""

    def fill_column(name: str) -> Column:
        data_type = df.schema[name].dataType
        zero = F.lit(0).cast(data_type)
        value = (
            F.nanvl(column(name), zero)
            if data_type.typeName() in ("float", "double")
            else column(name)
        )
        return F.coalesce(value, zero)

    return df.withColumns({name: fill_column(name) for name in metrics})


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the minimum ``order_by`` tuple for each key, comparing columns in order with nulls last.

    Uses an aggregate rather than a window so that hot keys are partially aggregated before the shuffle.
    """
    sort_exprs = [
        expr
        for name in order_by
        for expr in (F.isnull(name).alias(f"{name} is null"), F.col(name))
    ]
    min_rows = df.groupBy(*keys).agg(F.min(F.struct(*sort_exprs)).alias("least"))
    return min_rows.select(
        *keys, *(F.col("least")[name].alias(name) for name in order_by)
    )


def latest_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the full row with the highest ``order_by`` values for each key, breaking ties on the other columns."""
    other_cols = [
        name for name in df.columns if name not in keys and name not in order_by
    ]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("latest")
    )
    return latest.select(*keys, "latest.*").select(*df.columns)
