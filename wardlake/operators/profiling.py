"""Table size and data quality metrics. Most need a single scan, and all counts are 0 for an empty table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from wardlake.functions.measures import added, sum_counts
from wardlake.functions.text import column
from wardlake.operators.cleansing import count_row_occurrences, has_missing_key
from wardlake.operators.frames import literal_rows, unique_column_name, union_with_label
from wardlake.operators.repeats import flag_duplicate_candidates

PREVIEW_ROWS = 5

# HyperLogLog sketches of 2^14 registers: 8 kB each, with a standard error of about 0.8%.
SKETCH_PRECISION = 14


def preview(df: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows, unchanged."""
    return df.limit(num_rows)


def row_counts(
    tables: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Return each table's name and ``row_count``."""
    return union_with_label(
        {name: df.agg(F.count("*").alias("row_count")) for name, df in tables.items()},
        label_col,
    )


def count_nulls_in_row(columns: Sequence[str]) -> Column:
    """Count the nulls in each row across the given columns."""
    return added(column(name).isNull().cast("int") for name in columns)


def profile_table(df: DataFrame, required_keys: Sequence[str] = ()) -> DataFrame:
    """Compute ``row_count``, ``duplicate_count``, ``null_cells``, ``missing_key_count`` and ``nulls_by_column``.

    Returns a single row. Counting duplicates requires grouping by all columns; the other metrics reuse that grouping,
    weighted by occurrence count. A large table is first scanned for duplicate candidates. The remaining rows are
    grouped only by their missing-key and null flags, so they are partially aggregated before the shuffle.
    """
    flag_col, count_col, defects_col = (
        unique_column_name(df, name) for name in ("may_repeat", "copies", "defects")
    )
    is_candidate = column(flag_col)
    occurrences = column(count_col)
    unique_row_defects = column(defects_col)
    checks = [
        has_missing_key(required_keys),
        *(column(name).isNull() for name in df.columns),
    ]
    masked = flag_duplicate_candidates(df, df.columns, flag_col).select(
        *(F.when(is_candidate, column(name)).alias(name) for name in df.columns),
        F.when(~is_candidate, F.array(*checks)).alias(defects_col),
    )
    missing_key_count, *null_counts = (
        sum_counts(occurrences, F.coalesce(unique_row_defects[index], check))
        for index, check in enumerate(checks)
    )
    return count_row_occurrences(masked, count_col).agg(
        sum_counts(occurrences).alias("row_count"),
        sum_counts(occurrences - 1, unique_row_defects.isNull()).alias(
            "duplicate_count"
        ),
        added(null_counts).alias("null_cells"),
        missing_key_count.alias("missing_key_count"),
        F.map_from_arrays(F.lit(df.columns), F.array(*null_counts)).alias(
            "nulls_by_column"
        ),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, type, and null, blank and padded counts, without shuffling rows."""

    def build_column_stats(position: int, field: StructField) -> dict[str, object]:
        value = column(field.name)
        blank_count = padded_count = F.lit(0).cast("long")
        if isinstance(field.dataType, StringType):
            trimmed = F.trim(value)
            blank_count = F.count_if(trimmed == "")
            padded_count = F.count_if((trimmed != "") & (trimmed != value))
        return {
            "column_name": field.name,
            "position": position,
            "data_type": field.dataType.simpleString(),
            "row_count": F.count("*"),
            "null_count": F.count_if(value.isNull()),
            "blank_count": blank_count,
            "padded_count": padded_count,
        }

    return df.select(
        literal_rows(
            build_column_stats(pos, field)
            for pos, field in enumerate(df.schema, start=1)
        )
    )


def distinct_sketch(value: str | Column) -> Column:
    """Aggregate the distinct non-null values of any type into a mergeable HyperLogLog sketch."""
    value = column(value)
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), SKETCH_PRECISION
    )


def distinct_estimate(sketch: Column) -> Column:
    """Estimate a sketch's distinct count, independently of row order, partitioning and duplicates.

    An unmerged sketch's estimate depends on insertion order, so the sketch is first merged with itself.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def estimate_cardinalities(df: DataFrame) -> DataFrame:
    """Return each column's exact non-null count and approximate distinct count, without shuffling rows."""
    return df.select(
        literal_rows(
            {
                "column_name": name,
                "filled_rows": F.count(column(name)),
                "distinct_estimate": distinct_estimate(distinct_sketch(name)),
            }
            for name in df.columns
        )
    )


def frequent_values(df: DataFrame, min_support: float) -> DataFrame:
    """Find the values in each string column whose relative frequency is at least ``min_support``.

    Returns ``column_name``, ``value`` and ``row_count``. The first pass builds a frequent-items summary of
    ``2 / min_support`` candidates per column, with no false negatives. The second pass counts only the candidates, so
    the column's other values are never shuffled.
    """
    summaries = df.freqItems(df.columns, min_support / 2).toDF(*df.columns)
    candidates = summaries.unpivot([], df.columns, "column_name", "values").select(
        "column_name",
        F.explode("values").alias("value"),
        F.lit(True).alias("is_candidate"),
    )
    unpivoted = df.unpivot([], df.columns, "column_name", "value")
    counts = (
        unpivoted.join(F.broadcast(candidates), ["column_name", "value"], "left")
        .groupBy(
            "column_name", F.when(F.col("is_candidate"), F.col("value")).alias("value")
        )
        .agg(F.count("*").alias("row_count"))
    )
    counts_by_column = counts.groupBy("column_name").agg(
        F.sum("row_count").alias("rows"),
        F.collect_list(F.struct("value", "row_count")).alias("counts"),
    )
    return (
        counts_by_column.select("column_name", "rows", F.inline("counts"))
        .filter(
            F.col("value").isNotNull()
            & (F.col("row_count") / F.col("rows") >= min_support)
        )
        .drop("rows")
    )
