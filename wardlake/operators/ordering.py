"""Sorting, ranking and window operators that avoid sorting an entire table or hot group in a single task.

A regular window is fine when its partitions are bounded, for example to one row per calendar day. Use these operators
for unbounded groups.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wardlake.functions.measures import any_of
from wardlake.operators.frames import create_small_df
from wardlake.operators.skew import find_hot_keys, key_hash
from wardlake.scratch import materialize

_RANGE = "_range"
_ROW = "_row"
_SHIFT = "_shift"
_POSITION = "_position"
_BLOCK = "_block"


def sort_balanced(df: DataFrame, *order_by: str | Column) -> DataFrame:
    """Sort by ``order_by``, breaking ties on the input partition id so that repeated sort keys do not cause skew."""
    return (
        df.withColumn(_RANGE, F.spark_partition_id())
        .orderBy(*order_by, _RANGE)
        .drop(_RANGE)
    )


def number_rows(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add a global, 1-based row number in the given order. Ties get consecutive numbers.

    Rows are range-partitioned, sorted and materialized to make their positions stable. Each partition is then offset
    by the row count of the preceding partitions, so only one row per partition is collected and broadcast.
    """
    position_cols = {
        _RANGE: F.spark_partition_id(),
        _ROW: F.monotonically_increasing_id(),
    }
    indexed = materialize(sort_balanced(df, *order_by).withColumns(position_cols))
    offsets, rows_before = [], 0
    for partition_id, first_id, row_count in sorted(
        indexed.groupBy(_RANGE).agg(F.min(_ROW), F.count("*")).collect()
    ):
        offsets.append((partition_id, rows_before + 1 - first_id))
        rows_before += row_count
    joined = indexed.join(
        F.broadcast(
            create_small_df(df.sparkSession, offsets, f"{_RANGE} int, {_SHIFT} long")
        ),
        _RANGE,
    )
    return joined.select(*df.columns, (F.col(_ROW) + F.col(_SHIFT)).alias(output_col))


def add_cumulative_counts(
    histogram: DataFrame,
    keys: Sequence[str],
    order_by: str | Column,
    count_col: str = "count",
) -> DataFrame:
    """Add ``rows_before`` and ``group_rows`` to a histogram with a bounded number of buckets per key.

    These locate a rank or quantile without sorting the underlying rows.
    """
    window = Window.partitionBy(*keys).orderBy(order_by)
    running_total = F.sum(count_col).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    group_total = F.sum(count_col).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return histogram.withColumns(
        {"rows_before": running_total - F.col(count_col), "group_rows": group_total}
    )


def contains_quantile(
    rows_before: Column, group_rows: Column, fraction: tuple[int, int]
) -> Column:
    """Return whether a histogram bucket of ``count`` rows contains the rank ``ceil(group_rows * fraction)``."""
    numerator, denominator = fraction
    rank = F.call_function(
        "div", group_rows * numerator + denominator - 1, F.lit(denominator)
    )
    return rank.between(rows_before + 1, rows_before + F.col("count"))


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fractions: Mapping[str, tuple[int, int]],
) -> DataFrame:
    """Compute exact quantiles of positive values per key: the value at rank ``ceil(n * fraction)`` for each fraction.

    Values are counted in logarithmic buckets about 1% wide, so there are at most a few thousand. The histogram
    identifies the bucket containing each rank, and only that bucket's distinct values are sorted.
    """
    bucket = F.floor(F.log(value_col) * 100).alias("band")
    counts = materialize(df.groupBy(*keys, bucket, value_col).count())
    histogram = add_cumulative_counts(
        counts.groupBy(*keys, "band").agg(F.sum("count").alias("count")), keys, "band"
    )
    offset = F.col("before_band")
    total = F.col("rows")
    target_buckets = (
        histogram.withColumnsRenamed(
            {"rows_before": "before_band", "group_rows": "rows"}
        )
        .filter(
            any_of(
                contains_quantile(offset, total, fraction)
                for fraction in fractions.values()
            )
        )
        .drop("count")
    )
    conditions = {
        name: contains_quantile(offset + F.col("rows_before"), total, fraction)
        for name, fraction in fractions.items()
    }
    return (
        add_cumulative_counts(
            counts.join(target_buckets, [*keys, "band"]), [*keys, "band"], value_col
        )
        .groupBy(*keys)
        .agg(
            *(
                F.max(F.when(condition, F.col(value_col))).alias(name)
                for name, condition in conditions.items()
            )
        )
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Skew-aware window calculations for data in which a few groups may be very large.

    Ordinary groups use a regular window. Rows in hot groups are numbered across tasks instead and processed in blocks
    of ``block_rows``. Create an instance with ``of``, chain the calculations, and call ``rows`` for the result.
    """

    keys: list[str]
    order: list[str]
    ordinary: DataFrame
    hot: DataFrame | None
    block_rows: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        block_rows: int = 10_000,
    ) -> OrderedGroups:
        """Detect hot groups in one scan and split them from the rest. ``order_by`` must be unique within a group."""
        hot_key_hashes = list(find_hot_keys(df, keys))
        is_hot = key_hash(keys).isin(hot_key_hashes)
        splits = (
            (df.filter(~is_hot), df.filter(is_hot)) if hot_key_hashes else (df, None)
        )
        return cls(list(keys), list(order_by), *splits, block_rows)

    def sliding(
        self, max_offset: int, build_columns: Callable[[WindowSpec], dict[str, Column]]
    ) -> OrderedGroups:
        """Add window columns that read at most ``max_offset`` rows back or ahead, e.g. ``lag`` or a moving median."""

        def block_id(offset: int) -> Column:
            return F.floor(
                (F.col(_POSITION) + offset) / max(self.block_rows, max_offset)
            )

        def apply_per_block(df: DataFrame) -> DataFrame:
            # Replicate rows near a block boundary into the adjacent block so that its window frames are complete.
            block_ids = F.array_distinct(
                F.array(block_id(-max_offset), block_id(0), block_id(max_offset))
            )
            window = Window.partitionBy(_BLOCK, *self.keys).orderBy(_POSITION)
            windowed = df.withColumn(_BLOCK, F.explode(block_ids)).withColumns(
                build_columns(window)
            )
            return windowed.filter(F.col(_BLOCK) == block_id(0)).drop(_BLOCK)

        return self._with(build_columns, apply_per_block)

    def numbered(self, output_col: str) -> OrderedGroups:
        """Add a 1-based row number within each group."""

        def number_hot_rows(df: DataFrame) -> DataFrame:
            keyed = df.withColumn(_BLOCK, F.struct(*self.keys))
            # Safe to broadcast: one row per hot group, and hot groups never outnumber the shuffle partitions.
            group_starts = F.broadcast(
                keyed.groupBy(_BLOCK).agg(F.min(_POSITION).alias(_SHIFT))
            )
            row_number = F.col(_POSITION) - F.col(_SHIFT) + 1
            return keyed.join(group_starts, _BLOCK).select(
                *df.columns, row_number.alias(output_col)
            )

        return self._with(
            lambda window: {output_col: F.row_number().over(window).cast("long")},
            number_hot_rows,
        )

    def where(self, condition: Column) -> OrderedGroups:
        """Filter the rows. Subsequent calculations see only those that match."""
        hot = None if self.hot is None else self.hot.filter(condition).drop(_POSITION)
        return replace(self, ordinary=self.ordinary.filter(condition), hot=hot)

    def rows(self) -> DataFrame:
        """Return all rows, including the added columns."""
        return (
            self.ordinary
            if self.hot is None
            else self.ordinary.unionByName(self.hot.drop(_POSITION))
        )

    def _with(
        self,
        build_columns: Callable[[WindowSpec], dict[str, Column]],
        transform_hot: Callable[[DataFrame], DataFrame],
    ) -> OrderedGroups:
        ordinary = self.ordinary.withColumns(
            build_columns(Window.partitionBy(*self.keys).orderBy(*self.order))
        )
        if self.hot is None:
            return replace(self, ordinary=ordinary)
        is_numbered = _POSITION in self.hot.columns
        numbered = (
            self.hot
            if is_numbered
            else number_rows(self.hot, self.keys + self.order, _POSITION)
        )
        return replace(self, ordinary=ordinary, hot=transform_hot(numbered))
